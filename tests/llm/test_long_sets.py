"""The similarity join on long texts, which are dealt to groups by equal parts.  All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_distinct
from roamlake.llm.jaccard_join import (GROUPS, LONG, ORDER_BITS, _possible, shared_parts,
                                       similarity_components)
from roamlake.llm.secret_scan import find_secrets


@pytest.mark.parametrize("size", [LONG, 1700, 2004, 2010, 5000, 20_000])
def test_linked_long_sets_share_a_part(size):
    random = np.random.default_rng(size)
    order = random.integers(0, 2, 1 << ORDER_BITS) * 9
    for change in ("grow", "shrink", "replace"):
        for _ in range(10):
            base = random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            new = random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
            other = {"grow": [base, new[:size // 3]], "shrink": [base[:-(-3 * size // 4)]],
                     "replace": [base[size // 7:], new[:size // 7]]}[change]
            one, other = np.unique(base), np.unique(np.concatenate(other))
            shared = len(np.intersect1d(one, other))
            assert 4 * shared >= 3 * (len(one) + len(other) - shared)
            if len(other) >= LONG:
                assert np.intersect1d(shared_parts(one, order), shared_parts(other, order)).size


def test_long_sets_use_few_parts():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 1 << 63, size, np.uint64)) for size in range(2048, 8192, 100)]
    used = sum(len(shared_parts(items, np.zeros(1 << ORDER_BITS))) for items in sets)
    assert used < 0.55 * sum(map(len, sets))


def test_long_texts_link_like_brute_force(spark):
    random = np.random.default_rng(1)
    def words(n):
        return [f"w{i}" for i in random.integers(0, 1 << 40, n)]

    passage, texts = words(400), []
    for size in (1450, 1600, 2300):
        base = words(size)
        for share in (0, 0.02, 0.13, 0.2, 0.3):
            cut = int(share * size)
            texts.append(base[:size - cut] + passage + words(cut))
    texts += [words(1900) + passage for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    least = list(range(len(texts)))
    for _ in range(3):
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 75 * len(one | other):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: r.component_id for r in similarity_components(docs).collect()}
    assert found == dict(enumerate(least))


def test_many_secrets_in_one_text_take_little_time(spark):
    # Hexadecimal runs made up for the test.
    docs = spark.createDataFrame([(1, "0123456789abcdef " * 20_000)], "doc_id int, text string")
    spans = find_secrets(docs).first().secrets
    assert [s.start for s in spans] == [17 * i for i in range(20_000)]


def test_sets_that_meet_in_many_groups_are_paired_once():
    rows = pa.table({"item": np.repeat(np.arange(500), 3), "node": np.tile([1, 2, 3], 500),
                     "size": np.full(1500, GROUPS), "counts": pa.array([b"\x01" * GROUPS] * 1500)})
    found = pa.Table.from_batches(_possible(iter(rows.to_batches(max_chunksize=100)))).to_pylist()
    assert [(r["src"], r["dst"], r["pair"]) for r in found] == [(1, 2, True), (1, 3, True), (2, 3, True)]


def test_only_documents_that_may_go_are_joined(spark):
    same = "one two three four five six seven"
    rows = [(1, same), (2, same), (3, "a text of its own"), (4, "twice"), (4, "twice"), (4, "another text"),
            (None, "no id"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_distinct(spark, docs, "")
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, {*rows} - {(2, same)}))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "broadcast" in plan

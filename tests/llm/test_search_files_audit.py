"""Ranked search, token files and the filter audit against independent statements of their results."""

import os
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roamlake.llm import queries
from roamlake.llm.filter_audit import AUDIT_SQL, audit_orders, corpus_failures, mask_cells
from roamlake.llm.parts import word_parts
from roamlake.llm.ranked_search import SEARCH_SQL, search
from roamlake.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files
from roamlake.settings import fresh_workspace


def by_duckdb(folder, sql):
    con = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", [(queries.search_benchmark_items, SEARCH_SQL),
                                     (queries.audit_filter_orders, AUDIT_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_their_statements(spark, folder, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert sorted(map(tuple, job(spark, folder).collect())) == by_duckdb(folder, sql)


def test_search_ranks_ties_by_id_and_skips_what_has_no_terms(spark):
    # Texts made up for the test; the extra columns have names that the search uses itself.
    docs = spark.createDataFrame(
        [(3, "red FOX", 1), (1, "red fox", 1), (2, "blue fox fox", 1), (4, None, 1), (5, " -- ", 1), (None, "red fox", 1)],
        "doc_id int, text string, score int")
    asked = spark.createDataFrame([("a", "Red!"), ("a", "Red!"), ("b", None), ("c", "green"), ("d", "blue fox")],
                                  "item_id string, text string")
    found = search(docs, asked, k=2).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [("a", 1, 1), ("a", 2, 3), ("d", 1, 2), ("d", 2, 1)]
    everyone = search(docs, asked, k=9).where("item_id = 'a'").orderBy("rank").collect()
    assert [r.doc_id for r in everyone] == [1, 3, None]
    assert search(docs.limit(0), asked).count() == search(docs, asked.limit(0)).count() == 0


@pytest.mark.parametrize("greatest", [1, 300, 70_000, 1 << 30])
def test_ranks_survive_packing(greatest):
    random = np.random.default_rng(7)
    for _ in range(30):
        edges = np.append(0, np.cumsum(random.integers(0, 9, random.integers(0, 6))))
        ranks = random.integers(0, greatest, edges[-1]).astype(np.uint32)
        controls, control_edges, data, data_edges = pack_ranks(ranks, edges)
        assert (control_edges[-1], data_edges[-1]) == (len(controls), len(data))
        assert (unpack_ranks(controls, data, edges) == ranks).all()


def test_token_files_hold_the_library_ids_in_order(spark):
    texts = [None, "", " a", "don't<|endoftext|> stop.\n\nGo,\n on  é× ß÷, x漢 字.", "one two." * 3000, "one"]
    docs = spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(texts)] + [(4, "a", "x"), (None, "n", "x")],
                                 "doc_id int, text string, start string")
    path = fresh_workspace(spark, "test")
    content = queries.tokenizer_json("byte_bpe_50k.json")
    write_token_files(docs, content, 2, path)
    library, start = Tokenizer.from_str(content), 0
    rows = sorted(((r.doc_id or 0, r.text or "") for r in docs.collect()))
    found = read_token_files(spark, path).orderBy("start").collect()
    for row, (doc_id, text) in zip(found, rows, strict=True):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (row.id or 0, row.start, zlib.crc32(row.ids)) == (doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(docs.limit(0), content, 2, path + "-empty")
    assert read_token_files(spark, path + "-empty").count() == 0


def test_word_parts_join_to_their_texts():
    texts = pa.array(["skipped", None, "", "é. b  c,\nd", "", "(x) y!?", " "])[1:]
    parts = word_parts(texts).to_pylist()
    assert ["".join(p) for p in parts] == [t or "" for t in texts.to_pylist()]
    assert parts[2] == ["é", ".", " b", "  c", ",", "\nd"]


def test_audit_counts_labels_and_copies_once(spark):
    # Documents made up for the test: 2 and 3 copy 1, of which 3 lies in another part.
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text, "en", 0), (2, text, "en", 0), (3, text, None, 0), (4, None, "en", 0)],
                                 "doc_id int, text string, lang string, good int")
    labels = spark.createDataFrame([(2, 1, None), (2, 1, 1), (9, 1, 1)], "doc_id int, quality int, toxic int")
    rows = {(r.part, r.filter_order, r.step): r for r in
            audit_orders(mask_cells(docs, corpus_failures(), labels), "ABCDE").collect()}
    assert len(rows) == 2 * 120 * 5
    last = rows["en", "ABCDE", 5]
    assert (last.kept, last.removed, last.unique_fails, last.good_lost, last.toxic_lost, last.shapley) == (1, 1, 1, 1, 1, 120)
    assert rows["", "EABCD", 1].removed == 1
    assert audit_orders(mask_cells(docs.limit(0), corpus_failures(), labels), "AB").count() == 0

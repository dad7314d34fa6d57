"""Texts stay whole, and results equal plain versions of the same rules."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roamlake.llm.html_text import main_text
from roamlake.llm.language import identify_languages, learn_languages
from roamlake.llm.packing import plan_packing
from roamlake.llm.transcripts import ROLES, learn_roles, observed, parse_transcripts, rendered

LONG = "The river rose in the night and carried the old bridge down to the sea. " * 4


@pytest.mark.parametrize("shortest, longest", [(1000, 2100), (1, 4096), (1, 60), (700, 700)])
def test_packing_needs_no_more_sequences_than_plain_best_fit(shortest, longest):
    draw = random.Random(shortest)
    lengths = sorted((draw.randint(shortest, longest) for _ in range(1500)), reverse=True)
    gaps = []
    for length in lengths:
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is None:
            gap = 4096
        else:
            gaps.remove(gap)
        gaps.append(gap - length)
    used, ranks = {}, Counter()
    for length, first, last, sequence, offset in plan_packing(Counter(lengths), 4096):
        assert first == ranks[length]
        ranks[length] = last + 1
        for number in range(last - first + 1):
            used.setdefault(sequence + number, []).append((offset, length))
    assert ranks == Counter(lengths)
    assert len(used) == len(gaps)
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096


@pytest.mark.parametrize("page", [
    f"<html><head><title>Site</title><body><article><h1>Flood</h1><p>{LONG}</p></article></body></html>",
    f"<body><form id='page'><nav>Home</nav><article><h1>Flood</h1><p>{LONG}</p></article></form></body>",
    f"<body><div class='entry-header'><h1>Flood</h1></div><div><p>{LONG}</p></div></body>",
    f"<body><article><h1>Flood</h1><section id='search-trees'><p>{LONG}</p></section></article></body>",
    f"<body><article><h1>Flood</h1><p class='advert'>Buy now</p><p>{LONG}</p></article>"
    "<article class='comment'><p>Sad news.</p></article><form><p>Your name</p></form></body>",
])
def test_main_text_is_the_whole_article_and_nothing_else(page):
    assert main_text(page) == f"Flood\n{LONG.strip()}"


def test_turns_keep_their_texts(spark):
    # Chat turns made up for the test.
    code = "def f():\n    if x:\n\n        return 1"
    asked = "Which is it?\nA) Paris\nB) Rome <|end|>"
    text = f"User: {asked}\nAssistant: {code}\n"
    states = [ROLES.index("user") * 2 + (n > 0) for n in range(3)] + [ROLES.index("assistant") * 2 + (n > 0) for n in range(3)]
    assert len(observed(text)[0]) == len(states)
    rows = spark.createDataFrame([(text, states)] * 30, "text string, states array<int>")
    parsed = parse_transcripts(rows, learn_roles(rows)).select("turns", rendered(F.col("turns")).alias("chat")).first()
    assert [(t.role, t.text) for t in parsed.turns] == [("user", asked), ("assistant", code)]
    assert parsed.chat.count("<|end|>") == 2 and "<||end|>" in parsed.chat


def test_more_languages_than_bits_in_a_word(spark):
    # Invented languages, each with letters of its own.
    rows = [(chr(0x4E00 + 3 * n) * 2 + " " + chr(0x4E01 + 3 * n) * 3, f"l{n}") for n in range(70)]
    docs = spark.createDataFrame(rows * 2, "text string, lang string")
    found = identify_languages(docs, learn_languages(docs)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.9 * len(found)

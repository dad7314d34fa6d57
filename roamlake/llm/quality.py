"""Document quality from weak rules that vote, weighed by expectation-maximisation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.support import let, position_of, sort_keys, stored

SPACE = " \\t-\\r"            # ASCII white space inside a character class
SYMBOLS = "#*$%&|<>"
# Listed one by one: Java matches a class of several ranges far slower.
MARKS = "!\"#$%&'()*+,./:;<=>?@_`{|}~0123456789"

# Each rule's measure, and the bounds at which it votes: up to the first for
# a good document, from the second for a bad one, between them not at all.
RULES = {
    "symbols_per_word": (0.02, 0.10),
    "repeated_words": (0.10, 0.30),
    "repeated_lines": (0.05, 0.30),
    "capitals": (0.15, 0.50),
    "marked_words": (0.40, 0.65),
    "different_words": (0.0, 1.0),
    "word_length_off": (2.5, 4.5),
    "shortness": (0.0, 1.0),
}

# Largest share of the good documents that a rule may vote against.
MOST_WRONGED = 0.02


def text_counts(text: Column) -> Column:
    """The counts of a text that the rules use, as a struct of longs.

    ``n_words`` and ``word_chars`` (words are runs without ASCII white space),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words inside three-word windows that occur
    twice or more), ``n_chars``, ``n_capitals`` (A to Z), ``n_marked``
    words (with punctuation or a digit: a long number or key counts once) and
    ``n_different`` words.  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(f"[^{SPACE}]")))

    def left(removed: str) -> Column:
        return F.length(F.regexp_replace(text, removed, "")).cast("bigint")

    return F.struct(
        left(f"[{SPACE}]+").alias("word_chars"),
        left(f"[^{SYMBOLS}]+").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
        .alias("n_dup_lines"),
        let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                      F.size(F.array_distinct(w)).alias("n_different"),
                                      _repeated(w).alias("n_repeat_words"))).alias("words"),
        F.length(text).cast("bigint").alias("n_chars"),
        left("[^A-Z]+").alias("n_capitals"),
        left(f"(?<=[{MARKS}])[^{SPACE}]+|[^{MARKS}]+").alias("n_marked"))


def _repeated(words: Column) -> Column:
    """Number of words covered by three-word windows that occur twice or more."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(h: Column) -> Column:
        return let(sort_keys(h), lambda k: _length_covered(F.sort_array(F.filter(
            F.transform(k, lambda x, j: F.when(_same(h, x, F.get(k, j + 1))
                                               | _same(h, x, F.get(k, j - 1)),
                                               position_of(x))), lambda p: p.isNotNull()))))

    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(let(hashes, covered))


def _same(hashes: Column, key: Column, other: Column) -> Column:
    return F.coalesce(F.get(hashes, position_of(key)) == F.get(hashes, position_of(other)), F.lit(False))


def _length_covered(starts: Column) -> Column:
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(starts, start, lambda a, p: F.struct(
        p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"])


def measures(counts: Column) -> dict[str, Column]:
    """Each rule's measure of a document with words."""
    words = counts["words"]["n_words"]
    lines = counts["n_dup_lines"]
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "repeated_words": counts["words"]["n_repeat_words"] / words,
        "repeated_lines": lines / (lines + 1 + words / 20),
        "capitals": counts["n_capitals"] / counts["word_chars"],
        "marked_words": counts["n_marked"] / words,
        "different_words": F.when(counts["words"]["n_different"] < F.pow(words, 0.6), 1.0)
        .when(counts["words"]["n_different"] > F.pow(words, 0.75), 0.0).otherwise(0.5),
        "word_length_off": F.abs(counts["word_chars"] / words - 5.5),
        "shortness": F.when(words < 50, 1.0).when(words >= 100, 0.0).otherwise(0.5),
    }


def votes(counts: Column) -> Column:
    """One character for each rule: + for good, - for bad, 0 for no vote."""
    found = measures(counts)
    return F.concat(*(F.when(found[rule] <= good, "+").when(found[rule] >= bad, "-").otherwise("0")
                      for rule, (good, bad) in RULES.items()))


def rule_weights(patterns: dict[str, int], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Estimate the rules' accuracies from how often each pattern of votes occurs.

    Expectation-maximisation over two hidden classes: the posterior of each
    pattern gives the share of good documents and, for each rule, how often it
    votes for good among the good and the bad; those give new posteriors.
    Returns the log odds of a good document and, for each rule, what a vote
    for good and a vote for bad add to them.  A rule is taken to wrong at most
    ``MOST_WRONGED`` of the good documents, which keeps the classes from
    changing places and junk of one kind from passing for good.
    """
    share, rates = 0.8, [(1 - MOST_WRONGED, 0.6)] * len(RULES)
    for _ in range(rounds):
        prior, weights = _log_odds(share, rates)
        good_total = total = 0.0
        sums = [[1.98, 2.0, 1.2, 2.0] for _ in RULES]
        for pattern, count in patterns.items():
            good = probability(pattern, prior, weights)
            good_total, total = good_total + count * good, total + count
            for at, vote in enumerate(pattern):
                if vote != "0":
                    sums[at][1] += count * good
                    sums[at][3] += count * (1 - good)
                    if vote == "+":
                        sums[at][0] += count * good
                        sums[at][2] += count * (1 - good)
        share = (good_total + 8) / (total + 10)
        rates = [(max(a / b, 1 - MOST_WRONGED), min(c / d, 0.9)) for a, b, c, d in sums]
    return _log_odds(share, rates)


def _log_odds(share: float, rates: list[tuple[float, float]]):
    safe = [(min(g, 0.999), max(b, 0.001)) for g, b in rates]
    return (math.log(share / (1 - share)),
            [(math.log(g / b), math.log((1 - g) / (1 - b))) for g, b in safe])


def probability(pattern: str, prior: float, weights: list[tuple[float, float]]) -> float:
    """Posterior probability that a document with these votes is good."""
    odds = prior + sum(w[vote == "-"] for vote, w in zip(pattern, weights) if vote != "0")
    return 1 / (1 + math.exp(-odds))


def judge_quality(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Judge every document by its rules' weighed votes.

    Returns the columns ``keep`` (all by default) with ``counts``, ``votes``
    and ``quality`` (the posterior probability of a good document; 0 without
    any word), which replace columns of the same name.  The texts are read
    once; the weights come from the votes of all documents, of which there are
    at most 3 ** rules different patterns.
    """
    names = [c for c in (docs.columns if keep is None else keep)
             if c not in ("counts", "votes", "quality")]
    counted = docs.select(*names, text_counts(F.col(text_column)).alias("counts"))
    voted = stored(counted.withColumn("votes", F.when(F.col("counts.words.n_words") > 0,
                                                      votes(F.col("counts")))))
    patterns = {r[0]: r[1] for r in voted.where(F.col("votes").isNotNull())
                .groupBy("votes").count().collect()}
    prior, weights = rule_weights(patterns)
    odds = F.lit(prior)
    for at, (good, bad) in enumerate(weights):
        vote = F.substring("votes", at + 1, 1)
        odds = odds + F.when(vote == "+", good).when(vote == "-", bad).otherwise(0.0)
    return voted.withColumn("quality", F.when(F.col("votes").isNotNull(), 1 / (1 + F.exp(-odds)))
                            .otherwise(0.0))

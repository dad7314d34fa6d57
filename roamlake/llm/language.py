"""Language identification by error-correcting output codes over letter n-grams."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15       # hash buckets of the n-grams
GRAM = 3                # characters in an n-gram
CODE_BITS = 31          # most bits of a codeword
STEP = 1 << 18          # characters handled at a time
CLEAR = 0.55            # predictions with a lower score count as ambiguous
UNKNOWN = "und"         # for texts without a letter


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of the n-grams of all texts, in steps of bounded size.

    Letters are lower-cased and everything else is one kind of gap; n-grams
    end in a letter or in the gap after one.
    """
    for first, last, part in _steps(texts):
        codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(first, last, dtype=np.int32), [len(t) for t in part])
        codes = np.concatenate([np.zeros(GRAM - 1, np.uint32), codes * _letters()[codes]])
        gram = np.zeros(len(owner), np.uint32)
        for at in range(GRAM):
            gram = gram * np.uint32(0x9E3779B1) + codes[at:at + len(owner)]
        ends = np.flatnonzero((codes[GRAM - 1:] > 0) | (codes[GRAM - 2:-1] > 0))
        yield owner[ends], (gram[ends] * np.uint32(0x85EBCA6B) >> np.uint32(17)).astype(np.int32)


def _steps(texts: list[str]) -> Iterator[tuple[int, int, list[str]]]:
    """Runs of texts (first, last, texts) with a gap after each; long texts come in stretches."""
    run, size, first = [], 0, 0
    for number, text in enumerate(texts):
        if run and size + len(text) > STEP:
            yield first, number, run
            run, size, first = [], 0, number
        if len(text) > STEP:
            for at in range(0, len(text), STEP):
                yield number, number + 1, [text[at:at + STEP].lower() + " "]
            first = number + 1
        else:
            run.append(text.lower() + " ")
            size += len(text)
    if run:
        yield first, len(texts), run


def gram_counts(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> DataFrame:
    """Occurrences of each n-gram bucket in the texts of each label: ``label, bucket, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).dictionary_encode()
            names = labels.dictionary.to_pylist()
            numbers = labels.indices.to_numpy()
            seen = np.zeros((len(names), BUCKETS), np.int64)
            for owner, bucket in _grams(batch.column(0).to_pylist()):
                seen += np.bincount(numbers[owner].astype(np.int64) * BUCKETS + bucket,
                                    minlength=seen.size).reshape(seen.shape)
            for name, row in zip(names, seen):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            bucket = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(bucket), pa.string()), pa.array(bucket, pa.int32()),
                 pa.array(row[bucket], pa.int64())], ["label", "bucket", "n"])

    known = labelled.select(text_column, label_column).dropna()
    return (known.mapInArrow(count, "label string, bucket int, n bigint")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class LanguageCodes:
    """A codeword for each language and a linear n-gram classifier for each bit."""

    languages: list[str]
    code: np.ndarray            # languages x bits, +1 or -1
    weights: np.ndarray         # buckets x bits: log odds of a one, in units of the usual margin
    trust: np.ndarray           # bits: how clearly a bit's classifier parts the languages

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword's language and a score of 0 to 1 for each row of margins.

        Every bit adds a loss that grows as its margin contradicts the
        codeword, weighed by the bit's trust.  The score compares the least
        loss with the second: one half means that two languages fit alike.
        """
        losses = np.exp(-2 * np.clip(margins, -4, 4)[:, None, :] * self.code) @ self.trust
        if len(self.languages) == 1:
            return np.zeros(len(margins), np.int64), np.ones(len(margins))
        least, second = np.partition(losses, 1, axis=1)[:, :2].T
        return losses.argmin(axis=1), second / (least + second)


def learn_languages(labelled: DataFrame, text_column: str = "text",
                    label_column: str = "lang") -> LanguageCodes:
    """Learn codes and bit classifiers from all labelled rows.

    The bits are different two-way splits of the languages, all of them while
    they are at most ``CODE_BITS``.  Only the counts of ``BUCKETS`` buckets
    for each language reach Spark's driver.
    """
    rows = gram_counts(labelled, text_column, label_column).collect()
    languages = sorted({r["label"] for r in rows})
    if not languages:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    counts = np.full((len(languages), BUCKETS), 0.5)
    number = {name: i for i, name in enumerate(languages)}
    for label, bucket, n in rows:
        counts[number[label], bucket] += n
    shares = counts / counts.sum(axis=1, keepdims=True)
    every = (1 << (len(languages) - 1)) - 1
    draw, splits = random.Random(0), {}
    while len(splits) < min(CODE_BITS, every):
        splits[draw.randint(1, every)] = True
    code = np.array([[1 if split >> i & 1 else -1 for split in splits]
                     for i in range(len(languages))], np.float64).reshape(len(languages), len(splits))
    ones, zeros = np.maximum(code, 0), np.maximum(-code, 0)
    weights = (np.log(shares.T @ ones / np.maximum(ones.sum(axis=0), 1))
               - np.log(shares.T @ zeros / np.maximum(zeros.sum(axis=0), 1)))
    margins = code * (shares @ weights)
    usual = margins.mean(axis=0)
    trust = np.clip(margins.min(axis=0) / usual, 0.05, 1)
    return LanguageCodes(languages, code, (weights / usual).astype(np.float32), trust)


def identify_languages(docs: DataFrame, codes: LanguageCodes, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous``, replacing columns of those names.

    Null texts and texts without a letter give ``und`` with score 0; so does
    every text if no language was learned.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        sums = np.zeros((len(texts), codes.code.shape[1]))
        grams = np.zeros(len(texts))
        for owner, bucket in _grams(texts) if codes.languages else ():
            if len(owner):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                sums[owner[starts]] += np.add.reduceat(
                    codes.weights.take(bucket, axis=0, mode="clip"), starts, axis=0)
                grams += np.bincount(owner, minlength=len(texts))
        found = grams > 0
        names = np.full(len(texts), UNKNOWN, object)
        scores = np.zeros(len(texts))
        if found.any():
            best, scores[found] = codes.decode(sums[found] / grams[found, None])
            names[found] = np.array(codes.languages, object)[best]
        return pd.DataFrame({"lang_pred": names, "score": scores, "ambiguous": scores < CLEAR})

    new = ("lang_pred", "score", "ambiguous")
    return (docs.drop(*new).withColumn("_language", predict(F.col(text_column)))
            .select(*(c for c in docs.columns if c not in new), "_language.*"))

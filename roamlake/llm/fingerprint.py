"""Document fingerprints by order MinHash, which follow edit distance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.llm.support import hash_of, let, position_of, sort_keys

WORDS = 2               # words in a k-mer
TUPLE = 2               # k-mers that a component keeps
COMPONENT_BITS = 6      # the hash space is cut into 2 ** bits parts, one for each component

# Ids are cut into this many ranges of equal row counts, and those into blocks
# of about BLOCK_ROWS neighbouring rows.
RANGES = 256
BLOCK_ROWS = 2000


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text as an array of longs, one for each component in use.

    K-mers of words are ordered by hash and equal ones by their occurrence
    number.  Each component takes the least ones of its part of the hash space
    and hashes them, with those numbers, in the order in which they stand in
    the text, so that moved passages change it as well as replaced ones.  A
    null text counts as empty; a text without words has no component.  Equal
    texts have equal fingerprints.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    kmers = let(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WORDS))))))
    return F.coalesce(let(sort_keys(kmers), _components), F.array().cast("array<bigint>"))


def _components(keys: Column) -> Column:
    """One hash for each part of the hash space that has a key; the part is its upper bits."""
    def part(key: Column) -> Column:
        return F.shiftright(key, 64 - COMPONENT_BITS)

    def signature(first: Column) -> Column:
        least = F.filter(F.slice(keys, first + 1, F.lit(TUPLE)),
                         lambda key: part(key) == part(F.get(keys, first)))
        counted = let(least, lambda chosen: F.transform(chosen, lambda key, i: F.struct(
            position_of(key).alias("position"), hash_of(key).alias("hash"),
            F.size(F.filter(F.slice(chosen, F.lit(1), i), lambda k: hash_of(k) == hash_of(key)))
            .alias("occurrence"))))
        ordered = F.transform(F.sort_array(counted), lambda k: F.struct(k["hash"], k["occurrence"]))
        return (F.shiftleft(part(F.get(keys, first)), 64 - COMPONENT_BITS)
                .bitwiseOR(F.shiftrightunsigned(F.xxhash64(ordered), COMPONENT_BITS)))

    starts = F.filter(F.transform(keys, lambda key, i: F.when(
        F.coalesce(part(key) != part(F.get(keys, i - 1)), F.lit(True)), i)), lambda i: i.isNotNull())
    return F.transform(starts, signature)


def likeness(one: Column, other: Column) -> Column:
    """Share of two fingerprints' components that agree, from 0 to 1 (1 if both are empty)."""
    most = F.greatest(F.size(one), F.size(other))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / most)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each component."""
    return F.array_join(F.transform(fingerprint, lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")), "")


def with_next(rows: DataFrame, order: str, columns: list[str],
              derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``next_<column>``: the value in the row that follows by ``order``, a numeric column.

    ``derive`` may add columns to the rows first; it runs once for each row.

    The last row is followed by the first; nulls come first.  Rows with equal
    ``order`` follow one another by their other columns.  Rows are dealt to
    blocks of neighbours, and the first row of each block is sent to the block
    before as well, so each row moves once.
    """
    ids = rows.select(F.col(order).alias("id"))
    count = ids.count()
    edges = [e for e in ids.dropna().approxQuantile(
        "id", [i / RANGES for i in range(RANGES + 1)], 0.25 / RANGES)] if count else []
    fine = max(1, count // (RANGES * BLOCK_ROWS) + 1)
    blocked = rows.withColumn("_block", _block(F.col(order), sorted(set(edges)), fine))
    firsts = (blocked.groupBy("_block").agg(F.min(order).alias("_id"))
              .withColumn("_any", F.lit(0)))
    ring = Window.partitionBy("_any").orderBy("_block")
    last = F.max("_block").over(Window.partitionBy("_any"))
    before = firsts.select(F.col("_block").alias("_of"), "_id",
                           F.coalesce(F.lag("_block").over(ring), last).alias("_to"))
    guests = (blocked.join(before, (F.col("_block") == F.col("_of"))
                           & F.col(order).eqNullSafe(F.col("_id")))
              .select(*rows.columns, F.col("_to").alias("_block"), F.lit(True).alias("_guest")))
    along = Window.partitionBy("_block").orderBy("_guest", order, *(c for c in rows.columns if c != order))
    return (derive(blocked.withColumn("_guest", F.lit(False)).unionByName(guests))
            .select("*", *(F.lead(c).over(along).alias(f"next_{c}") for c in columns))
            .where(~F.col("_guest")).drop("_guest", "_block"))


def _block(value: Column, edges: list[float], fine: int) -> Column:
    """The number of a value's block; it grows with the value, and nulls have the first."""
    if not edges:
        return F.lit(0)
    bounds = F.array(*map(F.lit, edges))
    return let(bounds, lambda b: let(
        F.greatest(F.size(F.filter(b, lambda edge: edge <= value)), F.lit(1)), lambda part: F.coalesce(
            part * fine + F.least(F.greatest(F.floor(
                (value - F.get(b, part - 1)) / (F.get(b, part) - F.get(b, part - 1)) * fine),
                F.lit(0)), F.lit(fine - 1)), F.when(value.isNull(), F.lit(0)).otherwise(part * fine))))

"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.settings import shared_dir

# Sub-groups into which a group of rows is split while its rows are numbered.
SALTS = 16

# A sort key of a hashed item holds its hash's upper bits and, below them, its position.
POSITION = (1 << 26) - 1


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sort_keys(hashes: Column) -> Column:
    """Sorted keys of an array of 64-bit hashes: equal items meet, in order of position."""
    return F.sort_array(F.transform(hashes, lambda h, i: hash_of(h).bitwiseOR(i)))


def hash_of(key: Column) -> Column:
    return key.bitwiseAND(F.lit(~POSITION))


def position_of(key: Column) -> Column:
    return key.bitwiseAND(F.lit(POSITION)).cast("int")


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add the column ``name``: 0-based numbers within the rows of each ``group`` value.

    The group column must have a bounded number of values.  A group is split
    by the hash of its rows into ``SALTS`` parts that are numbered apart and
    then shifted by the sizes of the parts before them, so that one large
    group does not end in one task.  ``rows`` is read twice: store it first.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)))
    before = (Window.partitionBy(group).orderBy("_salt")
              .rowsBetween(Window.unboundedPreceding, -1))
    shifts = (salted.groupBy(group, "_salt").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_salt").alias("_part"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_salt").orderBy(*rows.columns)
    return (salted.withColumn("_number", F.row_number().over(inside) - 1)
            .join(F.broadcast(shifts), F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col("_salt") == F.col("_part")))
            .select(*rows.columns, (F.col("_number") + F.col("_shift")).alias(name)))


def placed(rows: DataFrame, group: str, plan: list[tuple], columns: str) -> DataFrame:
    """Give each row the entry of ``plan`` that covers its number within its group.

    ``plan`` holds tuples ``(group value, first number, last number, *values)``
    that cover every row once; ``columns`` is the DDL of the values.  The plan
    must be bounded by the number of groups, as it goes to every task.
    """
    schema = f"_group int, _first bigint, _last bigint, {columns}"
    entries = F.broadcast(rows.sparkSession.createDataFrame(plan, schema))
    return (numbered(rows, group, "_rank")
            .join(entries, (F.col(group) == F.col("_group"))
                  & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .drop("_group", "_last"))

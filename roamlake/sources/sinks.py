"""Partition-replacing writers.

Every stored table is a directory tree keyed by one period column
(``date=D`` or ``month=M``), optionally split further by ``event_type``.
A write replaces exactly the periods it is asked to write and never touches
any other period.  Periods in a requested range that end up with no rows are
overwritten with an empty result, so stale rows of an earlier run cannot
survive.  The period column lives only in the directory name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _dir_value(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.strftime("%Y-%m-%d")
    return str(value)


def replace_partition(df: DataFrame, root: str, column: str, value,
                      split_by: list[str] | None = None) -> str:
    """Replace the single period ``root/column=value`` with ``df``.

    ``df`` must hold only rows of that period; the period column is dropped
    before writing because the path carries it.
    """
    path = f"{root}/{column}={_dir_value(value)}"
    out = df.drop(column) if column in df.columns else df
    writer = out.write.mode("overwrite")
    if split_by:
        writer = writer.partitionBy(*split_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, root: str, column: str,
                       periods: Iterable, split_by: list[str] | None = None) -> None:
    """Replace every period in ``periods`` with the rows of ``df``.

    Uses dynamic partition overwrite, so periods outside ``periods`` are left
    as they are; requested periods without rows are emptied.  ``df`` is
    computed once: the write itself notes which periods have rows.
    """
    wanted = sorted(set(periods))
    if not wanted:
        return
    scoped = df.where(df[column].isin(wanted))
    written = Observation()
    # Rebalance on the period so each period is written by few tasks
    # (adaptive execution splits a very large period and merges small
    # ones) instead of every task writing a file for every period.
    (scoped.hint("rebalance", column).observe(written, F.collect_set(column).alias("periods"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column, *(split_by or []))
     .parquet(root))
    present = set(written.get.get("periods") or [])
    empty = df.limit(0).drop(column)
    for period in wanted:
        if period not in present:
            writer = empty.write.mode("overwrite")
            if split_by:
                writer = writer.partitionBy(*split_by)
            writer.parquet(f"{root}/{column}={_dir_value(period)}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise

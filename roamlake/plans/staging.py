"""Staging: copy raw delivery days unchanged into ``date=D/event_type=T``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.operators import slices
from roamlake.sources.events import read_staged_events
from roamlake.sources.sinks import replace_partition, replace_partitions


def stage_day(raw: DataFrame, day, staging_root: str) -> None:
    """Replace staged day ``day`` with the raw rows delivered that day.

    Rows are copied as they are, repeats and bad values included; a day
    without raw rows is left empty.  Other staged days are not touched.
    """
    d = slices.as_date(day)
    replace_partition(_staged_columns(slices.on_day(raw, d)), staging_root,
                      "date", d, split_by=["event_type"])


def stage_days(raw: DataFrame, first, last, staging_root: str) -> None:
    """Stage every delivery day from ``first`` to ``last`` in one write.

    Equal to staging each day in order: days in range replace their staged
    copy, days in range without raw rows are emptied, days outside the range
    are untouched.
    """
    days = slices.day_range(first, last)
    replace_partitions(_staged_columns(slices.between_days(raw, first, last)), staging_root, "date", days, split_by=["event_type"])


def _staged_columns(raw: DataFrame) -> DataFrame:
    return raw.select("event", "lat", "lon", "event_type", "date",
                      raw["event_type"].alias("given_type"))


def staged(spark: SparkSession, staging_root: str) -> DataFrame:
    return read_staged_events(spark, staging_root)

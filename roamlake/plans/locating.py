"""Locating: match each staged or raw message of a day to its nearest city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake import schemas
from roamlake.operators import slices
from roamlake.operators.locate import locate_messages
from roamlake.operators.normalize import messages
from roamlake.sources.sinks import replace_partition, replace_partitions


def located_for_days(events: DataFrame, cities: DataFrame, mode: str = "corrected",
                     city_only: bool = False) -> DataFrame:
    """Located messages of every delivery day present in ``events``."""
    return locate_messages(messages(events), cities, mode, city_only)


def locate_day(events: DataFrame, cities: DataFrame, day, located_root: str,
               mode: str = "corrected") -> None:
    """Replace located day ``day`` (split by event type) with that day's messages."""
    d = slices.as_date(day)
    day_rows = located_for_days(slices.on_day(events, d), cities, mode)
    replace_partition(day_rows, located_root, "date", d, split_by=["event_type"])


def locate_days(events: DataFrame, cities: DataFrame, first, last, located_root: str,
                mode: str = "corrected") -> None:
    """Locate every delivery day from ``first`` to ``last`` in one plan and write."""
    rows = located_for_days(slices.between_days(events, first, last), cities, mode)
    replace_partitions(rows, located_root, "date", slices.day_range(first, last),
                       split_by=["event_type"])


def read_located(spark: SparkSession, located_root: str) -> DataFrame:
    """The stored located messages, ``date`` and ``event_type`` from the paths."""
    return (spark.read.schema(schemas.LOCATED_MESSAGES)
            .option("basePath", located_root).parquet(located_root)
            .select(*[f.name for f in schemas.LOCATED_MESSAGES.fields]))


def store_located(spark: SparkSession, events: DataFrame, cities: DataFrame, first, last,
                  located_root: str, mode: str = "corrected") -> DataFrame:
    """Locate every delivery day from ``first`` to ``last`` into the located
    layer and return that stored range.

    Later steps that read the located messages several times (history,
    the day itself, first messages) then scan compact Parquet instead of
    parsing and matching the raw log again in every branch.
    """
    locate_days(events, cities, first, last, located_root, mode)
    return read_located(spark, located_root).where(
        F.col("date").between(F.lit(slices.as_date(first)), F.lit(slices.as_date(last))))

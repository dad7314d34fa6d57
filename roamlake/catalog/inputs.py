"""Input tables of a folder and the default run parameters derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.sources.events import read_cities, read_raw_events


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_events(spark, f"{folder}/geo_events.parquet")


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_events(spark, f"{folder}/geo_events_late.parquet")


def cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_cities(spark, f"{folder}/cities.parquet")


def delivery_span(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last delivery day of a log (one small aggregate)."""
    row = raw.agg(F.min("date"), F.max("date")).first()
    return row[0], row[1]


def report_day(raw: DataFrame) -> dt.date:
    """Default reporting day of the daily jobs: the latest delivery day."""
    return delivery_span(raw)[1]

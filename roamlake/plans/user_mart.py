"""The daily user mobility mart, for one day or a range of days in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake import schemas
from roamlake.operators import slices
from roamlake.operators.cities import valid_cities
from roamlake.operators.mobility import (home_as_of, home_city_literal, presence_streaks,
                                         user_mart, with_city_and_time)
from roamlake.plans.locating import store_located
from roamlake.settings import MIN_HOME_DAYS
from roamlake.sources.sinks import replace_partition, replace_partitions


def city_name_lookup(cities: DataFrame) -> DataFrame:
    """Valid city ID to stored name; a small, size-checked dimension."""
    return valid_cities(cities).groupBy("city_id").agg(F.min("city_name").alias("city_name"))


def user_mart_range(located: DataFrame, cities: DataFrame, first, last,
                    min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """User mart rows for every day from ``first`` to ``last``.

    ``located`` are corrected located messages of any days; those with a
    city and a time are used.  Each day's home city uses only days up to it:
    runs are found once over the history up to ``last`` and each is cut at
    the reporting day, which equals recomputing them day by day.
    """
    a, b = slices.as_date(first), slices.as_date(last)
    hist = with_city_and_time(located).where(F.col("date") <= F.lit(b))
    days = hist.where(F.col("date") >= F.lit(a))
    streaks = presence_streaks(hist, min_days)
    points = days.select("user_id", F.col("date").alias("as_of")).distinct()
    names = F.broadcast(city_name_lookup(cities)).withColumnRenamed("city_id", "home_city_id")
    homes = (home_as_of(points, streaks, min_days)
             .join(names, "home_city_id")
             .select("user_id", F.col("as_of").alias("date"),
                     F.col("city_name").alias("home_city")))
    return user_mart(days, homes)


def user_mart_literal(located_literal: DataFrame, cities: DataFrame, day,
                      min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """The legacy user mart of one day.

    Home comes from every stored day, later days included, with the
    smallest-run-key rule; no local time column.
    """
    d = slices.as_date(day)
    day_rows = located_literal.where(F.col("date") == F.lit(d))
    names = F.broadcast(city_name_lookup(cities)).withColumnRenamed("city_id", "home_city_id")
    homes = (home_city_literal(located_literal, min_days).join(names, "home_city_id")
             .select("user_id", F.lit(d).alias("date"), F.col("city_name").alias("home_city")))
    return user_mart(day_rows, homes, with_local_time=False)


def build_user_mart_literal(spark: SparkSession, events: DataFrame, cities: DataFrame, day,
                            root: str, located_root: str, min_days: int = MIN_HOME_DAYS) -> None:
    """Locate every day by the legacy rules, then store the legacy user mart of ``day``."""
    d = slices.as_date(day)
    first, last = events.agg(F.min("date"), F.max("date")).first()
    located = store_located(spark, events, cities, first, last, located_root, "literal")
    replace_partition(user_mart_literal(located, cities, d, min_days), root, "date", d)


def build_user_mart_days(spark: SparkSession, events: DataFrame, cities: DataFrame, first,
                         last, root: str, located_root: str,
                         min_days: int = MIN_HOME_DAYS) -> None:
    """Store the user mart of every day from ``first`` to ``last`` in one write,
    from the located layer of all days up to ``last``."""
    start = events.agg(F.min("date")).first()[0]
    located = store_located(spark, slices.up_to_day(events, last), cities, start, last,
                            located_root)
    write_user_mart_days(located, cities, first, last, root, min_days)


def write_user_mart_days(located: DataFrame, cities: DataFrame, first, last, root: str,
                         min_days: int = MIN_HOME_DAYS) -> None:
    """Store the user mart of ``first``..``last`` from stored located messages."""
    rows = user_mart_range(located, cities, first, last, min_days)
    replace_partitions(rows, root, "date", slices.day_range(first, last))


def read_user_mart(spark: SparkSession, root: str, literal: bool = False) -> DataFrame:
    cols = [f.name for f in schemas.USER_MART.fields]
    if literal:
        cols.remove("local_time")
    return (spark.read.schema(schemas.USER_MART).option("basePath", root).parquet(root)
            .select(*cols))

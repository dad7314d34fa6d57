"""Marts kept up to date from stored layers, so that a new day costs a day.

The lake keeps located messages, every user's first message and the presence
streaks as of the days reported.  A record beside each layer says which days it
covers and in which order they were written.  A run locates only the days that
the record lacks, and a day that is located again makes everything built on it
due again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlake import schemas
from roamlake.operators import slices
from roamlake.operators.mobility import user_mart, with_city_and_time
from roamlake.operators.zones import first_messages, month_of, zone_mart_with
from roamlake.plans.locating import located_for_days, read_located
from roamlake.plans.operations import (STREAK_STATE, Lake, advance_streaks, home_from_state,
                                       restage_late)
from roamlake.plans.staging import staged
from roamlake.plans.user_mart import city_name_lookup
from roamlake.settings import MIN_HOME_DAYS
from roamlake.sources.sinks import read_or_empty, replace_partition, replace_partitions

# ``written`` orders the entries of all records: a later one has a greater number.
RECORD = T.StructType([T.StructField("day", T.DateType()), T.StructField("written", T.LongType())])

FIRST_MESSAGES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("message_ts", T.TimestampNTZType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("before", T.DateType()),      # delivery day of the first message known until now
    T.StructField("moved", T.BooleanType()),    # whether this version changed the row
])


def recorded(spark: SparkSession, lake: Lake, layer: str) -> DataFrame:
    """The days that ``layer`` covers and when each was last written."""
    return (read_or_empty(spark, lake.progress(layer), RECORD)
            .groupBy("day").agg(F.max("written").alias("written")))


def record(spark: SparkSession, lake: Lake, layer: str, days: Iterable[dt.date], written: int) -> None:
    """Note that ``layer`` now covers ``days``; call it once they are stored."""
    rows = spark.createDataFrame([(day, written) for day in days], RECORD)
    rows.coalesce(1).write.mode("append").parquet(lake.progress(layer))


def _days(rows: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in rows.collect())


# --- located messages --------------------------------------------------------

def locate_listed(spark: SparkSession, events: DataFrame, cities: DataFrame, days: list[dt.date],
                  lake: Lake) -> None:
    """Locate the given delivery days in one plan, replace their stored copies and record them."""
    if days:
        rows = located_for_days(events.where(F.col("date").isin(days)), cities)
        replace_partitions(rows, lake.located, "date", days, split_by=["event_type"])
        record(spark, lake, "located", days, time.time_ns())


def locate_missing(spark: SparkSession, events: DataFrame, cities: DataFrame, lake: Lake) -> list[dt.date]:
    """Locate the delivery days of ``events`` that the stored layer lacks; returns them.

    Stored days are taken as they stand, also those without a message.
    """
    delivered = events.where(F.col("date").isNotNull()).select(F.col("date").alias("day")).distinct()
    missing = _days(delivered.join(recorded(spark, lake, "located"), "day", "left_anti"))
    locate_listed(spark, events, cities, missing, lake)
    return missing


# --- first messages and the zone mart ----------------------------------------

def merge_first_messages(spark: SparkSession, lake: Lake) -> tuple[DataFrame, set[dt.date]]:
    """Bring the table of users' first messages up to date with the located layer.

    Reads the table and the days located since it was last written, never the
    history.  Returns the table and the months that gain or lose new users.
    Each merge writes a new version; only recorded versions count, so a stopped
    merge is done again.  It only takes in earlier messages: start a new table
    after deleting messages or changing cities.
    """
    merges = recorded(spark, lake, "first_messages").withColumnRenamed("written", "merged")
    located = recorded(spark, lake, "located").join(merges, "day", "left")
    due = _days(located.where("merged is null or merged < written").select("day"))
    version = merges.agg(F.max("merged")).first()[0]
    known = read_or_empty(spark, f"{lake.first_messages}/version={version}", FIRST_MESSAGES)
    if not due:
        return known, set()
    version = time.time_ns()
    found = first_messages(read_located(spark, lake.located).where(F.col("date").isin(due)))
    both = (known.select(*found.columns, F.lit(True).alias("known"))
            .unionByName(found.withColumn("known", F.lit(False))))
    first = F.struct("message_ts", "city_id", "date")
    path = f"{lake.first_messages}/version={version}"
    (both.groupBy("user_id").agg(F.min(first).alias("now"), F.min(F.when(F.col("known"), first)).alias("old"))
     .select("user_id", "now.*", F.col("old.date").alias("before"),
             (~F.col("now").eqNullSafe(F.col("old"))).alias("moved"))
     .write.parquet(path))
    record(spark, lake, "first_messages", due, version)
    firsts = spark.read.schema(FIRST_MESSAGES).parquet(path)
    months = (firsts.where("moved").select(F.explode(F.array("date", "before")).alias("day"))
              .select(month_of("day").alias("month")).where("month is not null").distinct())
    return firsts, set(_days(months))


def in_months(rows: DataFrame, months: Iterable[dt.date]) -> DataFrame:
    """Rows delivered in the given months, as ranges of days that prune stored folders."""
    wanted = F.lit(False)
    for month in sorted(months):
        wanted = wanted | ((F.col("date") >= F.lit(month)) & (F.col("date") < F.lit(slices.next_month(month))))
    return rows.where(wanted)


def write_zone_mart(spark: SparkSession, events: DataFrame, firsts: DataFrame, months: Iterable[dt.date],
                    lake: Lake) -> None:
    """Replace the zone mart of ``months`` from the stored located messages."""
    located = in_months(read_located(spark, lake.located), months).where(F.col("city_id").isNotNull())
    rows = zone_mart_with(in_months(events, months), located, in_months(firsts, months))
    replace_partitions(rows, lake.zone_mart, "month", months)


def read_zone_mart(spark: SparkSession, lake: Lake) -> DataFrame:
    return (spark.read.schema(schemas.ZONE_MART).option("basePath", lake.zone_mart).parquet(lake.zone_mart)
            .select(*schemas.ZONE_MART.fieldNames()))


def build_zone_mart(spark: SparkSession, events: DataFrame, cities: DataFrame, months: Iterable[dt.date],
                    lake: Lake) -> list[dt.date]:
    """Build the zone mart of ``months``; returns the days that had to be located for it.

    Days of other months count too, as a new user has no earlier message
    anywhere.
    """
    found = locate_missing(spark, events, cities, lake)
    firsts, _ = merge_first_messages(spark, lake)
    write_zone_mart(spark, events, firsts, months, lake)
    return found


def refresh_zone_mart(spark: SparkSession, raw: DataFrame, late: DataFrame, cities: DataFrame,
                      lake: Lake) -> set[dt.date]:
    """Take in a late re-delivery and rewrite the months of the zone mart that it changes.

    Those are the months of the touched days and those in which a user was new
    until an earlier message arrived.  Returns the months rewritten.
    """
    days = restage_late(spark, raw, late, lake)
    log = staged(spark, lake.staging)
    locate_listed(spark, log, cities, days, lake)
    firsts, moved = merge_first_messages(spark, lake)
    months = {slices.month_start(day) for day in days} | moved
    write_zone_mart(spark, log, firsts, months, lake)
    return months


# --- presence streaks and the user mart ----------------------------------------

def carried_streaks(spark: SparkSession, lake: Lake, day: dt.date, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Presence streaks as of ``day``, carried on from the last stored state that still holds.

    A state holds unless a day up to its own was located after it.  Only the
    located days after it are read.
    """
    located = {r.day: r.written for r in recorded(spark, lake, "located").where(F.col("day") <= F.lit(day)).collect()}
    states = {r.day: r.written for r in recorded(spark, lake, "streaks").where(F.col("day") <= F.lit(day)).collect()}
    last = max((d for d, at in states.items() if all(w < at for e, w in located.items() if e <= d)), default=None)
    state = (spark.read.schema(STREAK_STATE).parquet(f"{lake.streaks}/through={last}/written={states[last]}")
             if last else spark.createDataFrame([], STREAK_STATE))
    days = [d for d in located if last is None or d > last]
    if not days:
        return state
    written = time.time_ns()
    new = with_city_and_time(read_located(spark, lake.located).where(F.col("date").isin(days)))
    path = f"{lake.streaks}/through={day}/written={written}"
    advance_streaks(state, new.select("user_id", "city_id", "date").distinct(), min_days).write.parquet(path)
    record(spark, lake, "streaks", [day], written)
    return spark.read.schema(STREAK_STATE).parquet(path)


def build_user_mart(spark: SparkSession, events: DataFrame, cities: DataFrame, day, lake: Lake,
                    min_days: int = MIN_HOME_DAYS) -> list[dt.date]:
    """Build the user mart of ``day``; returns the days that had to be located for it.

    Homes come from carried streaks, so a run for the next day reads that day,
    the last state and nothing else.
    """
    d = slices.as_date(day)
    found = locate_missing(spark, slices.up_to_day(events, d), cities, lake)
    names = city_name_lookup(cities).withColumnRenamed("city_id", "home_city_id")
    homes = (home_from_state(carried_streaks(spark, lake, d, min_days), min_days).join(names, "home_city_id")
             .select("user_id", F.lit(d).alias("date"), F.col("city_name").alias("home_city")))
    located = with_city_and_time(read_located(spark, lake.located).where(F.col("date") == F.lit(d)))
    replace_partition(user_mart(located, homes), lake.user_mart, "date", d)
    return found

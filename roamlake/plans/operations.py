"""Operational runs: the daily chain, late re-deliveries, resumable
backfills and incrementally maintained tables.

Every run writes whole partitions with replace semantics, so rerunning any
of them with the same inputs leaves the same stored tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlake import schemas
from roamlake.operators import slices
from roamlake.operators.mobility import with_city_and_time
from roamlake.plans.locating import locate_day, locate_days, read_located
from roamlake.plans.recommend import (read_recommendations, recommendations,
                                      write_recommendations_day)
from roamlake.plans.staging import stage_day, stage_days, staged
from roamlake.plans.user_mart import (read_user_mart, user_mart_range,
                                      write_user_mart_days)
from roamlake.settings import MIN_HOME_DAYS, RADIUS_KM
from roamlake.sources.sinks import read_or_empty, replace_partition


class Lake:
    """Folder layout of the stored layers under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def staging(self) -> str:
        return f"{self.root}/staged_events"

    @property
    def located(self) -> str:
        return f"{self.root}/located_messages"

    @property
    def user_mart(self) -> str:
        return f"{self.root}/user_mart"

    @property
    def zone_mart(self) -> str:
        return f"{self.root}/zone_mart"

    @property
    def first_messages(self) -> str:
        return f"{self.root}/first_messages"

    @property
    def streaks(self) -> str:
        return f"{self.root}/streaks"

    @property
    def recommendations(self) -> str:
        return f"{self.root}/recommendations"

    def progress(self, job: str) -> str:
        return f"{self.root}/_progress/{job}"


# --- the daily chain -------------------------------------------------------

def run_day(spark: SparkSession, raw: DataFrame, cities: DataFrame, day, lake: Lake,
            min_days: int = MIN_HOME_DAYS, radius_km: float = RADIUS_KM) -> DataFrame:
    """Stage, locate, build the user mart and recommendations for ``day``.

    Each step reads what the previous one stored.  Returns one row per
    table with the rows it holds for the day.
    """
    d = slices.as_date(day)
    stage_day(raw, d, lake.staging)
    staged_rows = staged(spark, lake.staging)
    locate_day(slices.on_day(staged_rows, d), cities, d, lake.located)
    located = read_located(spark, lake.located).where(F.col("date") <= F.lit(d))
    rows = user_mart_range(located, cities, d, d, min_days)
    replace_partition(rows, lake.user_mart, "date", d)
    recs = recommendations(staged_rows, cities, d, d, radius_km)
    write_recommendations_day(recs, lake.recommendations, d)
    return table_counts(spark, lake, d)


def table_counts(spark: SparkSession, lake: Lake, day) -> DataFrame:
    """Rows each stored table holds for ``day``."""
    d = slices.as_date(day)
    parts = [
        ("staged_events", staged(spark, lake.staging).where(F.col("date") == F.lit(d))),
        ("located_messages", read_located(spark, lake.located).where(F.col("date") == F.lit(d))),
        ("user_mart", read_user_mart(spark, lake.user_mart).where(F.col("date") == F.lit(d))),
        ("recommendations", read_recommendations(spark, lake.recommendations)
         .where(F.col("processed_dttm") == F.lit(d))),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(d).alias("partition_day"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# --- late re-deliveries ----------------------------------------------------

def delivery_id(late: DataFrame) -> str:
    """An ID made from the rows of a re-delivery, in whatever order they come.

    The same delivery has the same ID again, and another one has its own even
    if it arrives under the same file name.
    """
    row = F.to_json(F.struct("event", "event_type", "lat", "lon", "date"))
    sums = [F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    found = late.agg(F.count(F.lit(1)).cast("string"), *sums).first()
    return hashlib.sha1(":".join(str(v) for v in found).encode()).hexdigest()[:16]


def land_late_delivery(late: DataFrame, lake: Lake, batch: str) -> None:
    """Store a re-delivery under ``landing/batch=<id>/date=D``; a rerun with
    the same batch replaces it rather than adding the rows twice."""
    (late.select("event", "event_type", "lat", "lon", "date")
     .write.mode("overwrite").partitionBy("date")
     .parquet(f"{lake.landing}/batch={batch}"))


def raw_log(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    """The raw log: the first delivery plus every landed re-delivery."""
    landed = (spark.read.schema(T.StructType(schemas.RAW_EVENTS.fields + [
        T.StructField("batch", T.StringType())]))
        .option("basePath", lake.landing).parquet(lake.landing))
    return raw.unionByName(landed.drop("batch"))


def touched_days(late: DataFrame) -> list[dt.date]:
    """Delivery days of a re-delivery (at most one row per day)."""
    return sorted(r[0] for r in late.select("date").distinct().collect())


def restage_late(spark: SparkSession, raw: DataFrame, late: DataFrame, lake: Lake) -> list[dt.date]:
    """Land a re-delivery and restage exactly the days it touches."""
    land_late_delivery(late, lake, delivery_id(late))
    days = touched_days(late)
    log = raw_log(spark, raw, lake)
    for first, last in _spans(days):
        stage_days(log, first, last, lake.staging)
    return days


def _spans(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Consecutive runs of days, so each run is one write."""
    out = []
    for d in days:
        if out and d == out[-1][1] + dt.timedelta(days=1):
            out[-1] = (out[-1][0], d)
        else:
            out.append((d, d))
    return out


def refresh_after_late(spark: SparkSession, raw: DataFrame, late: DataFrame,
                       cities: DataFrame, lake: Lake,
                       min_days: int = MIN_HOME_DAYS) -> tuple[dt.date, dt.date]:
    """Restage and relocate the touched days, then rebuild the user mart from
    the earliest touched day to the last delivered day."""
    days = restage_late(spark, raw, late, lake)
    staged_rows = staged(spark, lake.staging)
    for first, last in _spans(days):
        locate_days(staged_rows, cities, first, last, lake.located)
    last_day = staged_rows.agg(F.max("date")).first()[0]
    located = read_located(spark, lake.located)
    write_user_mart_days(located, cities, days[0], last_day, lake.user_mart, min_days)
    return days[0], last_day


# --- resumable backfill ----------------------------------------------------

_PROGRESS = T.StructType([T.StructField("day", T.DateType()),
                          T.StructField("run", T.StringType())])


def completed_days(spark: SparkSession, path: str, run: str) -> set[dt.date]:
    done = read_or_empty(spark, path, _PROGRESS)
    return {r[0] for r in done.where(F.col("run") == run).select("day").distinct().collect()}


def user_mart_backfill_resumable(spark: SparkSession, located: DataFrame, cities: DataFrame,
                                 first, last, lake: Lake, batch_days: int = 7,
                                 max_batches: int | None = None,
                                 min_days: int = MIN_HOME_DAYS) -> list[dt.date]:
    """Build the user mart for ``first``..``last`` in batches of days, recording
    each finished batch, so a stopped run restarts where it stopped.

    Days already recorded for this range are skipped; any other day in range
    is rewritten whole, which also replaces a partly written day.
    ``max_batches`` bounds the work of one call.  Returns the days still
    pending.
    """
    run = f"{slices.as_date(first)}..{slices.as_date(last)}"
    path = lake.progress("user_mart")
    done = completed_days(spark, path, run)
    pending = [d for d in slices.day_range(first, last) if d not in done]
    batches = [pending[i:i + batch_days] for i in range(0, len(pending), batch_days)]
    for n, batch in enumerate(batches):
        if max_batches is not None and n >= max_batches:
            break
        for a, b in _spans(batch):
            write_user_mart_days(located, cities, a, b, lake.user_mart, min_days)
        marks = spark.createDataFrame([(d, run) for d in batch], _PROGRESS)
        marks.coalesce(1).write.mode("append").parquet(path)
        pending = [d for d in pending if d not in set(batch)]
    return pending


# --- incrementally merged latest city --------------------------------------

def latest_city(located: DataFrame) -> DataFrame:
    """Latest timed message with a city per user: time, city, delivery day.

    Ties on time go to the higher city ID.
    """
    lm = with_city_and_time(located)
    best = F.max(F.struct("message_ts", "city_id", "city_name", "date")).alias("b")
    return (lm.groupBy("user_id").agg(best)
            .select("user_id", F.col("b.message_ts").alias("last_message_ts"),
                    F.col("b.city_id").alias("city_id"), F.col("b.city_name").alias("city_name"),
                    F.col("b.date").alias("last_seen_day")))


def merge_latest_city(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by ``user_id``: a row is replaced only by a later message
    (ties to the higher city ID)."""
    both = table.unionByName(updates)
    best = F.max(F.struct("last_message_ts", "city_id", "city_name", "last_seen_day")).alias("b")
    return (both.groupBy("user_id").agg(best)
            .select("user_id", "b.last_message_ts", "b.city_id", "b.city_name",
                    "b.last_seen_day"))


LATEST_CITY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("last_message_ts", T.TimestampNTZType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("last_seen_day", T.DateType()),
])


def upsert_latest_city(spark: SparkSession, located: DataFrame, days: list[dt.date],
                       table_root: str, days_per_merge: int = 1) -> DataFrame:
    """Merge located messages into the latest-city table in delivery order.

    Each merge writes a new version of the table (``version=N``); the last
    version is the table.  Returns the final table.
    """
    current = spark.createDataFrame([], LATEST_CITY)
    for n, i in enumerate(range(0, len(days), days_per_merge)):
        chunk = days[i:i + days_per_merge]
        upd = latest_city(located.where(F.col("date").isin(chunk)))
        merged = merge_latest_city(current, upd)
        path = f"{table_root}/version={n:06d}"
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.schema(LATEST_CITY).parquet(path)
    return current


# --- incrementally carried presence streaks --------------------------------

STREAK_STATE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])


def advance_streaks(state: DataFrame, new_days: DataFrame,
                    min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Carry presence runs forward over newly processed days.

    ``state`` holds runs ``user_id, city_id, start_date, end_date`` of the
    days processed so far; ``new_days`` the distinct ``user_id, city_id,
    date`` of later days.  Runs of the new days are merged with adjacent
    stored runs.  The new state keeps runs of at least ``min_days`` days
    (they can be a home) and each user-city's latest run (it may still
    grow); shorter closed runs can never matter again and are dropped.
    """
    order = Window.partitionBy("user_id", "city_id").orderBy("date")
    fresh = (new_days.withColumn("_k", F.date_sub("date", F.row_number().over(order)))
             .groupBy("user_id", "city_id", "_k")
             .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
             .drop("_k"))
    runs = state.select(*STREAK_STATE.fieldNames()).unionByName(fresh)
    by_start = Window.partitionBy("user_id", "city_id").orderBy("start_date", "end_date")
    prev_end = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col("start_date") > F.date_add(prev_end, 1)), 1) \
        .otherwise(0)
    grouped = (runs.withColumn("_open", opens)
               .withColumn("_g", F.sum("_open").over(by_start))
               .groupBy("user_id", "city_id", "_g")
               .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")))
    latest = F.max("end_date").over(Window.partitionBy("user_id", "city_id"))
    days = F.datediff("end_date", "start_date") + 1
    return (grouped.withColumn("_latest", latest)
            .where((days >= min_days) | (F.col("end_date") == F.col("_latest")))
            .select(*STREAK_STATE.fieldNames()))


def home_from_state(state: DataFrame, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Home city from carried runs: latest end, then longer, then lower city."""
    days = (F.datediff("end_date", "start_date") + 1).alias("days")
    pick = F.max(F.struct(F.col("end_date").alias("end"), days,
                          (-F.col("city_id")).alias("neg"), F.col("city_id").alias("city_id"),
                          F.col("start_date").alias("start"))).alias("h")
    return (state.where(F.datediff("end_date", "start_date") + 1 >= min_days)
            .groupBy("user_id").agg(pick)
            .select("user_id", F.col("h.city_id").alias("home_city_id"),
                    F.col("h.start").alias("streak_start"), F.col("h.end").alias("streak_end")))


def stored_state_days(spark: SparkSession, root: str) -> list[dt.date]:
    df = read_or_empty(spark, root, T.StructType(STREAK_STATE.fields + [T.StructField("through", T.DateType())]))
    return sorted(r[0] for r in df.select("through").distinct().collect())


def carry_streaks(spark: SparkSession, located: DataFrame, first, through, root: str,
                  block_days: int = 1, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Process days up to ``through`` in order, storing the state after each
    block of ``block_days`` days under ``through=D``; resumes from the last
    stored day not after ``through``.  Returns the state after ``through``.
    """
    d_end = slices.as_date(through)
    stored = [d for d in stored_state_days(spark, root) if d <= d_end]
    if stored:
        last = stored[-1]
        state = spark.read.schema(STREAK_STATE).parquet(f"{root}/through={last}")
        start = last + dt.timedelta(days=1)
    else:
        state = spark.createDataFrame([], STREAK_STATE)
        start = slices.as_date(first)
    presence = with_city_and_time(located).select("user_id", "city_id", "date").distinct()
    days = slices.day_range(start, d_end) if start <= d_end else []
    for i in range(0, len(days), block_days):
        block = days[i:i + block_days]
        new = presence.where(F.col("date").between(F.lit(block[0]), F.lit(block[-1])))
        state = advance_streaks(state, new, min_days)
        path = f"{root}/through={block[-1]}"
        state.write.mode("overwrite").parquet(path)
        state = spark.read.schema(STREAK_STATE).parquet(path)
    return state

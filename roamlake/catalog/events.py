"""Jobs over the raw log: staging, slices, flattening, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.catalog import inputs
from roamlake.catalog.sqlparts import EVENT_TIME, LAST_DAY, MESSAGE_TIME, parse_id
from roamlake.operators import slices
from roamlake.operators.normalize import event_actors, messages, normalize_events
from roamlake.plans.staging import stage_day, stage_days, staged
from roamlake.settings import fresh_workspace
from roamlake.sources.events import flatten_payload

FLAT = ("event.message_id AS message_id, event.message_from AS message_from, "
        "event.message_to AS message_to, event.message_ts AS message_ts, "
        "event.datetime AS datetime, event.message AS message, "
        "event.channel_id AS channel_id, event.tags AS tags, "
        "event.reaction_from AS reaction_from, event.reaction_type AS reaction_type, "
        "event.user AS \"user\", event.subscription_channel AS subscription_channel, "
        "event_type, lat, lon, date")


def stage_events_day(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Stage one delivery day (default: the latest) and return the staged rows."""
    raw = inputs.events(spark, folder)
    d = slices.as_date(day) if day else inputs.report_day(raw)
    root = fresh_workspace(spark, "staged")
    stage_day(raw, d, root)
    return flatten_payload(slices.on_day(staged(spark, root), d))


STAGED_DAY_SQL = f"SELECT {FLAT} FROM geo_events WHERE date = {LAST_DAY}"


def stage_events_backfill(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """Stage every delivery day of the log's span in one write; return the range."""
    raw = inputs.events(spark, folder)
    a, b = inputs.delivery_span(raw)
    a, b = slices.as_date(first or a), slices.as_date(last or b)
    root = fresh_workspace(spark, "staged")
    stage_days(raw, a, b, root)
    return flatten_payload(slices.between_days(staged(spark, root), a, b))


STAGED_ALL_SQL = f"SELECT {FLAT} FROM geo_events"


def events_day_slice(spark: SparkSession, folder: str, day=None,
                     types=("message",)) -> DataFrame:
    """Raw events of the given types delivered on one day (default: latest day)."""
    raw = inputs.events(spark, folder)
    d = slices.as_date(day) if day else inputs.report_day(raw)
    return flatten_payload(slices.of_types(slices.on_day(raw, d), types))


DAY_SLICE_SQL = (f"SELECT {FLAT} FROM geo_events WHERE date = {LAST_DAY} "
                 "AND event_type IN ('message')")


def events_month_slice(spark: SparkSession, folder: str, any_day=None) -> DataFrame:
    """Raw events delivered in the month of ``any_day`` (default: the latest month)."""
    raw = inputs.events(spark, folder)
    d = slices.as_date(any_day) if any_day else inputs.report_day(raw)
    return flatten_payload(slices.in_month(raw, d))


MONTH_SLICE_SQL = (f"SELECT {FLAT} FROM geo_events WHERE date_trunc('month', date) = "
                   f"date_trunc('month', {LAST_DAY})")


def events_history_slice(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Raw events delivered on or before ``day`` (default: the middle of the span)."""
    raw = inputs.events(spark, folder)
    if day is None:
        a, b = inputs.delivery_span(raw)
        day = a + (b - a) / 2
    return flatten_payload(slices.up_to_day(raw, day))


HISTORY_SLICE_SQL = (f"SELECT {FLAT} FROM geo_events WHERE date <= "
                     "(SELECT min(date) + CAST((max(date) - min(date)) // 2 AS INTEGER) FROM geo_events)")


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw row, stored by delivery day and returned.

    Rows are compared on every column; Spark's grouping treats nulls as
    equal and NaN as equal to NaN.  The distinct is a hash aggregate that
    combines repeats map-side before the shuffle.
    """
    raw = inputs.events(spark, folder)
    root = fresh_workspace(spark, "deduped")
    distinct = flatten_payload(raw).distinct()
    distinct.write.mode("overwrite").partitionBy("date").parquet(root)
    back = spark.read.schema(distinct.schema).parquet(root)
    return back.select(*distinct.columns)


DEDUPE_SQL = f"SELECT DISTINCT {FLAT} FROM geo_events"


def normalize_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw event flattened into typed actor, time, position and channel."""
    return normalize_events(inputs.events(spark, folder))


NORMALIZE_EVENTS_SQL = f"""
SELECT event_type,
  CASE event_type WHEN 'message' THEN event.message_from
                  WHEN 'reaction' THEN {parse_id('event.reaction_from')}
                  WHEN 'subscription' THEN {parse_id('event.user')} END AS actor_id,
  {EVENT_TIME} AS event_time, lat, lon, date, event.message_id AS message_id,
  event.message_to AS recipient_id,
  CASE event_type WHEN 'message' THEN event.channel_id
                  WHEN 'subscription' THEN event.subscription_channel END AS channel_id,
  event.reaction_type AS reaction_type, event.message AS message_text
FROM geo_events"""


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message rows of every day as sender, UTC time and position in radians."""
    return (messages(inputs.events(spark, folder))
            .withColumn("event_type", F.lit("message")))


NORMALIZE_MESSAGES_SQL = f"""
SELECT event.message_from AS user_id, {MESSAGE_TIME} AS message_ts,
       radians(lat) AS lat_rad, radians(lon) AS lon_rad, date, 'message' AS event_type
FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL"""


def day_message_positions(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Messages of one day (default: latest) as sender, time and radians."""
    raw = inputs.events(spark, folder)
    d = slices.as_date(day) if day else inputs.report_day(raw)
    return (messages(slices.on_day(raw, d))
            .select("user_id", "message_ts", F.col("lat_rad").alias("latitude_rad"),
                    F.col("lon_rad").alias("longitude_rad"), "date"))


DAY_POSITIONS_SQL = f"""
SELECT event.message_from AS user_id, {MESSAGE_TIME} AS message_ts,
       radians(lat) AS latitude_rad, radians(lon) AS longitude_rad, date
FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL
  AND date = {LAST_DAY}"""


def resolve_event_actors(spark: SparkSession, folder: str) -> DataFrame:
    """The acting user of each reaction and subscription."""
    return event_actors(inputs.events(spark, folder))


ACTORS_SQL = f"""
SELECT date, event_type,
       coalesce({parse_id('event.user')}, {parse_id('event.reaction_from')}) AS user_id
FROM geo_events WHERE event_type IN ('reaction', 'subscription')"""

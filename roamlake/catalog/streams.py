"""Streaming jobs run over the staged copy of a folder's log.

Each job stages the log, runs its stream until everything available is
processed, then starts it again from its checkpoint (which must find
nothing new), and returns what the stream stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlake import schemas
from roamlake.catalog import inputs
from roamlake.catalog.events import DEDUPE_SQL
from roamlake.catalog.operations import CURRENT_CITY_UPSERT_SQL
from roamlake.catalog.sqlparts import LOCATED
from roamlake.catalog.zones import ZONE_DAU_SQL
from roamlake.functions.timezones import hour_of
from roamlake.plans.operations import Lake
from roamlake.plans.staging import stage_days
from roamlake.settings import fresh_workspace
from roamlake.streaming.jobs import (stream_dedup, stream_latest_city, stream_locate,
                                     stream_zone_counts)


def _staged_lake(spark, folder):
    raw = inputs.events(spark, folder)
    first, last = inputs.delivery_span(raw)
    lake = Lake(fresh_workspace(spark, "stream"))
    stage_days(raw, first, last, lake.staging)
    return lake


def stream_locate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Locate messages continuously as staged files land; return what was appended."""
    lake = _staged_lake(spark, folder)
    cities = inputs.cities(spark, folder)
    out, ckpt = f"{lake.root}/located_stream", f"{lake.root}/_checkpoints/locate"
    for _ in range(2):
        stream_locate(spark, lake.staging, cities, out, ckpt)
    return (spark.read.schema(schemas.LOCATED_MESSAGES).option("basePath", out).parquet(out)
            .select(*schemas.LOCATED_MESSAGES.fieldNames()))


STREAM_LOCATE_SQL = f"""
WITH {LOCATED}
SELECT user_id, message_ts, city_name, timezone, city_id, date, event_type FROM located"""


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Pass each distinct raw row on once from the stream; return the output."""
    lake = _staged_lake(spark, folder)
    out, ckpt = f"{lake.root}/deduped_stream", f"{lake.root}/_checkpoints/dedup"
    for _ in range(2):
        stream_dedup(spark, lake.staging, out, ckpt)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.EVENT_PAYLOAD.fields]
                          + [f for f in schemas.RAW_EVENTS.fields if f.name != "event"])
    return (spark.read.schema(schema).option("basePath", out).parquet(out)
            .select(*schema.fieldNames()))


STREAM_DEDUP_SQL = DEDUPE_SQL


def stream_user_current_city(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each user's latest city from the stream as a keyed table."""
    lake = _staged_lake(spark, folder)
    cities = inputs.cities(spark, folder)
    log, ckpt = f"{lake.root}/latest_city_log", f"{lake.root}/_checkpoints/latest_city"
    result = None
    for _ in range(2):
        result = stream_latest_city(spark, lake.staging, cities, log, ckpt)
    return result


STREAM_CURRENT_CITY_SQL = CURRENT_CITY_UPSERT_SQL


def stream_zone_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly messages and distinct senders per zone by event time, from the stream."""
    lake = _staged_lake(spark, folder)
    cities = inputs.cities(spark, folder)
    log, ckpt = f"{lake.root}/zone_hourly_log", f"{lake.root}/_checkpoints/zone_hourly"
    keys = {"zone_id": F.col("city_id"),
            "window_start": hour_of("message_ts")}
    schema = [T.StructField("zone_id", T.IntegerType()),
              T.StructField("window_start", T.TimestampNTZType())]
    result = None
    for _ in range(2):
        result = stream_zone_counts(spark, lake.staging, cities, keys, schema, log, ckpt)
    return result.where(F.col("window_start").isNotNull())


STREAM_ZONE_HOURLY_SQL = f"""
WITH {LOCATED}
SELECT city_id AS zone_id, date_trunc('hour', message_ts) AS window_start,
       count(*) AS messages, count(DISTINCT user_id) AS senders
FROM located WHERE city_id IS NOT NULL AND message_ts IS NOT NULL GROUP BY ALL"""


def stream_zone_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct senders and messages per zone and delivery day, from the stream."""
    lake = _staged_lake(spark, folder)
    cities = inputs.cities(spark, folder)
    log, ckpt = f"{lake.root}/zone_daily_log", f"{lake.root}/_checkpoints/zone_daily"
    keys = {"zone_id": F.col("city_id"), "date": F.col("date")}
    schema = [T.StructField("zone_id", T.IntegerType()), T.StructField("date", T.DateType())]
    result = None
    for _ in range(2):
        result = stream_zone_counts(spark, lake.staging, cities, keys, schema, log, ckpt)
    return result.select("zone_id", "date", F.col("senders").alias("active_users"), "messages")


STREAM_ZONE_DAU_SQL = ZONE_DAU_SQL

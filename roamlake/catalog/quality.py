"""Jobs that validate inputs and audit loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.catalog import inputs
from roamlake.catalog.events import FLAT
from roamlake.catalog.sqlparts import EVENT_TIME, parse_id
from roamlake.operators.quality import (REASON_CODES, arrival_lag, quality_by_day,
                                        volume_by_day_type)
from roamlake.plans.validation import store_validated_events
from roamlake.settings import fresh_workspace
from roamlake.sources.events import flatten_payload


def validate_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw log into clean and quarantined rows; store both with the
    counts per reason and return the quarantined rows with their reasons."""
    quarantined, _ = store_validated_events(spark, inputs.events(spark, folder),
                                            fresh_workspace(spark, "validated"))
    return flatten_payload(quarantined, "reasons")


_FLAGS = f"""
f AS (
  SELECT *,
    coalesce(event_type NOT IN ('message', 'reaction', 'subscription'), true) AS bad_type,
    CASE event_type WHEN 'message' THEN event.message_from IS NULL
                    WHEN 'reaction' THEN {parse_id('event.reaction_from')} IS NULL
                    WHEN 'subscription' THEN {parse_id('event.user')} IS NULL
                    ELSE false END AS no_actor,
    {EVENT_TIME} IS NULL AS bad_time,
    coalesce(lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR abs(lat) > 90
             OR abs(lon) > 180, true) AS bad_position,
    coalesce(event_type = 'subscription' AND event.subscription_channel IS NULL, false) AS no_channel
  FROM geo_events)"""

VALIDATE_RAW_SQL = f"""
WITH {_FLAGS},
r AS (SELECT *, list_filter([CASE WHEN bad_type THEN 'bad_type' END,
                             CASE WHEN no_actor THEN 'no_actor' END,
                             CASE WHEN bad_time THEN 'bad_time' END,
                             CASE WHEN bad_position THEN 'bad_position' END,
                             CASE WHEN no_channel THEN 'no_channel' END], lambda x: x IS NOT NULL)
             AS reasons FROM f)
SELECT {FLAT}, reasons FROM r WHERE len(reasons) > 0"""


def data_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delivery day breaking each validation rule, and clean rows."""
    return quality_by_day(inputs.events(spark, folder)).select(
        "date", "rows", *REASON_CODES, "clean_rows")


DATA_QUALITY_SQL = f"""
WITH {_FLAGS}
SELECT date, count(*) AS rows, count(*) FILTER (WHERE bad_type) AS bad_type,
  count(*) FILTER (WHERE no_actor) AS no_actor, count(*) FILTER (WHERE bad_time) AS bad_time,
  count(*) FILTER (WHERE bad_position) AS bad_position,
  count(*) FILTER (WHERE no_channel) AS no_channel,
  count(*) FILTER (WHERE NOT (bad_type OR no_actor OR bad_time OR bad_position OR no_channel))
    AS clean_rows
FROM f GROUP BY date"""


def event_volume_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and late rows per delivery day and event type."""
    return volume_by_day_type(inputs.events(spark, folder)).select(
        "date", "event_type", "rows", "distinct_rows", "late_rows")


EVENT_VOLUME_SQL = f"""
WITH t AS (SELECT *, coalesce(CAST({EVENT_TIME} AS DATE) < date, false) AS late FROM geo_events),
d AS (SELECT date, event_type, count(*) AS distinct_rows
      FROM (SELECT DISTINCT {FLAT} FROM geo_events) GROUP BY ALL)
SELECT t.date, t.event_type, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) FILTER (WHERE late) AS late_rows
FROM t JOIN d USING (date, event_type) GROUP BY t.date, t.event_type"""


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delivery day and days of lag behind their own event time."""
    return arrival_lag(inputs.events(spark, folder))


LATE_LAG_SQL = f"""
WITH t AS (SELECT date, CAST(date - CAST({EVENT_TIME} AS DATE) AS INTEGER) AS lag_days
           FROM geo_events)
SELECT date, lag_days, count(*) AS rows FROM t WHERE lag_days IS NOT NULL GROUP BY ALL"""

"""Jobs of the zone activity mart and per-zone reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlake import schemas
from roamlake.catalog import inputs
from roamlake.catalog.sqlparts import ACTORS, LAST_DAY, LOCATED, LOCATED_LITERAL, local_time
from roamlake.functions.timezones import local_wall_time
from roamlake.operators import slices
from roamlake.operators.mobility import with_city_and_time
from roamlake.operators.zones import (attributed_counts, daily_actor_counts, message_counts,
                                      new_user_counts, with_periods, zone_mart,
                                      zone_mart_literal)
from roamlake.plans.layers import (build_zone_mart, locate_missing, merge_first_messages,
                                   read_zone_mart, refresh_zone_mart)
from roamlake.plans.locating import located_for_days, store_located
from roamlake.plans.operations import Lake
from roamlake.plans.staging import stage_days, staged
from roamlake.settings import fresh_workspace
from roamlake.sources.sinks import replace_partition, replace_partitions


def _month(spark, folder, any_day):
    raw = inputs.events(spark, folder)
    d = slices.as_date(any_day) if any_day else inputs.report_day(raw)
    return raw, slices.month_start(d)


def zone_mart_rows(spark: SparkSession, raw: DataFrame, cities: DataFrame, first_month,
                   last_month, located_root: str) -> DataFrame:
    """Zone mart rows of every month from ``first_month`` to ``last_month``.

    All days are located once into ``located_root``; the mart reads that
    layer for the months' messages and for users' first-ever messages.
    """
    a = slices.month_start(first_month)
    b = slices.next_month(last_month)
    in_range = raw.where((F.col("date") >= F.lit(a)) & (F.col("date") < F.lit(b)))
    first, last = inputs.delivery_span(raw)
    history = store_located(spark, raw, cities, first, last, located_root).where(
        F.col("city_id").isNotNull())
    located = history.where((F.col("date") >= F.lit(a)) & (F.col("date") < F.lit(b)))
    return zone_mart(in_range, located, history)


def _read_zone_mart(spark, root):
    return (spark.read.schema(schemas.ZONE_MART).option("basePath", root).parquet(root)
            .select(*[f.name for f in schemas.ZONE_MART.fields]))


def zone_mart_month(spark: SparkSession, folder: str, any_day=None) -> DataFrame:
    """Build and store the zone mart of one month (default: the latest month)."""
    raw, m = _month(spark, folder, any_day)
    root = fresh_workspace(spark, "zone_mart")
    rows = zone_mart_rows(spark, raw, inputs.cities(spark, folder), m, m,
                          f"{root}/located_messages")
    replace_partition(rows, f"{root}/zone_mart", "month", m)
    return _read_zone_mart(spark, f"{root}/zone_mart").where(F.col("month") == F.lit(m))


def zone_mart_month_literal(spark: SparkSession, folder: str, any_day=None) -> DataFrame:
    """The legacy zone mart of one month: squared reaction counts,
    month-local new users, message-only weeks dropped."""
    raw, m = _month(spark, folder, any_day)
    month_raw = slices.in_month(raw, m)
    root = fresh_workspace(spark, "zone_mart")
    located = store_located(spark, month_raw, inputs.cities(spark, folder), m,
                            slices.next_month(m) - dt.timedelta(days=1),
                            f"{root}/located_messages", "literal")
    rows = zone_mart_literal(month_raw, located)
    replace_partition(rows, f"{root}/zone_mart", "month", m)
    return _read_zone_mart(spark, f"{root}/zone_mart").where(F.col("month") == F.lit(m))


def zone_mart_backfill(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """Build the zone mart of every month of the span in one plan and store it."""
    raw = inputs.events(spark, folder)
    a, b = inputs.delivery_span(raw)
    months = slices.month_range(first or a, last or b)
    root = fresh_workspace(spark, "zone_mart")
    rows = zone_mart_rows(spark, raw, inputs.cities(spark, folder), months[0], months[-1],
                          f"{root}/located_messages")
    replace_partitions(rows, f"{root}/zone_mart", "month", months)
    return _read_zone_mart(spark, f"{root}/zone_mart").where(F.col("month").isin(months))


def zone_mart_from_located(spark: SparkSession, folder: str, any_day=None, root: str | None = None) -> DataFrame:
    """The zone mart of one month (default: the latest) from the stored layers under ``root``.

    Days that the located layer lacks are located and added first.  Without a
    ``root`` the layers start empty in a fresh folder.
    """
    raw, m = _month(spark, folder, any_day)
    lake = Lake(root or fresh_workspace(spark, "lake"))
    build_zone_mart(spark, raw, inputs.cities(spark, folder), [m], lake)
    return read_zone_mart(spark, lake).where(F.col("month") == F.lit(m))


def refresh_zone_mart_after_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zone mart of all months, take in the late re-delivery and
    rewrite the months that it changes; return the whole mart."""
    raw, cities = inputs.events(spark, folder), inputs.cities(spark, folder)
    lake = Lake(fresh_workspace(spark, "lake"))
    first, last = inputs.delivery_span(raw)
    stage_days(raw, first, last, lake.staging)
    build_zone_mart(spark, staged(spark, lake.staging), cities, slices.month_range(first, last), lake)
    refresh_zone_mart(spark, raw, inputs.late_events(spark, folder), cities, lake)
    return read_zone_mart(spark, lake)


_PERIODS = "CAST(date_trunc('month', date) AS DATE) AS month, CAST(date_trunc('week', date) AS DATE) AS week"
_M = f"CAST(date_trunc('month', {LAST_DAY}) AS DATE)"

_ZONE_PARTS = f"""
lc AS (SELECT *, {_PERIODS} FROM located WHERE city_id IS NOT NULL),
mm AS (SELECT * FROM lc WHERE month {{months}}),
msgs AS (SELECT city_id AS zone_id, month, week, count(*) AS week_message
         FROM mm GROUP BY ALL),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY message_ts, city_id)
                 AS rn FROM lc WHERE message_ts IS NOT NULL) WHERE rn = 1),
users AS (SELECT city_id AS zone_id, month, week, count(*) AS week_user
          FROM firsts WHERE month {{months}} GROUP BY ALL),
lastz AS (
  SELECT date, user_id, city_id AS zone_id FROM (
    SELECT *, row_number() OVER (PARTITION BY date, user_id
              ORDER BY message_ts DESC, city_id DESC) AS rn
    FROM mm WHERE message_ts IS NOT NULL) WHERE rn = 1),
{ACTORS},
att AS (
  SELECT z.zone_id, CAST(date_trunc('month', a.date) AS DATE) AS month,
         CAST(date_trunc('week', a.date) AS DATE) AS week,
         count(*) FILTER (WHERE a.event_type = 'reaction') AS week_reaction,
         count(*) FILTER (WHERE a.event_type = 'subscription') AS week_subscription
  FROM acts a JOIN lastz z ON a.date = z.date AND a.user_id = z.user_id
  GROUP BY ALL)"""

_MART_SELECT = """
SELECT zone_id, week, month,
  CAST(sum(week_reaction) OVER z AS BIGINT) AS month_reaction, week_reaction,
  CAST(sum(week_subscription) OVER z AS BIGINT) AS month_subscription, week_subscription,
  CAST(sum(week_message) OVER z AS BIGINT) AS month_message, week_message,
  CAST(sum(week_user) OVER z AS BIGINT) AS month_user, week_user
FROM j {where} WINDOW z AS (PARTITION BY zone_id, month)"""

ZONE_MART_SQL = f"""
WITH {LOCATED}, {_ZONE_PARTS.format(months='= ' + _M)},
j AS (
  SELECT m.zone_id, m.week, m.month, coalesce(a.week_reaction, 0) AS week_reaction,
         coalesce(a.week_subscription, 0) AS week_subscription, m.week_message,
         coalesce(u.week_user, 0) AS week_user
  FROM msgs m LEFT JOIN att a USING (zone_id, month, week)
  LEFT JOIN users u USING (zone_id, month, week))
{_MART_SELECT.format(where='')}"""

ZONE_MART_BACKFILL_SQL = ZONE_MART_SQL.replace("month = " + _M, "month IS NOT NULL")

REFRESHED_ZONE_MART_SQL = ZONE_MART_BACKFILL_SQL.replace(
    "FROM geo_events", "FROM (SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_late)")

ZONE_MART_LITERAL_SQL = f"""
WITH {LOCATED_LITERAL},
mm AS (SELECT *, {_PERIODS} FROM located_lit
       WHERE CAST(date_trunc('month', date) AS DATE) = {_M}),
{ACTORS},
n AS (SELECT date, user_id,
             count(*) FILTER (WHERE event_type = 'reaction') AS r,
             count(*) FILTER (WHERE event_type = 'subscription') AS s
      FROM acts WHERE user_id IS NOT NULL GROUP BY ALL),
m AS (SELECT date, user_id, city_id AS zone_id, month, week, count(*) AS m FROM mm GROUP BY ALL),
gain AS (SELECT zone_id, month, week, sum(r * r * m) AS week_reaction,
                sum(s * s * m) AS week_subscription
         FROM n JOIN m USING (date, user_id) GROUP BY ALL),
msgs AS (SELECT city_id AS zone_id, month, week, count(*) AS week_message FROM mm GROUP BY ALL),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, month
                 ORDER BY message_ts NULLS FIRST, city_id) AS rn FROM mm) WHERE rn = 1),
users AS (SELECT city_id AS zone_id, month, week, count(*) AS week_user FROM firsts GROUP BY ALL),
j AS (
  SELECT m.zone_id, m.week, m.month, CAST(coalesce(g.week_reaction, 0) AS BIGINT) AS week_reaction,
         CAST(coalesce(g.week_subscription, 0) AS BIGINT) AS week_subscription, m.week_message,
         coalesce(u.week_user, 0) AS week_user
  FROM msgs m LEFT JOIN gain g USING (zone_id, month, week)
  LEFT JOIN users u USING (zone_id, month, week)),
k AS ({_MART_SELECT.format(where='')})
SELECT * FROM k WHERE week_reaction + week_subscription > 0"""


def daily_user_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reactions and subscriptions per user and delivery day."""
    return daily_actor_counts(inputs.events(spark, folder)).select(
        "date", "user_id", "reactions", "subscriptions")


DAILY_EVENT_COUNTS_SQL = f"""
WITH {ACTORS}
SELECT date, user_id, count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions
FROM acts WHERE user_id IS NOT NULL GROUP BY date, user_id"""


def zone_reaction_subscription_counts(spark: SparkSession, folder: str, any_day=None) -> DataFrame:
    """Reactions and subscriptions per zone and week of a month, each attributed
    to where its actor last messaged that day."""
    raw, m = _month(spark, folder, any_day)
    month_raw = slices.in_month(raw, m)
    located = located_for_days(month_raw, inputs.cities(spark, folder), city_only=True)
    att = attributed_counts(month_raw, located)
    zm = Window.partitionBy("zone_id", "month")
    return att.select("zone_id", "week", "month", "week_reaction",
                      F.sum("week_reaction").over(zm).alias("month_reaction"),
                      "week_subscription",
                      F.sum("week_subscription").over(zm).alias("month_subscription"))


ZONE_REACTIONS_SQL = f"""
WITH {LOCATED}, {_ZONE_PARTS.format(months='= ' + _M)}
SELECT zone_id, week, month, week_reaction,
       CAST(sum(week_reaction) OVER z AS BIGINT) AS month_reaction, week_subscription,
       CAST(sum(week_subscription) OVER z AS BIGINT) AS month_subscription
FROM att WINDOW z AS (PARTITION BY zone_id, month)"""


def zone_message_counts(spark: SparkSession, folder: str, any_day=None) -> DataFrame:
    """Located messages per zone by week and by month, for one month."""
    raw, m = _month(spark, folder, any_day)
    located = located_for_days(slices.in_month(raw, m), inputs.cities(spark, folder),
                               city_only=True)
    zm = Window.partitionBy("zone_id", "month")
    return message_counts(located).select(
        "zone_id", "week", "month", "week_message",
        F.sum("week_message").over(zm).alias("month_message"))


ZONE_MESSAGES_SQL = f"""
WITH {LOCATED}, {_ZONE_PARTS.format(months='= ' + _M)}
SELECT zone_id, week, month, week_message,
       CAST(sum(week_message) OVER (PARTITION BY zone_id, month) AS BIGINT) AS month_message
FROM msgs"""


def zone_new_users(spark: SparkSession, folder: str, any_day=None, root: str | None = None) -> DataFrame:
    """Users whose first-ever message fell in each zone and week of a month.

    Reads the table of first messages under ``root``, brought up to date with
    the days that it lacks; without a ``root`` it starts empty in a fresh folder.
    """
    raw, m = _month(spark, folder, any_day)
    lake = Lake(root or fresh_workspace(spark, "lake"))
    locate_missing(spark, raw, inputs.cities(spark, folder), lake)
    firsts, _ = merge_first_messages(spark, lake)
    zm = Window.partitionBy("zone_id", "month")
    return (new_user_counts(slices.in_month(firsts, m))
            .select("zone_id", "week", "month", "week_user",
                    F.sum("week_user").over(zm).alias("month_user")))


ZONE_NEW_USERS_SQL = f"""
WITH {LOCATED}, {_ZONE_PARTS.format(months='= ' + _M)}
SELECT zone_id, week, month, week_user,
       CAST(sum(week_user) OVER (PARTITION BY zone_id, month) AS BIGINT) AS month_user
FROM users"""


def zone_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct senders and messages per zone and delivery day."""
    located = located_for_days(inputs.events(spark, folder), inputs.cities(spark, folder),
                               city_only=True)
    return (located.groupBy(F.col("city_id").alias("zone_id"), "date")
            .agg(F.countDistinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("messages")))


ZONE_DAU_SQL = f"""
WITH {LOCATED}
SELECT city_id AS zone_id, date, count(DISTINCT user_id) AS active_users, count(*) AS messages
FROM located WHERE city_id IS NOT NULL GROUP BY ALL"""


def zone_hourly_local_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct senders per zone and local hour of day."""
    located = with_city_and_time(located_for_days(
        inputs.events(spark, folder), inputs.cities(spark, folder), city_only=True))
    hour = F.hour(local_wall_time(F.col("message_ts"), F.col("timezone"))).cast("int")
    return (located.groupBy(F.col("city_id").alias("zone_id"), hour.alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("user_id").alias("senders")))


ZONE_HOURLY_SQL = f"""
WITH {LOCATED}
SELECT city_id AS zone_id, CAST(hour({local_time('message_ts', 'timezone')}) AS INTEGER) AS local_hour,
       count(*) AS messages, count(DISTINCT user_id) AS senders
FROM located WHERE city_id IS NOT NULL AND message_ts IS NOT NULL GROUP BY ALL"""


def zone_reaction_rate_month(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed reactions per located message, per zone and month, all months."""
    raw = inputs.events(spark, folder)
    a, b = inputs.delivery_span(raw)
    mart = zone_mart_rows(spark, raw, inputs.cities(spark, folder), a, b,
                          f"{fresh_workspace(spark, 'zone_rate')}/located_messages")
    return (mart.select("zone_id", "month", F.col("month_message").alias("messages"),
                        F.col("month_reaction").alias("reactions")).distinct()
            .withColumn("reaction_rate", F.col("reactions") / F.col("messages")))


ZONE_REACTION_RATE_SQL = f"""
WITH b AS ({ZONE_MART_BACKFILL_SQL})
SELECT DISTINCT zone_id, month, month_message AS messages, month_reaction AS reactions,
       CAST(month_reaction AS DOUBLE) / month_message AS reaction_rate FROM b"""


def zone_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's whole-week message count against the week before."""
    located = located_for_days(inputs.events(spark, folder), inputs.cities(spark, folder),
                               city_only=True)
    weekly = (with_periods(located).groupBy(F.col("city_id").alias("zone_id"), "week")
              .agg(F.count(F.lit(1)).alias("messages")))
    prev = weekly.select("zone_id", F.date_add("week", 7).alias("week"),
                         F.col("messages").alias("prev_messages"))
    return (weekly.join(prev, ["zone_id", "week"], "left").fillna(0, ["prev_messages"])
            .withColumn("change", F.when(F.col("prev_messages") != 0,
                        (F.col("messages") - F.col("prev_messages")) / F.col("prev_messages")))
            .select("zone_id", "week", "messages", "prev_messages", "change"))


ZONE_WOW_SQL = f"""
WITH {LOCATED},
w AS (SELECT city_id AS zone_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS messages
      FROM located WHERE city_id IS NOT NULL GROUP BY ALL)
SELECT a.zone_id, a.week, a.messages, coalesce(p.messages, 0) AS prev_messages,
       CASE WHEN coalesce(p.messages, 0) <> 0
            THEN (a.messages - p.messages) / CAST(p.messages AS DOUBLE) END AS change
FROM w a LEFT JOIN w p ON p.zone_id = a.zone_id AND p.week = a.week - 7"""

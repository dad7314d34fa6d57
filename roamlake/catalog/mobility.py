"""Jobs of the user mobility mart and reports on where users are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlake.catalog import inputs
from roamlake.catalog.sqlparts import LAST_DAY, LOCATED, MESSAGE_TIME, km, local_time
from roamlake.functions.geo import great_circle_km, valid_position
from roamlake.operators import slices
from roamlake.operators.mobility import (current_city, home_as_of, home_city,
                                         presence_streaks, travel_route,
                                         with_city_and_time)
from roamlake.operators.normalize import messages
from roamlake.plans.layers import build_user_mart
from roamlake.plans.locating import located_for_days
from roamlake.plans.operations import Lake
from roamlake.plans.user_mart import (build_user_mart_days, build_user_mart_literal,
                                      city_name_lookup, read_user_mart)
from roamlake.settings import MIN_HOME_DAYS, fresh_workspace


def _located_ct(spark, folder, last_day=None):
    """Corrected located messages with a city and a time, up to ``last_day``."""
    raw = inputs.events(spark, folder)
    if last_day is not None:
        raw = slices.up_to_day(raw, last_day)
    return with_city_and_time(
        located_for_days(raw, inputs.cities(spark, folder), city_only=True))


def _day(spark, folder, day):
    return slices.as_date(day) if day else inputs.report_day(inputs.events(spark, folder))


# Located messages with a city and a time, delivered up to the latest day.
_LM = f"""{LOCATED},
lm AS (SELECT * FROM located WHERE city_id IS NOT NULL AND message_ts IS NOT NULL)"""

_RUNS = """
pdays{s} AS (SELECT DISTINCT user_id, city_id, date FROM lm WHERE date <= {d}),
runs{s} AS (
  SELECT user_id, city_id, min(date) AS start_date, max(date) AS end_date,
         CAST(count(*) AS INTEGER) AS days
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, city_id ORDER BY date)
                              AS INTEGER) AS k FROM pdays{s})
  GROUP BY user_id, city_id, k HAVING count(*) >= {min_days}),
home{s} AS (
  SELECT user_id, city_id AS home_city_id, start_date AS streak_start, end_date AS streak_end
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                  ORDER BY end_date DESC, days DESC, city_id) AS rn FROM runs{s})
  WHERE rn = 1),
names{s} AS (SELECT city_id, min(city_name) AS city_name FROM vc GROUP BY city_id)"""


def _runs(d=LAST_DAY, min_days=MIN_HOME_DAYS, s=""):
    return _RUNS.format(d=d, min_days=min_days, s=s)


_CUR = """
cur AS (
  SELECT user_id, date, message_ts, city_id, city_name AS act_city, timezone FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date
              ORDER BY message_ts DESC NULLS LAST, city_id DESC) AS rn FROM dm) WHERE rn = 1),
chg AS (
  SELECT *, lag(city_id) OVER (PARTITION BY user_id, date ORDER BY message_ts NULLS FIRST, city_id)
            AS prev FROM dm),
route AS (
  SELECT user_id, date,
         list(city_name ORDER BY message_ts NULLS FIRST, city_id) AS travel_array,
         CAST(count(*) AS INTEGER) AS travel_count
  FROM chg WHERE prev IS NULL OR prev <> city_id GROUP BY user_id, date)"""


def current_city_day(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Each active user's latest located message of a day (default: latest day)."""
    d = _day(spark, folder, day)
    located = _located_ct(spark, folder, d).where(F.col("date") == F.lit(d))
    return current_city(located).select(
        "user_id", "date", "message_ts", "city_id", "act_city", "timezone", "local_time")


CURRENT_CITY_SQL = f"""
WITH {_LM},
dm AS (SELECT * FROM lm WHERE date = {LAST_DAY}),
{_CUR}
SELECT user_id, date, message_ts, city_id, act_city, timezone,
       {local_time('message_ts', 'timezone')} AS local_time FROM cur"""


def travel_route_day(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Each active user's route through cities on a day (default: latest day)."""
    d = _day(spark, folder, day)
    located = _located_ct(spark, folder, d).where(F.col("date") == F.lit(d))
    return travel_route(located)


TRAVEL_ROUTE_SQL = f"""
WITH {_LM},
dm AS (SELECT * FROM lm WHERE date = {LAST_DAY}),
{_CUR}
SELECT user_id, date, travel_array, travel_count FROM route"""


def presence_streaks_job(spark: SparkSession, folder: str, day=None,
                         min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days in one city, up to a day."""
    d = _day(spark, folder, day)
    return presence_streaks(_located_ct(spark, folder, d), min_days).select(
        "user_id", "city_id", "start_date", "end_date", "days")


PRESENCE_STREAKS_SQL = f"""
WITH {_LM}, {_runs()}
SELECT user_id, city_id, start_date, end_date, days FROM runs"""


def home_city_job(spark: SparkSession, folder: str, day=None,
                  min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Each user's home city as of a day: the most recently ended long streak."""
    d = _day(spark, folder, day)
    names = F.broadcast(city_name_lookup(inputs.cities(spark, folder)))
    homes = home_city(_located_ct(spark, folder, d), d, min_days)
    return (homes.join(names.withColumnRenamed("city_id", "home_city_id"), "home_city_id")
            .select("user_id", "home_city_id", F.col("city_name").alias("home_city"),
                    "streak_start", "streak_end"))


HOME_CITY_SQL = f"""
WITH {_LM}, {_runs()}
SELECT h.user_id, h.home_city_id, n.city_name AS home_city, h.streak_start, h.streak_end
FROM home h JOIN names n ON n.city_id = h.home_city_id"""


def user_mart_day(spark: SparkSession, folder: str, day=None, root: str | None = None) -> DataFrame:
    """Build and store the user mart of one day (default: the latest day).

    With a ``root`` that holds the layers of earlier runs, only the days that
    they lack are read.
    """
    d = _day(spark, folder, day)
    lake = Lake(root or fresh_workspace(spark, "lake"))
    build_user_mart(spark, inputs.events(spark, folder), inputs.cities(spark, folder), d, lake)
    return read_user_mart(spark, lake.user_mart).where(F.col("date") == F.lit(d))


def user_mart_day_literal(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The legacy user mart of one day: home from all stored days, no local time."""
    raw = inputs.events(spark, folder)
    d = slices.as_date(day) if day else inputs.report_day(raw)
    root = fresh_workspace(spark, "user_mart")
    build_user_mart_literal(spark, raw, inputs.cities(spark, folder), d, f"{root}/user_mart",
                            f"{root}/located_messages")
    return read_user_mart(spark, f"{root}/user_mart", literal=True).where(F.col("date") == F.lit(d))


USER_MART_SQL = f"""
WITH {_LM}, {_runs()},
dm AS (SELECT * FROM lm WHERE date = {LAST_DAY}),
{_CUR}
SELECT c.user_id, c.act_city, r.travel_array, r.travel_count, c.date,
       n.city_name AS home_city, {local_time('c.message_ts', 'c.timezone')} AS local_time
FROM cur c JOIN route r USING (user_id, date)
LEFT JOIN home h USING (user_id) LEFT JOIN names n ON n.city_id = h.home_city_id"""


def user_mart_backfill(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """Build the user mart of every day of the span in one plan and store it."""
    raw = inputs.events(spark, folder)
    a, b = inputs.delivery_span(raw)
    a, b = slices.as_date(first or a), slices.as_date(last or b)
    root = fresh_workspace(spark, "user_mart")
    build_user_mart_days(spark, raw, inputs.cities(spark, folder), a, b, f"{root}/user_mart",
                         f"{root}/located_messages")
    return read_user_mart(spark, f"{root}/user_mart").where(
        F.col("date").between(F.lit(a), F.lit(b)))


def user_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last located message of each user, active days and messages."""
    lm = _located_ct(spark, folder)
    return (lm.groupBy("user_id")
            .agg(F.min(F.struct("message_ts", "city_id")).alias("f"),
                 F.max(F.struct("message_ts", "city_id")).alias("l"),
                 F.countDistinct("date").alias("active_days"),
                 F.count(F.lit(1)).alias("message_count"))
            .select("user_id", F.col("f.message_ts").alias("first_ts"),
                    F.col("f.city_id").alias("first_city_id"),
                    F.col("l.message_ts").alias("last_ts"),
                    F.col("l.city_id").alias("last_city_id"),
                    "active_days", "message_count"))


FIRST_LAST_SQL = f"""
WITH {_LM}
SELECT user_id,
  min(message_ts) AS first_ts,
  min_by(city_id, (message_ts, city_id)) AS first_city_id,
  max(message_ts) AS last_ts,
  max_by(city_id, (message_ts, city_id)) AS last_city_id,
  count(DISTINCT date) AS active_days, count(*) AS message_count
FROM lm GROUP BY user_id"""


def user_city_dwell_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days and messages of each user in each city over the whole log."""
    lm = _located_ct(spark, folder)
    return (lm.groupBy("user_id", "city_id")
            .agg(F.countDistinct("date").alias("active_days"),
                 F.count(F.lit(1)).alias("message_count"),
                 F.min("date").alias("first_day"), F.max("date").alias("last_day")))


DWELL_SQL = f"""
WITH {_LM}
SELECT user_id, city_id, count(DISTINCT date) AS active_days, count(*) AS message_count,
       min(date) AS first_day, max(date) AS last_day
FROM lm GROUP BY user_id, city_id"""


def user_daily_travel_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance each user covered per delivery day along their timed messages."""
    m = messages(inputs.events(spark, folder)).where(
        F.col("message_ts").isNotNull() & valid_position(F.col("lat_rad"), F.col("lon_rad")))
    order = Window.partitionBy("user_id", "date").orderBy("message_ts", "lat_rad", "lon_rad")
    step = great_circle_km(F.lag("lat_rad").over(order), F.lag("lon_rad").over(order),
                           F.col("lat_rad"), F.col("lon_rad"))
    return (m.withColumn("_step", step)
            .groupBy("user_id", "date")
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.coalesce(F.sum("_step"), F.lit(0.0)).alias("distance_km")))


TRAVEL_DISTANCE_SQL = f"""
WITH m AS (
  SELECT event.message_from AS user_id, date, radians(lat) AS la, radians(lon) AS lo,
         {MESSAGE_TIME} AS message_ts
  FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
t AS (SELECT * FROM m WHERE message_ts IS NOT NULL),
s AS (SELECT *, lag(la) OVER w AS pla, lag(lo) OVER w AS plo FROM t
      WINDOW w AS (PARTITION BY user_id, date ORDER BY message_ts, la, lo))
SELECT user_id, date, count(*) AS message_count,
       coalesce(sum(CASE WHEN pla IS NOT NULL THEN {km('pla', 'plo', 'la', 'lo')} END), 0.0)
         AS distance_km
FROM s GROUP BY user_id, date"""


def top_travellers_month(spark: SparkSession, folder: str, any_day=None, k: int = 100) -> DataFrame:
    """The ``k`` users who visited the most distinct cities in a month.

    A top-k: each task keeps its best ``k`` before the merge, so no single
    task sees all users.
    """
    raw = inputs.events(spark, folder)
    d = slices.as_date(any_day) if any_day else inputs.report_day(raw)
    located = located_for_days(slices.in_month(raw, d), inputs.cities(spark, folder),
                               city_only=True)
    per_user = (located.groupBy("user_id")
                .agg(F.countDistinct("city_id").alias("city_count"),
                     F.count(F.lit(1)).alias("message_count")))
    top = per_user.orderBy(F.desc("city_count"), F.asc("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("city_count"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "city_count", "message_count")


TOP_TRAVELLERS_SQL = f"""
WITH {LOCATED},
m AS (SELECT * FROM located WHERE city_id IS NOT NULL
      AND date_trunc('month', date) = date_trunc('month', {LAST_DAY})),
u AS (SELECT user_id, count(DISTINCT city_id) AS city_count, count(*) AS message_count
      FROM m GROUP BY user_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY city_count DESC, user_id) AS INTEGER) AS rank,
         user_id, city_count, message_count FROM u) WHERE rank <= 100"""


def home_city_changes(spark: SparkSession, folder: str, before=None, after=None,
                      min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Users whose home city differs between two days (default: a month apart,
    ending on the latest day)."""
    raw = inputs.events(spark, folder)
    last = inputs.report_day(raw)
    d2 = slices.as_date(after) if after else last
    d1 = slices.as_date(before) if before else d2 - dt.timedelta(days=30)
    lm = _located_ct(spark, folder, d2)
    h1 = home_city(lm, d1, min_days).select("user_id", F.col("home_city_id").alias("home_before_id"))
    h2 = home_city(lm, d2, min_days).select("user_id", F.col("home_city_id").alias("home_after_id"))
    return h1.join(h2, "user_id").where(F.col("home_before_id") != F.col("home_after_id"))



HOME_CHANGES_SQL = f"""
WITH {_LM},
{_runs(d=LAST_DAY + ' - 30', s='1')},
{_runs()}
SELECT a.user_id, a.home_city_id AS home_before_id, b.home_city_id AS home_after_id
FROM home1 a JOIN home b USING (user_id) WHERE a.home_city_id <> b.home_city_id"""


def home_city_history(spark: SparkSession, folder: str, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Periods during which each user's reported home city stayed the same.

    Home changes only on days where a run first reaches ``min_days`` or the
    day after a run ends, so homes are evaluated at those change points
    only, never for every user and day.
    """
    raw = inputs.events(spark, folder)
    a, b = inputs.delivery_span(raw)
    lm = _located_ct(spark, folder, b)
    streaks = presence_streaks(lm, min_days)
    points = (streaks.select("user_id", F.explode(F.array(
        F.date_add("start_date", min_days - 1), F.date_add("end_date", 1))).alias("as_of"))
        .where(F.col("as_of") <= F.lit(b)).distinct())
    homes = home_as_of(points, streaks, min_days)
    order = Window.partitionBy("user_id").orderBy("as_of")
    marked = (homes.withColumn("_prev", F.lag("home_city_id").over(order))
              .withColumn("_next_point", F.lead("as_of").over(order)))
    changes = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("home_city_id")))
    order2 = Window.partitionBy("user_id").orderBy("as_of")
    return (changes
            .withColumn("_next_change", F.lead("as_of").over(order2))
            .select("user_id", "home_city_id", F.col("as_of").alias("valid_from"),
                    F.coalesce(F.date_sub("_next_change", 1), F.lit(b)).alias("valid_to")))


HOME_HISTORY_SQL = f"""
WITH RECURSIVE {_LM},
span AS (SELECT min(date) AS a, max(date) AS b FROM geo_events),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
pdays AS (SELECT DISTINCT user_id, city_id, date FROM lm),
runs AS (
  SELECT user_id, city_id, min(date) AS start_date, max(date) AS end_date
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, city_id ORDER BY date)
                              AS INTEGER) AS k FROM pdays)
  GROUP BY user_id, city_id, k HAVING count(*) >= {MIN_HOME_DAYS}),
cut AS (
  SELECT r.user_id, r.city_id, days.d, least(r.end_date, days.d) AS e,
         least(r.end_date, days.d) - r.start_date + 1 AS n
  FROM runs r JOIN days ON r.start_date + {MIN_HOME_DAYS - 1} <= days.d),
home AS (
  SELECT user_id, d, city_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, d ORDER BY e DESC, n DESC, city_id) AS rn
    FROM cut) WHERE rn = 1),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY user_id, city_id ORDER BY d) AS INTEGER)
              AS k FROM home)
SELECT user_id, city_id AS home_city_id, min(d) AS valid_from, max(d) AS valid_to
FROM g GROUP BY user_id, city_id, k"""


def user_mart_range_sql(first: str, last: str, log: str = "geo_events") -> str:
    """DuckDB statement of the user mart for every day from ``first`` to
    ``last`` (SQL date expressions) over the raw log ``log``."""
    body = f"""
WITH {_LM},
span AS (SELECT @FIRST@ AS a, @LAST@ AS b),
dm AS (SELECT * FROM lm WHERE date BETWEEN (SELECT a FROM span) AND (SELECT b FROM span)),
{_CUR},
pdays AS (SELECT DISTINCT user_id, city_id, date FROM lm WHERE date <= (SELECT b FROM span)),
runs AS (
  SELECT user_id, city_id, min(date) AS start_date, max(date) AS end_date
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, city_id ORDER BY date)
                              AS INTEGER) AS k FROM pdays)
  GROUP BY user_id, city_id, k HAVING count(*) >= {MIN_HOME_DAYS}),
pts AS (SELECT DISTINCT user_id, date AS d FROM dm),
cut AS (
  SELECT p.user_id, p.d, r.city_id, least(r.end_date, p.d) AS e,
         least(r.end_date, p.d) - r.start_date + 1 AS n
  FROM pts p JOIN runs r ON r.user_id = p.user_id AND r.start_date + {MIN_HOME_DAYS - 1} <= p.d),
home AS (
  SELECT user_id, d, city_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, d ORDER BY e DESC, n DESC, city_id) AS rn
    FROM cut) WHERE rn = 1),
names AS (SELECT city_id, min(city_name) AS city_name FROM vc GROUP BY city_id)
SELECT c.user_id, c.act_city, r.travel_array, r.travel_count, c.date,
       n.city_name AS home_city, {local_time('c.message_ts', 'c.timezone')} AS local_time
FROM cur c JOIN route r USING (user_id, date)
LEFT JOIN home h ON h.user_id = c.user_id AND h.d = c.date
LEFT JOIN names n ON n.city_id = h.city_id"""
    if log != "geo_events":
        body = body.replace("FROM geo_events", f"FROM {log}")
    return body.replace("@FIRST@", first).replace("@LAST@", last)


USER_MART_BACKFILL_SQL = user_mart_range_sql("(SELECT min(date) FROM geo_events)",
                                             "(SELECT max(date) FROM geo_events)")

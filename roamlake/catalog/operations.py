"""Operational jobs: the daily chain, late re-deliveries and incrementally
maintained tables, each run inside a fresh folder of the shared directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.catalog import inputs
from roamlake.catalog.events import FLAT
from roamlake.catalog.mobility import HOME_CITY_SQL, USER_MART_SQL, _LM, user_mart_range_sql
from roamlake.catalog.social import RECOMMEND_DAY_SQL
from roamlake.catalog.locating import LOCATE_DAY_SQL
from roamlake.catalog.sqlparts import LAST_DAY
from roamlake.operators import slices
from roamlake.plans.locating import locate_days, store_located
from roamlake.plans.operations import (Lake, carry_streaks, home_from_state,
                                       refresh_after_late, restage_late, run_day,
                                       upsert_latest_city)
from roamlake.plans.staging import stage_days, staged
from roamlake.plans.user_mart import city_name_lookup, read_user_mart
from roamlake.settings import MIN_HOME_DAYS, fresh_workspace
from roamlake.sources.events import flatten_payload


def daily_run(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Run the daily chain for one day (default: the latest) on top of the
    earlier days' stored layers, twice, and report what each table holds."""
    raw = inputs.events(spark, folder)
    cities = inputs.cities(spark, folder)
    first, last = inputs.delivery_span(raw)
    d = slices.as_date(day) if day else last
    lake = Lake(fresh_workspace(spark, "lake"))
    if first < d:
        before = d - dt.timedelta(days=1)
        stage_days(raw, first, before, lake.staging)
        locate_days(staged(spark, lake.staging), cities, first, before, lake.located)
    run_day(spark, raw, cities, d, lake)
    return run_day(spark, raw, cities, d, lake)


def _count_sql(name: str, sql: str) -> str:
    return (f"SELECT '{name}' AS table_name, {LAST_DAY} AS partition_day, "
            f"count(*) AS row_count FROM ({sql})")


DAILY_RUN_SQL = " UNION ALL ".join([
    _count_sql("staged_events", f"SELECT * FROM geo_events WHERE date = {LAST_DAY}"),
    _count_sql("located_messages", LOCATE_DAY_SQL),
    _count_sql("user_mart", USER_MART_SQL),
    _count_sql("recommendations", RECOMMEND_DAY_SQL),
])


def restage_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the log, take in the late re-delivery twice, and return the
    whole staging layer afterwards."""
    raw = inputs.events(spark, folder)
    late = inputs.late_events(spark, folder)
    first, last = inputs.delivery_span(raw)
    lake = Lake(fresh_workspace(spark, "lake"))
    stage_days(raw, first, last, lake.staging)
    restage_late(spark, raw, late, lake)
    restage_late(spark, raw, late, lake)
    return flatten_payload(staged(spark, lake.staging))


RESTAGE_LATE_SQL = (f"SELECT {FLAT} FROM geo_events UNION ALL "
                    f"SELECT {FLAT} FROM geo_events_late")


def refresh_user_mart_after_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored layers, take in the late re-delivery and rebuild the
    user mart from its earliest day on; return the rebuilt days."""
    raw = inputs.events(spark, folder)
    late = inputs.late_events(spark, folder)
    cities = inputs.cities(spark, folder)
    first, last = inputs.delivery_span(raw)
    lake = Lake(fresh_workspace(spark, "lake"))
    stage_days(raw, first, last, lake.staging)
    locate_days(staged(spark, lake.staging), cities, first, last, lake.located)
    a, b = refresh_after_late(spark, raw, late, cities, lake)
    return read_user_mart(spark, lake.user_mart).where(F.col("date").between(F.lit(a), F.lit(b)))


_BOTH = "(SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_late)"
REFRESH_USER_MART_SQL = user_mart_range_sql(
    "(SELECT min(date) FROM geo_events_late)",
    "(SELECT max(date) FROM (SELECT date FROM geo_events UNION ALL SELECT date FROM geo_events_late))",
    log=_BOTH)


def current_city_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge located messages into a latest-city table, one delivery day after
    the other; return the final table."""
    raw = inputs.events(spark, folder)
    first, last = inputs.delivery_span(raw)
    root = fresh_workspace(spark, "latest_city")
    located = store_located(spark, raw, inputs.cities(spark, folder), first, last, f"{root}/located")
    return upsert_latest_city(spark, located, slices.day_range(first, last), f"{root}/table")


CURRENT_CITY_UPSERT_SQL = f"""
WITH {_LM}
SELECT user_id, message_ts AS last_message_ts, city_id, city_name, date AS last_seen_day
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                ORDER BY message_ts DESC, city_id DESC, date DESC) AS rn FROM lm)
WHERE rn = 1"""


def home_city_incremental(spark: SparkSession, folder: str, day=None,
                          min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Carry presence streaks forward day by day and give the home city as of
    a day (default: the latest).  The state is stored after every day."""
    raw = inputs.events(spark, folder)
    cities = inputs.cities(spark, folder)
    first, last = inputs.delivery_span(raw)
    d = slices.as_date(day) if day else last
    root = fresh_workspace(spark, "streak_state")
    located = store_located(spark, raw, cities, first, d, f"{root}/located")
    state = carry_streaks(spark, located, first, d, f"{root}/state", min_days=min_days)
    names = F.broadcast(city_name_lookup(cities)).withColumnRenamed("city_id", "home_city_id")
    return (home_from_state(state, min_days).join(names, "home_city_id")
            .select("user_id", "home_city_id", F.col("city_name").alias("home_city"),
                    "streak_start", "streak_end"))


HOME_CITY_INCREMENTAL_SQL = HOME_CITY_SQL

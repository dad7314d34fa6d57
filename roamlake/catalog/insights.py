"""Approximate summaries and learned zones and homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.catalog import inputs
from roamlake.catalog.sqlparts import LAST_DAY, LOCATED
from roamlake.operators import slices
from roamlake.operators.cities import valid_cities
from roamlake.operators.learning import (city_share_features, home_city_model,
                                         position_clusters, predict_home)
from roamlake.operators.mobility import home_city, with_city_and_time
from roamlake.operators.normalize import messages
from roamlake.operators.sketches import (distinct_users_per_zone_month, heavy_channels,
                                         messages_per_user_day_quantiles)
from roamlake.plans.locating import located_for_days
from roamlake.plans.user_mart import city_name_lookup
from roamlake.settings import MIN_HOME_DAYS, fresh_workspace


def approx_zone_distinct_users_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per zone and month (HyperLogLog++, 1% rsd)."""
    located = located_for_days(inputs.events(spark, folder), inputs.cities(spark, folder),
                               city_only=True)
    return distinct_users_per_zone_month(located)


def approx_messages_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of messages per user and active day, per zone."""
    located = located_for_days(inputs.events(spark, folder), inputs.cities(spark, folder),
                               city_only=True)
    return messages_per_user_day_quantiles(located)


def approx_top_channels_month(spark: SparkSession, folder: str, any_day=None,
                              share: float = 0.01) -> DataFrame:
    """Channels with at least ``share`` of a month's subscription rows."""
    raw = inputs.events(spark, folder)
    d = slices.as_date(any_day) if any_day else inputs.report_day(raw)
    rows = (slices.in_month(raw, d).where(F.col("event_type") == "subscription")
            .select(F.col("event.subscription_channel").alias("channel_id"))
            .where(F.col("channel_id").isNotNull()))
    return heavy_channels(rows, share)


TOP_CHANNELS_EXACT_SQL = f"""
WITH r AS (SELECT event.subscription_channel AS channel_id FROM geo_events
           WHERE event_type = 'subscription' AND event.subscription_channel IS NOT NULL
             AND date_trunc('month', date) = date_trunc('month', {LAST_DAY})),
c AS (SELECT channel_id, count(*) AS approx_rows FROM r GROUP BY ALL)
SELECT * FROM c WHERE approx_rows >= 0.01 * (SELECT count(*) FROM r)"""

DISTINCT_USERS_EXACT_SQL = f"""
WITH {LOCATED}
SELECT city_id AS zone_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT user_id) AS exact_users
FROM located WHERE city_id IS NOT NULL GROUP BY ALL"""

QUANTILE_SAMPLES_SQL = f"""
WITH {LOCATED},
n AS (SELECT city_id AS zone_id, user_id, date, count(*) AS n FROM located
      WHERE city_id IS NOT NULL GROUP BY ALL)
SELECT zone_id, list(n ORDER BY n) AS values FROM n GROUP BY zone_id"""


def location_clusters(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """K-means hot spots of all message positions, one per valid city by default."""
    raw = inputs.events(spark, folder)
    cities = inputs.cities(spark, folder)
    if k is None:
        k = max(2, valid_cities(cities).count())
    return position_clusters(messages(raw), cities, k)


def home_city_prediction(spark: SparkSession, folder: str, day=None,
                         min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Predict a home city for users without a qualifying streak, from the
    share of messages and days they spend in each city, learned on users
    whose streak-based home is known."""
    raw = inputs.events(spark, folder)
    cities = inputs.cities(spark, folder)
    d = slices.as_date(day) if day else inputs.report_day(raw)
    place = fresh_workspace(spark, "home_prediction")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` computed once: fitting and predicting read them many times."""
        rows.write.parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    located = kept(with_city_and_time(located_for_days(slices.up_to_day(raw, d), cities, city_only=True))
                   .select("user_id", "city_id", "date"), "located")
    names = city_name_lookup(cities)
    city_ids = sorted(r[0] for r in names.select("city_id").collect())
    feats = kept(city_share_features(located, city_ids), "features")
    cols = [c for c in feats.columns if c != "user_id"]
    known = kept(home_city(located, d, min_days).select("user_id", "home_city_id"), "homes")
    model = home_city_model(feats, known, cols)
    unknown = feats.join(known, "user_id", "left_anti")
    return (predict_home(model, unknown)
            .join(F.broadcast(names).withColumnRenamed("city_id", "home_city_id"),
                  "home_city_id", "left")
            .select("user_id", "home_city_id", F.col("city_name").alias("home_city"),
                    "confidence"))

"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each is a mergeable summary computed per task and combined after the
shuffle, so a hot key never collects its raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.operators.zones import month_of


def distinct_users_per_zone_month(located: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per (zone, month)."""
    return (located.where(F.col("city_id").isNotNull())
            .groupBy(F.col("city_id").alias("zone_id"), month_of("date").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def messages_per_user_day_quantiles(located: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of messages per (user, day) within each zone.

    Per-user-day counts are exact; the quantiles use Spark's
    Greenwald-Khanna summary with rank error ``1 / accuracy``.
    """
    n = (located.where(F.col("city_id").isNotNull())
         .groupBy(F.col("city_id").alias("zone_id"), "user_id", "date")
         .agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (n.groupBy("zone_id").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
            .select("zone_id", "samples", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_channels(subscription_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Channels holding at least ``share`` of the subscription rows.

    Counts are combined map-side per channel, so they are exact; the total
    comes from a one-value subquery.
    """
    counts = subscription_rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = subscription_rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)

"""Zone activity: messages, reactions, subscriptions and new users per city.

A zone is a city.  Periods are calendar months of the delivery day and
weeks starting on Monday; a week that crosses a month edge is cut at it, so
every weekly key also carries its month.  All counts are pre-aggregated per
user and day before any join, so a very busy user is reduced to one row per
day before it meets the zone attribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.operators.normalize import event_actors

COUNTED_TYPES = ("reaction", "subscription")


def week_of(day: str | F.Column = "date") -> F.Column:
    return F.date_trunc("week", F.col(day) if isinstance(day, str) else day).cast("date")


def month_of(day: str | F.Column = "date") -> F.Column:
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def with_periods(df: DataFrame, day: str = "date") -> DataFrame:
    return df.withColumn("month", month_of(day)).withColumn("week", week_of(day))


def daily_actor_counts(events: DataFrame) -> DataFrame:
    """Reactions and subscriptions per (delivery day, actor); actorless rows dropped."""
    actors = event_actors(events).where(F.col("user_id").isNotNull())
    return (actors.groupBy("date", "user_id")
            .agg(F.count_if(F.col("event_type") == "reaction").alias("reactions"),
                 F.count_if(F.col("event_type") == "subscription").alias("subscriptions")))


def message_counts(located: DataFrame) -> DataFrame:
    """Located messages with a city per (zone, month, week)."""
    return (with_periods(located.where(F.col("city_id").isNotNull()))
            .groupBy(F.col("city_id").alias("zone_id"), "month", "week")
            .agg(F.count(F.lit(1)).alias("week_message")))


def first_messages(located: DataFrame) -> DataFrame:
    """Each user's first located message with a time: ``user_id, message_ts, city_id, date``.

    Earliest by time, ties to the lower city ID.
    """
    lm = located.where(F.col("city_id").isNotNull() & F.col("message_ts").isNotNull())
    return (lm.groupBy("user_id").agg(F.min(F.struct("message_ts", "city_id", "date")).alias("f"))
            .select("user_id", "f.message_ts", "f.city_id", "f.date"))


def new_user_counts(firsts: DataFrame) -> DataFrame:
    """Users per (zone, month, week) of their first-ever located message.

    ``firsts`` comes from :func:`first_messages`.
    """
    return (with_periods(firsts)
            .groupBy(F.col("city_id").alias("zone_id"), "month", "week")
            .agg(F.count(F.lit(1)).alias("week_user")))


def last_zone_per_day(located: DataFrame) -> DataFrame:
    """Zone of each user's latest timed message per delivery day (ties higher city)."""
    lm = located.where(F.col("city_id").isNotNull() & F.col("message_ts").isNotNull())
    return (lm.groupBy("date", "user_id").agg(F.max(F.struct("message_ts", "city_id")).alias("l"))
            .select("date", "user_id", F.col("l.city_id").alias("zone_id")))


def attributed_counts(events: DataFrame, located: DataFrame) -> DataFrame:
    """Reactions and subscriptions per (zone, month, week).

    Each row counts once, in the zone of its actor's latest timed message of
    that delivery day; rows of actors without such a message are not
    counted.
    """
    acts = daily_actor_counts(events)
    zones = last_zone_per_day(located)
    return (with_periods(acts.join(zones, ["date", "user_id"]))
            .groupBy("zone_id", "month", "week")
            .agg(F.sum("reactions").alias("week_reaction"),
                 F.sum("subscriptions").alias("week_subscription")))


def _month_totals(df: DataFrame, names: list[str]) -> DataFrame:
    zone_month = Window.partitionBy("zone_id", "month")
    for n in names:
        df = df.withColumn(f"month_{n}", F.sum(f"week_{n}").over(zone_month))
    return df


MART_COLUMNS = ["zone_id", "week", "month", "month_reaction", "week_reaction",
                "month_subscription", "week_subscription", "month_message", "week_message",
                "month_user", "week_user"]


def zone_mart(events: DataFrame, located: DataFrame, located_history: DataFrame) -> DataFrame:
    """The zone mart for every month present in ``located``, with new users from all of history."""
    return zone_mart_with(events, located, first_messages(located_history))


def zone_mart_with(events: DataFrame, located: DataFrame, firsts: DataFrame) -> DataFrame:
    """The zone mart for every month present in ``located``.

    ``events`` and ``located`` cover the months to report; ``firsts`` holds
    every user's first-ever message.  One row per (zone, month, week) with
    located messages; months are sums of weeks.
    """
    msgs = message_counts(located)
    months = msgs.select("month").distinct()
    users = new_user_counts(firsts).join(F.broadcast(months), "month")
    acts = attributed_counts(events, located)
    keys = ["zone_id", "month", "week"]
    mart = (msgs.join(acts, keys, "left").join(users, keys, "left")
            .fillna(0, ["week_reaction", "week_subscription", "week_user"]))
    mart = _month_totals(mart, ["reaction", "subscription", "message", "user"])
    return mart.select(*MART_COLUMNS)


def zone_mart_literal(events: DataFrame, located_literal: DataFrame) -> DataFrame:
    """The legacy zone mart of the months in the inputs.

    An actor with ``n`` rows of a type on a day and ``m`` messages in a zone
    that day adds ``n * n * m`` to that zone; new users are first within the
    month (a null time counting as earliest); zone-weeks without reaction or
    subscription gain are dropped after the month totals are taken.
    """
    acts = daily_actor_counts(events)
    per_zone = (located_literal.where(F.col("city_id").isNotNull())
                .groupBy("date", "user_id", F.col("city_id").alias("zone_id"))
                .agg(F.count(F.lit(1)).alias("m")))
    gains = (with_periods(acts.join(per_zone, ["date", "user_id"]))
             .groupBy("zone_id", "month", "week")
             .agg(F.sum(F.col("reactions") * F.col("reactions") * F.col("m")).alias("week_reaction"),
                  F.sum(F.col("subscriptions") * F.col("subscriptions") * F.col("m"))
                  .alias("week_subscription")))
    msgs = message_counts(located_literal)
    lm = with_periods(located_literal.where(F.col("city_id").isNotNull()))
    firsts = (lm.groupBy("user_id", "month")
              .agg(F.min(F.struct("message_ts", "city_id", "week")).alias("f"))
              .select(F.col("f.city_id").alias("zone_id"), "month", F.col("f.week").alias("week"))
              .groupBy("zone_id", "month", "week").agg(F.count(F.lit(1)).alias("week_user")))
    keys = ["zone_id", "month", "week"]
    mart = (msgs.join(gains, keys, "left").join(firsts, keys, "left")
            .fillna(0, ["week_reaction", "week_subscription", "week_user"]))
    mart = _month_totals(mart, ["reaction", "subscription", "message", "user"])
    return (mart.where((F.col("week_reaction") + F.col("week_subscription")) > 0)
            .select(*MART_COLUMNS))

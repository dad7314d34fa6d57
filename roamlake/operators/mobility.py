"""User mobility: current city, travel route, presence streaks, home city.

Inputs are located messages (``user_id, message_ts, city_id, city_name,
timezone, date``).  Every key carries the delivery day ``date``, so each
operator gives the per-day answer for one day or for a whole range of days
in a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.timezones import local_wall_time
from roamlake.settings import MIN_HOME_DAYS


def with_city_and_time(located: DataFrame) -> DataFrame:
    return located.where(F.col("city_id").isNotNull() & F.col("message_ts").isNotNull())


def current_city(located: DataFrame) -> DataFrame:
    """Each user's latest message per delivery day and its city.

    Latest by time, ties to the higher city ID; a null time counts as
    earlier than any time.  A grouped maximum of a struct, so it combines
    map-side before the shuffle.  Columns: ``user_id, date, message_ts,
    city_id, act_city, timezone, local_time``.
    """
    best = F.max(F.struct("message_ts", "city_id", "city_name", "timezone")).alias("b")
    return (located.groupBy("user_id", "date").agg(best)
            .select("user_id", "date",
                    F.col("b.message_ts").alias("message_ts"),
                    F.col("b.city_id").alias("city_id"),
                    F.col("b.city_name").alias("act_city"),
                    F.col("b.timezone").alias("timezone"),
                    local_wall_time(F.col("b.message_ts"), F.col("b.timezone"))
                    .alias("local_time")))


def travel_route(located: DataFrame) -> DataFrame:
    """Each user's route through cities per delivery day.

    Messages are ordered by time (nulls first), ties to the lower city ID;
    each run of consecutive equal cities is kept once, so A, A, B, A gives
    [A, B, A].  Repeats are dropped before the grouping, so only city changes
    are shipped to the final array.  Columns: ``user_id, date, travel_array,
    travel_count``.
    """
    order = Window.partitionBy("user_id", "date").orderBy("message_ts", "city_id")
    changes = (located
               .withColumn("_prev", F.lag("city_id").over(order))
               .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("city_id"))))
    route = F.array_sort(F.collect_list(F.struct("message_ts", "city_id", "city_name")))
    return (changes.groupBy("user_id", "date").agg(route.alias("_route"))
            .select("user_id", "date",
                    F.transform("_route", lambda s: s["city_name"]).alias("travel_array"),
                    F.size("_route").cast("int").alias("travel_count")))


def presence_streaks(located: DataFrame, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Maximal runs of consecutive delivery days present in one city.

    Gaps and islands: over a user's distinct days in a city, ``date`` minus
    its position in date order is constant along a run.  Columns:
    ``user_id, city_id, start_date, end_date, days`` for runs of at least
    ``min_days`` days.
    """
    days = located.select("user_id", "city_id", "date").distinct()
    order = Window.partitionBy("user_id", "city_id").orderBy("date")
    keyed = days.withColumn("_run", F.date_sub("date", F.row_number().over(order)))
    return (keyed.groupBy("user_id", "city_id", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .where(F.col("days") >= min_days)
            .drop("_run"))


def home_as_of(points: DataFrame, streaks: DataFrame, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Home city of users at given days, from their full-history streaks.

    ``points`` has ``user_id, as_of``; ``streaks`` are maximal runs over any
    span of days (``presence_streaks`` with ``min_days=1`` or more).  Seen
    from ``as_of``, a run is cut at that day and counts when at least
    ``min_days`` of it lie on or before it.  Home is the run that ended last,
    ties to the longer, then the lower city ID.  Runs per user are few (at
    most the span divided by ``min_days``, per city), so the join is small
    per user.  Columns: ``user_id, as_of, home_city_id, streak_start,
    streak_end``.
    """
    s = streaks.select("user_id", "city_id", "start_date", "end_date")
    joined = points.join(s, "user_id").where(
        F.date_add("start_date", min_days - 1) <= F.col("as_of"))
    end = F.least("end_date", "as_of")
    pick = F.max(F.struct(end.alias("end"),
                          (F.datediff(end, "start_date") + 1).alias("days"),
                          (-F.col("city_id")).alias("neg_city"),
                          F.col("city_id").alias("city_id"),
                          F.col("start_date").alias("start"))).alias("h")
    return (joined.groupBy("user_id", "as_of").agg(pick)
            .select("user_id", "as_of", F.col("h.city_id").alias("home_city_id"),
                    F.col("h.start").alias("streak_start"), F.col("h.end").alias("streak_end")))


def home_city(located: DataFrame, day, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """Home city as of ``day`` from located messages delivered up to it.

    Columns: ``user_id, home_city_id, streak_start, streak_end, days``.
    """
    hist = located.where(F.col("date") <= F.lit(day))
    streaks = presence_streaks(hist, min_days)
    pick = F.max(F.struct(F.col("end_date").alias("end"), F.col("days").alias("days"),
                          (-F.col("city_id")).alias("neg_city"),
                          F.col("city_id").alias("city_id"),
                          F.col("start_date").alias("start"))).alias("h")
    return (streaks.groupBy("user_id").agg(pick)
            .select("user_id", F.col("h.city_id").alias("home_city_id"),
                    F.col("h.start").alias("streak_start"), F.col("h.end").alias("streak_end"),
                    F.col("h.days").alias("days")))


def home_city_literal(located: DataFrame, min_days: int = MIN_HOME_DAYS) -> DataFrame:
    """The legacy home rule over every stored day.

    Days of a user in a city are numbered in date order; the run key is the
    date minus that number.  Of runs of at least ``min_days`` days, the one
    with the smallest run key wins, ties to the lower city ID.  Columns:
    ``user_id, home_city_id``.
    """
    days = located.select("user_id", "city_id", "date").distinct()
    order = Window.partitionBy("user_id", "city_id").orderBy("date")
    runs = (days.withColumn("_run", F.date_sub("date", F.row_number().over(order)))
            .groupBy("user_id", "city_id", "_run").agg(F.count(F.lit(1)).alias("days"))
            .where(F.col("days") >= min_days))
    return (runs.groupBy("user_id").agg(F.min(F.struct("_run", "city_id")).alias("h"))
            .select("user_id", F.col("h.city_id").alias("home_city_id")))


def city_names(located: DataFrame) -> DataFrame:
    """City ID to name as located (one name per ID)."""
    return located.groupBy("city_id").agg(F.min("city_name").alias("city_name"))


def user_mart(located_day: DataFrame, homes: DataFrame, with_local_time: bool = True) -> DataFrame:
    """Assemble the user mart: current city and route per (user, day), plus home.

    ``homes`` has ``user_id, date, home_city`` and may miss users.
    """
    cur = current_city(located_day)
    route = travel_route(located_day)
    mart = (cur.join(route, ["user_id", "date"])
            .join(homes, ["user_id", "date"], "left"))
    cols = ["user_id", "act_city", "travel_array", "travel_count", "date", "home_city"]
    if with_local_time:
        cols.append("local_time")
    return mart.select(*cols)

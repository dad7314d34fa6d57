"""The lowest partner of each message without pairing all users of a channel.

The globe is cut into cubes so small that any two points of one are within the
radius.  Take a channel's users who were in one cube, in order of their IDs.
Each of them is close to the next, so whoever has a higher ID than the next
cannot be the first partner of a message there.  A user from a neighbouring cube
therefore meets only the one just below in that order.  The pairs to test grow
with the users and the cubes around them, not with the square of the users.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from roamlake.functions.geo import chord_cell_size, unit_vector
from roamlake.operators.spatial import cube_of

NOWHERE = 1 << 40       # coordinates of the cube of messages whose position is no number


def _side(whole_km: int) -> float:
    """Side of cubes whose points are all less than ``whole_km + 1`` apart."""
    return chord_cell_size(whole_km + 0.5) / math.sqrt(3)


def _cube(x, y, z) -> Column:
    return F.struct(x.alias("cx"), y.alias("cy"), z.alias("cz"))


def in_small_cubes(points: DataFrame, whole_km: int) -> DataFrame:
    """Add the ``cube`` of each point; points without a position are dropped.

    Positions that are no numbers share a cube of their own, which is near all others.
    """
    lat, lon = F.col("lat_rad"), F.col("lon_rad")
    nowhere = F.lit(NOWHERE).cast("bigint")
    return (points.where(lat.isNotNull() & lon.isNotNull())
            .withColumn("cube", F.when(F.isnan(sum(unit_vector(lat, lon), F.lit(0.0))), _cube(nowhere, nowhere, nowhere))
                        .otherwise(cube_of(lat, lon, _side(whole_km)))))


def _near_cubes(placed: DataFrame, whole_km: int) -> DataFrame:
    """Pairs ``at, cube`` of cubes that hold points less than ``whole_km + 1`` apart, or may do so.

    ``sure`` tells that all their points are.  Both follow from the box around the points of each cube.
    """
    axes = dict(zip("xyz", unit_vector(F.col("lat_rad"), F.col("lon_rad"))))
    boxes = placed.groupBy("cube").agg(*[end(axis).alias(f"{name}_{c}") for c, axis in axes.items()
                                         for name, end in (("low", F.min), ("high", F.max))])
    at = boxes.withColumnsRenamed({c: f"at_{c}" for c in boxes.columns}).withColumnRenamed("at_cube", "at")
    reach = math.ceil(chord_cell_size(whole_km + 1) / _side(whole_km))
    around = at.where(F.col("at.cx") != NOWHERE)
    for c in ("cx", "cy", "cz"):
        around = around.withColumn(c, F.explode(F.sequence(F.col("at")[c] - reach, F.col("at")[c] + reach)))

    def square_sum(span) -> Column:
        spans = [span(*[F.col(f"{end}_{c}") for end in ("low", "high", "at_low", "at_high")]) for c in axes]
        return sum((s * s for s in spans), F.lit(0.0))

    least = square_sum(lambda low, high, at_low, at_high: F.greatest(low - at_high, at_low - high, F.lit(0.0)))
    most = square_sum(lambda low, high, at_low, at_high: F.greatest(high - at_low, at_high - low))
    near = (around.withColumn("cube", F.struct("cx", "cy", "cz")).join(boxes, "cube")
            .where(least <= (chord_cell_size(whole_km + 1) + 1e-9) ** 2)
            .select("at", "cube", ((F.col("at") == F.col("cube"))
                                   | (most <= chord_cell_size(whole_km + 0.5) ** 2)).alias("sure")))
    nowhere = boxes.where(F.col("cube.cx") == NOWHERE).select("cube")
    others = boxes.where(F.col("cube.cx") != NOWHERE).select("cube")
    near_nowhere = (at.select("at").crossJoin(nowhere)
                    .union(nowhere.withColumnRenamed("cube", "at").crossJoin(others)))
    return near.union(near_nowhere.withColumn("sure", F.lit(True)))


def first_partners(placed: DataFrame, ties: DataFrame, whole_km: int) -> DataFrame:
    """Pairs among which each message's lowest partner is found: ``a, cube, b, sure``.

    ``placed`` holds messages from :func:`in_small_cubes`, ``ties`` the unique
    ``channel_id, user_id`` with the user's contacts: ``quiet`` without any,
    ``only`` the contact of users with a single one.  ``a < b`` may be partners
    unless both are quiet or each is the other's only contact.  If ``sure``, all of
    ``a``'s messages in ``cube`` are close enough to one of ``b``; else they are still to be tested.
    """
    near = (placed.select("user_id", F.col("cube").alias("at")).distinct().join(_near_cubes(placed, whole_km), "at")
            .groupBy(F.col("user_id").alias("b"), "cube")
            .agg(F.max("sure").alias("sure"), F.max(F.col("at") == F.col("cube")).alias("home")).checkpoint())

    def visits(ties: DataFrame) -> DataFrame:
        return near.join(ties.withColumnRenamed("user_id", "b"), "b")

    with_quiet = ties.join(ties.where("quiet").select("channel_id").distinct(), "channel_id", "left_semi")
    # of the sure partners only the lowest counts, so they are reduced before they are moved
    found = (_next_above(visits(ties)).union(_above_quiet(visits(with_quiet)))
             .groupBy("a", "cube", "sure", F.when(~F.col("sure"), F.col("b")).alias("_tested")).agg(F.min("b").alias("b")))
    first_sure = F.min(F.when(F.col("sure"), F.col("b"))).over(Window.partitionBy("a", "cube"))
    return (found.withColumn("_first", first_sure).where(F.col("_first").isNull() | (F.col("b") <= F.col("_first")))
            .select("a", "cube", "b", "sure"))


def _below() -> WindowSpec:
    """The users of a channel's cube with lower IDs."""
    return Window.partitionBy("channel_id", "cube").orderBy("b").rangeBetween(Window.unboundedPreceding, -1)


def _next_above(visits: DataFrame) -> DataFrame:
    """Each visitor with the user of the cube just below, who has contacts.

    Two users who are each other's only contact do not shield each other from
    those above, so the upper one's visitors meet the lower one too.
    """
    below = F.max(F.when(F.col("home"), F.struct("b", "only", "quiet", "before"))).over(_below())
    met = (visits.withColumn("before", F.max(F.when(F.col("home"), F.col("b"))).over(_below()))
           .withColumn("below", below).where(F.col("below").isNotNull()))
    alone = F.coalesce((F.col("below.only") == F.col("b")) & (F.col("only") == F.col("below.b")), F.lit(False))
    users = F.array(F.when(~F.col("below.quiet") & ~alone, F.col("below.b")),
                    F.when(F.col("below.only") == F.col("below.before"), F.col("below.before")))
    return met.select(F.explode(users).alias("a"), "cube", "b", "sure").where(F.col("a").isNotNull())


def _above_quiet(visits: DataFrame) -> DataFrame:
    """Users without contacts, each with the visitors up to the next user of the cube who has some."""
    after = F.coalesce(F.max(F.when(F.col("home") & ~F.col("quiet"), F.col("b"))).over(_below()), F.lit(-1 << 63))
    met = visits.withColumn("after", after)
    quiet = met.where("home and quiet").select("channel_id", "cube", "after", F.col("b").alias("a"))
    return (met.where("not quiet").join(quiet, ["channel_id", "cube", "after"]).where("a < b")
            .select("a", "cube", "b", "sure"))

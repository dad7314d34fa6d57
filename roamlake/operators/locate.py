"""Nearest-city matching (1-nearest neighbour on the sphere).

Messages are never paired with all cities.  Each is joined to its cell of an
index that lists the few cities that can be nearest there, and the smallest
``(h, city_id)`` of those wins, so that ties go to the lower ID.  Spark sends a
small index to every task and shuffles by cell for a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_h
from roamlake.operators.city_cells import ANYWHERE, cell_of, city_cells

LOCATED_COLUMNS = ["user_id", "message_ts", "city_name", "timezone", "city_id",
                   "date", "event_type"]


def with_nearest_city(df: DataFrame, cities: DataFrame, lat_rad: str = "lat_rad",
                      lon_rad: str = "lon_rad", keep_invalid: bool = False,
                      city_only: bool = False) -> DataFrame:
    """Add ``city_id, city_name, timezone, city_h`` of the nearest valid city.

    ``city_h`` is the haversine of the distance.  Rows without a finite
    position get null city columns unless ``keep_invalid``, which gives them
    the lowest valid city ID and a null or NaN ``city_h``.  ``city_only`` keeps
    just the rows that receive a city.
    """
    lat, lon = F.col(lat_rad), F.col(lon_rad)
    index, rows_at = city_cells(cities)
    cell = cell_of(lat, lon, rows_at)
    if keep_invalid:
        cell = F.coalesce(cell, F.lit(ANYWHERE))
    index = index.select(F.col("cell").alias("_cell"), F.col("cities").alias("_cities"))
    nearest = F.array_min(F.transform("_cities", lambda c: F.struct(
        haversine_h(lat, lon, c["rad_latitude"], c["rad_longitude"]).alias("h"),
        c["city_id"].alias("city_id"), c["city_name"].alias("city_name"), c["timezone"].alias("timezone"))))
    return (df.withColumn("_cell", cell).join(index, "_cell", "inner" if city_only else "left")
            .withColumn("_near", nearest)
            .select(*df.columns, "_near.city_id", "_near.city_name", "_near.timezone",
                    F.col("_near.h").alias("city_h")))


def locate_messages(messages: DataFrame, cities: DataFrame,
                    mode: str = "corrected", city_only: bool = False) -> DataFrame:
    """Give each message its nearest valid city and time zone.

    ``messages`` has ``user_id, message_ts, lat_rad, lon_rad, date``.

    corrected: one row per message; a null or NaN position gets no city.

    literal: a message without a usable position gets the lowest city ID,
    and messages of one user with equal times on one delivery day (null equal
    to null) collapse to the one lying nearest its own city (null distances
    first, NaN last), ties to the lower city ID.  The collapse is a grouped
    minimum, so it combines map-side before the shuffle.
    """
    located = with_nearest_city(messages, cities, keep_invalid=(mode == "literal"),
                                city_only=city_only)
    if mode == "literal":
        located = (located
                   .groupBy("date", "user_id", "message_ts")
                   .agg(F.min(F.struct("city_h", "city_id", "city_name", "timezone"))
                        .alias("best"))
                   .select("user_id", "message_ts", "best.city_name", "best.timezone",
                           "best.city_id", "date"))
    elif mode != "corrected":
        raise ValueError(f"unknown mode {mode!r}")
    return located.withColumn("event_type", F.lit("message")).select(*LOCATED_COLUMNS)

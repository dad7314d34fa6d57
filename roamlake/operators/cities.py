"""Validation of the city dimension and distances between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import great_circle_km
from roamlake.functions.timezones import is_region_id

CITY_COLUMNS = ["city_id", "city_name", "timezone", "rad_latitude", "rad_longitude"]


def _has_coordinates() -> F.Column:
    lat, lon = F.col("rad_latitude"), F.col("rad_longitude")
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def validate_cities(cities: DataFrame) -> DataFrame:
    """Each distinct city row with ``valid`` and the first ``reason`` that applies.

    Reasons, in order: ``no_coordinates`` (null or NaN centre),
    ``bad_timezone`` (not an existing region ID, matched exactly) and
    ``conflicting_id`` (another distinct row has the same ``city_id``).
    Names are never used for validity.
    """
    distinct = cities.select(*CITY_COLUMNS).distinct()
    rows_per_id = F.count(F.lit(1)).over(Window.partitionBy("city_id"))
    reason = (F.when(~_has_coordinates(), F.lit("no_coordinates"))
              .when(~is_region_id(F.col("timezone")), F.lit("bad_timezone"))
              .when(rows_per_id > 1, F.lit("conflicting_id")))
    return (distinct.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .select(*CITY_COLUMNS, "valid", "reason"))


def valid_cities(cities: DataFrame, distinct: bool = True) -> DataFrame:
    """Cities usable for locating: a centre with numbers and a real time zone.

    Exact repeats count once (unless ``distinct`` is off, for callers that
    remove them themselves).
    """
    valid = (cities.select(*CITY_COLUMNS)
             .where(_has_coordinates() & is_region_id(F.col("timezone"))))
    return valid.distinct() if distinct else valid


def city_distance_matrix(cities: DataFrame) -> DataFrame:
    """Great-circle km between every ordered pair of different valid cities.

    The dimension is a small fixed gazetteer, so the pairing stays small.
    """
    v = valid_cities(cities).select("city_id", "rad_latitude", "rad_longitude")
    a, b = v.alias("a"), v.alias("b")
    return (a.join(F.broadcast(b), F.col("a.city_id") != F.col("b.city_id"))
            .select(F.col("a.city_id").alias("from_city_id"),
                    F.col("b.city_id").alias("to_city_id"),
                    great_circle_km(F.col("a.rad_latitude"), F.col("a.rad_longitude"),
                                    F.col("b.rad_latitude"), F.col("b.rad_longitude"))
                    .alias("distance_km")))

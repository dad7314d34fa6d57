"""Great-circle geometry as Spark column expressions.

Distances follow the haversine form on a sphere::

    h = (1 - cos(dlat) + cos(lat1) * cos(lat2) * (1 - cos(dlon))) / 2
    d = 2 * R * asin(sqrt(h))

``h`` alone is monotone in ``d`` and is enough for ranking.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamlake.settings import EARTH_RADIUS_KM


def haversine_h(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The haversine of the central angle, from coordinates in radians."""
    return (F.lit(1.0) - F.cos(lat2 - lat1)
            + F.cos(lat1) * F.cos(lat2) * (F.lit(1.0) - F.cos(lon2 - lon1))) / 2.0


def clamp_unit(h: Column) -> Column:
    """Clamp to [0, 1] against rounding; null and NaN pass through unchanged."""
    return F.when(h.isNull() | F.isnan(h), h).otherwise(
        F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))


def distance_from_h(h: Column, radius_km: float = EARTH_RADIUS_KM,
                    clamp: bool = True) -> Column:
    hh = clamp_unit(h) if clamp else h
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(hh))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = EARTH_RADIUS_KM, clamp: bool = True) -> Column:
    """Great-circle distance in km between points given in radians."""
    return distance_from_h(haversine_h(lat1, lon1, lat2, lon2), radius_km, clamp)


def valid_position(lat: Column, lon: Column) -> Column:
    """Both coordinates present and numbers (not NaN)."""
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def unit_vector(lat_rad: Column, lon_rad: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude/longitude in radians."""
    return (F.cos(lat_rad) * F.cos(lon_rad),
            F.cos(lat_rad) * F.sin(lon_rad),
            F.sin(lat_rad))


def chord_cell_size(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Side of the cubes that bucket unit vectors for a radius search.

    Two points at most ``radius_km`` apart are at most one chord
    ``2 sin(r / 2R)`` apart in 3-D, so their cubes differ by at most one step
    along each axis.  The poles and the antimeridian need no special case.
    """
    angle = radius_km / (2.0 * earth_radius_km)
    if angle >= math.pi / 2:
        return 2.0
    return max(2.0 * math.sin(angle), 1e-9)

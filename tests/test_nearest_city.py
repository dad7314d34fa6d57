"""Nearest-city matching against every city, for dimensions of all sizes.  Cities are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamlake import schemas
from roamlake.operators.city_cells import possible_nearest
from roamlake.operators.locate import with_nearest_city

POLES_AND_EDGES = [(90.0, 0.0), (-90.0, 17.0), (89.999, -180.0), (0.0, 180.0), (0.0, -180.0), (12.0, 179.9999),
                   (0.0, 0.0), (-33.9, 151.2), (95.0, 10.0), (-200.0, 400.0)]


def some_cities(count, seed=3):
    """Cities in clusters, near the poles and the antimeridian; every fifth shares its place with another."""
    random = np.random.default_rng(seed)
    centres = np.stack([np.degrees(np.arcsin(random.uniform(-1, 1, 40))), random.uniform(-180, 180, 40)])
    places = centres[:, random.integers(0, 40, count)] + random.normal(0, 2, (2, count)) * random.uniform(0, 1, count)
    places[:, ::5] = places[:, -1 - np.arange(0, count, 5)]
    places[0] = np.clip(places[0], -90, 90)
    return np.radians(places)


def brute_force(lat, lon, cities):
    """Place of the nearest city of each position: the least haversine, then the least place."""
    return [int(np.argmin(np.float64(1) - np.cos(cities[0] - a)
                          + np.cos(a) * np.cos(cities[0]) * (1 - np.cos(cities[1] - b)))) for a, b in zip(lat, lon)]


@pytest.mark.parametrize("count", [1, 28, 80, 60_000])
def test_equals_every_city(spark, count):
    cities = some_cities(count)
    rows = [(i, f"c{i}", "UTC", float(a), float(b)) for i, (a, b) in enumerate(cities.T)]
    random = np.random.default_rng(5)
    near = np.degrees(cities[:, random.integers(0, count, 300)]) + random.normal(0, 0.5, (2, 300))
    far = np.stack([np.degrees(np.arcsin(random.uniform(-1, 1, 300))), random.uniform(-180, 180, 300)])
    lat, lon = np.radians(np.concatenate([near, far, np.array(POLES_AND_EDGES).T], axis=1))
    points = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))],
                                   "n int, lat_rad double, lon_rad double")
    found = {r.n: r for r in with_nearest_city(points, spark.createDataFrame(rows, schemas.CITIES)).collect()}
    assert len(found) == len(lat)
    for n, want in enumerate(brute_force(lat, lon, cities)):
        got = found[n].city_id
        if got != want:     # equally near but for the last digits
            h = [(1 - np.cos(cities[0, c] - lat[n]) + np.cos(lat[n]) * np.cos(cities[0, c])
                  * (1 - np.cos(cities[1, c] - lon[n]))) for c in (got, want)]
            assert abs(h[0] - h[1]) < 1e-15


def test_the_index_grows_with_the_cities():
    for count in (28, 3_000):
        _, key, _ = possible_nearest(*some_cities(count))
        assert len(key) < 4_000 + 20 * count
        assert np.unique(key, return_counts=True)[1].mean() < 6


def test_positions_that_no_city_is_near(spark):
    nan, infinite = float("nan"), float("inf")
    points = spark.createDataFrame([(1, None, 0.1), (2, nan, 0.1), (3, infinite, 0.1), (4, 0.5, None), (5, 0.5, 0.1)],
                                   "n int, lat_rad double, lon_rad double")
    cities = spark.createDataFrame([(7, "b", "UTC", 0.5, 0.1), (2, "a", "UTC", 0.1, 2.0), (1, "x", "UTC", None, 2.0),
                                    (7, None, "UTC", 0.5, 0.1)], schemas.CITIES)
    def found(**options):
        rows = with_nearest_city(points, cities, **options).orderBy("n").collect()
        return [(r.n, r.city_id, r.city_name) for r in rows]

    assert found() == [(1, None, None), (2, None, None), (3, None, None), (4, None, None), (5, 7, None)]
    assert found(city_only=True) == [(5, 7, None)]
    assert found(keep_invalid=True)[:4] == [(n, 2, "a") for n in (1, 2, 3, 4)]
    assert with_nearest_city(points, cities.limit(0)).where(F.col("city_id").isNull()).count() == 5
    assert with_nearest_city(points, cities.limit(0), keep_invalid=True).count() == 5

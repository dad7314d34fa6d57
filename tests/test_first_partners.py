"""The search for lowest partners against all pairs, and how many pairs it forms.  All rows are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from roamlake.operators.first_partners import first_partners, in_small_cubes

DAY = "2022-02-10"


def _km(one, other):
    (a, b), (c, d) = ([math.radians(v) for v in p] for p in (one, other))
    h = (1 - math.cos(c - a) + math.cos(a) * math.cos(c) * (1 - math.cos(d - b))) / 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_pairs_grow_with_the_users_of_a_channel(spark):
    users = 3000
    places = spark.range(users).selectExpr("id as user_id", "radians(-33 - id % 5 * 3) as lat_rad", "radians(151D) as lon_rad")
    ties = spark.range(users).selectExpr("1L as channel_id", "id as user_id", "false as quiet", "cast(null as bigint) as only")
    assert users - 1 <= first_partners(in_small_cubes(places, 1000), ties, 1000).count() <= 5 * users

"""Channels with common subscribers, against plain counting.  All subscriptions are made up for the tests."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roamlake.operators.social import overlapping_channels


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_equals_plain_counting(spark, min_shared):
    rng = random.Random(min_shared)
    members = {c: {u for u in range(12) if rng.random() < (0.9 if u < 3 else 0.3)} for c in range(9)}
    subs = spark.createDataFrame([(c, u) for c, users in members.items() for u in users],
                                 "channel_id bigint, user_id bigint")
    got = {(r.channel_a, r.channel_b): r.shared_users for r in overlapping_channels(subs, min_shared).collect()}
    counts = {(a, b): len(members[a] & members[b]) for a, b in combinations(members, 2)}
    assert got == {pair: n for pair, n in counts.items() if n >= min_shared}


def test_subscriber_of_very_many_channels(spark):
    """One user in 100,000 channels would alone give five billion pairs."""
    busy = spark.range(100_000).select(F.col("id").alias("channel_id"), F.lit(-1).cast("bigint").alias("user_id"))
    both = spark.range(2).select(F.col("id").alias("channel_id"), F.lit(7).cast("bigint").alias("user_id"))
    assert [tuple(r) for r in overlapping_channels(busy.union(both), 2).collect()] == [(0, 1, 2)]

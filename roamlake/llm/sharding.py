"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.llm.support import placed, stored

# Positions on the ring.  Rows are counted by position, so the plan's size
# depends on this number and not on the number of rows.
RING_POSITIONS = 4096


def virtual_nodes(shards: int, per_shard: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node in clockwise order.

    A shard's nodes depend on its number alone: one more shard adds nodes and
    moves none.
    """
    nodes = []
    for shard in range(shards):
        for copy in range(per_shard):
            digest = hashlib.sha256(f"{shard}/{copy}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8]), shard))
    return [(place % RING_POSITIONS, shard)
            for place, shard in sorted(nodes, key=lambda n: (n[0] % RING_POSITIONS, n))]


def plan_ring(counts: dict[int, int], shards: int, per_shard: int = 64,
              slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows counted at each ring position to shards of bounded load.

    Rows go to the next virtual node clockwise while its shard has room; those
    that find it full then go on clockwise to the first shard that has.  A
    shard takes at most ``1 + slack`` times the mean; without slack the loads
    differ by one row at most.  Returns entries ``(position, first, last,
    shard, slot)`` over the rows' numbers at their position, ``slot`` being
    that of the first row.
    """
    total = sum(counts.values())
    room = [int(total * (1 + slack)) // shards] * shards
    for shard in range(max(0, total - sum(room)), 0, -1):
        room[shard - 1] += 1
    if slack:
        room = [r + 1 for r in room]
    nodes = virtual_nodes(shards, per_shard)
    places = [p for p, _ in nodes]
    used = [0] * shards
    plan, waiting = [], []

    def give(position: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            plan.append((position, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
            room[shard] -= taken
        return taken

    for position, count in sorted(counts.items()):
        node = bisect_left(places, position) % len(nodes)
        taken = give(position, 0, count, nodes[node][1])
        if taken < count:
            waiting.append((position, taken, count - taken, node))
    for position, first, count, node in waiting:
        while count:
            node = (node + 1) % len(nodes)
            taken = give(position, first, count, nodes[node][1])
            first, count = first + taken, count - taken
    return plan


def shard_rows(rows: DataFrame, key: str, shards: int, per_shard: int = 64,
               slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` should be narrow: its columns are stored once and shuffled once.
    Rows with equal or null keys share a ring position and may spread over
    several shards when it overflows; exact repeats each get a slot of their
    own.  Columns already called ``shard`` or ``slot`` are replaced.  An empty
    table gives an empty result.
    """
    kept = rows.drop("shard", "slot")
    ringed = stored(kept.withColumn(
        "_position", F.pmod(F.xxhash64(F.col(key)), F.lit(RING_POSITIONS)).cast("int")))
    counts = {r[0]: r[1] for r in ringed.groupBy("_position").count().collect()}
    plan = plan_ring(counts, shards, per_shard, slack)
    return (placed(ringed, "_position", plan, "shard int, _slot bigint")
            .select(*kept.columns, "shard",
                    (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")))

"""Exact n-gram Jaccard join: count vectors in an R-tree bound overlaps, sets verify them.

Two sets as similar as ``PART / WHOLE`` share an item among the first quarter
of their items in any common order.  Those items deal the sets to groups; long
sets, which share passages with many others, are dealt by whole parts instead.
In a group, an R-tree over count vectors leaves the sets that may have a
partner.  Those are compared whole, and their links join into components.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.parts import slices, whole_groups
from roamlake.llm.shingles import MIX, mixed, shingle_sets
from roamlake.llm.support import stored
from roamlake.operators.social import connected_components
from roamlake.settings import over_all_tasks

SHINGLE = 5             # words in a shingle
PART, WHOLE = 3, 4      # linked sets share at least this fraction of their union
GROUPS = 128            # coordinates of a count vector, a byte each
FINE_GROUPS = 2048      # coordinates of the vector that is compared for single pairs
FULL = 255              # stands for this count or more: any part of the set
LEAF = 32               # entries of a node of the tree
HELD_EDGES = 1 << 18    # edges that a task holds back to drop repeated ones
BLOCK = 1024            # most sets of a block; two blocks are compared in one task
BLOCK_ITEMS = 1 << 21   # most items of a block, unless one set has more
SLICE = 4 << 20         # bytes of text whose shingles are found at a time
LONG = 1500             # items of a set from which its count vector says little about other sets
KEY_BITS = 40           # bits of an item that deal sets to groups; items alike in them only add candidates
NODE_BITS = 40          # bits of a node that move with an item; nodes alike in them are candidates
ORDER_BITS = 22         # buckets in which frequent shingles are counted
FREQUENT = 1 << 18      # most buckets whose counts order the shingles


def overlap_possible(bound: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether an overlap of ``bound`` can link two sets with ``sizes`` items in all."""
    return (PART + WHOLE) * bound >= PART * sizes


class CountTree:
    """An R-tree over count vectors, packed in the order of the sets' sizes.

    An entry keeps the greatest count of each coordinate and the least size
    below it.  The sum of the coordinates' minima bounds the overlap of any
    two sets below two entries.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self._order = np.lexsort((counts[:, 0], sizes))
        self._levels = [(counts[self._order], sizes[self._order])]
        while len(self._levels[-1][1]) > LEAF:
            below, least = self._levels[-1]
            edges = np.arange(0, len(least), LEAF)
            self._levels.append((np.maximum.reduceat(below, edges), np.minimum.reduceat(least, edges)))

    def pairs(self, most: int) -> np.ndarray | None:
        """The pairs of points that may overlap enough, or None if there are more than ``most``."""
        found, count = [np.zeros((0, 2), np.int64)], 0
        for a, b, near in self._near(lambda a, b: False):
            if a == b:
                near = np.triu(near)
            found.append(np.argwhere(near) + [a.start, b.start])
            count += len(found[-1])
            if count > most:
                return None
        return self._order[np.concatenate(found)]

    def with_partner(self) -> np.ndarray:
        """Which points may overlap enough with another one."""
        found = np.zeros(len(self._order), bool)
        for a, b, near in self._near(lambda a, b: found[a].all() and found[b].all()):
            found[a] |= near.any(axis=1)
            found[b] |= near.any(axis=0)
        result = np.empty(len(found), bool)
        result[self._order] = found
        return result

    def _near(self, known: Callable[[slice, slice], bool]) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Two runs of points at a time, with which of them may overlap enough; ``known`` ones are passed over."""
        top = len(self._levels) - 1
        waiting = [(top, 0, 0)]
        while waiting:
            level, one, other = waiting.pop()
            counts, sizes = self._levels[level]
            a = slice(one * LEAF, (one + 1) * LEAF)
            b = slice(other * LEAF, (other + 1) * LEAF)
            if not level and known(a, b):
                continue
            bound = np.minimum(counts[a, None], counts[None, b]).sum(axis=2)
            near = overlap_possible(bound, sizes[a, None] + sizes[None, b])
            if level:
                waiting += [(level - 1, one * LEAF + int(i), other * LEAF + int(j))
                            for i, j in np.argwhere(near) if one * LEAF + i <= other * LEAF + j]
            else:
                if one == other:
                    np.fill_diagonal(near, False)
                yield a, b, near


def _described(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For each document its set's ``node`` (a hash), size and count vector.

    Further rows, without an id, hold how often the fullest buckets of
    shingles occur.
    """
    kind = dict(docs.dtypes)[id_column]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in (part for whole in batches for part in slices(whole, 1, SLICE)):
            nodes, sizes, counts = [], [], []
            for items in shingle_sets(batch.column(1), SHINGLE):
                nodes.append(_node(items))
                sizes.append(len(items))
                counts.append(_counts(items, GROUPS))
                np.add.at(seen, _bucket(items), 1)
            none = pa.nulls(len(nodes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(counts, pa.binary()), none, none], names)
        full = np.flatnonzero(seen > 6 + 4 * seen.mean())
        none = [pa.nulls(len(full), t) for t in (id_type, pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*none, pa.array(full), pa.array(seen[full])], names)

    names = ["_id", "node", "size", "counts", "bucket", "seen"]
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return docs.select(id_column, text_column).mapInArrow(
        describe, f"_id {kind}, node bigint, size bigint, counts binary, bucket bigint, seen bigint")


def _counts(items: np.ndarray, groups: int) -> bytes:
    """How many items fall in each group, a byte each."""
    return (np.bincount((items % groups).astype(np.int64), minlength=groups)
            .clip(max=FULL).astype(np.uint8).tobytes())


def _node(items: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63) if len(items) else None


def _bucket(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def shared_parts(items: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Hashes of parts of a long set, of which every set linked with it has one as well.

    The range of hashes is cut into parts.  Linked sets differ in at most a
    seventh of their items taken together, a third of either set, and so in no
    more parts.  As with single items, that many parts and one more are enough
    in any common order; parts that hold a frequent item alone come last.  The
    cut depends on the size class, a power of two.  A set that can be linked
    with one of the next class uses that cut as well.
    """
    own = len(items).bit_length() - 1
    found = []
    for size_class in (own, own + 1):
        if PART << size_class > WHOLE * len(items):
            continue
        parts = np.uint64(0.85 * 2 ** size_class)
        part = (items >> np.uint64(32)) * parts >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        alone = np.diff(starts, append=len(items)) == 1
        frequent = np.where(alone, order[_bucket(items[starts])], 0)
        hashes = mixed(np.add.reduceat(mixed(items), starts) + part[starts] * MIX + np.uint64(size_class))
        found.append(hashes[np.argsort(frequent, kind="stable")[:len(items) // 3 + 1]])
    return np.concatenate(found)


def _first_items(docs: DataFrame, text_column: str, frequent: list[tuple[int, int]]) -> DataFrame:
    """What deals each set to groups: its first items, rare ones first, or its parts.

    Columns: ``item`` and ``short``, the upper bits of the set's node.
    """
    buckets, seen = (np.array(x, np.int64) for x in (zip(*frequent) if frequent else ((), ())))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.zeros(1 << ORDER_BITS, np.int64)
        order[buckets] = seen
        done: set[int] = set()
        for batch in (part for whole in batches for part in slices(whole, 0, SLICE)):
            items, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for found in shingle_sets(batch.column(0), SHINGLE):
                node = _node(found)
                if node is None or node in done:
                    continue
                done.add(node)
                keys = []
                if PART * len(found) < WHOLE * LONG:
                    count = len(found) - -(-PART * len(found) // WHOLE) + 1
                    keys.append(found[np.argsort(order[_bucket(found)], kind="stable")[:count]])
                if len(found) >= LONG:
                    keys.append(shared_parts(found, order))
                items += keys
                nodes.append(np.full(sum(map(len, keys)), node))
            if len(done) > 1_000_000:
                done.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array((np.concatenate(items) >> np.uint64(64 - KEY_BITS)).view(np.int64)),
                 pa.array(np.concatenate(nodes) >> (64 - NODE_BITS))],
                ["item", "short"])

    return docs.select(text_column).mapInArrow(first, "item bigint, short bigint")


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by item: edges that join the sets of a group that may have a partner in it.

    Edges marked ``pair`` stand for their own two sets only.  Where a large
    group has too many of them, others hold together all sets with a partner.
    Sets meet in many groups, so edges are held back to give each one once.
    """
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for batch in whole_groups(batches, "item"):
        item, node, size = (batch.column(c).to_numpy() for c in ("item", "node", "size"))
        counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.uint8).reshape(-1, GROUPS)
        counts = np.where(counts == FULL, size[:, None], counts).astype(np.int32)
        starts = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]]))
        lengths = np.diff(np.append(starts, len(item)))
        few = np.repeat(lengths <= LEAF, lengths)
        for step in range(1, min(LEAF, int(lengths.max()))):
            one = np.flatnonzero((item[step:] == item[:-step]) & few[step:])
            bound = np.minimum(counts[one], counts[one + step]).sum(axis=1)
            one = one[overlap_possible(bound, size[one] + size[one + step])]
            held[True].append(np.stack([node[one], node[one + step]], axis=1))
        for at in np.flatnonzero(lengths > LEAF):
            group = slice(starts[at], starts[at] + lengths[at])
            tree = CountTree(counts[group], size[group])
            pairs = tree.pairs(LEAF * int(lengths[at]))
            if pairs is None:
                near = node[group][tree.with_partner()]
                held[False].append(np.stack([np.broadcast_to(near[:1], near.shape), near], axis=1))
            else:
                held[True].append(node[group][pairs])
        for pair, edges in held.items():
            if sum(map(len, edges)) > HELD_EDGES:
                edges[:] = [_distinct(edges)]
                if len(edges[0]) > HELD_EDGES // 2:
                    yield _edge_batch(edges.pop(), pair)
    for pair, edges in held.items():
        if edges:
            yield _edge_batch(_distinct(edges), pair)


def _distinct(edges: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.sort(np.concatenate(edges), axis=1), axis=0)


def _edge_batch(edges: np.ndarray, pair: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(edges[:, 0]), pa.array(edges[:, 1]), pa.array(np.full(len(edges), pair))], ["src", "dst", "pair"])


def _still_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of sets whose fine count vectors leave room for a link."""
    for batch in batches:
        for part in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
            sizes = [part.column(c).to_numpy() for c in ("src_size", "dst_size")]
            one, other = (
                np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8).reshape(-1, FINE_GROUPS)
                for c in ("src_counts", "dst_counts"))
            least = np.minimum(one, other)
            bound = np.where((least == FULL).any(axis=1), np.minimum(*sizes), least.sum(axis=1, dtype=np.int64))
            kept = pa.array(overlap_possible(bound, sizes[0] + sizes[1]))
            yield part.select(["src", "dst"]).filter(kept)


def _narrowed(possible: DataFrame, sets: DataFrame) -> DataFrame:
    """The possible edges without the pairs that fine count vectors rule out."""
    def end(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("counts").alias(f"{name}_counts"),
                           F.col("size").alias(f"{name}_size"))

    pairs = possible.where("pair and src <> dst").select("src", "dst").join(end("src"), "src").join(end("dst"), "dst")
    return (pairs.mapInArrow(_still_possible, "src bigint, dst bigint")
            .union(possible.where("not pair").select("src", "dst")))


def _families(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``group, node``: sets that possible links connect, to be compared with one another.

    A family that fits a block is one group, so its items move once.  A larger
    one is cut by the sets' sizes into classes, so that linked sets lie in the
    same class or in adjacent ones, and each class into blocks.  Each two
    blocks of such classes form a group.
    """
    sets = (connected_components(edges.where("src <> dst"), stored).join(nodes, "node")
            .select("label", "node", "size", (F.col("size") + BLOCK_ITEMS // BLOCK).alias("weight")))
    totals = sets.groupBy("label").agg(F.sum("weight").alias("total"))
    size_class = F.floor(F.log("size") / math.log(WHOLE / PART)).cast("int")
    sets = stored(sets.join(totals, "label").withColumn(
        "class", F.when(F.col("total") > BLOCK_ITEMS, size_class).otherwise(0)))
    blocks = sets.groupBy("label", "class").agg(
        F.ceil(F.sum("weight") / BLOCK_ITEMS).cast("int").alias("blocks"))
    near = blocks.select("label", F.explode(F.expr("sequence(class - 1, class + 1)")).alias("to"),
                         F.struct("class", "blocks").alias("near"))
    near = (near.groupBy("label", F.col("to").alias("class")).agg(F.collect_list("near").alias("near"))
            .join(blocks, ["label", "class"]))
    own = F.struct("class", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    others = F.flatten(F.transform("near", lambda n: F.transform(
        F.sequence(F.lit(0), n["blocks"] - 1),
        lambda block: F.struct(n["class"].alias("class"), block.alias("block")))))
    placed = (sets.join(near, ["label", "class"])
              .select("label", "node", own.alias("own"), others.alias("others"))
              .select("label", "node", "own", F.explode("others").alias("other"),
                      (F.size("others") == 1).alias("alone")))
    return placed.where("alone or own <> other").select(
        F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node")


def _filter_bucket(node: Column) -> Column:
    return F.shiftrightunsigned(node, 64 - ORDER_BITS).cast("int")


def _chosen_sets(docs: DataFrame, text_column: str, chosen: DataFrame, fine: bool) -> DataFrame:
    """The sets of the ``chosen`` nodes, once for each task that holds them.

    Columns: ``node, size, counts`` with ``fine`` vectors, else ``node, text``,
    a compressed text that has the set: it is smaller than the set's hashes.
    A filter with one bit for each bucket of nodes spares moving the other
    texts.  It lets some other sets pass, which the join that follows drops.
    """
    names = ["node", "size", "counts"] if fine else ["node", "text"]
    wanted = np.zeros(1 << ORDER_BITS, bool)
    wanted[[r[0] for r in chosen.select(_filter_bucket(F.col("node"))).distinct().collect()]] = True
    wanted = np.packbits(wanted)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(wanted).astype(bool)
        done: set[int] = set()
        for batch in (part for every in batches for part in slices(every, 0, SLICE)):
            nodes, sizes, data = [], [], []
            for at, items in enumerate(shingle_sets(batch.column(0), SHINGLE)):
                node = _node(items)
                if node is not None and node not in done and passes[(node % (1 << 64)) >> (64 - ORDER_BITS)]:
                    done.add(node)
                    nodes.append(node)
                    sizes.append(len(items))
                    data.append(_counts(items, FINE_GROUPS) if fine
                                else zlib.compress(batch.column(0)[at].as_buffer(), 1))
            columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns if fine else columns[::2], names)

    return docs.select(text_column).mapInArrow(
        choose, "node bigint, size bigint, counts binary" if fine else "node bigint, text binary")


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by group: links of truly similar sets that join all that are connected."""
    for batch in whole_groups(batches, "group"):
        group, node = (batch.column(c).to_numpy() for c in ("group", "node"))
        texts = batch.column("text")
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        pairs = []
        for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(group)]):
            whole = pa.array([zlib.decompress(texts[i].as_buffer()) for i in range(first, last)], pa.binary())
            sets = [items for part in slices(pa.record_batch([whole.cast(pa.string())], ["text"]), 0, SLICE)
                    for items in shingle_sets(part.column(0), SHINGLE)]
            pairs += [(int(node[first + a]), int(node[first + b])) for a, b in linked(sets)]
        if pairs:
            src, dst = zip(*pairs)
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                             ["src", "dst"])


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar sets, as many as it takes to connect all that similar pairs connect."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    holders = owner[order]
    edges = np.append(np.flatnonzero(np.diff(code[order], prepend=-1)), len(order))
    label = np.arange(len(sets))
    ends = np.cumsum(sizes)
    pairs = []
    for one in range(len(sets) - 1):
        own = code[ends[one] - sizes[one]:ends[one]]
        held = edges[own + 1] - edges[own]
        places = np.repeat(edges[own] - np.cumsum(held) + held, held) + np.arange(held.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        similar = WHOLE * shared >= PART * (sizes[one] + sizes - shared)
        for other in np.flatnonzero(similar & (label != label[one])):
            if label[other] != label[one]:
                pairs.append((one, int(other)))
                label[label == label[other]] = label[one]
        if (label == label[0]).all():
            break
    return pairs


def similarity_components(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The connected groups of documents whose shingle sets are alike.

    Returns a row for each document: ``id_column``, ``n_shingles`` and
    ``component_id``, the least id reachable by links, its own included.
    Documents without words have no shingle and stay alone.  Equal sets are
    one node of the graph, so copies cost no more than one document.
    """
    described = stored(_described(docs, id_column, text_column))
    frequent = [tuple(r) for r in described.where("bucket is not null").groupBy("bucket")
                .agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen")).limit(FREQUENT).collect()]
    rows = described.where("bucket is null").select("_id", "node", "size", "counts")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("_id").alias("least"), F.first("size").alias("size"), F.first("counts").alias("counts")))

    items = over_all_tasks(_first_items(docs, text_column, frequent), "item")
    # Similar sets share many items: the sets that meet at several items are one group.
    shared = (items.groupBy("item").agg(F.collect_set("short").alias("nodes"))
              .where(F.size("nodes") > 1).select(F.sort_array("nodes").alias("nodes")).distinct()
              .select(F.xxhash64("nodes").alias("item"), "nodes"))
    # Small groups with the same first set share most pairs: one task takes them and gives each pair once.
    shared = shared.select("item", F.when(F.size("nodes") <= LEAF, F.col("nodes")[0]).otherwise(F.col("item"))
                           .alias("place"), F.explode("nodes").alias("short"))
    short = nodes.withColumn("short", F.shiftright("node", 64 - NODE_BITS))
    alike = short.groupBy("short").count().where("count > 1").select(
        F.col("short").alias("item"), F.col("short").alias("place"), "short")
    possible = stored(shared.union(alike).join(short, "short")
                      .select("place", "item", "node", "size", "counts")
                      .repartition("place").sortWithinPartitions("item")
                      .mapInArrow(_possible, "src bigint, dst bigint, pair boolean").distinct())

    ends = possible.where("pair and src <> dst").select(F.explode(F.array("src", "dst")).alias("node"))
    vectors = stored(_chosen_sets(docs, text_column, ends, fine=True).dropDuplicates(["node"]))
    families = stored(_families(stored(_narrowed(possible, vectors)), nodes))
    # Whole sets are large: only texts of the families' sets move, by node and by group.
    links = stored(families.join(_chosen_sets(docs, text_column, families, fine=False), "node")
                   .dropDuplicates(["group", "node"]).repartition("group").sortWithinPartitions("group")
                   .mapInArrow(_links, "src bigint, dst bigint").distinct())
    labels = connected_components(links, stored)
    least = (labels.join(nodes, "node").groupBy("label").agg(F.min("least").alias("component_id"))
             .join(labels, "label").select("node", "component_id"))
    joined = nodes.select("node", "least").join(least, "node", "left").select(
        "node", F.coalesce("component_id", "least").alias("component_id"))
    return rows.join(joined, "node", "left").select(
        F.col("_id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "_id").alias("component_id"))

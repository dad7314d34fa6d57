"""The social graph: subscriptions, contacts, candidate pairs, components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.parsing import parse_integer_id
from roamlake.settings import over_all_tasks, shared_dir

LISTED = 200        # channels or contacts up to which a user's rows carry them as lists
BLOCK = 1024        # users of a group that are paired with the others at a time, more in the largest groups
MOST_BLOCKS = 16    # blocks of a group; the others of the group are copied to each


def _ev(field: str) -> F.Column:
    return F.col("event")[field]


def subscription_rows(events: DataFrame) -> DataFrame:
    """Subscription rows as ``channel_id, user_id, date``.

    The subscriber is ``event.user`` read as an integer; rows with a null
    channel or an unreadable user are ignored.
    """
    return (events.where(F.col("event_type") == "subscription")
            .select(_ev("subscription_channel").alias("channel_id"),
                    parse_integer_id(_ev("user")).alias("user_id"), "date")
            .where(F.col("channel_id").isNotNull() & F.col("user_id").isNotNull()))


def subscription_edges(events: DataFrame) -> DataFrame:
    """Distinct (channel, user) edges with first delivery day and row count."""
    return (subscription_rows(events).groupBy("channel_id", "user_id")
            .agg(F.min("date").alias("first_day"), F.count(F.lit(1)).alias("rows")))


def direct_messages(events: DataFrame) -> DataFrame:
    """Messages between two different users: ``sender, recipient, date``."""
    return (events.where(F.col("event_type") == "message")
            .select(_ev("message_from").alias("sender"), _ev("message_to").alias("recipient"), "date")
            .where(F.col("sender").isNotNull() & F.col("recipient").isNotNull()
                   & (F.col("sender") != F.col("recipient"))))


def contact_edges(events: DataFrame) -> DataFrame:
    """Undirected contacts stored in both directions.

    Columns ``user_id, contact_id, first_day, messages``; a message counts for
    both orientations of its pair, so both carry equal values.
    """
    dm = direct_messages(events)
    both = dm.select(F.explode(F.array(
        F.struct(F.col("sender").alias("user_id"), F.col("recipient").alias("contact_id")),
        F.struct(F.col("recipient").alias("user_id"), F.col("sender").alias("contact_id")))
    ).alias("e"), "date").select("e.user_id", "e.contact_id", "date")
    return (both.groupBy("user_id", "contact_id")
            .agg(F.min("date").alias("first_day"), F.count(F.lit(1)).alias("messages")))


def contact_pairs(events: DataFrame) -> DataFrame:
    """Contacts as unordered pairs ``user_left < user_right`` with first day."""
    dm = direct_messages(events)
    return (dm.groupBy(F.least("sender", "recipient").alias("user_left"),
                       F.greatest("sender", "recipient").alias("user_right"))
            .agg(F.min("date").alias("first_day")))


def with_ties(people: DataFrame, subs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add to the people of each day what decides whom they can be paired with.

    ``people`` has unique ``date, user_id``; ``subs`` holds ``channel_id,
    user_id, since`` and ``contacts`` is that of :func:`contact_pairs`.  Adds
    the ``channels``, largest first, the contacts with a higher ID who are among the
    day's people (``known``), and whether either list is long (``many``).
    People without a channel are dropped.
    """
    keys = people.select("date", "user_id")
    sizes = subs.groupBy("channel_id").agg((-F.count(F.lit(1))).alias("order"))
    channels = (keys.join(subs.join(sizes, "channel_id"), "user_id").where(F.col("since") <= F.col("date"))
                .groupBy("date", "user_id")
                .agg(F.sort_array(F.collect_list(F.struct("order", "channel_id")))["channel_id"].alias("channels")))
    known = (contacts.join(keys.withColumnRenamed("user_id", "user_left"), "user_left")
             .where(F.col("first_day") <= F.col("date"))
             .join(keys.withColumnRenamed("user_id", "user_right"), ["date", "user_right"])
             .groupBy("date", F.col("user_left").alias("user_id")).agg(F.collect_list("user_right").alias("known")))
    known_or_none = F.coalesce("known", F.array().cast("array<bigint>"))
    tied = (people.join(channels, ["date", "user_id"]).join(known, ["date", "user_id"], "left")
            .withColumn("known", known_or_none)
            .withColumn("many", F.greatest(F.size("channels"), F.size("known")) > LISTED))
    shared_dir(people.sparkSession)
    return over_all_tasks(tied, "date", "user_id").checkpoint()


def new_partners(people: DataFrame, contacts: DataFrame, left: list[str], right: list[str],
                 meet: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Pairs of a day's people who share a channel and are no contacts, each once.

    ``people`` comes from :func:`with_ties`; its columns ``left`` and ``right``
    are kept for either user as ``left_*`` and ``right_*``.  ``meet`` joins
    left and right rows of equal ``date, channel_id`` and may drop pairs.

    A pair is taken at the largest channel that both have, so that pairs need
    no shuffle to be told apart.  Most pairs meet there, where few channels come
    before and the test is short.  Only pairs of users with long lists are grouped.
    Columns: ``date, user_left, user_right, shared_channels`` and the kept ones.
    """
    place = [c for c in ("cube",) if c in people.columns]

    def rows(side: str, columns: list[str], many: bool | None, lists: list[str]) -> DataFrame:
        chosen = people if many is None else people.where(F.col("many") == many)
        listed = chosen.select("*", F.posexplode("channels").alias("_at", "channel_id"))
        if lists:
            listed = listed.withColumn("before", F.slice("channels", F.lit(1), F.col("_at")))
        return listed.select("date", *place, F.col("user_id").alias(f"user_{side}"),
                             *[F.col(c).alias(f"{side}_{c}") for c in [*columns, *lists]], "channel_id")

    kept = [*[f"left_{c}" for c in left], *[f"right_{c}" for c in right]]
    common = F.size(F.array_intersect("left_channels", "right_channels")).cast("bigint")
    ordered = F.col("user_left") < F.col("user_right")
    few = (meet(rows("left", left, False, ["channels", "before", "known"]),
                rows("right", right, False, ["channels", "before"]))
           .where(ordered & ~F.arrays_overlap("left_before", "right_before")
                  & ~F.array_contains("left_known", F.col("user_right")))
           .select("date", "user_left", "user_right", common.alias("shared_channels"), *kept))
    many = (meet(rows("left", left, True, []), rows("right", right, None, []))
            .unionByName(meet(rows("left", left, False, []), rows("right", right, True, [])))
            .where(ordered).groupBy("date", "user_left", "user_right")
            .agg(F.count(F.lit(1)).alias("shared_channels"), *[F.first(c).alias(c) for c in kept]))
    met = contacts.select(F.col("user_left").alias("_l"), F.col("user_right").alias("_r"), "first_day")
    many = many.join(met, (F.col("user_left") == F.col("_l")) & (F.col("user_right") == F.col("_r"))
                     & (F.col("first_day") <= F.col("date")), "left_anti")
    return few.unionByName(many)


def in_blocks(left: DataFrame, right: DataFrame, keys: tuple[str, ...] = ("date", "channel_id"),
              spread: Callable[[DataFrame], DataFrame] = lambda groups: groups) -> DataFrame:
    """Join rows of equal ``keys``; a large group's left rows are dealt to several tasks.

    ``spread`` may repeat the right rows' groups with other keys, to meet left
    rows there.  Right rows are copied only to groups that have left rows, and
    to a bounded number of blocks, so that copies grow like the rows.
    """
    blocks = left.groupBy(*keys).agg(
        F.least(F.ceil(F.count(F.lit(1)) / BLOCK), F.lit(MOST_BLOCKS)).cast("int").alias("blocks"))
    dealt = left.join(blocks, [*keys]).withColumn("block", F.pmod(F.xxhash64("user_left"), "blocks").cast("int"))
    own = {key: f"own_{key}" for key in keys}
    groups = right.select(*keys, *[F.col(key).alias(name) for key, name in own.items()]).distinct()
    targets = (spread(groups).join(blocks, [*keys]).groupBy(*own.values())
               .agg(F.collect_list(F.struct(*keys, "blocks")).alias("targets")))
    copied = (right.withColumnsRenamed(own).join(targets, [*own.values()]).withColumn("target", F.explode("targets"))
              .select(*[c for c in right.columns if c not in keys], "target.*")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    by = [*keys, "block"]
    return over_all_tasks(dealt.drop("blocks"), *by).join(over_all_tasks(copied.drop("blocks"), *by), by)


def overlapping_channels(subs: DataFrame, min_shared: int) -> DataFrame:
    """Channel pairs with at least ``min_shared`` common subscribers: ``channel_a, channel_b, shared_users``.

    ``subs`` holds distinct ``channel_id, user_id``.  Each channel sets aside
    its ``min_shared - 1`` subscribers with the most channels.  Channels that
    share enough users share one whom neither sets aside, so a user set aside
    by two channels needs no row for that pair and is counted at the end.
    """
    degree = subs.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    busiest = Window.partitionBy("channel_id").orderBy(F.desc("degree"), F.desc("user_id"))
    aside = (subs.join(degree, "user_id").withColumn("rank", F.row_number().over(busiest))
             .where(F.col("rank") < min_shared).groupBy("channel_id").agg(F.collect_list("user_id").alias("aside")))
    none = F.array().cast("array<bigint>")
    marked = (subs.join(aside, "channel_id", "left")
              .select("user_id", "channel_id", F.array_contains(F.coalesce("aside", none), F.col("user_id")).alias("out")))
    one = marked.where("not out").select("user_id", F.col("channel_id").alias("one"))
    other = marked.select("user_id", F.col("channel_id").alias("other"), "out")
    met = (one.join(other, "user_id").where("one < other or (out and one > other)")
           .groupBy(F.least("one", "other").alias("channel_a"), F.greatest("one", "other").alias("channel_b"))
           .agg(F.count(F.lit(1)).alias("met")))

    def end(name: str) -> DataFrame:
        return aside.select(F.col("channel_id").alias(f"channel_{name}"), F.col("aside").alias(f"aside_{name}"))

    both_aside = F.size(F.array_intersect(F.coalesce("aside_a", none), F.coalesce("aside_b", none)))
    return (met.join(end("a"), "channel_a", "left").join(end("b"), "channel_b", "left")
            .select("channel_a", "channel_b", (F.col("met") + both_aside).alias("shared_users"))
            .where(F.col("shared_users") >= min_shared))


def connected_components(edges: DataFrame, checkpoint=None) -> DataFrame:
    """Label each vertex with the smallest vertex ID of its component.

    ``edges`` holds undirected edges ``src, dst``.  Each round, all vertices of
    one label look for the smallest label among their neighbours and take it
    together, then that label's own new label.  Whole groups merge at once, so
    the rounds grow with the logarithm of the graph's size, not with the
    length of its chains.  Lineage is cut every round with ``checkpoint`` (a
    function DataFrame -> DataFrame), so the plan stays small.
    """
    cut = checkpoint or (lambda df: df)
    both = cut(edges.select("src", "dst")
               .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
               .distinct())
    labels = cut(both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("src")).alias("label")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("near")))
        groups = cut(labels.join(near, "node").groupBy("label")
                     .agg(F.least(F.min("near"), F.col("label")).alias("next")))
        if not groups.where("next < label").limit(1).count():
            return labels
        after = groups.select(F.col("label").alias("next"), F.col("next").alias("after"))
        groups = groups.join(after, "next", "left").select("label", F.coalesce("after", "next").alias("next"))
        labels = cut(labels.join(groups, "label").select("node", F.col("next").alias("label")))

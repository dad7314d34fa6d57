"""Streaming jobs over the staged layer."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roamlake import schemas
from roamlake.operators.locate import locate_messages
from roamlake.operators.normalize import messages
from roamlake.sources.events import flatten_payload
from roamlake.streaming.feeds import (changelog_writer, latest_rows, run_to_end,
                                      staged_stream)


def stream_locate(spark: SparkSession, staging_root: str, cities: DataFrame, out: str,
                  checkpoint: str) -> None:
    """Locate staged messages as they land; append rows by day and type."""
    src = staged_stream(spark, staging_root, event_type="message")
    located = locate_messages(messages(src), cities)
    writer = (located.writeStream.format("parquet").outputMode("append")
              .partitionBy("date", "event_type").option("path", out))
    run_to_end(writer, checkpoint)


def stream_dedup(spark: SparkSession, staging_root: str, out: str, checkpoint: str) -> None:
    """Pass each distinct raw row on once, however far apart its repeats arrive.

    Rows are compared on every column; the set of rows seen lives in the
    query's state store.
    """
    src = flatten_payload(staged_stream(spark, staging_root))
    distinct = src.dropDuplicates()
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .partitionBy("date").option("path", out))
    run_to_end(writer, checkpoint)


LATEST_CITY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("last_message_ts", T.TimestampNTZType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("last_seen_day", T.DateType()),
])


def stream_latest_city(spark: SparkSession, staging_root: str, cities: DataFrame,
                       changelog: str, checkpoint: str) -> DataFrame:
    """Keep each user's latest located message as messages arrive.

    A running maximum per user in update mode: a key changes only when a
    later message arrives, and each change is upserted into a keyed table
    kept as a changelog.
    """
    src = staged_stream(spark, staging_root, event_type="message")
    lm = locate_messages(messages(src), cities).where(
        F.col("city_id").isNotNull() & F.col("message_ts").isNotNull())
    best = F.max(F.struct("message_ts", "city_id", "city_name", "date")).alias("b")
    agg = (lm.groupBy("user_id").agg(best)
           .select("user_id", F.col("b.message_ts").alias("last_message_ts"),
                   F.col("b.city_id").alias("city_id"), F.col("b.city_name").alias("city_name"),
                   F.col("b.date").alias("last_seen_day")))
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog))
    run_to_end(writer, checkpoint)
    return latest_rows(spark, changelog, LATEST_CITY, ["user_id"])


def _counter(key_names: list[str]):
    def update(key: tuple, batches: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            messages_so_far, users = state.get
            seen = set(users)
        else:
            messages_so_far, seen = 0, set()
        for pdf in batches:
            messages_so_far += len(pdf)
            seen.update(int(u) for u in pdf["user_id"])
        state.update((messages_so_far, sorted(seen)))
        row = dict(zip(key_names, key))
        row.update(messages=messages_so_far, senders=len(seen))
        yield pd.DataFrame([row])
    return update


def stream_zone_counts(spark: SparkSession, staging_root: str, cities: DataFrame,
                       keys: dict[str, F.Column], key_schema: list[T.StructField],
                       changelog: str, checkpoint: str) -> DataFrame:
    """Running message and distinct-sender counts per zone and period.

    A custom stateful operator keeps, per key, the message count and the
    set of senders seen; every micro-batch emits the keys it changed, with
    no lateness cut-off, so late rows still update their window.
    """
    src = staged_stream(spark, staging_root, event_type="message")
    lm = locate_messages(messages(src), cities, city_only=True)
    keyed = lm.select(*[c.alias(n) for n, c in keys.items()], "user_id")
    names = list(keys)
    out = T.StructType(key_schema + [T.StructField("messages", T.LongType()),
                                     T.StructField("senders", T.LongType())])
    state = T.StructType([T.StructField("messages", T.LongType()),
                          T.StructField("users", T.ArrayType(T.LongType()))])
    counted = keyed.groupBy(*names).applyInPandasWithState(
        _counter(names), out, state, "Update", GroupStateTimeout.NoTimeout)
    writer = counted.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog))
    run_to_end(writer, checkpoint)
    return latest_rows(spark, changelog, out, names)


LOCATED = schemas.LOCATED_MESSAGES

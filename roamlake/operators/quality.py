"""Data-quality rules of the raw log and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.parsing import event_time, parse_integer_id
from roamlake.schemas import PAYLOAD_FIELDS
from roamlake.settings import EVENT_TYPES

# Rule codes, in the order they are reported.
REASON_CODES = ("bad_type", "no_actor", "bad_time", "bad_position", "no_channel")


def rule_flags(events: DataFrame) -> dict[str, F.Column]:
    """One boolean column per rule, true when a raw row breaks it."""
    et = F.col("event_type")
    ev = F.col("event")
    lat, lon = F.col("lat"), F.col("lon")
    no_actor = (F.when(et == "message", ev["message_from"].isNull())
                .when(et == "reaction", parse_integer_id(ev["reaction_from"]).isNull())
                .when(et == "subscription", parse_integer_id(ev["user"]).isNull())
                .otherwise(F.lit(False)))
    bad_position = (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
                    | (F.abs(lat) > 90) | (F.abs(lon) > 180))
    return {
        "bad_type": ~F.coalesce(et.isin(list(EVENT_TYPES)), F.lit(False)),
        "no_actor": no_actor,
        "bad_time": event_time().isNull(),
        "bad_position": F.coalesce(bad_position, F.lit(True)),
        "no_channel": F.coalesce((et == "subscription") & ev["subscription_channel"].isNull(),
                                 F.lit(False)),
    }


def with_reasons(events: DataFrame) -> DataFrame:
    """Add ``reasons``: the codes of every rule the row breaks, in rule order."""
    flags = rule_flags(events)
    codes = F.array_compact(F.array(*[F.when(flags[c], F.lit(c)) for c in REASON_CODES]))
    return events.withColumn("reasons", codes)


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with ``reasons``, clean rows) of a raw log."""
    flagged = with_reasons(events)
    bad = flagged.where(F.size("reasons") > 0)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def quality_by_day(events: DataFrame) -> DataFrame:
    """Per delivery day: rows, rows breaking each rule, and clean rows."""
    flags = rule_flags(events)
    any_bad = F.lit(False)
    for c in REASON_CODES:
        any_bad = any_bad | flags[c]
    return (events.groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(flags[c]).alias(c) for c in REASON_CODES],
                 F.count_if(~any_bad).alias("clean_rows")))


def volume_by_day_type(events: DataFrame) -> DataFrame:
    """Rows, distinct rows and late rows per (delivery day, event type).

    Identical rows are first combined (with their count) in one
    aggregation, so repeats are counted without a second pass.
    """
    when_ts = event_time()
    late = F.coalesce(F.to_date(when_ts) < F.col("date"), F.lit(False))
    keyed = events.select(*[F.col("event")[f].alias(f) for f in PAYLOAD_FIELDS],
                          "event_type", "lat", "lon", "date", late.alias("_late"))
    per_row = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("date", "event_type")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).alias("late_rows")))


def arrival_lag(events: DataFrame) -> DataFrame:
    """Rows per (delivery day, days between event time and delivery)."""
    when_ts = event_time()
    return (events.select("date", F.datediff("date", F.to_date(when_ts)).alias("lag_days"))
            .where(F.col("lag_days").isNotNull())
            .groupBy("date", "lag_days").agg(F.count(F.lit(1)).alias("rows")))

"""Flattening the sparse event payload into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.parsing import event_time, message_time, parse_integer_id

def _ev(field: str) -> F.Column:
    return F.col("event")[field]


def normalize_events(events: DataFrame) -> DataFrame:
    """Every event as typed columns: actor, time, position, recipient, channel.

    One row per input row.  The actor is the sender of a message, the
    reacting user of a reaction and the subscriber of a subscription, text IDs
    read as whole integers.  The time follows the message rule for messages
    and ``datetime`` otherwise, with offsets applied.
    """
    et = F.col("event_type")
    actor = (F.when(et == "message", _ev("message_from"))
             .when(et == "reaction", parse_integer_id(_ev("reaction_from")))
             .when(et == "subscription", parse_integer_id(_ev("user"))))
    channel = (F.when(et == "message", _ev("channel_id"))
               .when(et == "subscription", _ev("subscription_channel")))
    return events.select(
        "event_type",
        actor.alias("actor_id"),
        event_time().alias("event_time"),
        "lat", "lon", "date",
        _ev("message_id").alias("message_id"),
        _ev("message_to").alias("recipient_id"),
        channel.alias("channel_id"),
        _ev("reaction_type").alias("reaction_type"),
        _ev("message").alias("message_text"),
    )


def messages(events: DataFrame, *extra: str) -> DataFrame:
    """Message rows with a sender, as sender, UTC time and position in radians.

    Columns: ``user_id, message_ts, lat_rad, lon_rad, date`` and ``extra`` ones
    of the input.  Unparseable
    times stay as null; null and NaN coordinates pass through.
    """
    return (events
            .where((F.col("event_type") == "message") & _ev("message_from").isNotNull())
            .select(_ev("message_from").alias("user_id"),
                    message_time().alias("message_ts"),
                    F.radians("lat").alias("lat_rad"),
                    F.radians("lon").alias("lon_rad"),
                    "date", *extra))


def event_actors(events: DataFrame) -> DataFrame:
    """The acting user of each reaction and subscription.

    ``user`` read as an integer, else ``reaction_from`` read as an integer;
    both are read before choosing.  Columns: ``date, event_type, user_id``.
    """
    return (events
            .where(F.col("event_type").isin("reaction", "subscription"))
            .select("date", "event_type",
                    F.coalesce(parse_integer_id(_ev("user")),
                               parse_integer_id(_ev("reaction_from"))).alias("user_id")))

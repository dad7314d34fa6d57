"""Small hand-made inputs for rule tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from roamlake import schemas

PAYLOAD = schemas.PAYLOAD_FIELDS


def event(event_type, day, lat=-33.0, lon=151.0, **payload):
    p = {k: None for k in PAYLOAD}
    p.update(payload)
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (tuple(p[k] for k in PAYLOAD), event_type, lat, lon, d)


def message(user, ts, day=None, lat=-33.0, lon=151.0, to=None, channel=None, use_datetime=False):
    day = day or ts[:10]
    if use_datetime or to is None:
        return event("message", day, lat, lon, message_from=user, datetime=ts,
                     channel_id=channel, message_to=to)
    return event("message", day, lat, lon, message_from=user, message_ts=ts, message_to=to)


def reaction(user, ts, day=None):
    return event("reaction", day or ts[:10], reaction_from=str(user), datetime=ts)


def subscription(user, channel, ts, day=None):
    return event("subscription", day or ts[:10], user=str(user), subscription_channel=channel,
                 datetime=ts)


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def cities(spark, rows):
    """Rows of (city_id, name, timezone, lat_degrees, lon_degrees)."""
    conv = [(i, n, tz, None if la is None else math.radians(la),
             None if lo is None else math.radians(lo)) for i, n, tz, la, lo in rows]
    return spark.createDataFrame(conv, schemas.CITIES)


def two_cities(spark):
    """City A (1) at (-33, 151) in Sydney and city B (2) at (-35, 138.6) in Adelaide."""
    return cities(spark, [(1, "A", "Australia/Sydney", -33.0, 151.0),
                          (2, "B", "Australia/Adelaide", -35.0, 138.6)])

"""Row slices of the event log by delivery day and event type.

All of them filter on the delivery day ``date`` (the partition key of the
stored layers), never on the event's own time, so they prune directories
and push down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(value) -> dt.date:
    """First day of the month holding ``value`` (any date in it)."""
    return as_date(value).replace(day=1)


def next_month(value) -> dt.date:
    m = month_start(value)
    return (m + dt.timedelta(days=32)).replace(day=1)


def of_types(events: DataFrame, types: str | Sequence[str]) -> DataFrame:
    """Events whose ``event_type`` is one of ``types`` (exact match)."""
    wanted = [types] if isinstance(types, str) else list(types)
    if not wanted:
        raise ValueError("types must not be empty")
    return events.where(F.col("event_type").isin(wanted))


def on_day(events: DataFrame, day) -> DataFrame:
    """Events delivered on ``day``."""
    return events.where(F.col("date") == F.lit(as_date(day)))


def in_month(events: DataFrame, any_day) -> DataFrame:
    """Events delivered in the calendar month holding ``any_day``."""
    start, end = month_start(any_day), next_month(any_day)
    return events.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def up_to_day(events: DataFrame, day) -> DataFrame:
    """Events delivered on or before ``day``: the history a daily job sees."""
    return events.where(F.col("date") <= F.lit(as_date(day)))


def between_days(events: DataFrame, first, last) -> DataFrame:
    """Events delivered from ``first`` to ``last``, both included."""
    return events.where(F.col("date").between(F.lit(as_date(first)), F.lit(as_date(last))))


def day_range(first, last) -> list[dt.date]:
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def month_range(first, last) -> list[dt.date]:
    out, m, end = [], month_start(first), month_start(last)
    while m <= end:
        out.append(m)
        m = next_month(m)
    return out

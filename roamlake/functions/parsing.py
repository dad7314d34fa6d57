"""Reading dirty text fields as typed values, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date and a time with something after it: an offset or region ('Z', '+10', '-0330', 'Asia/Tokyo').
_ZONED = r"-\d{1,2}[T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d*)?\s*[^\s\d.]"
# A whole integer with optional sign, surrounded by optional white space.
_INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"


def utc_time(text: str) -> Column:
    """The SQL expression ``text`` read as event time, a UTC ``timestamp_ntz``.

    Text without an offset is UTC already; an explicit offset or region name
    is applied, so ``2022-01-01T11:09:20+10`` becomes ``2022-01-01 01:09:20``.
    Text without a date, or that Spark cannot read as a timestamp (``n/a``,
    empty text, impossible dates), gives null.  The session time zone plays
    no part.
    """
    zoned = _ZONED.replace("\\", "\\\\")
    return F.expr(f"CASE WHEN {text} RLIKE '{zoned}' THEN timestampadd(MICROSECOND, "
                  f"unix_micros(try_cast({text} AS TIMESTAMP_LTZ)), TIMESTAMP_NTZ'1970-01-01 00:00:00') "
                  f"ELSE try_cast({text} AS TIMESTAMP_NTZ) END")


def parse_integer_id(text: Column) -> Column:
    """Read an ID stored as text: a whole integer after trimming white space.

    ``' 42 '`` reads as 42; ``'42.0'``, ``'unknown'``, empty text, null and
    values outside the long range read as null.
    """
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


_MESSAGE_TEXT_SQL = "coalesce(event.message_ts, event.datetime)"
_EVENT_TEXT_SQL = ("CASE WHEN event_type = 'message' THEN coalesce(event.message_ts, event.datetime) "
                   "ELSE event.datetime END")


def message_time() -> Column:
    """UTC time of a raw message row: ``message_ts`` when set, else ``datetime``.

    The choice is made on the raw text, before parsing, so an unreadable
    ``message_ts`` does not fall back to ``datetime``.
    """
    return utc_time(_MESSAGE_TEXT_SQL)


def event_time() -> Column:
    """UTC time of any raw event row: the message rule, else ``datetime``."""
    return utc_time(_EVENT_TEXT_SQL)

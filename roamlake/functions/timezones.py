"""Time-zone handling: validating region IDs and converting UTC to wall time."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region IDs known to the Python time-zone database; a fixed list of a few
# hundred names that does not depend on the data.
_REGION_IDS = sorted(zoneinfo.available_timezones())
# The names as one SQL array literal, so the list is sent to the JVM once.
_REGION_ARRAY_SQL = "array(" + ", ".join("'" + z.replace("'", "''") + "'" for z in _REGION_IDS) + ")"


def is_region_id(tz: Column) -> Column:
    """True for an existing time-zone region ID, matched exactly.

    The text must be a known region name (case and spaces count) and must
    also be accepted by the JVM's zone rules, which ``convert_timezone``
    uses, so a validated zone can never fail a later conversion.
    """
    jvm_ok = F.try_to_timestamp(
        F.concat(F.lit("2000-01-01 00:00:00 "), tz), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    known = F.array_contains(F.expr(_REGION_ARRAY_SQL), tz)
    return F.coalesce(known & jvm_ok.isNotNull(), F.lit(False))


def local_wall_time(utc_ts: Column, tz: Column) -> Column:
    """UTC ``timestamp_ntz`` as wall-clock time in a zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), tz, utc_ts)


def hour_of(time: str) -> Column:
    """The hour in which a ``timestamp_ntz`` column lies, whatever the session's time zone."""
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), extract(SECOND FROM {time}))")

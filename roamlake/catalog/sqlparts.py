"""DuckDB building blocks for the statements that state job results.

The statements run over views named after the input tables:
``geo_events``, ``geo_events_late`` and ``cities``.
"""

# Event time text: date, clock, optional fraction, optional UTC offset.
TIME_PATTERN = (r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)"
                r"\s*(Z|[+-]\d{2}:?\d{2})?\s*$")
INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"


def parse_time(text: str) -> str:
    """UTC timestamp from time text, offset applied, else NULL."""
    p = TIME_PATTERN
    off = f"regexp_extract({text}, '{p}', 3)"
    secs = (f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE "
            f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(substr({off}, 2, 2) AS INTEGER) * 3600 + "
            f"CAST(right({off}, 2) AS INTEGER) * 60) END)")
    return (f"(CASE WHEN regexp_matches({text}, '{p}') THEN "
            f"TRY_CAST(regexp_extract({text}, '{p}', 1) AS TIMESTAMP) "
            f"- to_seconds({secs}) END)")


def parse_id(text: str) -> str:
    p = INTEGER_PATTERN
    return (f"(CASE WHEN regexp_matches({text}, '{p}') THEN "
            f"TRY_CAST(regexp_extract({text}, '{p}', 1) AS BIGINT) END)")


MESSAGE_TIME = parse_time("coalesce(event.message_ts, event.datetime)")
EVENT_TIME = parse_time(
    "CASE WHEN event_type = 'message' THEN coalesce(event.message_ts, event.datetime) "
    "ELSE event.datetime END")

VALID_POS = "(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))"

VALID_CITIES = """
vc AS (
  SELECT DISTINCT city_id, city_name, timezone, rad_latitude, rad_longitude
  FROM cities
  WHERE rad_latitude IS NOT NULL AND rad_longitude IS NOT NULL
    AND NOT isnan(rad_latitude) AND NOT isnan(rad_longitude)
    AND timezone IN (SELECT name FROM pg_timezone_names())
)"""

H = ("((1 - cos({b_lat} - {a_lat}) + cos({a_lat}) * cos({b_lat}) * "
     "(1 - cos({b_lon} - {a_lon}))) / 2)")


def h(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    return H.format(a_lat=a_lat, a_lon=a_lon, b_lat=b_lat, b_lon=b_lon)


def km(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    hh = h(a_lat, a_lon, b_lat, b_lon)
    return f"(2 * 6371.0 * asin(sqrt(least(greatest({hh}, 0.0), 1.0))))"


# Messages with a sender, numbered so each keeps its identity through joins.
MESSAGES = f"""
msg AS (
  SELECT row_number() OVER () AS mid, event.message_from AS user_id,
         {MESSAGE_TIME} AS message_ts, lat, lon,
         radians(lat) AS lat_rad, radians(lon) AS lon_rad, date
  FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL
)"""

# Nearest valid city of each message with a usable position; ties lower ID.
NEAREST = f"""
near AS (
  SELECT mid, city_id, city_name, timezone FROM (
    SELECT m.mid, c.city_id, c.city_name, c.timezone,
           row_number() OVER (PARTITION BY m.mid ORDER BY
             {h('m.lat_rad', 'm.lon_rad', 'c.rad_latitude', 'c.rad_longitude')}, c.city_id) AS rn
    FROM msg m CROSS JOIN vc c
    WHERE {VALID_POS.replace('lat', 'm.lat').replace('lon', 'm.lon')}
  ) WHERE rn = 1
)"""

# Located messages of every day (corrected rules).
LOCATED = f"""
{VALID_CITIES},
{MESSAGES},
{NEAREST},
located AS (
  SELECT m.user_id, m.message_ts, n.city_name, n.timezone, n.city_id, m.date,
         'message' AS event_type, m.mid
  FROM msg m LEFT JOIN near n USING (mid)
)"""


def local_time(ts: str, tz: str) -> str:
    return f"(({ts} AT TIME ZONE 'UTC') AT TIME ZONE {tz})"


LAST_DAY = "(SELECT max(date) FROM geo_events)"


# Located messages of every day under the legacy rules: a missing position
# takes the lowest city ID and equal (day, user, time) collapse to the row
# nearest its own city (null distance first, NaN last, then lower city ID).
LOCATED_LITERAL = f"""
{VALID_CITIES},
{MESSAGES},
ranked AS (
  SELECT m.mid, m.user_id, m.message_ts, m.date, c.city_id, c.city_name, c.timezone,
         CASE WHEN m.lat IS NOT NULL AND m.lon IS NOT NULL AND NOT isnan(m.lat)
                   AND NOT isnan(m.lon)
              THEN {h('m.lat_rad', 'm.lon_rad', 'c.rad_latitude', 'c.rad_longitude')} END AS hh,
         coalesce(isnan(m.lat) OR isnan(m.lon), false) AS nan_pos
  FROM msg m CROSS JOIN vc c
),
own AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY hh NULLS FIRST, city_id) AS rn
    FROM ranked) WHERE rn = 1
),
located_lit AS (
  SELECT user_id, message_ts, city_name, timezone, city_id, date, 'message' AS event_type
  FROM (
    SELECT *, row_number() OVER (PARTITION BY date, user_id, message_ts
              ORDER BY nan_pos, hh NULLS FIRST, city_id) AS rk
    FROM own) WHERE rk = 1
)"""

ACTORS = """
acts AS (
  SELECT date, event_type,
         coalesce({user_id}, {reaction_id}) AS user_id
  FROM geo_events WHERE event_type IN ('reaction', 'subscription')
)""".format(user_id=parse_id("event.user"), reaction_id=parse_id("event.reaction_from"))

"""Rules of the jobs on hand-made rows, including the legacy quirks."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roamlake.functions.geo import great_circle_km
from roamlake.functions.parsing import parse_integer_id, utc_time
from roamlake.operators import zones as Z
from roamlake.operators.cities import validate_cities
from roamlake.operators.locate import locate_messages
from roamlake.operators.mobility import (current_city, home_city, home_city_literal,
                                         presence_streaks, travel_route)
from roamlake.operators.normalize import event_actors, messages
from roamlake.plans.user_mart import user_mart_range
from tests.builders import cities, message, raw, reaction, subscription, two_cities

D = dt.date


def test_time_text_parsing(spark):
    df = spark.createDataFrame(
        [("2022-02-01 10:00:00",), ("2022-02-01 10:00:00.123456",),
         ("2022-02-01T20:00:00+10:00",), ("2022-02-01 20:00:00+10",), ("2022-02-01 20:00:00.5 +1000",),
         ("2022-02-01 19:00:00 Asia/Tokyo",), ("2022-02-01T10:00:00Z",), ("2022-02-01",),
         ("n/a",), ("",), (None,), ("2022-02-30 10:00:00",), ("10:00:00",), ("T10:00:00+10:00",)],
        "t string")
    got = [r[0] for r in df.select(utc_time("t")).collect()]
    ten = dt.datetime(2022, 2, 1, 10)
    assert got == [ten, dt.datetime(2022, 2, 1, 10, 0, 0, 123456), ten, ten,
                   dt.datetime(2022, 2, 1, 10, 0, 0, 500000), ten, ten, dt.datetime(2022, 2, 1)] + [None] * 6


def test_integer_ids(spark):
    df = spark.createDataFrame([(" 42 ",), ("42.0",), ("unknown",), ("",), (None,), ("7",)],
                               "t string")
    assert [r[0] for r in df.select(parse_integer_id(F.col("t"))).collect()] == \
        [42, None, None, None, None, 7]


def test_actor_falls_back_to_reaction_from(spark):
    rows = [reaction("7", "2022-02-01 10:00:00")]
    df = raw(spark, rows).withColumn("event", F.col("event").withField("user", F.lit("x")))
    assert event_actors(df).first()["user_id"] == 7


def test_message_time_choice_and_null_sender(spark):
    rows = [
        message(1, "2022-02-01 10:00:00", to=2),  # message_ts only
        message(1, "2022-02-01 11:00:00", use_datetime=True),  # datetime only
        message(None, "2022-02-01 12:00:00"),  # no sender: dropped
    ]
    df = raw(spark, rows)
    bad = raw(spark, [message(1, "n/a", day="2022-02-01", to=2)]).withColumn(
        "event", F.col("event").withField("datetime", F.lit("2022-02-01 13:00:00")))
    got = sorted(((r.user_id, r.message_ts) for r in messages(df.unionByName(bad)).collect()),
                 key=str)
    assert got == sorted([(1, dt.datetime(2022, 2, 1, 10)), (1, dt.datetime(2022, 2, 1, 11)),
                          (1, None)], key=str)


@pytest.mark.parametrize("a,b,km", [((0, 0), (1, 0), 111.195), ((0, 179.999), (0, -179.999), 0.222),
                                    ((0, 0), (0, 180), 20015.087)])
def test_great_circle(spark, a, b, km):
    df = spark.createDataFrame([tuple(math.radians(v) for v in a + b)], "a double, b double, c double, d double")
    got = df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert round(got, 3) == km


def test_distance_is_symmetric(spark):
    df = spark.createDataFrame([(0.1, 2.0, -0.6, 2.6), (-1.5, -3.0, 1.2, 3.1)],
                               "a double, b double, c double, d double")
    one = df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()
    two = df.select(great_circle_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).collect()
    assert [round(r[0], 9) for r in one] == [round(r[0], 9) for r in two]


def test_equal_distance_goes_to_lower_id(spark):
    c = cities(spark, [(2, "B", "UTC", 0.0, 1.0), (1, "A", "UTC", 0.0, -1.0)])
    m = messages(raw(spark, [message(5, "2022-02-01 10:00:00", lat=0.0, lon=0.0)]))
    assert locate_messages(m, c).first()["city_id"] == 1


def test_equal_times_collapse_only_in_literal_mode(spark):
    rows = [message(5, "2022-02-01 10:00:00", lat=-33.0, lon=151.0),
            message(5, "2022-02-01 10:00:00", lat=-34.9, lon=138.7)]
    m = messages(raw(spark, rows))
    c = two_cities(spark)
    assert locate_messages(m, c).count() == 2
    lit = locate_messages(m, c, "literal").collect()
    assert len(lit) == 1


def test_missing_position_city_by_mode(spark):
    m = messages(raw(spark, [message(5, "2022-02-01 10:00:00", lat=None, lon=151.0)]))
    c = two_cities(spark)
    assert locate_messages(m, c).first()["city_id"] is None
    assert locate_messages(m, c, "literal").first()["city_id"] == 1


def test_invalid_cities_are_rejected(spark):
    c = cities(spark, [(1, "A", "Australia/Sydney", -33.0, 151.0),
                       (3, "X", "Australia/Sydney", None, None),
                       (4, "Y", "Australia/Alice", -33.0, 151.0),
                       (5, "Z", "australia/sydney", -33.0, 151.0),
                       (6, "P", "Australia/Perth", -31.9, 115.9),
                       (6, "Q", "Australia/Perth", -31.9, 115.9),
                       (1, "A", "Australia/Sydney", -33.0, 151.0)])
    got = {(r.city_id, r.city_name): (r.valid, r.reason) for r in validate_cities(c).collect()}
    assert got == {(1, "A"): (True, None), (3, "X"): (False, "no_coordinates"),
                   (4, "Y"): (False, "bad_timezone"), (5, "Z"): (False, "bad_timezone"),
                   (6, "P"): (False, "conflicting_id"), (6, "Q"): (False, "conflicting_id")}


def test_local_time_in_city_zone(spark):
    rows = [message(5, "2022-02-01 20:00:00", lat=-33.0, lon=151.0),
            message(6, "2022-02-01 20:00:00", lat=-35.0, lon=138.6)]
    loc = locate_messages(messages(raw(spark, rows)), two_cities(spark))
    got = {r.user_id: r.local_time for r in current_city(loc).collect()}
    assert got == {5: dt.datetime(2022, 2, 2, 7, 0), 6: dt.datetime(2022, 2, 2, 6, 30)}


def test_route_keeps_returns(spark):
    a, b = (-33.0, 151.0), (-35.0, 138.6)
    rows = [message(5, f"2022-02-01 0{i}:00:00", lat=p[0], lon=p[1])
            for i, p in enumerate([a, a, b, a])]
    loc = locate_messages(messages(raw(spark, rows)), two_cities(spark))
    r = travel_route(loc).first()
    assert (r.travel_array, r.travel_count) == (["A", "B", "A"], 3)


def _days_in(city_pos, days, user=5):
    return [message(user, f"{d.isoformat()} 12:00:00", lat=city_pos[0], lon=city_pos[1])
            for d in days]


def _located(spark, rows):
    return locate_messages(messages(raw(spark, rows)), two_cities(spark))


A_POS, B_POS = (-33.0, 151.0), (-35.0, 138.6)


def _span(a, b):
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def test_streak_length_threshold(spark):
    short = _days_in(A_POS, _span(D(2022, 1, 1), D(2022, 1, 26)), user=1)
    long = _days_in(A_POS, _span(D(2022, 1, 1), D(2022, 1, 27)), user=2)
    loc = _located(spark, short + long)
    got = {r.user_id: r.home_city_id for r in home_city(loc, D(2022, 3, 1), 27).collect()}
    assert got == {2: 1}


def test_home_is_latest_streak_not_smallest_key(spark):
    rows = (_days_in(A_POS, _span(D(2022, 2, 1), D(2022, 2, 3)))
            + _days_in(B_POS, _span(D(2022, 2, 5), D(2022, 2, 7))))
    loc = _located(spark, rows)
    assert home_city(loc, D(2022, 2, 9), 3).first()["home_city_id"] == 2
    assert home_city_literal(loc, 3).first()["home_city_id"] == 1


def test_literal_home_uses_run_key(spark):
    a_days = [D(2022, 2, d) for d in (1, 2, 4, 5, 7, 8, 9)]
    rows = _days_in(A_POS, a_days) + _days_in(B_POS, _span(D(2022, 2, 4), D(2022, 2, 6)))
    loc = _located(spark, rows)
    assert home_city_literal(loc, 3).first()["home_city_id"] == 1
    assert home_city(loc, D(2022, 2, 9), 3).first()["home_city_id"] == 1


def test_home_never_reads_later_days(spark):
    loc = _located(spark, _days_in(A_POS, _span(D(2022, 2, 1), D(2022, 2, 3))))
    assert home_city(loc, D(2022, 2, 2), 3).count() == 0
    assert home_city_literal(loc, 3).first()["home_city_id"] == 1


def test_silent_day_breaks_streak_but_other_city_does_not(spark):
    days = _span(D(2022, 2, 1), D(2022, 2, 5))
    rows = _days_in(A_POS, days) + _days_in(B_POS, [D(2022, 2, 3)])
    loc = _located(spark, rows)
    s = presence_streaks(loc, 5).collect()
    assert [(r.city_id, r.start_date, r.end_date, r.days) for r in s] == \
        [(1, D(2022, 2, 1), D(2022, 2, 5), 5)]


def test_user_mart_range_equals_single_days(spark):
    rows = (_days_in(A_POS, _span(D(2022, 2, 1), D(2022, 2, 6)))
            + _days_in(B_POS, _span(D(2022, 2, 7), D(2022, 2, 12))))
    loc = _located(spark, rows)
    c = two_cities(spark)
    def rows_of(df):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}

    whole = rows_of(user_mart_range(loc, c, D(2022, 2, 1), D(2022, 2, 12), 3))
    each = set()
    for d in _span(D(2022, 2, 1), D(2022, 2, 12)):
        each |= rows_of(user_mart_range(loc, c, d, d, 3))
    assert whole == each
    homes = {r.date: r.home_city for r in user_mart_range(loc, c, D(2022, 2, 1), D(2022, 2, 12), 3)
             .collect()}
    assert homes[D(2022, 2, 2)] is None and homes[D(2022, 2, 3)] == "A"
    assert homes[D(2022, 2, 8)] == "A" and homes[D(2022, 2, 9)] == "B"


def _zone_inputs(spark, rows):
    df = raw(spark, rows)
    return df, locate_messages(messages(df), two_cities(spark))


def test_reactions_counted_once_in_last_zone(spark):
    rows = ([reaction(5, f"2022-02-02 0{i}:00:00") for i in range(3)]
            + [message(5, "2022-02-02 10:00:00", lat=A_POS[0], lon=A_POS[1]),
               message(5, "2022-02-02 11:00:00", lat=A_POS[0], lon=A_POS[1])])
    df, loc = _zone_inputs(spark, rows)
    got = Z.zone_mart(df, loc, loc).collect()
    assert [(r.zone_id, r.week_reaction) for r in got] == [(1, 3)]
    lit = Z.zone_mart_literal(df, locate_messages(messages(df), two_cities(spark), "literal"))
    assert [(r.zone_id, r.week_reaction) for r in lit.collect()] == [(1, 18)]


def test_reactions_split_by_zone_in_literal_mode(spark):
    rows = ([reaction(5, "2022-02-02 01:00:00"), reaction(5, "2022-02-02 02:00:00")]
            + [message(5, "2022-02-02 10:00:00", lat=A_POS[0], lon=A_POS[1]),
               message(5, "2022-02-02 11:00:00", lat=B_POS[0], lon=B_POS[1])])
    df, loc = _zone_inputs(spark, rows)
    got = {r.zone_id: r.week_reaction for r in Z.zone_mart(df, loc, loc).collect()}
    assert got == {1: 0, 2: 2}
    lit = Z.zone_mart_literal(df, locate_messages(messages(df), two_cities(spark), "literal"))
    assert {r.zone_id: r.week_reaction for r in lit.collect()} == {1: 4, 2: 4}


def test_new_users_are_first_ever_not_first_in_month(spark):
    rows = [message(5, "2022-01-10 10:00:00", lat=A_POS[0], lon=A_POS[1]),
            message(5, "2022-02-10 10:00:00", lat=A_POS[0], lon=A_POS[1])]
    df, loc = _zone_inputs(spark, rows)
    feb = loc.where(F.col("date") >= D(2022, 2, 1))
    got = Z.zone_mart(df.where(F.col("date") >= D(2022, 2, 1)), feb, loc).first()
    assert (got.week_user, got.month_user) == (0, 0)
    lit_loc = locate_messages(messages(df), two_cities(spark), "literal").where(
        F.col("date") >= D(2022, 2, 1))
    lit = Z.zone_mart_literal(df.where(F.col("date") >= D(2022, 2, 1)), lit_loc)
    assert lit.count() == 0  # message-only week: dropped by the legacy rules


def test_week_before_month_start(spark):
    rows = [message(5, "2022-01-31 10:00:00", lat=A_POS[0], lon=A_POS[1]),
            message(5, "2022-02-01 10:00:00", lat=A_POS[0], lon=A_POS[1])]
    df, loc = _zone_inputs(spark, rows)
    feb = loc.where(F.col("date") >= D(2022, 2, 1))
    got = Z.zone_mart(df.where(F.col("date") >= D(2022, 2, 1)), feb, loc).collect()
    assert [(r.week, r.month, r.week_message) for r in got] == [(D(2022, 1, 31), D(2022, 2, 1), 1)]


def _six_users(spark, contact_pairs, day="2022-02-10"):
    rows = [subscription(u, 100, f"{day} 01:00:00") for u in range(1, 7)]
    rows += [message(u, f"{day} 1{u}:00:00", lat=-33.0 + u * 0.01, lon=151.0) for u in range(1, 7)]
    rows += [message(a, f"{day} 00:30:00", to=b, lat=-33.0, lon=151.0) for a, b in contact_pairs]
    return raw(spark, rows)

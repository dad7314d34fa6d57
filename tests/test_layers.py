"""Marts from stored layers: only what changed is located, and results equal a full rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roamlake.operators.mobility import home_city
from roamlake.operators.zones import zone_mart
from roamlake.plans import layers
from roamlake.plans.locating import located_for_days, read_located
from roamlake.plans.operations import Lake, home_from_state
from roamlake.plans.staging import stage_days, staged
from roamlake.settings import fresh_workspace
from tests.builders import message, raw, reaction, two_cities

JANUARY, FEBRUARY, MARCH = (dt.date(2022, m, 1) for m in (1, 2, 3))


@pytest.fixture
def lake(spark):
    return Lake(fresh_workspace(spark, "layers"))


def mart(rows):
    return sorted(tuple(r) for r in rows.collect())


def rebuilt(events, cities):
    located = located_for_days(events, cities)
    return mart(zone_mart(events, located.where("city_id is not null"), located))


def test_a_second_month_locates_nothing_and_equals_a_rebuild(spark, lake):
    cities = two_cities(spark)
    events = raw(spark, [message(1, "2022-01-30 10:00:00"), message(1, "2022-02-02 10:00:00", lat=-35.0, lon=138.6),
                         message(2, "2022-02-02 11:00:00"), reaction(2, "2022-02-02 12:00:00"),
                         reaction(3, "2022-02-04 12:00:00")])
    assert len(layers.build_zone_mart(spark, events, cities, [FEBRUARY], lake)) == 3
    assert layers.build_zone_mart(spark, events, cities, [JANUARY], lake) == []
    assert mart(layers.read_zone_mart(spark, lake)) == rebuilt(events, cities)


def test_a_stored_day_is_taken_as_it_stands(spark, lake):
    cities = two_cities(spark)
    day = dt.date(2022, 2, 2)
    layers.locate_listed(spark, raw(spark, [message(9, "2022-02-02 09:00:00")]), cities, [day], lake)
    later = raw(spark, [message(1, "2022-02-02 10:00:00"), message(1, "2022-02-03 10:00:00")])
    assert layers.locate_missing(spark, later, cities, lake) == [dt.date(2022, 2, 3)]
    assert sorted(r.user_id for r in read_located(spark, lake.located).collect()) == [1, 9]


def test_a_late_first_message_moves_its_user_to_an_earlier_month(spark, lake):
    cities = two_cities(spark)
    events = raw(spark, [message(1, "2022-02-20 10:00:00"), message(2, "2022-01-20 10:00:00"),
                         message(2, "2022-03-20 10:00:00"), message(3, "2022-03-05 10:00:00")])
    stage_days(events, "2022-01-20", "2022-03-20", lake.staging)
    layers.build_zone_mart(spark, staged(spark, lake.staging), cities, [JANUARY, FEBRUARY, MARCH], lake)
    late = raw(spark, [message(3, "2022-01-21 10:00:00")])
    both = events.union(late)
    assert layers.refresh_zone_mart(spark, events, late, cities, lake) == {JANUARY, MARCH}
    assert mart(layers.read_zone_mart(spark, lake)) == rebuilt(both, cities)
    assert layers.refresh_zone_mart(spark, events, late, cities, lake) == {JANUARY}
    assert mart(layers.read_zone_mart(spark, lake)) == rebuilt(both, cities)


def test_a_stopped_merge_is_done_again(spark, lake, monkeypatch):
    events = raw(spark, [message(1, "2022-02-20 10:00:00")])
    layers.locate_missing(spark, events, two_cities(spark), lake)
    with monkeypatch.context() as stopped:
        stopped.setattr(layers, "record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            layers.merge_first_messages(spark, lake)
    firsts, months = layers.merge_first_messages(spark, lake)
    assert (firsts.count(), months) == (1, {FEBRUARY})
    assert layers.merge_first_messages(spark, lake)[1] == set()


def test_streaks_are_carried_and_begin_anew_before_a_relocated_day(spark, lake):
    cities = two_cities(spark)
    def on(day):
        return message(1, f"2022-02-{day:02d} 10:00:00")

    events = raw(spark, [on(d) for d in (1, 2, 4, 5, 6)] + [message(2, "2022-02-03 10:00:00")])

    def homes(day):
        found = home_from_state(layers.carried_streaks(spark, lake, dt.date(2022, 2, day), 2), 2)
        whole = home_city(read_located(spark, lake.located), dt.date(2022, 2, day), 2)
        rows = [tuple(r) for r in found.collect()]
        assert rows == [tuple(r)[:4] for r in whole.collect()]
        return [(r[2].day, r[3].day) for r in rows]

    layers.locate_missing(spark, events, cities, lake)
    assert [homes(d) for d in (2, 4, 5, 6)] == [[(1, 2)], [(1, 2)], [(4, 5)], [(4, 6)]]
    states = layers.recorded(spark, lake, "streaks").count()
    homes(6)
    assert layers.recorded(spark, lake, "streaks").count() == states
    third = dt.date(2022, 2, 3)
    layers.locate_listed(spark, events.union(raw(spark, [on(3)])), cities, [third], lake)
    assert homes(6) == [(1, 6)]


def test_one_more_day_reads_that_day_only(spark, lake):
    cities = two_cities(spark)
    days = [message(1, f"2022-02-{d:02d} 10:00:00") for d in range(1, 30) if d < 29]
    events = raw(spark, days)
    assert len(layers.build_user_mart(spark, events, cities, "2022-02-27", lake)) == 27
    assert layers.build_user_mart(spark, events, cities, "2022-02-28", lake) == [dt.date(2022, 2, 28)]
    rows = spark.read.parquet(lake.user_mart).where(F.col("home_city") == "A")
    assert rows.count() == 2

"""Stored copies of the inputs: staged events, validated events and published cities."""

from __future__ import annotations

import datetime as dt
from roamlake.functions.timezones import hour_of
from roamlake.plans.staging import stage_day, stage_days, staged
from roamlake.plans.validation import publish_cities, store_validated_events
from roamlake.streaming.feeds import run_to_end, staged_stream
from tests.builders import cities, event, message, raw, subscription

DAY = dt.date(2022, 2, 1)


def test_staging_keeps_empty_and_null_types_apart(spark, tmp_path):
    rows = raw(spark, [event(kind, "2022-02-01") for kind in ("", None, "message", "", "odd/type=1")])
    for number, stage in enumerate([lambda root: stage_day(rows, DAY, root),
                                    lambda root: stage_days(rows, DAY, DAY, root)]):
        root = str(tmp_path / str(number))
        stage(root)
        back = staged(spark, root)
        assert back.columns == rows.columns
        assert sorted((r.event_type for r in back.collect()), key=str) == ["", "", None, "message", "odd/type=1"]
        assert back.where("event_type = ''").count() == 2
        out, progress = str(tmp_path / f"out{number}"), str(tmp_path / f"progress{number}")
        run_to_end(staged_stream(spark, root).select("event_type").writeStream.format("parquet")
                   .option("path", out), progress)
        assert spark.read.parquet(out).where("event_type = ''").count() == 2


def test_validated_events_and_their_reason_counts(spark, tmp_path):
    rows = raw(spark, [message(1, "2022-02-01 10:00:00"), message(None, "n/a", day="2022-02-01"),
                       subscription("x", None, "2022-02-01 10:00:00"), event("", "2022-02-01")])
    quarantined, counts = store_validated_events(spark, rows, str(tmp_path))
    assert quarantined.count() == 3
    assert spark.read.parquet(f"{tmp_path}/clean").count() == 1
    assert {r.reason: r.rows for r in counts.collect()} == {
        "no_actor": 2, "bad_time": 2, "no_channel": 1, "bad_type": 1}


def test_published_cities_include_rows_that_share_an_id(spark, tmp_path):
    rows = cities(spark, [(1, "A", "Australia/Sydney", -33.0, 151.0), (1, "B", "Australia/Sydney", -34.0, 151.0),
                          (2, "C", "Nowhere/Here", 1.0, 1.0), (3, "D", "Europe/Paris", None, 2.0)])
    checked, published = publish_cities(spark, rows.unionByName(rows), str(tmp_path))
    assert checked.count() == 4
    assert sorted(r.city_name for r in published.collect()) == ["A", "B"]


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    # 02:30 does not exist in New York on this day.
    times = spark.sql("select timestamp_ntz'2022-03-13 02:30:59.123456' as t union all select null")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in times.select(hour_of("t")).collect()] == [dt.datetime(2022, 3, 13, 2), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

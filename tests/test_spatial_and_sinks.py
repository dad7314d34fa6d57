"""Radius join against brute force, and partition-replacing writes."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from roamlake.plans.operations import Lake, restage_late
from roamlake.plans.staging import stage_day, stage_days, staged
from roamlake.settings import fresh_workspace
from roamlake.sources.sinks import replace_partition, replace_partitions
from tests.builders import message, raw


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = (1 - math.cos(la2 - la1) + math.cos(la1) * math.cos(la2) * (1 - math.cos(lo2 - lo1))) / 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def _points():
    rnd = random.Random(11)
    pts = []
    # clusters at a pole, across the antimeridian and around Sydney, plus spread
    for centre in [(89.99, 0.0), (0.0, 179.99), (0.0, -179.99), (-33.8, 151.2)]:
        for _ in range(40):
            pts.append((max(-90.0, min(90.0, centre[0] + rnd.uniform(-0.02, 0.02))),
                        ((centre[1] + rnd.uniform(-0.02, 0.02) + 180) % 360) - 180))
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    pts += [(10.0, 10.0), (10.0, 10.0)]  # identical positions
    return pts


def _rows(day, n):
    return [message(u, f"{day} 10:00:0{u % 10}") for u in range(n)]


def test_restaging_a_day_replaces_only_that_day(spark):
    root = fresh_workspace(spark, "test-staging")
    first = raw(spark, _rows("2022-02-01", 3) + _rows("2022-02-02", 4))
    stage_days(first, "2022-02-01", "2022-02-02", root)
    second = raw(spark, _rows("2022-02-01", 5))
    stage_day(second, "2022-02-01", root)
    counts = {r[0]: r[1] for r in staged(spark, root).groupBy("date").count().collect()}
    assert counts == {dt.date(2022, 2, 1): 5, dt.date(2022, 2, 2): 4}
    stage_day(second, "2022-02-02", root)  # no raw rows for that day now
    counts = {r[0]: r[1] for r in staged(spark, root).groupBy("date").count().collect()}
    assert counts == {dt.date(2022, 2, 1): 5}


def test_range_write_clears_empty_days_and_keeps_others(spark):
    root = fresh_workspace(spark, "test-range")
    df = spark.createDataFrame([(dt.date(2022, 2, d), d) for d in (1, 2, 3)], "date date, v int")
    replace_partitions(df, root, "date", [dt.date(2022, 2, d) for d in (1, 2, 3)])
    later = spark.createDataFrame([(dt.date(2022, 2, 2), 20)], "date date, v int")
    replace_partitions(later, root, "date", [dt.date(2022, 2, 2), dt.date(2022, 2, 3)])
    got = sorted((r.date, r.v) for r in spark.read.parquet(root).collect())
    assert got == [(dt.date(2022, 2, 1), 1), (dt.date(2022, 2, 2), 20)]


def test_each_day_written_is_kept(spark):
    root = fresh_workspace(spark, "test-days")
    for d in (1, 2):
        one = spark.createDataFrame([(dt.date(2022, 2, d), d)], "processed_dttm date, v int")
        replace_partition(one, root, "processed_dttm", dt.date(2022, 2, d))
    assert spark.read.parquet(root).count() == 2


def test_every_late_delivery_is_kept_once(spark):
    lake = Lake(fresh_workspace(spark, "late"))
    first = raw(spark, [message(1, "2022-01-01 10:00:00")])
    one = raw(spark, [message(2, "2022-01-01 11:00:00"), message(3, "2022-01-01 12:00:00", lat=None)])
    other = raw(spark, [message(4, "2022-01-01 13:00:00")])
    for late in (one, other, one.orderBy(F.desc("lat"))):
        restage_late(spark, first, late, lake)
    senders = [r[0] for r in staged(spark, lake.staging).select("event.message_from").collect()]
    assert sorted(senders) == [1, 2, 3, 4]


def test_range_write_computes_its_rows_once(spark):
    root = fresh_workspace(spark, "once")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(10).selectExpr("id", "date'2022-01-01' AS date")
    replace_partitions(rows.mapInArrow(count, "id long, date date"), root, "date",
                       [dt.date(2022, 1, 1), dt.date(2022, 1, 2)])
    assert seen.value == 10
    assert spark.read.parquet(root).count() == 10

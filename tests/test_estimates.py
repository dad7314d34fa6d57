"""Approximate summaries within their stated error, and learned models
against held-out truth."""

import math

from pyspark.sql import functions as F

from roamlake.catalog import inputs, insights
from roamlake.operators.learning import city_share_features, home_city_model, predict_home
from roamlake.operators.mobility import home_city, with_city_and_time
from roamlake.operators.normalize import messages
from roamlake.plans.locating import located_for_days
from roamlake.plans.user_mart import city_name_lookup
from tests.compare import duck


def test_distinct_users_error(spark, sf001):
    got = {(r.zone_id, r.month): r.approx_users
           for r in insights.approx_zone_distinct_users_month(spark, sf001).collect()}
    _, exact = duck(sf001, insights.DISTINCT_USERS_EXACT_SQL)
    exact = {(z, m): n for z, m, n in exact}
    assert set(got) == set(exact)
    close = 0
    for k, n in exact.items():
        err = abs(got[k] - n)
        assert err <= max(0.10 * n, 2)
        close += err <= max(0.05 * n, 1)
    assert close >= 0.95 * len(exact)


def test_quantile_ranks(spark, sf001):
    got = {r.zone_id: r for r in insights.approx_messages_per_user_quantiles(spark, sf001).collect()}
    _, rows = duck(sf001, insights.QUANTILE_SAMPLES_SQL)
    for zone, values in rows:
        r = got[zone]
        n = len(values)
        assert r.samples == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_channels(spark, sf001):
    got = {r.channel_id: r.approx_rows for r in insights.approx_top_channels_month(spark, sf001).collect()}
    _, rows = duck(sf001, insights.TOP_CHANNELS_EXACT_SQL)
    assert got == {c: n for c, n in rows}


def test_home_prediction_beats_majority_on_held_out_users(spark, sf001):
    raw = inputs.events(spark, sf001)
    cities = inputs.cities(spark, sf001)
    d = inputs.report_day(raw)
    located = with_city_and_time(located_for_days(raw, cities, city_only=True))
    ids = sorted(r[0] for r in city_name_lookup(cities).select("city_id").collect())
    feats = city_share_features(located, ids)
    known = home_city(located, d, 5).select("user_id", "home_city_id")
    held = known.where(F.abs(F.hash("user_id")) % 3 == 0)
    train = known.join(held, "user_id", "left_anti")
    model = home_city_model(feats, train, [c for c in feats.columns if c != "user_id"])
    pred = predict_home(model, feats.join(held.select("user_id"), "user_id"))
    scored = pred.join(held.withColumnRenamed("home_city_id", "truth"), "user_id")
    n = scored.count()
    assert n >= 20
    acc = scored.where(F.col("home_city_id") == F.col("truth")).count() / n
    majority = (held.groupBy("home_city_id").count().agg(F.max("count")).first()[0]) / n
    assert acc > majority
    assert acc >= 0.6


def test_home_prediction_locates_messages_once(spark, sf001):
    """What fitting and predicting read again and again is stored, not the raw log."""
    predicted = insights.home_city_prediction(spark, sf001, min_days=5)
    assert not [f for f in predicted.inputFiles() if "geo_events" in f]


def test_clusters_cover_every_positioned_message(spark, sf0001):
    raw = inputs.events(spark, sf0001)
    got = insights.location_clusters(spark, sf0001, k=6).collect()
    positioned = messages(raw).where(
        F.col("lat_rad").isNotNull() & F.col("lon_rad").isNotNull()
        & ~F.isnan("lat_rad") & ~F.isnan("lon_rad")).count()
    assert len(got) == 6
    assert sum(r.messages for r in got) == positioned
    assert all(-90 <= r.center_lat <= 90 and -180 <= r.center_lon <= 180 for r in got)

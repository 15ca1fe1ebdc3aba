"""Model features are exact on small built tables; models learn a planted signal and rank held-out rows."""

import datetime
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.operators.features import early_session_behaviour, reservation_features, session_behaviour
from funnelkit.plans import models

DAY0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def _event(user, sid, ts_s, name, url=None, engagement=None, value=None, device="desktop", medium=None,
           session_number=1):
    params = [{"key": "ga_session_id", "value": {"int_value": sid}},
              {"key": "ga_session_number", "value": {"int_value": session_number}}]
    if url is not None:
        params.append({"key": "page_location", "value": {"string_value": url}})
    if engagement is not None:
        params.append({"key": "engagement_time_msec", "value": {"int_value": engagement}})
    day = datetime.datetime.fromtimestamp(ts_s - 5 * 3600, tz=datetime.timezone.utc).strftime("%Y%m%d")
    return {"event_date": day, "event_timestamp": int(ts_s * 1_000_000), "event_name": name,
            "event_params": params, "user_pseudo_id": user, "event_value_in_usd": value,
            "device": {"category": device}, "collected_traffic_source": {"manual_medium": medium},
            "event_bundle_sequence_id": 1, "batch_event_index": 0}


def _events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def test_early_features_stop_at_window_and_first_purchase(spark):
    t0 = DAY0.timestamp() + 3600
    rows = [
        _event("u", 100, t0, "session_start", medium=" Email "),
        _event("u", 100, t0 + 10, "page_view", url="/a", engagement=1500),
        _event("u", 100, t0 + 20, "add_to_cart", url="/a"),
        _event("u", 100, t0 + 30, "purchase", value=20.0),
        _event("u", 100, t0 + 40, "page_view", url="/b"),       # after the purchase: not early
        _event("v", 200, t0, "page_view", url="/x", session_number=3, device="mobile"),
        _event("v", 200, t0 + 60, "view_item", url="/y"),
        _event("v", 200, t0 + 121, "add_to_cart", url="/y"),    # outside the 120 s window
        _event("v", 200, t0 + 130, "purchase", value=0.0),      # zero value: not a purchase
        _event(None, 300, t0, "page_view", url="/z"),           # no device id: not a session
    ]
    got = {r.user_pseudo_id: r for r in early_session_behaviour(_events_df(spark, rows), 120).collect()}
    assert set(got) == {"u", "v"}
    u, v = got["u"], got["v"]
    assert (u.early_events, u.early_page_views, u.early_pages, u.early_add_to_cart) == (3, 1, 1, 1)
    assert u.early_engagement_s == pytest.approx(1.5)
    assert (u.purchased, u.returning, u.medium, u.device_category) == (1, 0, "email", "desktop")
    assert (v.early_events, v.early_view_item, v.early_add_to_cart, v.early_pages) == (2, 1, 0, 2)
    assert (v.purchased, v.returning, v.medium, v.device_category) == (0, 1, "(none)", "mobile")


def test_session_behaviour_counts(spark):
    t0 = DAY0.timestamp() + 7200
    rows = [
        _event("u", 1, t0, "session_start"),
        _event("u", 1, t0 + 5, "page_view", url="/a", engagement=2000),
        _event("u", 1, t0 + 65, "page_view", url="/a"),
        _event("u", 1, t0 + 95, "view_size_guide", url="/c"),   # not a counted hit
        _event("u", 1, t0 + 125, "purchase", url="/b", value=5.0),
        _event("u", 1, t0 + 125, "purchase", url="/b", value=5.0),  # repeated row
    ]
    r = session_behaviour(_events_df(spark, rows)).collect()[0]
    assert (r.page_views, r.pages, r.counted_events, r.purchased) == (2, 2, 4, 1)
    assert r.duration_s == pytest.approx(120.0) and r.engagement_s == pytest.approx(2.0)


def _signal_events(seed, sessions=1500):
    """Built sessions over 60 days: an early add_to_cart makes a later purchase likely."""
    rng = random.Random(seed)
    rows = []
    for i in range(sessions):
        start = DAY0.timestamp() + rng.uniform(0, 60 * 86400)
        sid = int(start)
        user = f"d{i % 400}"
        cart = rng.random() < 0.3
        rows.append(_event(user, sid, start, "session_start"))
        rows.append(_event(user, sid, start + 1, "page_view", url=f"/p{rng.randint(0, 9)}",
                           engagement=rng.randint(0, 5000)))
        if cart:
            rows.append(_event(user, sid, start + 30, "add_to_cart", url="/cart"))
        buys = rng.random() < (0.7 if cart else 0.05)
        if buys:
            rows.append(_event(user, sid, start + 600, "purchase", value=float(rng.randint(5, 90))))
    return rows


def _auc(df, label, score):
    rows = df.select(F.col(label).cast("double").alias("label"), F.col(score).alias("score"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(rows)


def test_propensity_ranks_held_out_sessions(spark, tmp_path):
    root = str(tmp_path / "tables")
    _events_df(spark, _signal_events(5)).write.parquet(f"{root}/web_events.parquet")
    scored = models.purchase_propensity_model(spark, root, window_seconds=120)
    held_out = scored.where(F.col("split") == "score")
    assert held_out.count() > 200 and scored.where(F.col("split") == "train").count() > 800
    assert scored.count() == 1500
    assert _auc(held_out, "purchased", "purchase_probability") > 0.8


def test_clusters_separate_built_behaviours(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        start = DAY0.timestamp() + i * 1000
        user, sid = f"c{i}", int(start)
        if i % 2 == 0:      # bouncers: one page, a few seconds
            rows.append(_event(user, sid, start, "page_view", url="/home", engagement=500))
            rows.append(_event(user, sid, start + rng.uniform(1, 5), "scroll", url="/home"))
        else:               # deep readers: ten pages over half an hour with a purchase
            for j in range(10):
                rows.append(_event(user, sid, start + j * 180, "page_view", url=f"/p{j}", engagement=60000))
            rows.append(_event(user, sid, start + 1900, "purchase", value=30.0))
    root = str(tmp_path / "tables")
    _events_df(spark, rows).write.parquet(f"{root}/web_events.parquet")
    got = models.session_behaviour_clusters(spark, root, k=2)
    seg = {r.user_pseudo_id: r.segment for r in got.collect()}
    assert len(seg) == 300
    assert {seg[f"c{i}"] for i in range(0, 300, 2)} == {0}
    assert {seg[f"c{i}"] for i in range(1, 300, 2)} == {1}


def test_clusters_take_sessions_that_hold_only_a_purchase_without_value(spark, tmp_path):
    start = DAY0.timestamp()
    rows = [_event(f"c{i}", i + 1, start + i, "page_view", url=f"/p{i}", engagement=1000 * i) for i in range(6)]
    rows += [_event("valued", 7, start, "purchase", value=20.0), _event("blank", 8, start, "purchase")]
    root = str(tmp_path / "tables")
    _events_df(spark, rows).write.parquet(f"{root}/web_events.parquet")
    got = {r.user_pseudo_id: (r.purchased, r.segment) for r in models.session_behaviour_clusters(spark, root, k=2).collect()}
    assert len(got) == 8 and {user for user, (purchased, _) in got.items() if purchased} == {"valued"}
    assert got["blank"][0] == 0 and {segment for _, segment in got.values()} == {0, 1}


def _booking_tables(spark, root, seed=11, n=2500):
    rng = random.Random(seed)
    res, orders = [], []
    base = datetime.datetime(2021, 6, 1, 15, 0)
    for i in range(n):
        arrival = base + datetime.timedelta(days=rng.randint(0, 360))
        lead = rng.choice([rng.randint(0, 5), rng.randint(60, 200)])
        created = arrival - datetime.timedelta(days=lead, hours=3)
        # Planted signal: long-lead bookings without a company account often end as no-show.
        risky = lead > 30 and i % 3 != 0
        status = rng.choice(["NO SHOW", "NOT HONORED "]) if rng.random() < (0.6 if risky else 0.05) else \
            rng.choice(["CONFIRMED", "succeeded", "PHONED"])
        res.append((i, i, f"C{i}", status, "AB1" if i % 2 else "ZZ9", "p", 0 if risky else 7, None, arrival,
                    arrival + datetime.timedelta(days=rng.randint(1, 4), hours=-4), 100.0, "USD", created,
                    created))
        orders.append((i, created, rng.choice(["web", "Web", None]), 100.0, "USD"))
    res.append(res[0][:3] + ("CANCELED",) + res[0][4:13] + (res[0][13] + datetime.timedelta(days=1),))
    res.append((10**6, 10**6, "", "ABANDONED", "AB2", "", 0, None, base, None, 0.0, "USD", base, base))
    spark.createDataFrame(res, schemas.RESERVATIONS).write.parquet(f"{root}/reservations.parquet")
    spark.createDataFrame(orders, schemas.BOOKING_ORDERS).write.parquet(f"{root}/booking_orders.parquet")
    spark.createDataFrame([("AB", "Family A", "Chain A"), ("ZZ", None, "Chain Z")],
                          schemas.HOTEL_CHAINS).write.parquet(f"{root}/hotel_chains.parquet")


def test_reservation_features_use_current_version(spark, tmp_path):
    root = str(tmp_path / "tables")
    _booking_tables(spark, root, n=50)
    from funnelkit.sources import tables
    feats = {r.resid: r for r in reservation_features(tables.reservations(spark, root),
                                                      tables.booking_orders(spark, root),
                                                      tables.hotel_chains(spark, root)).collect()}
    assert 0 not in feats            # its later version is CANCELED, not a recorded outcome
    assert 10**6 not in feats        # abandoned
    assert len(feats) == 49
    assert {r.family for r in feats.values()} <= {"Family A", "??"}
    assert all(r.order_channel in ("web", "(none)") for r in feats.values())


def test_no_show_model_ranks_held_out_bookings(spark, tmp_path):
    root = str(tmp_path / "tables")
    _booking_tables(spark, root)
    scored = models.no_show_risk_model(spark, root)
    held_out = scored.where(F.col("split") == "score")
    assert held_out.count() > 300
    assert _auc(held_out, "no_show", "risk_score") > 0.8
    flagged = held_out.agg(F.avg(F.col("at_risk").cast("int")).alias("a")).first().a
    assert 0.05 < flagged < 0.95

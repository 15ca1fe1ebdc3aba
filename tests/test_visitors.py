"""Visitor reports against direct computations in Python over the same tables."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from funnelkit import schemas
from funnelkit.plans import visitors
from funnelkit.sources.tables import web_events

WEEK = 7 * 86_400_000_000


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    return web_events(spark, odd_dir).select("event_date", "event_timestamp", "event_name", "user_pseudo_id", "event_value_in_usd",
                                             "ecommerce.transaction_id").collect()


def funnel(events, identity):
    """Follow every entry through its shopper's events one by one."""
    by_step, starts = defaultdict(list), {}
    for e in events:
        if e.user_pseudo_id is not None:
            who = identity[e.user_pseudo_id]
            by_step[who, e.event_name].append(e.event_timestamp)
            if e.event_name == "view_item":
                starts[who, e.event_date] = min(starts.get((who, e.event_date), math.inf), e.event_timestamp)
    out = defaultdict(list)
    for (who, day), start in starts.items():
        at, reached = start, []
        for step in ("add_to_cart", "begin_checkout", "purchase"):
            at = min((t for t in by_step[who, step] if at < t <= start + WEEK), default=None)
            if at is None:
                break
            reached.append(at)
        out[day].append((start, reached))
    return {day: (len(x), *[sum(len(r) > i for _, r in x) for i in range(3)],
                  (h := [(r[2] - s) / 3.6e9 for s, r in x if len(r) == 3]) and sum(h) / len(h) or None) for day, x in out.items()}


def test_funnel_steps_at_the_limits(spark, tmp_path):
    """A step at the same time as the one before doesn't count; one exactly seven days after the start does."""
    rows = [("20240101", 0, "view_item", "phone"), ("20240101", 0, "add_to_cart", "phone"), ("20240101", 5, "add_to_cart", "desk"),
            ("20240101", 5, "begin_checkout", "desk"), ("20240108", WEEK, "begin_checkout", "phone"), ("20240108", WEEK + 1, "purchase", "phone"),
            ("20240108", WEEK - 3, "view_item", "desk"), ("20240109", WEEK - 1, "add_to_cart", "phone")]
    data = [{"event_date": d, "event_timestamp": t, "event_name": n, "user_pseudo_id": u, "user_id": "same", "event_params": []} for d, t, n, u in rows * 2]
    spark.createDataFrame(data, schemas.WEB_EVENTS).write.parquet(str(tmp_path / "web_events.parquet"))
    got = {r.event_date: tuple(r)[1:] for r in visitors.cross_device_funnel(spark, str(tmp_path)).collect()}
    assert got == {"20240101": (1, 1, 1, 0, None), "20240108": (1, 1, 1, 1, pytest.approx(4 / 3.6e9))}


def test_active_visitors(spark, odd_dir, events, tmp_path, monkeypatch):
    seen = defaultdict(set)
    for e in events:
        seen[e.event_date] |= {e.user_pseudo_id} - {None}
    day = lambda d: datetime.strptime(d, "%Y%m%d")
    target = str(tmp_path / "summaries")
    got = {(r.event_date, r.days): r.visitors for r in visitors.active_visitor_report(spark, odd_dir, target=target).collect()}
    assert set(got) == {(d, n) for d in seen for n in (1, 7, 28)}
    for (d, n), count in got.items():
        want = len(set().union(*[u for x, u in seen.items() if day(d) - timedelta(n) < day(x) <= day(d)]))
        assert abs(count - want) <= 0.05 * want
    monkeypatch.setattr(visitors.stored, "replace_partitions", lambda *_: 1 / 0)  # nothing is new
    summaries = visitors.summarise_visitors(spark, odd_dir, target)
    want = len(set().union(*[u for d, u in seen.items() if "20240110" <= d <= "20240222"]))
    assert abs(visitors.visitors_between(summaries, "20240110", "20240222") - want) <= 0.05 * want
    assert visitors.visitors_between(summaries, "2025", "2026") == 0


def loss(rows, forecast):
    return sum(forecast(r) - r.actual * math.log(forecast(r)) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_purchase_forecast_beats_the_old_pace(spark, odd_dir, folder):
    root = odd_dir.removesuffix("odd") + folder
    rows = visitors.buyer_purchase_forecast(spark, root).collect()
    cut, month = 1_709_251_200_000_000, 31 * 86_400_000_000
    found = {(e.user_pseudo_id, e.event_timestamp, e.transaction_id) for e in web_events(spark, root).where(
        "event_name = 'purchase' and event_value_in_usd > 0 and user_pseudo_id is not null").select(
        "user_pseudo_id", "event_timestamp", "ecommerce.transaction_id").collect()}
    before, after = Counter(u for u, t, _ in found if t < cut), Counter(u for u, t, _ in found if cut <= t < cut + month)
    assert {r.user_pseudo_id: (r.purchases, r.actual) for r in rows} == {u: (n, after[u]) for u, n in before.items()}
    assert all(0 < r.forecast < math.inf for r in rows)
    if len(rows) >= 100:
        assert loss(rows, lambda r: r.forecast) <= loss(rows, lambda r: r.purchases * 31 / 60)


def test_forecast_parameters_recover_planted_ones():
    import numpy as np
    rng = np.random.default_rng(2)
    rate = rng.gamma(2.0, 1 / 50, 200_000)  # purchases a day
    pairs = Counter(zip(rng.poisson(rate * 60).tolist(), rng.poisson(rate * 30).tolist()))
    shape, time = visitors.fit_purchase_rates([(x, y, n) for (x, y), n in pairs.items()], 60, 30)
    assert shape == pytest.approx(2, rel=0.1) and time == pytest.approx(50, rel=0.1)

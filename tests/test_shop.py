"""Shop reports against plain Python over the same rows."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.ranking import quantile_limits
from funnelkit.plans import shop, web
from funnelkit.sources import tables


@pytest.mark.parametrize("values", [[5], [1, 1, 1, 1, 1, 1, 2], list(range(100)), [3, 3, 9, 9, 9, 1, 4, 4, 4, 7, 8], []])
def test_quantile_limits_count_smaller_rows(spark, values):
    limits = quantile_limits(spark.createDataFrame([(v,) for v in values], "v long"), "v", 5)
    for v in values:
        assert sum(v > limit for limit in limits) == 5 * sum(x < v for x in values) // len(values)


def test_step_funnel_adds_up_to_sessions_and_revenue(spark, odd_dir):
    rows = shop.attributed_step_funnel(spark, odd_dir).collect()
    sessions = web.last_non_direct_prior(spark, odd_dir).join(
        web.session_touches(spark, odd_dir).select("user_pseudo_id", "ga_session_id", "session_date"),
        ["user_pseudo_id", "ga_session_id"]).collect()
    want = collections.Counter((s.session_date, s.source or "(direct)", s.medium or "(none)") for s in sessions)
    assert {(r.session_date, r.source, r.medium): r.sessions for r in rows} == want
    steps = web.event_params_flat(spark, odd_dir).where("user_pseudo_id is not null and ga_session_id is not null")
    for event, column in {"view_item": "viewed", "add_to_cart": "carted", "purchase": "purchased"}.items():
        seen = steps.where(F.col("event_name") == event).select("user_pseudo_id", "ga_session_id").distinct().count()
        assert sum(r[column] for r in rows) == seen
    daily = web.attributed_revenue_daily(spark, odd_dir).agg(F.sum("revenue")).first()[0]
    assert abs(sum(r.revenue for r in rows) - daily) < 1


def test_basket_rules_equal_counted_baskets(spark, odd_dir):
    baskets = collections.defaultdict(set)
    for e in tables.event_items(spark, odd_dir).where("event_name = 'purchase'").collect():
        named = e.transaction_id not in (None, "", "(not set)")
        baskets[e.transaction_id if named else e.hitid] |= {i.item_id for i in e["items"] if i.item_id is not None}
    baskets = [b for b in baskets.values() if b]
    n = len(baskets)
    counts = collections.Counter(frozenset(c) for b in baskets for k in range(1, len(b) + 1)
                                 for c in itertools.combinations(b, k))
    want = {}
    for items, count in counts.items():
        if len(items) > 1 and 200 * count >= n:
            for item in items:
                rest = items - {item}
                if 10 * count >= counts[rest]:
                    want[tuple(sorted(rest)), item] = (count, count / n, count / counts[rest],
                                                       count / counts[rest] / (counts[frozenset([item])] / n))
    got = {(tuple(r.antecedent), r.consequent): (r.baskets, r.support, r.confidence, r.lift)
           for r in shop.basket_association_rules(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_touched_products_keep_the_share_of_similar_visitors(spark, monkeypatch):
    """Visitor u touched a and z equally often; z is none of the three best of their favourite f, but another fan touched it."""
    touched = {"u": "f" * 11 + "a" * 10 + "z" * 10, **{f"v{i}": "ff" + item for i, item in enumerate("pppqqqrrrz  ")}}
    rows = [("20240101", user, [(item,) for item in items.strip()]) for user, items in touched.items()]
    frame = spark.createDataFrame(rows, "event_date string, user_pseudo_id string, items array<struct<item_id: string>>")
    monkeypatch.setattr(shop.tables, "event_items", lambda *_: frame)
    got = shop.product_recommendations(spark, "", n=3).where("user_pseudo_id = 'u'").orderBy("rank").collect()
    assert [r.item_id for r in got] == ["f", "z", "a"]

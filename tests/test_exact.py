"""Exact money sums and ratio rounding against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from funnelkit.functions import exact


def test_money_rounding_matches_exact_binary_value(spark):
    values = [1.005, 0.125, 2.675, 366.7, -1.005, 1e-3, 123456.785, 0.0, 0.015, 1e6 + 0.005]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for row in df.select("v", exact.exact_money("v").alias("r")).collect():
        want = Decimal(row.v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.r == want, (row.v, row.r, want)


def test_money_sum_is_exact(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-50, 500), rng.choice([2, 3, 6])) for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(exact.exact_money_sum("v").alias("s")).collect()[0].s
    want = sum(Decimal(v) for v in values if v is not None).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == want


def test_round_ratio_half_away_from_zero(spark):
    pairs = [(29, 200), (1, 3), (2, 3), (0, 0), (5, 0), (1, 8), (-29, 200), (7, 7), (None, 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    rows = df.select("a", "b", exact.round_ratio("a", "b", 100).alias("pct"),
                     exact.round_ratio("a", "b", 1, 1).alias("q")).collect()
    for r in rows:
        if r.a is None or r.b in (0, None):
            assert r.pct is None and r.q is None
            continue
        exact_pct = Decimal(100 * r.a) / Decimal(r.b)
        assert r.pct == int(exact_pct.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        assert r.q == (Decimal(r.a) / Decimal(r.b)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def test_large_amounts_are_exact(spark):
    values = [3_000_000_000.25, 2.0 ** 31, 9_007_199_254_740_991.0, -5_000_000_000.5, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", exact.exact_money("v").alias("m")).collect()
    for r in got:
        assert r["m"] == Decimal(r["v"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
    total = sum(map(Decimal, values)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert df.agg(exact.exact_money_sum("v")).first()[0] == total

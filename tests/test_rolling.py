import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.operators.rolling import rolling


@pytest.mark.parametrize("ahead", [False, True])
def test_rolling_aggregates_equal_a_search_of_all_rows(spark, ahead):
    """Ties, repeated rows, negative times, moments without rows, and rows exactly at either end."""
    rng = np.random.default_rng(3)
    rows = [("ab"[int(rng.integers(2))], int(rng.integers(-40, 90)), float(rng.integers(1, 9)), i % 5) for i in range(150)]
    moments = [("abc"[int(rng.integers(3))], int(rng.integers(-60, 120))) for _ in range(120)]
    frame = spark.createDataFrame(rows, "u string, t long, v double, w int")
    asked = spark.createDataFrame(moments, "u string, t long")
    options = {"keys": ["u"], "time": "t", "length": 13, "ahead": ahead}
    plain = {(r.u, r.t): r for r in rolling(frame, asked, **options, total=(F.sum, F.col("v")), first=(F.min, F.struct("t", "w")),
                                            last=(F.max, F.struct("t", "w"))).collect()}
    faded = {(r.u, r.t): r.total for r in rolling(frame, asked, **options, half_life=4, total=(F.sum, F.col("v"))).collect()}
    assert set(plain) == set(faded) == set(moments)
    for (u, t), r in plain.items():
        inside = [x for x in rows if x[0] == u and (0 <= x[1] - t <= 13 if ahead else 0 <= t - x[1] <= 13)]
        assert r.total == (sum(x[2] for x in inside) or None)
        assert (r["first"], r["last"]) == ((min((x[1], x[3]) for x in inside), max((x[1], x[3]) for x in inside)) if inside else (None, None))
        want = sum(x[2] * 2 ** (-abs(x[1] - t) / 4) for x in inside)
        assert (faded[u, t] or 0) == pytest.approx(want, rel=1e-12)

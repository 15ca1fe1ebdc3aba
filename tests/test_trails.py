"""Chunked ordered trails against a brute-force sort of each group."""

import random

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import trails
from funnelkit.operators.trails import Trail, ordered_trails


def test_trails_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in range(5):
        for _ in range(rng.randint(1, 60)):
            ts = rng.randint(0, 10_000_000)
            name = rng.choice(["a", "b", None])
            rows.append((f"g{g}" if g else None, ts, rng.randint(0, 2), name))
    rows += rows[:5]  # exact repeats appear twice
    df = spark.createDataFrame(rows, "grp string, event_timestamp long, idx long, name string")
    out = ordered_trails(df, ["grp"], ["event_timestamp", "idx"],
                         [Trail("names", F.col("name"), None), Trail("padded", F.col("name"), "null")],
                         chunk_micros=1_000_000)
    got = {r.grp: (r.names, r.padded, r.event_count) for r in out.collect()}
    for g in {r[0] for r in rows}:
        items = sorted(((r[1], r[2], r[3] is None, r[3] or "") for r in rows if r[0] == g))
        ordered = [None if isnull else n for _, _, isnull, n in items]
        names = [n for n in ordered if n is not None]
        want = ("\n".join(names) if names else None, "\n".join(n if n is not None else "null" for n in ordered),
                len(ordered))
        assert got[g] == want, g


def test_overlong_groups_stop_with_a_clear_error(spark, monkeypatch):
    monkeypatch.setattr(trails, "MOST_BYTES", 50)
    make = lambda n: spark.createDataFrame([(None, i, "x" * 9) for i in range(n)], "g string, event_timestamp long, v string")
    run = lambda n: ordered_trails(make(n), ["g"], ["event_timestamp"], [Trail("v", F.col("v"))]).collect()
    assert run(5)[0].event_count == 5
    with pytest.raises(Exception, match="more than 50 bytes: 59"):
        run(6)

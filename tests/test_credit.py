"""Shapley channel credit equals the textbook Shapley value computed by enumerating coalitions."""

import itertools
import math
import random

import pytest

from funnelkit.operators.credit import shapley_credit

SCHEMA = "user string, channel string, converted boolean"


def _brute_force(rows):
    """Shapley values of v(S) = sum of conversion rates of users' exact channel sets T inside S."""
    sets = {}
    for user, channel, converted in rows:
        if channel is None:
            continue
        chans, conv = sets.get(user, (set(), False))
        sets[user] = (chans | {channel}, conv or bool(converted))
    by_set = {}
    for chans, conv in sets.values():
        n, c = by_set.get(frozenset(chans), (0, 0))
        by_set[frozenset(chans)] = (n + 1, c + int(conv))
    rate = {t: c / n for t, (n, c) in by_set.items()}
    players = sorted({ch for t in rate for ch in t})
    n = len(players)

    def worth(coalition):
        return sum(r for t, r in rate.items() if t <= coalition)

    values = {}
    for p in players:
        others = [q for q in players if q != p]
        total = 0.0
        for size in range(len(others) + 1):
            weight = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            for coalition in itertools.combinations(others, size):
                s = frozenset(coalition)
                total += weight * (worth(s | {p}) - worth(s))
        values[p] = total
    return values


def _random_rows(seed, users=60, channels="abcdef"):
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        for _ in range(rng.randint(1, 4)):
            channel = rng.choice(channels) if rng.random() > 0.05 else None
            rows.append((f"u{u}", channel, rng.random() < 0.25))
    # A user seen many times on one channel counts once.
    rows += [("heavy", "a", False)] * 30 + [("heavy", "b", True)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shapley_equals_enumeration(spark, seed):
    rows = _random_rows(seed)
    got = {r.channel: r for r in shapley_credit(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = _brute_force(rows)
    assert set(got) == set(want)
    for ch, value in want.items():
        assert got[ch].shapley_value == pytest.approx(value, rel=1e-9, abs=1e-12)
    conversions = sum(1 for u in {r[0] for r in rows if r[1] is not None}
                      if any(c for uu, ch, c in rows if uu == u and ch is not None))
    assert sum(r.conversions_credited for r in got.values()) == pytest.approx(conversions)
    assert sum(r.conversion_share_credit for r in got.values()) == pytest.approx(conversions)


def test_worked_example(spark):
    rows = [
        ("u1", "search", True), ("u1", "email", False),   # set {email, search}, converted
        ("u2", "search", False),                           # set {search}, not converted
        ("u3", "search", True),                            # set {search}, converted
        ("u4", "email", None),                             # NULL outcome counts as no conversion
        ("u5", None, True),                                # no channel: not a player
    ]
    got = {r.channel: r for r in shapley_credit(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Rates: {search} 1/2, {email} 0, {email, search} 1 shared by two channels.
    assert got["search"].shapley_value == pytest.approx(0.5 + 0.5)
    assert got["email"].shapley_value == pytest.approx(0.5)
    assert got["search"].users == 3 and got["search"].converting_users == 2
    assert got["email"].users == 2 and got["email"].converting_users == 1
    assert got["search"].conversion_share_credit == pytest.approx(1.5)
    assert got["email"].conversion_share_credit == pytest.approx(0.5)

"""Guest groups and property comparisons against direct computations."""

from collections import defaultdict

import numpy as np
import pytest

from funnelkit import schemas
from funnelkit.plans import guests, stays
from funnelkit.sources import tables


def apart(a, b):
    """Whether two texts differ by one edit at most."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


@pytest.mark.parametrize("most_paired", [1, 32])
def test_guests_are_grouped_by_all_matches(spark, tmp_path, monkeypatch, most_paired):
    """Misspelt names, changed addresses, chains of small changes, a shared mailbox and rows without one; all made up."""
    monkeypatch.setattr(guests, "MOST_PAIRED", most_paired)
    rng = np.random.default_rng(4)
    letters = list("abcdé😀")

    def edit(text):
        i, kind = int(rng.integers(len(text) + 1)), rng.integers(4)
        return text if kind == 0 else text[:i] + str(rng.choice(letters)) + text[i + (kind == 1):] if kind < 3 else text[:i] + text[i + 1:]

    people = [("Ann", "Lee", "ann.lee@mail.example"), ("Bo", "Ng", "b@x.example"), ("Cy", "", "shared@inn.example"), ("", "", "")]
    for _ in range(160):
        first, last, mail = people[int(rng.integers(len(people)))]
        people.append((edit(first), last, edit(mail)) if rng.integers(3) else ("".join(rng.choice(letters, 5)), last, "shared@inn.example"))
    people += [(" ANN ", "lee", "Ann.Lee@mail.example "), (None, "Ng", "b@x.example"), ("Ann", "Lee", None), ("Ann", "Lee", " ")]
    rows = [(i + 5, i % 40, "guest", f, l, m, "US") for i, (f, l, m) in enumerate(people)]
    spark.createDataFrame(rows, schemas.TABLES["orderaddresses"]).write.parquet(str(tmp_path / "orderaddresses.parquet"))
    clean = lambda x: (x or "").lower().strip(" ")
    keys = [(clean(m), f"{clean(f)} {clean(l)}") for f, l, m in people]
    label = list(range(len(rows)))
    for _ in rows:
        new = [min([label[i]] + [label[j] for j, b in enumerate(keys) if a[0] and b[0] and apart(a[0], b[0]) and apart(a[1], b[1])]) for i, a in enumerate(keys)]
        if new == label:
            break
        label = new
    groups = defaultdict(list)
    for i, group in enumerate(label):
        groups[group].append(i)
    want = {rows[i][0]: (rows[g][0], len(members), len({rows[j][1] for j in members})) for g, members in groups.items() for i in members}
    assert {r.addrid: tuple(r)[1:] for r in guests.guest_identity_groups(spark, str(tmp_path)).collect()} == want
    assert 5 < len(groups) < 150


def test_property_benchmark(spark, odd_dir):
    parents = {r.code: r.parent for r in tables.hotel_chains(spark, odd_dir).collect()}
    family = {r.propertycode: r.family for r in stays.bk.attach_family(
        tables.reservations(spark, odd_dir).select("propertycode").distinct(), tables.hotel_chains(spark, odd_dir)).collect()}
    assert parents and len(set(family.values())) > 3
    months = defaultdict(lambda: [0, 0.0, 0])
    for r in stays.stay_night_calendar(spark, odd_dir).collect():
        if family[r.propertycode] != "??":
            month = months[r.propertycode, r.night.replace(day=1)]
            month[0] += r.rooms
            month[1] += r.revenue_usd or 0
            month[2] += round(r.revenue_usd / r.adr_usd) if r.adr_usd else 0
    got = {(r.propertycode, r.month): r for r in stays.property_peer_benchmark(spark, odd_dir).collect()}
    assert set(got) == set(months)
    near = lambda a, b: a == b or abs(a - b) < 1e-6 * max(1, abs(b))
    for (code, month), (rooms, revenue, converted) in months.items():
        r = got[code, month]
        peers = [v for (c, m), v in months.items() if m == month and family[c] == family[code] and c != code]
        every = rooms + sum(p[0] for p in peers)
        rate = revenue / converted if converted else None
        theirs = sum(p[1] for p in peers) / n if (n := sum(p[2] for p in peers)) else None
        assert r.family == family[code] and r.rooms == rooms and near(r.room_share, rooms / every)
        assert near(r.adr_usd, rate) if rate is not None else r.adr_usd is None
        assert near(r.peer_adr_usd, theirs) if theirs is not None else r.peer_adr_usd is None
        assert near(r.adr_index, rate / theirs) if rate is not None and theirs else r.adr_index is None

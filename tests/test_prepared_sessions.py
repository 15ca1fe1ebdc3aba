"""Sessions read from the prepared attribution table equal a direct computation over its rows."""

import datetime as dt
from collections import defaultdict

from funnelkit.plans import loads

FIELDS = ("source", "medium", "campaign", "term", "content")


def test_prepared_sessions(spark, odd_dir, tmp_path):
    rows = loads.build_attribution_events(spark, odd_dir, target=str(tmp_path / "t")).collect()
    sessions, want = defaultdict(list), {}
    for r in rows:
        if r["session_id"] is not None and "20240101" <= r["event_date"] <= "20240131":
            touch = tuple(r[f] for f in FIELDS)
            sessions[r["user_pseudo_id"], r["ga_session_id"]].append(
                (r["event_timestamp"], touch if any(v is not None for v in touch) else None, r["event_date"]))
    rank = lambda touch: [(v is not None, v or "") for v in touch]
    at = lambda events, t: min((e[1] for e in events if e[0] == t and e[1]), key=rank, default=None)
    by_user = defaultdict(dict)
    for (user, sid), events in sessions.items():
        touched = [e[0] for e in events if e[1]]
        by_user[user][sid] = at(events, max(touched)) if touched else None
    for (user, sid), events in sessions.items():
        times = [e[0] for e in events]
        touch = at(events, min(times))
        if touch is None:
            before = [s for s, t in by_user[user].items() if t and 1 <= sid - s <= 2_592_000]
            touch = by_user[user][max(before)] if before else (None,) * 5
        day = dt.datetime.strptime(min(e[2] for e in events), "%Y%m%d").date()
        want[user, sid] = (day, max(times) - min(times), *touch, f"{'(direct)' if touch[0] is None else touch[0]} / "
                                                                 f"{'(none)' if touch[1] is None else touch[1]}")
    got = loads.prepared_session_attribution(spark, odd_dir, target=str(tmp_path / "u")).collect()
    assert len(got) == len(want) > 100
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want

"""Web reports against a plain Python reading of the same events, and worked rows for their rules."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from funnelkit import schemas
from funnelkit.plans import web
from funnelkit.sources.tables import web_events

HOME = "https://lumenbay.example/"
HOUSEKEEPING, UNCOUNTED = {"session_start", "first_visit", None}, {"session_start", "first_visit", "view_size_guide", None}


def lowest(value):
    """Sort key with nulls first, fields of tuples alike."""
    return tuple(map(lowest, value)) if isinstance(value, tuple) else (value is not None, value if value is not None else 0)


def rounded(value, places=2):
    value = Fraction(value)
    return (Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    def plain(e):
        slot = lambda key, kind: next((p["value"][kind] for p in e.event_params if p["key"] == key), None)
        touch = e.collected_traffic_source
        return {"user": e.user_pseudo_id, "sid": slot("ga_session_id", "int_value"), "name": e.event_name, "ts": e.event_timestamp,
                "order": (e.event_timestamp, e.event_bundle_sequence_id, e.batch_event_index), "shard": e.event_date,
                "url": slot("page_location", "string_value"), "title": slot("page_title", "string_value"), "referrer": slot("page_referrer", "string_value"),
                "host": e.device.web_info.hostname if e.device and e.device.web_info else None, "device": e.device.category if e.device else None,
                "usd": e.event_value_in_usd, "paid": e.event_name == "purchase" and (e.event_value_in_usd or 0) > 0,
                "order_id": e.ecommerce.transaction_id if e.ecommerce else None,
                "user_touch": (e.traffic_source.source, e.traffic_source.medium) if e.traffic_source else (None, None),
                "touch": (touch.manual_source, touch.manual_medium, touch.manual_campaign_name, touch.manual_term, touch.manual_content) if touch else (None,) * 5}
    return [plain(e) for e in web_events(spark, odd_dir).collect()]


def first(rows, field):
    """Value of the earliest event, the smallest of several."""
    return min(((r["order"], r[field]) for r in rows), key=lowest, default=(None, None))[1]


def page_type(host, url):
    tokens = [("collections", "collection"), ("gift", "gift guide"), ("account", "account"), ("pages", "page"), ("blogs", "blog"),
              ("products", "product"), ("cart", "cart"), ("checkout", "checkout")]
    if web_flag(host) == "0":
        return "non production"
    if url == HOME:
        return "home"
    if url is None:
        return "other"
    import re
    return next((label for token, label in tokens if token in url), None) \
        or ("purchase" if re.search("thank.you", url) else "other" if url.startswith(HOME) else "intl")


def web_flag(host):
    deny = ("deploy", "sandbox", "production", "staging", "development", "test", "local", "translate", "capture", "mall", "edgemesh")
    return "1" if host and "lumenbay" in host and not any(t in host for t in deny) else "0"


@pytest.fixture(scope="module")
def sessions(events):
    groups = defaultdict(list)
    for e in events:
        if e["user"] is not None and e["sid"] is not None and e["name"] not in HOUSEKEEPING:
            groups[e["user"], e["sid"]].append(e)
    out = {}
    for key, rows in groups.items():
        counted = [r for r in rows if r["name"] not in UNCOUNTED]
        views = [r for r in counted if r["name"] == "page_view"]
        touched = [r for r in rows if any(x is not None for x in r["touch"])]
        day = min(r["shard"] for r in rows)
        out[key] = {
            "date": dt.datetime.strptime(day, "%Y%m%d").date(), "first": first(rows, "touch"), "counted": len(counted),
            "pages": len({r["url"] for r in counted} - {None}), "host": first(counted, "host"), "device": first(rows, "device"),
            "title": first([r for r in views if r["title"] is not None], "title"), "url": first([r for r in views if r["url"] is not None], "url"),
            "us": max(r["ts"] for r in rows) - min(r["ts"] for r in rows), "paid": [r for r in rows if r["paid"]], "touched": touched}
    return out


def grouped(sessions, key, keep=lambda s: True):
    out = defaultdict(list)
    for (user, sid), s in sessions.items():
        if keep(s):
            out[key(user, sid, s)].append((user, s))
    return out


def rows(df, n_keys):
    found = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in df.collect()}
    return found


money = lambda paid: rounded(sum((Fraction(r["usd"]) for r in paid), Fraction(0)))


def test_page_types_and_their_conversion(spark, odd_dir, sessions):
    want = {k: (s["url"], page_type(s["host"], s["url"])) for k, s in sessions.items() if s["counted"]}
    assert rows(web.session_page_types(spark, odd_dir), 2) == want and len({t for _, t in want.values()}) > 5
    sources = {(r[0], r[1]): r.source_medium for r in web.last_non_direct_prior(spark, odd_dir).collect()}
    groups = grouped({k: s | {"key": (want[k][1], sources[k])} for k, s in sessions.items() if k in want}, lambda u, i, s: s["key"])
    assert rows(web.conversion_by_page_type(spark, odd_dir), 2) == {
        k: (len(g), n := sum(bool(s["paid"]) for _, s in g), rounded(Fraction(n, len(g)), 4)) for k, g in groups.items()}


@pytest.mark.parametrize("url, host, want", [
    (HOME, "lumenbay.example", "home"), (HOME, "staging.lumenbay.example", "non production"), (HOME, None, "non production"),
    (HOME + "collections/gift", "lumenbay.example", "collection"), (HOME + "gift/account", "lumenbay.example", "gift guide"),
    (HOME + "account/pages", "lumenbay.example", "account"), (HOME + "pages/blogs", "lumenbay.example", "page"),
    (HOME + "blogs/products", "lumenbay.example", "blog"), (HOME + "products/cart", "lumenbay.example", "product"),
    (HOME + "cart/checkout", "lumenbay.example", "cart"), (HOME + "checkout/thank_you", "lumenbay.example", "checkout"),
    (HOME + "orders/thank-you", "lumenbay.example", "purchase"), ("https://uk.lumenbay.example/", "uk.lumenbay.example", "intl"),
    (HOME + "Cart", "lumenbay.example", "other"), (None, "lumenbay.example", "other")])
def test_page_type_rules(spark, url, host, want):
    from funnelkit.functions.classify import page_type as rule, production_domain_flag
    row = spark.createDataFrame([(url, host)], "url string, host string")
    assert row.select(rule(production_domain_flag("host", "lumenbay"), "url", HOME)).first()[0] == want


def test_hit_numbers(spark, odd_dir, events):
    groups = defaultdict(list)
    for e in events:
        if e["name"] not in UNCOUNTED:
            groups[f"{e['user']}-{e['sid']}" if None not in (e["user"], e["sid"]) else None].append(e | {"both": (e["host"], e["name"])})
    assert {r[0]: tuple(r)[1:] for r in web.session_hit_numbers(spark, odd_dir).collect()} == {k: (len(g), *first(g, "both")) for k, g in groups.items()}


def test_hit_numbers_of_ties_and_no_session(spark, tmp_path):
    make = lambda ts, bundle, name, host, user="u", sid=1: {
        "event_date": "20240101", "event_timestamp": ts, "event_bundle_sequence_id": bundle, "batch_event_index": 0, "event_name": name, "user_pseudo_id": user,
        "event_params": [{"key": "ga_session_id", "value": {"int_value": sid}}], "device": {"web_info": {"hostname": host}}}
    data = [make(5, 2, "scroll", "late"), make(5, 1, "page_view", "early"), make(1, 0, "session_start", "unseen"), make(2, 0, "view_size_guide", "unseen"),
            make(9, 0, "click", "x", user=None), make(8, 0, "scroll", "y", sid=None)]
    spark.createDataFrame(data, schemas.WEB_EVENTS).write.parquet(str(tmp_path / "web_events.parquet"))
    assert {tuple(r) for r in web.session_hit_numbers(spark, str(tmp_path)).collect()} == {("u-1", 2, "early", "page_view"), (None, 2, "y", "scroll")}


def test_campaigns(spark, odd_dir, sessions):
    groups = grouped(sessions, lambda u, i, s: s["first"][:3])
    assert rows(web.campaign_performance(spark, odd_dir), 3) == {
        k: (len(g), sum(bool(s["paid"]) for _, s in g), sum(len(s["paid"]) for _, s in g), money([r for _, s in g for r in s["paid"]])) for k, g in groups.items()}


def test_inclusive_lookback(spark, odd_dir, sessions):
    own = lambda touch: None if touch[0] is None and touch[1] is None else touch[:2]
    last = defaultdict(dict)
    for (user, sid), s in sessions.items():
        touched = [r for r in s["touched"] if own(r["touch"])]
        if touched:
            newest = max(r["order"] for r in touched)
            last[user][sid] = max((own(r["touch"]) for r in touched if r["order"] == newest), key=lowest)
    want = {}
    for (user, sid), s in sessions.items():
        past = [t for t in last[user] if sid - 2_592_000 <= t <= sid]
        touch = own(s["first"]) or (last[user][max(past)] if past else (None, None))
        want[user, sid] = (touch[0] if touch[0] is not None else "(direct)", touch[1] if touch[1] is not None else "(none)", touch[0])
    assert rows(web.last_non_direct_inclusive(spark, odd_dir), 2) == want


def test_daily_reports(spark, odd_dir, sessions):
    def host_class(host):
        bare = next((host[len(p):] for p in ("checkout.", "shop.", "www.") if host.startswith(p)), host) if host else host
        return bare, "US" if web_flag(host) == "0" or bare == "lumenbay.example" else "Intl"

    groups = grouped(sessions, lambda u, i, s: (s["date"], *host_class(s["host"])), lambda s: s["counted"])
    assert rows(web.daily_engagement_by_host(spark, odd_dir), 3) == {
        k: (len(g), len({u for u, _ in g}), sum(s["counted"] == 1 for _, s in g), rounded(Fraction(sum(s["us"] for _, s in g), 60_000_000 * len(g))))
        for k, g in groups.items()}
    groups = grouped(sessions, lambda u, i, s: (s["date"], s["title"], s["url"]), lambda s: s["counted"] and s["title"] is not None)
    assert rows(web.daily_landing_summary(spark, odd_dir), 3) == {
        k: (len(g), len({u for u, _ in g}), sum(s["pages"] for _, s in g), sum(s["counted"] == 1 for _, s in g),
            money(paid) if (paid := [r for _, s in g for r in s["paid"]]) else None) for k, g in groups.items()}


def test_first_touch_of_users(spark, odd_dir, events):
    users = defaultdict(list)
    for e in events:
        if e["user"] is not None:
            users[e["user"]].append(e)
    groups = defaultdict(list)
    for es in users.values():
        groups[first(es, "user_touch")].append([e for e in es if e["paid"]])
    assert rows(web.first_touch_user_summary(spark, odd_dir), 2) == {
        k: (len(g), sum(map(bool, g)), money([r for paid in g for r in paid])) for k, g in groups.items()}


def test_trails(spark, odd_dir, events):
    groups = defaultdict(list)
    for e in events:
        groups[e["user"], e["sid"]].append(e)
    clock = lambda ts: (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ts)).strftime("%H:%M:%S.%f")[:-3]
    names, pages = rows(web.session_event_name_trail(spark, odd_dir), 2), rows(web.session_page_trail(spark, odd_dir), 2)
    assert set(names) == set(pages) == set(groups)
    for key, es in groups.items():
        es.sort(key=lambda e: lowest(e["order"]))
        got, times, n = names[key]
        assert n == len(es) and times == "\n".join(clock(e["ts"]) for e in es)
        assert sorted((got or "").split("\n")) == sorted(e["name"] for e in es if e["name"] is not None) or not got
        urls, referrers, distinct, n = pages[key]
        assert (n, distinct) == (len(es), len({e["url"] for e in es} - {None}))
        if len({e["order"] for e in es}) == len(es):  # rows in the same place may come in either order
            assert got == ("\n".join(e["name"] for e in es if e["name"] is not None) or None)
            assert urls == "\n".join(e["url"] or "null" for e in es) and referrers == "\n".join(e["referrer"] or "null" for e in es)


def test_approximate_reports(spark, odd_dir, events, sessions):
    by_day = defaultdict(lambda: (set(), set()))
    for e in events:
        by_day[e["shard"]][0].add(e["user"])
        by_day[e["shard"]][1].add((e["user"], e["sid"]) if None not in (e["user"], e["sid"]) else None)
    for r in web.approx_daily_unique_users(spark, odd_dir).collect():
        for got, want in zip((r.users, r.sessions), by_day[r.event_date]):
            assert abs(got - len(want - {None})) <= 0.05 * len(want) + 1
    groups = grouped(sessions, lambda u, i, s: s["device"])
    for r in web.approx_session_duration_quantiles(spark, odd_dir).collect():
        minutes = sorted(s["us"] / 60_000_000 for _, s in groups[r.device_category])
        assert r.sessions == len(minutes)
        for got, share in zip((r.p50, r.p90, r.p99), (0.5, 0.9, 0.99)):
            ranks = [i for i, m in enumerate(minutes, 1) if m == pytest.approx(got, abs=1e-12)]
            assert min(abs(i - share * len(minutes)) for i in ranks) <= max(1, 0.01 * len(minutes))
    landings = grouped(sessions, lambda u, i, s: s["url"], lambda s: s["counted"] and s["url"] is not None)
    best = sorted(((len(g), url) for url, g in landings.items()), key=lambda x: (-x[0], x[1]))[:20]
    assert [(r.sessions, r.url) for r in web.approx_top_landing_pages(spark, odd_dir).collect()] == best
    sources = {(r[0], r[1]): r.source_medium for r in web.last_non_direct_prior(spark, odd_dir).collect()}
    paid = defaultdict(list)
    for k, s in sessions.items():
        paid[sources[k]] += [r for r in s["paid"] if r["order_id"] is not None]
    got = rows(web.approx_distinct_transactions_by_source(spark, odd_dir), 1)
    assert {k for (k,) in got} == {k for k, v in paid.items() if v}
    for (source,), (orders, revenue) in got.items():
        want = len({r["order_id"] for r in paid[source]})
        assert abs(orders - want) <= 0.05 * want and revenue == money(paid[source])

"""The landing and journey reports on a few made-up events with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.plans import loads, web

HOME = "https://lumenbay.example/"
START = 1_704_110_400  # 2024-01-01 12:00 UTC


def event(user, sid, minute, name, page=None, title=None, usd=None, order=None, source=None, day="20240101", bundle=1):
    params = [("ga_session_id", (None, sid, None, None))] if sid else []
    params += [(k, (v, None, None, None)) for k, v in (("page_location", page), ("page_title", title)) if v]
    touch = (None, None, source, "email" if source else None, None, None, None)
    return (day, (START + 60 * minute) * 1_000_000, name, params, user, None, usd, (order, usd, None),
            ("desktop", None, (None, "lumenbay.example")), (None, "United States", None, None), (None, None, None), touch,
            None, bundle, 0)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    rows = [
        # Two purchases with one order id: the session counts twice in the averages, the order once.
        event("a", START, 0, "page_view", HOME, "Home"), event("a", START, 1, "page_view", HOME + "x", "X"),
        event("a", START, 2, "purchase", usd=10.0, order="T1"), event("a", START, 3, "purchase", usd=5.5, order="T1"),
        event("b", START, 5, "page_view", HOME, "Home"),
        # No user, no session, and a session without a landing title that passes its touch on to the next day.
        event(None, START, 6, "page_view", HOME, "Home"), event("b", None, 7, "page_view", HOME, "Home"),
        event("c", START, 8, "scroll", source="news"),
        event("c", START + 86400, 1440, "page_view", HOME, "Home", day="20240102"),
    ]
    root = str(tmp_path_factory.mktemp("shop"))
    spark.createDataFrame(rows, schemas.WEB_EVENTS).write.parquet(f"{root}/web_events.parquet")
    return root


def test_landing_report(spark, shop):
    second, first = web.landing_performance_report(spark, shop).collect()
    assert (second.date, second.source_medium, second.sessions, second.orders, second.revenue) == (
        dt.date(2024, 1, 2), "news / email", 1, 0, None)
    want = dict(date=dt.date(2024, 1, 1), hostname="lumenbay.example", extracted_hostname="lumenbay.example",
                production_domain_flag="1", region_extracted="US", source_medium="(direct) / (none)", source="(direct)",
                medium="(none)", session_landing_page="Home", session_landing_page_link=HOME, page_type="home",
                avg_session_duration_minutes=Decimal("2.00"), total_session_duration_minutes=Decimal("6.00"),
                pages_per_session=Decimal("1.67"), total_pages=5, bounce_rate="0.33", total_bounces=1,
                single_page_rate="0.33", total_single_page_sessions=1, unique_users=2, sessions=2, orders=1,
                cvr=Decimal("0.50"), revenue="$15.50")
    assert first.asDict() == want


def test_journey_report(spark, shop):
    rows = {(r.user_pseudo_id, r.ga_session_id): r for r in web.session_journey_report(spark, shop, sep="|").collect()}
    assert set(rows) == {("a", START), ("b", START), (None, START), ("b", None), ("c", START), ("c", START + 86400)}
    a = rows["a", START]
    assert a.concatenated_events == "page_view|page_view|purchase|purchase"
    assert a.concatenated_event_timestamp == "12:00:00.000|12:01:00.000|12:02:00.000|12:03:00.000"
    assert a.page_location == f"{HOME}|{HOME}x|null|null"
    assert (a.ga4_session_source_medium, a.host_name, a.event_count) == ("null,null", "|".join(["lumenbay.example"] * 4), 4)


def test_landing_report_from_the_prepared_table(spark, odd_dir, shop, tmp_path):
    # The prepared table has no order among a user's events of the same time, so only one of those is kept.
    events = spark.read.schema(schemas.WEB_EVENTS).parquet(f"{odd_dir}/web_events.parquet")
    root = str(tmp_path / "in")
    events.where(F.col("event_date") < "20240201").dropDuplicates(["user_pseudo_id", "event_timestamp"]) \
        .write.parquet(f"{root}/web_events.parquet")
    for folder, least in ((shop, 2), (root, 100)):
        prepared = loads.build_attribution_events(spark, folder, target=str(tmp_path / str(least)))
        period = {"start": "20240101", "end": "20240131"}
        want = web.landing_performance_report(spark, folder, **period).collect()
        got = web.landing_performance_report(spark, folder, **period, prepared=prepared).collect()
        assert len(want) >= least and sorted(map(repr, got)) == sorted(map(repr, want))


def test_attribution_report(spark, shop):
    """The second session of ``c`` takes the touch of the first; ``a`` and ``b`` are direct."""
    assert [tuple(r) for r in web.session_attribution_report(spark, shop).collect()] == [("(direct)", "(none)", 2), ("news", "email", 2)]


def test_user_daily_report(spark, shop):
    rows = {(str(r.date), r.user_pseudo_id): r for r in web.user_daily_report(spark, shop).collect()}
    assert set(rows) == {("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-01", None), ("2024-01-01", "c"), ("2024-01-02", "c")}
    a, b, c = rows["2024-01-01", "a"], rows["2024-01-01", "b"], rows["2024-01-01", "c"]
    # The purchases have no whole-number value, so their sum is unknown; the event without a session is left out.
    assert (a.pageviews, a.session_count, a.donations, a.donations_amount, a.us_non_us) == (2, 1, 2, None, "United States")
    assert (b.pageviews, b.session_count, b.donations, b.donations_amount) == (1, 1, 0, 0) and c.pageviews == 0

"""Web analytics queries: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is the folder holding the ``web_events`` table. Session facts come
from one aggregation (:func:`funnelkit.operators.sessions.session_rollup`);
reports select and regroup them instead of re-reading and re-joining events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions import classify
from funnelkit.functions.dates import shard_date
from funnelkit.functions.exact import exact_money_sum, fixed_point, fixed_point_to_decimal, round_ratio
from funnelkit.functions.params import param_int, param_string, session_id_param
from funnelkit.operators import events as ev
from funnelkit.operators import sessions as ss
from funnelkit.operators.attribution import DEFAULT_LOOKBACK_SECONDS, last_non_direct, source_medium_label
from funnelkit.operators.trails import Trail, ordered_trails
from funnelkit.plans.loads import prepared_sessions
from funnelkit.sources.stored import row_hash
from funnelkit.sources.tables import scan_event_shards, web_events

# The shop the bundled sample tables describe; pass another profile for another site.
DEFAULT_SITE = classify.SiteProfile(brand="lumenbay", home_domain="lumenbay.example",
                                    home_url="https://lumenbay.example/", home_country="United States")

KEYS = list(ss.SESSION_KEYS)


# --------------------------------------------------------------------------- event grain

def event_params_flat(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its parameters and nested fields as plain columns."""
    return ev.flatten_events(web_events(spark, root))


def events_by_param_value(spark: SparkSession, root: str, key: str = "portal", value: str = "retail") -> DataFrame:
    """Events whose first ``key`` parameter equals ``value`` (exact text)."""
    return ev.events_by_param_value(web_events(spark, root), key, value)


def purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events with a positive USD value, their session key and transaction id."""
    return ev.purchase_events(web_events(spark, root))


# --------------------------------------------------------------------------- session facts

def _rollup(spark: SparkSession, root: str, touch=None, start: str | None = None, end: str | None = None):
    events = scan_event_shards(spark, root, start, end)
    return ss.session_rollup(events, touch)


def session_touches(spark: SparkSession, root: str) -> DataFrame:
    """Per session: date, first-event touch and latest non-empty touch (five fields each)."""
    return ss.session_touches(_rollup(spark, root))


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per session: first and last event time and the length in microseconds and minutes."""
    return ss.session_durations(_rollup(spark, root))


def session_landing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per session with a counted hit: first page-view title and first page-view URL."""
    return ss.session_landing_pages(_rollup(spark, root))


def session_page_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per session with a counted hit: distinct pages, hits, bounce and single-page flags."""
    return ss.session_page_depth(_rollup(spark, root))


def session_hit_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Per session key (NULL key grouped): counted hits and the first hit's host and name."""
    return ss.session_hit_numbers(web_events(spark, root))


def hostname_classes(spark: SparkSession, root: str, site: classify.SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per raw host: stripped host, production flag, region and event count."""
    hosts = (web_events(spark, root).groupBy(F.col("device.web_info.hostname").alias("hostname"))
             .agg(F.count(F.lit(1)).alias("events")))
    return _classify_host(hosts, "hostname", site).select(
        "hostname", "extracted_hostname", "production_domain_flag", "region_extracted", "events")


def _classify_host(df: DataFrame, host_col: str, site: classify.SiteProfile) -> DataFrame:
    return (df.withColumn("extracted_hostname", classify.normalize_hostname(host_col))
            .withColumn("production_domain_flag", classify.production_domain_flag(host_col, site.brand))
            .withColumn("region_extracted", classify.site_region("production_domain_flag", "extracted_hostname",
                                                                 site.home_domain)))


def _page_typed(rollup: DataFrame, site: classify.SiteProfile) -> DataFrame:
    flag = classify.production_domain_flag("first_hostname", site.brand)
    return (rollup.where(F.col("counted_events") > 0)
            .withColumn("page_type", classify.page_type(flag, "landing_url", site.home_url)))


def session_page_types(spark: SparkSession, root: str, site: classify.SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per session: landing URL and its page type by ordered rules."""
    return _page_typed(_rollup(spark, root), site).select(*KEYS, "landing_url", "page_type")


# --------------------------------------------------------------------------- attribution

def _attributed_prior(rollup: DataFrame, lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    return last_non_direct(rollup, lookback_s=lookback_s, include_current=False)


def last_non_direct_prior(spark: SparkSession, root: str, lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Per session: own first touch, else the latest touch of earlier sessions in the lookback."""
    sessions = _rollup(spark, root).select(*KEYS, "first_touch", "last_touch")
    t = F.col("attributed_touch")
    return _attributed_prior(sessions, lookback_s).select(
        *KEYS, t["source"].alias("source"), t["medium"].alias("medium"), t["campaign"].alias("campaign"),
        t["term"].alias("term"), t["content"].alias("content"), source_medium_label(t).alias("source_medium"))


def last_non_direct_inclusive(spark: SparkSession, root: str,
                              lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Per session: first touch, else the latest touch in the lookback including its own."""
    sessions = _rollup(spark, root, touch=ev.source_mirror_touch()).select(*KEYS, "first_touch", "last_touch")
    t = F.col("attributed_touch")
    return last_non_direct(sessions, lookback_s=lookback_s, include_current=True).select(
        *KEYS, F.coalesce(t["source"], F.lit("(direct)")).alias("source"),
        F.coalesce(t["medium"], F.lit("(none)")).alias("medium"), t["campaign"].alias("campaign"))


def session_attribution_report(spark: SparkSession, root: str, start: str = "20240101", end: str = "20240331",
                               lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Sessions per source and medium under last non-direct attribution (inclusive lookback).

    Events without a session still give a ``(direct) / (none)`` row, with 0
    sessions when no session lands there. Sorted by sessions, then source.
    """
    events = scan_event_shards(spark, root, start, end)
    rollup = ss.session_rollup(events, ev.source_medium_touch()).select(*KEYS, "first_touch", "last_touch")
    t = F.col("attributed_touch")
    per_session = last_non_direct(rollup, lookback_s=lookback_s, include_current=True).select(
        F.coalesce(t["source"], F.lit("(direct)")).alias("source"),
        F.coalesce(t["medium"], F.lit("(none)")).alias("medium"), F.lit(1).alias("n"))
    orphans = (ev.exclude_events(events)
               .where(F.col("user_pseudo_id").isNull() | session_id_param().isNull())
               .select(F.lit("(direct)").alias("source"), F.lit("(none)").alias("medium"), F.lit(0).alias("n")))
    return (per_session.unionByName(orphans).groupBy("source", "medium")
            .agg(F.sum("n").cast("bigint").alias("sessions"))
            .orderBy(F.desc("sessions"), F.asc("source")))


# --------------------------------------------------------------------------- trails

def _trail_rows(events: DataFrame) -> DataFrame:
    return events.select("user_pseudo_id", session_id_param().alias("ga_session_id"), "event_name",
                         *ev.ORDER_COLUMNS, "event_params", "traffic_source", "device",
                         "session_traffic_source_last_click")


def _time_of_day() -> F.Column:
    """UTC time of day ``HH:mm:ss.SSS`` of an epoch-microsecond timestamp (milliseconds truncated)."""
    tod = F.pmod(F.col("event_timestamp"), F.lit(86_400_000_000))
    return F.format_string("%02d:%02d:%02d.%03d",
                           (tod / 3_600_000_000).cast("int"), (tod / 60_000_000 % 60).cast("int"),
                           (tod / 1_000_000 % 60).cast("int"), (tod / 1000 % 1000).cast("int"))


def session_event_name_trail(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, session id), NULLs grouped: event names and UTC times in event order."""
    rows = _trail_rows(web_events(spark, root))
    return ordered_trails(rows, KEYS, list(ev.ORDER_COLUMNS), [
        Trail("names", F.col("event_name"), None),
        Trail("times", _time_of_day(), None),
    ])


def session_page_trail(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, session id): page and referrer trails with ``null`` markers, distinct pages."""
    rows = _trail_rows(web_events(spark, root)).withColumn("page", param_string("page_location"))
    trails = ordered_trails(rows, KEYS, list(ev.ORDER_COLUMNS), [
        Trail("pages", F.col("page"), "null"),
        Trail("referrers", param_string("page_referrer"), "null"),
    ])
    distinct_pages = (rows.groupBy(*KEYS).agg(F.count_distinct("page").alias("distinct_pages"))
                      .withColumnsRenamed({k: f"_d_{k}" for k in KEYS}))
    cond = [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in KEYS]
    return (trails.join(distinct_pages, cond, "inner")
            .select(*KEYS, "pages", "referrers", "distinct_pages", "event_count"))


def _null_text(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit("null"))


def session_journey_report(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                           sep: str = "\n") -> DataFrame:
    """Per user, session and top-level source/medium: twelve time-ordered trails and a count.

    Groups with NULL keys are kept; a change of top-level source inside a
    session splits it. NULL values are written as ``null`` except in the name
    and time trails, which skip them.
    """
    events = scan_event_shards(spark, root, start, end)
    src, med = F.col("traffic_source.source"), F.col("traffic_source.medium")
    rows = (_trail_rows(events)
            .withColumn("ga4_session_source_medium", F.concat(_null_text(src), F.lit(","), _null_text(med)))
            .withColumn("ga4_session_source", _null_text(src))
            .withColumn("ga4_session_medium", _null_text(med)))
    p_src, p_med, p_cmp = param_string("source"), param_string("medium"), param_string("campaign")
    click = F.col("session_traffic_source_last_click.manual_campaign")
    group = [*KEYS, "ga4_session_source_medium", "ga4_session_source", "ga4_session_medium"]
    out = ordered_trails(rows, group, list(ev.ORDER_COLUMNS), [
        Trail("concatenated_events", F.col("event_name"), None),
        Trail("concatenated_event_timestamp", _time_of_day(), None),
        Trail("page_location", param_string("page_location")),
        Trail("page_referrer", param_string("page_referrer")),
        Trail("event_source_medium", F.concat(_null_text(p_src), F.lit(","), _null_text(p_med))),
        Trail("event_params_source", p_src),
        Trail("event_params_medium", p_med),
        Trail("event_params_campaign", p_cmp),
        Trail("session_traffic_source_last_click_manual_source", click["source"]),
        Trail("session_traffic_source_last_click_manual_medium", click["medium"]),
        Trail("session_traffic_source_last_click_manual_campaign_name", click["campaign_name"]),
        Trail("host_name", F.col("device.web_info.hostname")),
    ], sep=sep)
    return out.select(*KEYS, "concatenated_events", "concatenated_event_timestamp", "page_location",
                      "page_referrer", "ga4_session_source_medium", "ga4_session_source", "ga4_session_medium",
                      "event_source_medium", "event_params_source", "event_params_medium", "event_params_campaign",
                      "session_traffic_source_last_click_manual_source",
                      "session_traffic_source_last_click_manual_medium",
                      "session_traffic_source_last_click_manual_campaign_name", "host_name", "event_count")


# --------------------------------------------------------------------------- session totals on events

def session_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its session's page views, purchases and purchase value.

    Totals are a partial aggregate joined back on the (NULL-safe) session key,
    so a very large session is split by the skew-join handling instead of
    being sorted in one task as a window would.
    """
    events = web_events(spark, root).select(
        "user_pseudo_id", session_id_param().alias("ga_session_id"), "event_date", "event_timestamp",
        "event_name", param_int("value").alias("value_int"))
    is_purchase = F.col("event_name") == "purchase"
    totals = events.groupBy(*KEYS).agg(
        F.count_if(F.col("event_name") == "page_view").alias("page_view_count"),
        F.count_if(is_purchase).alias("purchases_qty"),
        F.sum(F.when(is_purchase, F.col("value_int"))).alias("_value_sum"))
    totals = totals.select(*KEYS, "page_view_count", "purchases_qty",
                           F.when(F.col("purchases_qty") == 0, F.lit(0).cast("bigint"))
                           .otherwise(F.col("_value_sum")).alias("purchases_total"))
    totals = totals.withColumnsRenamed({k: f"_t_{k}" for k in KEYS})
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in KEYS]
    return events.join(totals, cond, "left").select(
        *KEYS, "event_date", "event_timestamp", "event_name", "page_view_count", "purchases_qty", "purchases_total")


# --------------------------------------------------------------------------- session reports

def new_vs_returning_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions and users split into new and returning visitors."""
    kinds = ss.session_visit_kind(web_events(spark, root))
    is_new = (F.col("has_first_visit") == 1) | (F.coalesce(F.col("session_number") == 1, F.lit(False)))
    return (kinds.withColumn("visitor_type", F.when(is_new, "new").otherwise("returning"))
            .groupBy("session_date", "visitor_type")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users")))


def _money(image_sum_col) -> F.Column:
    return fixed_point_to_decimal(image_sum_col, 2)


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, converting sessions, purchases and revenue per first-event campaign touch."""
    r = _rollup(spark, root)
    ft = F.col("first_touch")
    return (r.groupBy(ft["source"].alias("first_source"), ft["medium"].alias("first_medium"),
                      ft["campaign"].alias("first_campaign"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("purchases") > 0).alias("converting"),
                 F.sum("purchases").cast("bigint").alias("purchases"),
                 F.coalesce(_money(F.sum("purchase_image")), F.lit(0).cast("decimal(28,2)")).alias("revenue")))


def _attributed_sessions(spark: SparkSession, root: str, *columns: str,
                         lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Sessions with ``columns`` of the rollup, the prior-lookback attribution and its ``source_medium`` label.

    The attribution stores its input, so only what the caller reads is passed
    on; the rollup then doesn't compute the rest.
    """
    attributed = _attributed_prior(_rollup(spark, root).select(*KEYS, "first_touch", "last_touch", *columns), lookback_s)
    return attributed.withColumn("source_medium", source_medium_label(F.col("attributed_touch")))


def _purchase_rows(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Purchase events (positive USD value) keyed by the (user, session id) pair."""
    events = scan_event_shards(spark, root, start, end)
    return (events.where((F.col("event_name") == "purchase") & (F.col("event_value_in_usd") > 0))
            .select("user_pseudo_id", session_id_param().alias("ga_session_id"),
                    F.col("ecommerce.transaction_id").alias("transaction_id"),
                    F.col("event_value_in_usd").alias("value_usd"))
            .where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()))


def attributed_revenue_daily(spark: SparkSession, root: str,
                             lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Revenue, purchases, distinct orders and sessions per session date and attributed source.

    Only sessions with a purchase take part, so the purchase rows are joined
    to that subset of sessions rather than to every session.
    """
    sessions = (_attributed_sessions(spark, root, "session_date", "purchases", lookback_s=lookback_s)
                .where(F.col("purchases") > 0).select(*KEYS, "session_date", "source_medium"))
    rows = _purchase_rows(spark, root).join(sessions, KEYS, "inner")
    return (rows.groupBy("session_date", "source_medium")
            .agg(F.count_distinct(*[F.col(k) for k in KEYS]).alias("sessions"),
                 F.count(F.lit(1)).alias("purchases"),
                 F.count_distinct("transaction_id").alias("orders"),
                 exact_money_sum("value_usd").alias("revenue")))


def conversion_by_page_type(spark: SparkSession, root: str, site: classify.SiteProfile = DEFAULT_SITE,
                            lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Sessions, converting sessions and conversion rate per landing page type and source."""
    typed = _page_typed(_attributed_sessions(spark, root, "purchases", "counted_events", "first_hostname", "landing_url",
                                             lookback_s=lookback_s), site)
    return (typed.groupBy("page_type", "source_medium")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("purchases") > 0).alias("converting"))
            .withColumn("cvr", round_ratio("converting", "sessions", 1, 4).cast("decimal(10,4)")))


def daily_engagement_by_host(spark: SparkSession, root: str, site: classify.SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Daily sessions, users, bounces and average minutes per normalized host and region."""
    r = _classify_host(_rollup(spark, root).where(F.col("counted_events") > 0), "first_hostname", site)
    return (r.groupBy("session_date", "extracted_hostname", "region_extracted")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users"),
                 F.count_if(F.col("counted_events") == 1).alias("bounces"),
                 F.sum(F.col("last_ts") - F.col("first_ts")).alias("_dur"), F.count(F.lit(1)).alias("_n"))
            .select("session_date", "extracted_hostname", "region_extracted", "sessions", "users", "bounces",
                    round_ratio(F.col("_dur"), F.col("_n") * F.lit(60_000_000), 1, 2).alias("avg_minutes")))


def daily_landing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, users, pages, bounces and revenue per day and landing page (plain numbers)."""
    r = _rollup(spark, root).where(F.col("landing_title").isNotNull() & (F.col("counted_events") > 0))
    return (r.groupBy("session_date", "landing_title", "landing_url")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users"),
                 F.sum("pages").cast("bigint").alias("total_pages"),
                 F.count_if(F.col("counted_events") == 1).alias("bounces"),
                 _money(F.sum("purchase_image")).alias("revenue")))


def first_touch_user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Users, buyers and revenue per user-level first-touch source and medium."""
    events = web_events(spark, root).where(F.col("user_pseudo_id").isNotNull())
    paid = (F.col("event_name") == "purchase") & (F.col("event_value_in_usd") > 0)
    users = events.groupBy("user_pseudo_id").agg(
        ss.first_by_order(F.struct(F.col("traffic_source.source").alias("s"),
                                   F.col("traffic_source.medium").alias("m"))).alias("first"),
        F.count_if(paid).alias("purchases"),
        F.sum(F.when(paid, fixed_point("event_value_in_usd"))).alias("image"))
    return (users.groupBy(F.col("first.s").alias("first_source"), F.col("first.m").alias("first_medium"))
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("purchases") > 0).alias("buyers"),
                 F.coalesce(_money(F.sum("image")), F.lit(0).cast("decimal(28,2)")).alias("revenue")))


def user_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device id: first and last event, active days, sessions, page views, purchases, revenue."""
    events = web_events(spark, root).where(F.col("user_pseudo_id").isNotNull())
    is_purchase = F.col("event_name") == "purchase"
    return events.groupBy("user_pseudo_id").agg(
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct(session_id_param()).alias("sessions"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(exact_money_sum(F.when(is_purchase & (F.col("event_value_in_usd") > 0),
                                          F.col("event_value_in_usd"))),
                   F.lit(0).cast("decimal(28,2)")).alias("revenue"))


def user_daily_report(spark: SparkSession, root: str, start: str = "20240101", end: str = "20240331",
                      home_country: str = "United States", strict_dates: bool = False) -> DataFrame:
    """Per user, day, device and place: page views, sessions and the sessions' purchase totals.

    A shard date that is no date is null, or with ``strict_dates`` an error.

    Events are first reduced to one row per (session, day, device, place)
    with partial counts; session totals are then summed over those few rows
    per session (a window over reduced data, not over events) and the result
    is rolled up. Sessions with equal totals on one day merge, as designed.
    """
    events = scan_event_shards(spark, root, start, end)
    is_purchase = F.col("event_name") == "purchase"
    dims = ["event_date", "device_category", "region", "city", "us_non_us"]
    reduced = (events.select(
        "user_pseudo_id", session_id_param().alias("ga_session_id"), "event_date", "event_name",
        F.col("device.category").alias("device_category"), F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"), classify.domestic_flag(F.col("geo.country"), home_country).alias("us_non_us"),
        F.col("traffic_source.source").alias("ts_source"), F.col("traffic_source.medium").alias("ts_medium"),
        param_string("campaign").alias("campaign"), param_int("value").alias("value_int"))
        .where(F.col("ga_session_id").isNotNull())
        .groupBy(*KEYS, *dims).agg(
            F.count_if(F.col("event_name") == "page_view").alias("pv"),
            F.count_if(is_purchase).alias("donations"),
            F.sum(F.when(is_purchase, F.col("value_int"))).alias("amount"),
            F.max("ts_source").alias("session_source"), F.max("ts_medium").alias("session_medium"),
            F.max("campaign").alias("session_campaign")))
    w = Window.partitionBy(*KEYS)
    totals = (reduced
              .withColumn("pv", F.sum("pv").over(w))
              .withColumn("donations", F.sum("donations").over(w))
              .withColumn("amount", F.sum("amount").over(w))
              .withColumn("donations_amount", F.when(F.col("donations") == 0, F.lit(0).cast("bigint"))
                          .otherwise(F.col("amount"))))
    return (totals.groupBy(shard_date("event_date", strict_dates).alias("date"), "user_pseudo_id",
                           "device_category", "region", "city", "us_non_us",
                           F.col("donations").cast("bigint").alias("donations"), "donations_amount")
            .agg(F.max("session_source").alias("session_source"), F.max("session_medium").alias("session_medium"),
                 F.max("session_campaign").alias("session_campaign"), F.max("pv").cast("bigint").alias("pageviews"),
                 F.count_distinct("ga_session_id").alias("session_count"))
            .select("date", "user_pseudo_id", "device_category", "session_source", F.lit("").alias("keyword"),
                    "session_medium", F.lit("").alias("ad_content"), "session_campaign",
                    F.lit("").alias("channel_grouping"), "pageviews", "session_count", "region", "city",
                    F.lit("").alias("country"), "us_non_us", "donations", "donations_amount"))


def landing_performance_report(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                               site: classify.SiteProfile = DEFAULT_SITE,
                               lookback_s: int = DEFAULT_LOOKBACK_SECONDS,
                               prepared: DataFrame | None = None) -> DataFrame:
    """Engagement, conversion and revenue per day, host, attributed source and landing page.

    Sessions carry their first-hit host class, landing page and type, and the
    prior-lookback attribution. By the definition of the averages a session with n
    purchases contributes n rows to the averages (the purchase fan-out), a
    repeated transaction id counts once in ``orders`` but each time in
    ``revenue``, and sessions without a landing title are dropped after the
    attribution window so they still pass on their touch.

    With ``prepared``, the table that
    :func:`funnelkit.plans.loads.build_attribution_events` writes, dates,
    durations and touches come from there. It needs ``start`` and ``end``.
    """
    hits = ["counted_events", "pages", "first_hostname", "landing_title", "landing_url"]
    r = _rollup(spark, root, start=start, end=end)
    if prepared is None:
        r = r.withColumn("duration_us", F.col("last_ts") - F.col("first_ts"))
        r = _attributed_prior(r.select(*KEYS, "first_touch", "last_touch", "session_date", "duration_us", *hits), lookback_s)
    else:
        touch = F.struct("source", "medium").alias("attributed_touch")
        sessions = prepared_sessions(prepared, start, end, lookback_s).select(*KEYS, "session_date", "duration_us", touch)
        r = r.select(*KEYS, *hits).join(sessions, KEYS)
    r = _classify_host(r.where(F.col("counted_events") > 0), "first_hostname", site)
    r = (r.withColumn("page_type", classify.page_type("production_domain_flag", "landing_url", site.home_url))
         .where(F.col("first_hostname").isNotNull() & F.col("landing_title").isNotNull()))
    purchases = _purchase_rows(spark, root, start, end).groupBy(*KEYS).agg(
        F.count("*").alias("purchases"), F.sum(fixed_point("value_usd")).alias("image"),
        F.collect_set("transaction_id").alias("transactions"))
    # One row per session and transaction id, to count the ids; all else is taken from a session's first row.
    rows = r.join(purchases, KEYS, "left").select("*", F.posexplode_outer("transactions").alias("place", "transaction_id"))
    first = F.coalesce("place", F.lit(0)) == 0
    times = F.when(first, F.greatest("purchases", F.lit(1))).otherwise(0)
    t = F.col("attributed_touch")
    dur, pages = F.col("duration_us") * times, F.col("pages") * times
    n = F.sum(times)
    bounce = (F.col("counted_events") == 1).cast("int") * times
    single = (F.col("pages") == 1).cast("int") * times
    out = (rows.groupBy(
        F.col("session_date").alias("date"), F.col("first_hostname").alias("hostname"), "extracted_hostname",
        "production_domain_flag", "region_extracted", source_medium_label(t).alias("source_medium"),
        F.coalesce(t["source"], F.lit("(direct)")).alias("source"),
        F.coalesce(t["medium"], F.lit("(none)")).alias("medium"),
        F.col("landing_title").alias("session_landing_page"),
        F.col("landing_url").alias("session_landing_page_link"), "page_type")
        .agg(round_ratio(F.sum(dur), n * F.lit(60_000_000), 1, 2).alias("avg_session_duration_minutes"),
             round_ratio(F.sum(dur), F.lit(60_000_000), 1, 2).alias("total_session_duration_minutes"),
             round_ratio(F.sum(pages), n, 1, 2).alias("pages_per_session"),
             F.sum(pages).cast("bigint").alias("total_pages"),
             round_ratio(F.sum(bounce), n, 1, 2).alias("_bounce_rate"),
             F.sum(bounce).cast("bigint").alias("total_bounces"),
             round_ratio(F.sum(single), n, 1, 2).alias("_single_rate"),
             F.sum(single).cast("bigint").alias("total_single_page_sessions"),
             F.count_distinct("user_pseudo_id").alias("unique_users"),
             F.count_if(first).alias("sessions"),
             F.count_distinct("transaction_id").alias("orders"),
             fixed_point_to_decimal(F.sum(F.when(first, F.col("image")))).alias("_revenue"))
        .withColumn("cvr", round_ratio("orders", "sessions", 1, 2))
        .withColumn("bounce_rate", F.col("_bounce_rate").cast("string"))
        .withColumn("single_page_rate", F.col("_single_rate").cast("string"))
        .withColumn("revenue", F.when(F.col("_revenue").isNotNull(),
                                      F.concat(F.lit("$"), F.col("_revenue").cast("string")))))
    return out.select(
        "date", "hostname", "extracted_hostname", "production_domain_flag", "region_extracted", "source_medium",
        "source", "medium", "session_landing_page", "session_landing_page_link", "page_type",
        "avg_session_duration_minutes", "total_session_duration_minutes", "pages_per_session", "total_pages",
        "bounce_rate", "total_bounces", "single_page_rate", "total_single_page_sessions", "unique_users",
        "sessions", "orders", "cvr", "revenue").orderBy(F.desc("date"), F.desc("sessions"))


# --------------------------------------------------------------------------- shop funnel and retention

# Shop steps a session can reach, in funnel order; purchase counts only with a positive USD value.
SHOP_STEPS = ("view_item", "add_to_cart", "begin_checkout")


def _ratio(numerator: str, denominator: str) -> F.Column:
    return F.when(F.col(denominator) > 0, F.col(numerator).cast("double") / F.col(denominator))


def ecommerce_step_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching each shop step per session date, with step rates and purchase revenue.

    A session reaches a step when it records that event at all (steps are
    not required to happen in order, so a rate can exceed 1). Sessions are
    first reduced to one row of step flags and their exact purchase value
    (one partial aggregate keyed by session), then summed per date.
    """
    events = ev.exclude_events(web_events(spark, root)).select(
        "user_pseudo_id", session_id_param().alias("ga_session_id"), "event_date", "event_name",
        "event_value_in_usd").where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    name = F.col("event_name")
    bought = (name == "purchase") & (F.col("event_value_in_usd") > 0)
    flags = [F.max(F.coalesce(name == step, F.lit(False)).cast("int")).alias(step) for step in SHOP_STEPS]
    sessions = events.groupBy(*KEYS).agg(
        F.min("event_date").alias("first_event_date"), *flags,
        F.max(F.coalesce(bought, F.lit(False)).cast("int")).alias("purchase"),
        F.sum(F.when(bought, fixed_point("event_value_in_usd"))).alias("image"))
    daily = (sessions.groupBy(shard_date("first_event_date").alias("session_date"))
             .agg(F.count(F.lit(1)).alias("sessions"),
                  *[F.sum(step).cast("bigint").alias(f"{step}_sessions") for step in SHOP_STEPS],
                  F.sum("purchase").cast("bigint").alias("purchase_sessions"),
                  fixed_point_to_decimal(F.sum("image")).alias("revenue")))
    return daily.select(
        "session_date", "sessions", *[f"{step}_sessions" for step in SHOP_STEPS], "purchase_sessions",
        _ratio("add_to_cart_sessions", "view_item_sessions").alias("cart_per_view"),
        _ratio("begin_checkout_sessions", "add_to_cart_sessions").alias("checkout_per_cart"),
        _ratio("purchase_sessions", "begin_checkout_sessions").alias("purchase_per_checkout"),
        _ratio("purchase_sessions", "sessions").alias("conversion_rate"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)")).alias("revenue"))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Devices grouped by the week (Monday start) of their first active shard date, active again per later week.

    Device activity is first reduced to distinct ``(device, week)`` rows (a
    partial aggregate), so the per-device step below sees at most one row
    per calendar week; the cohort table is weeks by weeks.
    """
    week = F.date_trunc("week", shard_date("event_date")).cast("date")
    active = (web_events(spark, root).where(F.col("user_pseudo_id").isNotNull())
              .select("user_pseudo_id", week.alias("week")).where(F.col("week").isNotNull())
              .groupBy("user_pseudo_id", "week").agg(F.count(F.lit(1)).alias("_events")))
    by_device = Window.partitionBy("user_pseudo_id")
    cohort = active.select("week", F.min("week").over(by_device).alias("cohort_week"))
    counts = (cohort.groupBy("cohort_week",
                             (F.datediff("week", "cohort_week") / F.lit(7)).cast("bigint").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_devices")))
    # Every device is active in its own cohort week, so week 0 holds the cohort size.
    size = counts.where(F.col("week_number") == 0).select("cohort_week", F.col("active_devices").alias("cohort_devices"))
    return (counts.join(size, "cohort_week")
            .select("cohort_week", "week_number", "active_devices", "cohort_devices",
                    (F.col("active_devices") / F.col("cohort_devices")).alias("retention")))


# --------------------------------------------------------------------------- audits and profiles

def heavy_user_detection(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Device ids whose share of a day's events reaches ``threshold`` (likely automated)."""
    events = web_events(spark, root).select("event_date", "user_pseudo_id",
                                            session_id_param().alias("sid"))
    per_user = (events.where(F.col("user_pseudo_id").isNotNull()).groupBy("event_date", "user_pseudo_id")
                .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sid").alias("sessions")))
    # One row per shard date; the join is converted to a broadcast at run time when it is small.
    totals = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("total"))
    return (per_user.join(totals, "event_date")
            .where(F.col("events").cast("double") >= F.lit(threshold) * F.col("total"))
            .select("event_date", "user_pseudo_id", "events",
                    round_ratio("events", "total", 1, 4).cast("decimal(10,4)").alias("share"), "sessions"))


def transaction_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids on two or more purchase events, with the revenue counted twice."""
    p = ev.purchase_events(web_events(spark, root)).where(F.col("transaction_id").isNotNull())
    g = (p.groupBy("transaction_id")
         .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_key").alias("sessions"),
              F.sum(fixed_point("value_usd")).alias("_sum"), F.max("value_usd").alias("_max"))
         .where(F.col("events") >= 2))
    return g.select("transaction_id", "events", "sessions", _money(F.col("_sum")).alias("total_usd"),
                    _money(F.col("_sum") - fixed_point(F.col("_max"))).alias("excess_usd"))


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: rows and counts of rows failing the checks the reports rely on.

    Repeated rows are told by two independent 64-bit hashes of the whole row,
    nested values included, so only these are shuffled.
    """
    events = web_events(spark, root)
    is_purchase = F.col("event_name") == "purchase"
    checks = {
        "missing_user": F.col("user_pseudo_id").isNull(), "missing_session": session_id_param().isNull(),
        "missing_host": F.col("device.web_info.hostname").isNull(), "missing_location": param_string("page_location").isNull(),
        "purchases_without_value": is_purchase & F.col("event_value_in_usd").isNull(),
        "nonpositive_value": is_purchase & (F.col("event_value_in_usd") <= 0)}
    kinds = events.select("event_date", row_hash(events, 1).alias("_a"), row_hash(events, 2).alias("_b"), *[c.alias(n) for n, c in checks.items()]) \
        .groupBy("event_date", "_a", "_b").agg(F.count("*").alias("_k"), *[F.count_if(n).alias(n) for n in checks])
    found = kinds.groupBy("event_date").agg(F.sum("_k").alias("rows"), F.sum(F.col("_k") - 1).alias("duplicate_rows"),
                                            *[F.sum(n).alias(n) for n in checks])
    return found.select("event_date", "rows", "missing_user", "missing_session", "missing_host", "missing_location", "duplicate_rows",
                        "purchases_without_value", "nonpositive_value")


def event_param_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per event name and parameter key: entries, events having it, repeats and filled slots.

    Each event's array is summarised per distinct key inside the row, so the
    shuffle carries one small row per (event, key) and no row identity is
    needed.
    """
    events = web_events(spark, root).select("event_name", "event_params")
    per_key = F.transform(
        F.array_distinct(F.transform("event_params", lambda p: p["key"])),
        lambda key: F.struct(
            key.alias("key"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(key))).alias("n"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(key)
                            & p["value"]["string_value"].isNotNull())).alias("s"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(key)
                            & p["value"]["int_value"].isNotNull())).alias("i"),
            F.size(F.filter("event_params", lambda p: p["key"].eqNullSafe(key)
                            & p["value"]["double_value"].isNotNull())).alias("d")))
    rows = events.select("event_name", F.explode(per_key).alias("e"))
    return rows.groupBy("event_name", F.col("e.key").alias("key")).agg(
        F.sum("e.n").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("events_with_key"),
        F.count_if(F.col("e.n") >= 2).alias("events_with_repeat"),
        F.sum("e.s").cast("bigint").alias("string_slot"), F.sum("e.i").cast("bigint").alias("int_slot"),
        F.sum("e.d").cast("bigint").alias("double_slot"))


# --------------------------------------------------------------------------- approximate reports

def approx_daily_unique_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users and sessions per shard date (HyperLogLog++, ``rsd`` error)."""
    events = web_events(spark, root)
    sid = session_id_param()
    session = F.when(F.col("user_pseudo_id").isNotNull() & sid.isNotNull(),
                     F.struct(F.col("user_pseudo_id"), sid))
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users"),
        F.approx_count_distinct(session, rsd).alias("sessions"))


def approx_distinct_transactions_by_source(spark: SparkSession, root: str, rsd: float = 0.01,
                                           lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Approximate distinct transactions and exact revenue per attributed source and medium."""
    sessions = (_attributed_sessions(spark, root, "purchases", lookback_s=lookback_s).where(F.col("purchases") > 0)
                .select(*KEYS, "source_medium"))
    rows = _purchase_rows(spark, root).where(F.col("transaction_id").isNotNull()).join(sessions, KEYS, "inner")
    return rows.groupBy("source_medium").agg(F.approx_count_distinct("transaction_id", rsd).alias("orders"),
                                             exact_money_sum("value_usd").alias("revenue"))


def approx_session_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 session minutes per device category of the first event."""
    r = _rollup(spark, root)
    minutes = (F.col("last_ts") - F.col("first_ts")).cast("double") / F.lit(60_000_000.0)
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy(F.col("first_device_category").alias("device_category"))
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("device_category", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_landing_pages(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent landing URLs with their session counts.

    Counts are exact: a distributed count per URL (partially aggregated, so
    memory per task is bounded by its distinct URLs) followed by a top-k.
    """
    r = ss.session_landing_pages(_rollup(spark, root)).where(F.col("landing_url").isNotNull())
    return (r.groupBy(F.col("landing_url").alias("url")).agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy(F.desc("sessions"), F.asc("url")).limit(k))

"""Session-grain facts computed in one aggregation over events.

A session is the pair ``(user_pseudo_id, ga_session_id)`` with both parts
non-NULL; the session id comes from the tracker, so no inactivity gap is
computed here. All session facts the reports need (first and last touch,
first and last time, counted hits, distinct pages, landing title and URL,
first-hit host) are conditional aggregates of a single ``groupBy``: one
shuffle of the projected event columns, with partial aggregation before it,
instead of one pass and one join per fact. Columns a query does not select
are pruned from the aggregate by Catalyst.

"First" and "last" use the event order (time, bundle, index) packed into a
struct together with the value, so ``min``/``max`` return the value of the
earliest/latest event and ties between different rows resolve to the
smallest value, which keeps results deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.dates import shard_date
from funnelkit.functions.exact import fixed_point
from funnelkit.functions.params import param_int, param_string, session_id_param
from funnelkit.operators.events import (HOUSEKEEPING_EVENTS, ORDER_COLUMNS, UNCOUNTED_EVENTS,
                                        exclude_events, five_field_touch)

SESSION_KEYS = ("user_pseudo_id", "ga_session_id")


def _ord_struct(*extra: Column) -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS], *extra)


def first_by_order(value: Column, cond: Column | None = None) -> Column:
    """Aggregate: ``value`` of the earliest event (optionally among rows where ``cond``)."""
    packed = _ord_struct(value.alias("v"))
    if cond is not None:
        packed = F.when(cond, packed)
    return F.min(packed)["v"]


def last_by_order(value: Column, cond: Column | None = None) -> Column:
    packed = _ord_struct(value.alias("v"))
    if cond is not None:
        packed = F.when(cond, packed)
    return F.max(packed)["v"]


def session_rollup(events: DataFrame, touch: Column | None = None) -> DataFrame:
    """One row per session over non-housekeeping events.

    Columns: keys, ``first_event_date`` (text), ``session_date`` (date),
    ``first_touch`` / ``last_touch`` (structs; last is the latest non-NULL),
    ``first_ts``, ``last_ts``, ``events``, ``counted_events``, ``pages``
    (distinct page locations over counted events), ``landing_title``,
    ``landing_url``, ``first_hostname``, ``first_device_category``,
    ``page_views``, ``viewed`` / ``carted`` / ``checked_out`` / ``purchased``
    (the session has such an event), ``purchases`` (purchase events with a positive USD value)
    and ``purchase_image`` (their exact summed value, see
    :mod:`funnelkit.functions.exact`; NULL without purchases).
    """
    touch = five_field_touch() if touch is None else touch
    name = F.col("event_name")
    prepared = (exclude_events(events, HOUSEKEEPING_EVENTS)
                .select("user_pseudo_id", session_id_param().alias("ga_session_id"), "event_date",
                        *ORDER_COLUMNS, "event_name",
                        touch.alias("touch"),
                        (~name.isin(*UNCOUNTED_EVENTS)).alias("counted"),
                        param_string("page_title").alias("title"),
                        param_string("page_location").alias("url"),
                        F.col("device.web_info.hostname").alias("hostname"),
                        F.col("device.category").alias("device_category"),
                        F.when((name == "purchase") & (F.col("event_value_in_usd") > 0),
                               fixed_point("event_value_in_usd")).alias("purchase_image"))
                .where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()))
    counted = F.col("counted")
    page_view = counted & (name == "page_view")
    return (prepared.groupBy(*SESSION_KEYS).agg(
        F.min("event_date").alias("first_event_date"),
        first_by_order(F.col("touch")).alias("first_touch"),
        last_by_order(F.col("touch"), F.col("touch").isNotNull()).alias("last_touch"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(counted).alias("counted_events"),
        F.count_if(name == "page_view").alias("page_views"),
        F.max(name == "view_item").alias("viewed"),
        F.max(name == "add_to_cart").alias("carted"),
        F.max(name == "begin_checkout").alias("checked_out"),
        F.max(name == "purchase").alias("purchased"),
        F.count_distinct(F.when(counted, F.col("url"))).alias("pages"),
        first_by_order(F.col("title"), page_view & F.col("title").isNotNull()).alias("landing_title"),
        first_by_order(F.col("url"), page_view & F.col("url").isNotNull()).alias("landing_url"),
        first_by_order(F.col("hostname"), counted).alias("first_hostname"),
        first_by_order(F.col("device_category")).alias("first_device_category"),
        F.count(F.col("purchase_image")).alias("purchases"),
        F.sum(F.col("purchase_image")).alias("purchase_image"),
    ).withColumn("session_date", shard_date("first_event_date")))


def session_touches(rollup: DataFrame) -> DataFrame:
    ft, lt = F.col("first_touch"), F.col("last_touch")
    fields = ("source", "medium", "campaign", "term", "content")
    return rollup.select(
        *SESSION_KEYS, "session_date",
        *[ft[f].alias(f"first_{f}") for f in fields],
        *[lt[f].alias(f"last_{f}") for f in fields])


def session_durations(rollup: DataFrame) -> DataFrame:
    from funnelkit.functions.exact import round_ratio
    dur = F.col("last_ts") - F.col("first_ts")
    return rollup.select(*SESSION_KEYS, "first_ts", "last_ts", dur.alias("duration_us"),
                         round_ratio(dur, F.lit(60_000_000), 1, 2).alias("duration_minutes"))


def session_landing_pages(rollup: DataFrame) -> DataFrame:
    return (rollup.where(F.col("counted_events") > 0)
            .select(*SESSION_KEYS, "landing_title", "landing_url"))


def session_page_depth(rollup: DataFrame) -> DataFrame:
    return (rollup.where(F.col("counted_events") > 0)
            .select(*SESSION_KEYS, "pages", F.col("counted_events").alias("event_count"),
                    (F.col("counted_events") == 1).cast("int").alias("bounce"),
                    (F.col("pages") == 1).cast("int").alias("single_page")))


def session_hit_numbers(events: DataFrame) -> DataFrame:
    """Per session key (NULL key included): counted hits and the first hit's host and name."""
    from funnelkit.operators.events import session_key
    counted = (exclude_events(events, UNCOUNTED_EVENTS)
               .select(session_key(F.col("user_pseudo_id"), session_id_param()).alias("session_key"),
                       *ORDER_COLUMNS, "event_name", F.col("device.web_info.hostname").alias("hostname")))
    first = F.min(_ord_struct(F.col("hostname"), F.col("event_name")))
    return (counted.groupBy("session_key")
            .agg(F.count(F.lit(1)).alias("hits"), first.alias("first"))
            .select("session_key", "hits", F.col("first")["hostname"].alias("first_hostname"),
                    F.col("first")["event_name"].alias("first_event_name")))


def session_visit_kind(events: DataFrame) -> DataFrame:
    """Per session over all events: first event date, first-visit marker and session number."""
    prepared = (events.select("user_pseudo_id", session_id_param().alias("ga_session_id"), "event_date",
                              *ORDER_COLUMNS, "event_name",
                              param_int("ga_session_number").alias("session_number"))
                .where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()))
    return (prepared.groupBy(*SESSION_KEYS).agg(
        F.min("event_date").alias("first_event_date"),
        F.max((F.col("event_name") == "first_visit").cast("int")).alias("has_first_visit"),
        first_by_order(F.col("session_number"), F.col("session_number").isNotNull()).alias("session_number"),
    ).withColumn("session_date", shard_date("first_event_date")))

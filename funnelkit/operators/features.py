"""Model features built with Spark aggregations: session behaviour, early session behaviour, bookings.

Every feature table is one row per entity (session or reservation) made of
grouped aggregates and key joins, so the work is partitioned by the entity
key and partially aggregated before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.dates import shard_date
from funnelkit.functions.params import param_int, param_string, session_id_param
from funnelkit.operators.bookings import PHONE_PROMO_PREFIXES, attach_family, latest_versions
from funnelkit.operators.events import HOUSEKEEPING_EVENTS, UNCOUNTED_EVENTS, exclude_events

SESSION_KEYS = ("user_pseudo_id", "ga_session_id")

# Funnel steps whose early occurrence the propensity model counts.
EARLY_STEP_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "view_search_results", "scroll", "click")


def _keyed(events: DataFrame) -> DataFrame:
    return (events.withColumn("ga_session_id", session_id_param())
            .where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()))


def _is_purchase() -> Column:
    """Whether the event is a purchase with a value above zero; one without a value is not."""
    return F.coalesce((F.col("event_name") == "purchase") & (F.col("event_value_in_usd") > 0), F.lit(False))


def _touch_medium() -> Column:
    medium = F.lower(F.trim(F.col("collected_traffic_source.manual_medium")))
    return F.when(medium.isNull() | (medium == ""), F.lit("(none)")).otherwise(medium)


def session_behaviour(events: DataFrame) -> DataFrame:
    """Per session: page views, distinct pages, counted events, duration and engagement seconds, purchase flag."""
    rows = (_keyed(exclude_events(events, HOUSEKEEPING_EVENTS))
            .select(*SESSION_KEYS, "event_date", "event_timestamp", "event_name",
                    (~F.col("event_name").isin(*UNCOUNTED_EVENTS)).alias("counted"),
                    param_string("page_location").alias("url"),
                    F.coalesce(param_int("engagement_time_msec"), F.lit(0)).alias("engagement_ms"),
                    _is_purchase().alias("is_purchase")))
    return (rows.groupBy(*SESSION_KEYS).agg(
        F.min("event_date").alias("first_event_date"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.count_distinct(F.when(F.col("counted"), F.col("url"))).alias("pages"),
        F.count_if("counted").alias("counted_events"),
        ((F.max("event_timestamp") - F.min("event_timestamp")) / F.lit(1e6)).alias("duration_s"),
        (F.sum("engagement_ms") / F.lit(1e3)).alias("engagement_s"),
        F.max(F.col("is_purchase").cast("int")).alias("purchased"))
        .withColumn("session_date", shard_date("first_event_date"))
        .drop("first_event_date"))


def early_session_behaviour(events: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Per session: what happened in its first ``window_seconds``, before any purchase, and the purchase label.

    The session start and first purchase time come from one partial
    aggregate; events are joined back to it on the session key and only the
    early ones, none of them a purchase and all before the first purchase, are
    counted. Context columns (device category, returning visitor, first
    collected medium, start hour) come from the session's first event.
    """
    keyed = _keyed(events).select(
        *SESSION_KEYS, "event_date", "event_timestamp", "event_name", _is_purchase().alias("is_purchase"),
        param_string("page_location").alias("url"),
        F.coalesce(param_int("engagement_time_msec"), F.lit(0)).alias("engagement_ms"),
        F.col("device.category").alias("device_category"),
        param_int("ga_session_number").alias("session_number"),
        _touch_medium().alias("medium"))
    first = F.min(F.struct("event_timestamp", "device_category", "session_number", "medium"))
    starts = keyed.groupBy(*SESSION_KEYS).agg(
        F.min("event_date").alias("first_event_date"),
        first.alias("_first"),
        F.min(F.when(F.col("is_purchase"), F.col("event_timestamp"))).alias("first_purchase_ts"))
    early = (keyed.join(starts.select(*SESSION_KEYS, F.col("_first.event_timestamp").alias("start_ts"),
                                      "first_purchase_ts"), list(SESSION_KEYS))
             .where((F.col("event_timestamp") - F.col("start_ts") <= F.lit(window_seconds * 1_000_000))
                    & (F.col("event_name") != "purchase")
                    & (F.col("first_purchase_ts").isNull() | (F.col("event_timestamp") < F.col("first_purchase_ts")))))
    name = F.col("event_name")
    counts = early.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("early_events"),
        F.count_if(name == "page_view").alias("early_page_views"),
        F.count_distinct("url").alias("early_pages"),
        (F.sum("engagement_ms") / F.lit(1e3)).alias("early_engagement_s"),
        *[F.count_if(name == e).alias(f"early_{e}") for e in EARLY_STEP_EVENTS])
    feature_cols = ["early_events", "early_page_views", "early_pages", "early_engagement_s",
                    *[f"early_{e}" for e in EARLY_STEP_EVENTS]]
    return (starts.join(counts, list(SESSION_KEYS), "left")
            .select(*SESSION_KEYS,
                    shard_date("first_event_date").alias("session_date"),
                    F.coalesce(F.col("_first.device_category"), F.lit("(unknown)")).alias("device_category"),
                    (F.coalesce(F.col("_first.session_number"), F.lit(1)) > 1).cast("int").alias("returning"),
                    F.coalesce(F.col("_first.medium"), F.lit("(none)")).alias("medium"),
                    F.hour(F.timestamp_micros(F.col("_first.event_timestamp"))).alias("start_hour"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in feature_cols],
                    F.col("first_purchase_ts").isNotNull().cast("int").alias("purchased")))


# Statuses of reservations that were made and whose stay outcome is recorded.
OUTCOME_STATUSES = ("CONFIRMED", "SUCCEEDED", "PHONED", "NO SHOW", "NOT HONORED")
# Outcomes the risk model predicts.
NO_SHOW_STATUSES = ("NO SHOW", "NOT HONORED")


def reservation_features(reservations: DataFrame, orders: DataFrame, chains: DataFrame) -> DataFrame:
    """Per current reservation version with a made booking: booking attributes and the no-show label.

    Statuses are compared trimmed and upper-cased. Order-level columns (rooms
    in the order, order channel) are aggregated per ``orderid`` and joined on
    it, so both joins share the ``orderid`` partitioning.
    """
    status = F.upper(F.trim(F.col("status")))
    current = (latest_versions(reservations).withColumn("status_norm", status)
               .where(F.col("status_norm").isin(*OUTCOME_STATUSES)))
    rooms = current.groupBy("orderid").agg(F.count(F.lit(1)).alias("rooms_in_order"))
    channel = F.lower(F.trim(F.col("channel")))
    order_channel = orders.groupBy("orderid").agg(
        F.max(F.struct("created_at", channel.alias("c")))["c"].alias("order_channel"))
    promo = F.upper(F.trim(F.col("promocode")))
    nights = F.datediff(F.to_date("departuredate"), F.to_date("arrivaldate"))
    with_family = attach_family(current, chains)
    return (with_family.join(rooms, "orderid", "left").join(order_channel, "orderid", "left")
            .select("resid", "orderid", "propertycode", "family", F.col("status_norm").alias("status"),
                    F.to_date("arrivaldate").alias("arrival_date"),
                    F.coalesce(F.datediff(F.to_date("arrivaldate"), F.to_date("created_at")), F.lit(0))
                     .cast("double").alias("lead_days"),
                    F.coalesce(nights, F.lit(0)).cast("double").alias("nights"),
                    F.coalesce(F.col("rate_amount") / F.greatest(nights, F.lit(1)), F.lit(0.0))
                     .alias("rate_per_night"),
                    F.coalesce(F.col("rooms_in_order"), F.lit(1)).cast("double").alias("rooms_in_order"),
                    (promo.isNotNull() & (promo != "")).cast("int").alias("has_promo"),
                    F.coalesce(F.substring(promo, 1, 2).isin(*PHONE_PROMO_PREFIXES), F.lit(False))
                     .cast("int").alias("phone_promo"),
                    (F.coalesce(F.col("compid"), F.lit(0)) != 0).cast("int").alias("corporate"),
                    F.coalesce(F.dayofweek("arrivaldate"), F.lit(0)).alias("arrival_weekday"),
                    F.coalesce(F.upper(F.trim("currency")), F.lit("(none)")).alias("currency"),
                    F.coalesce(F.col("order_channel"), F.lit("(none)")).alias("order_channel"),
                    F.col("status_norm").isin(*NO_SHOW_STATUSES).cast("int").alias("no_show")))

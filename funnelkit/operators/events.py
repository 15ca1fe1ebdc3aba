"""Event-grain operators over the nested web events table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.params import param_double, param_int, param_string, session_id_param

# Housekeeping events the tracker emits when a session or a visitor starts;
# attribution and durations ignore them.
HOUSEKEEPING_EVENTS = ("session_start", "first_visit")
# Events that do not count as hits for host, landing page, depth and bounce.
UNCOUNTED_EVENTS = ("session_start", "first_visit", "view_size_guide")

# Total order of events inside a session: time, then upload bundle, then the
# position inside the bundle.
ORDER_COLUMNS = ("event_timestamp", "event_bundle_sequence_id", "batch_event_index")


def event_order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def exclude_events(events: DataFrame, names=HOUSEKEEPING_EVENTS) -> DataFrame:
    """Drop the named events; a NULL name is dropped too."""
    return events.where(~F.col("event_name").isin(*names))


def session_key(user: str | Column = "user_pseudo_id", sid: str | Column = "ga_session_id", sep: str = "-") -> Column:
    """``user || sep || sid``; NULL when either part is NULL (never skips a NULL)."""
    u = F.col(user) if isinstance(user, str) else user
    s = F.col(sid) if isinstance(sid, str) else sid
    return F.concat(u, F.lit(sep), s.cast("string"))


def with_session_id(events: DataFrame) -> DataFrame:
    return events.withColumn("ga_session_id", session_id_param())


def flatten_events(events: DataFrame) -> DataFrame:
    """One flat row per event: typed parameters and nested fields as columns."""
    return events.select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id",
        session_id_param().alias("ga_session_id"),
        param_int("ga_session_number").alias("ga_session_number"),
        param_string("page_location").alias("page_location"),
        param_string("page_title").alias("page_title"),
        param_string("page_referrer").alias("page_referrer"),
        param_string("source").alias("param_source"),
        param_string("medium").alias("param_medium"),
        param_string("campaign").alias("param_campaign"),
        param_string("portal").alias("portal"),
        param_int("value").alias("value_int"),
        param_double("value").alias("value_double"),
        F.col("device.web_info.hostname").alias("hostname"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        "event_value_in_usd",
    )


def events_by_param_value(events: DataFrame, key: str, value: str) -> DataFrame:
    """Events whose first ``key`` parameter has string slot equal to ``value``."""
    return (events.where(param_string(key) == F.lit(value))
            .select("event_date", "event_timestamp", "event_name", "user_pseudo_id",
                    param_string("page_location").alias("page_location")))


def purchase_events(events: DataFrame) -> DataFrame:
    """Purchases with a positive USD value; repeats and repeated transaction ids stay."""
    return (events.where((F.col("event_name") == "purchase") & (F.col("event_value_in_usd") > 0))
            .select(session_key(F.col("user_pseudo_id"), session_id_param()).alias("session_key"),
                    "event_date", "event_timestamp",
                    F.col("ecommerce.transaction_id").alias("transaction_id"),
                    F.col("event_value_in_usd").alias("value_usd")))


def distinct_purchases(events: DataFrame) -> DataFrame:
    """Purchases with a positive USD value and a user, each once however often it was sent.

    Rows of one user, time and transaction are one purchase, worth their
    greatest ``value`` and in the smallest session id among them.
    """
    rows = events.where((F.col("event_name") == "purchase") & (F.col("event_value_in_usd") > 0) & F.col("user_pseudo_id").isNotNull())
    return (rows.groupBy("user_pseudo_id", "event_timestamp", F.col("ecommerce.transaction_id").alias("transaction_id"))
            .agg(F.max("event_value_in_usd").alias("value"), F.min(session_id_param()).alias("ga_session_id")))


def collected_touch(fields: dict[str, Column], null_when_all_null: tuple[str, ...] | None = None) -> Column:
    """Bundle touch fields into one struct; NULL when the tested fields are all NULL.

    The whole struct travels together, so a later "non-NULL touch" test is a
    test on the struct and never mixes fields of different events.
    """
    names = null_when_all_null or tuple(fields)
    packed = F.struct(*[c.alias(n) for n, c in fields.items()])
    return F.when(F.coalesce(*[fields[n] for n in names]).isNotNull(), packed)


def five_field_touch() -> Column:
    """Touch collected on the event: source, medium, campaign, term and content."""
    cts = F.col("collected_traffic_source")
    return collected_touch({
        "source": cts["manual_source"], "medium": cts["manual_medium"],
        "campaign": cts["manual_campaign_name"], "term": cts["manual_term"],
        "content": cts["manual_content"],
    })


def source_mirror_touch() -> Column:
    """Three-field touch whose campaign repeats the source, as reports by source expect.

    NULL when source and medium are both NULL, so a campaign-only event is no touch.
    """
    cts = F.col("collected_traffic_source")
    return collected_touch({
        "source": cts["manual_source"], "medium": cts["manual_medium"], "campaign": cts["manual_source"],
    }, null_when_all_null=("source", "medium"))


def source_medium_touch() -> Column:
    cts = F.col("collected_traffic_source")
    return collected_touch({"source": cts["manual_source"], "medium": cts["manual_medium"]})

"""Visitors and buyers over time: funnels across devices, active visitors of any date range, expected purchases."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.config import checkpoint_once
from funnelkit.functions.dates import shard_date
from funnelkit.operators.events import distinct_purchases
from funnelkit.operators.rolling import rolling
from funnelkit.plans.loads import default_target
from funnelkit.plans.paths import user_identity_stitching
from funnelkit.sources import stored
from funnelkit.sources.tables import web_events

DAY = 86_400_000_000  # microseconds


# --------------------------------------------------------------------------- funnel across devices

def cross_device_funnel(spark: SparkSession, root: str, steps: Sequence[str] = ("add_to_cart", "begin_checkout", "purchase"),
                        days: int = 7) -> DataFrame:
    """Shoppers who viewed a product, per date, and how many went on to cart, checkout and purchase in order.

    A shopper is followed over all their devices for ``days`` days from the
    first view of the date. Each step is the earliest event after the one
    before it, found for all shoppers at once.
    """
    keys, time = ["identity_id"], "event_timestamp"
    identities = user_identity_stitching(spark, root).select("user_pseudo_id", "identity_id")
    events = web_events(spark, root).where(F.col("event_name").isin("view_item", *steps)) \
        .select("user_pseudo_id", "event_date", time, "event_name").distinct()
    events = checkpoint_once(events.join(identities, "user_pseudo_id").drop("user_pseudo_id"))
    entries = events.where("event_name = 'view_item'").groupBy(*keys, "event_date").agg(F.min(time).alias("start"))
    entries = entries.withColumn("at", F.col("start"))
    for i, step in enumerate(steps):
        after = F.col("at") + 1  # strictly later
        found = rolling(events.where(F.col("event_name") == step).select(*keys, F.col(time).alias("after")),
                        entries.where("at is not null").select(*keys, after.alias("after")), keys, "after", days * DAY, ahead=True,
                        next=(F.min, F.col("after")))
        in_time = F.when(F.col("next") <= F.col("start") + days * DAY, F.col("next"))
        entries = entries.withColumn("after", after).join(found, [*keys, "after"], "left") \
            .select(*keys, "event_date", "start", *[f"step{j}" for j in range(i)], in_time.alias(f"step{i}"), in_time.alias("at"))
    return entries.groupBy("event_date").agg(
        F.count("*").alias("entries"), F.count("step0").alias("carted"), F.count("step1").alias("checked_out"),
        F.count("step2").alias("purchased"), (F.avg(F.col("step2") - F.col("start")) / 3.6e9).alias("avg_purchase_hours"))


# --------------------------------------------------------------------------- active visitors

VISITOR_SUMMARIES = T.StructType([
    T.StructField("rows", T.LongType()), T.StructField("visitors", T.BinaryType()), T.StructField("event_date", T.StringType()),
])
#: Size of a summary: 2 ** 14 registers, for a typical error of 0.8%.
SKETCH_BITS = 14


def summarise_visitors(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep one summary of the visitors of each shard date, and return them all.

    Events are read only for dates that are new or have another number of rows
    than when they were summarised; for the others, just the date column is.
    """
    path = target or default_target(spark, "visitor_summaries", root)
    valid = shard_date("event_date").isNotNull()
    events = web_events(spark, root).where(valid)
    held = dict(stored.read_stored(spark, path, VISITOR_SUMMARIES).select("event_date", "rows").collect())
    found = dict(events.groupBy("event_date").count().collect())
    changed = [d for d in found if held.get(d) != found[d]]
    if changed:
        summaries = events.where(F.col("event_date").isin(changed)).groupBy("event_date") \
            .agg(F.count("*").alias("rows"), F.hll_sketch_agg("user_pseudo_id", SKETCH_BITS).alias("visitors"))
        stored.replace_partitions(summaries, path, "event_date")
    return stored.read_stored(spark, path, VISITOR_SUMMARIES).where(F.col("event_date").isin(list(found)))


def visitors_between(summaries: DataFrame, start: str, end: str) -> int:
    """Visitors of the shard dates from ``start`` to ``end``, each counted once, from the summaries alone."""
    days = summaries.where(F.col("event_date").between(start, end))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("visitors"))).first()[0] or 0


def active_visitor_report(spark: SparkSession, root: str, spans: Sequence[int] = (1, 7, 28), target: str | None = None) -> DataFrame:
    """Visitors of the last 1, 7 and 28 days for every shard date, from stored daily summaries."""
    summaries = summarise_visitors(spark, root, target)
    date = F.to_date("event_date", "yyyyMMdd")
    # Each day's summary goes to the dates whose span it lies in.
    spread = summaries.select("visitors", F.explode(F.array(*map(F.lit, spans))).alias("days"), date.alias("day")) \
        .select("visitors", "days", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("day"))
    counts = spread.groupBy("day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))
    return summaries.select("event_date", date.alias("day")).join(counts, "day").select("event_date", "days", "visitors")


# --------------------------------------------------------------------------- expected purchases

def fit_purchase_rates(pairs: Sequence[tuple[int, int, int]], before: float, after: float) -> tuple[float, float]:
    """``shape`` and ``time`` that best forecast the purchases of ``after`` days from those of the ``before`` days.

    ``pairs`` has ``(purchases before, purchases after, buyers)``. A buyer with
    ``x`` purchases is expected to make ``(shape + x) * after / (time + before)``,
    which holds for rates that vary between buyers as a gamma distribution
    does. The best values have the greatest Poisson likelihood.
    """
    x, y, n = (np.array(c, float) for c in zip(*pairs))
    shape, time = np.meshgrid(np.geomspace(0.01, 100, 60), np.concatenate([[0], np.geomspace(0.1, 10_000, 120)]), indexing="ij")
    for _ in range(4):
        expected = (shape[..., None] + x) * after / (time[..., None] + before)
        best = np.unravel_index(np.argmin(((expected - y * np.log(expected)) * n).sum(axis=-1)), shape.shape)
        a, b = shape[best], time[best]
        shape, time = np.meshgrid(a * np.geomspace(0.8, 1.25, 41), b * np.geomspace(0.8, 1.25, 41), indexing="ij")
    return float(a), float(b)


def buyer_purchase_forecast(spark: SparkSession, root: str, start: str = "2024-03-01", days: int = 31) -> DataFrame:
    """Purchases that each buyer is expected to make in the ``days`` from ``start``, with the actual number.

    What a purchase says about a buyer's future is learned from the last
    ``days`` before ``start``, as forecast from the time before them. Events
    from ``start`` on take no part in the forecast.
    """
    cut = int(np.datetime64(start, "us").astype(int))
    ts = F.col("event_timestamp")
    purchases = checkpoint_once(distinct_purchases(web_events(spark, root)).select("user_pseudo_id", "event_timestamp"))
    begin = web_events(spark, root).where(ts < cut).agg(F.min("event_timestamp")).first()[0]
    middle = cut - days * DAY
    counts = purchases.groupBy("user_pseudo_id").agg(
        F.count_if(ts < middle).alias("early"), F.count_if((ts >= middle) & (ts < cut)).alias("late"),
        F.count_if(ts < cut).alias("purchases"), F.count_if((ts >= cut) & (ts < cut + days * DAY)).alias("actual")).where("purchases > 0")
    # One row for each pair of counts, however many buyers there are.
    pairs = [tuple(r) for r in counts.where("early > 0").groupBy("early", "late").count().collect()]
    seen = max((cut - (begin or cut)) / DAY, 1.0)
    shape, time = fit_purchase_rates(pairs, seen - days, days) if pairs and any(late for _, late, _ in pairs) else (0.0, 0.0)
    forecast = (F.col("purchases") + F.lit(shape)) * F.lit(days / (seen + time))
    return counts.select("user_pseudo_id", "purchases", forecast.alias("forecast"), "actual")

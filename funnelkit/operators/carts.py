"""Carts that were filled and then left: sessions whose visitor bought nothing within a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def cart_rows(items: DataFrame) -> DataFrame:
    """What :func:`abandoned_carts` needs of shop-step events: one distinct row per product in a cart or purchase event."""
    steps = items.where(F.col("event_name").isin("add_to_cart", "purchase") & F.col("user_pseudo_id").isNotNull())
    return steps.select("user_pseudo_id", "ga_session_id", "event_timestamp", "event_name",
                        F.explode_outer("items.item_id").alias("item_id")).distinct()


def carts(rows: DataFrame) -> DataFrame:
    """Each session's last cart event and the products it put into the cart."""
    return (rows.where("event_name = 'add_to_cart' and ga_session_id is not null")
            .groupBy("user_pseudo_id", "ga_session_id")
            .agg(F.max("event_timestamp").alias("last_cart_ts"), F.array_sort(F.collect_set("item_id")).alias("item_ids")))


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / F.lit(DAY))


def abandoned_carts(rows: DataFrame) -> DataFrame:
    """Carts whose visitor has no purchase, in any session, from the last cart event to 24 hours after it.

    Such a purchase is either the last one of that calendar day or the first
    one of the next, so a visitor's purchases are joined as two rows however
    many there are.
    """
    days = (rows.where("event_name = 'purchase'").groupBy("user_pseudo_id", _day("event_timestamp").alias("day"))
            .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")))
    same = days.select("user_pseudo_id", "day", F.col("last").alias("same_day"))
    following = days.select("user_pseudo_id", (F.col("day") - 1).alias("day"), F.col("first").alias("next_day"))
    bought = (F.coalesce(F.col("same_day") >= F.col("last_cart_ts"), F.lit(False))
              | F.coalesce(F.col("next_day") <= F.col("last_cart_ts") + DAY, F.lit(False)))
    return (carts(rows).withColumn("day", _day("last_cart_ts"))
            .join(same, ["user_pseudo_id", "day"], "left").join(following, ["user_pseudo_id", "day"], "left")
            .where(~bought).select("user_pseudo_id", "ga_session_id", "last_cart_ts", "item_ids"))

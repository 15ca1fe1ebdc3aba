"""Shapley channel credit over users' channel sets.

Each user is reduced to the set of channels of their sessions and whether any
session converted. Users are then grouped by their exact set ``T``; ``r(T)``
is the conversion rate of the users holding exactly ``T``. The worth of a
coalition ``S`` of channels is the sum of those rates over every non-empty
``T`` inside ``S``, so converting and non-converting users both shape the
worth through the rate denominators.

Because the worth is a sum of per-set dividends ``r(T)``, the Shapley value
of channel ``i`` is exactly ``sum of r(T) / |T|`` over the sets that contain
``i`` (each set's dividend is shared equally by its members). No coalition
has to be enumerated: the work is one aggregation per user, one per set and
one per channel, each with map-side partial aggregation, so a set or a user
that holds a large share of all rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_channel_sets(sessions: DataFrame, user: str = "user", channel: str = "channel",
                      converted: str = "converted") -> DataFrame:
    """One row per user: sorted distinct non-NULL channels and whether any session converted."""
    rows = sessions.where(F.col(channel).isNotNull()).select(user, channel, converted)
    distinct_pairs = rows.groupBy(user, channel).agg(F.max(F.col(converted).cast("int")).alias("_conv"))
    return distinct_pairs.groupBy(user).agg(
        F.sort_array(F.collect_list(channel)).alias("channels"),
        F.max("_conv").alias("converted"))


def channel_set_rates(user_sets: DataFrame) -> DataFrame:
    """Users, converting users and conversion rate per exact channel set."""
    return (user_sets.groupBy("channels")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("converted").alias("conversions"))
            .withColumn("rate", F.col("conversions") / F.col("users"))
            .withColumn("set_size", F.size("channels")))


def shapley_credit(sessions: DataFrame, user: str = "user", channel: str = "channel",
                   converted: str = "converted") -> DataFrame:
    """Shapley value and credited conversions per channel.

    Columns: ``channel``, ``users`` (users exposed), ``converting_users``,
    ``shapley_value`` (rate-based, see the module text),
    ``conversions_credited`` (total conversions shared in proportion to the
    Shapley values) and ``conversion_share_credit`` (each converting user's
    conversion split equally among their channels; the special case where
    the dividend is the conversion count instead of the rate).
    """
    sets = channel_set_rates(user_channel_sets(sessions, user, channel, converted))
    per_channel = (sets.select(F.explode("channels").alias("channel"), "users", "conversions", "rate", "set_size")
                   .groupBy("channel")
                   .agg(F.sum("users").alias("users"),
                        F.sum("conversions").alias("converting_users"),
                        F.sum(F.col("rate") / F.col("set_size")).alias("shapley_value"),
                        F.sum(F.col("conversions") / F.col("set_size")).alias("conversion_share_credit")))
    # One row per channel: the window over the whole result holds the channel
    # vocabulary only, never the event or user volume.
    everything = Window.partitionBy()
    total_value = F.sum("shapley_value").over(everything)
    total_conversions = F.sum("conversion_share_credit").over(everything)
    return per_channel.select(
        "channel", F.col("users").cast("bigint").alias("users"),
        F.col("converting_users").cast("bigint").alias("converting_users"), "shapley_value",
        F.when(total_value > 0, total_conversions * F.col("shapley_value") / total_value)
         .otherwise(F.lit(0.0)).alias("conversions_credited"),
        "conversion_share_credit")

"""Consecutive pairs inside ordered groups without sorting a whole group in one task.

``lag`` over ``Window.partitionBy(group).orderBy(order)`` sorts every group in
one task. Here each group is cut into chunks of a numeric chunk column (a
time bucket): pairs inside a chunk come from a window over
``(group, chunk)``, and the pair that crosses from one non-empty chunk to the
next comes from the chunks' first and last values (a partial aggregate)
ordered per group, one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, group_cols: list[str], order_cols: list[str], value: Column,
                      chunk: Column, prev_name: str = "prev", next_name: str = "next") -> DataFrame:
    """Every pair of consecutive ``value`` within each group, as ``(group..., prev, next)`` rows.

    Rows tied on the order columns are ordered by value, so the pairs are
    deterministic.
    """
    rows = df.select(*group_cols, *order_cols, value.alias("_value"), chunk.alias("_chunk"))
    order = [F.col(c) for c in order_cols] + [F.col("_value")]
    w = Window.partitionBy(*group_cols, "_chunk").orderBy(*order)
    inner = (rows.withColumn("_rn", F.row_number().over(w)).withColumn("_prev", F.lag("_value").over(w))
             .where(F.col("_rn") > 1)
             .select(*group_cols, F.col("_prev").alias(prev_name), F.col("_value").alias(next_name)))
    packed = F.struct(*[F.col(c) for c in order_cols], F.col("_value").alias("v"))
    ends = rows.groupBy(*group_cols, "_chunk").agg(F.min(packed)["v"].alias("_first"),
                                                    F.max(packed)["v"].alias("_last"))
    w2 = Window.partitionBy(*group_cols).orderBy("_chunk")
    cross = (ends.withColumn("_rn", F.row_number().over(w2)).withColumn("_prev_last", F.lag("_last").over(w2))
             .where(F.col("_rn") > 1)
             .select(*group_cols, F.col("_prev_last").alias(prev_name), F.col("_first").alias(next_name)))
    return inner.unionByName(cross)


def group_ends(df: DataFrame, group_cols: list[str], order_cols: list[str], value: Column) -> DataFrame:
    """First and last ``value`` of each group by the order columns (a partial aggregate)."""
    packed = F.struct(*[F.col(c) for c in order_cols], value.alias("v"))
    return df.groupBy(*group_cols).agg(F.min(packed)["v"].alias("first"), F.max(packed)["v"].alias("last"))

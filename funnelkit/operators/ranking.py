"""Exact quantile limits of a whole column without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.config import checkpoint_once


def quantile_limits(df: DataFrame, column: str, parts: int) -> list:
    """The ``parts - 1`` values that part the rows: a value lies in part ``1 + (limits below it)``.

    That is ``1 + floor(parts * rows with a smaller value / rows)``, so equal
    values share a part. Distinct values are counted and sorted over range
    partitions; a running count over the partitions, one row each, gives each
    partition its start. No rows give no limits.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    counts = checkpoint_once(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    totals = counts.groupBy("part").agg(F.sum("n").alias("n"))
    rows = totals.agg(F.sum("n")).first()[0]
    if not rows:
        return []
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    until = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = counts.join(starts, "part").select("value", "n", until.alias("until"))
    # The value at position ceil(i * rows / parts), for each i: those above it have that many smaller rows.
    positions = F.array(*[F.lit(-(-i * rows // parts)) for i in range(1, parts)])
    hits = F.filter(positions, lambda p: (p > F.col("until") - F.col("n")) & (p <= F.col("until")))
    found = ranked.select("value", F.explode(hits).alias("position"))
    return [r.value for r in found.orderBy("position").collect()]

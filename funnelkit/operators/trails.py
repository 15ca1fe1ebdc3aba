"""Ordered string aggregation ("trails") without sorting a whole group in one task.

A trail joins a group's values in event order. Collecting a group's values
into one list would hold the whole group in one task, and one automated
device or the group of events without a session can be very large. The
aggregation is therefore done in two levels:

1. rows are grouped by ``(group, time chunk)``, each chunk is sorted and
   joined into partial trails (bounded by the rows of one group in one
   chunk of event time);
2. the partial trails of a group are ordered by chunk and joined.

Only the final strings (the output itself) are assembled per group. A row
can't hold more than 2 GB, so a group whose trails have more than
:data:`MOST_BYTES` together stops the query with an error that names the
limit. At 60 characters a value and 12 trails, that is about 1.4 million events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_MICROS = 60 * 1_000_000
MOST_BYTES = 1_000_000_000


@dataclass(frozen=True)
class Trail:
    """One trail: output name, value expression and the text written for NULL.

    With ``null_text=None`` NULL values are skipped, and a trail with no
    values is NULL.
    """

    name: str
    value: Column
    null_text: str | None = "null"


def _field(name: str):
    """One-argument lambda for ``transform`` (a two-argument one would receive the index)."""
    return lambda r: r[name]


def ordered_trails(df: DataFrame, group_cols: list[str], order_cols: list[str], trails: list[Trail],
                   sep: str = "\n", time_col: str = "event_timestamp",
                   chunk_micros: int = DEFAULT_CHUNK_MICROS, count_name: str | None = "event_count") -> DataFrame:
    """One row per group with each trail joined by ``sep`` in ``order_cols`` order.

    Rows tied on every order column are ordered by their values, so the
    result is deterministic.
    """
    vals = [t.value.cast("string").alias(f"_v{i}") for i, t in enumerate(trails)]
    rows = df.select(*group_cols, F.floor(F.col(time_col) / F.lit(chunk_micros)).alias("_chunk"),
                     F.struct(*[F.col(c) for c in order_cols], *vals).alias("_row"))
    per_chunk = []
    for i, t in enumerate(trails):
        items = F.transform(F.col("_sorted"), _field(f"_v{i}"))
        if t.null_text is None:
            joined = F.array_join(items, sep)
            has_any = F.exists(items, lambda x: x.isNotNull())
            per_chunk.append(F.when(has_any, joined).alias(f"_p{i}"))
        else:
            per_chunk.append(F.array_join(items, sep, t.null_text).alias(f"_p{i}"))
    level1 = (rows.groupBy(*group_cols, "_chunk")
              .agg(F.array_sort(F.collect_list("_row")).alias("_sorted"))
              .select(*group_cols, "_chunk", F.size("_sorted").cast("bigint").alias("_n"), *per_chunk))
    parts = F.array_sort(F.collect_list(F.struct("_chunk", *[f"_p{i}" for i in range(len(trails))])))
    size = F.sum(sum(F.coalesce(F.octet_length(f"_p{i}"), F.lit(0)).cast("long") for i in range(len(trails))))
    level2 = level1.groupBy(*group_cols).agg(parts.alias("_parts"), F.sum("_n").alias("_n"), size.alias("_size"))
    too_long = F.raise_error(F.concat(F.lit(f"the trails of one group have more than {MOST_BYTES} bytes: "), F.col("_size").cast("string")))
    level2 = level2.withColumn("_parts", F.when(F.col("_size") > MOST_BYTES, too_long).otherwise(F.col("_parts")))
    outs = []
    for i, t in enumerate(trails):
        pieces = F.transform(F.col("_parts"), _field(f"_p{i}"))
        joined = F.array_join(pieces, sep)
        if t.null_text is None:
            joined = F.when(F.exists(pieces, lambda x: x.isNotNull()), joined)
        outs.append(joined.alias(t.name))
    cols = [*group_cols, *outs]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    return level2.select(*cols)

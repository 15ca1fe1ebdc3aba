"""Weighted rendezvous hashing of records into shards.

Every shard draws a number for every record key; the record goes to the best
draw. Draws depend on the key and the shard alone, so a further shard only
takes the records for which it draws best, and no record moves between the
old ones. A shard of twice the weight gets twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.common import write_and_reread

#: Rows that are numbered together in one task.
BLOCK_ROWS = 1 << 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard, from 0, of each record key; null is a key like any other."""

    def draw(shard: int, weight: float) -> Column:
        # The upper 53 bits of the hash as a number between 0 and 1; -ln(u) / w is least for shard i
        # with a probability in proportion to its weight.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))

    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(records: DataFrame, key_col: str, weights: Sequence[float], grown: Sequence[float],
                  keep: Sequence[Column] = ()) -> DataFrame:
    """Give each record its ``shard``, its ``slot`` there, and its ``grown_shard`` under the ``grown`` weights.

    Slots run from 0 without gaps in each shard. Rows with equal keys share a
    shard and have slots of their own. Returns the key, the columns of
    ``keep`` and the three new ones.
    """
    key = F.col(key_col)
    rows, _ = write_and_reread(records.select(key, *keep, rendezvous_shard(key, weights).alias("shard"),
                                              rendezvous_shard(key, grown).alias("grown_shard")), "shards")
    # Number the stored rows by position: inside blocks of limited size, then past the counts of earlier blocks.
    # No key, however frequent, has to be in one place.
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")) \
        .withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    block = ["shard", "_file", "_block"]
    before = Window.partitionBy("shard").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*block).agg(F.count("*").alias("_n")) \
        .select(*block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*block).orderBy("_row"))
    return placed.withColumn("_inside", inside).join(offsets, block) \
        .select(*[c for c in rows.columns if c not in ("shard", "grown_shard")], "shard",
                (F.col("_before") + F.col("_inside") - 1).alias("slot"), "grown_shard")


def shard_documents(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Spread documents over equal shards by ``doc_id``, and show where they go with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return assign_shards(docs, "doc_id", [1.0] * n_shards, [1.0] * (n_shards + 1), keep=[
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law")])

"""Mix sources to target weights by systematic sampling.

Each source of a corpus gets a target size, and each of its documents an
expected number of copies: the target over the source's size. Running sums of
these numbers, begun at one random offset, cross a whole number once for each
copy that the mix takes. A document with 1.3 expected copies is thus taken once
or twice, and the total of a source misses its target by less than a document
or two: documents of a source are summed in order of size, so that every size
is taken in its share.

Sums are held in fixed point and put together from blocks of limited size, so
the mix is the same in every run and no source, however large, has to be in
one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.common import write_and_reread

#: One expected copy in fixed point.
COPY_BITS = 32
#: Rows that are summed together in one task.
BLOCK_BITS = 16


def words_of(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """Add ``target``: shares of ``total`` in proportion to ``weight``, none above ``most`` times ``source_size``.

    What a source can't take goes to the others by weight. With sources in
    order of limit over weight, dividing what is left after each of them among
    the rest gives the common factor where it is greatest. ``sources`` has one
    row a source, which is all that the window holds.
    """
    limit, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    order = Window.orderBy(limit / weight, "weight", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    factor = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(onward)
    return sources.withColumn("_factor", factor) \
        .withColumn("target", F.least(limit, weight * F.max("_factor").over(Window.partitionBy()))).drop("_factor")


def systematic_copies(rows: DataFrame, group: str, order: Sequence[str], expected: Column, seed: int = 0) -> DataFrame:
    """Add ``copies``, which sum to ``expected`` over any run of a group's rows, up to one copy.

    Rows of a ``group`` (never null) are summed in ``order``, which should leave no ties but between equal rows.
    """
    fixed = F.round(expected * F.lit(2.0 ** COPY_BITS)).cast("long")
    in_order = rows.withColumn("_expected", fixed).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed, _ = write_and_reread(in_order.withColumn("_place", F.monotonically_increasing_id()), "copies")
    placed = placed.withColumn("_block", F.shiftright("_place", BLOCK_BITS))
    whole = F.lit(1 << COPY_BITS)
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Only the part of a running sum beyond the last whole copy matters to the rows after it.
    begins = placed.groupBy(group, "_block").agg((F.sum("_expected") % whole).alias("_sum")).select(
        group, "_block", ((F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) + F.pmod(F.xxhash64(group, F.lit(seed)), whole)) % whole)
        .alias("_begin"))
    inside = F.sum("_expected").over(Window.partitionBy(group, "_block").orderBy("_place")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.col("_begin") + F.col("_inside")
    copies = F.shiftright(after, COPY_BITS) - F.shiftright(after - F.col("_expected"), COPY_BITS)
    return placed.withColumn("_inside", inside).join(begins, [group, "_block"]).withColumn("copies", copies) \
        .select(*rows.columns, "copies")


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """How often a mix takes each document: ``doc_id, source, size, source_size, target, copies`` and the columns of ``keep``.

    Sources in order of name, null last, weigh as ``weights`` say, which repeat
    if there are more sources. Together they get ``share`` times the words of
    all documents, and none more than ``most`` times its own. Every row counts:
    equal rows each have copies of their own, a null text has size 0, and
    documents without an id share in the mix. :func:`taken` gives the mix itself.
    """
    text = F.col(text_col)
    rows, _ = write_and_reread(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words_of(text).alias("size"),
        F.xxhash64(id_col, text_col).alias("_tie"), *keep), "mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_number") - 1) % len(weights) + 1)
    sources = sizes.withColumn("_number", number).withColumn("weight", weight)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    sources, _ = write_and_reread(share_out(sources, total, most).withColumnRenamed("source", "_source"), "mix-targets")
    known = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return systematic_copies(known, "_number", ["size", "_tie"], expected, seed) \
        .select("doc_id", "source", "size", "source_size", "target", "copies", *keep)


def taken(mixed: DataFrame) -> DataFrame:
    """The mix: each row of :func:`mix_documents` as often as ``copies`` says, numbered from 1 by ``copy``."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))

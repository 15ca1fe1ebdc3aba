"""Aggregates over a span of time before, or after, each of many moments.

A range window over one user's rows reads the whole span again for every row,
and a join pairs every moment with every row of its span; both grow with the
square of a busy user's rows. Here time is cut into slabs as long as the span.
The span then covers the end of one slab and the beginning of the next, and
each part is a running aggregate within its slab: two sorts, whatever the
number of rows. Nothing is subtracted, so sums of doubles stay exact to
rounding and minima work as well.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling(rows: DataFrame, moments: DataFrame, keys: Sequence[str], time: str, length: int, ahead: bool = False,
            half_life: float | None = None, **aggregates: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """``keys``, ``time`` and one column an aggregate for each distinct row of ``moments``.

    Every aggregate is ``(function, value)`` with ``F.sum``, ``F.min`` or
    ``F.max``, taken over the ``rows`` with the same non-null keys and a time from
    ``length`` before the moment up to the moment itself, or with ``ahead`` from
    the moment to ``length`` after it; both ends count. Times are whole
    numbers. With ``half_life``, values are halved for each such time between
    row and moment. Without rows in the span an aggregate is null.
    """
    sign, span = (-1 if ahead else 1), F.lit(length)
    slab = lambda at: F.floor(at / span)
    weight = lambda t: F.lit(1.0) if half_life is None else F.pow(F.lit(2.0), t / F.lit(float(half_life)))
    names = list(aggregates)
    at, moment = F.col(time) * sign, F.col("_moment")
    values = {n: v if half_life is None else v * weight(at - slab(at) * span) for n, (_, v) in aggregates.items()}
    none = F.lit(None)
    entries = rows.select(*keys, slab(at).alias("_slab"), at.alias("_at"), F.lit(0).alias("_kind"), none.cast("long").alias("_moment"),
                          *[v.alias(n) for n, v in values.items()])
    marks = moments.select(*keys, at.alias("_moment")).distinct().select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("_kind"))
    place = F.when(F.col("_kind") == 1, moment).otherwise(moment - span)
    marks = marks.select(*keys, slab(place).alias("_slab"), place.alias("_at"), "_kind", "_moment")
    both = entries.unionByName(marks, allowMissingColumns=True)
    group = Window.partitionBy(*keys, "_slab")
    until = group.orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = group.orderBy(F.desc("_at"), "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.select(*keys, "_slab", "_kind", "_moment", *[
        F.when(F.col("_kind") == 1, how(F.col(n)).over(until)).otherwise(how(F.col(n)).over(since)).alias(n) for n, (how, _) in aggregates.items()])
    if half_life is not None:
        found = found.withColumns({n: F.col(n) * weight(F.col("_slab") * span - moment) for n in names})
    return found.where("_kind > 0").groupBy(*keys, "_moment").agg(*[how(F.col(n)).alias(n) for n, (how, _) in aggregates.items()]) \
        .select(*keys, (moment * sign).alias(time), *names)

"""Amounts in several currencies as US dollars of a given day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rates_by_day(rates: DataFrame) -> DataFrame:
    """One row per currency: ``_first_day`` and ``_rates``, the rate in force on each day since.

    A rate holds until the next one; of several for one day the greatest
    ``rateid`` counts. The arrays grow with the calendar, not with the amounts.
    """
    per_day = (rates.groupBy(F.upper("currency").alias("_currency"), "rate_date")
               .agg(F.max(F.struct("rateid", "usd_per_unit"))["usd_per_unit"].alias("rate")))
    next_date = F.lead("rate_date").over(Window.partitionBy("_currency").orderBy("rate_date"))
    held = per_day.withColumn("held", F.array_repeat("rate", F.coalesce(F.datediff(next_date, "rate_date"), F.lit(1))))
    in_order = F.array_sort(F.collect_list(F.struct("rate_date", "held")))
    return held.groupBy("_currency").agg(F.min("rate_date").alias("_first_day"),
                                         F.flatten(F.transform(in_order, lambda d: d["held"])).alias("_rates"))


def with_usd(df: DataFrame, rates: DataFrame, amount: Column, currency: Column, day: Column,
             out: str = "usd") -> DataFrame:
    """Add ``out``: ``amount`` in dollars at the latest rate up to ``day``.

    Dollars need no rate and no day. NULL without an amount or a rate. Currency
    codes ignore case.
    """
    priced = df.withColumn("_code", F.upper(currency)).join(rates_by_day(rates), F.col("_code") == F.col("_currency"), "left")
    days = F.when(day.isNotNull(), F.least(F.datediff(day, "_first_day"), F.size("_rates") - 1))
    rate = F.when(F.col("_code") == "USD", F.lit(1.0)).otherwise(F.get("_rates", days))
    return priced.withColumn(out, amount * rate).drop("_code", "_currency", "_first_day", "_rates")

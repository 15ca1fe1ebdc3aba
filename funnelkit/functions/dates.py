"""Shard dates: ``yyyyMMdd`` text as a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shard_date(text: str | Column, strict: bool = False) -> Column:
    """The date that ``yyyyMMdd`` text names; null for null.

    Text that names no date gives null too, so that one bad shard doesn't stop
    a report. With ``strict`` it stops the query with an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    date = F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))
    if not strict:
        return date
    return F.when(text.isNotNull() & date.isNull(), F.raise_error(F.concat(F.lit("not a yyyyMMdd date: "), text))).otherwise(date)

"""Readers for the input tables with their declared schemas.

``root`` is a folder holding one Parquet file or directory per table, named
``<table>.parquet``. Reads are lazy; Catalyst prunes unread columns (nested
fields included) and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def web_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def reservations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reservations")


def booking_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "booking_orders")


def order_addresses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "orderaddresses")


def collections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "collections")


def hotel_chains(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hotel_chains")


def event_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_items")


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_rates")


def in_date_range(date_col: str | Column, start: str | None, end: str | None) -> Column:
    """Inclusive text range on a ``yyyyMMdd`` shard date; either end may be open.

    Written on the raw column so it reaches the Parquet scan as a pushed filter
    (and prunes ``event_date=`` partitions of a partitioned copy).
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def scan_event_shards(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Events whose shard date lies in ``[start, end]`` (text comparison, inclusive)."""
    events = web_events(spark, root)
    if start is None and end is None:
        return events
    return events.where(in_date_range("event_date", start, end))

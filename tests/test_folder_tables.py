"""Streams read tables stored as one file or as a folder of part files, and loads notice rows that arrive later."""

import shutil

import pytest
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.plans import loads


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_shard_that_gains_rows_is_loaded_again(spark, sf_tiny, tmp_path):
    events = spark.read.schema(schemas.WEB_EVENTS).parquet(f"{sf_tiny}/web_events.parquet").dropDuplicates()
    day = events.agg(F.min("event_date")).first()[0]
    events = events.where(F.col("event_date") == day)
    late = F.pmod(F.xxhash64("event_timestamp"), F.lit(3)) == 0
    root, target = str(tmp_path / "in"), str(tmp_path / "out")
    events.where(~late).write.parquet(f"{root}/web_events.parquet")
    first = loads.ingest_web_events(spark, root, target).first()
    events.where(late).write.mode("append").parquet(f"{root}/web_events.parquet")
    second = loads.ingest_web_events(spark, root, target).first()
    assert first["rows_written"] < second["rows_written"] == events.count()
    assert loads.read_ingested_events(spark, target).count() == events.count()

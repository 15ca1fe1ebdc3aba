"""Load and stream jobs: counts add up, reruns change nothing, and results equal their batch form."""

from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.operators.bookings import latest_versions
from funnelkit.plans import loads
from funnelkit.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reservations_current_is_latest_version_and_idempotent(spark, odd_dir, tmp_path):
    target = str(tmp_path / "current")
    first = loads.reservations_current(spark, odd_dir, target)
    assert first.count() == first.select("resid").distinct().count()
    want = latest_versions(tables.reservations(spark, odd_dir))
    assert _rows(first) == _rows(want)
    again = loads.reservations_current(spark, odd_dir, target)
    assert _rows(again) == _rows(first)


def test_event_ingest_counts_add_up_and_rerun_is_a_no_op(spark, odd_dir, tmp_path):
    target = str(tmp_path / "events")
    counts = loads.ingest_web_events(spark, odd_dir, target)
    totals = counts.agg(*[F.sum(c).alias(c) for c in
                          ("rows_read", "rows_written", "duplicates_dropped", "rows_quarantined")]).first()
    source = spark.read.schema(schemas.WEB_EVENTS).parquet(tables.table_path(odd_dir, "web_events"))
    assert totals.rows_read == source.count()
    assert totals.rows_read == totals.rows_written + totals.duplicates_dropped + totals.rows_quarantined
    written = loads.read_ingested_events(spark, target)
    assert written.count() == totals.rows_written == written.distinct().count()
    rerun = loads.ingest_web_events(spark, odd_dir, target)
    assert _rows(rerun) == _rows(counts)
    assert loads.read_ingested_events(spark, target).count() == totals.rows_written

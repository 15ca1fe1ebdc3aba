"""Loads and incremental tables: jobs whose result is a written table.

Every job writes partitioned tables (:mod:`funnelkit.sources.stored`) under a
target folder, by default inside the shared storage folder named by
``spark.checkpoint.dir``, one folder per source. Beside them it notes which
shards it has loaded and a checksum of their rows, so a rerun replaces just
what has changed and a stopped run goes on where it stopped. Each job returns a
DataFrame over what it wrote.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit import schemas
from funnelkit.config import storage_root
from funnelkit.functions.dates import shard_date
from funnelkit.functions.params import session_id_param
from funnelkit.operators import bookings as bk
from funnelkit.operators.attribution import DEFAULT_LOOKBACK_SECONDS, last_non_direct
from funnelkit.operators.events import HOUSEKEEPING_EVENTS, exclude_events, session_key
from funnelkit.sources import stored, tables


def default_target(spark: SparkSession, job: str, source_root: str) -> str:
    """Target folder for ``job`` reading ``source_root``, inside the shared storage folder."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/funnelkit/{job}/{tag}"


# --------------------------------------------------------------------------- prepared attribution table

ATTRIBUTION_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_date", T.StringType()), T.StructField("session_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()), T.StructField("ga_session_id", T.LongType()),
    T.StructField("event_timestamp", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()), T.StructField("campaign", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("touch_is_null", T.BooleanType()),
])


def attribution_events(events: DataFrame) -> DataFrame:
    """Per non-housekeeping event: shard date, dashed session key, time and the collected touch."""
    cts = F.col("collected_traffic_source")
    fields = {"source": cts["manual_source"], "medium": cts["manual_medium"],
              "campaign": cts["manual_campaign_name"], "term": cts["manual_term"], "content": cts["manual_content"]}
    sid = session_id_param()
    return exclude_events(events, HOUSEKEEPING_EVENTS).select(
        "event_date", session_key(F.col("user_pseudo_id"), sid).alias("session_id"), "user_pseudo_id",
        sid.alias("ga_session_id"), "event_timestamp", *[c.alias(n) for n, c in fields.items()],
        F.coalesce(*fields.values()).isNull().alias("touch_is_null"))


def build_attribution_events(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                             target: str | None = None) -> DataFrame:
    """Write the prepared attribution table partitioned by shard date, and return it.

    Only dates from ``start`` to ``end`` are processed, and of these only the
    ones whose events changed since they were last written. Events without a
    shard date have a partition of their own.
    """
    base = target or default_target(spark, "attribution_events", root)
    prepared = attribution_events(tables.scan_event_shards(spark, root, start, end))
    held = stored.loaded_shards(spark, f"{base}/shards")
    found = stored.shard_contents(prepared, F.lit(True))
    gone = [d for d in held if d not in found and d is not None and (start or d) <= d <= (end or d)]
    changed = [d for d in found if held.get(d) != found[d]]
    if changed or gone:
        stored.replace_partitions(prepared.where(stored.is_one_of(F.col("event_date"), changed)), f"{base}/events", "event_date", gone)
        stored.note_shards(spark, f"{base}/shards", {d: n for d, n in (held | found).items() if d not in gone})
    return stored.read_stored(spark, f"{base}/events", ATTRIBUTION_EVENTS_SCHEMA)


def prepared_sessions(prepared: DataFrame, start: str, end: str,
                      lookback_s: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Sessions of the shard dates ``start`` to ``end`` in the prepared attribution table, each with its touch.

    The date range prunes the table's partitions. A session's first and last
    touch are those at its first event and at its last event with one; among
    events at the same time the smallest touch counts. Sessions without a
    first touch take the last one of the user's earlier sessions in range.
    """
    fields = ("source", "medium", "campaign", "term", "content")
    rows = prepared.where(tables.in_date_range("event_date", start, end) & F.col("session_id").isNotNull()) \
        .withColumn("touch", F.when(~F.col("touch_is_null"), F.struct(*fields)))
    ts = F.col("event_timestamp")
    sessions = rows.groupBy("user_pseudo_id", "ga_session_id").agg(
        shard_date(F.min("event_date")).alias("session_date"), (F.max(ts) - F.min(ts)).alias("duration_us"),
        F.min(F.struct(ts, F.col("touch").isNull().alias("none"), "touch"))["touch"].alias("first_touch"),
        F.min(F.when(F.col("touch").isNotNull(), F.struct((-ts).alias("back"), "touch")))["touch"].alias("last_touch"))
    touch = F.col("attributed_touch")
    return last_non_direct(sessions, lookback_s).select(
        "user_pseudo_id", "ga_session_id", "session_date", "duration_us", *[touch[f].alias(f) for f in fields],
        F.concat_ws(" / ", F.coalesce(touch["source"], F.lit("(direct)")), F.coalesce(touch["medium"], F.lit("(none)")))
        .alias("source_medium"))


def prepared_session_attribution(spark: SparkSession, root: str, start: str = "20240101", end: str = "20240131",
                                 target: str | None = None) -> DataFrame:
    """One month of attributed sessions, read from the written attribution table.

    Dates of the month that are missing there, or whose events have changed, are written first.
    """
    return prepared_sessions(build_attribution_events(spark, root, start, end, target), start, end)


# --------------------------------------------------------------------------- web event ingest

QUARANTINE = T.StructType([*schemas.WEB_EVENTS.fields, T.StructField("reason", T.StringType()), T.StructField("shard", T.StringType())])


def _invalid_reason() -> F.Column:
    return (F.when(shard_date("event_date").isNull(), F.lit("invalid event_date"))
            .when(F.col("event_timestamp").isNull(), F.lit("missing event_timestamp"))
            .when(F.col("event_name").isNull() | (F.col("event_name") == ""), F.lit("missing event_name")))


def ingest_web_events(spark: SparkSession, root: str, target: str | None = None, dates_per_step: int = 31) -> DataFrame:
    """Load event shards into a date-partitioned table, dropping exact repeats.

    Invalid rows go to a quarantine table with a reason, those without a valid
    date to a partition ``invalid``. Shards are loaded in ascending order, up to
    ``dates_per_step`` at a time, and skipped while their rows are those last
    loaded: a stopped run resumes, a rerun changes nothing, and a shard that
    was replaced is loaded again. A date that is gone from the source stays
    loaded. Returns load counts per shard date of the input.
    """
    base = target or default_target(spark, "web_events", root)
    source = spark.read.schema(schemas.WEB_EVENTS).parquet(tables.table_path(root, "web_events"))
    rows = source.withColumn("reason", _invalid_reason()).withColumn("shard", F.when(shard_date("event_date").isNotNull(), F.col("event_date")).otherwise("invalid"))
    found = stored.shard_contents(source, _invalid_reason().isNull())
    held = {d: n for d, n in stored.loaded_shards(spark, f"{base}/shards").items() if d in found}
    changed = [d for d in found if held.get(d) != found[d]]
    dated = {r[0] for r in spark.createDataFrame([(d,) for d in found], "event_date string").where(shard_date("event_date").isNotNull()).collect()}
    steps = [d for d in stored.in_date_order(changed) if d in dated]
    steps = [steps[i:i + dates_per_step] for i in range(0, len(steps), dates_per_step)]
    if set(changed) - dated:  # rows without a valid date are loaded together
        steps.append([d for d in found if d not in dated])
    for step in steps:
        loaded = rows.where(stored.is_one_of(F.col("event_date"), step))
        valid = stored.distinct_in_order(loaded.where("reason is null").drop("reason", "shard"), "event_date", "event_timestamp")
        stored.replace_partitions(valid, f"{base}/events", "event_date", [d for d in step if d in dated and not found[d][2]], in_order=True)
        stored.replace_partitions(loaded.where("reason is not null"), f"{base}/quarantine", "shard",
                                  [d for d in step if d in dated and found[d][2] == found[d][0]])
        held |= {d: found[d] for d in step}
        stored.note_shards(spark, f"{base}/shards", held)
    written = read_ingested_events(spark, base).groupBy("event_date").agg(F.count("*").alias("rows_written"))
    counts = stored.read_stored(spark, f"{base}/shards", stored.SHARDS).join(written, "event_date", "left")
    n = F.coalesce("rows_written", F.lit(0))
    return counts.select("event_date", F.col("rows").alias("rows_read"), n.alias("rows_written"),
                         (F.col("kept") - n).alias("duplicates_dropped"), (F.col("rows") - F.col("kept")).alias("rows_quarantined"))


def read_ingested_events(spark: SparkSession, target: str) -> DataFrame:
    """The loaded event table written by :func:`ingest_web_events`."""
    return stored.read_stored(spark, f"{target}/events", schemas.WEB_EVENTS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The rows that :func:`ingest_web_events` set aside, each with its reason."""
    return stored.read_stored(spark, f"{target}/quarantine", QUARANTINE)


# --------------------------------------------------------------------------- booking table copy

BOOKING_TABLES = ("reservations", "booking_orders", "orderaddresses", "collections", "hotel_chains")


def ingest_booking_tables(spark: SparkSession, root: str, target: str | None = None, prefix: str = "loaded_") -> DataFrame:
    """Copy the five booking tables with declared schemas; rows with a NULL first column are quarantined.

    Reservations are partitioned by departure month (``yyyy-MM``; NULL
    departures in their own partition). Every run writes a new copy and then
    turns the catalog's views ``<prefix><table>`` to it, so readers of a view see
    either the old copy or the new one. Earlier copies may be deleted once
    nobody reads them any more.
    """
    base = target or default_target(spark, "booking_tables", root)
    copy = f"{base}/{uuid.uuid4().hex}"
    results = []
    for name in BOOKING_TABLES:
        key = schemas.TABLES[name].fieldNames()[0]
        df = tables.read_table(spark, root, name)
        rows = df.where(F.col(key).isNotNull())
        if name == "reservations":
            month = F.date_format("departuredate", "yyyy-MM")
            rows.withColumn("departure_month", month).hint("rebalance", "departure_month") \
                .write.partitionBy("departure_month").parquet(f"{copy}/{name}")
        else:
            rows.write.parquet(f"{copy}/{name}")
        df.where(F.col(key).isNull()).withColumn("reason", F.lit(f"missing {key}")).write.parquet(f"{copy}/{name}_quarantine")
        # Counted on the source in one pass: every row with a key is written.
        n, bad = df.agg(F.count("*"), F.count_if(F.col(key).isNull())).first()
        results.append((name, n, n - bad))
    for name in BOOKING_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT * FROM parquet.`{copy}/{name}`")
    return spark.createDataFrame(results, "table_name string, rows_read bigint, rows_written bigint")


# --------------------------------------------------------------------------- current reservation state

#: Parts of the current-state tables; a merge rewrites only those that it touches.
BUCKETS = 64
CURRENT_RESERVATIONS = T.StructType([*schemas.RESERVATIONS.fields, T.StructField("bucket", T.StringType())])


def merge_reservations(spark: SparkSession, path: str, incoming: DataFrame) -> None:
    """Merge reservation versions into the current-state table at ``path``, keyed by ``resid``.

    The greatest ``updated_at`` and then the greatest status (NULL lowest) wins,
    in whatever order versions arrive, so merging rows again changes nothing.
    Only the parts of the table that change are written.
    """
    incoming = incoming.withColumn("bucket", F.coalesce(F.pmod("resid", F.lit(BUCKETS)), F.lit(0)).cast("string"))
    held = stored.read_stored(spark, path, CURRENT_RESERVATIONS)
    merged = bk.latest_versions(held.join(incoming.select("bucket").distinct(), "bucket", "left_semi").unionByName(incoming))
    version = F.xxhash64(*schemas.RESERVATIONS.fieldNames()).alias("version")
    changed = merged.select("bucket", version).join(held.select("bucket", version), ["bucket", "version"], "left_anti")
    changed = [r[0] for r in changed.select("bucket").distinct().collect()]
    if changed:
        stored.replace_partitions(merged.where(F.col("bucket").isin(changed)), path, "bucket")


def reservations_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge reservation versions into a current-state table keyed by ``resid``, and return it."""
    path = target or default_target(spark, "reservations_current", root)
    merge_reservations(spark, path, tables.reservations(spark, root))
    return stored.read_stored(spark, path, CURRENT_RESERVATIONS).drop("bucket")


# --------------------------------------------------------------------------- incremental session facts

SESSION_FACTS = T.StructType(
    [T.StructField("user_pseudo_id", T.StringType()), T.StructField("ga_session_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("first_ts", "last_ts", "events", "page_views", "purchases")]
    + [T.StructField(c, T.StringType()) for c in ("first_event_date", "last_event_date", "sid_day")])
SHARD_SESSIONS = T.StructType([*SESSION_FACTS.fields, T.StructField("event_date", T.StringType())])


def shard_sessions(events: DataFrame) -> DataFrame:
    """What each shard date says about its sessions; ``sid_day`` is the day that the session began, from its id."""
    rows = events.select("user_pseudo_id", session_id_param().alias("ga_session_id"), "event_date", "event_timestamp", "event_name") \
        .where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    return rows.groupBy("user_pseudo_id", "ga_session_id", "event_date").agg(
        F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts"),
        F.count("*").alias("events"), F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases")).withColumns({
            "first_event_date": F.col("event_date"), "last_event_date": F.col("event_date"),
            "sid_day": F.floor(F.col("ga_session_id") / F.lit(86400)).cast("string")}).select(*SHARD_SESSIONS.fieldNames())


def merge_sessions(parts: DataFrame) -> DataFrame:
    """One row per session from its parts in different shards."""
    return parts.groupBy("user_pseudo_id", "ga_session_id", "sid_day").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("events", "page_views", "purchases")],
        F.min("first_event_date").alias("first_event_date"), F.max("last_event_date").alias("last_event_date")) \
        .select(*SESSION_FACTS.fieldNames())


def session_facts_incremental(spark: SparkSession, root: str, target: str | None = None, dates_per_step: int = 31) -> DataFrame:
    """Maintain session facts as shards land, in ascending order and up to ``dates_per_step`` at a time.

    What each shard says about its sessions is kept in a table of its own. When
    a shard is new or its rows have changed, its part there is replaced, and the
    sessions that began on the same days as any of its own, now or before, are
    put together again from all their parts. So a late row or a session across
    midnight revises a row instead of adding one, and no event is read twice. A
    stopped run resumes after the last finished step.
    """
    base = target or default_target(spark, "session_facts", root)
    parts_path, facts_path = f"{base}/parts", f"{base}/sessions"
    read_parts = lambda: stored.read_stored(spark, parts_path, SHARD_SESSIONS)
    columns = ["event_date", "user_pseudo_id", "event_timestamp", "event_name", "event_params"]
    events = tables.web_events(spark, root).select(*columns)
    usable = F.col("user_pseudo_id").isNotNull() & session_id_param().isNotNull()
    found = stored.shard_contents(events, usable)
    held = stored.loaded_shards(spark, f"{base}/shards")
    changed = stored.in_date_order(d for d in held.keys() | found.keys() if held.get(d) != found.get(d))
    for i in range(0, len(changed), dates_per_step):
        step = changed[i:i + dates_per_step]
        date, day = F.col("event_date"), F.col("sid_day")
        # The facts still tell which days the step's shards touched before; after a stop in between, the parts no longer do.
        spans = [F.col("first_event_date").isNull() if d is None else F.lit(d).between(F.col("first_event_date"), F.col("last_event_date"))
                 for d in step]
        before = stored.read_stored(spark, facts_path, SESSION_FACTS).where(F.exists(F.array(*spans), lambda x: x)).select(day)
        before = [r[0] for r in before.distinct().collect()]
        stored.replace_partitions(shard_sessions(events.where(stored.is_one_of(date, step))), parts_path, "event_date",
                                  [d or "__HIVE_DEFAULT_PARTITION__" for d in step if not found.get(d, (0, "", 0))[2]])
        now = [r[0] for r in read_parts().where(stored.is_one_of(date, step)).select(day).distinct().collect()]
        merged = merge_sessions(read_parts().where(day.isin(sorted({*before, *now}))))
        left = {r[0] for r in merged.select(day).distinct().collect()} if before else set(now)
        stored.replace_partitions(merged, facts_path, "sid_day", {*before, *now} - left)
        held = {d: n for d, n in held.items() if d not in step} | {d: found[d] for d in step if d in found}
        stored.note_shards(spark, f"{base}/shards", held)
    return stored.read_stored(spark, facts_path, SESSION_FACTS).drop("sid_day")

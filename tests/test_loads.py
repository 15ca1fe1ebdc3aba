"""Load jobs follow their source: shards that are new, replaced, emptied or gone, and rows without a date."""

import pytest
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.plans import loads
from funnelkit.sources.stored import is_one_of


def event(date, ts, name="page_view", user="u", sid=1, source=None):
    params = [{"key": "ga_session_id", "value": {"int_value": sid}}] if sid else []
    return {"event_date": date, "event_timestamp": ts, "event_name": name, "event_params": params, "user_pseudo_id": user,
            "collected_traffic_source": {"manual_source": source}}


@pytest.fixture
def source(spark, tmp_path):
    """Write events in place of those before, and return the folder."""
    def write(rows):
        spark.createDataFrame(rows, schemas.WEB_EVENTS).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "in/web_events.parquet"))
        spark.catalog.clearCache()
        return str(tmp_path / "in")
    return write


FIRST = [event("20240101", 10), event("20240101", 20, "purchase"), event("20240102", 30), event("20240102", 30), event("20240103", 40, sid=90_000),
         event(None, 50, user="v"), event("20240103", 60, sid=None), event("20240104", 70, "session_start")]
# As many rows on each date, but other ones; one date is gone, one is new.
SECOND = [event("20240101", 10), event("20240101", 25, source="ads"), event("20240102", 30, "purchase", sid=200_000), event("20240102", 31),
          event(None, 50, user="w"), event("20240104", 70, "scroll"), event("20240105", 80, "session_start")]


def single_pass(rows):
    out = {}
    for r in rows:
        sid = next((p["value"]["int_value"] for p in r["event_params"]), None)
        if r["user_pseudo_id"] and sid:
            out.setdefault((r["user_pseudo_id"], sid), []).append(r)
    return {k: (min(r["event_timestamp"] for r in v), max(r["event_timestamp"] for r in v), len(v),
                sum(r["event_name"] == "page_view" for r in v), sum(r["event_name"] == "purchase" for r in v),
                min((r["event_date"] for r in v if r["event_date"]), default=None), max((r["event_date"] for r in v if r["event_date"]), default=None))
            for k, v in out.items()}


@pytest.mark.parametrize("step", [1, 31])
def test_session_facts_follow_their_source(spark, source, tmp_path, step):
    for rows in (FIRST, FIRST, SECOND, FIRST[:3], []):
        got = loads.session_facts_incremental(spark, source(rows), str(tmp_path / "out"), step).collect()
        assert {(r[0], r[1]): tuple(r[2:]) for r in got} == single_pass(rows) and len(got) == len(single_pass(rows))


def test_session_facts_resume_after_a_stop_between_two_tables(spark, source, tmp_path, monkeypatch):
    root, out = source(FIRST), str(tmp_path / "out")
    loads.session_facts_incremental(spark, root, out)
    root, merge = source(SECOND), loads.merge_sessions
    monkeypatch.setattr(loads, "merge_sessions", lambda parts: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        loads.session_facts_incremental(spark, root, out)
    monkeypatch.setattr(loads, "merge_sessions", merge)
    got = loads.session_facts_incremental(spark, root, out).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == single_pass(SECOND)


def test_attribution_events_follow_their_source(spark, source, tmp_path):
    out = str(tmp_path / "out")
    rows = lambda df: sorted(((r.event_date, r.event_timestamp, r.session_id, r.source, r.touch_is_null) for r in df.collect()), key=str)
    want = lambda events: sorted(((r["event_date"], r["event_timestamp"], f"{r['user_pseudo_id']}-{p[0]['value']['int_value']}" if (p := r["event_params"]) else None,
                                   s := r["collected_traffic_source"]["manual_source"], s is None) for r in events if r["event_name"] != "session_start"), key=str)
    for events in (FIRST, SECOND, FIRST):
        assert rows(loads.build_attribution_events(spark, source(events), target=out)) == want(events)
    only = loads.build_attribution_events(spark, source(SECOND), "20240102", "20240102", out)
    assert rows(only.where("event_date = '20240101'")) == want([r for r in FIRST if r["event_date"] == "20240101"])
    assert rows(only.where("event_date = '20240102'")) == want([r for r in SECOND if r["event_date"] == "20240102"])


def test_unchanged_shards_are_not_written_again(spark, source, tmp_path, monkeypatch):
    root, out = source(FIRST), str(tmp_path)
    jobs = [lambda: loads.build_attribution_events(spark, root, target=f"{out}/a"), lambda: loads.ingest_web_events(spark, root, f"{out}/b"),
            lambda: loads.session_facts_incremental(spark, root, f"{out}/c")]
    before = [sorted(map(str, job().collect())) for job in jobs]
    monkeypatch.setattr(loads.stored, "replace_partitions", lambda *_: 1 / 0)
    assert [sorted(map(str, job().collect())) for job in jobs] == before


def test_ingest_sets_invalid_rows_aside_and_follows_its_source(spark, source, tmp_path):
    out = str(tmp_path / "out")
    odd = [event("", 1), event("2024-1-1", 2), event("20240101", 3, ""), event("20240106", 4, "")]
    loaded = {}
    for rows in (FIRST + odd, SECOND, FIRST + odd[:1] + odd[:1]):
        counts = {r[0]: tuple(r[1:]) for r in loads.ingest_web_events(spark, source(rows), out, dates_per_step=2).collect()}
        assert set(counts) == {r["event_date"] for r in rows}
        valid = lambda r: bool(r["event_name"]) and (r["event_date"] or "").isdigit()
        for date, (read, written, repeats, bad) in counts.items():
            mine = [r for r in rows if r["event_date"] == date]
            good = [str(r) for r in mine if valid(r)]
            assert (read, written, repeats, bad) == (len(mine), len(set(good)), len(good) - len(set(good)), len(mine) - len(good))
        # Dates that are gone from the source stay loaded; those without a valid date are one shard.
        shard = lambda r: r["event_date"] if (r["event_date"] or "").isdigit() else None
        loaded |= {d: [r for r in rows if shard(r) == d] for d in map(shard, rows)}
        every = [r for rs in loaded.values() for r in rs]
        assert loads.read_ingested_events(spark, out).count() == len({str(r) for r in every if valid(r)})
        aside = loads.read_quarantine(spark, out)
        assert aside.count() == sum(not valid(r) for r in every) and aside.where("reason is null").count() == 0


def test_ingest_shuffles_whole_events_once(spark, source, tmp_path, monkeypatch):
    plans, replace = [], loads.stored.replace_partitions

    def noted(rows, path, *args, in_order=False, **kwargs):
        if path.endswith("/events"):
            written = rows if in_order else rows.hint("rebalance", "event_date")
            plans.append(written._jdf.queryExecution().executedPlan().toString())
        replace(rows, path, *args, **kwargs, **({"in_order": True} if in_order else {}))
    monkeypatch.setattr(loads.stored, "replace_partitions", noted)
    loads.ingest_web_events(spark, source(FIRST), str(tmp_path / "out"))
    assert plans and {plan.count("Exchange ") for plan in plans} == {1}


def test_current_reservations_take_the_latest_version(spark, sf_tiny, tmp_path):
    got = loads.reservations_current(spark, sf_tiny, str(tmp_path / "out")).toPandas()
    rows = spark.read.parquet(f"{sf_tiny}/reservations.parquet").toPandas()
    best = rows.assign(s=rows.status.fillna("")).sort_values(["updated_at", "s"]).groupby("resid").tail(1).set_index("resid")
    assert len(got) == len(best) and (got.set_index("resid").updated_at == best.updated_at.reindex(got.resid)).all()
    again = loads.reservations_current(spark, sf_tiny, str(tmp_path / "out")).toPandas()
    assert again.sort_values("resid").reset_index(drop=True).equals(got.sort_values("resid").reset_index(drop=True))


def test_booking_tables_are_copied_and_readers_switch(spark, sf_tiny, tmp_path):
    for _ in range(2):
        counts = {r.table_name: (r.rows_read, r.rows_written) for r in loads.ingest_booking_tables(spark, sf_tiny, str(tmp_path), "copied_").collect()}
        for name in loads.BOOKING_TABLES:
            source = spark.read.parquet(f"{sf_tiny}/{name}.parquet")
            copy = spark.table(f"copied_{name}").select(source.columns)
            assert counts[name] == (source.count(), copy.count()) and copy.exceptAll(source).count() == 0
    assert len(list(tmp_path.iterdir())) == 2
    odd = str(tmp_path / "odd")
    for name in loads.BOOKING_TABLES:
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").limit(3).write.parquet(f"{odd}/{name}.parquet")
    spark.createDataFrame([(None, "North", "x"), ("AB", None, "y")], schemas.TABLES["hotel_chains"]).write.mode("overwrite").parquet(f"{odd}/hotel_chains.parquet")
    counts = {r.table_name: (r.rows_read, r.rows_written) for r in loads.ingest_booking_tables(spark, odd, str(tmp_path / "o"), "odd_").collect()}
    assert counts["hotel_chains"] == (2, 1) and spark.table("odd_hotel_chains").collect()[0].code == "AB"


def test_is_one_of_knows_null(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    pick = lambda *values: [r[0] for r in rows.where(is_one_of(F.col("x"), values)).collect()]
    assert pick("a", None) == ["a", None] and pick("b") == ["b"] and pick() == [] and pick(None) == [None]

"""Upsert rules, idempotent cycles and extraction cursors."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators import incremental as inc
from fxlake.plans import load
from fxlake.plans.store import RateStore
from fxlake.sources.tables import read_table
from tests.conftest import same_rows, tables_dir

UTC = dt.timezone.utc
AS_OF = "2026-09-01T00:00:00Z"
NOW = dt.datetime(2026, 9, 1, tzinfo=UTC)
OLD = dt.datetime(2026, 8, 1, tzinfo=UTC)


def _day(d):
    return dt.datetime(2026, 8, d, tzinfo=UTC)


# Stored and incoming rows below are made up for the test.
def _stored(spark, rows):
    return spark.createDataFrame(
        [("ecb", "EUR/USD", _day(d), "reference_rate", None, None, None, c, None, h, OLD, OLD) for d, c, h in rows],
        schemas.STORED_RATES)


def _incoming(spark, rows):
    schema = "data_source string, currency_pair string, timestamp timestamp, source_kind string, open double, " \
             "high double, low double, close double, volume double, provider_payload_hash string"
    return spark.createDataFrame(
        [("ecb", "EUR/USD", _day(d), "reference_rate", None, None, None, c, None, h) for d, c, h in rows], schema)


def test_upsert_rules(spark):
    stored = _stored(spark, [(2, 1.0, "h1"), (3, 1.0, "h1"), (4, 1.0, None), (5, 1.0, "h1"), (6, 1.0, None),
                             (7, 1.0, "h1")])
    incoming = _incoming(spark, [(1, 1.1, "h1"), (2, 1.2, "h1"), (3, 1.3, "h2"), (4, 1.4, "h1"),
                                 (5, 1.5, None), (6, 1.6, None)])
    got = {r["timestamp"].day: r for r in inc.upsert(stored, incoming, AS_OF).collect()}
    expect = {1: ("inserted", 1.1, NOW, NOW), 2: ("unchanged", 1.0, OLD, OLD), 3: ("updated", 1.3, OLD, NOW),
              4: ("updated", 1.4, OLD, NOW), 5: ("updated", 1.5, OLD, NOW), 6: ("unchanged", 1.0, OLD, OLD),
              7: ("kept", 1.0, OLD, OLD)}
    assert set(got) == set(expect)
    for d, (action, close, ingested, updated) in expect.items():
        r = got[d]
        assert (r["action"], r["close"]) == (action, close), d
        assert r["ingested_at"] == ingested.replace(tzinfo=None) and r["updated_at"] == updated.replace(tzinfo=None)


def test_upsert_twice_equals_once(spark):
    stored = _stored(spark, [(2, 1.0, "h1"), (3, 1.0, "h1")])
    incoming = _incoming(spark, [(1, 1.1, "h1"), (3, 1.3, "h2")])
    once = inc.upsert(stored, incoming, AS_OF).drop("action")
    twice = inc.upsert(once, incoming, AS_OF).drop("action")
    assert same_rows(once.collect(), twice.collect())


def test_cursor_lookback_and_advance(spark):
    wm = spark.createDataFrame([("ecb", "EUR/USD", _day(14), "r0", OLD)], schemas.INGESTION_WATERMARKS)
    rows = _incoming(spark, [(10, 1.0, None), (11, 1.0, None), (18, 1.0, None)]).drop("provider_payload_hash")
    kept = sorted(r["timestamp"].day for r in inc.bound_by_cursor(rows, wm, 3 * 86400).collect())
    assert kept == [11, 18]
    moved = inc.advance_watermarks(wm, rows.where(F.dayofmonth("timestamp") == 18), "load-1", AS_OF).first()
    assert moved["watermark"].day == 18 and moved["last_successful_run_id"] == "load-1"
    stays = inc.advance_watermarks(wm, rows.where(F.dayofmonth("timestamp") == 11), "load-1", AS_OF).first()
    assert (stays["watermark"].day, stays["last_successful_run_id"]) == (14, "r0")
    new_series = _incoming(spark, [(9, 1.0, None)]).drop("provider_payload_hash").withColumn(
        "currency_pair", F.lit("GBP/USD"))
    both = {r["currency_pair"]: r for r in inc.advance_watermarks(wm, new_series, "load-1", AS_OF).collect()}
    assert both["GBP/USD"]["watermark"].day == 9 and both["EUR/USD"]["last_successful_run_id"] == "r0"


def _cycle(store, path, run_id):
    return load.run_cycle(store, path, as_of=AS_OF, run_id=run_id, lookback_seconds=load.LOOKBACK_SECONDS)


def test_cycle_rerun_on_its_outputs_changes_nothing(spark):
    path = tables_dir("sf0.01")
    store = RateStore.over(spark, tempfile.mkdtemp(prefix="cycle-"), path)
    _cycle(store, path, "load-1")
    rates, cursors, parts = store.rates().collect(), store.cursors().collect(), store.parts
    second = _cycle(store, path, "load-2")
    assert second.changes().isEmpty() and store.parts == parts and len(store.runs) == 2
    assert same_rows(store.rates().collect(), rates) and same_rows(store.cursors().collect(), cursors)
    q = spark.read.parquet(store.quarantine)
    assert q.count() == q.select("quarantine_id").distinct().count()
    # One row per key, and no stored row lost.
    stored = read_table(spark, path, "stored_rates")
    assert store.rates().count() == store.rates().select(*inc.KEY).distinct().count()
    assert stored.join(store.rates(), inc.KEY, "left_anti").count() == 0


def test_repeating_a_cycle_in_place_repeats_nothing(spark):
    path, out = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="cycle-")
    _cycle(RateStore.over(spark, out, path), path, "load-1")
    before = sorted(str(p) for p in Path(out).rglob("*"))
    _cycle(RateStore.over(spark, out, path), path, "load-1")
    assert sorted(str(p) for p in Path(out).rglob("*")) == before


def test_a_load_writes_only_the_months_it_changes(spark):
    """Made-up rates of three months; the second load corrects one of them."""
    days = [dt.datetime(2026, m, 3, tzinfo=UTC) for m in (5, 6, 7)]
    rows = [("ecb", "EUR/USD", d, "reference_rate", None, None, None, 1.0, None) for d in days]
    rates = spark.createDataFrame([(*r, None, OLD, OLD) for r in rows], schemas.STORED_RATES)
    store = RateStore(spark, tempfile.mkdtemp(prefix="store-"), rates, spark.createDataFrame([], schemas.INGESTION_WATERMARKS))
    none = spark.createDataFrame([], schemas.QUARANTINE)
    new = lambda close, *ds: inc.with_content_hash(spark.createDataFrame(
        [("ecb", "EUR/USD", d, "reference_rate", None, None, None, close, None) for d in ds],
        schemas.StructType([f for f in schemas.STORED_RATES.fields if f.name in schemas.RATE_COLUMNS])))
    store.load("a", NOW, new(1.5, days[1], days[2]), none)
    first = dict(store.parts)
    assert sorted(p[-6:] for p in first) == ["202606", "202607"]
    # Of the months it reads again, one has no change and stays where it was.
    load_b = store.load("b", NOW, new(1.5, days[1]).unionByName(new(1.7, days[2])), none)
    assert {p[-6:]: store.parts[p] == first[p] for p in first} == {"202606": True, "202607": False}
    assert [r["timestamp"].month for r in load_b.changes().collect()] == [7]
    assert sorted((r["timestamp"].month, r["close"]) for r in store.rates().collect()) == [(5, 1.0), (6, 1.5), (7, 1.7)]
    assert "202605" not in str(store.rates({p for p in first if p.endswith("06")}).inputFiles())


def test_daily_run_reports_its_outputs(spark):
    from fxlake.plans import maintenance
    path = tables_dir("sf0.001")
    summary = {r["output"]: r["rows"] for r in maintenance.daily_batch_run(spark, path).collect()}
    assert set(summary) == {"rates", "currency_performance_mart", "volatility_trends_mart", "data_quality_mart",
                            "sealed_roots", "ingestion_watermarks", "quarantine"}
    loaded = load.incremental_rate_load(spark, path, run_id="daily-1").count()
    assert summary["rates"] == loaded == summary["currency_performance_mart"] == summary["volatility_trends_mart"]


def test_correction_impact(spark):
    from fxlake.plans import maintenance
    from tests.fixtures import SAMPLE, sample_rates
    before = sample_rates(spark)
    after_rows = [(d, c + 0.0005 if d == "2026-08-11" else c) for d, c in SAMPLE] + [("2026-08-19", 1.16)]
    after = sample_rates(spark, after_rows)
    changes = spark.createDataFrame(
        [("ecb_via_frankfurter", "EUR/USD", _day(11), "updated"), ("ecb_via_frankfurter", "EUR/USD", _day(19),
                                                                    "inserted")],
        "data_source string, currency_pair string, timestamp timestamp, action string")
    got = {r["timestamp"].day: r for r in maintenance.mart_changes(before, after, changes).collect()}
    # The corrected row, every later row (its averages and volatility move) and the new row.
    assert set(got) == {11, 12, 13, 14, 17, 18, 19}
    assert got[11]["cause"] == "updated" and got[19]["cause"] == "inserted" and got[12]["cause"] == "downstream"
    assert got[19]["old_close"] is None and got[19]["new_close"] == 1.16
    untouched = sample_rates(spark, SAMPLE, pair="GBP/USD")
    assert maintenance.mart_changes(before.unionByName(untouched), after.unionByName(untouched), changes) \
        .where("currency_pair = 'GBP/USD'").count() == 0


def test_resealing_and_requarantining_add_nothing(spark):
    from fxlake.plans import landing as landing_jobs
    from fxlake.plans import lineage as lineage_jobs
    path = tables_dir("sf0.01")
    roots_dir, quarantine_dir = tempfile.mkdtemp(prefix="roots-"), tempfile.mkdtemp(prefix="quarantine-")
    first = lineage_jobs.merkle_seal(spark, path, roots_dir=f"{roots_dir}/t").count()
    lineage_jobs.merkle_seal(spark, path, roots_dir=f"{roots_dir}/t")
    assert first > 0 and spark.read.parquet(f"{roots_dir}/t").count() == first
    rejected = landing_jobs.quarantine_rows(spark, path, quarantine_dir=f"{quarantine_dir}/q").count()
    landing_jobs.quarantine_rows(spark, path, quarantine_dir=f"{quarantine_dir}/q")
    assert rejected > 0 and spark.read.parquet(f"{quarantine_dir}/q").count() == rejected


def test_mart_refresh_equals_full_mart_on_touched_series(spark):
    from fxlake.operators import returns
    from fxlake.plans import maintenance
    path = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="refresh-")
    refreshed = maintenance.incremental_mart_refresh(spark, path, out_dir=out)
    store = RateStore.over(spark, out, path)
    touched = _cycle(store, path, "load-1").changes().select("data_source", "currency_pair").distinct()
    full = returns.volatility_trends(store.rates())
    want = full.join(touched, ["data_source", "currency_pair"], "left_semi")
    assert touched.count() > 0
    assert same_rows(refreshed.collect(), want.collect())


def test_jobs_run_on_empty_tables(spark):
    from fxlake.plans import maintenance
    from fxlake.streaming import jobs
    folder = tempfile.mkdtemp(prefix="empty-")
    for t in ["stored_rates", "rate_landing", "fetch_attempts", "fetch_requests", "provider_registry",
              "ingestion_watermarks", "sealed_roots", "fallback_rates"]:
        src = read_table(spark, tables_dir("sf0.001"), t)
        (src if t == "provider_registry" else src.limit(0)).write.parquet(f"{folder}/{t}.parquet")
    for job in (load.incremental_rate_load, load.full_history_backfill, maintenance.incremental_mart_refresh,
                maintenance.correction_impact, maintenance.daily_batch_run, jobs.streaming_rate_ingest,
                jobs.streaming_mart_refresh):
        rows = job(spark, folder).collect()
        assert job is maintenance.daily_batch_run or rows == [], job.__name__

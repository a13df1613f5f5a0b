"""Streaming jobs equal their batch forms, across batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fxlake.plans import extraction, landing, load
from fxlake.sources.tables import read_table
from fxlake.streaming import jobs
from tests.conftest import same_rows, tables_dir

STATIC = ["stored_rates", "fetch_requests", "provider_registry", "ingestion_watermarks", "fallback_rates",
          "sealed_roots"]


def _split_copy(spark, src, stream_table, order_col, parts, upto=None):
    """A folder with the static tables and ``stream_table`` as ``parts`` files in ``order_col`` order."""
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for t in STATIC + [x for x in ("rate_landing", "fetch_attempts") if x != stream_table]:
        os.symlink(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    add_parts(spark, src, dst, stream_table, order_col, parts, range(parts if upto is None else upto))
    return dst


def add_parts(spark, src, dst, stream_table, order_col, parts, which):
    rows = read_table(spark, src, stream_table)
    # A single-partition window is fine here: the test splits a small table into files.
    ranked = rows.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col, rows.columns[0])))
    for i in which:
        part = ranked.where(F.col("_b") == i + 1).drop("_b")
        part.coalesce(1).write.mode("overwrite").parquet(f"{dst}/{stream_table}.parquet/part={i:03d}-tmp")
        for f in os.listdir(f"{dst}/{stream_table}.parquet/part={i:03d}-tmp"):
            if f.endswith(".parquet"):
                os.rename(f"{dst}/{stream_table}.parquet/part={i:03d}-tmp/{f}",
                          f"{dst}/{stream_table}.parquet/{i:03d}.parquet")
        time.sleep(0.05)


@pytest.fixture(scope="module")
def attempts_dir(spark):
    return _split_copy(spark, tables_dir("sf0.01"), "fetch_attempts", "fetched_at", 4)


def test_single_batch_equals_incremental_load(spark):
    path = tables_dir("sf0.01")
    streamed = jobs.streaming_rate_ingest(spark, path)
    batch = load.incremental_rate_load(spark, path)
    assert same_rows(streamed.collect(), batch.collect())


def test_failover_stream_equals_batch(spark, attempts_dir):
    streamed = jobs.streaming_failover(spark, attempts_dir, max_files_per_trigger=1)
    batch = extraction.resolve_failover(spark, tables_dir("sf0.01"))
    assert same_rows(streamed.collect(), batch.collect())


def test_health_stream_equals_batch(spark, attempts_dir):
    streamed = jobs.streaming_provider_health(spark, attempts_dir, max_files_per_trigger=1)
    batch = extraction.provider_health(spark, tables_dir("sf0.01"), as_of=jobs.AS_OF)
    assert same_rows(streamed.collect(), batch.collect())


def test_ingest_restart_equals_uninterrupted_run(spark):
    src = tables_dir("sf0.01")
    whole = _split_copy(spark, src, "fetch_attempts", "fetched_at", 3)
    full = jobs.streaming_rate_ingest(spark, whole, max_files_per_trigger=1).collect()
    partial = _split_copy(spark, src, "fetch_attempts", "fetched_at", 3, upto=2)
    out = tempfile.mkdtemp(prefix="stream-out-")
    jobs.streaming_rate_ingest(spark, partial, out_dir=out, max_files_per_trigger=1)
    add_parts(spark, src, partial, "fetch_attempts", "fetched_at", 3, [2])
    resumed = jobs.streaming_rate_ingest(spark, partial, out_dir=out, max_files_per_trigger=1)
    assert same_rows(resumed.collect(), full)
    # Replaying the last batch changes nothing.
    runner = jobs.StreamingLoad(spark, partial, out)
    store = runner.store(spark)
    last = max(int(run.removeprefix("stream-")) for run in store.runs)
    batch = read_table(spark, partial, "fetch_attempts").limit(0)
    quarantine_before = spark.read.parquet(store.quarantine).count()
    runner(batch, last)
    assert runner.store(spark).version == store.version
    assert same_rows(runner.final_rates().collect(), full)
    assert spark.read.parquet(store.quarantine).count() == quarantine_before


def test_landing_monitors_equal_batch(spark):
    src = tables_dir("sf0.01")
    stream_src = _split_copy(spark, src, "rate_landing", "landing_id", 3)
    metrics = jobs.streaming_quality_metrics(spark, stream_src, max_files_per_trigger=1)
    assert same_rows(metrics.collect(), landing.landing_quality_metrics(spark, src).collect())
    q = jobs.streaming_quarantine(spark, stream_src, max_files_per_trigger=1)
    assert same_rows(q.collect(), landing.quarantine_rows(spark, src).collect())
    latest = jobs.streaming_latest_rates(spark, stream_src, max_files_per_trigger=1)
    clean = landing.clean_landing_rates(spark, src)
    w = Window.partitionBy("data_source", "currency_pair")
    want = (clean.withColumn("_m", F.max("timestamp").over(w)).where(F.col("timestamp") == F.col("_m"))
            .select("data_source", "currency_pair", "timestamp", "close", "fetched_at", "landing_id"))
    assert same_rows(latest.collect(), want.collect())


def test_state_store_monitors_survive_a_restart(spark):
    src = tables_dir("sf0.01")
    partial = _split_copy(spark, src, "rate_landing", "landing_id", 3, upto=1)
    out_m, out_l = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-out-")
    jobs.streaming_quality_metrics(spark, partial, out_dir=out_m, max_files_per_trigger=1)
    jobs.streaming_latest_rates(spark, partial, out_dir=out_l, max_files_per_trigger=1)
    add_parts(spark, src, partial, "rate_landing", "landing_id", 3, [1, 2])
    metrics = jobs.streaming_quality_metrics(spark, partial, out_dir=out_m, max_files_per_trigger=1)
    assert same_rows(metrics.collect(), landing.landing_quality_metrics(spark, src).collect())
    latest = jobs.streaming_latest_rates(spark, partial, out_dir=out_l, max_files_per_trigger=1)
    fresh = jobs.streaming_latest_rates(spark, partial)
    assert same_rows(latest.collect(), fresh.collect())


def test_mart_refresh_equals_mart_over_final_table(spark, attempts_dir):
    from fxlake.operators import returns
    out = tempfile.mkdtemp(prefix="stream-out-")
    mart = jobs.streaming_mart_refresh(spark, attempts_dir, out_dir=out, max_files_per_trigger=1)
    loaded = jobs.StreamingLoad(spark, attempts_dir, out)
    assert loaded.store(spark).version >= 2
    final = loaded.final_rates()
    assert same_rows(mart.collect(), returns.volatility_trends(final).collect())

"""Jobs that keep the stored table, its cursors and the marts consistent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.config import fresh_dir, materialize
from fxlake.operators import incremental as inc
from fxlake.operators import landing as landing_ops
from fxlake.operators import returns
from fxlake.plans import load
from fxlake.plans.common import output_dir, write_table
from fxlake.plans.extraction import Extraction
from fxlake.plans.marts import AS_OF, stage_rates
from fxlake.plans.store import RateStore
from fxlake.plans.tables import write_once
from fxlake.sources.tables import Tables

MART_PARTITIONS = ["data_source", "currency_pair"]


def content_hash(spark, tables_dir) -> DataFrame:
    return inc.content_hash_check(stage_rates(spark, tables_dir))


def plan_extraction(spark, tables_dir, lookback_seconds=load.LOOKBACK_SECONDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inc.plan_extraction(t.stored_rates, t.ingestion_watermarks, lookback_seconds)


def cursor_consistency(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inc.cursor_consistency(t.stored_rates, t.ingestion_watermarks)


def upsert_rates(spark, tables_dir, as_of=AS_OF, out_dir=None) -> DataFrame:
    """Merge the cleaned landing log into stored rates; written to a new location with ``action``.

    The incoming rows are written first, so the size check that picks the
    join and the merge itself read them instead of recomputing them.
    """
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "upsert_rates", out_dir)
    incoming = inc.with_content_hash(landing_ops.clean_landing_rates(t.rate_landing)).select(
        *inc.KEY, *inc.VALUES)
    incoming = write_once(incoming, f"{out}/incoming")
    merged = inc.upsert(t.stored_rates, incoming, as_of)
    return write_table(merged, f"{out}/merged", ["data_source"])


def advance_watermarks(spark, tables_dir, run_id="load-1", as_of=AS_OF, out_dir=None) -> DataFrame:
    """Advance cursors to the newest persisted (cleaned landing) rows; written as a new table."""
    t = Tables(spark, tables_dir)
    persisted = landing_ops.clean_landing_rates(t.rate_landing)
    cursors = inc.advance_watermarks(t.ingestion_watermarks, persisted, run_id, as_of)
    return write_table(cursors, output_dir(spark, "ingestion_watermarks", out_dir))


def refresh_volatility_mart(spark, rates: DataFrame, changes: DataFrame, mart_dir: str) -> DataFrame:
    """Recompute the volatility mart for every series with an inserted or updated row.

    Whole series are recomputed, since a late correction reaches up to 89 rows
    ahead and to the end of its period; the series filter is applied before
    the windows (a series is never split by it), and only the touched series'
    partitions of the mart table are overwritten.
    """
    touched = changes.select("data_source", "currency_pair").distinct()
    from fxlake.config import maybe_broadcast
    subset = rates.join(maybe_broadcast(touched), ["data_source", "currency_pair"], "left_semi")
    mart = returns.volatility_trends(subset)
    (mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*MART_PARTITIONS).parquet(mart_dir))
    return spark.read.schema(mart.schema).parquet(mart_dir).join(
        touched, ["data_source", "currency_pair"], "left_semi").select(*mart.columns)


def incremental_mart_refresh(spark, tables_dir, as_of=AS_OF, run_id="load-1",
                             lookback_seconds=load.LOOKBACK_SECONDS, out_dir=None, mart_dir=None) -> DataFrame:
    """Run a load cycle, then recompute the volatility mart for the touched series only."""
    out = out_dir or fresh_dir(spark, "incremental_mart_refresh")
    store = RateStore.over(spark, out, tables_dir)
    done = load.run_cycle(store, tables_dir, as_of=as_of, run_id=run_id, lookback_seconds=lookback_seconds)
    return refresh_volatility_mart(spark, store.rates(), done.changes(), mart_dir or f"{out}/volatility_trends_mart")


MART_VALUES = ["close", "intraday_spread_pct", "rolling_30_observation_volatility", "ma_7", "ma_30", "ma_90",
               "rolling_sample_count"]


def mart_changes(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Volatility-mart rows of touched series whose values differ between two stored tables.

    ``changes`` holds the keys a load inserted or updated.  Both marts are
    computed on the touched series only (filtered before the windows, so every
    series stays whole).  A row is reported when any mart value differs
    null-safely; ``cause`` says whether its own observation was inserted or
    updated, or whether it moved because an earlier row of its series did.
    """
    from fxlake.config import maybe_broadcast
    series = ["data_source", "currency_pair"]
    touched = maybe_broadcast(changes.select(*series).distinct())
    old = returns.volatility_trends(before.join(touched, series, "left_semi"))
    new = returns.volatility_trends(after.join(touched, series, "left_semi"))
    old = old.select(*inc.KEY, *[F.col(c).alias(f"old_{c}") for c in MART_VALUES])
    new = new.select(*inc.KEY, *[F.col(c).alias(f"new_{c}") for c in MART_VALUES])
    both = old.join(new, inc.KEY, "full").join(changes.select(*inc.KEY, "action"), inc.KEY, "left")
    differs = None
    for c in MART_VALUES:
        term = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = term if differs is None else differs | term
    cause = F.coalesce(F.col("action"), F.lit("downstream"))
    return both.where(differs).select(*inc.KEY, cause.alias("cause"),
                                      *[F.col(f"{p}_{c}") for c in MART_VALUES for p in ("old", "new")])


def correction_impact(spark, tables_dir, as_of=AS_OF, run_id="load-1", lookback_seconds=load.LOOKBACK_SECONDS,
                      out_dir=None) -> DataFrame:
    """Run a load cycle and list the volatility-mart rows it changed, with old and new values."""
    store = RateStore.over(spark, out_dir or fresh_dir(spark, "correction_impact"), tables_dir)
    before = store.rates()
    done = load.run_cycle(store, tables_dir, as_of=as_of, run_id=run_id, lookback_seconds=lookback_seconds)
    return mart_changes(before, store.rates(), done.changes())


def run_metrics(spark, tables_dir, as_of=AS_OF, lookback_seconds=load.LOOKBACK_SECONDS) -> DataFrame:
    """Per run, provider and pair: attempts, failures, retries, latency, extracted, rejected and merged rows."""
    t = Tables(spark, tables_dir)
    ex = Extraction(spark, tables_dir)
    group = ["run_id", "data_source", "currency_pair"]
    calls = ex.parsed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome").isNotNull()).alias("failed_attempts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.sum("latency_ms").alias("total_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))
    runs = ex.parsed.select("attempt_id", "run_id")
    rows = ex.winning_rows()
    rows = inc.bound_by_cursor(rows, t.ingestion_watermarks, lookback_seconds).join(runs, "attempt_id")
    rows = materialize(rows, "winning_rows")
    extracted = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("extracted_rows"),
        F.count_if(F.col("failure_reason").isNotNull()).alias("rejected_rows"))
    incoming = materialize(load.incoming(rows), "incoming")
    merged = inc.upsert(t.stored_rates, incoming.drop("attempt_id"), as_of).where(F.col("action") != "kept")
    actions = (incoming.select(*inc.KEY, "attempt_id").join(runs, "attempt_id")
               .join(merged.select(*inc.KEY, "action"), inc.KEY)
               .groupBy("run_id", "data_source", "currency_pair").agg(
                   F.count_if(F.col("action") == "inserted").alias("inserted_rows"),
                   F.count_if(F.col("action") == "updated").alias("updated_rows"),
                   F.count_if(F.col("action") == "unchanged").alias("unchanged_rows")))
    out = calls.join(extracted, group, "left").join(actions, group, "left")
    zero = ["extracted_rows", "rejected_rows", "inserted_rows", "updated_rows", "unchanged_rows"]
    return out.select(*group, "attempts", "failed_attempts", "retries",
                      F.col("total_latency_ms").cast("bigint").alias("total_latency_ms"),
                      F.col("max_latency_ms").cast("bigint").alias("max_latency_ms"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zero])


def daily_batch_run(spark, tables_dir, as_of=AS_OF, run_id="daily-1",
                    lookback_seconds=load.LOOKBACK_SECONDS, out_dir=None) -> DataFrame:
    """The scheduled run: load, seal lineage roots, rebuild the three marts on the new table.

    With the ``out_dir`` of an earlier day it goes on from the tables that day
    left; a day that is already there is not loaded again.  Returns one row per
    output table with its location and row count.
    """
    from fxlake.operators import quality, series
    store = RateStore.over(spark, out_dir or fresh_dir(spark, "daily_batch_run"), tables_dir)
    done = load.run_cycle(store, tables_dir, as_of=as_of, run_id=run_id, lookback_seconds=lookback_seconds)
    rates = store.rates()
    largest = series.largest_series(rates, series.SERIES_KEY)  # one check for both marts
    marts = {
        "currency_performance_mart": (returns.currency_performance(rates, largest=largest), ["data_source"]),
        "volatility_trends_mart": (returns.volatility_trends(rates, largest=largest), MART_PARTITIONS),
        "data_quality_mart": (quality.quality_metrics(rates, as_of).coalesce(1), []),
    }
    outputs = {
        "rates": (rates, f"{store.root}/loads"),
        **{name: (write_once(mart, f"{done.folder}/{name}", parts), f"{done.folder}/{name}") for name, (mart, parts) in marts.items()},
        "sealed_roots": (store.seal(done, run_id, as_of), store.lineage),
        "ingestion_watermarks": (store.cursors(), f"{done.folder}/cursors"),
        "quarantine": (spark.read.schema(schemas.QUARANTINE).parquet(store.quarantine), store.quarantine),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), F.lit(at).alias("location"), "rows")
              for name, (df, at) in outputs.items()]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what these jobs return; the tests compare each job with it.

_HASH_TEXT = """concat_ws('|', coalesce(source_kind, '\\N'),
    coalesce(printf('%.10f', open), '\\N'), coalesce(printf('%.10f', high), '\\N'),
    coalesce(printf('%.10f', low), '\\N'), coalesce(printf('%.10f', close), '\\N'),
    coalesce(printf('%.10f', volume), '\\N'))"""

CONTENT_HASH_SQL = f"""
SELECT data_source, currency_pair, timestamp, sha256({_HASH_TEXT}) AS computed_hash,
       CASE WHEN provider_payload_hash IS NOT NULL THEN provider_payload_hash = sha256({_HASH_TEXT}) END
           AS matches
FROM stored_rates
"""

PLAN_EXTRACTION_SQL = """
WITH s AS (SELECT data_source, currency_pair FROM stored_rates
           UNION SELECT data_source, currency_pair FROM ingestion_watermarks),
w AS (SELECT data_source, currency_pair, max(watermark) AS watermark FROM ingestion_watermarks GROUP BY ALL)
SELECT s.data_source, s.currency_pair, w.watermark, w.watermark - INTERVAL '259200 seconds' AS since
FROM s LEFT JOIN w USING (data_source, currency_pair)
"""

CURSOR_CONSISTENCY_SQL = """
WITH n AS (SELECT data_source, currency_pair, max(timestamp) AS newest_stored FROM stored_rates GROUP BY ALL),
w AS (SELECT data_source, currency_pair, max(watermark) AS watermark FROM ingestion_watermarks GROUP BY ALL)
SELECT coalesce(n.data_source, w.data_source) AS data_source,
       coalesce(n.currency_pair, w.currency_pair) AS currency_pair, w.watermark, n.newest_stored,
       CASE WHEN w.watermark IS NULL THEN 'no_cursor' WHEN n.newest_stored IS NULL THEN 'no_rows'
            WHEN w.watermark < n.newest_stored THEN 'behind' WHEN w.watermark > n.newest_stored THEN 'ahead'
            ELSE 'ok' END AS status
FROM n FULL OUTER JOIN w ON n.data_source = w.data_source AND n.currency_pair = w.currency_pair
"""


def _clean_landing_sql() -> str:
    from fxlake.plans.landing import CLEAN_LANDING_RATES_SQL
    return CLEAN_LANDING_RATES_SQL


ADVANCE_WATERMARKS_SQL = f"""
WITH p AS (SELECT data_source, currency_pair, max(timestamp) AS newest FROM ({_clean_landing_sql()}) GROUP BY ALL),
j AS (SELECT coalesce(w.data_source, p.data_source) AS data_source,
             coalesce(w.currency_pair, p.currency_pair) AS currency_pair,
             w.watermark, w.last_successful_run_id, w.updated_at, p.newest,
             p.newest IS NOT NULL AND (w.watermark IS NULL OR p.newest > w.watermark) AS moves
      FROM ingestion_watermarks w FULL OUTER JOIN p
        ON w.data_source = p.data_source AND w.currency_pair = p.currency_pair)
SELECT data_source, currency_pair,
       CASE WHEN moves THEN newest ELSE watermark END AS watermark,
       CASE WHEN moves THEN 'load-1' ELSE last_successful_run_id END AS last_successful_run_id,
       CASE WHEN moves THEN TIMESTAMPTZ '2026-09-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM j
"""

UPSERT_RATES_SQL = f"""
WITH i AS (SELECT *, sha256({_HASH_TEXT}) AS h FROM ({_clean_landing_sql()})),
j AS (SELECT s.*, i.data_source AS i_ds, i.currency_pair AS i_pair, i.timestamp AS i_ts,
             i.source_kind AS i_kind, i.open AS i_open, i.high AS i_high, i.low AS i_low, i.close AS i_close,
             i.volume AS i_volume, i.h AS i_h
      FROM stored_rates s FULL OUTER JOIN i
        ON s.data_source = i.data_source AND s.currency_pair = i.currency_pair AND s.timestamp = i.timestamp),
a AS (SELECT *, CASE WHEN i_ds IS NULL THEN 'kept' WHEN data_source IS NULL THEN 'inserted'
                     WHEN provider_payload_hash IS DISTINCT FROM i_h THEN 'updated' ELSE 'unchanged' END AS action
      FROM j)
SELECT coalesce(data_source, i_ds) AS data_source, coalesce(currency_pair, i_pair) AS currency_pair,
       coalesce(timestamp, i_ts) AS timestamp,
       CASE WHEN action IN ('inserted', 'updated') THEN i_kind ELSE source_kind END AS source_kind,
       CASE WHEN action IN ('inserted', 'updated') THEN i_open ELSE open END AS open,
       CASE WHEN action IN ('inserted', 'updated') THEN i_high ELSE high END AS high,
       CASE WHEN action IN ('inserted', 'updated') THEN i_low ELSE low END AS low,
       CASE WHEN action IN ('inserted', 'updated') THEN i_close ELSE close END AS close,
       CASE WHEN action IN ('inserted', 'updated') THEN i_volume ELSE volume END AS volume,
       CASE WHEN action IN ('inserted', 'updated') THEN i_h ELSE provider_payload_hash END
           AS provider_payload_hash,
       CASE WHEN action = 'inserted' THEN TIMESTAMPTZ '2026-09-01 00:00:00+00' ELSE ingested_at END AS ingested_at,
       CASE WHEN action IN ('inserted', 'updated') THEN TIMESTAMPTZ '2026-09-01 00:00:00+00' ELSE updated_at END
           AS updated_at,
       action
FROM a
"""

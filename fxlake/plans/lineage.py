"""Lineage and risk jobs over the stored reference-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxlake import schemas
from fxlake.operators import lineage, risk
from fxlake.plans.common import output_dir
from fxlake.plans.marts import AS_OF, stage_rates
from fxlake.plans.tables import append_new
from fxlake.sources.tables import read_table

SEAL_BATCH = "seal-1"


def leaf_hashes(spark, tables_dir) -> DataFrame:
    return lineage.leaf_hashes(stage_rates(spark, tables_dir))


def merkle_seal(spark, tables_dir, batch_id=SEAL_BATCH, created_at=AS_OF, roots_dir=None) -> DataFrame:
    """Seal every reference-rate series and append the roots to the lineage table.

    Resealing the same batch appends nothing; returns this batch's roots.
    """
    roots = lineage.seal(stage_rates(spark, tables_dir), batch_id, created_at)
    target = output_dir(spark, "sealed_roots", roots_dir)
    return append_new(spark, roots, target, ["batch_id", "data_source", "currency_pair"],
                      schemas.SEALED_ROOTS)


def merkle_verify(spark, tables_dir) -> DataFrame:
    return lineage.verify_roots(stage_rates(spark, tables_dir), read_table(spark, tables_dir, "sealed_roots"))


def merkle_proofs(spark, tables_dir) -> DataFrame:
    """A proof for every stored reference rate that it belongs to its series' root, checkable without other rows."""
    return lineage.merkle_proofs(stage_rates(spark, tables_dir))


def log_return_stats(spark, tables_dir) -> DataFrame:
    stats = risk.log_return_stats(stage_rates(spark, tables_dir))
    return stats.select("data_source", "currency_pair", "observations", "mu", "sigma", "latest_close",
                        "latest_timestamp")


def scenario_bands(spark, tables_dir, paths=10_000, horizon=30, seed=0) -> DataFrame:
    stats = risk.log_return_stats(stage_rates(spark, tables_dir))
    return risk.scenario_bands(stats, paths, horizon, seed)


# Reference SQL (DuckDB, tables registered as views under their names).

LEAF_HASHES_SQL = """
WITH l AS (
  SELECT data_source, currency_pair, timestamp,
         strftime(timezone('UTC', timestamp), '%Y-%m-%d') || '|' || split_part(currency_pair, '/', 1) || '|'
           || split_part(currency_pair, '/', 2) || '|' || printf('%.10f', close) || '|ECB_REFERENCE_RATE'
           AS leaf_text
  FROM stored_rates WHERE source_kind = 'reference_rate')
SELECT *, sha256(leaf_text) AS leaf_hash FROM l
"""

LOG_RETURN_STATS_SQL = """
WITH p AS (SELECT *, lag(close) OVER (PARTITION BY data_source, currency_pair ORDER BY timestamp) AS prev
           FROM stored_rates),
l AS (SELECT *, CASE WHEN close > 0 AND prev > 0 THEN ln(close / prev) END AS log_return FROM p)
SELECT data_source, currency_pair, count(*)::BIGINT AS observations, avg(log_return) AS mu,
       stddev_samp(log_return) AS sigma, arg_max(close, timestamp) AS latest_close,
       max(timestamp) AS latest_timestamp
FROM l GROUP BY data_source, currency_pair HAVING count(*) >= 5
"""

"""The load cycle: failover winners' rows into the stored table, idempotently.

One cycle reads landed responses, keeps each request's failover winner,
bounds rows by the provider's ``since`` rule and by the series cursor minus a
lookback, validates them, quarantines rejects, merges the rest into the
stored rates and advances the cursors.  What it changes lasts in a
:class:`~fxlake.plans.store.RateStore`, from which the next cycle goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.config import fresh_dir, ts_lit
from fxlake.operators import incremental as inc
from fxlake.operators.landing import quarantine_id
from fxlake.plans.extraction import Extraction
from fxlake.plans.marts import AS_OF
from fxlake.plans.store import Load, RateStore
from fxlake.plans.tables import write_once
from fxlake.sources.tables import Tables

LOOKBACK_SECONDS = 3 * 86_400


def rejects(rows: DataFrame, as_of, *more: str) -> DataFrame:
    """Rejected rows in the quarantine table's shape (payload: the parsed row as JSON), with ``more`` columns.

    ``as_of`` is an instant or a column.
    """
    bad = rows.where(F.col("failure_reason").isNotNull())
    payload = F.to_json(F.struct("request_id", "attempt_id", "position", "fetched_at", "data_source",
                                 "currency_pair", "timestamp", "source_kind", "open", "high", "low",
                                 "close", "volume"), {"ignoreNullFields": "false"})
    bad = bad.withColumn("payload", payload)
    return bad.select(
        quarantine_id(F.col("data_source"), F.col("currency_pair"), F.col("timestamp"),
                      F.col("failure_reason"), F.col("payload")).alias("quarantine_id"),
        "data_source", "currency_pair", F.col("timestamp").alias("source_timestamp"),
        "failure_reason", "payload", (as_of if isinstance(as_of, Column) else ts_lit(as_of)).alias("quarantined_at"), *more)


def incoming(rows: DataFrame, *by: str) -> DataFrame:
    """Valid rows, one per key (and value of ``by``): the latest fetch wins, ties by larger attempt id."""
    ok = rows.where(F.col("failure_reason").isNull())
    cols = ["source_kind", "open", "high", "low", "close", "volume", "attempt_id"]
    best = ok.groupBy(*by, *inc.KEY).agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "attempt_id", "position"))
                                    .alias("_v"))
    return inc.with_content_hash(best.select(*by, *inc.KEY, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def load_rows(store: RateStore, rows: DataFrame, run_id: str, as_of, lookback_seconds: int | None) -> Load:
    """Load the winners' rows of one run, those before a cursor minus the lookback left out."""
    if run_id not in store.runs and lookback_seconds is not None:
        rows = inc.bound_by_cursor(rows, store.cursors(), lookback_seconds)
    return store.load(run_id, as_of, incoming(rows), rejects(rows, as_of))


def run_cycle(store: RateStore, tables_dir: str, *, as_of, run_id: str, lookback_seconds: int | None,
              attempts: DataFrame | None = None) -> Load:
    """One load cycle over all landed responses, or the given ``attempts``, on top of what ``store`` holds."""
    return load_rows(store, Extraction(store.spark, tables_dir, attempts=attempts).winning_rows(), run_id, as_of,
                     lookback_seconds)


def incremental_rate_load(spark, tables_dir, as_of=AS_OF, run_id="load-1",
                          lookback_seconds=LOOKBACK_SECONDS, out_dir=None) -> DataFrame:
    """One idempotent load cycle; returns the new stored rates table."""
    store = RateStore.over(spark, out_dir or fresh_dir(spark, "incremental_rate_load"), tables_dir)
    run_cycle(store, tables_dir, as_of=as_of, run_id=run_id, lookback_seconds=lookback_seconds)
    return store.rates()


def full_history_backfill(spark, tables_dir, as_of=AS_OF, run_id="backfill-1", out_dir=None) -> DataFrame:
    """The load cycle with no cursor lookback, so old corrections land too."""
    store = RateStore.over(spark, out_dir or fresh_dir(spark, "full_history_backfill"), tables_dir)
    run_cycle(store, tables_dir, as_of=as_of, run_id=run_id, lookback_seconds=None)
    return store.rates()


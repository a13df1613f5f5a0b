"""The scheduled loads of many days, one after another on one lasting store."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.config import fresh_dir, materialize
from fxlake.operators import incremental as inc
from fxlake.operators import lineage
from fxlake.plans.extraction import Extraction
from fxlake.plans.load import LOOKBACK_SECONDS, incoming, rejects
from fxlake.plans.store import RateStore
from fxlake.plans.tables import append_new, append_quarantine, rate_part, read_or_empty, write_once
from fxlake.sources.tables import read_table

#: Runs that are caught up with together; each adds a version of the series it changed to what is sealed at once.
RUNS_AT_ONCE = 30


class DailyRuns:
    """Every run of ``fetch_requests`` as one load, dated by its newest request, oldest run first.

    Runs that are left are worked off together, with the result of doing one
    after another: what a run finds follows from the rows of those before it.
    Each run has its sealed batch of lineage roots and a row in the report
    table.  Finished runs are passed over, so stopping after any run and
    continuing later ends in the same tables.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, lookback_seconds: int = LOOKBACK_SECONDS):
        self.spark, self.tables_dir, self.lookback = spark, tables_dir, lookback_seconds
        self.store = RateStore.over(spark, out_dir, tables_dir)
        self.reports = f"{out_dir}/report"

    def report(self) -> DataFrame:
        """One row per finished run: what it asked for and what it did to the tables."""
        return read_or_empty(self.spark, self.reports, schemas.RUN_REPORT)

    def go_on(self, most: int | None = None) -> RateStore:
        """Do all runs that are left, or at most the next few."""
        requests = read_table(self.spark, self.tables_dir, "fetch_requests").dropDuplicates(["request_id"])
        work = Extraction(self.spark, self.tables_dir)
        won = work.resolved().where(F.col("status") == "ok").select("request_id", F.lit(1).alias("won"))
        runs = materialize(requests.join(won, "request_id", "left").groupBy("run_id").agg(
            F.max("requested_at").alias("as_of"), F.count("*").alias("requests"), F.count("won").alias("won")).withColumn(
            "run", F.row_number().over(Window.orderBy("as_of", "run_id"))), "daily-runs")
        left = [r["run_id"] for r in runs.orderBy("run").collect() if r["run_id"] not in self.store.runs][:most]
        if left:
            rows = materialize(work.winning_rows().join(requests.select("request_id", "run_id"), "request_id"), "winning-rows")
            for first in range(0, len(left), RUNS_AT_ONCE):
                some = left[first:first + RUNS_AT_ONCE]
                self._load(some, runs.where(F.col("run_id").isin(some)), rows)
        return self.store

    def _load(self, names: list[str], runs: DataFrame, rows: DataFrame) -> None:
        """Load some runs: append their rejects, merge their rows, seal and report each, and commit them last."""
        store = self.store
        digest = hashlib.sha256("\n".join(names).encode()).hexdigest()[:12]
        here = f"{store.root}/loads/{store.version + len(names):09d}-{digest}"
        rows = rows.join(F.broadcast(runs.select("run_id", "run", "as_of")), "run_id")
        if self.lookback is not None:
            rows = inc.bound_by_earlier_runs(rows, store.cursors(), self.lookback)
        rows = write_once(rows, f"{here}/rows")
        rejected = rejects(rows, F.col("as_of"), "run")
        append_quarantine(self.spark, rejected, store.quarantine, f"{here}/quarantine_staged")

        new = write_once(incoming(rows, "run", "run_id", "as_of"), f"{here}/incoming")
        touched = sorted(r["part"] for r in new.select(rate_part().alias("part")).distinct().collect())
        merged = write_once(inc.upsert_runs(store.rates(set(touched)), new).withColumn("part", rate_part()), f"{here}/rates", ["part"])
        write_once(inc.advance_by_runs(store.cursors(), new).coalesce(1), f"{here}/cursors")
        changes = merged.select(*inc.SERIES, "part", F.explode("changes").alias("c")).select(*inc.SERIES, "part", "c.run", "c.action")

        sealed = self._sealed(runs, merged, changes.select(*inc.SERIES, "run").distinct(), touched, f"{here}/roots")
        append_new(self.spark, sealed, store.lineage, ["batch_id", *inc.SERIES], schemas.SEALED_ROOTS, f"{here}/lineage_staged", ["batch_id"])
        counts = [rejected.groupBy("run").agg(F.countDistinct("quarantine_id").alias("rejected_rows")),
                  changes.groupBy("run").agg(F.count_if(F.col("action") == "inserted").alias("inserted_rows"),
                                             F.count_if(F.col("action") == "updated").alias("updated_rows")),
                  sealed.groupBy("run").agg(F.count_if("changed").alias("changed_series"))]
        self._report(runs, counts, f"{here}/report_staged")
        store.commit(here, {r["part"] for r in changes.select("part").distinct().collect()}, names)

    def _sealed(self, runs: DataFrame, merged: DataFrame, touched: DataFrame, parts: list[str], path: str) -> DataFrame:
        """The roots of all series after each run, and whether they differ from before it."""
        touched = materialize(touched, "touched-series")
        elsewhere = self.store.rates().where(~F.coalesce(rate_part().isin(parts), F.lit(False))) if parts else self.store.rates()
        held = elsewhere.select(*inc.SERIES, "timestamp", F.struct("source_kind", "close").alias("before"),
                                F.array().cast(merged.schema["changes"].dataType).alias("changes"))
        versions = merged.select(*held.columns).unionByName(held)
        root = F.struct("leaf_count", "merkle_root")
        new = touched.join(lineage.roots_after_runs(versions, touched), [*inc.SERIES, "run"], "left").select(*inc.SERIES, "run", root.alias("root"))
        old = self.store.last_roots().select(*inc.SERIES, F.lit(0).alias("run"), root.alias("root"))
        known = materialize(old.unionByName(new), "series-roots")
        every = known.select(*inc.SERIES).distinct().crossJoin(F.broadcast(runs.select("run").union(self.spark.range(1).select(F.col("id").cast("int")))))
        order = Window.partitionBy(*inc.SERIES).orderBy("run")
        each = every.join(known, [*inc.SERIES, "run"], "left").withColumn("root", F.last("root", ignorenulls=True).over(order))
        each = each.withColumn("changed", ~F.col("root").eqNullSafe(F.lag("root").over(order)))
        return write_once(each.join(F.broadcast(runs.select("run", "run_id", "as_of")), "run").where("root.merkle_root IS NOT NULL").select(
            F.col("run_id").alias("batch_id"), *inc.SERIES, "root.leaf_count", "root.merkle_root", F.col("as_of").alias("created_at"), "run", "changed"), path)

    def _report(self, runs: DataFrame, counts: list[DataFrame], path: str) -> None:
        first = runs.agg(F.min("run")).first()[0]
        before = self.report().where(F.col("run") == first - 1).first()
        stored = before["stored_rows"] if before else read_table(self.spark, self.tables_dir, "stored_rates").count()
        for count in counts:
            runs = runs.join(count, "run", "left")
        rows = runs.fillna(0).withColumn("failed_requests", F.col("requests") - F.col("won")).withColumn(
            "stored_rows", F.lit(stored) + F.sum("inserted_rows").over(Window.orderBy("run")))
        append_new(self.spark, rows, self.reports, ["run_id"], schemas.RUN_REPORT, path)


def consecutive_daily_runs(spark, tables_dir, lookback_seconds=LOOKBACK_SECONDS, out_dir=None) -> DataFrame:
    """Run the loads of all days, each going on from the tables the last one left; the stored rates after them."""
    return DailyRuns(spark, tables_dir, out_dir or fresh_dir(spark, "daily_runs"), lookback_seconds).go_on().rates()


def daily_run_report(spark, tables_dir, lookback_seconds=LOOKBACK_SECONDS, out_dir=None) -> DataFrame:
    """Run the loads of all days and report what each did to the lasting tables."""
    runs = DailyRuns(spark, tables_dir, out_dir or fresh_dir(spark, "daily_runs"), lookback_seconds)
    runs.go_on()
    return runs.report()

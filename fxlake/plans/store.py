"""The stored rates as they last from one load to the next.

Rates are kept in partitions of one source and month.  A load merges its rows
into the partitions they fall in and writes only those that changed; all others
stay where an earlier load, or the starting table, left them.  A manifest,
written last, says which load holds each partition and makes the load count:
what a broken load left behind is never read, and a load that is already in the
manifest is not done again.

Below the store's folder:

* ``loads/<n>-<run>/`` holds one load's rates by partition, cursors and staged rows,
* ``manifests/v=<n>/`` the partitions and runs after load n,
* ``quarantine/`` and ``lineage/`` are tables that loads only append to.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.config import ts_lit
from fxlake.operators import incremental as inc
from fxlake.operators import lineage
from fxlake.plans.tables import (
    append_new, append_quarantine, committed_versions, rate_part, version_dir, write_once,
)
from fxlake.sources.tables import read_table

MERGED_RATES = schemas.StructType([*schemas.STORED_RATES.fields, schemas.StructField("action", schemas.S, True),
                                   schemas.StructField("part", schemas.S, True)])
MANIFEST = "kind string, name string, version int, folder string"


@dataclass
class Load:
    """What one load did to a store."""

    store: RateStore
    folder: str

    def changes(self) -> DataFrame:
        """Keys the load inserted or updated, with their source kind and ``action``."""
        merged = self.store.spark.read.schema(MERGED_RATES).parquet(f"{self.folder}/rates")
        return merged.where(F.col("action").isin("inserted", "updated")).select(*inc.KEY, "source_kind", "action")

    def rejected(self) -> DataFrame:
        """The rows that the load quarantined, also those that were quarantined before."""
        return self.store.spark.read.schema(schemas.QUARANTINE).parquet(f"{self.folder}/quarantine_staged")


class RateStore:
    """A stored rates table with its cursors, quarantine and lineage below one folder.

    A new store starts from the given tables, which it reads and never writes;
    an existing one goes on from its last load.
    """

    def __init__(self, spark: SparkSession, root: str, rates: DataFrame, cursors: DataFrame):
        self.spark, self.root, self._start, self._first_cursors = spark, root, rates, cursors
        self.quarantine, self.lineage = f"{root}/quarantine", f"{root}/lineage"
        self._open()

    @classmethod
    def over(cls, spark: SparkSession, root: str, tables_dir: str) -> RateStore:
        """A store that starts from the stored rates and cursors of a folder of tables."""
        return cls(spark, root, read_table(spark, tables_dir, "stored_rates"),
                   read_table(spark, tables_dir, "ingestion_watermarks"))

    def _open(self) -> None:
        versions = committed_versions(self.spark, f"{self.root}/manifests")
        self.version = versions[-1] if versions else 0
        rows = self.spark.read.schema(MANIFEST).parquet(
            version_dir(f"{self.root}/manifests", self.version)).collect() if versions else []
        self.parts = {r["name"]: r["folder"] for r in rows if r["kind"] == "part"}
        self.runs = {r["name"]: r["folder"] for r in sorted(rows, key=lambda r: r["version"]) if r["kind"] == "run"}
        self._manifest = rows

    def rates(self, parts: set[str] | None = None, since=None) -> DataFrame:
        """The current table, or only some partitions of it; ``since`` spares the rest of the starting table."""
        start = self._start.select(*schemas.STORED_COLUMNS)
        if self.parts:
            start = start.where(~rate_part().isin(sorted(self.parts)))
        if parts is not None:
            start = start.where(rate_part().isin(sorted(parts)))
        if since is not None:
            start = start.where(F.col("timestamp") >= since)
        held = [f"{folder}/rates/part={p}" for p, folder in sorted(self.parts.items()) if parts is None or p in parts]
        if not held:
            return start
        return start.unionByName(self.spark.read.schema(schemas.STORED_RATES).parquet(*held).select(*schemas.STORED_COLUMNS))

    def cursors(self) -> DataFrame:
        if not self.runs:
            return self._first_cursors
        return self.spark.read.schema(schemas.INGESTION_WATERMARKS).parquet(f"{list(self.runs.values())[-1]}/cursors")

    def load(self, run_id: str, as_of, incoming: DataFrame, rejected: DataFrame) -> Load:
        """Append ``rejected`` to the quarantine, merge ``incoming`` and move the cursors, in this order.

        ``incoming`` has one valid row per key, with its content hash.  A run
        that the store already holds is not repeated.
        """
        if run_id in self.runs:
            return Load(self, self.runs[run_id])
        version = self.version + 1
        here = f"{self.root}/loads/{version:09d}-{hashlib.sha256(run_id.encode()).hexdigest()[:12]}"
        append_quarantine(self.spark, rejected, self.quarantine, f"{here}/quarantine_staged")
        new = write_once(incoming, f"{here}/incoming")
        # One row for each month of a source that the load touches.
        touched = {r["part"]: r["since"] for r in new.groupBy(rate_part().alias("part")).agg(
            F.min(F.date_trunc("month", "timestamp")).alias("since")).collect()}
        current = self.rates(set(touched), min(touched.values(), default=None))
        merged = write_once(inc.upsert(current, new, as_of).withColumn("part", rate_part()), f"{here}/rates", ["part"])
        changed = merged.where(F.col("action").isin("inserted", "updated")).select("part").distinct().collect()
        write_once(inc.advance_watermarks(self.cursors(), new, run_id, as_of).coalesce(1), f"{here}/cursors")

        self.commit(here, {r["part"] for r in changed}, [run_id])
        return Load(self, here)

    def commit(self, here: str, changed: set[str], runs: list[str]) -> None:
        """Write the manifest after which these runs and the partitions they changed, held in ``here``, count."""
        version = self.version + len(runs)
        kept = [tuple(r) for r in self._manifest if not (r["kind"] == "part" and r["name"] in changed)]
        rows = [*kept, *(("part", p, version, here) for p in sorted(changed)),
                *(("run", run, self.version + i, here) for i, run in enumerate(runs, 1))]
        write_once(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), version_dir(f"{self.root}/manifests", version))
        self._open()

    def roots_before(self, run_id: str) -> DataFrame:
        """The lineage roots as the run before ``run_id`` left them, or those of the starting table."""
        return self._roots_after(list(self.runs)[:list(self.runs).index(run_id)])

    def last_roots(self) -> DataFrame:
        return self._roots_after(list(self.runs))

    def _roots_after(self, runs: list[str]) -> DataFrame:
        if runs:
            return self.spark.read.schema(schemas.SEALED_ROOTS).parquet(self.lineage).where(F.col("batch_id") == runs[-1])
        return write_once(lineage.seal(self._start, "", "1970-01-01"), f"{self.root}/starting_roots")

    def seal(self, load: Load, run_id: str, as_of) -> DataFrame:
        """Append the Merkle roots of all reference-rate series after a load to the lineage table, as batch ``run_id``.

        Only series that the load changed are hashed anew.  Returns the batch;
        sealing it again adds nothing.
        """
        touched = F.broadcast(load.changes().select(*inc.SERIES).distinct())
        roots = lineage.seal(self.rates().join(touched, inc.SERIES, "left_semi"), run_id, as_of)
        others = self.roots_before(run_id).join(touched, inc.SERIES, "left_anti")
        others = others.withColumn("batch_id", F.lit(run_id)).withColumn("created_at", ts_lit(as_of))
        return append_new(self.spark, roots.unionByName(others), self.lineage, ["batch_id", *inc.SERIES], schemas.SEALED_ROOTS,
                          f"{load.folder}/lineage_staged", ["batch_id"])

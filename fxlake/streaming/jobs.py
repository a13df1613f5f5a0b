"""Structured Streaming jobs.

Each job reads a landed table as a file stream with its declared schema and
keeps its progress in a checkpoint below its output folder, so a stopped job
restarts where it left off.  Two kinds of state are used:

* Spark's own state store, for answers that are mergeable aggregates
  (per-group counts, the newest row per series, the best attempt per
  request) - replayed batches are absorbed by the checkpoint;
* ``foreachBatch`` cycles over tables, where a batch must see what earlier
  batches wrote (the load cycle, quarantine, provider health).  Every write of
  batch ``n`` goes to a folder named for ``n`` and is skipped when already
  committed, so replaying the last batch after a restart changes nothing.

Registered forms run with ``trigger(availableNow=True)``, drain what has
landed, and return the final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.config import fresh_dir, maybe_broadcast, use_utc
from fxlake.operators import failover as fo
from fxlake.operators import landing as landing_ops
from fxlake.operators import quality
from fxlake.operators import returns
from fxlake.plans import load
from fxlake.plans.extraction import HEALTH_COOLDOWN_SECONDS, HEALTH_THRESHOLD
from fxlake.plans.marts import AS_OF
from fxlake.plans.store import RateStore
from fxlake.plans.tables import (
    append_new, append_quarantine, committed, committed_versions, is_directory, read_or_empty, version_dir, write_once,
)
from fxlake.sources import providers
from fxlake.sources.tables import Tables, read_declared, read_table, table_path

# Output schemas of the provider-health snapshots and the volatility mart.
HEALTH = schemas.StructType([schemas.StructField(n, t, True) for n, t in (
    ("data_source", schemas.S), ("last_success_at", schemas.T), ("failures_since_success", schemas.L),
    ("last_failure_at", schemas.T), ("is_down", schemas.B))])
MART = schemas.StructType([schemas.StructField(n, t, True) for n, t in (
    ("data_source", schemas.S), ("currency_pair", schemas.S), ("timestamp", schemas.T), ("source_kind", schemas.S),
    ("close", schemas.D), ("intraday_spread_pct", schemas.D), ("rolling_30_observation_volatility", schemas.D),
    ("ma_7", schemas.D), ("ma_30", schemas.D), ("ma_90", schemas.D), ("rolling_sample_count", schemas.L))])


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table stored as one folder is watched as a folder; a table stored as a
    single file is watched through its parent folder, filtered to its name.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _snapshot_writer(root: str):
    """A ``foreachBatch`` sink keeping each batch's full result as version ``v=<batch>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_once(df, version_dir(root, batch_id))
    return write


def _latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_dir(root, versions[-1]))


def _run_complete(agg: DataFrame, out: str, name: str) -> DataFrame:
    spark = agg.sparkSession
    root = f"{out}/{name}"
    query = (agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(root))
             .option("checkpointLocation", f"{out}/checkpoints/{name}")
             .trigger(availableNow=True).start())
    _drain(query)
    return _latest_snapshot(spark, root, agg.schema)


# -- landing-log monitors ---------------------------------------------------------------

def streaming_quality_metrics(spark, tables_dir, as_of=AS_OF, out_dir=None, max_files_per_trigger=None):
    """Landing-log quality metrics kept current as rows stream in.

    Two state-store aggregations: per-group counts over every row, and the
    number of distinct ``(currency_pair, timestamp)`` per group after a
    streaming de-duplication.  Both are exactly-once through their checkpoints.
    """
    out = out_dir or fresh_dir(spark, "streaming_quality_metrics")
    rows = stream_table(spark, tables_dir, "rate_landing", max_files_per_trigger)
    group = ["data_source", "source_kind"]
    flags = quality.quality_flags()
    counts = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(cond).alias(name) for name, cond in flags.items()],
        F.max("timestamp").alias("latest_record_timestamp"))
    distinct = (rows.dropDuplicates([*group, "currency_pair", "timestamp"])
                .groupBy(*group).agg(F.count(F.lit(1)).alias("_distinct")))
    a = _run_complete(counts, out, "counts")
    b = _run_complete(distinct, out, "distinct")
    joined = a.join(b, [a[c].eqNullSafe(b[c]) for c in group], "left").select(a["*"], b["_distinct"])
    return quality.finish_metrics(joined, as_of)


def streaming_latest_rates(spark, tables_dir, out_dir=None, max_files_per_trigger=None):
    """The newest valid landed rate per series; corrections and late rows win by their own times."""
    out = out_dir or fresh_dir(spark, "streaming_latest_rates")
    rows = landing_ops.validated_rows(stream_table(spark, tables_dir, "rate_landing", max_files_per_trigger))
    valid = rows.where(F.col("failure_reason").isNull()).withColumn("currency_pair", F.col("normalised_pair"))
    newest = valid.groupBy("data_source", "currency_pair").agg(
        F.max(F.struct("timestamp", "fetched_at", "landing_id", "close")).alias("_r"))
    snap = _run_complete(newest, out, "latest")
    return snap.select("data_source", "currency_pair", F.col("_r.timestamp").alias("timestamp"),
                       F.col("_r.close").alias("close"), F.col("_r.fetched_at").alias("fetched_at"),
                       F.col("_r.landing_id").alias("landing_id"))


def streaming_quarantine(spark, tables_dir, as_of=AS_OF, out_dir=None, max_files_per_trigger=None):
    """Quarantine invalid landed rows continuously, each rejected row exactly once."""
    out = out_dir or fresh_dir(spark, "streaming_quarantine")
    target = f"{out}/quarantine"

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = landing_ops.quarantine_rows(batch, as_of)
        append_quarantine(batch.sparkSession, rows, target, version_dir(f"{out}/staging", batch_id))

    query = (stream_table(spark, tables_dir, "rate_landing", max_files_per_trigger).writeStream
             .foreachBatch(each).option("checkpointLocation", f"{out}/checkpoints/quarantine")
             .trigger(availableNow=True).start())
    _drain(query)
    return read_or_empty(spark, target, schemas.QUARANTINE).select(*schemas.QUARANTINE.fieldNames())


# -- attempts -----------------------------------------------------------------------------

def streaming_failover(spark, tables_dir, max_attempts=fo.MAX_ATTEMPTS, out_dir=None,
                       max_files_per_trigger=None):
    """Each request's failover winner as its attempts stream in.

    The best usable attempt per request is a streaming ``min`` over
    ``(priority, attempt, fetched_at, attempt_id)``, so a higher-priority
    attempt arriving late still wins and replays are harmless.
    """
    out = out_dir or fresh_dir(spark, "streaming_failover")
    t = Tables(spark, tables_dir)
    eligible = fo.eligible_providers(t.fetch_requests, t.provider_registry)
    static = maybe_broadcast(eligible.where(F.col("data_source").isNotNull())
                             .select("request_id", "data_source", "priority"))
    attempts = stream_table(spark, tables_dir, "fetch_attempts", max_files_per_trigger)
    parsed = providers.parsed_attempts(attempts, dedup=False)
    usable = (parsed.where(F.col("outcome").isNull() & F.col("attempt").between(1, max_attempts))
              .join(static, ["request_id", "data_source"], "inner"))
    best = usable.groupBy("request_id").agg(
        F.min(F.struct("priority", "attempt", "fetched_at", "attempt_id", "data_source")).alias("_win"))
    wins = _run_complete(best, out, "winners")
    n_eligible = eligible.groupBy("request_id").agg(F.count("data_source").alias("_n"))
    res = t.fetch_requests.select("request_id").join(n_eligible, "request_id", "left").join(
        wins, "request_id", "left")
    status = (F.when(F.col("_win").isNotNull(), "ok")
              .when(F.coalesce(F.col("_n"), F.lit(0)) == 0, "no_eligible_provider").otherwise("all_failed"))
    return res.select("request_id", status.alias("status"), F.col("_win.data_source").alias("data_source"),
                      F.col("_win.attempt_id").alias("attempt_id"), F.col("_win.attempt").alias("attempt"))


def streaming_provider_health(spark, tables_dir, as_of=AS_OF, threshold=HEALTH_THRESHOLD,
                              cooldown_seconds=HEALTH_COOLDOWN_SECONDS, out_dir=None,
                              max_files_per_trigger=None):
    """Provider up/down state from the attempt stream; attempts landed twice count once.

    Distinct attempts (id, source, time, error) accumulate in a state table;
    after each batch the health snapshot is recomputed from it.
    """
    out = out_dir or fresh_dir(spark, "streaming_provider_health")
    seen = f"{out}/attempts"
    registry = read_table(spark, tables_dir, "provider_registry")
    compact = schemas.FETCH_ATTEMPTS

    def each(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        append_new(s, batch, seen, ["attempt_id"], compact, version_dir(f"{out}/staging", batch_id))
        state = s.read.schema(compact).parquet(seen).select("attempt_id", "data_source", "fetched_at", "error")
        health = fo.provider_health(state, registry, as_of, threshold, cooldown_seconds)
        # One row per registered provider: a single file is enough.
        write_once(health.coalesce(1), version_dir(f"{out}/health", batch_id))

    attempts = stream_table(spark, tables_dir, "fetch_attempts", max_files_per_trigger).select(
        *[F.col(c) for c in compact.fieldNames()]).withColumn("body", F.lit(None).cast("string"))
    query = (attempts.writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{out}/checkpoints/health").trigger(availableNow=True).start())
    _drain(query)
    versions = committed_versions(spark, f"{out}/health")
    if not versions:
        empty = registry.limit(0).select("data_source")
        return fo.provider_health(empty.withColumn("attempt_id", F.lit(None).cast("bigint")), registry, as_of,
                                  threshold, cooldown_seconds)
    return read_declared(spark, version_dir(f"{out}/health", versions[-1]), HEALTH)


# -- the load cycle -------------------------------------------------------------------------

class StreamingLoad:
    """The load cycle run on each batch of newly landed attempts.

    Batch ``n`` sees every attempt landed so far for the requests it touches,
    and goes on from the rates and cursors that the batch before it left in one
    lasting store.  A batch that is replayed after a failure loads nothing twice.
    """

    def __init__(self, spark, tables_dir, out_dir, as_of=AS_OF, lookback_seconds=load.LOOKBACK_SECONDS,
                 on_cycle=None):
        self.spark, self.tables_dir, self.out = spark, tables_dir, out_dir
        self.as_of, self.lookback, self.on_cycle = as_of, lookback_seconds, on_cycle
        self.seen = f"{out_dir}/attempts"

    def store(self, spark) -> RateStore:
        return RateStore.over(spark, f"{self.out}/store", self.tables_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = version_dir(f"{self.out}/landed", batch_id)
        # Attempts seen so far, partitioned by run: a request belongs to one run,
        # so both the replay check and the gathering of a touched request's
        # attempts read only the runs of this batch.
        append_new(spark, batch, self.seen, ["run_id", "attempt_id"], schemas.FETCH_ATTEMPTS, landed,
                   partition_by=["run_id"])
        touched = read_declared(spark, landed, schemas.FETCH_ATTEMPTS).select("run_id", "request_id").distinct()
        so_far = spark.read.schema(schemas.FETCH_ATTEMPTS).parquet(self.seen).join(
            maybe_broadcast(touched), ["run_id", "request_id"], "left_semi")
        store = self.store(spark)
        done = load.run_cycle(store, self.tables_dir, as_of=self.as_of, run_id=f"stream-{batch_id}",
                              lookback_seconds=self.lookback, attempts=so_far)
        if self.on_cycle is not None:
            self.on_cycle(done)

    def run(self, max_files_per_trigger=None) -> DataFrame:
        attempts = stream_table(self.spark, self.tables_dir, "fetch_attempts", max_files_per_trigger)
        query = (attempts.writeStream.foreachBatch(self)
                 .option("checkpointLocation", f"{self.out}/checkpoints/load")
                 .trigger(availableNow=True).start())
        _drain(query)
        return self.final_rates()

    def final_rates(self) -> DataFrame:
        return self.store(self.spark).rates()


def streaming_rate_ingest(spark, tables_dir, as_of=AS_OF, lookback_seconds=load.LOOKBACK_SECONDS,
                          out_dir=None, max_files_per_trigger=None) -> DataFrame:
    """Run the load cycle on each batch of newly landed responses; returns the final stored table."""
    out = out_dir or fresh_dir(spark, "streaming_rate_ingest")
    return StreamingLoad(spark, tables_dir, out, as_of, lookback_seconds).run(max_files_per_trigger)


def streaming_mart_refresh(spark, tables_dir, as_of=AS_OF, lookback_seconds=load.LOOKBACK_SECONDS,
                           out_dir=None, max_files_per_trigger=None) -> DataFrame:
    """The streaming load, keeping the volatility mart current for every touched series."""
    from fxlake.plans.maintenance import MART_PARTITIONS, refresh_volatility_mart
    out = out_dir or fresh_dir(spark, "streaming_mart_refresh")
    mart_dir = f"{out}/volatility_trends_mart"
    if not committed(spark, mart_dir):
        initial = returns.volatility_trends(read_table(spark, tables_dir, "stored_rates"))
        write_once(initial, mart_dir, MART_PARTITIONS)

    def refresh(done):
        refresh_volatility_mart(done.store.spark, done.store.rates(), done.changes(), mart_dir)

    StreamingLoad(spark, tables_dir, out, as_of, lookback_seconds, on_cycle=refresh).run(max_files_per_trigger)
    cols = ["data_source", "currency_pair", "timestamp", "source_kind", "close", "intraday_spread_pct",
            "rolling_30_observation_volatility", "ma_7", "ma_30", "ma_90", "rolling_sample_count"]
    return read_declared(spark, mart_dir, MART).select(*cols)

"""Idempotent merge of incoming rates and the extraction cursors.

The merge follows the stored table's upsert rule: a new key is inserted; a
known key is updated only when its content hash differs null-safely (one NULL
and one value differ, two NULLs are equal); ingestion time is kept; nothing is
deleted.  One full outer join on the key reads either side once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.config import maybe_broadcast, ts_lit
from fxlake.functions.hashing import row_content_hash
from fxlake.schemas import STORED_COLUMNS

KEY = ["data_source", "currency_pair", "timestamp"]
SERIES = ["data_source", "currency_pair"]
VALUES = ["source_kind", "open", "high", "low", "close", "volume", "provider_payload_hash"]


def with_content_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("provider_payload_hash", row_content_hash())


def content_hash_check(stored: DataFrame) -> DataFrame:
    """Each stored row's recomputed hash and whether it equals the stored one."""
    computed = row_content_hash()
    return stored.select(
        *KEY, computed.alias("computed_hash"),
        F.when(F.col("provider_payload_hash").isNotNull(),
               F.col("provider_payload_hash") == computed).alias("matches"))


def _merge_columns(now, stored_present, incoming_present):
    changed = ~F.col("provider_payload_hash").eqNullSafe(F.col("_i_provider_payload_hash"))
    take = incoming_present & (~stored_present | changed)
    cols = [F.when(take, F.col(f"_i_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES]
    ingested = F.when(stored_present, F.col("ingested_at")).otherwise(now).alias("ingested_at")
    updated = F.when(take, now).otherwise(F.col("updated_at")).alias("updated_at")
    action = (F.when(~incoming_present, "kept").when(~stored_present, "inserted")
              .when(changed, "updated").otherwise("unchanged").alias("action"))
    return cols, ingested, updated, action


def upsert(stored: DataFrame, incoming: DataFrame, as_of) -> DataFrame:
    """Merge ``incoming`` (key, values and hash) into ``stored``; adds ``action``.

    ``incoming`` must hold one row per key.  Actions: kept, inserted, updated,
    unchanged.  Upserting the same incoming twice equals upserting it once.
    """
    new = incoming.select(*KEY, *[F.col(c).alias(f"_i_{c}") for c in VALUES], F.lit(True).alias("_i_present"))
    both = stored.select(*STORED_COLUMNS).withColumn("_s_present", F.lit(True)).join(new, KEY, "full")
    cols, ingested, updated, action = _merge_columns(
        ts_lit(as_of), F.coalesce(F.col("_s_present"), F.lit(False)), F.coalesce(F.col("_i_present"), F.lit(False)))
    return both.select(*KEY, *cols, ingested, updated, action)


def upsert_runs(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the rows of several runs into ``stored``, with the result of upserting one run after another.

    ``incoming`` has the columns run, as_of, key, values and hash, with one row
    per key and run.  Adds ``action``, and ``changes`` with (run, as_of, action,
    values) of each run that inserted or updated the row, in order.  The hash a
    row has before a run is that of the last run which brought it.
    """
    brought = incoming.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("run", "as_of", *VALUES))).alias("_brought"))
    both = stored.select(*STORED_COLUMNS).withColumn("_stored", F.lit(True)).join(brought, KEY, "full")
    stored_present = F.coalesce("_stored", F.lit(False))

    def differs(row, i):
        before = F.when(i == 0, F.col("provider_payload_hash")).otherwise(F.get("_brought", i - 1)["provider_payload_hash"])
        return ((i == 0) & ~stored_present) | ~row["provider_payload_hash"].eqNullSafe(before)

    both = both.withColumn("_taken", F.coalesce(F.filter("_brought", differs), F.slice("_brought", 1, 0), F.array()))
    changes = F.transform("_taken", lambda row, i: F.struct(
        row["run"].alias("run"), row["as_of"].alias("as_of"),
        F.when((i == 0) & ~stored_present, "inserted").otherwise("updated").alias("action"), *[row[c].alias(c) for c in VALUES]))
    last = F.get("_taken", F.size("_taken") - 1)
    take = F.size("_taken") > 0
    action = (F.when(F.col("_brought").isNull(), "kept").when(~stored_present, "inserted").when(take, "updated").otherwise("unchanged"))
    return both.select(
        *KEY, *[F.when(take, last[c]).otherwise(F.col(c)).alias(c) for c in VALUES],
        F.when(stored_present, F.col("ingested_at")).otherwise(F.get("_taken", F.lit(0))["as_of"]).alias("ingested_at"),
        F.when(take, last["as_of"]).otherwise(F.col("updated_at")).alias("updated_at"), action.alias("action"), changes.alias("changes"),
        F.when(stored_present, F.struct("source_kind", "close")).alias("before"))


def plan_extraction(stored: DataFrame, watermarks: DataFrame, lookback_seconds: int) -> DataFrame:
    """Each series' lower bound: cursor minus lookback, or NULL (a full load) without a cursor."""
    series = stored.select(*SERIES).union(watermarks.select(*SERIES)).distinct()
    wm = watermarks.groupBy(*SERIES).agg(F.max("watermark").alias("watermark"))
    out = series.join(wm, SERIES, "left")
    since = F.timestamp_micros(F.unix_micros("watermark") - F.lit(lookback_seconds * 1_000_000))
    return out.select(*SERIES, "watermark", since.alias("since"))


def cursor_consistency(stored: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Compare each series' cursor with its newest stored row: ok, behind, ahead, no_cursor, no_rows."""
    newest = stored.groupBy(*SERIES).agg(F.max("timestamp").alias("newest_stored"))
    wm = watermarks.groupBy(*SERIES).agg(F.max("watermark").alias("watermark"))
    out = newest.join(wm, SERIES, "full")
    status = (F.when(F.col("watermark").isNull(), "no_cursor")
              .when(F.col("newest_stored").isNull(), "no_rows")
              .when(F.col("watermark") < F.col("newest_stored"), "behind")
              .when(F.col("watermark") > F.col("newest_stored"), "ahead")
              .otherwise("ok"))
    return out.select(*SERIES, "watermark", "newest_stored", status.alias("status"))


def advance_watermarks(watermarks: DataFrame, persisted: DataFrame, run_id: str, as_of) -> DataFrame:
    """Move each cursor to its newest persisted observation, never backward.

    A cursor that moves forward (or is created) records ``run_id`` and
    ``as_of``; any other row is kept exactly as it was.  Rerunning changes
    nothing.
    """
    return advance_by_runs(watermarks, persisted.select(*SERIES, "timestamp", F.lit(0).alias("run"), F.lit(run_id).alias("run_id"),
                                                        ts_lit(as_of).alias("as_of")))


def advance_by_runs(watermarks: DataFrame, persisted: DataFrame) -> DataFrame:
    """Move each cursor as the runs (run, run_id, as_of) that persisted these rows do one after another.

    It records the first run that reached its newest observation.
    """
    newest = persisted.where(F.col("timestamp").isNotNull()).groupBy(*SERIES).agg(
        F.max(F.struct("timestamp", (-F.col("run")).alias("first"), "run_id", "as_of")).alias("_by")).select(
        *SERIES, "_by", F.col("_by.timestamp").alias("_newest"))
    old = watermarks.select(*SERIES, "watermark", "last_successful_run_id", "updated_at")
    out = old.join(newest, SERIES, "full")
    target = F.greatest("watermark", "_newest")
    moves = F.col("_newest").isNotNull() & (F.col("watermark").isNull() | (F.col("_newest") > F.col("watermark")))
    return out.select(
        *SERIES,
        F.when(moves, target).otherwise(F.col("watermark")).alias("watermark"),
        F.when(moves, F.col("_by.run_id")).otherwise(F.col("last_successful_run_id")).alias("last_successful_run_id"),
        F.when(moves, F.col("_by.as_of")).otherwise(F.col("updated_at")).alias("updated_at"))


def bound_by_earlier_runs(rows: DataFrame, watermarks: DataFrame, lookback_seconds: int) -> DataFrame:
    """Bound the rows of each ``run`` by the cursors that the runs before it leave.

    A cursor is never behind a valid row of an earlier run, and rows that were
    left out are older than it, so the newest valid row so far tells where it is.
    """
    valid = F.when(F.col("failure_reason").isNull(), F.col("timestamp"))
    newest = rows.groupBy(*SERIES, "run").agg(F.max(valid).alias("_newest"))
    start = watermarks.groupBy(*SERIES).agg(F.max("watermark").alias("_start"))
    before = Window.partitionBy(*SERIES).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    cursors = newest.withColumn("_newest", F.max("_newest").over(before)).join(start, SERIES, "left").select(
        *SERIES, "run", F.greatest("_newest", "_start").alias("_cursor"))
    floor = F.timestamp_micros(F.unix_micros("_cursor") - F.lit(lookback_seconds * 1_000_000))
    keep = F.col("_cursor").isNull() | F.col("timestamp").isNull() | (F.col("timestamp") >= floor)
    return rows.join(maybe_broadcast(cursors), [*SERIES, "run"], "left").where(keep).drop("_cursor")


def bound_by_cursor(rows: DataFrame, watermarks: DataFrame, lookback_seconds: int) -> DataFrame:
    """Drop rows older than their series' cursor minus the lookback; uncursored series are unbounded."""
    wm = watermarks.groupBy(*SERIES).agg(F.max("watermark").alias("_cursor"))
    wm = maybe_broadcast(wm)
    joined = rows.join(wm, SERIES, "left")
    floor = F.timestamp_micros(F.unix_micros("_cursor") - F.lit(lookback_seconds * 1_000_000))
    keep = F.col("_cursor").isNull() | F.col("timestamp").isNull() | (F.col("timestamp") >= floor)
    return joined.where(keep).drop("_cursor")

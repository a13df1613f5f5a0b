"""The landing log: spelling fixes, validation, quarantine and version selection.

``rate_landing`` is append-only: an observation ``(data_source, pair,
timestamp)`` is fetched again by later runs, and a row may be landed twice
(same ``landing_id``).  Version choice is an aggregate (``max_by`` over
``(fetched_at, landing_id)``), combined map-side, so a hot key is never
gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.config import ts_lit
from fxlake.functions.hashing import NULL_MARK
from fxlake.functions.pairs import normalize_pair
from fxlake.functions.validation import row_failure_reason
from fxlake.operators.quality import seconds_between

KEY = ["data_source", "currency_pair", "timestamp"]
LANDED = ["landing_id", "run_id", "fetched_at", "data_source", "currency_pair", "timestamp",
          "source_kind", "open", "high", "low", "close", "volume"]
VALUES = ["source_kind", "open", "high", "low", "close", "volume"]


def distinct_landings(landing: DataFrame) -> DataFrame:
    """One row per ``landing_id`` (rows landed twice are identical copies)."""
    return landing.dropDuplicates(["landing_id"])


def normalize_pairs(landing: DataFrame) -> DataFrame:
    return distinct_landings(landing).select(
        "landing_id", "currency_pair", normalize_pair(F.col("currency_pair")).alias("normalised_pair"))


def validated_rows(rows: DataFrame) -> DataFrame:
    """Rows with ``normalised_pair`` and ``failure_reason`` (NULL when valid); no de-duplication."""
    rows = rows.withColumn("normalised_pair", normalize_pair(F.col("currency_pair")))
    return rows.withColumn("failure_reason", row_failure_reason("normalised_pair"))


def validated(landing: DataFrame) -> DataFrame:
    """Distinct landings with ``normalised_pair`` and ``failure_reason`` (NULL when valid)."""
    return validated_rows(distinct_landings(landing))


def validate_rates(landing: DataFrame) -> DataFrame:
    return validated(landing).select("landing_id", "normalised_pair", "failure_reason")


def quarantine_id(source, pair, timestamp, reason, payload):
    """SHA-256 hex of ``source|pair|timestamp|reason|payload`` (NULL as backslash-N); never of the clock."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARK)) for c in (source, pair, timestamp, reason, payload)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def quarantine_rows(landing: DataFrame, as_of) -> DataFrame:
    """Rejected landings in the quarantine table's shape; valid rows are not returned."""
    rows = validated(landing).where(F.col("failure_reason").isNotNull())
    payload = F.to_json(F.struct(*LANDED), {"ignoreNullFields": "false"})
    rows = rows.withColumn("payload", payload)
    return rows.select(
        quarantine_id(F.col("data_source"), F.col("currency_pair"), F.col("timestamp"),
                      F.col("failure_reason"), F.col("payload")).alias("quarantine_id"),
        "data_source", "currency_pair", F.col("timestamp").alias("source_timestamp"),
        "failure_reason", "payload", ts_lit(as_of).alias("quarantined_at"))


def newest_per_key(rows: DataFrame, columns, tie: str = "landing_id") -> DataFrame:
    """The row with the latest ``fetched_at`` (ties: larger ``tie``) per observation key."""
    chosen = rows.groupBy(*KEY).agg(
        F.max_by(F.struct(*columns), F.struct("fetched_at", tie)).alias("_v"))
    return chosen.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in columns])


def clean_landing_rates(landing: DataFrame) -> DataFrame:
    """One current valid version per observation, pair normalised; invalid rows never win.

    Rows landed twice are identical, so the ``max_by`` choice needs no
    de-duplication shuffle first.
    """
    rows = (validated_rows(landing).where(F.col("failure_reason").isNull())
            .withColumn("currency_pair", F.col("normalised_pair")))
    out = newest_per_key(rows, [*VALUES, "fetched_at", "landing_id", "run_id"])
    return out.select(*KEY, *VALUES, "fetched_at", "landing_id", "run_id")


def latest_versions(landing: DataFrame) -> DataFrame:
    """The last arrival per idempotency key, valid or not; NULL pair or time left out."""
    rows = (landing.withColumn("currency_pair", normalize_pair(F.col("currency_pair")))
            .where(F.col("currency_pair").isNotNull() & F.col("timestamp").isNotNull()))
    out = newest_per_key(rows, [*VALUES, "fetched_at", "landing_id"])
    return out.select(*KEY, *VALUES, "fetched_at", "landing_id")


def late_arrivals(landing: DataFrame, lookback_seconds: int) -> DataFrame:
    """Landings that arrived more than the lookback after their observation time."""
    rows = distinct_landings(landing).where(F.col("timestamp").isNotNull())
    delay = seconds_between(F.col("fetched_at"), F.col("timestamp"))
    late = F.unix_micros("fetched_at") - F.unix_micros("timestamp") > lookback_seconds * 1_000_000
    return rows.where(late).select(
        "landing_id", "data_source", normalize_pair(F.col("currency_pair")).alias("currency_pair"),
        "timestamp", "fetched_at", delay.alias("delay_seconds"))


def revised_observations(landing: DataFrame) -> DataFrame:
    """Valid observations landed with two or more distinct closes (copies change no count)."""
    rows = (validated_rows(landing).where(F.col("failure_reason").isNull())
            .withColumn("currency_pair", F.col("normalised_pair")))
    agg = rows.groupBy(*KEY).agg(
        F.count_distinct("close").alias("versions"),
        F.min_by(F.struct("close", "fetched_at"), F.struct("fetched_at", "landing_id")).alias("_f"),
        F.max_by(F.struct("close", "fetched_at"), F.struct("fetched_at", "landing_id")).alias("_l"))
    return agg.where(F.col("versions") >= 2).select(
        *KEY, "versions", F.col("_f.close").alias("first_close"), F.col("_l.close").alias("last_close"),
        F.col("_f.fetched_at").alias("first_fetched_at"), F.col("_l.fetched_at").alias("last_fetched_at"),
        (F.col("_l.close") - F.col("_f.close")).alias("change"))


def rejection_summary(landing: DataFrame) -> DataFrame:
    """Rows each source loses to each rule, and their share of the source's rows."""
    from pyspark.sql import Window
    counts = validated(landing).groupBy("data_source", "failure_reason").agg(
        F.count(F.lit(1)).alias("rejected_rows"))
    per_source = Window.partitionBy("data_source")
    out = counts.withColumn("source_rows", F.sum("rejected_rows").over(per_source))
    return (out.where(F.col("failure_reason").isNotNull())
            .withColumn("rejected_share", F.col("rejected_rows") / F.col("source_rows"))
            .select("data_source", "failure_reason", "rejected_rows", "source_rows", "rejected_share"))


def distinct_observations_approx(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Landed rows and an HLL++ estimate of distinct ``(pair, timestamp)`` per source."""
    rows = (landing.withColumn("_pair", normalize_pair(F.col("currency_pair")))
            .where(F.col("_pair").isNotNull() & F.col("timestamp").isNotNull()))
    return rows.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.approx_count_distinct(F.struct("_pair", "timestamp"), rsd).alias("approx_observations"))

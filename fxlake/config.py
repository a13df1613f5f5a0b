"""Session settings and output locations shared by every job."""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = _dt.timezone.utc

# A broadcast side may hold at most this many rows, and at most this many bytes
# at its schema's nominal row width (see ``broadcast_rows``).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Nominal bytes per value by type name (Spark's default sizes); other types count 100.
_NOMINAL_WIDTH = {
    "string": 20, "binary": 20, "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
    "integer": 4, "float": 4, "date": 4, "short": 2, "byte": 1, "boolean": 1, "decimal": 16,
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: week, month and date edges are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def instant(value) -> _dt.datetime:
    """An aware UTC datetime from a datetime or ISO text such as '2026-09-01T00:00:00Z'."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    text = str(value).replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value):
    """A TIMESTAMP literal column for an instant."""
    moment = instant(value).astimezone(UTC)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs, staging tables and streaming checkpoints live below it so that a
    lost executor or a restarted driver finds them again.  The setting is read
    from the session; it is an error to run a job without one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/fxlake/{job}/{uuid.uuid4().hex}"


def broadcast_rows(df: DataFrame) -> int:
    """Rows of ``df`` that fit the broadcast byte limit at its schema's nominal row width.

    Widths are Spark's default sizes per type (a string counts 20 bytes, a
    nested value 100), plus 16 bytes of row overhead.
    """
    width = 16 + sum(_NOMINAL_WIDTH.get(f.dataType.typeName(), 100) for f in df.schema.fields)
    return max(1, min(BROADCAST_ROW_LIMIT, BROADCAST_BYTE_LIMIT // width))


def small_enough(df: DataFrame, limit: int | None = None) -> bool:
    """Whether ``df`` has at most ``limit`` rows (default: :func:`broadcast_rows`).

    Every task counts its own rows; for a table just read, Parquet footers suffice.
    """
    return df.count() <= (broadcast_rows(df) if limit is None else limit)


def maybe_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be within the limit.

    Larger inputs are returned as they are, so the planner falls back to a
    shuffle join.
    """
    return F.broadcast(df) if small_enough(df, limit) else df


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_steps = threading.local()


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared root and return the written table.

    Cuts lineage: every later branch reads the same rows, and a lost executor
    re-reads them instead of recomputing a nondeterministic plan.  The shuffle
    files behind the write go once it is done.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, job)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    if getattr(_steps, "written", None):
        _steps.written[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], job: str) -> DataFrame:
    """Write what ``build`` returns, then remove the tables that it materialized on the way there."""
    _steps.written = [*getattr(_steps, "written", []), []]
    try:
        result = build()
    finally:
        *_steps.written, made = _steps.written
    table = materialize(result, job)
    hadoop = table.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for path in made:
        folder = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(hadoop).delete(folder, True)
    return table

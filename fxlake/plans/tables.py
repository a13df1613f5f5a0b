"""Idempotent writes of the engine's own tables.

Plain Parquet has no transactions, so every step of a load is written so that
repeating it is harmless: outputs go to paths nobody is reading, a step whose
output already carries ``_SUCCESS`` is not redone, and quarantine appends skip
ids already present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fxlake import schemas


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    p, fs = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def write_once(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run already committed it; return the table.

    ``df`` must be deterministic, so a retried step writes the same rows.
    """
    spark = df.sparkSession
    if not committed(spark, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def rate_part(source: str = "data_source", moment: str = "timestamp") -> Column:
    """The partition of a rate: its source, as a checksum that is safe in a path, and its month if it has one."""
    crc = F.hex(F.crc32(F.encode(F.coalesce(F.col(source), F.lit("")), "UTF-8")))
    return F.concat(crc, F.lit("-"), F.coalesce(F.date_format(moment, "yyyyMM"), F.lit("none")))


def append_new(spark: SparkSession, rows: DataFrame, table_dir: str, key, schema,
               staging_dir: str | None = None, partition_by=()) -> DataFrame:
    """Append rows whose ``key`` is not yet in the table at ``table_dir``.

    The rows are first written to a staging folder (cutting their lineage, so
    the append cannot see a half-written table); only keys not yet present are
    appended, so replays add nothing.  Key columns are never NULL.  A
    partitioned table's partition columns belong to its key, and the presence
    check reads only the partitions that the new rows fall in.  Returns the
    staged rows: this run's entries, new or already present.
    """
    from fxlake.config import fresh_dir
    key = list(key)
    staging = staging_dir or fresh_dir(spark, "append-staging")
    staged = write_once(rows.dropDuplicates(key).select(*schema.fieldNames()), staging)
    existing = read_or_empty(spark, table_dir, schema).select(*key)
    for column in partition_by:
        existing = existing.where(F.col(column).isin([r[0] for r in staged.select(column).distinct().collect()]))
    new = staged.join(existing, key, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_dir)
    return staged


def append_quarantine(spark: SparkSession, rows: DataFrame, quarantine_dir: str,
                      staging_dir: str | None = None) -> DataFrame:
    """Append rejected rows to the quarantine table, skipping ids already quarantined.

    The table has the partitions of the rates, by source and month of the observation.
    """
    keyed = schemas.StructType([*schemas.QUARANTINE.fields, schemas.StructField("part", schemas.S, True)])
    return append_new(spark, rows.withColumn("part", rate_part("data_source", "source_timestamp")), quarantine_dir,
                      ["part", "quarantine_id"], keyed, staging_dir, ["part"]).drop("part")


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def committed_versions(spark: SparkSession, root: str, marker: str = "") -> list[int]:
    """Numbers ``n`` of the sub-folders ``v=<n>`` of ``root`` whose write committed, ascending.

    With ``marker``, the committed write is ``v=<n>/<marker>`` instead.
    """
    p, fs = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if committed(spark, "/".join(x for x in (root.rstrip("/"), name, marker) if x)):
                found.append(int(name[2:]))
    return sorted(found)


def version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:09d}"

"""Declared-schema readers for the engine's Parquet tables.

A folder of tables holds one ``<name>.parquet`` dataset per table.  Every read
uses the declared schema from :mod:`fxlake.schemas`, after checking that the
files really carry each declared column: Spark would otherwise fill a missing
column with NULLs and quietly change every count downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from fxlake import schemas
from fxlake.config import use_utc


class MissingColumnError(ValueError):
    """A table lacks a column its declared schema requires."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Column names found at a path, keyed by (path, modification time): a table that
# is rewritten gets a new time and is probed again.
_PROBED: dict = {}


def _columns_at(spark: SparkSession, path: str) -> set:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = (path, fs.getFileStatus(p).getModificationTime()) if fs.exists(p) else None
    if key is None or key not in _PROBED:
        try:
            names = {f.name for f in spark.read.parquet(path).schema.fields}
        except AnalysisException as err:
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            # A committed write of no rows leaves a folder without data files:
            # an empty table, with no columns to contradict the declared ones.
            names = None
        if key is None:
            return names
        _PROBED[key] = names
    return _PROBED[key]


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if a declared column is absent."""
    use_utc(spark)
    present = _columns_at(spark, path)
    if present is None:
        return spark.createDataFrame([], schema)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), schemas.TABLES[name])


class Tables:
    """The engine's input tables below one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

"""Writing job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.config import fresh_dir


def write_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet to a path nobody is reading and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_written(df.sparkSession, path, df)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by :func:`write_table` back in ``like``'s column order and types."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or fresh_dir(spark, job)

"""Declared-schema reads: a table missing a declared column fails instead of reading NULLs."""

from __future__ import annotations

import tempfile

import pytest

from fxlake.sources.tables import MissingColumnError, read_table
from tests.conftest import tables_dir


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    rates = read_table(spark, tables_dir("sf0.001"), "stored_rates")
    rates.drop("provider_payload_hash").write.parquet(f"{folder}/stored_rates.parquet")
    with pytest.raises(MissingColumnError):
        read_table(spark, folder, "stored_rates")


def test_declared_types(spark):
    rates = read_table(spark, tables_dir("sf0.001"), "stored_rates")
    types = {f.name: f.dataType.simpleString() for f in rates.schema.fields}
    assert types["timestamp"] == "timestamp" and types["close"] == "double" and types["ingested_at"] == "timestamp"
    assert rates.count() == spark.read.parquet(f"{tables_dir('sf0.001')}/stored_rates.parquet").count()

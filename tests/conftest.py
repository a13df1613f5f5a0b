"""Shared fixtures: a local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FX_TABLES = ["stored_rates", "rate_landing", "fetch_attempts", "fetch_requests", "provider_registry",
             "ingestion_watermarks", "sealed_roots", "fallback_rates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fxlake-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("fxlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FX_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_path}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = row[i]
        out.append((v is None, "" if v is None else (str(v) if not isinstance(v, (int, float)) else v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, key, tol: float = 1e-9):
    """Spark result equals the DuckDB reference: same columns, rows (by key) and values."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    idx = [cols.index(k) for k in key]
    got.sort(key=lambda r: _sort_key(r, idx))
    want.sort(key=lambda r: _sort_key(r, idx))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, tol), f"column {c}: {a!r} != {b!r} in row {g}"


def same_rows(a, b) -> bool:
    """Two collected results hold the same rows, in any order (NULLs allowed)."""
    return sorted(map(repr, a)) == sorted(map(repr, b))

"""Merkle roots on the eleven-row sample, tamper detection and the skew-safe numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators import lineage
from tests.fixtures import SAMPLE, sample_rates

ROOTS = {
    1: "79a35299fb1d50a847e8043ace5f2e6161ef5635030bfec37455265f414ea947",
    2: "09250708ba6ccc1a65a7b5e10b4f02d801dfffb9f466d05274029d7529ac7eb0",
    3: "2596a7cd6c364031a181b2411b864b3b23dea10738c14285c1b6750e71a34539",
    11: "7f0540ca0da5229fbde6ff316f760dda00f075abae8b217e03910c9bdfd8442a",
}
TAMPERED = "6ab2e8c555e842c94e7f202ea12de224a914b4601a7034080766f3f63d62ad9b"


def test_first_leaf_text(spark):
    leaves = lineage.leaf_hashes(sample_rates(spark, SAMPLE[:1])).collect()
    assert leaves[0]["leaf_text"] == "2026-08-04|EUR|USD|1.1562000000|ECB_REFERENCE_RATE"


@pytest.mark.parametrize("n", sorted(ROOTS))
@pytest.mark.parametrize("chunk_rows", [1_000_000, 4])
def test_roots(spark, n, chunk_rows):
    row = lineage.merkle_roots(sample_rates(spark, SAMPLE[:n]), chunk_rows=chunk_rows).collect()
    assert len(row) == 1 and row[0]["leaf_count"] == n and row[0]["merkle_root"] == ROOTS[n]


def test_leaves_are_read_once_to_size_the_trees(spark):
    leaves = lineage.leaf_hashes(sample_rates(spark, SAMPLE)).select(*lineage.SERIES, "timestamp", "leaf_hash").coalesce(1)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    roots = lineage.tree_roots(leaves.mapInArrow(counted, leaves.schema), lineage.SERIES)
    assert read.value == len(SAMPLE)
    assert roots.first()["merkle_root"] == ROOTS[11]


def test_tamper_changes_root(spark):
    rows = [(d, c + 0.0001 if d == "2026-08-11" else c) for d, c in SAMPLE]
    assert lineage.merkle_roots(sample_rates(spark, rows)).first()["merkle_root"] == TAMPERED


def test_many_series_and_levels_match_a_plain_build(spark):
    import hashlib
    rows, want = [], {}
    for s in range(5):
        closes = [round(1 + 0.001 * ((i * 7 + s) % 13), 6) for i in range(1 + 137 * s)]
        pair = f"AA{chr(65 + s)}/USD"
        base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
        for i, c in enumerate(closes):
            rows.append(("ecb_via_frankfurter", pair, base + dt.timedelta(days=i), "reference_rate",
                         None, None, None, c, None, None, base, base))
        level = [hashlib.sha256(f"{(base + dt.timedelta(days=i)):%Y-%m-%d}|{pair[:3]}|USD|{c:.10f}|"
                                f"ECB_REFERENCE_RATE".encode()).hexdigest() for i, c in enumerate(closes)]
        while len(level) > 1:
            level = [hashlib.sha256(f"{level[i]}:{level[min(i + 1, len(level) - 1)]}".encode()).hexdigest()
                     for i in range(0, len(level), 2)]
        want[pair] = (len(closes), level[0])
    df = spark.createDataFrame(rows, schemas.STORED_RATES)
    for chunk in (1_000_000, 100):
        got = {r["currency_pair"]: (r["leaf_count"], r["merkle_root"])
               for r in lineage.merkle_roots(df, chunk_rows=chunk).collect()}
        assert got == want


def test_verify_statuses(spark):
    rates = sample_rates(spark).unionByName(sample_rates(spark, SAMPLE[:3], pair="GBP/USD"))
    # Sealed roots made up for the test: one right, one wrong, one for a series with no rows.
    sealed = spark.createDataFrame([
        ("b1", "ecb_via_frankfurter", "EUR/USD", 11, ROOTS[11], None),
        ("b1", "ecb_via_frankfurter", "GBP/USD", 3, "0" * 64, None),
        ("b1", "ecb_via_frankfurter", "CHF/USD", 2, "1" * 64, None),
    ], schemas.SEALED_ROOTS).withColumn("created_at", F.current_timestamp())
    rates = rates.unionByName(sample_rates(spark, SAMPLE[:2], pair="JPY/USD"))
    got = {r["currency_pair"]: r["status"] for r in lineage.verify_roots(rates, sealed).collect()}
    assert got == {"EUR/USD": "intact", "GBP/USD": "tampered", "CHF/USD": "missing", "JPY/USD": "unsealed"}

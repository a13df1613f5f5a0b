"""Validation rules fire in order; pair spellings are normalised first."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators import landing

TS = dt.datetime(2026, 8, 18, tzinfo=dt.timezone.utc)
# A good OHLC row and deliberately broken variants of it, made up for the test.
GOOD = dict(pair="EUR/USD", kind="ohlc", open=1.1, high=1.2, low=1.0, close=1.15, volume=None, ts=TS)

CASES = [
    ({"pair": "eurusd"}, None, "EUR/USD"),
    ({"pair": "eur-usd"}, None, "EUR/USD"),
    ({"pair": "EUR_USD"}, None, "EUR/USD"),
    ({"pair": "EUR/EUR"}, None, "EUR/EUR"),
    ({"open": 1.1, "high": 1.1, "low": 1.1, "close": 1.1}, None, "EUR/USD"),
    ({"volume": 0.0}, None, "EUR/USD"),
    ({"kind": "reference_rate", "high": 0.5}, None, "EUR/USD"),
    ({"pair": "EURO/USD"}, "invalid_pair", "EURO/USD"),
    ({"pair": "EUR USD"}, "invalid_pair", "EUR USD"),
    ({"pair": " EUR/USD"}, "invalid_pair", " EUR/USD"),
    ({"pair": None}, "invalid_pair", None),
    ({"pair": "EUR/USD\n"}, "invalid_pair", "EUR/USD\n"),
    ({"close": None}, "malformed_value", "EUR/USD"),
    ({"close": float("nan")}, "malformed_value", "EUR/USD"),
    ({"close": float("inf")}, "malformed_value", "EUR/USD"),
    ({"kind": "tick"}, "malformed_value", "EUR/USD"),
    ({"kind": "OHLC"}, "malformed_value", "EUR/USD"),
    ({"ts": None}, "malformed_value", "EUR/USD"),
    ({"close": 0.0}, "non_positive_close", "EUR/USD"),
    ({"open": None}, "ohlc_missing", "EUR/USD"),
    ({"low": 0.0}, "ohlc_non_positive", "EUR/USD"),
    ({"high": 1.12}, "high_inconsistent", "EUR/USD"),
    ({"low": 1.12}, "low_inconsistent", "EUR/USD"),
    ({"low": 1.3}, "high_inconsistent", "EUR/USD"),
    ({"volume": -1.0}, "negative_volume", "EUR/USD"),
]


@pytest.fixture(scope="module")
def results(spark):
    rows = []
    for i, (change, _, _) in enumerate(CASES):
        r = {**GOOD, **change}
        rows.append((i, "run", TS, "good", r["pair"], r["ts"], r["kind"], r["open"], r["high"], r["low"],
                     r["close"], r["volume"]))
    df = spark.createDataFrame(rows, schemas.RATE_LANDING)
    return {r["landing_id"]: r for r in landing.validate_rates(df.unionByName(df)).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule(results, i):
    _, reason, pair = CASES[i]
    assert results[i]["failure_reason"] == reason
    assert results[i]["normalised_pair"] == pair


def test_normalising_twice_changes_nothing(spark):
    from fxlake.functions.pairs import normalize_pair
    df = spark.createDataFrame([("eurusd",), ("eur-usd",), (" EUR/USD",), ("abcdefg",), (None,)], "p string")
    once = df.select(normalize_pair(F.col("p")).alias("p"))
    twice = once.select(normalize_pair(F.col("p")).alias("p"))
    assert once.collect() == twice.collect()


def test_quarantine_ids_are_stable_and_rows_complete(spark, results):
    rows = []
    for i, (change, _, _) in enumerate(CASES):
        r = {**GOOD, **change}
        rows.append((i, "run", TS, "good", r["pair"], r["ts"], r["kind"], r["open"], r["high"], r["low"],
                     r["close"], r["volume"]))
    df = spark.createDataFrame(rows, schemas.RATE_LANDING)
    a = landing.quarantine_rows(df, "2026-09-01T00:00:00Z").collect()
    b = landing.quarantine_rows(df.unionByName(df), "2026-09-01T00:00:00Z").collect()
    assert sorted(r["quarantine_id"] for r in a) == sorted(r["quarantine_id"] for r in b)
    rejected = sum(1 for _, reason, _ in CASES if reason)
    assert len(a) == rejected
    assert all('"volume":' in r["payload"] for r in a)

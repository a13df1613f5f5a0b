"""Validation outcomes as a table: each row names what is wrong with it, and the first fault counts."""

from __future__ import annotations

import datetime as dt

from fxlake import schemas
from fxlake.operators import landing

TS = dt.datetime(2026, 8, 18, tzinfo=dt.timezone.utc)
NAN, INF = float("nan"), float("inf")

# Made up for the test: pair, time, kind, open, high, low, close, volume -> normalised pair, reason.
CASES = [
    (("EUR/USD", TS, "ohlc", 1.1, 1.2, 1.0, 1.1, None), "EUR/USD", None),
    (("eurusd", TS, "reference_rate", None, None, None, 1.1, None), "EUR/USD", None),
    (("eur-usd", TS, "reference_rate", None, None, None, 1.1, 0.0), "EUR/USD", None),
    ((" EUR/USD", TS, "ohlc", 1.1, 1.2, 1.0, 1.1, None), " EUR/USD", "invalid_pair"),
    (("EUR/USD\n", None, "ohlc", 1.1, 1.2, 1.0, 1.1, None), "EUR/USD\n", "invalid_pair"),
    ((None, TS, "ohlc", 1.1, 1.2, 1.0, 1.1, None), None, "invalid_pair"),
    (("EUR/USD", None, "ohlc", 1.1, 1.2, 1.0, -1.0, None), "EUR/USD", "malformed_value"),
    (("EUR/USD", TS, "OHLC", 1.1, 1.2, 1.0, 1.1, None), "EUR/USD", "malformed_value"),
    (("EUR/USD", TS, "ohlc", NAN, 1.2, 1.0, 1.1, None), "EUR/USD", "malformed_value"),
    (("EUR/USD", TS, "reference_rate", None, None, None, INF, None), "EUR/USD", "malformed_value"),
    (("EUR/USD", TS, "ohlc", None, 1.2, 1.0, 0.0, -1.0), "EUR/USD", "non_positive_close"),
    (("EUR/USD", TS, "ohlc", None, 1.2, 0.0, 1.1, None), "EUR/USD", "ohlc_missing"),
    (("EUR/USD", TS, "ohlc", 1.1, 1.0, 0.0, 1.1, None), "EUR/USD", "ohlc_non_positive"),
    (("EUR/USD", TS, "ohlc", 1.1, 1.0, 1.15, 1.1, None), "EUR/USD", "high_inconsistent"),
    (("EUR/USD", TS, "ohlc", 1.1, 1.2, 1.15, 1.1, -1.0), "EUR/USD", "low_inconsistent"),
    (("EUR/USD", TS, "ohlc", 1.1, 1.2, 1.0, 1.1, -1.0), "EUR/USD", "negative_volume"),
]


def test_first_fault_counts(spark):
    df = spark.createDataFrame([(i, "run", TS, "src", *case) for i, (case, _, _) in enumerate(CASES)], schemas.RATE_LANDING)
    got = {r["landing_id"]: (r["normalised_pair"], r["failure_reason"]) for r in landing.validate_rates(df).collect()}
    assert got == {i: (pair, reason) for i, (_, pair, reason) in enumerate(CASES)}

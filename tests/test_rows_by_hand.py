"""Hand-worked cases of the operators that pick, check or combine single rows; each case hangs on one rule."""

from __future__ import annotations

import datetime as dt

from fxlake import schemas
from fxlake.operators import incremental, landing, quality, returns
from fxlake.plans.dashboard import with_fallback_rows


def day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def _landed(spark, *rows):
    """Landings (id, fetched_at, pair, timestamp) of source ``s``; a fifth value changes columns of a valid bar."""
    bar = {"source_kind": "ohlc", "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": None}
    full = [{"landing_id": i, "run_id": "r", "fetched_at": at, "data_source": "s", "currency_pair": pair, "timestamp": t,
             **bar, **(more[0] if more else {})} for i, at, pair, t, *more in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.RATE_LANDING) for r in full], schemas.RATE_LANDING)


def test_broken_rules_of_the_stored_table(spark):
    rows = _landed(
        spark, (1, day(9), "A/B", day(1)), (1, day(9), "A/B", day(1)),  # one landing written twice is no duplicate key
        (2, day(9), "A/B", day(2)), (3, day(9), "A/B", day(2)),
        (4, day(9), "A/B", None), (5, day(9), "A/B", None),  # keys with NULL are never duplicates
        (6, day(9), "A/B", day(3), {"source_kind": "tick", "open": None}),
        (7, day(9), "A/B", day(4), {"source_kind": "reference_rate", "open": None, "close": 0.0}),
        (8, day(9), "A/B", day(5), {"high": None, "volume": -1.0}), (9, day(9), "A/B", day(6), {"close": float("nan")}),
        (10, day(9), "A/B", day(7), {"close": None, "volume": 0.0}))
    got = {tuple(r) for r in quality.constraint_violations(rows).collect()}
    assert got == {(2, "duplicate_key"), (3, "duplicate_key"), (4, "not_null"), (5, "not_null"), (6, "kind_domain"), (7, "close_positive"),
                   (8, "ohlc_contract"), (8, "volume_nonnegative"), (9, "close_positive"), (10, "not_null")}


def test_last_arrival_wins_valid_or_not(spark):
    rows = _landed(
        spark, (1, day(9), "eurusd", day(1)), (2, day(8), "EUR/USD", day(1), {"close": 2.0}),  # fetched earlier, landed later
        (3, day(7), "EUR/USD", day(2)), (4, day(7), "EUR-USD", day(2), {"close": -1.0}),  # a tie goes to the later landing
        (5, day(9), None, day(1)), (6, day(9), "EUR/USD", None))
    got = {(r["currency_pair"], r["timestamp"], r["landing_id"], r["close"]) for r in landing.latest_versions(rows).collect()}
    assert got == {("EUR/USD", day(1), 1, 1.0), ("EUR/USD", day(2), 4, -1.0)}


def test_latest_and_recent_rates(spark):
    rates = _landed(spark, (1, day(9), "A/B", day(3), {"close": 3.0}), (2, day(9), "A/B", day(4, 1), {"close": 0.0}),
                    (3, day(9), "C/D", day(2, 23)), (4, day(9), "C/D", day(1)))
    assert {(r["currency_pair"], r["timestamp"], r["close"]) for r in returns.latest_rates(rates).collect()} == {
        ("A/B", day(4, 1), 0.0), ("C/D", day(2, 23), 1.0)}
    # Two days before the date of the instant, from midnight on, whatever its hour.
    recent = lambda **more: {r["landing_id"] for r in returns.recent_series(rates, "2026-01-05T18:00:00Z", 2, **more).collect()}
    assert recent() == {1} and recent(pairs=["C/D"]) == set()
    assert {r["landing_id"] for r in returns.recent_series(rates, "2026-01-04T00:00:00Z", 2).collect()} == {1, 3}


def test_fallback_only_for_pairs_without_live_rows(spark):
    rows = lambda *r: spark.createDataFrame(r, "currency_pair string, timestamp timestamp, close double")
    got = with_fallback_rows(rows(("A/B", day(1), 1.0)), rows(("A/B", day(2), 2.0), ("C/D", day(1), 3.0)))
    assert {tuple(r) for r in got.collect()} == {("A/B", day(1), 1.0, False), ("C/D", day(1), 3.0, True)}


def test_extraction_starts_before_the_cursor(spark):
    stored = _landed(spark, (1, day(9), "A/B", day(5)), (2, day(9), "C/D", day(6)))
    cursors = spark.createDataFrame([("s", "A/B", day(4), "r", day(9)), ("s", "E/F", day(8), None, day(9))], schemas.INGESTION_WATERMARKS)
    got = {tuple(r)[1:] for r in incremental.plan_extraction(stored, cursors, 3 * 86_400).collect()}
    assert got == {("A/B", day(4), day(1)), ("C/D", None, None), ("E/F", day(8), day(5))}

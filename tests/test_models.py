"""Features, forecasts, backtests, correlations and payload fields against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from fxlake.operators import correlations, features, payloads, risk
from fxlake.plans import models
from fxlake.sources.tables import read_table
from tests.conftest import tables_dir


def _series(spark, path, keys=("data_source", "currency_pair")):
    found = defaultdict(list)
    for r in read_table(spark, path, "stored_rates").orderBy("timestamp").collect():
        found[tuple(r[k] for k in keys)].append(r)
    return found


def _near(a, b, tol=1e-7):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=1e-10))


@pytest.mark.parametrize("chunk_rows", [1_000_000, 40])
def test_features_need_no_later_rows(spark, chunk_rows):
    path, seen = tables_dir("sf0.001"), 0
    got = {(r["data_source"], r["currency_pair"], r["timestamp"]): r
           for r in features.decision_features(read_table(spark, path, "stored_rates"), chunk_rows).collect()}
    for key, rows in _series(spark, path).items():
        moves = [None] + [b["close"] / a["close"] - 1 for a, b in zip(rows, rows[1:])]
        for i, r in enumerate(rows):
            g = got.pop((*key, r["timestamp"]))
            last = [m for m in moves[max(0, i - 29):i + 1] if m is not None]
            surprise = (moves[i] - statistics.mean(moves[i - 30:i])) / statistics.stdev(moves[i - 30:i]) if i > 30 else None
            gap = int((r["timestamp"] - rows[i - 1]["timestamp"]).total_seconds()) if i else None
            assert _near(g["daily_return"], moves[i]) and g["gap_seconds"] == gap
            assert _near(g["momentum_30"], r["close"] / rows[i - 30]["close"] - 1 if i >= 30 else None)
            assert _near(g["volatility_30"], statistics.stdev(last) if len(last) > 1 else None)
            assert _near(g["surprise"], surprise) and g["is_anomaly"] == (surprise is not None and abs(surprise) > 4)
            seen += surprise is not None
    assert seen and not got


def test_surprise_needs_varied_finite_returns(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    closes = {"flat": [1.0] * 32 + [2.0], "zero": [1.0, 1.1] * 10 + [0.0] + [1.0, 1.1] * 10}
    rates = spark.createDataFrame([("s", pair, start + dt.timedelta(days=i), c) for pair, cs in closes.items() for i, c in enumerate(cs)],
                                  "data_source string, currency_pair string, timestamp timestamp, close double")
    rows = features.decision_features(rates).collect()
    assert len(rows) == 74 and all(r["surprise"] is None and r["is_anomaly"] is False for r in rows)
    assert {r["momentum_30"] for r in rows if r["currency_pair"] == "flat"} == {None, 0.0, 1.0}
    assert features.explained_move_forecast(rates, start).count() == 0


def test_forecast_beats_the_mean_and_adds_up(spark):
    rows = models.explained_move_forecast(spark, tables_dir("sf0.01")).collect()
    error = sum(abs(r["prediction"] - r["actual"]) for r in rows)
    assert rows and error <= 0.95 * sum(abs(r["baseline"] - r["actual"]) for r in rows)
    for r in rows:
        assert _near(r["prediction"], r["expected_value"] + r["return_effect"] + r["momentum_effect"] + r["volatility_effect"])
    moves = {(m["data_source"], m["currency_pair"], m["timestamp"]): m
             for m in features.next_moves(read_table(spark, tables_dir("sf0.01"), "stored_rates")).collect()}
    first, split = rows[0], dt.datetime.fromisoformat(models.FORECAST_FROM).replace(tzinfo=None)
    assert _near(first["baseline"], statistics.mean(m["actual"] for m in moves.values() if m["next_timestamp"] < split))
    assert len(rows) == sum(m["timestamp"] >= split for m in moves.values())


@pytest.mark.parametrize("chunk_rows", [1_000_000, 40])
def test_backtested_bands(spark, chunk_rows):
    path, want = tables_dir("sf0.001"), {}
    for key, rows in _series(spark, path).items():
        closes = [r["close"] for r in rows]
        logs, tests = [math.log(b / a) for a, b in zip(closes, closes[1:])], []
        for i in range(4, len(closes) - 30):
            mu, reach = statistics.mean(logs[:i]), math.sqrt(30) * statistics.stdev(logs[:i]) * 1.6448536
            low, high = (closes[i] * math.exp(30 * mu + side * reach) for side in (-1, 1))
            tests.append((closes[i + 30] < low, closes[i + 30] > high, (high - low) / closes[i]))
        if tests:
            below, above, widths = zip(*tests)
            want[key] = len(tests), sum(below), sum(above), 1 - (sum(below) + sum(above)) / len(tests), statistics.mean(widths)
    got = risk.scenario_backtest(read_table(spark, path, "stored_rates"), chunk_rows=chunk_rows).collect()
    assert want and {tuple(r[:2]) for r in got} == set(want)
    assert all(_near(a, b) for r in got for a, b in zip(r[2:], want[tuple(r[:2])]))


@pytest.mark.parametrize("block_series", [64, 2])
def test_correlations(spark, block_series):
    path, moves, want = tables_dir("sf0.01"), {}, {}
    for key, rows in _series(spark, path, ("data_source", "source_kind", "currency_pair")).items():
        days = {r["timestamp"].date(): r["close"] for r in rows}
        moves[key] = {d: days[d] / days[c] - 1 for c, d in zip(sorted(days), sorted(days)[1:])}
    for a in moves:
        for b in moves:
            common = sorted(moves[a].keys() & moves[b].keys())
            if a[:2] == b[:2] and a[2] < b[2] and len(common) >= 30:
                want[*a, b[2]] = len(common), np.corrcoef([moves[a][d] for d in common], [moves[b][d] for d in common])[0, 1]
    got = correlations.return_correlations(read_table(spark, path, "stored_rates"), block_series=block_series).collect()
    assert want and len(got) == len(want)
    assert all(r["common_days"] == want[tuple(r[:4])][0] and _near(r["correlation"], want[tuple(r[:4])][1]) for r in got)


def test_correlation_with_a_constant_series(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rates = spark.createDataFrame(
        [("s", pair, start + dt.timedelta(days=i), "reference_rate", None, None, None, close(i), None)
         for pair, close in {"A/B": lambda i: 2.0, "B/C": lambda i: 1.0 + i % 3, "C/D": lambda i: 2.0 + 2 * (i % 3)}.items() for i in range(31)],
        "data_source string, currency_pair string, timestamp timestamp, source_kind string, open double, high double, low double, "
        "close double, volume double")
    got = {(r["pair_a"], r["pair_b"]): (r["common_days"], r["correlation"]) for r in correlations.return_correlations(rates).collect()}
    assert got.pop(("B/C", "C/D")) == (30, pytest.approx(1.0))
    assert got == {("A/B", "B/C"): (30, None), ("A/B", "C/D"): (30, None)}
    assert correlations.return_correlations(rates.limit(0)).count() == 0
    assert correlations.return_correlations(rates.where("currency_pair = 'A/B'")).count() == 0


def _fields(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    for name, part in value.items() if isinstance(value, dict) else ():
        yield from _fields(part, f"{path}.{'*' if re.fullmatch('[0-9]{4}-[0-9]{2}-[0-9]{2}|[A-Z]{3}', name) else name}")
    for part in value if isinstance(value, list) else ():
        yield from _fields(part, f"{path}[]")


def test_fields_of_responses(spark):
    rows = [r for r in read_table(spark, tables_dir("sf0.001"), "fetch_attempts").collect()]
    # Made up: repeated and odd names, a path written in two ways, text after the JSON.
    bodies = ['{"a":1,"a":"x","USD":{"2026-01-01":[[null],true]},"usd\\n":{}}', '{"a.b":1,"a":{"b":2.5}}', "{} x", "3", "[]", ""]
    made = spark.createDataFrame([(-i, "made up", None, b, rows[0]["fetched_at"]) for i, b in enumerate(bodies, 1)],
                                 "attempt_id long, data_source string, error string, body string, fetched_at timestamp")
    attempts = read_table(spark, tables_dir("sf0.001"), "fetch_attempts").select(*made.columns).unionByName(made)
    seen, total = defaultdict(dict), defaultdict(set)
    for r in attempts.collect():
        try:
            fields = set(_fields(json.loads(r["body"]))) if r["error"] is None else set()
        except ValueError:
            continue
        for field in fields:
            seen[r["data_source"], *field][r["attempt_id"]] = r["fetched_at"]
            total[r["data_source"]].add(r["attempt_id"])
    want = {(*k, len(v), len(v) / len(total[k[0]]), min(v.values()), max(v.values())) for k, v in seen.items()}
    assert {tuple(r) for r in payloads.payload_drift(attempts).collect()} == want

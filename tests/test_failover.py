"""Failover over tables: the priority order, the capability gate and the failure trail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StringType, StructField, StructType

from fxlake import schemas
from fxlake.operators import failover as fo
from fxlake.sources import providers

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 18, tzinfo=UTC)
GOOD_BODY = ('{"Time Series FX (Daily)":{"2026-08-18":{"1. open":"1.1","2. high":"1.2","3. low":"1.0",'
             '"4. close":"1.15"}}}')
RATE_BODY = '[{"date":"2026-08-18","base":"EUR","quote":"USD","rate":1.15}]'


def _setup(spark, providers_in_order, require_ohlc, attempts):
    """Stub providers, made up for the test: 'failing' errors, 'good' serves OHLC, 'rate_only' rates."""
    caps = {"failing": True, "good": True, "rate_only": False, "empty": True}
    registry = spark.createDataFrame(
        [(p, i + 1, caps[p], False, True, "daily", False) for i, p in enumerate(providers_in_order)],
        schemas.PROVIDER_REGISTRY)
    requests = spark.createDataFrame([(1, "run", "EUR", "USD", None, require_ohlc, T0)], schemas.FETCH_REQUESTS)
    rows = []
    for n, (source, attempt, outcome) in enumerate(attempts):
        err = "simulated outage" if outcome == "error" else None
        body = {"error": None, "ohlc": GOOD_BODY, "rate": RATE_BODY, "empty": '{"Time Series FX (Daily)":{}}'}[outcome]
        # stub sources parse like real ones: map them onto a real source's parser
        real = {"good": "alpha_vantage", "failing": "alpha_vantage", "empty": "alpha_vantage",
                "rate_only": "ecb_via_frankfurter"}[source]
        rows.append((n, "run", 1, real, attempt, "EUR", "USD", None, T0 + dt.timedelta(seconds=n), 5, err, body,
                     source))
    with_stub = StructType([*schemas.FETCH_ATTEMPTS.fields, StructField("stub", StringType())])
    att = spark.createDataFrame(rows, with_stub)
    parsed = providers.parsed_attempts(att.drop("stub")).join(att.select("attempt_id", "stub"), "attempt_id")
    parsed = parsed.drop("data_source").withColumnRenamed("stub", "data_source")
    eligible = fo.eligible_providers(requests, registry)
    considered = fo.considered_attempts(eligible, parsed, 3)
    return requests, eligible, considered


def _run(spark, providers_in_order, require_ohlc, attempts):
    requests, eligible, considered = _setup(spark, providers_in_order, require_ohlc, attempts)
    res = fo.resolve_failover(requests, eligible, considered).first()
    trail = fo.failure_trail(requests, eligible, considered).first()
    return res, trail


def test_failover_selects_next_provider(spark):
    res, trail = _run(spark, ["failing", "good"], True, [("failing", 1, "error"), ("good", 1, "ohlc")])
    assert (res["status"], res["data_source"]) == ("ok", "good")
    assert trail["failures"] == ["failing: attempt 1: simulated outage"] and trail["error"] is None


def test_capability_gate(spark):
    res, trail = _run(spark, ["rate_only"], True, [("rate_only", 1, "rate")])
    assert res["status"] == "no_eligible_provider" and res["data_source"] is None
    assert trail["error"] == fo.NO_PROVIDER and trail["failures"] == []


def test_three_attempts_then_next(spark):
    res, trail = _run(spark, ["failing", "good"], True,
                      [("failing", 1, "error"), ("failing", 2, "error"), ("failing", 3, "error"),
                       ("good", 1, "ohlc")])
    assert res["data_source"] == "good" and len(trail["failures"]) == 3


def test_all_failed_skips_incapable_provider(spark):
    res, trail = _run(spark, ["failing", "rate_only"], True, [("failing", 1, "error"), ("rate_only", 1, "rate")])
    assert res["status"] == "all_failed"
    assert trail["error"] == fo.ALL_FAILED + "failing: attempt 1: simulated outage"


def test_rate_only_serves_when_ohlc_not_required(spark):
    res, trail = _run(spark, ["failing", "rate_only"], False, [("failing", 1, "error"), ("rate_only", 1, "rate")])
    assert (res["status"], res["data_source"]) == ("ok", "rate_only") and len(trail["failures"]) == 1


def test_empty_response_is_a_failure(spark):
    res, trail = _run(spark, ["empty", "good"], True, [("empty", 1, "empty"), ("good", 1, "ohlc")])
    assert res["data_source"] == "good" and trail["failures"] == ["empty: attempt 1: no_series"]


def test_late_attempts_and_lower_priority_do_not_win(spark):
    res, _ = _run(spark, ["failing", "good"], True,
                  [("good", 1, "ohlc"), ("failing", 1, "error"), ("failing", 2, "ohlc"), ("good", 4, "ohlc")])
    assert (res["data_source"], res["attempt"]) == ("failing", 2)


def test_volume_and_history_requirements(spark):
    registry = spark.createDataFrame([
        ("alpha_vantage", 1, True, False, True, "daily", True),
        ("twelve_data", 2, True, True, True, "configurable", True),
        ("exchange_rate_api", 3, False, False, False, "latest_reference_rate", True),
        ("ecb_via_frankfurter", 4, False, False, True, "daily_reference_rate", False)], schemas.PROVIDER_REGISTRY)
    requests = spark.createDataFrame(
        [(1, False, False, False), (2, True, False, False), (3, False, True, False), (4, False, False, True),
         (5, True, True, True)],
        "request_id bigint, require_ohlc boolean, require_volume boolean, require_historical boolean")
    got = {}
    for r in fo.eligible_providers(requests, registry).collect():
        got.setdefault(r["request_id"], []).append(r["data_source"])
    assert sorted(got[1]) == sorted(["alpha_vantage", "twelve_data", "exchange_rate_api", "ecb_via_frankfurter"])
    assert sorted(got[2]) == ["alpha_vantage", "twelve_data"]
    assert got[3] == ["twelve_data"] and got[5] == ["twelve_data"]
    assert sorted(got[4]) == ["alpha_vantage", "ecb_via_frankfurter", "twelve_data"]

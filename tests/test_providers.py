"""Provider bodies parse into canonical rows; bad bodies are classified, never fatal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators import quality
from fxlake.sources import providers

UTC = dt.timezone.utc
FETCHED = dt.datetime(2026, 8, 18, 6, 0, tzinfo=UTC)

# Response bodies shaped like the providers' (made up for the test).
AV_OK = ('{"Time Series FX (Daily)":{"2026-08-18":{"1. open":"1.1","2. high":"1.2","3. low":"1.0",'
         '"4. close":"1.15"},"2026-08-17":{"1. open":"N/A","2. high":"1.2","3. low":"1.0","4. close":"1,2"}}}')
TD_OK = ('{"values":[{"datetime":"2026-08-18","open":"1.1","high":"1.2","low":"1.0","close":"1.15",'
         '"volume":""},{"datetime":"2026-08-18 04:00:00+02:00","open":"1.1","high":"1.2","low":"1.0",'
         '"close":"1.15","volume":"0"}]}')
ERA_OK = '{"time_last_update_unix":1787011200,"conversion_rates":{"USD":1.15,"GBP":0.86}}'
ERA_NO_EPOCH = '{"conversion_rates":{"USD":1.15}}'
ECB_OK = ('[{"date":"2026-08-18","base":"EUR","quote":"USD","rate":1.1576},'
          '{"date":"2026-08-18","base":"EUR","quote":"GBP","rate":0.86}]')

CASES = [
    # id, source, body, error, quote, expected outcome, parsed rows
    (1, "alpha_vantage", AV_OK, None, "usd", None, 2),
    (2, "alpha_vantage", '{"Note":"rate limit"}', None, "USD", "no_series", 0),
    (3, "twelve_data", TD_OK, None, "USD", None, 2),
    (4, "twelve_data", '{"values":[]}', None, "USD", "no_values", 0),
    (5, "exchange_rate_api", ERA_OK, None, "USD", None, 1),
    (6, "exchange_rate_api", ERA_NO_EPOCH, None, "USD", None, 1),
    (7, "exchange_rate_api", '{"conversion_rates":{"GBP":0.86}}', None, "USD", "no_quote", 0),
    (8, "ecb_via_frankfurter", ECB_OK, None, "USD", None, 1),
    (9, "ecb_via_frankfurter", '{"date":"2026-08-18","quote":"USD","rate":1.1576}', None, "USD",
     "wrong_shape", 0),
    (10, "ecb_via_frankfurter", "[]", None, "USD", "no_rows", 0),
    (11, "twelve_data", "{oops", None, "USD", "invalid_json", 0),
    (12, "twelve_data", None, "Timeout: read timed out after 15s", "USD", "Timeout: read timed out after 15s", 0),
    (13, "alpha_vantage", '{"Time Series FX (Daily)":{"2026-08-18":{"1. open":"1.1"', None, "USD",
     "invalid_json", 0),
    # Bodies with one fault of their own: a repeated key, trailing text, stray brackets, entries of the wrong shape.
    (14, "exchange_rate_api", '{"result":"ok","result":"ok","conversion_rates":{"USD":1.15}}', None, "USD", None, 1),
    (15, "exchange_rate_api", '{"conversion_rates":{"USD":1.15}}<html>', None, "USD", "invalid_json", 0),
    (16, "exchange_rate_api", '{"conversion_rates":{"USD":1.15}}]', None, "USD", "invalid_json", 0),
    (17, "exchange_rate_api", '{"conversion_rates":{"USD":1.15}}}', None, "USD", "invalid_json", 0),
    (18, "alpha_vantage", AV_OK.replace('"2026-08-17":', '"2026-08-16":"N/A","2026-08-17":'), None, "USD", None, 3),
    (19, "ecb_via_frankfurter", ECB_OK[:-1] + ',"x"]', None, "USD", None, 1),
    (20, "twelve_data", TD_OK.replace('"values":[', '"values":["x",'), None, "USD", None, 3),
]


def _attempts(spark, cases=CASES, since=None):
    rows = [(i, "run-1", 100 + i, src, 1, "eur", q, since, FETCHED, 10, err, body)
            for i, src, body, err, q, _, _ in cases]
    rows.append(rows[0])  # an attempt landed twice
    return spark.createDataFrame(rows, schemas.FETCH_ATTEMPTS)


def test_outcomes_and_counts(spark):
    got = {r["attempt_id"]: r for r in providers.classify_attempts(_attempts(spark)).collect()}
    assert len(got) == len(CASES)
    for i, _, _, _, _, outcome, n in CASES:
        assert got[i]["outcome"] == outcome, i
        assert got[i]["row_count"] == n, i


def test_canonical_rows(spark):
    rows = providers.canonical_rates(_attempts(spark)).collect()
    by = {(r["attempt_id"], r["position"]): r for r in rows}
    assert len(rows) == sum(n for *_, n in CASES)
    av = by[(1, 0)]
    assert av["currency_pair"] == "EUR/USD" and av["timestamp"] == dt.datetime(2026, 8, 18)
    assert (av["open"], av["high"], av["low"], av["close"], av["volume"]) == (1.1, 1.2, 1.0, 1.15, None)
    assert by[(1, 1)]["open"] is None and by[(1, 1)]["close"] is None
    assert by[(3, 0)]["volume"] is None and by[(3, 1)]["volume"] == 0.0
    assert by[(3, 1)]["timestamp"] == dt.datetime(2026, 8, 18, 2, 0)
    assert by[(5, 0)]["timestamp"] == dt.datetime(2026, 8, 18) and by[(5, 0)]["open"] is None
    assert by[(6, 0)]["timestamp"] == FETCHED.replace(tzinfo=None)
    ecb = by[(8, 0)]
    assert ecb["close"] == 1.1576 and ecb["source_kind"] == "reference_rate" and ecb["volume"] is None


def test_since_rules(spark):
    since = dt.datetime(2026, 8, 18, 10, 0, tzinfo=UTC)
    rows = providers.filter_since(_attempts(spark, CASES[:13], since=since)).collect()
    kept = {(r["attempt_id"], r["position"]) for r in rows}
    # Alpha Vantage compares instants (both rows are before 10:00); Twelve Data and ECB compare
    # dates; ExchangeRate-API is never bounded.
    assert kept == {(3, 0), (3, 1), (5, 0), (6, 0), (8, 0)}


def test_reference_rates_never_carry_ohlc(spark):
    rows = providers.canonical_rates(_attempts(spark)).where("source_kind = 'reference_rate'").collect()
    assert rows and all(r["open"] is None and r["high"] is None and r["low"] is None and r["volume"] is None
                        for r in rows)


def test_strict_mode_fails_a_response_with_an_invalid_row(spark):
    lax = {r["attempt_id"]: r["outcome"] for r in providers.classify_attempts(_attempts(spark)).collect()}
    strict = {r["attempt_id"]: r["outcome"] for r in providers.classify_attempts(_attempts(spark), strict=True).collect()}
    # attempt 1 has one valid and one malformed row
    assert lax[1] is None and strict[1] == "invalid_row: malformed_value"
    assert strict[3] is None and strict[5] is None


def test_twelve_data_times(spark):
    texts = {"2026-08-18T04:00:00": 4, "2026-08-18 04:00:00+0200": 2, "2026-08-18T04:00:00.000+02:00": 2,
             "2026-08-18 04:00:00Z": 4, "2026-08-18": 0, "2026-8-18T4": None, "soon": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", providers._datetime(F.col("t")).alias("at"))
    got = {r["t"]: r["at"] and r["at"].astimezone(UTC).hour for r in rows.collect()}
    assert got == texts


def test_repeated_date_key_counts_once(spark):
    """A body made up for the test: the key comes back with another close."""
    bar = '{"1. open":"1","2. high":"2","3. low":"1","4. close":"%s"}'
    body = '{"Time Series FX (Daily)":{"2026-08-03":%s,"2026-08-04":%s,"2026-08-03":%s}}' % (bar % "1.1", bar % "1.2", bar % "1.3")
    row = (1, "r", 1, "alpha_vantage", 1, "eur", "usd", None, dt.datetime(2026, 8, 5), 1, None, body)
    got = providers.parse_alpha_vantage(spark.createDataFrame([row], schemas.FETCH_ATTEMPTS)).orderBy("position").collect()
    assert [(r["position"], r["timestamp"].day, r["close"]) for r in got] == [(0, 3, 1.3), (1, 4, 1.2)]


def test_one_missing_time_is_no_repeated_one(spark):
    """Landings made up for the test: one series has one row without a time, the other two."""
    at = dt.datetime(2026, 8, 5)
    rows = [(i, "r", at, "s", pair, time, "reference_rate", None, None, None, 1.0, None)
            for i, (pair, time) in enumerate([("EUR/USD", None), ("EUR/USD", at), ("GBP/USD", None), ("GBP/USD", None)])]
    got = quality.series_checks(spark.createDataFrame(rows, schemas.RATE_LANDING)).collect()
    assert {r["currency_pair"]: (r["keys_unique"], r["timestamps_present"]) for r in got} == {"EUR/USD": (True, False), "GBP/USD": (False, False)}

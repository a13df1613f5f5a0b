"""Classification, winners and failure trails against a plain-Python version on the sf0.1 attempts."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from fxlake.plans import extraction
from fxlake.sources.tables import read_table
from tests.conftest import tables_dir
from tests.fixtures import first_fault

NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
UTC = dt.timezone.utc


def num(x):
    if x is None:
        return None
    s = x if isinstance(x, str) else json.dumps(x)
    return float(s) if NUM.match(s) else None


def day(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").replace(tzinfo=UTC) if isinstance(s, str) and len(s) == 10 else None
    except ValueError:
        return None


def moment(s):
    if not isinstance(s, str):
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S%z", "%Y-%m-%d %H:%M:%S"):
        try:
            t = dt.datetime.strptime(s.replace("+00:00", "+0000") if fmt.endswith("%z") else s, fmt)
            return t if t.tzinfo else t.replace(tzinfo=UTC)
        except ValueError:
            pass
    return day(s)


def parse(a):
    """(shape error, rows) of one attempt, rows as (timestamp, kind, open, high, low, close, volume).

    An ECB row also carries its index in the body's array (rows for other quotes are skipped but
    still counted); see :func:`positions`.
    """
    src, body, quote = a["data_source"], a["body"], a["quote"].upper()
    doc = json.loads(body)
    if src in ("alpha_vantage", "twelve_data"):
        name, empty, missing = {"alpha_vantage": ("Time Series FX (Daily)", {}, "no_series"),
                                "twelve_data": ("values", [], "no_values")}[src]
        found = doc.get(name) if isinstance(doc, dict) else None
        if type(found) is not type(empty) or found == empty:
            return missing, []
        if src == "alpha_vantage":
            bars = [(day(k), v, ("1. open", "2. high", "3. low", "4. close")) for k, v in found.items()]
        else:
            bars = [(moment(v.get("datetime")), v, ("open", "high", "low", "close", "volume")) for v in found]
        return None, [(ts, "ohlc", *([num(v.get(f)) for f in fields] + [None])[:5]) for ts, v, fields in bars]
    if src == "exchange_rate_api":
        rates = doc.get("conversion_rates") if isinstance(doc, dict) else None
        if not isinstance(rates, dict) or quote not in rates:
            return "no_quote", []
        epoch = num(doc.get("time_last_update_unix"))
        ts = a["fetched_at"] if not epoch else dt.datetime.fromtimestamp(epoch, UTC)
        return None, [(ts, "reference_rate", None, None, None, num(rates[quote]), None)]
    if not isinstance(doc, list):
        return "wrong_shape", []
    rows = [(day(v.get("date")), "reference_rate", None, None, None, num(v.get("rate")), None)
            for v in doc if isinstance(v, dict) and v.get("quote") == quote]
    return (None, rows) if rows else ("no_rows", [])


def positions(a):
    """Index of each parsed row within its body (ECB arrays also hold other quotes)."""
    if a["data_source"] != "ecb_via_frankfurter":
        return list(range(len(parse(a)[1])))
    quote = a["quote"].upper()
    return [i for i, v in enumerate(json.loads(a["body"])) if isinstance(v, dict) and v.get("quote") == quote]


def keeps(a, ts):
    since = a["since"]
    if since is None or a["data_source"] == "exchange_rate_api":
        return True
    if ts is None:
        return False
    if a["data_source"] == "alpha_vantage":
        return ts >= since
    return ts.astimezone(UTC).date() >= since.astimezone(UTC).date()


def outcome(a):
    if a["error"] is not None:
        return a["error"], 0
    try:
        shape, rows = parse(a)
    except (TypeError, ValueError):
        return "invalid_json", 0
    if shape:
        return shape, 0
    pair = f"{a['base'].upper()}/{a['quote'].upper()}"
    kept = [r for r in rows if keeps(a, r[0])]
    valid = [r for r in kept if first_fault(pair, r[0], *r[1:]) is None]
    if not kept:
        return "empty_response", 0
    return (None if valid else "no_valid_rows"), len(valid)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def truth(spark, request):
    path = tables_dir(request.param)
    attempts = {r["attempt_id"]: r.asDict() for r in read_table(spark, path, "fetch_attempts").collect()}
    for a in attempts.values():
        for k in ("since", "fetched_at"):
            if a[k] is not None:
                a[k] = a[k].replace(tzinfo=UTC)
        a["outcome"], a["valid"] = outcome(a)
    registry = {r["data_source"]: r for r in read_table(spark, path, "provider_registry").collect()}
    results = {}
    for req in read_table(spark, path, "fetch_requests").collect():
        eligible = {s: r["priority"] for s, r in registry.items() if not req["require_ohlc"] or r["supports_ohlc"]}
        tried = sorted((a for a in attempts.values() if a["request_id"] == req["request_id"]
                        and a["data_source"] in eligible and 1 <= a["attempt"] <= 3),
                       key=lambda a: (eligible[a["data_source"]], a["attempt"], a["fetched_at"], a["attempt_id"]))
        win = next((a for a in tried if a["outcome"] is None), None)
        before = tried[:tried.index(win)] if win else tried
        trail = [f"{a['data_source']}: attempt {a['attempt']}: {a['outcome']}" for a in before]
        status = "ok" if win else ("no_eligible_provider" if not eligible else "all_failed")
        error = None if win else ("No provider satisfies the requested capabilities" if not eligible
                                  else "All eligible providers failed: " + " | ".join(trail))
        results[req["request_id"]] = dict(status=status, data_source=win and win["data_source"],
                                          record_count=win["valid"] if win else 0,
                                          failures=trail if eligible else [], error=error)
    return path, attempts, results


def test_classification(spark, truth):
    path, attempts, _ = truth
    got = {r["attempt_id"]: r for r in extraction.classify_attempts(spark, path).collect()}
    assert set(got) == set(attempts)
    for i, a in attempts.items():
        assert got[i]["outcome"] == a["outcome"], (i, a["data_source"])
        assert got[i]["valid_row_count"] == a["valid"], i


def test_extraction(spark, truth):
    path, _, want = truth
    got = {r["request_id"]: r for r in extraction.extract_with_failover(spark, path).collect()}
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert (g["status"], g["data_source"], g["record_count"], list(g["failures"]), g["error"]) == \
            (w["status"], w["data_source"], w["record_count"], w["failures"], w["error"]), rid


def test_cases_cover_every_outcome(truth):
    _, attempts, results = truth
    if len(attempts) > 100:
        seen = {a["outcome"] for a in attempts.values()}
        assert {None, "no_series", "no_values", "no_quote", "wrong_shape"} <= seen
        assert {r["status"] for r in results.values()} >= {"ok", "all_failed"}


def test_win_share(spark, truth):
    path, attempts, results = truth
    got = {(r["data_source"], r["currency_pair"]): r for r in extraction.provider_win_share(spark, path).collect()}
    registry = {r["data_source"]: r for r in read_table(spark, path, "provider_registry").collect()}
    requests = {r["request_id"]: r for r in read_table(spark, path, "fetch_requests").collect()}
    want = {}
    for a in attempts.values():
        req = requests.get(a["request_id"])
        reg = registry.get(a["data_source"])
        if req is None or reg is None or not 1 <= a["attempt"] <= 3 or (req["require_ohlc"] and not reg["supports_ohlc"]):
            continue
        key = (a["data_source"], f"{a['base'].upper()}/{a['quote'].upper()}")
        w = want.setdefault(key, {"tried": set(), "won": set(), "attempts": 0, "usable": 0})
        w["tried"].add(a["request_id"])
        w["attempts"] += 1
        w["usable"] += a["outcome"] is None
        if results[a["request_id"]]["data_source"] == a["data_source"]:
            w["won"].add(a["request_id"])
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g["requests_tried"], g["requests_won"], g["attempts"], g["usable_attempts"]) == \
            (len(w["tried"]), len(w["won"]), w["attempts"], w["usable"]), key


def test_winning_rates(spark, truth):
    path, attempts, results = truth
    registry = {r["data_source"]: r for r in read_table(spark, path, "provider_registry").collect()}
    requests = {r["request_id"]: r for r in read_table(spark, path, "fetch_requests").collect()}
    want = {}
    for rid, res in results.items():
        if res["status"] != "ok":
            continue
        eligible = {s: r["priority"] for s, r in registry.items()
                    if not requests[rid]["require_ohlc"] or r["supports_ohlc"]}
        tried = sorted((a for a in attempts.values() if a["request_id"] == rid and a["data_source"] in eligible
                        and 1 <= a["attempt"] <= 3 and a["outcome"] is None),
                       key=lambda a: (eligible[a["data_source"]], a["attempt"], a["fetched_at"], a["attempt_id"]))
        win = tried[0]
        pair = f"{win['base'].upper()}/{win['quote'].upper()}"
        for pos, row in zip(positions(win), parse(win)[1]):
            if keeps(win, row[0]):
                want[(win["attempt_id"], pos)] = (rid, row[5], first_fault(pair, *row))
    got = {(r["attempt_id"], r["position"]): (r["request_id"], r["close"], r["failure_reason"])
           for r in extraction.winning_rates(spark, path).collect()}
    assert got == want


def test_provider_state_and_selection(spark, truth):
    path, attempts, _ = truth
    as_of = dt.datetime(2026, 8, 25, 6, 30, tzinfo=UTC)
    registry = {r["data_source"]: r for r in read_table(spark, path, "provider_registry").collect()}
    down = {}
    for src in registry:
        mine = [a for a in attempts.values() if a["data_source"] == src and a["fetched_at"] <= as_of]
        ok = max((a["fetched_at"] for a in mine if a["error"] is None), default=None)
        fails = [a["fetched_at"] for a in mine if a["error"] is not None and (ok is None or a["fetched_at"] > ok)]
        last_fail = max((a["fetched_at"] for a in mine if a["error"] is not None), default=None)
        down[src] = len(fails) >= 3 and last_fail is not None and (as_of - last_fail) <= dt.timedelta(hours=1)
    got = {r["data_source"]: r["is_down"] for r in extraction.provider_health(spark, path).collect()}
    assert got == down
    picks = {r["request_id"]: (r["data_source"], r["status"]) for r in extraction.select_provider(spark, path).collect()}
    for req in read_table(spark, path, "fetch_requests").collect():
        eligible = sorted((r["priority"], s) for s, r in registry.items()
                          if not req["require_ohlc"] or r["supports_ohlc"])
        up = [s for _, s in eligible if not down[s]]
        want = (up[0], "ok") if up else (None, "all_down" if eligible else "no_eligible_provider")
        assert picks[req["request_id"]] == want


def test_daily_success_and_latency(spark, truth):
    path, attempts, _ = truth
    days = {}
    for a in attempts.values():
        d = days.setdefault((a["data_source"], a["fetched_at"].date()), [0, 0, 0, 0])
        d[0] += 1
        d[1] += a["error"] is not None
        d[2] += a["outcome"] is None
        d[3] += a["latency_ms"]
    got = {(r["data_source"], r["day"]): r for r in extraction.provider_daily_success(spark, path).collect()}
    assert set(got) == set(days)
    for key, (n, transport, usable, latency) in days.items():
        g = got[key]
        assert (g["attempts"], g["transport_failures"], g["usable"]) == (n, transport, usable), key
        assert abs(g["mean_latency_ms"] - latency / n) < 1e-9 and abs(g["usable_share"] - usable / n) < 1e-12
    for r in extraction.latency_quantiles_approx(spark, path).collect():
        values = sorted(a["latency_ms"] for a in attempts.values() if a["data_source"] == r["data_source"])
        assert r["attempts"] == len(values)
        for col, p in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert r[col] in values
            below = sum(v <= r[col] for v in values) / len(values)
            at_most = sum(v < r[col] for v in values) / len(values)
            assert at_most - 0.01 <= p <= below + 0.01, (r["data_source"], col)

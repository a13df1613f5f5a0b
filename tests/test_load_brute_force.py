"""The load cycle against a plain-Python version: winners, bounds, validation, newest version, upsert."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from fxlake.plans import load
from fxlake.sources.tables import read_table
from tests.conftest import tables_dir
from tests.test_failover_brute_force import UTC, keeps, outcome, parse, positions
from tests.fixtures import first_fault

AS_OF = dt.datetime(2026, 9, 1, tzinfo=UTC)
LOOKBACK = dt.timedelta(days=3)


def fixed(x):
    return "\\N" if x is None else f"{x:.10f}"


def content_hash(kind, o, h, l, c, v):
    text = "|".join([kind if kind is not None else "\\N", *(fixed(x) for x in (o, h, l, c, v))])
    return hashlib.sha256(text.encode()).hexdigest()


def _utc(x):
    return None if x is None else x.replace(tzinfo=UTC)


def stored_cursors(spark, path):
    return {(r["data_source"], r["currency_pair"]): _utc(r["watermark"])
            for r in read_table(spark, path, "ingestion_watermarks").collect()}


def stored_rows(spark, path):
    return {(r["data_source"], r["currency_pair"], _utc(r["timestamp"])): r.asDict()
            for r in read_table(spark, path, "stored_rates").collect()}


def expected_table(spark, path, trace=None, lookback=LOOKBACK, run_id=None, as_of=AS_OF, table=None, cursors=None):
    """The stored table after one load cycle; ``trace`` (a dict) collects per-group metrics if given.

    ``run_id`` limits the cycle to one run's requests; ``table`` and ``cursors``
    are what an earlier cycle left, and are changed in place.
    """
    attempts = {}
    for r in read_table(spark, path, "fetch_attempts").collect():
        a = r.asDict()
        a["since"], a["fetched_at"] = _utc(a["since"]), _utc(a["fetched_at"])
        a["outcome"], _ = outcome(a)
        attempts[a["attempt_id"]] = a
    registry = {r["data_source"]: r for r in read_table(spark, path, "provider_registry").collect()}
    cursors = stored_cursors(spark, path) if cursors is None else cursors
    incoming = {}
    for req in read_table(spark, path, "fetch_requests").collect():
        if run_id not in (None, req["run_id"]):
            continue
        eligible = {s: r["priority"] for s, r in registry.items() if not req["require_ohlc"] or r["supports_ohlc"]}
        tried = sorted((a for a in attempts.values() if a["request_id"] == req["request_id"]
                        and a["data_source"] in eligible and 1 <= a["attempt"] <= 3),
                       key=lambda a: (eligible[a["data_source"]], a["attempt"], a["fetched_at"], a["attempt_id"]))
        win = next((a for a in tried if a["outcome"] is None), None)
        if win is None:
            continue
        pair = f"{win['base'].upper()}/{win['quote'].upper()}"
        group = (win["run_id"], win["data_source"], pair)
        _, rows = parse(win)
        for pos, (ts, kind, o, h, l, c, v) in zip(positions(win), rows):
            if not keeps(win, ts):
                continue
            cursor = cursors.get((win["data_source"], pair))
            if lookback is not None and cursor is not None and ts is not None and ts < cursor - lookback:
                continue
            if trace is not None:
                trace.setdefault(group, {"extracted": 0, "rejected": 0})["extracted"] += 1
            if first_fault(pair, ts, kind, o, h, l, c, v) is not None:
                if trace is not None:
                    trace[group]["rejected"] += 1
                continue
            key = (win["data_source"], pair, ts)
            rank = (win["fetched_at"], win["attempt_id"], pos)
            if key not in incoming or rank > incoming[key][0]:
                incoming[key] = (rank, (kind, o, h, l, c, v), group)
    table = stored_rows(spark, path) if table is None else table
    for key, (_, values, group) in incoming.items():
        new_hash = content_hash(*values)
        old = table.get(key)
        cursors[key[:2]] = max(key[2], cursors.get(key[:2], key[2]))
        if trace is not None:
            action = "inserted" if old is None else (
                "updated" if old["provider_payload_hash"] != new_hash else "unchanged")
            counts = trace.setdefault(group, {"extracted": 0, "rejected": 0})
            counts[action] = counts.get(action, 0) + 1
        if old is None:
            table[key] = dict(zip(["data_source", "currency_pair", "timestamp"], key),
                              **dict(zip(["source_kind", "open", "high", "low", "close", "volume"], values)),
                              provider_payload_hash=new_hash, ingested_at=as_of, updated_at=as_of)
        elif old["provider_payload_hash"] != new_hash:
            old.update(zip(["source_kind", "open", "high", "low", "close", "volume"], values))
            old.update(provider_payload_hash=new_hash, updated_at=as_of)
    return table


@pytest.mark.parametrize("data,backfill", [("sf0.1", False), ("odd", False), ("sf0.1", True)])
def test_load_matches_plain_version(spark, data, backfill):
    path = tables_dir(data)
    want = expected_table(spark, path, lookback=None if backfill else LOOKBACK)
    job = load.full_history_backfill if backfill else load.incremental_rate_load
    got = job(spark, path).collect()
    assert len(got) == len(want)
    # The load really changes the table: new keys and updated ones.
    assert len(want) > read_table(spark, path, "stored_rates").count()
    assert any(w["updated_at"] == AS_OF and w["ingested_at"] != AS_OF for w in want.values())
    for r in got:
        d = r.asDict()
        key = (d["data_source"], d["currency_pair"], _utc(d["timestamp"]))
        w = want[key]
        for col in ("source_kind", "open", "high", "low", "close", "volume", "provider_payload_hash"):
            assert d[col] == w[col], (key, col)
        assert _utc(d["ingested_at"]) == _utc(w["ingested_at"]) and _utc(d["updated_at"]) == _utc(w["updated_at"]), key


@pytest.mark.parametrize("data", ["sf0.1", "odd"])
def test_run_metrics_match_plain_version(spark, data):
    from fxlake.plans import maintenance
    from tests.test_failover_brute_force import outcome as classify
    path = tables_dir(data)
    trace = {}
    expected_table(spark, path, trace)
    calls = {}
    seen = set()
    for r in read_table(spark, path, "fetch_attempts").collect():
        if r["attempt_id"] in seen:
            continue
        seen.add(r["attempt_id"])
        a = r.asDict()
        a["since"], a["fetched_at"] = _utc(a["since"]), _utc(a["fetched_at"])
        group = (a["run_id"], a["data_source"], f"{a['base'].upper()}/{a['quote'].upper()}")
        c = calls.setdefault(group, [0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += classify(a)[0] is not None
        c[2] += a["attempt"] > 1
        c[3] += a["latency_ms"]
        c[4] = max(c[4], a["latency_ms"])
    got = {(r["run_id"], r["data_source"], r["currency_pair"]): r for r in maintenance.run_metrics(spark, path).collect()}
    assert set(got) == set(calls)
    for group, (n, failed, retries, total, peak) in calls.items():
        g, t = got[group], trace.get(group, {})
        assert (g["attempts"], g["failed_attempts"], g["retries"], g["total_latency_ms"], g["max_latency_ms"]) == \
            (n, failed, retries, total, peak), group
        assert (g["extracted_rows"], g["rejected_rows"], g["inserted_rows"], g["updated_rows"], g["unchanged_rows"]) == \
            (t.get("extracted", 0), t.get("rejected", 0), t.get("inserted", 0), t.get("updated", 0),
             t.get("unchanged", 0)), group

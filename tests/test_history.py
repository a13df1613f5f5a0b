"""Versions, known rates, outages, bars and proofs against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import pytest

from fxlake.operators import history, lineage
from fxlake.plans import history as jobs
from fxlake.plans import landing as landing_jobs
from fxlake.sources.tables import read_table
from tests.conftest import same_rows, tables_dir

VALUES = ["source_kind", "open", "high", "low", "close", "volume"]


def _landed(spark, path):
    """Distinct landings with their normalised pair and fault, as plain rows."""
    checked = {r["landing_id"]: r for r in landing_jobs.validate_rates(spark, path).collect()}
    rows = {r["landing_id"]: r.asDict() for r in read_table(spark, path, "rate_landing").collect()}
    for i, r in rows.items():
        r["pair"], r["fault"] = checked[i]["normalised_pair"], checked[i]["failure_reason"]
    return list(rows.values())


@pytest.mark.parametrize("chunk_rows", [1_000_000, 2])
def test_versions(spark, chunk_rows):
    path, seen = tables_dir("odd"), defaultdict(dict)
    for r in sorted(_landed(spark, path), key=lambda r: r["landing_id"]):
        if r["fault"] is None:
            seen[r["data_source"], r["pair"], r["timestamp"]][r["fetched_at"]] = tuple(r[v] for v in VALUES)
    want = []
    for key, fetched in seen.items():
        starts, last = [], None
        for at, values in sorted(fetched.items()):
            if values != last:
                starts.append((at, values))
            last = values
        ends = [at for at, _ in starts[1:]] + [None]
        want += [(*key, n, at, end, *values) for n, ((at, values), end) in enumerate(zip(starts, ends), 1)]
    got = history.rate_version_history(read_table(spark, path, "rate_landing"), chunk_rows)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str) and any(w[3] > 1 for w in want)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_rates_known_at_request(spark, data):
    path, want = tables_dir(data), set()
    rows = defaultdict(list)
    for r in _landed(spark, path):
        if r["fault"] is None:
            rows[r["pair"]].append(r)
    for q in {r["request_id"]: r for r in read_table(spark, path, "fetch_requests").collect()}.values():
        best = {}
        for r in rows[f"{q['base'].upper()}/{q['quote'].upper()}"]:
            rank = (r["timestamp"], r["fetched_at"], r["landing_id"])
            if r["fetched_at"] <= q["requested_at"] and rank > best.get(r["data_source"], (rank[:0],))[0]:
                best[r["data_source"]] = rank, r
        for source, (_, r) in best.items():
            age = int((q["requested_at"] - r["timestamp"]) / dt.timedelta(seconds=1))
            want.add((q["request_id"], source, r["pair"], q["requested_at"], r["timestamp"], r["source_kind"], r["close"], r["fetched_at"],
                      r["landing_id"], age))
    assert want and set(map(tuple, jobs.known_rates_at_request(spark, path).collect())) == want


def test_followed_up_rejections(spark):
    path, seen = tables_dir("odd"), defaultdict(list)
    for r in sorted(_landed(spark, path), key=lambda r: (r["fetched_at"], r["landing_id"])):
        seen[r["data_source"], r["pair"], r["timestamp"]].append(r)
    want = []
    for key, rows in seen.items():
        bad = [r for r in rows if r["fault"]]
        if bad:
            status = "missing" if len(bad) == len(rows) else "outdated" if rows[-1]["fault"] else "repaired"
            want.append((*key, len(bad), len(rows) - len(bad), bad[-1]["fetched_at"], bad[-1]["fault"], status))
    assert sorted(map(tuple, jobs.rejection_followup(spark, path).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 7])
def test_outages(spark, chunk_rows):
    path = tables_dir("odd")
    calls = {r["attempt_id"]: r for r in read_table(spark, path, "fetch_attempts").collect()}
    want, run, count = [], {}, defaultdict(int)

    def close(source, recovered):
        failed = run.pop(source, [])
        if len(failed) >= 3:
            count[source] += 1
            want.append((source, count[source], failed[0]["fetched_at"], failed[-1]["fetched_at"], recovered, len(failed),
                         len({r["request_id"] for r in failed} - {None})))

    for r in sorted(calls.values(), key=lambda r: (r["fetched_at"], r["attempt_id"])):
        if r["error"] is None:
            close(r["data_source"], r["fetched_at"])
        else:
            run.setdefault(r["data_source"], []).append(r)
    for source in list(run):
        close(source, None)
    got = history.provider_outages(read_table(spark, path, "fetch_attempts"), chunk_rows=chunk_rows)
    assert want and sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_bars_and_agreed_rates(spark):
    path, groups = tables_dir("sf0.01"), defaultdict(list)
    for r in sorted(read_table(spark, path, "stored_rates").collect(), key=lambda r: r["timestamp"]):
        day = r["timestamp"].date()
        for period, start in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))):
            groups[r["data_source"], r["currency_pair"], r["source_kind"], period, start].append(r)
    want = {}
    for key, rows in groups.items():
        some = lambda column: [r[column] for r in rows if r[column] is not None and key[2] == "ohlc"]
        want[key] = (rows[0]["open"] if key[2] == "ohlc" else None, max(some("high"), default=None), min(some("low"), default=None),
                     rows[-1]["close"], sum(some("volume")) if some("volume") else None, len(rows))
    got = {tuple(r[:5]): tuple(r[5:]) for r in jobs.price_bars(spark, path).collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(w) for k, w in want.items())

    rank = {r["data_source"]: r["priority"] for r in read_table(spark, path, "provider_registry").collect()}
    agreed = defaultdict(list)
    for (source, pair, kind, period, start), bar in want.items():
        if period == "day":
            agreed[pair, start, kind].append((rank.get(source, 99), source, bar[:5]))
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.consolidated_daily_rates(spark, path).collect()}
    assert set(found) == set(agreed)
    for key, options in agreed.items():
        _, source, bar = min(options, key=lambda o: o[:2])
        assert found[key][0] == source and found[key][1:6] == pytest.approx(bar) and found[key][6] == len(options)


@pytest.mark.parametrize("levels", [8, 2])
def test_every_proof_leads_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(lineage, "LEVELS_PER_ROUND", levels)
    rates = read_table(spark, tables_dir("odd"), "stored_rates")
    roots = {(r["data_source"], r["currency_pair"]): (r["merkle_root"], r["leaf_count"]) for r in lineage.merkle_roots(rates).collect()}
    found = defaultdict(set)
    for r in lineage.merkle_proofs(rates).collect():
        now, place = r["leaf_hash"], 0
        for step, p in enumerate(r["proof"]):
            now = hashlib.sha256((f"{p['hash']}:{now}" if p["side"] == "left" else f"{now}:{p['hash']}").encode()).hexdigest()
            place += (p["side"] == "left") << step
        key = r["data_source"], r["currency_pair"]
        assert now == r["merkle_root"] == roots[key][0] and place == r["leaf_index"]
        found[key].add((r["leaf_index"], r["timestamp"]))
    assert {k: len(v) for k, v in found.items()} == {k: n for k, (_, n) in roots.items()}

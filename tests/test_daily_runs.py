"""Consecutive daily loads against the plain version, stopped half-way and repeated."""

from __future__ import annotations

import tempfile

import pytest

from fxlake.operators import lineage
from fxlake.plans.daily import DailyRuns
from fxlake.sources.tables import read_table
from tests.conftest import same_rows, tables_dir
from tests.test_load_brute_force import _utc, expected_table, stored_cursors, stored_rows


def _plain_runs(spark, path):
    """The table after all runs, and what each of them did."""
    dates = {}
    for r in read_table(spark, path, "fetch_requests").collect():
        dates.setdefault(r["run_id"], {})[r["request_id"]] = _utc(r["requested_at"])
    table, cursors, reports = stored_rows(spark, path), stored_cursors(spark, path), []
    for as_of, run_id in sorted((max(d.values()), run) for run, d in dates.items()):
        trace = {}
        expected_table(spark, path, trace, run_id=run_id, as_of=as_of, table=table, cursors=cursors)
        total = lambda what: sum(t.get(what, 0) for t in trace.values())
        reports.append((len(reports) + 1, run_id, len(dates[run_id]), total("rejected"), total("inserted"), total("updated"), len(table)))
    return table, reports


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_daily_runs_match_plain_version(spark, data):
    path, out = tables_dir(data), tempfile.mkdtemp(prefix="daily-")
    want, reports = _plain_runs(spark, path)
    DailyRuns(spark, path, out).go_on(2)
    stopped = DailyRuns(spark, path, out)
    assert len(stopped.store.runs) == 2
    store = stopped.go_on()

    got = {(r["data_source"], r["currency_pair"], _utc(r["timestamp"])): r.asDict() for r in store.rates().collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for column, value in row.items():
            found = got[key][column]
            assert found == value or _utc(found) == _utc(value), (key, column)
    rows = [r.asDict() for r in stopped.report().orderBy("run").collect()]
    assert [tuple(r[c] for c in ("run", "run_id", "requests", "rejected_rows", "inserted_rows", "updated_rows", "stored_rows"))
            for r in rows] == reports

    # The last sealed batch is what sealing the whole table gives.
    last = spark.read.parquet(store.lineage).where(f"batch_id = '{rows[-1]['run_id']}'")
    columns = ["data_source", "currency_pair", "leaf_count", "merkle_root"]
    assert same_rows(last.select(columns).collect(), lineage.merkle_roots(store.rates()).select(columns).collect())

    tables = [store.lineage, store.quarantine, stopped.reports]
    before = [spark.read.parquet(t).count() for t in tables]
    assert DailyRuns(spark, path, out).go_on().version == store.version
    assert [spark.read.parquet(t).count() for t in tables] == before


def test_catching_up_takes_no_more_jobs_for_more_runs(spark):
    path, jobs = tables_dir("sf0.01"), []
    for most in (1, 3):
        spark.sparkContext.setJobGroup(f"catch-up-{most}", "")
        DailyRuns(spark, path, tempfile.mkdtemp(prefix="daily-")).go_on(most)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"catch-up-{most}")))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] < 1.5 * jobs[0]

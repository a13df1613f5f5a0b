"""Every job with reference SQL returns what the SQL states, on the scaled and the odd tables."""

from __future__ import annotations

import pytest

from fxlake.plans import dashboard, extraction, landing, lineage, maintenance, marts
from tests.conftest import assert_same, duck, tables_dir

K3 = ["data_source", "currency_pair", "timestamp"]
K2 = ["data_source", "currency_pair"]

CASES = [
    ("stage_rates", marts.stage_rates, marts.STAGE_RATES_SQL, K3),
    ("daily_returns", marts.daily_returns, marts.DAILY_RETURNS_SQL, K3),
    ("weekly_returns", marts.weekly_returns, marts.WEEKLY_RETURNS_SQL, K3),
    ("monthly_returns", marts.monthly_returns, marts.MONTHLY_RETURNS_SQL, K3),
    ("currency_performance_mart", marts.currency_performance_mart, marts.CURRENCY_PERFORMANCE_SQL, K3),
    ("rolling_volatility", marts.rolling_volatility, marts.ROLLING_VOLATILITY_SQL, K3),
    ("moving_averages", marts.moving_averages, marts.MOVING_AVERAGES_SQL, K3),
    ("log_returns", marts.log_returns, marts.LOG_RETURNS_SQL, K3),
    ("intraday_spread", marts.intraday_spread, marts.INTRADAY_SPREAD_SQL, K3),
    ("latest_rates", marts.latest_rates, marts.LATEST_RATES_SQL, K2),
    ("recent_series", marts.recent_series, marts.RECENT_SERIES_SQL, K3),
    ("freshness_breaches", marts.freshness_breaches, marts.FRESHNESS_BREACHES_SQL, K2),
    ("normalize_pairs", landing.normalize_pairs, landing.NORMALIZE_PAIRS_SQL, ["landing_id"]),
    ("validate_rates", landing.validate_rates, landing.VALIDATE_RATES_SQL, ["landing_id"]),
    ("constraint_violations", landing.constraint_violations, landing.CONSTRAINT_VIOLATIONS_SQL,
     ["landing_id", "violation"]),
    ("series_checks", landing.series_checks, landing.SERIES_CHECKS_SQL, K2),
    ("rejection_summary", landing.rejection_summary, landing.REJECTION_SUMMARY_SQL,
     ["data_source", "failure_reason"]),
    ("clean_landing_rates", landing.clean_landing_rates, landing.CLEAN_LANDING_RATES_SQL, K3),
    ("latest_versions", landing.latest_versions, landing.LATEST_VERSIONS_SQL, K3),
    ("late_arrivals", landing.late_arrivals, landing.LATE_ARRIVALS_SQL, ["landing_id"]),
    ("revised_observations", landing.revised_observations, landing.REVISED_OBSERVATIONS_SQL, K3),
    ("landing_currency_performance", landing.landing_currency_performance,
     landing.LANDING_CURRENCY_PERFORMANCE_SQL, K3),
    ("content_hash", maintenance.content_hash, maintenance.CONTENT_HASH_SQL, K3),
    ("plan_extraction", maintenance.plan_extraction, maintenance.PLAN_EXTRACTION_SQL, K2),
    ("cursor_consistency", maintenance.cursor_consistency, maintenance.CURSOR_CONSISTENCY_SQL, K2),
    ("advance_watermarks", maintenance.advance_watermarks, maintenance.ADVANCE_WATERMARKS_SQL, K2),
    ("upsert_rates", maintenance.upsert_rates, maintenance.UPSERT_RATES_SQL, K3),
    ("leaf_hashes", lineage.leaf_hashes, lineage.LEAF_HASHES_SQL, K3),
    ("log_return_stats", lineage.log_return_stats, lineage.LOG_RETURN_STATS_SQL, K2),
    ("with_fallback", dashboard.with_fallback, dashboard.WITH_FALLBACK_SQL, ["currency_pair", "timestamp"]),
    ("recent_series_report", dashboard.recent_series_report, dashboard.RECENT_SERIES_REPORT_SQL,
     ["currency_pair", "timestamp"]),
    ("eligible_providers", extraction.eligible_providers, extraction.ELIGIBLE_PROVIDERS_SQL,
     ["request_id", "data_source"]),
    ("provider_health", extraction.provider_health, extraction.PROVIDER_HEALTH_SQL, ["data_source"]),
    ("cross_source_divergence", marts.cross_source_divergence, marts.CROSS_SOURCE_DIVERGENCE_SQL,
     ["data_source", "currency_pair", "day"]),
    ("series_gaps", marts.series_gaps, marts.SERIES_GAPS_SQL, ["data_source", "currency_pair", "day"]),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data, name, job, sql, key):
    path = tables_dir(data)
    assert_same(job(spark, path), duck(path), sql, key)


def test_distinct_observations_within_five_percent(spark):
    path = tables_dir("sf0.01")
    got = {r["data_source"]: r for r in landing.distinct_observations_approx(spark, path).collect()}
    want = duck(path).execute(landing.DISTINCT_OBSERVATIONS_SQL).fetchall()
    assert len(got) == len(want)
    for source, rows, exact in want:
        assert got[source]["landed_rows"] == rows
        assert abs(got[source]["approx_observations"] - exact) <= 0.05 * exact

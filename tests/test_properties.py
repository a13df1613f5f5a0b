"""Properties that hold for any input: nothing lost, nothing depending on partitioning."""

from __future__ import annotations

from fxlake.operators import landing, quality, returns
from fxlake.sources.tables import read_table
from tests.conftest import same_rows, tables_dir


def test_valid_plus_quarantined_is_the_input(spark):
    land = read_table(spark, tables_dir("odd"), "rate_landing")
    checked = landing.validated(land)
    valid = checked.where("failure_reason IS NULL").count()
    rejected = landing.quarantine_rows(land, "2026-09-01T00:00:00Z").count()
    assert valid + rejected == land.select("landing_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark):
    rates = read_table(spark, tables_dir("sf0.01"), "stored_rates")
    land = read_table(spark, tables_dir("odd"), "rate_landing")
    for build, frame in ((returns.volatility_trends, rates), (returns.currency_performance, rates),
                         (landing.clean_landing_rates, land), (quality.constraint_violations, land)):
        one = build(frame.repartition(1)).collect()
        many = build(frame.repartition(13)).collect()
        assert same_rows(one, many), build.__name__


def test_cleaning_is_idempotent(spark):
    land = read_table(spark, tables_dir("odd"), "rate_landing")
    once = landing.clean_landing_rates(land)
    again = landing.clean_landing_rates(once.select(*land.columns))
    assert same_rows(once.collect(), again.collect())

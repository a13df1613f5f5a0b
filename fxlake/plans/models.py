"""Jobs for risk models and agents: features, forecasts, backtests and correlations of stored rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxlake.operators import correlations, features, risk
from fxlake.plans.common import output_dir, write_table
from fxlake.plans.marts import stage_rates

FORECAST_FROM = "2026-07-01T00:00:00Z"  # moves before this instant train the forecast, later ones test it


def decision_features(spark, tables_dir, out_dir=None) -> DataFrame:
    """Return, momentum, volatility, gap and anomaly flag per stored observation, written as a table."""
    table = features.decision_features(stage_rates(spark, tables_dir))
    return write_table(table, output_dir(spark, "decision_features", out_dir), ["data_source"])


def explained_move_forecast(spark, tables_dir, split=FORECAST_FROM) -> DataFrame:
    return features.explained_move_forecast(stage_rates(spark, tables_dir), split)


def scenario_backtest(spark, tables_dir) -> DataFrame:
    return risk.scenario_backtest(stage_rates(spark, tables_dir))


def return_correlations(spark, tables_dir) -> DataFrame:
    return correlations.return_correlations(stage_rates(spark, tables_dir))

"""Jobs on what was known when, on past provider outages and on bars of stored rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxlake.operators import bars, history
from fxlake.sources.tables import Tables


def rate_version_history(spark, tables_dir) -> DataFrame:
    return history.rate_version_history(Tables(spark, tables_dir).rate_landing)


def known_rates_at_request(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.known_rates(t.fetch_requests, t.rate_landing)


def rejection_followup(spark, tables_dir) -> DataFrame:
    return history.rejection_followup(Tables(spark, tables_dir).rate_landing)


def provider_outages(spark, tables_dir) -> DataFrame:
    return history.provider_outages(Tables(spark, tables_dir).fetch_attempts)


def price_bars(spark, tables_dir) -> DataFrame:
    return bars.price_bars(Tables(spark, tables_dir).stored_rates)


def consolidated_daily_rates(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bars.consolidated_daily_rates(t.stored_rates, t.provider_registry)

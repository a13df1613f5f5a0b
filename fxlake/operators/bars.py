"""Daily, weekly and monthly bars of stored rates, and one agreed daily rate per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["data_source", "currency_pair", "source_kind"]
OHLC = ["open", "high", "low", "close", "volume"]


def daily_bars(rates: DataFrame) -> DataFrame:
    """One row per series and day, with the times of its first and last observation."""
    bar = F.col("source_kind") == "ohlc"
    only = lambda column: F.when(bar, F.col(column))
    return rates.groupBy(*SERIES, F.to_date("timestamp").alias("period_start")).agg(
        F.min_by(only("open"), "timestamp").alias("open"), F.max(only("high")).alias("high"), F.min(only("low")).alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum(only("volume")).alias("volume"), F.count("*").alias("observations"))


def _rolled(days: DataFrame, period: str) -> DataFrame:
    start = F.to_date(F.date_trunc(period, "period_start"))
    return days.groupBy(*SERIES, start.alias("start")).agg(
        F.min_by("open", "period_start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "period_start").alias("close"), F.sum("volume").alias("volume"),
        F.sum("observations").alias("observations")).withColumnRenamed("start", "period_start")


def price_bars(rates: DataFrame) -> DataFrame:
    """Bars of every series by day, week (from Monday) and month, in UTC; only OHLC rates have more than a close.

    Rates are read once, into days; weeks and months add up days.
    """
    days = daily_bars(rates)
    columns = [*SERIES, "period", "period_start", *OHLC, "observations"]
    by = {"day": days, "week": _rolled(days, "week"), "month": _rolled(days, "month")}
    day, week, month = (df.withColumn("period", F.lit(name)).select(*columns) for name, df in by.items())
    return day.unionByName(week).unionByName(month)


def consolidated_daily_rates(rates: DataFrame, registry: DataFrame) -> DataFrame:
    """Per pair, day and kind the whole bar of the best-ranked source that has one; unknown sources rank last."""
    ranked = daily_bars(rates).join(F.broadcast(registry.select("data_source", "priority")), "data_source", "left")
    rank = F.struct(F.col("priority").isNull().alias("unknown"), "priority", "data_source")
    best = ranked.groupBy("currency_pair", F.col("period_start").alias("day"), "source_kind").agg(
        F.min_by(F.struct("data_source", *OHLC), rank).alias("bar"), F.count("*").alias("available_sources"))
    return best.select("currency_pair", "day", "source_kind", "bar.*", "available_sources")

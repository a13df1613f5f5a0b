"""Returns, volatility and moving averages per series observation.

A series is ``(data_source, currency_pair)`` in timestamp order.  Frames count
rows, not days, so gaps such as weekends are spanned.  Division by zero gives
NULL rather than an error or infinity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.config import instant
from fxlake.operators import series

SERIES = list(series.SERIES_KEY)
MA_SIZES = (7, 30, 90)
VOL_ROWS = 30
# Rows a frame may reach back: the 90-row average, and 30 returns of one
# previous close each.
MART_HALO = max(MA_SIZES[-1] - 1, VOL_ROWS)


def _ratio_minus_one(num, den):
    return F.try_divide(num, den) - F.lit(1.0)


def _prev(lay, col="close"):
    return F.lag(col, 1).over(lay.window())


def add_daily_return(laid: DataFrame, lay) -> DataFrame:
    """``daily_return = close / previous close - 1``; NULL first or after a zero close."""
    return laid.withColumn("daily_return", _ratio_minus_one(F.col("close"), _prev(lay)))


def add_log_return(laid: DataFrame, lay) -> DataFrame:
    """``log_return = ln(close / previous close)``; NULL unless both closes are positive."""
    prev = _prev(lay)
    ok = (F.col("close") > 0) & (prev > 0)
    return laid.withColumn("log_return", F.when(ok, F.log(F.col("close") / prev)))


def add_period_returns(laid: DataFrame, lay, weekly=True, monthly=True) -> DataFrame:
    """Week-to-date and month-to-date returns against the period's first close.

    Weeks start on Monday 00:00 UTC; months are UTC calendar months; neither is
    carried across a gap.
    """
    if weekly:
        laid = series.period_first(laid, lay, "close", F.date_trunc("week", "timestamp"), "_wk_first")
        laid = laid.withColumn("weekly_return", _ratio_minus_one(F.col("close"), F.col("_wk_first")))
    if monthly:
        laid = series.period_first(laid, lay, "close", F.date_trunc("month", "timestamp"), "_mo_first")
        laid = laid.withColumn("monthly_return", _ratio_minus_one(F.col("close"), F.col("_mo_first")))
    return laid.drop("_wk_first", "_mo_first")


def add_rolling_volatility(laid: DataFrame, lay, rows: int = VOL_ROWS) -> DataFrame:
    """Sample deviation of ``daily_return`` over the current and ``rows - 1`` earlier rows."""
    frame = lay.window().rowsBetween(1 - rows, 0)
    return laid.withColumn("rolling_30_observation_volatility",
                           F.stddev_samp("daily_return").over(frame))


def add_moving_averages(laid: DataFrame, lay, sizes=MA_SIZES) -> DataFrame:
    """``ma_<n>`` of close over up to n rows, and ``rolling_sample_count`` of the widest frame."""
    for n in sizes:
        laid = laid.withColumn(f"ma_{n}", F.avg("close").over(lay.window().rowsBetween(1 - n, 0)))
    widest = lay.window().rowsBetween(1 - max(sizes), 0)
    return laid.withColumn("rolling_sample_count", F.count(F.lit(1)).over(widest))


def intraday_spread(df: DataFrame) -> DataFrame:
    """``intraday_spread_pct = (high - low) / low`` for OHLC bars; a fraction, NULL otherwise."""
    return df.withColumn(
        "intraday_spread_pct",
        F.when(F.col("source_kind") == "ohlc", F.try_divide(F.col("high") - F.col("low"), F.col("low"))))


def _framed(df: DataFrame, halo: int, build, chunk_rows: int = series.CHUNK_ROWS,
            largest: int | None = None) -> DataFrame:
    laid, lay = series.layout(df, halo, chunk_rows=chunk_rows, largest=largest)
    return series.finish(build(laid, lay), lay)


def daily_returns(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """All columns plus ``daily_return``."""
    return _framed(rates, 1, add_daily_return, chunk_rows)


def weekly_returns(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    return _framed(rates.select(*SERIES, "timestamp", "close"), 0,
                   lambda d, l: add_period_returns(d, l, monthly=False), chunk_rows)


def monthly_returns(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    return _framed(rates.select(*SERIES, "timestamp", "close"), 0,
                   lambda d, l: add_period_returns(d, l, weekly=False), chunk_rows)


def log_returns(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    return _framed(rates.select(*SERIES, "timestamp", "close"), 1, add_log_return, chunk_rows)


def rolling_volatility(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    def build(d, l):
        return add_rolling_volatility(add_daily_return(d, l), l)
    out = _framed(rates.select(*SERIES, "timestamp", "close"), VOL_ROWS, build, chunk_rows)
    return out.select(*SERIES, "timestamp", "daily_return", "rolling_30_observation_volatility")


def moving_averages(rates: DataFrame, sizes=MA_SIZES, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    out = _framed(rates.select(*SERIES, "timestamp", "close"), max(sizes) - 1,
                  lambda d, l: add_moving_averages(d, l, sizes), chunk_rows)
    return out


def currency_performance(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS,
                         largest: int | None = None) -> DataFrame:
    """Mart: daily, week-to-date and month-to-date returns per observation."""
    def build(d, l):
        return add_period_returns(add_daily_return(d, l), l)
    out = _framed(rates.select(*SERIES, "timestamp", "close"), 1, build, chunk_rows, largest)
    return out.select(*SERIES, "timestamp", "close", "daily_return", "weekly_return", "monthly_return")


def volatility_trends(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS,
                      largest: int | None = None) -> DataFrame:
    """Mart: spread, 30-row volatility and 7/30/90-row moving averages per observation."""
    def build(d, l):
        d = add_rolling_volatility(add_daily_return(d, l), l)
        return add_moving_averages(d, l)
    base = intraday_spread(rates.select(*SERIES, "timestamp", "source_kind", "close", "high", "low"))
    out = _framed(base.drop("high", "low"), MART_HALO, build, chunk_rows, largest)
    return out.select(*SERIES, "timestamp", "source_kind", "close", "intraday_spread_pct",
                      "rolling_30_observation_volatility", "ma_7", "ma_30", "ma_90",
                      "rolling_sample_count")


def latest_rates(rates: DataFrame) -> DataFrame:
    """The newest observation of each series (a partial aggregate, skew-safe)."""
    cols = ["timestamp", "source_kind", "open", "high", "low", "close", "volume"]
    newest = rates.groupBy(*SERIES).agg(F.max_by(F.struct(*cols), "timestamp").alias("r"))
    return newest.select(*SERIES, *[F.col(f"r.{c}").alias(c) for c in cols])


def recent_series(rates: DataFrame, as_of, days: int = 120, pairs=None) -> DataFrame:
    """Positive rates from 00:00 UTC of the date ``days`` before ``as_of``'s date onward."""
    start = (instant(as_of).date() - dt.timedelta(days=days)).isoformat()
    out = rates.where((F.col("close") > 0) & (F.col("timestamp") >= F.lit(start).cast("timestamp")))
    if pairs:
        out = out.where(F.col("currency_pair").isin(list(pairs)))
    return out

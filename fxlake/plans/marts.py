"""Mart jobs over the stored rates table.

``stage_rates`` is the typed staging input of every mart: the stored table as
it is, read with its declared schema, nothing filtered or repaired, so the
quality mart sees every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import quality, returns
from fxlake.plans.common import output_dir, write_table
from fxlake.sources.tables import read_table

AS_OF = "2026-09-01T00:00:00Z"  # reporting instant of the daily run
RECENT_DAYS = 120
FRESHNESS_SLA_SECONDS = 30 * 86_400


def stage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_rates")


def currency_performance_mart(spark, tables_dir, out_dir=None) -> DataFrame:
    """Daily, week-to-date and month-to-date returns per stored observation, written as a table."""
    mart = returns.currency_performance(stage_rates(spark, tables_dir))
    return write_table(mart, output_dir(spark, "currency_performance_mart", out_dir), ["data_source"])


def volatility_trends_mart(spark, tables_dir, out_dir=None) -> DataFrame:
    """Spread, 30-row volatility and moving averages per stored observation, written as a table.

    Partitioned by series so that a refresh can overwrite touched series only.
    """
    mart = returns.volatility_trends(stage_rates(spark, tables_dir))
    return write_table(mart, output_dir(spark, "volatility_trends_mart", out_dir),
                       ["data_source", "currency_pair"])


def data_quality_mart(spark, tables_dir, as_of=AS_OF, out_dir=None) -> DataFrame:
    """Record, duplicate and invalid counts and freshness per source and kind, written as a table."""
    mart = quality.quality_metrics(stage_rates(spark, tables_dir), as_of)
    # One row per (source, kind): a single file is enough.
    return write_table(mart.coalesce(1), output_dir(spark, "data_quality_mart", out_dir))


def daily_returns(spark, tables_dir) -> DataFrame:
    return returns.daily_returns(stage_rates(spark, tables_dir))


def weekly_returns(spark, tables_dir) -> DataFrame:
    return returns.weekly_returns(stage_rates(spark, tables_dir))


def monthly_returns(spark, tables_dir) -> DataFrame:
    return returns.monthly_returns(stage_rates(spark, tables_dir))


def rolling_volatility(spark, tables_dir) -> DataFrame:
    return returns.rolling_volatility(stage_rates(spark, tables_dir))


def moving_averages(spark, tables_dir) -> DataFrame:
    return returns.moving_averages(stage_rates(spark, tables_dir))


def log_returns(spark, tables_dir) -> DataFrame:
    return returns.log_returns(stage_rates(spark, tables_dir))


def intraday_spread(spark, tables_dir) -> DataFrame:
    rates = stage_rates(spark, tables_dir)
    return returns.intraday_spread(rates).select(
        "data_source", "currency_pair", "timestamp", "source_kind", "intraday_spread_pct")


def latest_rates(spark, tables_dir) -> DataFrame:
    return returns.latest_rates(stage_rates(spark, tables_dir))


def recent_series(spark, tables_dir, as_of=AS_OF, days=RECENT_DAYS, pairs=None) -> DataFrame:
    return returns.recent_series(stage_rates(spark, tables_dir), as_of, days, pairs)


def cross_source_divergence(spark, tables_dir, min_sources: int = 2) -> DataFrame:
    """How far each source's daily close sits from the median of all sources quoting the pair."""
    return quality.cross_source_divergence(stage_rates(spark, tables_dir), min_sources)


def series_gaps(spark, tables_dir) -> DataFrame:
    """Weekdays inside each stored series' span with no observation."""
    return quality.series_gaps(stage_rates(spark, tables_dir))


def freshness_breaches(spark, tables_dir, as_of=AS_OF,
                       allowed_lag_seconds=FRESHNESS_SLA_SECONDS) -> DataFrame:
    return quality.freshness_breaches(stage_rates(spark, tables_dir), as_of, allowed_lag_seconds)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the mart jobs return; the tests compare each job with it.

_SERIES_W = "PARTITION BY data_source, currency_pair ORDER BY timestamp"
_UTC = "timezone('UTC', timestamp)"

DAILY_RETURNS_SQL = f"""
SELECT *, close / NULLIF(lag(close) OVER ({_SERIES_W}), 0) - 1 AS daily_return
FROM stored_rates
"""

WEEKLY_RETURNS_SQL = f"""
SELECT data_source, currency_pair, timestamp, close,
       close / NULLIF(first_value(close) OVER (
           PARTITION BY data_source, currency_pair, date_trunc('week', {_UTC}) ORDER BY timestamp), 0) - 1
           AS weekly_return
FROM stored_rates
"""

MONTHLY_RETURNS_SQL = f"""
SELECT data_source, currency_pair, timestamp, close,
       close / NULLIF(first_value(close) OVER (
           PARTITION BY data_source, currency_pair, date_trunc('month', {_UTC}) ORDER BY timestamp), 0) - 1
           AS monthly_return
FROM stored_rates
"""

CURRENCY_PERFORMANCE_SQL = f"""
SELECT data_source, currency_pair, timestamp, close,
       close / NULLIF(lag(close) OVER ({_SERIES_W}), 0) - 1 AS daily_return,
       close / NULLIF(first_value(close) OVER (
           PARTITION BY data_source, currency_pair, date_trunc('week', {_UTC}) ORDER BY timestamp), 0) - 1
           AS weekly_return,
       close / NULLIF(first_value(close) OVER (
           PARTITION BY data_source, currency_pair, date_trunc('month', {_UTC}) ORDER BY timestamp), 0) - 1
           AS monthly_return
FROM stored_rates
"""

ROLLING_VOLATILITY_SQL = f"""
WITH d AS (
  SELECT data_source, currency_pair, timestamp,
         close / NULLIF(lag(close) OVER ({_SERIES_W}), 0) - 1 AS daily_return
  FROM stored_rates)
SELECT *, stddev_samp(daily_return) OVER ({_SERIES_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
          AS rolling_30_observation_volatility
FROM d
"""

MOVING_AVERAGES_SQL = f"""
SELECT data_source, currency_pair, timestamp, close,
       avg(close) OVER ({_SERIES_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
       avg(close) OVER ({_SERIES_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30,
       avg(close) OVER ({_SERIES_W} ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS ma_90,
       count(*) OVER ({_SERIES_W} ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS rolling_sample_count
FROM stored_rates
"""

LOG_RETURNS_SQL = f"""
WITH p AS (SELECT *, lag(close) OVER ({_SERIES_W}) AS prev FROM stored_rates)
SELECT data_source, currency_pair, timestamp, close,
       CASE WHEN close > 0 AND prev > 0 THEN ln(close / prev) END AS log_return
FROM p
"""

INTRADAY_SPREAD_SQL = """
SELECT data_source, currency_pair, timestamp, source_kind,
       CASE WHEN source_kind = 'ohlc' THEN (high - low) / NULLIF(low, 0) END AS intraday_spread_pct
FROM stored_rates
"""

LATEST_RATES_SQL = """
SELECT data_source, currency_pair, timestamp, source_kind, open, high, low, close, volume
FROM stored_rates
QUALIFY row_number() OVER (PARTITION BY data_source, currency_pair ORDER BY timestamp DESC) = 1
"""

RECENT_SERIES_SQL = """
SELECT * FROM stored_rates
WHERE close > 0 AND timestamp >= TIMESTAMPTZ '2026-05-04 00:00:00+00'
"""

STAGE_RATES_SQL = "SELECT * FROM stored_rates"


FRESHNESS_BREACHES_SQL = """
SELECT data_source, currency_pair, max(timestamp) AS latest_timestamp,
       (epoch_us(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch_us(max(timestamp))) // 1000000 AS lag_seconds
FROM stored_rates
GROUP BY data_source, currency_pair
HAVING (epoch_us(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch_us(max(timestamp))) > 2592000000000
"""

CROSS_SOURCE_DIVERGENCE_SQL = """
WITH d AS (SELECT data_source, currency_pair, CAST(timezone('UTC', timestamp) AS DATE) AS day,
                  arg_max(close, timestamp) AS close
           FROM stored_rates WHERE close IS NOT NULL GROUP BY ALL),
m AS (SELECT *, count(*) OVER (PARTITION BY currency_pair, day) AS sources,
             median(close) OVER (PARTITION BY currency_pair, day) AS median_close FROM d)
SELECT data_source, currency_pair, day, close, median_close, close / NULLIF(median_close, 0) - 1 AS deviation,
       sources::BIGINT AS sources
FROM m WHERE sources >= 2
"""

SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT data_source, currency_pair, CAST(timezone('UTC', timestamp) AS DATE) AS day
           FROM stored_rates WHERE timestamp IS NOT NULL),
s AS (SELECT data_source, currency_pair, min(day) AS f, max(day) AS l FROM d GROUP BY ALL),
c AS (SELECT data_source, currency_pair, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c.data_source, c.currency_pair, c.day, dayname(c.day) AS weekday
FROM c ANTI JOIN d USING (data_source, currency_pair, day)
WHERE isodow(c.day) <= 5
"""

"""Jobs over the landing log ``rate_landing``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxlake.operators import landing as ops
from fxlake.operators import quality
from fxlake.plans.common import output_dir
from fxlake.plans.marts import AS_OF
from fxlake.sources.tables import read_table

LOOKBACK_SECONDS = 3 * 86_400


def _landing(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "rate_landing")


def normalize_pairs(spark, tables_dir) -> DataFrame:
    return ops.normalize_pairs(_landing(spark, tables_dir))


def validate_rates(spark, tables_dir) -> DataFrame:
    return ops.validate_rates(_landing(spark, tables_dir))


def constraint_violations(spark, tables_dir) -> DataFrame:
    return quality.constraint_violations(_landing(spark, tables_dir))


def landing_quality_metrics(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    return quality.quality_metrics(_landing(spark, tables_dir), as_of)


def series_checks(spark, tables_dir) -> DataFrame:
    return quality.series_checks(_landing(spark, tables_dir))


def rejection_summary(spark, tables_dir) -> DataFrame:
    return ops.rejection_summary(_landing(spark, tables_dir))


def clean_landing_rates(spark, tables_dir) -> DataFrame:
    return ops.clean_landing_rates(_landing(spark, tables_dir))


def latest_versions(spark, tables_dir) -> DataFrame:
    return ops.latest_versions(_landing(spark, tables_dir))


def late_arrivals(spark, tables_dir, lookback_seconds=LOOKBACK_SECONDS) -> DataFrame:
    return ops.late_arrivals(_landing(spark, tables_dir), lookback_seconds)


def revised_observations(spark, tables_dir) -> DataFrame:
    return ops.revised_observations(_landing(spark, tables_dir))


def distinct_observations_approx(spark, tables_dir) -> DataFrame:
    return ops.distinct_observations_approx(_landing(spark, tables_dir))


def landing_currency_performance(spark, tables_dir) -> DataFrame:
    """Currency-performance returns straight from the cleaned landing log.

    The cleaned rows are written once: the series-size check and the windows
    then read them instead of aggregating the landing log twice.
    """
    from fxlake.config import materialize
    from fxlake.operators import returns
    clean = materialize(ops.clean_landing_rates(_landing(spark, tables_dir)), "clean_landing_rates")
    return returns.currency_performance(clean)


def quarantine_rows(spark, tables_dir, as_of=AS_OF, quarantine_dir=None) -> DataFrame:
    """Append rejected landings to the quarantine table, skipping ids already there.

    Returns this run's quarantine rows (new or already present).
    """
    from fxlake.plans.tables import append_quarantine
    rows = ops.quarantine_rows(_landing(spark, tables_dir), as_of)
    target = output_dir(spark, "quarantine", quarantine_dir)
    return append_quarantine(spark, rows, target)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the landing-log jobs return; the tests compare each job with it.

_NORMALISED_PAIR = """CASE WHEN NOT contains(translate(upper(currency_pair), '-_', '//'), '/')
          AND length(translate(upper(currency_pair), '-_', '//')) = 6
     THEN substr(upper(currency_pair), 1, 3) || '/' || substr(upper(currency_pair), 4, 3)
     ELSE translate(upper(currency_pair), '-_', '//') END"""

_FAILURE_REASON = """CASE
  WHEN normalised_pair IS NULL OR NOT regexp_full_match(normalised_pair, '[A-Z]{3}/[A-Z]{3}') THEN 'invalid_pair'
  WHEN data_source IS NULL OR timestamp IS NULL OR close IS NULL
       OR coalesce(isnan(open) OR isinf(open), false) OR coalesce(isnan(high) OR isinf(high), false)
       OR coalesce(isnan(low) OR isinf(low), false) OR coalesce(isnan(close) OR isinf(close), false)
       OR coalesce(isnan(volume) OR isinf(volume), false)
       OR source_kind IS NULL OR source_kind NOT IN ('ohlc', 'reference_rate') THEN 'malformed_value'
  WHEN close <= 0 THEN 'non_positive_close'
  WHEN source_kind = 'ohlc' AND (open IS NULL OR high IS NULL OR low IS NULL) THEN 'ohlc_missing'
  WHEN source_kind = 'ohlc' AND (open <= 0 OR high <= 0 OR low <= 0) THEN 'ohlc_non_positive'
  WHEN source_kind = 'ohlc' AND high < greatest(open, close, low) THEN 'high_inconsistent'
  WHEN source_kind = 'ohlc' AND low > least(open, close, high) THEN 'low_inconsistent'
  WHEN volume < 0 THEN 'negative_volume'
END"""

_DISTINCT_LANDINGS = """(SELECT * FROM rate_landing
   QUALIFY row_number() OVER (PARTITION BY landing_id ORDER BY fetched_at) = 1)"""

_NORMALISED = f"(SELECT *, {_NORMALISED_PAIR} AS normalised_pair FROM {_DISTINCT_LANDINGS})"

_VALIDATED = f"(SELECT *, {_FAILURE_REASON} AS failure_reason FROM {_NORMALISED})"

NORMALIZE_PAIRS_SQL = f"SELECT landing_id, currency_pair, normalised_pair FROM {_NORMALISED}"

VALIDATE_RATES_SQL = f"SELECT landing_id, normalised_pair, failure_reason FROM {_VALIDATED}"

_WELL_FORMED = "coalesce(regexp_full_match(currency_pair, '[A-Z]{3}/[A-Z]{3}'), false)"

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH r AS {_DISTINCT_LANDINGS},
dup AS (SELECT data_source, currency_pair, timestamp FROM r
        WHERE data_source IS NOT NULL AND currency_pair IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1)
SELECT landing_id, 'not_null' AS violation FROM r
 WHERE data_source IS NULL OR currency_pair IS NULL OR timestamp IS NULL OR source_kind IS NULL OR close IS NULL
UNION ALL SELECT landing_id, 'kind_domain' FROM r
 WHERE source_kind IS NOT NULL AND source_kind NOT IN ('ohlc', 'reference_rate')
UNION ALL SELECT landing_id, 'close_positive' FROM r
 WHERE close IS NOT NULL AND NOT (close > 0 AND NOT isnan(close) AND NOT isinf(close))
UNION ALL SELECT landing_id, 'ohlc_contract' FROM r
 WHERE source_kind = 'ohlc' AND (open IS NULL OR high IS NULL OR low IS NULL)
UNION ALL SELECT landing_id, 'volume_nonnegative' FROM r WHERE volume < 0
UNION ALL SELECT landing_id, 'duplicate_key' FROM r JOIN dup USING (data_source, currency_pair, timestamp)
"""

SERIES_CHECKS_SQL = f"""
SELECT data_source, normalised_pair AS currency_pair, count(*)::BIGINT AS row_count,
       count(DISTINCT timestamp) + (count(timestamp) < count(*))::INT = count(*) AS keys_unique,
       bool_and(coalesce(close > 0 AND NOT isnan(close) AND NOT isinf(close), false)) AS rates_positive,
       bool_and({_WELL_FORMED}) AS pairs_well_formed,
       count(timestamp) = count(*) AS timestamps_present
FROM {_NORMALISED}
GROUP BY data_source, normalised_pair
"""

REJECTION_SUMMARY_SQL = f"""
WITH v AS {_VALIDATED},
c AS (SELECT data_source, failure_reason, count(*) AS n FROM v GROUP BY ALL),
s AS (SELECT data_source, sum(n) AS source_rows FROM c GROUP BY ALL)
SELECT data_source, failure_reason, n::BIGINT AS rejected_rows, source_rows::BIGINT AS source_rows,
       n / source_rows AS rejected_share
FROM c JOIN s USING (data_source) WHERE failure_reason IS NOT NULL
"""

_CLEAN = f"""(SELECT data_source, normalised_pair AS currency_pair, timestamp, source_kind, open, high, low,
        close, volume, fetched_at, landing_id, run_id
 FROM {_VALIDATED} WHERE failure_reason IS NULL
 QUALIFY row_number() OVER (PARTITION BY data_source, normalised_pair, timestamp
                            ORDER BY fetched_at DESC, landing_id DESC) = 1)"""

CLEAN_LANDING_RATES_SQL = f"SELECT * FROM {_CLEAN}"

LATEST_VERSIONS_SQL = f"""
SELECT data_source, normalised_pair AS currency_pair, timestamp, source_kind, open, high, low, close, volume,
       fetched_at, landing_id
FROM {_NORMALISED}
WHERE normalised_pair IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data_source, normalised_pair, timestamp
                           ORDER BY fetched_at DESC, landing_id DESC) = 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT landing_id, data_source, normalised_pair AS currency_pair, timestamp, fetched_at,
       (epoch_us(fetched_at) - epoch_us(timestamp)) // 1000000 AS delay_seconds
FROM {_NORMALISED}
WHERE timestamp IS NOT NULL AND epoch_us(fetched_at) - epoch_us(timestamp) > 259200000000
"""

REVISED_OBSERVATIONS_SQL = f"""
WITH v AS (SELECT * FROM {_VALIDATED} WHERE failure_reason IS NULL)
SELECT data_source, normalised_pair AS currency_pair, timestamp,
       count(DISTINCT close)::BIGINT AS versions,
       arg_min(close, (fetched_at, landing_id)) AS first_close,
       arg_max(close, (fetched_at, landing_id)) AS last_close,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max(close, (fetched_at, landing_id)) - arg_min(close, (fetched_at, landing_id)) AS change
FROM v GROUP BY data_source, normalised_pair, timestamp
HAVING count(DISTINCT close) >= 2
"""

LANDING_CURRENCY_PERFORMANCE_SQL = f"""
WITH c AS {_CLEAN}
SELECT data_source, currency_pair, timestamp, close,
       close / NULLIF(lag(close) OVER (PARTITION BY data_source, currency_pair ORDER BY timestamp), 0) - 1
           AS daily_return,
       close / NULLIF(first_value(close) OVER (PARTITION BY data_source, currency_pair,
           date_trunc('week', timezone('UTC', timestamp)) ORDER BY timestamp), 0) - 1 AS weekly_return,
       close / NULLIF(first_value(close) OVER (PARTITION BY data_source, currency_pair,
           date_trunc('month', timezone('UTC', timestamp)) ORDER BY timestamp), 0) - 1 AS monthly_return
FROM c
"""

DISTINCT_OBSERVATIONS_SQL = f"""
SELECT data_source, count(*)::BIGINT AS landed_rows,
       count(DISTINCT (normalised_pair, timestamp))::BIGINT AS approx_observations
FROM (SELECT *, {_NORMALISED_PAIR} AS normalised_pair FROM rate_landing)
WHERE normalised_pair IS NOT NULL AND timestamp IS NOT NULL
GROUP BY data_source
"""

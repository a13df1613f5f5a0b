"""The dashboard series: recent live ECB rates per pair, or the offline fallback sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.config import maybe_broadcast
from fxlake.functions.pairs import is_well_formed
from fxlake.operators import returns, series
from fxlake.plans.marts import AS_OF, RECENT_DAYS
from fxlake.sources.tables import Tables

LIVE_SOURCE = "ecb_via_frankfurter"


def with_fallback_rows(live: DataFrame, fallback: DataFrame) -> DataFrame:
    """Live rows per pair; fallback rows only for pairs with no live row, labelled ``is_fallback``."""
    live = live.select("currency_pair", "timestamp", "close", F.lit(False).alias("is_fallback"))
    live_pairs = maybe_broadcast(live.select("currency_pair").distinct())
    spare = fallback.join(live_pairs, "currency_pair", "left_anti").select(
        "currency_pair", "timestamp", "close", F.lit(True).alias("is_fallback"))
    return live.unionByName(spare)


def with_fallback(spark, tables_dir, as_of=AS_OF, days=RECENT_DAYS) -> DataFrame:
    t = Tables(spark, tables_dir)
    live = returns.recent_series(t.stored_rates, as_of, days).where(F.col("data_source") == LIVE_SOURCE)
    return with_fallback_rows(live, t.fallback_rates)


def recent_series_report(spark, tables_dir, as_of=AS_OF, days=RECENT_DAYS) -> DataFrame:
    """Dashboard rows with a 7-observation moving average and per-pair checks."""
    rows = with_fallback(spark, tables_dir, as_of, days)
    checks = rows.groupBy("currency_pair").agg(
        (F.count_distinct("timestamp") == F.count(F.lit(1))).alias("keys_unique"),
        F.bool_and(F.coalesce(F.col("close") > 0, F.lit(False))).alias("rates_positive"))
    checks = checks.withColumn("pair_well_formed", is_well_formed(F.col("currency_pair")))
    laid, lay = series.layout(rows, 6, keys=["currency_pair"])
    laid = laid.withColumn("ma_7", F.avg("close").over(lay.window().rowsBetween(-6, 0)))
    out = series.finish(laid, lay).join(maybe_broadcast(checks), "currency_pair", "left")
    return out.select("currency_pair", "timestamp", "close", "is_fallback", "ma_7", "keys_unique",
                      "rates_positive", "pair_well_formed")


# Reference SQL (DuckDB, tables registered as views under their names).

WITH_FALLBACK_SQL = """
WITH live AS (SELECT currency_pair, timestamp, close, false AS is_fallback FROM stored_rates
              WHERE data_source = 'ecb_via_frankfurter' AND close > 0
                AND timestamp >= TIMESTAMPTZ '2026-05-04 00:00:00+00')
SELECT * FROM live
UNION ALL
SELECT currency_pair, timestamp, close, true FROM fallback_rates
WHERE currency_pair NOT IN (SELECT currency_pair FROM live)
"""

RECENT_SERIES_REPORT_SQL = f"""
WITH f AS ({WITH_FALLBACK_SQL}),
c AS (SELECT currency_pair, count(DISTINCT timestamp) = count(*) AS keys_unique,
             bool_and(coalesce(close > 0, false)) AS rates_positive,
             coalesce(regexp_full_match(currency_pair, '[A-Z]{{3}}/[A-Z]{{3}}'), false) AS pair_well_formed
      FROM f GROUP BY currency_pair)
SELECT f.currency_pair, f.timestamp, f.close, f.is_fallback,
       avg(f.close) OVER (PARTITION BY f.currency_pair ORDER BY f.timestamp ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           AS ma_7,
       c.keys_unique, c.rates_positive, c.pair_well_formed
FROM f JOIN c USING (currency_pair)
"""

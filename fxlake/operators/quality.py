"""Data-quality metrics and table-contract checks.

Every metric here is a (partial-then-final) aggregate, so a hot source, pair or
key is combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.config import ts_lit
from fxlake.functions.pairs import is_well_formed, normalize_pair
from fxlake.functions.validation import not_finite

SERIES = ["data_source", "currency_pair"]


def seconds_between(later, earlier):
    """Whole seconds from ``earlier`` to ``later`` (truncated toward zero)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (F.when(micros >= 0, F.floor(micros / 1_000_000))
            .otherwise(F.ceil(micros / 1_000_000))).cast("bigint")


def quality_flags() -> dict:
    """The per-row conditions counted by :func:`quality_metrics`, by output column.

    * invalid close: NULL or ``<= 0`` (NaN sorts above every number, so it passes);
    * invalid pair: not exactly BASE/QUOTE as written;
    * invalid OHLC: an ``ohlc`` row lacking open, high or low, or with low above
      the smaller / high below the larger of open and close (NULLs skipped).
    """
    ohlc = F.col("source_kind") == "ohlc"
    bad_ohlc = ohlc & (
        F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
        | (F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close")))
    return {
        "invalid_close_records": F.col("close").isNull() | (F.col("close") <= 0),
        "invalid_currency_pair_records": ~is_well_formed(F.col("currency_pair")),
        "invalid_ohlc_records": F.coalesce(bad_ohlc, F.lit(False)),
    }


def finish_metrics(agg: DataFrame, as_of) -> DataFrame:
    """Turn group counts (with ``_distinct`` keys) into the quality mart's columns."""
    return agg.select(
        "data_source", "source_kind", "total_records",
        (F.col("total_records") - F.col("_distinct")).alias("duplicate_records"),
        *quality_flags().keys(), "latest_record_timestamp",
        seconds_between(ts_lit(as_of), F.col("latest_record_timestamp")).alias("freshness_lag_seconds"))


def quality_metrics(rates: DataFrame, as_of) -> DataFrame:
    """Per ``(data_source, source_kind)``: record, duplicate and invalid counts, freshness.

    Duplicates are rows minus distinct ``(currency_pair, timestamp)``, NULL a
    value; see :func:`quality_flags` for the invalid counts.  A row may count in
    several columns.
    """
    agg = rates.groupBy("data_source", "source_kind").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(F.struct("currency_pair", "timestamp")).alias("_distinct"),
        *[F.count_if(cond).alias(name) for name, cond in quality_flags().items()],
        F.max("timestamp").alias("latest_record_timestamp"))
    return finish_metrics(agg, as_of)


def freshness_breaches(rates: DataFrame, as_of, allowed_lag_seconds: int) -> DataFrame:
    """Series whose newest observation is more than the allowed lag older than ``as_of``."""
    newest = rates.groupBy(*SERIES).agg(F.max("timestamp").alias("latest_timestamp"))
    lag = seconds_between(ts_lit(as_of), F.col("latest_timestamp"))
    exact = F.unix_micros(ts_lit(as_of)) - F.unix_micros("latest_timestamp")
    return newest.withColumn("lag_seconds", lag).where(exact > allowed_lag_seconds * 1_000_000)


def constraint_violations(landing: DataFrame) -> DataFrame:
    """One row per ``(landing_id, violation)`` of the stored table's contract.

    ``duplicate_key`` flags rows sharing a non-NULL ``(data_source,
    currency_pair, timestamp)`` with another landing id; the per-key counts are
    an aggregate joined back, so a hot key never lands in one window task.
    """
    rows = landing.dropDuplicates(["landing_id"])
    key = ["data_source", "currency_pair", "timestamp"]
    keyed = rows.where(F.col("data_source").isNotNull() & F.col("currency_pair").isNotNull()
                       & F.col("timestamp").isNotNull())
    repeated = (keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*key, F.lit(True).alias("_dup")))
    flagged = rows.join(repeated, key, "left")
    close_ok = (F.col("close") > 0) & ~not_finite(F.col("close"))
    checks = [
        ("not_null", F.col("data_source").isNull() | F.col("currency_pair").isNull()
         | F.col("timestamp").isNull() | F.col("source_kind").isNull() | F.col("close").isNull()),
        ("kind_domain", F.col("source_kind").isNotNull()
         & ~F.col("source_kind").isin("ohlc", "reference_rate")),
        ("close_positive", F.col("close").isNotNull() & ~close_ok),
        ("ohlc_contract", (F.col("source_kind") == "ohlc")
         & (F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull())),
        ("volume_nonnegative", F.col("volume") < 0),
        ("duplicate_key", F.col("_dup").isNotNull()),
    ]
    names = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return flagged.select("landing_id", F.explode(names).alias("violation"))


def series_checks(landing: DataFrame) -> DataFrame:
    """Four pass/fail checks per landed series ``(data_source, normalised pair)``.

    Two rows without a time have the same one; a NULL close or pair fails its
    check.  Unfiltered rows are checked so that a failing check is visible.
    """
    rows = landing.dropDuplicates(["landing_id"]).withColumn(
        "_pair", normalize_pair(F.col("currency_pair")))
    positive = F.coalesce((F.col("close") > 0) & ~not_finite(F.col("close")), F.lit(False))
    agg = rows.groupBy("data_source", "_pair").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("timestamp").alias("_distinct_ts"),
        F.count("timestamp").alias("_present_ts"),
        F.bool_and(positive).alias("rates_positive"),
        F.bool_and(is_well_formed(F.col("currency_pair"))).alias("pairs_well_formed"))
    return agg.select(
        "data_source", F.col("_pair").alias("currency_pair"), "row_count",
        (F.col("_distinct_ts") + (F.col("_present_ts") < F.col("row_count")).cast("int") == F.col("row_count"))
        .alias("keys_unique"),
        "rates_positive", "pairs_well_formed",
        (F.col("_present_ts") == F.col("row_count")).alias("timestamps_present"))


def cross_source_divergence(rates: DataFrame, min_sources: int = 2) -> DataFrame:
    """Per pair and UTC day: each source's last close against the median of all sources' closes.

    Each source's day is first reduced to its last close (a partial aggregate),
    so a ``(pair, day)`` group holds at most one row per provider and its
    window is bounded however hot the pair is.  Days quoted by fewer than
    ``min_sources`` sources are left out.
    """
    from pyspark.sql import Window
    daily = rates.where(F.col("close").isNotNull()).groupBy(
        "data_source", "currency_pair", F.to_date("timestamp").alias("day")).agg(
        F.max_by("close", "timestamp").alias("close"))
    w = Window.partitionBy("currency_pair", "day")
    out = (daily.withColumn("sources", F.count(F.lit(1)).over(w))
           .withColumn("median_close", F.median("close").over(w))
           .where(F.col("sources") >= min_sources))
    return out.select("data_source", "currency_pair", "day", "close", "median_close",
                      (F.try_divide(F.col("close"), F.col("median_close")) - F.lit(1.0)).alias("deviation"),
                      "sources")


def series_gaps(rates: DataFrame) -> DataFrame:
    """Weekdays (UTC, Monday to Friday) inside each series' span that have no observation.

    A series' span runs from its first to its last observation date.  The
    calendar is generated per series from its span (bounded by its length in
    days), and observed days are a per-(series, day) aggregate, so a hot series
    only adds rows, never a larger group.
    """
    days = rates.where(F.col("timestamp").isNotNull()).select(
        *SERIES, F.to_date("timestamp").alias("day")).distinct()
    spans = days.groupBy(*SERIES).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = spans.select(*SERIES, F.explode(F.sequence("_first", "_last")).alias("day"))
    weekdays = calendar.where(F.dayofweek("day").between(2, 6))
    missing = weekdays.join(days, [*SERIES, "day"], "left_anti")
    return missing.select(*SERIES, "day", F.date_format("day", "EEEE").alias("weekday"))

"""Validation rules of a canonical rate row.

The rules are checked in a fixed order and the first that fails names the row's
``failure_reason``; a valid row gets NULL.  The reason codes, in order:
invalid_pair, malformed_value, non_positive_close, ohlc_missing,
ohlc_non_positive, high_inconsistent, low_inconsistent, negative_volume.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.functions.pairs import is_well_formed

KINDS = ("ohlc", "reference_rate")

REASONS = (
    "invalid_pair", "malformed_value", "non_positive_close", "ohlc_missing",
    "ohlc_non_positive", "high_inconsistent", "low_inconsistent", "negative_volume",
)


def not_finite(c: Column) -> Column:
    """NaN or +-infinity; false for NULL."""
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def failure_reason(pair: Column, data_source: Column, timestamp: Column, kind: Column,
                   open_: Column, high: Column, low: Column, close: Column,
                   volume: Column) -> Column:
    """The first failing rule of a row whose pair is already normalised, or NULL."""
    ohlc = kind == "ohlc"
    malformed = (data_source.isNull() | timestamp.isNull() | close.isNull()
                 | not_finite(open_) | not_finite(high) | not_finite(low)
                 | not_finite(close) | not_finite(volume)
                 | ~F.coalesce(kind.isin(*KINDS), F.lit(False)))
    return (F.when(~is_well_formed(pair), "invalid_pair")
            .when(malformed, "malformed_value")
            .when(close <= 0, "non_positive_close")
            .when(ohlc & (open_.isNull() | high.isNull() | low.isNull()), "ohlc_missing")
            .when(ohlc & ((open_ <= 0) | (high <= 0) | (low <= 0)), "ohlc_non_positive")
            .when(ohlc & (high < F.greatest(open_, close, low)), "high_inconsistent")
            .when(ohlc & (low > F.least(open_, close, high)), "low_inconsistent")
            .when(volume < 0, "negative_volume"))


def row_failure_reason(pair_column: str = "currency_pair") -> Column:
    """:func:`failure_reason` over the canonical column names."""
    return failure_reason(F.col(pair_column), F.col("data_source"), F.col("timestamp"),
                          F.col("source_kind"), F.col("open"), F.col("high"), F.col("low"),
                          F.col("close"), F.col("volume"))

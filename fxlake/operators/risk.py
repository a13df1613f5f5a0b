"""Log-return statistics and illustrative scenario bands per series.

The bands are a Monte Carlo of log-normal paths.  Each path's draw is seeded
by a hash of ``(seed, series, path)`` instead of a random generator, so the
result does not depend on partitioning and reruns are identical.  Only the end
value of a path matters, and the sum of ``h`` independent normal steps with
mean ``mu`` and deviation ``sigma`` is one normal draw with mean ``h * mu`` and
deviation ``sqrt(h) * sigma``, so one draw per path suffices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators import returns, series

SERIES = ["data_source", "currency_pair"]
LABEL = "illustrative, not a forecast"
MIN_OBSERVATIONS = 5
#: Standard deviations from the mean to the 5th and 95th percentile of a normal distribution.
BAND = 1.6448536


def log_return_stats(rates: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Per series with ``min_obs`` or more rows: mean and sample deviation of log returns, latest rate."""
    lr = returns.log_returns(rates)
    agg = lr.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("log_return").alias("mu"),
        F.stddev_samp("log_return").alias("sigma"),
        F.max_by(F.struct("close", "timestamp"), "timestamp").alias("_last"))
    return agg.where(F.col("observations") >= min_obs).select(
        *SERIES, "observations", "mu", "sigma", F.col("_last.close").alias("latest_close"),
        F.col("_last.timestamp").alias("latest_timestamp"))


def _uniform(*parts) -> F.Column:
    """A uniform draw in (0, 1) from the top 53 bits of a 64-bit hash of ``parts``."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def scenario_bands(stats: DataFrame, paths: int = 10_000, horizon: int = 30, seed: int = 0) -> DataFrame:
    """5th, 50th and 95th percentile of the rate after ``horizon`` log-normal steps.

    Every series gets exactly ``paths`` rows (a generator, not a join), so the
    work per series is bounded; percentiles are exact, interpolated at
    ``(n - 1) * p``.
    """
    sims = stats.select(*SERIES, "mu", "sigma", "latest_close",
                        F.explode(F.sequence(F.lit(0), F.lit(paths - 1))).alias("path"))
    u1 = _uniform(F.lit(seed), *[F.col(c) for c in SERIES], F.col("path"), F.lit(1))
    u2 = _uniform(F.lit(seed), *[F.col(c) for c in SERIES], F.col("path"), F.lit(2))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    end = F.col("latest_close") * F.exp(F.lit(float(horizon)) * F.col("mu")
                                        + F.lit(math.sqrt(horizon)) * F.col("sigma") * z)
    bands = sims.select(*SERIES, end.alias("end")).groupBy(*SERIES).agg(
        F.percentile(F.col("end"), [0.05, 0.5, 0.95]).alias("_p"))
    out = stats.join(bands, SERIES, "inner")
    return out.select(*SERIES, "observations", "latest_close", "mu", "sigma",
                      F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p95"),
                      F.lit(LABEL).alias("label"))


def scenario_backtest(rates: DataFrame, horizon: int = 30, min_obs: int = MIN_OBSERVATIONS,
                      chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Per series, how often the rate ``horizon`` rows later fell inside the 5-95% band drawn at each origin.

    An origin is a row with ``min_obs - 1`` or more earlier ones and one ``horizon``
    rows later.  Its band uses log returns up to the origin only.  Rows
    without a positive, finite close are left out.  Outcomes within a relative
    1e-9 of a bound count as inside.
    """
    valid = rates.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select(*SERIES, "timestamp", "close")
    laid, lay = series.layout(valid, horizon + 1, chunk_rows=chunk_rows)
    laid = series.running_moments(returns.add_log_return(laid, lay), lay, "log_return", horizon, "known")
    laid = laid.withColumn("origin", F.lag("close", horizon).over(lay.window()))
    tests = series.finish(laid, lay).where(F.col("known.n") >= min_obs - 1)
    drift = horizon * F.col("known.mean")
    reach = math.sqrt(horizon) * BAND * F.sqrt(F.col("known.m2") / (F.col("known.n") - 1))
    told = tests.select(*SERIES, (F.col("close") / F.col("origin")).alias("moved"),
                        F.exp(drift - reach).alias("p05"), F.exp(drift + reach).alias("p95"))
    below, above = F.col("moved") < F.col("p05") * (1 - 1e-9), F.col("moved") > F.col("p95") * (1 + 1e-9)
    return told.groupBy(*SERIES).agg(
        F.count("*").alias("forecasts"), F.count_if(below).alias("below_p05"), F.count_if(above).alias("above_p95"),
        F.avg((~below & ~above).cast("double")).alias("coverage"), F.avg(F.col("p95") - F.col("p05")).alias("mean_width"))

"""Features of every stored observation for risk models, and a forecast of each series' next move from them."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.config import materialize, ts_lit
from fxlake.operators import returns, series

SERIES = list(series.SERIES_KEY)
ROWS = 30
#: A return this many deviations away from those before it is an anomaly.
ANOMALY = 4
FEATURES = ["data_source", "currency_pair", "timestamp", "close", "daily_return", "momentum_30", "volatility_30",
            "gap_seconds", "surprise", "is_anomaly"]
#: The features that the forecast uses, and the column that holds what each adds to it.
EFFECTS = {"daily_return": "return_effect", "momentum_30": "momentum_effect", "volatility_30": "volatility_effect"}


def _finite(value: Column) -> Column:
    """Whether a number is neither NULL nor NaN nor infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def _add_features(laid: DataFrame, lay) -> DataFrame:
    w = lay.window()
    laid = returns.add_rolling_volatility(returns.add_daily_return(laid, lay), lay, ROWS)
    earlier, frame = w.rowsBetween(-ROWS, -1), w.rowsBetween(-ROWS, 0)
    known = F.count(F.when(_finite(F.col("daily_return")), 1)).over(frame) == ROWS + 1
    usual, spread = F.avg("daily_return").over(earlier), F.stddev_samp("daily_return").over(earlier)
    return (laid.withColumn("momentum_30", F.try_divide("close", F.lag("close", ROWS).over(w)) - 1)
            .withColumnRenamed("rolling_30_observation_volatility", "volatility_30")
            .withColumn("gap_seconds", F.timestamp_diff("SECOND", F.lag("timestamp").over(w), F.col("timestamp")))
            .withColumn("surprise", F.when(known, F.try_divide(F.col("daily_return") - usual, spread)))
            .withColumn("is_anomaly", F.coalesce(F.abs("surprise") > ANOMALY, F.lit(False))))


def decision_features(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Return, momentum, volatility, gap and surprise of every observation, from it and earlier ones alone.

    ``surprise`` is how many deviations the return lies from the mean of the 30
    returns before it; it is NULL unless all of them are finite and differ.
    """
    laid, lay = series.layout(rates.select(*SERIES, "timestamp", "close"), ROWS + 1, chunk_rows=chunk_rows)
    return series.finish(_add_features(laid, lay), lay).select(*FEATURES)


def next_moves(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Every observation with finite features and its series' next move: ``actual``, at ``next_timestamp``."""
    laid, lay = series.layout(rates.select(*SERIES, "timestamp", "close"), ROWS + 2, chunk_rows=chunk_rows)
    laid = _add_features(laid, lay).withColumn("before", F.lag(F.struct("timestamp", *EFFECTS)).over(lay.window()))
    moves = series.finish(laid, lay).select(*SERIES, "before.*", F.col("timestamp").alias("next_timestamp"),
                                            F.abs("daily_return").alias("actual"))
    return moves.where(reduce(lambda a, b: a & b, [_finite(F.col(c)) for c in ["actual", *EFFECTS]]))


def explained_move_forecast(rates: DataFrame, split, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Predict the size of each series' next move from ``split`` on, with what each feature added to the prediction.

    One robust regression on the sizes of the features learns from all moves
    before ``split``.  It has no constant term, so that calm series get small
    predictions even where only lively ones were seen.  It adds up one term per feature, so a feature's Shapley
    contribution is its term less that term's mean over the training rows.
    ``baseline`` is the mean training move.  Without training rows there is no output.
    """
    sizes = {c: f"{c}_size" for c in EFFECTS}
    moves = materialize(next_moves(rates, chunk_rows).select("*", *[F.abs(c).alias(s) for c, s in sizes.items()]), "next-moves")
    scored = moves.where(F.col("timestamp") >= ts_lit(split))
    training = moves.where(F.col("next_timestamp") < ts_lit(split))
    means = training.agg(F.count("*").alias("rows"), F.avg("actual").alias("actual"), *[F.avg(s).alias(s) for s in sizes.values()]).first()
    if means["rows"]:
        # Moves are scaled to about 1, which the solver's tolerance expects.
        unit = means["actual"] or 1.0
        rows = VectorAssembler(inputCols=list(sizes.values()), outputCol="features").transform(
            training.select((F.col("actual") / unit).alias("label"), *[(F.col(s) / unit).alias(s) for s in sizes.values()]))
        model = LinearRegression(loss="huber", epsilon=1.01, fitIntercept=False).fit(rows)
        weights = [float(w) for w in model.coefficients]
    else:
        scored, weights = scored.limit(0), [0.0] * len(sizes)
    expected = sum(w * (means[s] or 0.0) for w, s in zip(weights, sizes.values()))
    effects = [(F.lit(w) * (F.col(s) - F.lit(means[s] or 0.0))).alias(EFFECTS[c]) for w, (c, s) in zip(weights, sizes.items())]
    told = scored.select(*SERIES, "timestamp", "actual", F.lit(means["actual"] or 0.0).alias("baseline"),
                         F.lit(expected).alias("expected_value"), *effects)
    return told.select(*SERIES, "timestamp", "actual", "baseline",
                       reduce(add, [F.col(c) for c in EFFECTS.values()], F.col("expected_value")).alias("prediction"),
                       "expected_value", *EFFECTS.values())

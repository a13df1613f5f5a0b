"""Which exposures move together: correlations of daily returns between all pairs of a source."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.bars import daily_bars

GROUP = ["data_source", "source_kind"]
COLUMNS = "data_source string, source_kind string, pair_a string, pair_b string, common_days long, correlation double"
MIN_DAYS = 30
#: About so many series form a block; a task compares two blocks.
BLOCK_SERIES = 64


def bar_returns(rates: DataFrame) -> DataFrame:
    """Each day's return against the series' previous day with a positive close; a series has one row a day at most."""
    days = daily_bars(rates).where((F.col("close") > 0) & (F.col("close") < float("inf")))
    before = F.lag("close").over(Window.partitionBy(*GROUP, "currency_pair").orderBy("period_start"))
    return days.select(*GROUP, "currency_pair", F.unix_date("period_start").alias("day"),
                       (F.col("close") / before - 1).alias("move")).where("move is not null")


def _correlated(x: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of one series with each column of ``others``; NaN marks days without a return."""
    both = ~np.isnan(x)[:, None] & ~np.isnan(others)
    days = both.sum(axis=0)
    sides = []
    for values in (np.broadcast_to(x[:, None], others.shape), others):
        moves = np.any(both & (values != values[both.argmax(axis=0), np.arange(others.shape[1])]), axis=0)
        centred = np.where(both, values, 0.0)
        centred = np.where(both, centred - centred.sum(axis=0) / np.maximum(days, 1), 0.0)
        sides.append((moves, centred))
    (moves_x, cx), (moves_y, cy) = sides
    with np.errstate(invalid="ignore", divide="ignore"):
        r = (cx * cy).sum(axis=0) / np.sqrt((cx * cx).sum(axis=0)) / np.sqrt((cy * cy).sum(axis=0))
    return days, np.where(moves_x & moves_y, np.clip(r, -1, 1), np.nan)


def _compare_blocks(series: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """Correlations between two blocks of series, or within one."""
    series = series.sort_values("currency_pair").reset_index(drop=True)
    days = np.unique(np.concatenate(series["days"].to_list()))
    table = np.full((len(days), len(series)), np.nan)
    for i, (at, moves) in enumerate(zip(series["days"], series["moves"])):
        table[np.searchsorted(days, at), i] = moves
    pairs, block = series["currency_pair"].to_numpy(), series["block"].to_numpy()
    within, found = series["left"].iloc[0] == series["right"].iloc[0], []
    for i in range(len(series)):
        later = np.arange(i + 1, len(series))
        later = later if within else later[block[later] != block[i]]
        if len(later):
            common, r = _correlated(table[:, i], table[:, later])
            found.append(pd.DataFrame({"pair_a": pairs[i], "pair_b": pairs[later], "common_days": common, "correlation": r}))
    out = pd.concat(found) if found else pd.DataFrame(columns=["pair_a", "pair_b", "common_days", "correlation"], dtype=object)
    out = out[out["common_days"] >= min_days].astype({"common_days": "int64", "correlation": object})
    out["correlation"] = out["correlation"].where(out["correlation"].notna(), None)
    return out.assign(**{c: series[c].iloc[0] for c in GROUP})[[*GROUP, "pair_a", "pair_b", "common_days", "correlation"]]


def return_correlations(rates: DataFrame, min_days: int = MIN_DAYS, block_series: int = BLOCK_SERIES) -> DataFrame:
    """Correlation of the daily returns of every two pairs that share at least ``min_days`` days, per source and kind.

    It is NULL where either side's returns are all equal.  Series are dealt into
    blocks, and each task compares two of them: returns travel once per block and
    not once per pair, and no task holds more than two blocks.
    """
    moves = bar_returns(rates).groupBy(*GROUP, "currency_pair").agg(F.sort_array(F.collect_list(F.struct("day", "move"))).alias("m"))
    most = rates.groupBy(*GROUP).agg(F.count_distinct("currency_pair").alias("n")).agg(F.max("n")).first()[0] or 0
    blocks = -(-most // block_series) or 1
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = moves.select(*GROUP, "currency_pair", F.col("m.day").alias("days"), F.col("m.move").alias("moves"),
                          F.pmod(F.xxhash64("currency_pair"), F.lit(blocks)).cast("int").alias("block"), other.alias("other"))
    met = placed.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")).drop("other")
    return met.groupBy(*GROUP, "left", "right").applyInPandas(lambda rows: _compare_blocks(rows, min_days), COLUMNS)

"""Skew-safe layout for windows over keyed, ordered time series.

Every mart frames rows of a series ``(data_source, currency_pair)`` in
timestamp order: the previous row, the last 30 or 90 rows, the first row of a
week or month.  A plain ``Window.partitionBy(series)`` puts each series into
one task, which is fine while series are small but not when one series holds
a large share of all rows.

:func:`layout` therefore checks the largest series first (one aggregate over
the key columns):

* every series at most ``chunk_rows`` long: one shuffle on the series key, and
  all windows (including per-week and per-month ones) share it;
* otherwise each row gets its 0-based ordinal in the series from a global
  sort, rows are cut into chunks of ``chunk_rows`` consecutive rows, and the
  last ``halo`` rows of each chunk are copied into the next one.  A frame that
  reaches at most ``halo`` rows back then sees exactly the rows it needs, and
  no task holds more than ``chunk_rows + halo`` rows.

Period anchors (the first value of a week or month) may lie in an earlier
chunk; :func:`period_first` joins them in from a small per-period aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxlake.config import materialize, maybe_broadcast

CHUNK_ROWS = 1_000_000
SERIES_KEY = ("data_source", "currency_pair")

_RN, _CHUNK, _HALO = "_rn", "_chunk", "_halo"


@dataclass
class Layout:
    """How a laid-out frame is partitioned for windows."""

    keys: list
    order: list
    chunked: bool
    halo: int
    chunk_rows: int
    helpers: list = field(default_factory=list)

    def window(self, *extra: Column | str) -> WindowSpec:
        """Window over one series (plus ``extra`` partition columns), in series order."""
        parts = [*self.keys, *([_CHUNK] if self.chunked else []), *extra]
        order = [F.col(_RN)] if self.chunked else list(self.order)
        return Window.partitionBy(*parts).orderBy(*order)


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def largest_series(df: DataFrame, keys) -> int:
    """Rows in the largest group of ``keys`` (0 for an empty input)."""
    row = df.groupBy(*keys).count().agg(F.max("count").alias("m")).first()
    return int(row["m"] or 0)


def with_ordinal(df: DataFrame, keys, order) -> DataFrame:
    """Add ``_rn``, the 0-based position of each row in its series order.

    A global sort range-partitions the rows, so a long series is spread over
    many tasks; ``monotonically_increasing_id`` then numbers rows inside each
    sorted partition, and a small per-(series, partition) count table turns
    those numbers into series ordinals.  The ids depend on how the sorted rows
    fall into partitions, so the sorted rows are written once: every later
    branch, and any recomputation after a lost executor, sees the same ids.
    """
    keys, order = list(keys), list(order)
    sorted_ = materialize(df.orderBy(*[F.col(k) for k in keys], *order).withColumn(
        "_mid", F.monotonically_increasing_id()), "series-sorted")
    sorted_ = (sorted_.withColumn("_pid", F.shiftright("_mid", 33))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    segments = sorted_.groupBy(*keys, "_pid").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    segments = maybe_broadcast(segments.drop("_n"))
    joined = sorted_.alias("r").join(
        segments.alias("s"),
        _null_safe_on(sorted_.alias("r"), segments.alias("s"), [*keys, "_pid"]), "inner")
    return joined.select(
        "r.*", (F.col("s._offset") + F.col("r._pos") - F.col("s._first_pos")).alias(_RN)
    ).drop("_mid", "_pid", "_pos")


def layout(df: DataFrame, halo: int, keys=SERIES_KEY, order=("timestamp",),
           chunk_rows: int = CHUNK_ROWS, largest: int | None = None) -> tuple[DataFrame, Layout]:
    """Lay out ``df`` for windows reaching at most ``halo`` rows back.

    ``largest`` is the size of the largest series when the caller already
    knows it (several marts over one table need the check only once).
    Returns the laid-out frame and its :class:`Layout`; pass both to
    :func:`finish` after adding window columns.
    """
    if halo >= chunk_rows:
        raise ValueError("halo must be smaller than chunk_rows")
    keys = list(keys)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    largest = largest_series(df, keys) if largest is None else largest
    if largest <= chunk_rows:
        return df.repartition(*[F.col(k) for k in keys]), Layout(keys, order, False, halo, chunk_rows)
    ranked = with_ordinal(df, keys, order)
    in_tail = (F.col(_RN) % chunk_rows) >= (chunk_rows - halo)
    shifts = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    laid = (ranked.withColumn("_shift", F.explode(shifts))
            .withColumn(_CHUNK, F.floor(F.col(_RN) / chunk_rows) + F.col("_shift"))
            .withColumn(_HALO, F.col("_shift") == 1)
            .drop("_shift"))
    return laid, Layout(keys, order, True, halo, chunk_rows, [_RN, _CHUNK, _HALO])


def period_first(laid: DataFrame, lay: Layout, value: str, period: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` on the first row (in series order) of the row's period.

    The anchor is the last period start at or before the row, over the same
    window as every other series frame, so no extra sort is needed.  In the
    chunked layout a period whose first row lies before the visible part of a
    chunk takes its anchor from a small per-period aggregate instead.
    """
    p, start, local_col = f"_period_{name}", f"_start_{name}", f"_local_{name}"
    w = lay.window()
    laid = laid.withColumn(p, period).withColumn(start, F.lag(p, 1).over(w))
    laid = laid.withColumn(start, F.col(start).isNull() | (F.col(start) != F.col(p)))
    marked = F.when(F.col(start), F.struct(F.col(value).alias("v")))
    local = F.last(marked, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))["v"]
    laid = laid.withColumn(local_col, local)
    if not lay.chunked:
        return laid.withColumn(name, F.col(local_col)).drop(p, start, local_col)
    # At most one period per chunk boundary starts before the chunk's visible
    # rows, so the carry table stays small.
    own = laid.where(~F.col(_HALO))
    firsts = own.groupBy(*lay.keys, p).agg(
        F.min_by(F.struct(F.col(value).alias("v")), _RN).alias("_carry"), F.min(_RN).alias("_first_rn"),
        F.max(_RN).alias("_last_rn"))
    visible_start = F.floor(F.col("_last_rn") / lay.chunk_rows) * lay.chunk_rows - lay.halo
    carry = maybe_broadcast(firsts.where(F.col("_first_rn") < visible_start).select(*lay.keys, p, "_carry"))
    out = laid.alias("l").join(carry.alias("c"),
                               _null_safe_on(laid.alias("l"), carry.alias("c"), [*lay.keys, p]), "left")
    # A carried first value counts even where it is NULL.
    anchor = F.when(F.col("c._carry").isNotNull(), F.col("c._carry.v")).otherwise(F.col(f"l.{local_col}"))
    return (out.select("l.*", anchor.alias(name))
            .drop(p, start, local_col))


def running_moments(laid: DataFrame, lay: Layout, value: str, rows_back: int, name: str) -> DataFrame:
    """Add ``name``: count ``n``, ``mean`` and ``m2`` (squared distances from it) of ``value`` from the series' start.

    They end ``rows_back`` rows before the current one.  In the chunked layout a
    task sees its chunk only; what lies before comes from one aggregate per chunk.
    ``value`` must look one row back at most, and the halo must be ``rows_back + 1``.
    """
    frame = lay.window().rowsBetween(Window.unboundedPreceding, -rows_back)
    n = F.count(value)
    here = F.struct(n.over(frame).alias("n"), F.coalesce(F.avg(value).over(frame), F.lit(0.0)).alias("mean"),
                    F.coalesce(F.var_pop(value).over(frame) * n.over(frame), F.lit(0.0)).alias("m2"))
    if not lay.chunked:
        return laid.withColumn(name, here)
    # The first row of a halo has no value in its new chunk, so it belongs to what lies before.
    chunk = F.ceil((F.col(_RN) + lay.halo) / lay.chunk_rows)
    parts = laid.where(~F.col(_HALO)).groupBy(*lay.keys, chunk.alias(_CHUNK)).agg(
        n.alias("n"), F.coalesce(F.avg(value), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop(value) * n, F.lit(0.0)).alias("m2"))
    upto = Window.partitionBy(*lay.keys).orderBy(_CHUNK)
    total = F.sum("n").over(upto)
    mean = F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("mean")).over(upto), total), F.lit(0.0))
    spread = F.sum(F.col("m2") + F.col("n") * F.col("mean") * F.col("mean")).over(upto) - total * mean * mean
    carry = maybe_broadcast(parts.select(*lay.keys, _CHUNK, F.struct(
        total.alias("n"), mean.alias("mean"), F.greatest(spread, F.lit(0.0)).alias("m2")).alias("_before")))
    both = laid.withColumn("_here", here).alias("l").join(
        carry.alias("c"), _null_safe_on(laid.alias("l"), carry.alias("c"), [*lay.keys, _CHUNK]), "left").select("l.*", "c._before")
    a, b = F.col("_before"), F.col("_here")
    count = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    merged = F.struct(count.alias("n"), (a["mean"] + F.coalesce(F.try_divide(apart * b["n"], count), F.lit(0.0))).alias("mean"),
                      (a["m2"] + b["m2"] + F.coalesce(F.try_divide(apart * apart * a["n"] * b["n"], count), F.lit(0.0))).alias("m2"))
    return both.withColumn(name, F.when(a.isNull(), b).otherwise(merged)).drop("_before", "_here")


def finish(laid: DataFrame, lay: Layout) -> DataFrame:
    """Drop halo copies and helper columns."""
    if lay.chunked:
        laid = laid.where(~F.col(_HALO))
    return laid.drop(*lay.helpers)


def ordinal(df: DataFrame, keys=SERIES_KEY, order=("timestamp",), chunk_rows: int = CHUNK_ROWS,
            largest: int | None = None) -> DataFrame:
    """Add ``_rn``, each row's 0-based position in its series.

    While every series is at most ``chunk_rows`` long a ``row_number`` window
    does it; a longer series is numbered through a global sort instead, so it
    is never gathered into one task.
    """
    keys = list(keys)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    largest = largest_series(df, keys) if largest is None else largest
    if largest <= chunk_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(_RN, F.row_number().over(w) - 1)
    return with_ordinal(df, keys, order)

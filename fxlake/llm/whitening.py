"""Embedding whitening: uncorrelated components of unit variance, from exact integer sums.

Every entry c of a vector becomes the integer floor(64 c) + 1,000,000.  Blocks
of rows are turned into bit planes: the k-th bits of one dimension, 64 rows to
a word.  The number of ones that two planes share, times the weight of their
bits, adds up to the exact sum of products of two dimensions.  Spark adds up
the blocks' sums as whole numbers; only the centred result becomes floating
point, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
_BLOCK = 8192
#: Entries whose integer would pass this are held at it, so that sums over all rows stay exact.
_LARGEST = 1 << 50

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def usable(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Rows (vec_id, embedding) whose vector is there and holds finite numbers only.

    Vectors of another length than ``dimensions``, by default the most common
    one, are left out too.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    if dimensions is None:
        sizes = rows.groupBy(F.size("embedding").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()
        dimensions = sizes[0] or 0
    return rows.where(F.size("embedding") == dimensions)


def _steps(batch: pa.RecordBatch) -> np.ndarray:
    """floor(64 c) of every entry, a row for each vector."""
    column = batch.column("embedding")
    entries = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * entries), -_LARGEST, _LARGEST).astype(np.int64)


def shared_bits(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of all columns with each other, for rows of whole numbers from 0.

    Bits of equal weight are counted together; the sums are Python integers
    where 64 bits could be too few.
    """
    width = int(rows.max(initial=0)).bit_length()
    planes = []
    for bit in range(width):
        bits = np.packbits((rows >> np.uint64(bit)) & np.uint64(1) != 0, axis=0)
        planes.append(np.ascontiguousarray(np.pad(bits, ((0, -len(bits) % 8), (0, 0))).T).view(np.uint64))
    wide = 2 * width + len(rows).bit_length() > 62
    total = np.zeros((rows.shape[1],) * 2, object if wide else np.int64)
    for a in range(width):
        for b in range(a, width):
            both = np.bitwise_count(planes[a][:, None] & planes[b][None]).sum(-1, dtype=np.int64)
            both = both + both.T if a != b else both
            total += (both.astype(object) if wide else both) * (1 << (a + b))
    return total


def _block_sums(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the columns, by way of the columns above their least value."""
    least = steps.min(0)
    above = (steps - least).astype(np.uint64)
    low, high = least.astype(object), above.astype(object).sum(0) if above.max() >> np.uint64(40) else above.sum(0).astype(object)
    products = shared_bits(above).astype(object)
    return high + len(steps) * low, products + np.outer(low, high) + np.outer(high, low) + len(steps) * np.outer(low, low)


@dataclass
class Whitener:
    """What is needed to whiten a vector: sums, axes (a column each) and how much each explains.

    ``sums`` are those of floor(64 c).  Axes without variance hold NaN.
    """

    count: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        mean = [divmod(s, self.count) for s in self.sums]
        whole, part = np.array([m[0] for m in mean], np.int64), np.array([m[1] / self.count for m in mean])
        return ((steps - whole).astype(np.float64) - part) @ self.axes

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """The squared distance of n x from the sums, exactly; None where it passes 64 bits."""
        apart = (steps - np.array([s // self.count for s in self.sums], np.int64)).astype(object) if np.abs(steps).max(initial=0) >> 40 else (
            steps - np.array([s // self.count for s in self.sums], np.int64))
        rest = np.array([s % self.count for s in self.sums])
        reach = (float(np.abs(apart).max(initial=0)) + 1) * self.count
        if reach * reach * len(self.sums) < 2.0 ** 62:
            return ((apart * self.count - rest) ** 2).sum(1).tolist()
        exact = ((apart.astype(object) * self.count - rest.astype(object)) ** 2).sum(1).tolist()
        return [d if d < 1 << 63 else None for d in exact]


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit on all rows of :func:`usable` vectors; None without any.

    Only one number for each two dimensions reaches the driver.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, single, products = 0, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                steps = _steps(batch.slice(at, _BLOCK))
                s, p = _block_sums(steps)
                count, single, products = count + len(steps), single + s, products + p
        if count:
            d = len(single)
            i, j = np.triu_indices(d)
            cells = [count, *single.tolist(), *products[i, j].tolist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([-1, *[-1] * d, *i.tolist()], pa.int32()), pa.array([-1, *range(d), *j.tolist()], pa.int32()),
                pa.array([Decimal(c) for c in cells], pa.decimal128(38, 0))], ["i", "j", "total"])

    rows = vectors.select("embedding").mapInArrow(sums, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(
        F.sum("total").alias("total")).collect()
    cells = {(r["i"], r["j"]): int(r["total"]) for r in rows}
    n = cells.pop((-1, -1), 0)
    if not n:
        return None
    d = sum(i == -1 for i, _ in cells)
    single = [cells[-1, j] for j in range(d)]
    variance = np.empty((d, d))
    for i in range(d):
        for j in range(i, d):
            variance[i, j] = variance[j, i] = (n * cells[i, j] - single[i] * single[j]) / (n * n)
    values, axes = np.linalg.eigh(variance)
    order = np.argsort(-values, kind="stable")[:components]
    values, axes, trace = values[order], axes[:, order], np.trace(variance)
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(len(order))] < 0, -1.0, 1.0)
    varied = values > d * np.finfo(float).eps * max(values[0], 0)
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    return Whitener(n, single, scaled, np.maximum(values, 0) / trace if trace else np.full(len(order), np.nan))


def identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity, as measured."""
    axes = np.flatnonzero(~np.isnan(whitener.axes[0]))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, products = np.zeros(len(axes)), np.zeros((len(axes),) * 2)
        for batch in batches:
            found = whitener.whiten(_steps(batch))[:, axes]
            single += found.sum(0)
            products += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array([np.append(single, products).tolist()], pa.list_(pa.float64()))], ["sums"])

    parts = vectors.select("embedding").mapInArrow(moments, "sums array<double>").select(F.posexplode("sums").alias("at", "part"))
    total = np.array([r["total"] for r in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()])
    if not total.size:
        return 0.0
    mean = total[:len(axes)] / whitener.count
    covariance = total[len(axes):].reshape(len(axes), -1) / whitener.count - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(axes))).max())


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows :data:`WHITENED`: every usable vector's value on each of the strongest components.

    Components are numbered from 1 by falling variance, and there are no more
    than dimensions.  ``whitened`` is NULL on a component without variance,
    ``explained`` where no vector differs from another, and ``deviation`` where
    it does not fit 64 bits.  Repeated rows and missing ids are whitened like any other.
    """
    rows = usable(vectors)
    whitener = fit_whitener(rows, components)
    if whitener is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error, k = identity_error(rows, whitener), whitener.axes.shape[1]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, count = _steps(batch), batch.num_rows
            each = np.repeat(np.arange(count), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                pa.array(np.full(count * k, whitener.count)), pa.array(whitener.deviations(steps), pa.int64()).take(pa.array(each)),
                pa.array(whitener.whiten(steps).ravel(), from_pandas=True), pa.array(np.tile(whitener.explained, count), from_pandas=True),
                pa.array(np.full(count * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(whiten, WHITENED)


def corpus_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten every vector of ``embeddings``."""
    return whiten_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

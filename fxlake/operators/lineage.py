"""Tamper-evident Merkle roots over reference-rate series.

A leaf is the SHA-256 hex of ``yyyy-MM-dd|BASE|QUOTE|close(10 dp)|ECB_REFERENCE_RATE``;
leaves are ordered by timestamp (ties by leaf hash).  A parent is the SHA-256
hex of ``<left>:<right>``; a level with an odd count pairs its last node with
itself; a single leaf is its own root.  ``[a, b, c]`` and ``[a, b, c, c]``
share a root, which is why roots are always compared with their leaf count.

The tree is built bottom-up with one shuffle per :data:`LEVELS_PER_ROUND`
levels: rows are grouped by ``(series, index >> LEVELS_PER_ROUND)``, so a
group never holds more than ``2 ** LEVELS_PER_ROUND`` nodes, and the levels
inside a group are array expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.config import materialize, maybe_broadcast, ts_lit
from fxlake.functions.hashing import hex_sha256, leaf_text
from fxlake.operators import series

SERIES = ["data_source", "currency_pair"]
LEVELS_PER_ROUND = 8
REFERENCE_KIND = "reference_rate"


def leaf_hashes(rates: DataFrame) -> DataFrame:
    """Leaf text and hash of every reference-rate observation."""
    rows = rates.where(F.col("source_kind") == REFERENCE_KIND)
    text = leaf_text(F.col("timestamp"), F.col("currency_pair"), F.col("close"))
    return rows.select(*SERIES, "timestamp", text.alias("leaf_text")).withColumn(
        "leaf_hash", hex_sha256(F.col("leaf_text")))


def _pair_level(a: Column) -> Column:
    """Hash neighbours ``(2j, 2j+1)`` of a level; an odd last node pairs with itself."""
    half = F.floor((F.size(a) + 1) / 2).cast("int")
    return F.transform(
        F.sequence(F.lit(0), half - 1),
        lambda j: F.sha2(F.concat(F.element_at(a, 2 * j + 1), F.lit(":"),
                                  F.coalesce(F.try_element_at(a, 2 * j + 2), F.element_at(a, 2 * j + 1))), 256))


def merkle_roots(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Per reference-rate series: ``leaf_count`` and ``merkle_root``."""
    return tree_roots(leaf_hashes(rates).select(*SERIES, "timestamp", "leaf_hash"), SERIES, chunk_rows)


def tree_roots(leaves: DataFrame, keys: list[str], chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """``leaf_count`` and ``merkle_root`` of the leaves (timestamp, leaf_hash) of each value of ``keys``."""
    # Written, because reading all leaves is what takes long: once gives the size of every tree and of the largest.
    counts = materialize(leaves.groupBy(*keys).agg(F.count(F.lit(1)).alias("leaf_count")), "leaf-counts")
    largest = counts.agg(F.max("leaf_count")).first()[0] or 0
    if largest == 0:
        return leaves.select(*keys, F.lit(0).cast("bigint").alias("leaf_count"),
                             F.col("leaf_hash").alias("merkle_root")).limit(0)
    nodes = series.ordinal(leaves, keys, ["timestamp", "leaf_hash"], chunk_rows=chunk_rows, largest=largest)
    nodes = nodes.select(*keys, F.col("_rn").alias("idx"), F.col("leaf_hash").alias("h"))
    nodes = nodes.join(maybe_broadcast(counts), keys, "inner")
    depth = math.ceil(math.log2(largest)) if largest > 1 else 0
    level = 0
    while level < depth:
        step = min(LEVELS_PER_ROUND, depth - level)
        grouped = nodes.groupBy(*keys, "leaf_count", F.shiftright("idx", step).alias("idx")).agg(
            F.array_sort(F.collect_list(F.struct("idx", "h"))).alias("_nodes"))
        grouped = grouped.withColumn("_a", F.transform("_nodes", lambda x: x["h"])).drop("_nodes")
        for j in range(step):
            # Nodes of the whole series at this level; the top node is never re-hashed.
            width = F.ceil(F.col("leaf_count") / F.lit(float(2 ** (level + j))))
            grouped = grouped.withColumn("_a", F.when(width > 1, _pair_level(F.col("_a"))).otherwise(F.col("_a")))
        nodes = grouped.select(*keys, "leaf_count", "idx", F.element_at("_a", 1).alias("h"))
        level += step
    return nodes.select(*keys, "leaf_count", F.col("h").alias("merkle_root"))


def roots_after_runs(rates: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows (series, run, leaf_count, merkle_root): the roots after each run of the series it ``touched``.

    ``rates`` has for each rate what it was ``before`` the first run, if it was
    there, and its ``changes`` by run.  Every version of a leaf is hashed once.
    """
    old = F.when(F.col("before").isNotNull(), F.array(F.struct(F.lit(0).alias("run"), "before.source_kind", "before.close")))
    new = F.transform("changes", lambda c: F.struct(c["run"].alias("run"), c["source_kind"].alias("source_kind"), c["close"].alias("close")))
    each = rates.select(*SERIES, "timestamp", F.concat(F.coalesce(old, F.slice(new, 1, 0)), new).alias("all")).select(
        "*", F.posexplode("all").alias("at", "v"))
    versions = each.select(*SERIES, "timestamp", F.col("v.source_kind").alias("source_kind"), F.col("v.close").alias("close"),
                           F.col("v.run").alias("since"), F.get("all", F.col("at") + 1)["run"].alias("until"))
    versions = versions.where(F.col("source_kind") == REFERENCE_KIND).withColumn(
        "leaf_hash", hex_sha256(leaf_text(F.col("timestamp"), F.col("currency_pair"), F.col("close"))))
    current = (F.col("since") <= F.col("run")) & (F.col("until").isNull() | (F.col("run") < F.col("until")))
    leaves = versions.join(maybe_broadcast(touched), SERIES).where(current).select(*SERIES, "run", "timestamp", "leaf_hash")
    return tree_roots(materialize(leaves, "run-leaves"), [*SERIES, "run"])


def _sibling(level: Column, at: Column) -> Column:
    """The partner of a node; a last node without one is its own, to its right."""
    left = at % 2 == 1
    return F.struct(F.when(left, "left").otherwise("right").alias("side"), F.when(left, F.get(level, at - 1)).otherwise(
        F.coalesce(F.get(level, at + 1), F.get(level, at))).alias("hash"))


def merkle_proofs(rates: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Every reference rate with its place among the leaves, its siblings up to the root, and the root.

    The tree is built as for :func:`merkle_roots`, up to :data:`LEVELS_PER_ROUND`
    levels at a time.  Each round keeps its levels; then proofs are handed down
    from the root, each group of nodes adding the siblings inside it.
    """
    leaves = leaf_hashes(rates).select(*SERIES, "timestamp", "leaf_hash")
    largest = series.largest_series(leaves, SERIES)
    counts = maybe_broadcast(leaves.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("leaf_count")))
    nodes = series.ordinal(leaves, SERIES, ["timestamp", "leaf_hash"], chunk_rows=chunk_rows, largest=largest).join(counts, SERIES)
    nodes = nodes.select(*SERIES, "leaf_count", F.col("_rn").alias("idx"), F.col("leaf_hash").alias("h"), "timestamp")
    depth, level, rounds = math.ceil(math.log2(largest)) if largest > 1 else 0, 0, []
    while level < depth or not rounds:
        step = min(LEVELS_PER_ROUND, max(depth - level, 1))
        grouped = nodes.groupBy(*SERIES, "leaf_count", F.shiftright("idx", step).alias("idx")).agg(
            F.array_sort(F.collect_list(F.struct("idx", "h", "timestamp"))).alias("nodes")).withColumn("a0", F.transform("nodes", lambda n: n["h"]))
        for j in range(step):
            paired = F.col("leaf_count") > 2 ** (level + j)  # the top node is never hashed again
            grouped = grouped.withColumn(f"a{j + 1}", F.when(paired, _pair_level(F.col(f"a{j}"))).otherwise(F.col(f"a{j}")))
        grouped = materialize(grouped, "merkle-levels")
        rounds.append((grouped, level, step))
        nodes = grouped.select(*SERIES, "leaf_count", "idx", F.get(f"a{step}", F.lit(0)).alias("h"), F.lit(None).cast("timestamp").alias("timestamp"))
        level += step
    above = nodes.select(*SERIES, "idx", F.array().cast("array<struct<side:string,hash:string>>").alias("above"), F.col("h").alias("merkle_root"))
    for grouped, level, step in reversed(rounds):
        node = grouped.join(above, [*SERIES, "idx"]).select("*", F.posexplode("nodes").alias("at", "node"))
        inside = F.array(*[F.when(F.col("leaf_count") > 2 ** (level + j), _sibling(F.col(f"a{j}"), F.shiftright("at", j))) for j in range(step)])
        above = node.select(*SERIES, F.col("node.idx").alias("idx"), F.concat(F.array_compact(inside), "above").alias("above"), "merkle_root",
                            F.col("node.h").alias("leaf_hash"), F.col("node.timestamp").alias("timestamp"))
    return above.select(*SERIES, "timestamp", F.col("idx").cast("long").alias("leaf_index"), "leaf_hash", F.col("above").alias("proof"), "merkle_root")


def seal(rates: DataFrame, batch_id: str, created_at) -> DataFrame:
    roots = merkle_roots(rates)
    return roots.select(F.lit(batch_id).alias("batch_id"), *SERIES, "leaf_count", "merkle_root",
                        ts_lit(created_at).alias("created_at"))


def verify_roots(rates: DataFrame, sealed: DataFrame) -> DataFrame:
    """Compare sealed roots with recomputed ones: intact, tampered, missing or unsealed."""
    computed = merkle_roots(rates).select(
        *SERIES, F.col("merkle_root").alias("computed_root"), F.col("leaf_count").alias("computed_leaf_count"))
    stored = sealed.select(*SERIES, "batch_id", F.col("merkle_root").alias("sealed_root"),
                           F.col("leaf_count").alias("sealed_leaf_count"))
    both = stored.join(computed, SERIES, "full")
    status = (F.when(F.col("sealed_root").isNull() & F.col("batch_id").isNull(), "unsealed")
              .when(F.col("computed_root").isNull(), "missing")
              .when((F.col("sealed_root") == F.col("computed_root"))
                    & (F.col("sealed_leaf_count") == F.col("computed_leaf_count")), "intact")
              .otherwise("tampered"))
    return both.select(*SERIES, "batch_id", "sealed_root", "computed_root", "sealed_leaf_count",
                       "computed_leaf_count", status.alias("status"))

"""Connected components of large graphs by a distributed union-find."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.config import materialize, settled


def _roots(parents: DataFrame) -> DataFrame:
    """Point every node (node, parent) at the root of its tree; each step halves the ways.

    Nodes that are there already are set aside, so later steps write only the rest.
    """
    arrived, moving = [], parents
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        nearer = materialize(moving.join(above, "parent").select("node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")),
                             "union-find")
        arrived.append(nearer.where("NOT moved").select("node", "parent"))
        moving = nearer.where("moved").select("node", "parent")
        if moving.isEmpty():
            return reduce(DataFrame.unionByName, arrived)
        parents = reduce(DataFrame.unionByName, arrived, moving)


def components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Rows (node, component), written, for every node of the edges (a, b); a component is named by its least node.

    With the components ``known`` from earlier edges, only what the new ones
    join is worked on, and the result covers both.

    Each round hooks every root to its least neighbour, flattens the trees and
    keeps the edges that still join two of them, so a long chain takes few
    rounds.  Rounds are written to the shared folder, which keeps plans short
    and survives lost executors.
    """
    return settled(lambda: _components(edges) if known is None else _continued(edges, known), "components")


def _continued(edges: DataFrame, known: DataFrame) -> DataFrame:
    for end in "ab":
        at = known.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
        edges = edges.join(at, end, "left").withColumn(end, F.coalesce(f"of_{end}", end)).drop(f"of_{end}")
    joined = _components(edges)
    to = joined.select(F.col("node").alias("component"), F.col("component").alias("root"))
    return known.join(to, "component", "left").select("node", F.coalesce("root", "component").alias("component")).unionByName(
        joined.join(known, "node", "left_anti"))


def _components(edges: DataFrame) -> DataFrame:
    left = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       "union-find")
    found = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = _roots(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("parent")))
        to = roots.select(F.col("node").alias("component"), F.col("parent").alias("root"))
        found = roots.withColumnRenamed("parent", "component") if found is None else materialize(
            found.join(to, "component", "left").select("node", F.coalesce("root", "component").alias("component")), "union-find")
        a, b = (roots.select(F.col("node").alias(c), F.col("parent").alias(f"root_{c}")) for c in "ab")
        left = materialize(left.join(a, "a").join(b, "b").where("root_a <> root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "union-find")
    return left.select(F.col("a").alias("node"), F.col("b").alias("component")) if found is None else found

"""N-gram Jaccard join: every link between documents that share most of their word 5-grams.

The join is exact.  Tokens (hashed 5-grams) have one global order, rare ones
first.  Two documents with a Jaccard similarity of 0.75 or more share at least
k tokens among the first n/4 + k of each, for every k, so only these prefixes
are compared.  A document whose prefix holds frequent tokens gets a longer one
and must share correspondingly more tokens before a pair is verified; how many
exactly follows from both sizes and both prefix lengths.

Large groups of near copies would give pairs without end.  So documents are
first compared with one pivot per shared token, the one with the fewest tokens of its
own, which is nearest to what its copies have in common.  That joins such groups
with a number of comparisons in proportion to their size.  Only pairs that are not yet
in one component are then looked at each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.config import materialize, maybe_broadcast, settled
from fxlake.llm.components import components

SIZE = 5
MAX_MATCHES = 6
#: Counters over all tokens of the corpus; frequent tokens stand out of their bucket's average.
BUCKETS = 1 << 18
_TEXTS_AT_ONCE = 2000
#: Odd numbers that tell the places of a run's words apart.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Each number with its bits spread over all 64."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _ends(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, counts.dtype), np.cumsum(counts, dtype=counts.dtype)])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, with A-Z in lower case, and where each text's words end."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    named = words.filter(pa.array(filled)).dictionary_encode()
    distinct = pd.util.hash_array(named.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False)
    return distinct[named.indices.to_numpy()], _ends(filled.astype(np.int64))[split.offsets.to_numpy()]


def word_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A hash of each text's words, NULL if it has none; the hashes of all runs of :data:`SIZE` words; where each text's runs end.

    A text of fewer words is one run.
    """
    hashes, ends = _word_hashes(texts)
    starts, counts = ends[:-1], np.diff(ends)
    places = (np.arange(len(hashes)) - np.repeat(starts, counts)).astype(np.uint64)
    sums = _ends(_mixed(hashes + places * _FACTORS[0]))
    nodes = pa.array(_mixed(sums[ends[1:]] - sums[starts]).view(np.int64), mask=counts == 0)

    padded = np.concatenate([hashes, np.zeros(SIZE, np.uint64)])
    runs = sum(padded[k:k + len(hashes)] * factor for k, factor in enumerate(_FACTORS))
    short = (counts > 0) & (counts < SIZE)
    runs[starts[short]] = sum(np.where(k < counts[short], padded[starts[short] + k] * factor, np.uint64(0)) for k, factor in enumerate(_FACTORS))
    numbers = np.maximum(counts - (SIZE - 1), np.minimum(counts, 1))
    run_ends = _ends(numbers)
    kept = np.arange(run_ends[-1]) + np.repeat(starts - run_ends[:-1], numbers)
    return nodes, _mixed(runs[kept]).view(np.int64), run_ends


def _taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Rows with a column ``text``, some at a time, with their :func:`word_runs`."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            some = batch.slice(at, _TEXTS_AT_ONCE)
            yield some, *word_runs(some.column("text"))


def _members(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, node, n_shingles) of all documents, with a node if they have words; equal word sequences share a node."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, nodes, runs, ends in _taken_apart(batches):
            sizes = pa.array([len(np.unique(runs[a:b])) for a, b in pairwise(ends)], pa.int64())
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("text_hash"), nodes, sizes],
                                             ["doc_id", "text_hash", "node", "n_shingles"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(measure, rows.drop("text").schema.add("node", "long").add("n_shingles", "long"))


def _frequencies(docs: DataFrame) -> np.ndarray:
    """For each bucket, how many tokens it holds above the average of all: an estimate of its hot ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, _, runs, _ in _taken_apart(batches):
            counts += np.bincount(runs % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "count"])

    # As Arrow columns, since a Python object for each row would take many times their size.
    rows = docs.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy()] = rows["count"].to_numpy()
    usual = np.median(counts)
    return np.where(counts > usual + 6 * np.sqrt(usual) + 1, counts - usual, 0).astype(np.float32)


def adaptive_prefix(tokens: np.ndarray, frequencies: np.ndarray, max_matches: int = MAX_MATCHES) -> tuple[np.ndarray, int]:
    """A document's prefix tokens, in order, and the number of matches it asks for.

    With k matches asked for, the prefix has k - 1 more tokens than the
    shortest.  Each token costs its frequency in candidates to list, and about
    a k-th of those are left to verify, which costs more; the cheapest k wins.
    """
    n = len(tokens)
    hot = frequencies[tokens % len(frequencies)]
    order = np.lexsort((tokens, hot))
    shortest = n - (3 * n + 3) // 4 + 1
    ks = np.arange(1, min(max_matches, n - shortest + 1) + 1)
    listed = np.cumsum(hot[order])[shortest + ks - 2]
    k = int(ks[np.argmin(listed + 10 * listed / ks**2)])
    return tokens[order[:shortest + k - 1]], k


def _prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Rows (token, node, info, room) for each prefix token.

    ``info`` is 16 * set size + matches asked for; ``room`` counts the document's tokens from this one on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)  # of fixed size, one number a bucket

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, runs, ends in _taken_apart(batches):
            parts = []
            for node, first, last in zip(nodes.to_pylist(), ends, ends[1:]):
                if node is not None:
                    tokens = np.unique(runs[first:last])
                    chosen, k = adaptive_prefix(tokens, shared.value)
                    rooms = len(tokens) - np.arange(len(chosen))
                    parts.append((chosen, np.full(len(chosen), node), np.full(len(chosen), 16 * len(tokens) + k), rooms))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["token", "node", "info", "room"])

    return docs.select("text").mapInArrow(choose, "token long, node long, info long, room long")


def _enough(matches: Column, info_a: Column, info_b: Column) -> Column:
    """Whether a pair with so many common prefix tokens can reach the similarity.

    All other common tokens lie behind one of the two prefixes, which leaves
    room for ``rest`` of them at most.
    """
    a, b = F.shiftright(info_a, 4), F.shiftright(info_b, 4)
    rest = F.greatest(*[F.ceil(3 * n / 4) - info.bitwiseAND(F.lit(15)) for n, info in ((a, info_a), (b, info_b))])
    return (4 * F.least(a, b) >= 3 * F.greatest(a, b)) & (matches >= F.ceil(3 * (a + b) / 7) - rest)


def _reaches(room: Column, size: Column, other: Column) -> Column:
    """Whether so many tokens can be all that two similar documents of these sizes share."""
    return 7 * room >= 3 * (size + other)


def _sets(picked: DataFrame) -> DataFrame:
    """Rows (node, tokens) of the rows (asked, text) whose text is the one asked for."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, nodes, runs, ends in _taken_apart(batches):
            tokens = pa.array([np.unique(runs[a:b]) for a, b in pairwise(ends)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([nodes, tokens], ["node", "tokens"]).filter(pc.equal(nodes, some.column("asked")))

    return picked.select("asked", "text").mapInArrow(read, "node long, tokens array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, first: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets have a Jaccard similarity of 0.75 or more.

    Documents are picked by id before their texts are taken apart.
    """
    return settled(lambda: _similar(pairs, docs, first), "jaccard-links")


def _similar(pairs: DataFrame, docs: DataFrame, first: DataFrame) -> DataFrame:
    pairs = materialize(pairs, "jaccard-pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(first, "node")
    asked = materialize(asked.select(F.col("node").alias("asked"), "first_id"), "jaccard-nodes")
    picked = docs.select("doc_id", "text").join(maybe_broadcast(asked), F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = materialize(_sets(picked), "jaccard-sets")
    a, b = (sets.select(F.col("node").alias(c), F.col("tokens").alias(f"tokens_{c}")) for c in "ab")
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    near = 100 * both >= 75 * (F.size("tokens_a") + F.size("tokens_b") - both)
    return pairs.join(a, "a").join(b, "b").where(near).select("a", "b")


def _labelled(live: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The rows at whose token documents of several components can meet for the first time, with the component so far.

    Two similar documents meet first at a token from which on both have room
    for all that they share.  What copies of a text have in common lies behind
    the tokens of their own, so those that differ too much have no such row.
    """
    if labels is None:
        rows = live.withColumn("component", F.col("node"))
    else:
        rows = live.drop("component").join(maybe_broadcast(labels), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
    size = F.shiftright("info", 4)
    tokens = rows.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.min(size).alias("least"))
    near = _reaches(F.col("room"), size, F.greatest(F.col("least"), F.ceil(3 * size / 4)))
    return materialize(rows.join(tokens.where("lo <> hi").select("token", "least"), "token").where(near).drop("least"), "jaccard-tokens")


def _counted(met: DataFrame, shared: DataFrame) -> DataFrame:
    """The pairs (a, b) that share enough prefix tokens to be verified."""
    one, other = (shared.select("token", F.col("node").alias(c), F.col("info").alias(f"info_{c}")) for c in "ab")
    return (met.join(other, "b").join(one, ["a", "token"]).groupBy("a", "b", "info_a", "info_b").count()
            .where(_enough(F.col("count"), F.col("info_a"), F.col("info_b"))).select("a", "b"))


def _placed(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, node, n_shingles, component), written, one per document."""
    return settled(lambda: _compared(docs), "jaccard-components")


def _compared(docs: DataFrame) -> DataFrame:
    members = materialize(_members(docs), "jaccard-members")
    prefixes = materialize(_prefixes(docs, _frequencies(docs)).distinct(), "jaccard-prefixes")
    several = prefixes.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi").select("token")
    shared = materialize(prefixes.join(several, "token"), "jaccard-shared")
    first = members.groupBy("node").agg(F.min("doc_id").alias("first_id"))

    rows = _labelled(_labelled(shared, None), None)
    # The document with most room has the fewest tokens of its own before this one, so it is nearest to all others.
    pivots = rows.groupBy("token").agg(F.max_by(F.struct("node", "component"), F.struct("room", "node")).alias("pivot"))
    met = (rows.join(pivots, "token").where(F.col("component") != F.col("pivot.component"))
           .select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct())
    labels = components(_verified(_counted(met, shared), docs, first))

    rows = _labelled(rows, labels)
    size = F.shiftright("info", 4)
    cells = rows.groupBy("token", "component").agg(F.max("room").alias("most"), F.min(size).alias("least"))
    others = cells.select("token", *[F.col(c).alias(f"other_{c}") for c in ("component", "most", "least")])
    met = cells.join(others, "token").where((F.col("component") < F.col("other_component")) & _reaches(
        F.least("most", "other_most"), F.col("least"), F.col("other_least"))).select("token", "component", "other_component")
    other = rows.select("token", F.col("component").alias("other_component"), F.col("node").alias("b"), size.alias("size_b"), F.col("room").alias("room_b"))
    pairs = rows.join(met, ["token", "component"]).join(other, ["token", "other_component"]).where(
        _reaches(F.least("room", "room_b"), size, F.col("size_b"))).select(F.col("node").alias("a"), "b").distinct()
    labels = components(_verified(_counted(pairs, shared), docs, first), labels)

    return members.join(maybe_broadcast(labels), "node", "left").withColumn(
        "component", F.coalesce("component", "node", F.xxhash64("doc_id")))


def linked_components(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per document.

    ``component_id`` is the least id that links lead to.  Documents without
    words, with NULL text too, have an empty set and are linked with nothing.
    Repeated rows each get their row.
    """
    placed = _placed(docs)
    least = placed.where("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every row of ``documents``."""
    return linked_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each linked group, with all columns: that of the least id, then of the least text hash.

    Rows without an id are kept only where no other of the group has one.  Of
    rows that repeat both id and text one stays.  Documents without words are in
    no group and all stay.
    """
    placed = _placed(docs).where("node IS NOT NULL")
    best = placed.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("best"), F.count("*").alias("rows"))
    chosen = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash"))
    grouped = placed.join(maybe_broadcast(materialize(best.where("rows > 1"), "jaccard-best")), "component")
    surplus = materialize(grouped.groupBy(F.struct("doc_id", "text_hash").alias("again")).agg(
        F.max(chosen).alias("chosen"), F.count("*").alias("copies")).where("NOT chosen OR copies > 1"), "jaccard-surplus")

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash")).eqNullSafe(F.col("again"))
    columns = [F.col("row")[c].alias(c) for c in docs.columns]
    rest = rows.join(maybe_broadcast(surplus.select("again")), same, "left_anti").select(*columns)
    repeated = surplus.where("chosen").select("again")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(rows.join(maybe_broadcast(repeated), same, "left_semi").select(*columns).dropDuplicates(["doc_id", "text"]))

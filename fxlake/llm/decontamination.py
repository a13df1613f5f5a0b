"""Benchmark decontamination: find test passages in training documents and take them out.

A benchmark item is a set of windows of 13 consecutive normalised words.  The
distinct windows form a hash set that is broadcast while it is provably small.
Every window of every document is looked up in it by 64-bit hash within the
scan, and each match is verified word by word, so only true hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import config
from fxlake.llm.text import let, lower_ascii, positions

WINDOW = 13
#: ASCII letters and digits and everything beyond ASCII make up words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Looked up at position -1 of each document, so that documents without hits come out too.
_HEADER = ""


def normal_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for NULL."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAP), "")


def _hash(words: Column, start: Column, size: int) -> Column:
    """A hash of ``size`` words from ``start``; words beyond the end do not count."""
    return F.xxhash64(*[F.get(words, start + j) for j in range(size)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Rows (listed_hash, window_size, window, items): each distinct window and the ids of the items that hold it.

    An item of fewer than 13 words is one window; one without words has none.
    Windows of items without an id count too, with no id to list.
    """
    items = (benchmark.select("item_id", normal_words(F.col("text")).alias("words"))
             .withColumn("size", F.least(F.size("words"), F.lit(WINDOW))).where("size > 0"))
    starts = items.select("item_id", "words", "size",
                          F.explode(positions(F.size("words") - F.col("size") + 1)).alias("start"))
    part = starts.select("item_id", "size", F.slice("words", F.col("start") + 1, F.col("size")).alias("part"))
    return (part.groupBy(_hash(F.col("part"), F.lit(0), WINDOW).alias("listed_hash"), F.col("size").alias("window_size"),
                         F.array_join("part", " ").alias("window"))
            .agg(F.collect_set("item_id").alias("items")))


def merged(hits: Column) -> Column:
    """Sorted hits (start, size) as disjoint spans (start, stop) in word positions."""
    none = F.array().cast("array<struct<start:int,stop:int>>")

    def span(start, stop):
        return F.array(F.struct(start, stop)).cast("array<struct<start:int,stop:int>>")

    def add(spans, hit):
        last = F.get(spans, F.size(spans) - 1)
        stop = hit["start"] + hit["size"]
        return (F.when((F.size(spans) == 0) | (hit["start"] > last["stop"]), F.concat(spans, span(hit["start"], stop)))
                .otherwise(F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1),
                                    span(last["start"], F.greatest(last["stop"], stop)))))

    return F.aggregate(hits, none, add)


def _small(windows: DataFrame) -> bool:
    """Whether the windows, with their texts and item ids, fit a broadcast."""
    ids = F.octet_length(F.array_join(F.transform("items", lambda i: i.cast("string")), " ")) + 32 * F.size("items")
    rows, held = windows.agg(F.count("*"), F.sum(64 + F.octet_length("window") + ids)).first()
    return rows <= config.BROADCAST_ROW_LIMIT and (held or 0) <= config.BROADCAST_BYTE_LIMIT


def _found_by_hash(words: DataFrame, probes: DataFrame, windows: DataFrame) -> DataFrame:
    """What looking up a broadcast set gives, for a set too large for that.

    Only hashes and positions are shuffled; the words of a document meet its few matches afterwards.
    """
    key = F.struct("doc_id", "text_hash")
    places = probes.where(F.col("start") >= 0).select(key.alias("place"), "start", "size", "hash")
    likely = places.join(windows.hint("shuffle_hash"), (F.col("hash") == F.col("listed_hash")) & (F.col("size") == F.col("window_size"))).select(
        "place", "start", "size", "window", "items")
    said = F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ")
    hits = words.join(likely, key.eqNullSafe(F.col("place"))).where(said == F.col("window")).select(
        "doc_id", "text_hash", "items", F.lit(None).cast("int").alias("n_words"), F.struct("start", "size").alias("hit"))
    return hits.unionByName(words.select("doc_id", "text_hash", F.array().cast(windows.schema["items"].dataType).alias("items"),
                                         F.size("words").alias("n_words"), F.lit(None).cast(hits.schema["hit"].dataType).alias("hit")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, spans, items.

    ``spans`` are the disjoint runs of words inside any occurring window, and
    ``items`` the ids of the items with occurring windows.  Empty and NULL texts
    have no words and no hits; a row that occurs several times comes out as
    often.
    """
    windows = benchmark_windows(benchmark)
    sizes = sorted(r[0] for r in windows.select("window_size").distinct().collect()) or [WINDOW]
    header = windows.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("listed_hash"), F.lit(0).alias("window_size"), F.lit(_HEADER).alias("window"),
        F.array().cast(windows.schema["items"].dataType).alias("items"))

    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    n = F.size("words")
    places = words.select("doc_id", "text_hash", "words", F.explode(F.sequence(F.lit(-1), n - 1)).alias("start"))
    start, size = F.col("start"), F.col("size")
    one = F.lit(sizes[0]) if len(sizes) == 1 else F.explode(F.array(*map(F.lit, sizes)))
    # Never NULL: a filter for NULL hashes would compute each of them a second time.
    looked_up = F.when(start < 0, F.lit(0).cast("long"))
    for k in sizes:
        looked_up = looked_up.when((size == k) & (start + k <= F.size("words")), _hash(F.col("words"), start, k))
    probes = (places.select("*", one.alias("size")).where((start >= 0) | (size == sizes[0]))
              .select("*", looked_up.otherwise(F.lit(1).cast("long")).alias("hash")))
    listed = F.broadcast(windows.unionByName(header)).alias("w")
    same = ((F.col("hash") == F.col("w.listed_hash")) & ((start < 0) | (
        (size == F.col("w.window_size"))
        & (F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, size), " ") == F.col("w.window")))))
    found = probes.join(listed, same).select(
        "doc_id", "text_hash", "items", F.when(start < 0, F.size("words")).alias("n_words"),
        F.when(start >= 0, F.struct("start", "size")).alias("hit")) if _small(windows) else _found_by_hash(words, probes, windows)
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"),
        F.sort_array(F.collect_set("hit")).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return per_text.select("doc_id", "text_hash", "n_words", merged(F.col("hits")).alias("spans"), "items",
                           F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")


def hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a test passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and the gaps before them."""
    gaps = F.split(text, WORD)

    def rebuilt(gap):
        words = F.array_remove(F.split(text, GAP), "")
        kept = F.transform(words, lambda w, i: F.when(
            F.exists(spans, lambda s: (i >= s["start"]) & (i < s["stop"])), "").otherwise(F.concat(F.get(gap, i), w)))
        return F.concat(F.array_join(kept, ""), F.element_at(gap, -1))

    return let(gaps, rebuilt)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents and cut test passages from the others; all columns stay.

    A document with hits in less than a twentieth of its words keeps the rest of
    its text.
    """
    hits = (benchmark_hits(docs, benchmark).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
            .select(F.struct("doc_id", "text_hash").alias("hit_key"), "n_words", "spans"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    judged = rows.join(hits, key.eqNullSafe(F.col("hit_key")), "left")
    kept = judged.where(F.col("spans").isNull() | ~is_contaminated(hit_words(F.col("spans")), F.col("n_words")))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(without_spans(F.col("row.text"), F.col("spans")))
    return kept.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def corpus_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each row of ``documents`` occurs in ``benchmark``, and in which items."""
    hits = benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    n_hit = hit_words(F.col("spans"))
    return hits.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"), F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                       is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))

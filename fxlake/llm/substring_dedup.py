"""Suffix-array deduplication: remove bytes inside strings of 200 bytes that occur elsewhere too.

Sorting every suffix of a corpus would move each text hundreds of times.  So
each 200-byte string is filed under the least hash among its 50-byte grams;
neighbouring strings mostly share it, and equal strings always do.  Only grams
found at several places are looked at further.  Their surroundings, forwards
and backwards from the gram, are put in suffix order by deep-shallow sorting,
and common prefixes in both orders tell which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.config import materialize, maybe_broadcast
from fxlake.llm.suffixes import prefix_classes

LENGTH = 200
GRAM = 50
#: Surroundings that one task sorts at a time, on average.
BLOCK_ROWS = 20_000
#: A gram with more different surroundings than this is settled by counting its strings instead.
MAX_GROUP = 100_000

_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return powers(_BASE), powers(_INVERSE)


def anchors(raw: bytes) -> tuple[np.ndarray, ...]:
    """Arrays (gram, at, first, last): the grams that strings are filed under.

    The gram at byte ``at`` holds the strings that start from ``first`` to
    ``last``.  Of equal hashes the leftmost counts, so the choice depends on a
    string's bytes alone.
    """
    n = len(raw)
    if n < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    up, down = _powers(1 << max(16, n.bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(np.frombuffer(raw, np.uint8) * down[:n], dtype=np.uint64)]
    h = (sums[GRAM:] - sums[:-GRAM]) * up[:n - GRAM + 1]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    width = LENGTH - GRAM + 1
    ranked = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(h)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - LENGTH + 1
    least = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    at = least[first].astype(np.int64)
    return h[at].view(np.int64), at, first, np.r_[first[1:], starts] - 1


def repeated_starts(surroundings: list[bytes], at: np.ndarray) -> list[np.ndarray]:
    """For each surrounding, which of its strings equal one of another, as places in it.

    ``at`` is where the gram starts in each.  A string that starts ``back`` bytes
    before the gram equals another when both agree on ``back`` bytes backwards
    and the rest forwards.
    """
    count, reach = len(surroundings), LENGTH - GRAM
    forward, backward = np.zeros((count, LENGTH), np.uint8), np.zeros((count, reach), np.uint8)
    for i, (text, gram) in enumerate(zip(surroundings, at)):
        right, left = text[gram:gram + LENGTH], text[:gram][::-1]
        forward[i, :len(right)] = np.frombuffer(right, np.uint8)
        backward[i, :len(left)] = np.frombuffer(left, np.uint8)
    last = np.array([len(t) for t in surroundings]) - LENGTH
    (f_order, f_shared), (b_order, b_shared) = prefix_classes(forward), prefix_classes(backward)
    f_class, b_class = np.empty(count, np.int64), np.empty(count, np.int64)
    found: list[list[int]] = [[] for _ in range(count)]
    for back in range(reach + 1):
        rows = np.flatnonzero((at >= back) & (at - back <= last))
        if len(rows) > 1:
            f_class[f_order] = np.cumsum(f_shared < LENGTH - back)
            b_class[b_order] = np.cumsum(b_shared < back)
            _, which, times = np.unique(f_class[rows] * (count + 1) + b_class[rows], return_inverse=True, return_counts=True)
            for i in rows[times[which] > 1]:
                found[i].append(at[i] - back)
    return [np.array(sorted(f), np.int64) for f in found]


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """The runs of bytes that strings from sorted starts cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), (starts[np.r_[cut, len(starts) - 1]] + LENGTH).tolist()))


def _file_strings(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(raw) for raw in batch["raw"]]
            if found:
                gram, at, first, last = map(np.concatenate, zip(*found))
                keys = batch["text_key"].repeat([len(f[0]) for f in found]).array
                yield pd.DataFrame({"gram": gram, "text_key": keys, "at": at, "first": first, "last": last})

    return texts.select("text_key", "raw").mapInPandas(find, "gram long, text_key string, at int, first int, last int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Rows (text_key, spans): the byte ranges (start, stop) to remove from each text that has any.

    ``text_key`` is the text's MD5.  Equal texts are looked at once; from 200
    bytes on, all of each is removed.
    """
    texts = docs.where("text IS NOT NULL").select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"),
                                                  F.col("text").cast("binary").alias("raw"))
    kept_by = materialize(texts.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                                        F.max(F.length("raw")).alias("size")), "text-copies")
    filed = materialize(_file_strings(texts), "filed-strings")
    place = F.xxhash64("text_key", "at")
    repeated = materialize(filed.groupBy("gram").agg(F.min(place).alias("lo"), F.max(place).alias("hi"))
                           .where("lo <> hi").select("gram"), "repeated-grams")
    shared = (filed.join(maybe_broadcast(repeated), "gram", "left_semi").groupBy("text_key")
              .agg(F.collect_set(F.struct("gram", "at", "first", "last")).alias("grams")))
    asked = materialize(shared.join(kept_by.where("copies = 1 OR size >= 200"), "text_key")
                        .select(F.col("text_key").alias("asked"), "first_id", "grams"), "shared-grams")
    near = (texts.join(asked, (F.col("text_key") == F.col("asked")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
            .dropDuplicates(["text_key"]).select("text_key", "raw", F.explode("grams").alias("g")))
    around = near.select("text_key", "g.gram", "g.first", (F.col("g.at") - F.col("g.first")).alias("at"),
                         F.substring("raw", F.col("g.first") + 1, F.col("g.last") - F.col("g.first") + LENGTH).alias("around"))
    around = materialize(around.withColumn("around_key", F.md5("around")), "gram-surroundings")

    different = around.groupBy("around_key", "gram", "at").agg(F.count("*").alias("times"), F.first("around").alias("around"))
    alone = materialize(different, "gram-different")
    size = alone.groupBy("gram").count()
    large = materialize(size.where(F.col("count") > MAX_GROUP).select("gram"), "gram-large")
    blocks = alone.count() // BLOCK_ROWS + 1

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        starts = repeated_starts(rows["around"].tolist(), rows["at"].to_numpy())
        whole = [np.arange(len(t) - LENGTH + 1) if times > 1 else s
                 for t, times, s in zip(rows["around"], rows["times"], starts)]
        spans = [(k, a, b) for k, s in zip(rows["around_key"], whole) for a, b in _spans(s)]
        return pd.DataFrame(spans, columns=["around_key", "start", "stop"])

    sorted_out = (alone.join(large, "gram", "left_anti").groupBy(F.pmod("gram", F.lit(blocks)).alias("block"))
                  .applyInPandas(compare, "around_key string, start int, stop int"))
    strings = alone.join(large, "gram", "left_semi").select(
        "around_key", "times", "around", F.explode(F.sequence(F.lit(0), F.length("around") - LENGTH)).alias("start"))
    strings = strings.withColumn("string", F.md5(F.substring("around", F.col("start") + 1, F.lit(LENGTH))))
    counted = strings.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1")
    by_count = strings.join(counted, "string", "left_semi").select("around_key", "start", (F.col("start") + LENGTH).alias("stop"))
    spans = around.join(sorted_out.unionByName(by_count), "around_key").select(
        "text_key", F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop")).alias("span"))
    copies = kept_by.where(f"copies > 1 AND size >= {LENGTH}").select("text_key", F.struct(F.lit(0).alias("start"), F.col("size").alias("stop")).alias("span"))
    return spans.unionByName(copies).groupBy("text_key").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept), one per document; ``kept`` is what stays, as bytes.

    NULL text counts as empty.  A text below 200 bytes loses nothing.  Repeated
    rows are copies of each other.
    """
    spans = materialize(repeated_spans(docs), "repeated-spans")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    texts = texts.withColumn("text_key", F.md5("raw")).join(spans, "text_key", "left").select("doc_id", "raw", "spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, raw, found in zip(batch["doc_id"].astype("Int64"), batch["raw"], batch["spans"]):
                kept, stop, runs = [], 0, 0
                for span in found if found is not None else ():
                    runs += span["start"] > stop or not runs
                    kept.append(raw[stop:span["start"]])
                    stop = max(stop, span["stop"])
                left = b"".join(kept) + raw[stop:]
                rows.append((doc_id, len(raw), len(raw) - len(left), runs, left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each row of ``documents`` repeats, with a digest of what stays."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

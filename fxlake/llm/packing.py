"""Packing: lay tokenised documents into fixed-length training sequences.

Every document becomes its token ids and an end marker, cut into pieces of at
most one sequence.  Pieces are dealt at random into groups of bounded size, and
each group is packed on its own by first-fit decreasing, with a tournament tree
over the free room of its sequences to find the first that a piece fits in.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.word_encoder import plain_encoder

LENGTH = 1024
END_ID = 0
#: Text that one group holds on average; some tens of MB with its token ids.
GROUP_BYTES = 16 << 20
VOCABULARY = "byte_bpe_50k.json"

_TEXTS_AT_ONCE = 2000

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary")
PACKED = PIECES + ", sequence_id long, offset long"
_PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def tokenize(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Rows :data:`PIECES`: each document's ids and end marker in pieces of at most ``length`` ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A NULL or empty text is
    the end marker alone.  ``vocabulary`` is the path of a byte-level tokenizer
    file that every executor can read.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = plain_encoder(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                some, rows = batch.slice(first, _TEXTS_AT_ONCE), []
                encoded = encoder.encode_texts([t or "" for t in some.column(1).to_pylist()])
                for doc_id, ids in zip(some.column(0).to_pylist(), encoded):
                    ids += end
                    rows += [(doc_id, at // 4, min(4 * length, len(ids) - at) // 4, len(ids) // 4, ids[at:at + 4 * length])
                             for at in range(0, len(ids), 4 * length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES_ARROW)], schema=_PIECES_ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def first_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item, longest items first, each in the first bin with room for it.

    The tree's root holds the most free room of any bin, and each node that of
    the bins below it, so finding the first fit and updating it take one way
    down and one up.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins = np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            node += free[node] < size
        bins[item] = node - leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Rows :data:`PACKED`: every piece of every document with its sequence and its offset there.

    Offsets in a sequence run on without gaps from 0; what is left at its end is
    padding.  Rows that occur several times are packed as often.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    groups = int(size // group_bytes) + 1

    def place(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        bins = first_fit_decreasing(pieces["length"].to_numpy(), length)
        pieces["sequence_id"] = (np.int64(key[0]) << 32) + bins
        pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces.drop(columns="pack_group")

    dealt = tokenize(docs, vocabulary, length).withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "start", F.lit("group")), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(place, PACKED)


def corpus_packing(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack every row of ``documents``; one row per piece, with a checksum of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

"""Token files: the ids of a corpus in searchable, compressed shards.

Documents are dealt by ranges of their id, so that the files follow each other
in that order.  Each file holds one shard: a wavelet matrix over its ids and
where its documents end.  It gives back single ids, whole documents, counts and
the places of an id without unpacking anything else.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.config import fresh_dir, maybe_broadcast
from fxlake.llm.wavelet import WaveletMatrix
from fxlake.llm.word_encoder import word_encoder

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: A shard is closed once it holds so many ids; a document is never divided.
SHARD_IDS = 1 << 22
#: Text that one task encodes on average, some three shards.
TASK_BYTES = 32 << 20
_TEXTS_AT_ONCE = 2000

SHARD = ("shard long, length long, levels int, planes binary, ranks binary, "
         "doc_ids array<long>, doc_ends array<long>")
_SHARD_ARROW = pa.schema([("shard", pa.int64()), ("length", pa.int64()), ("levels", pa.int32()), ("planes", pa.binary()),
                          ("ranks", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64()))])


def _shard(number: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
    ends = np.cumsum([len(i) // 4 for i in ids])
    row = [number, matrix.length, matrix.levels, matrix.planes.tobytes(), matrix.ranks.tobytes(), doc_ids, ends.tolist()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SHARD_ARROW)], schema=_SHARD_ARROW)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID,
                      shard_ids: int = SHARD_IDS, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Write every document's ids and end marker to ``path``, one file a shard; the files as a table.

    Documents come by ascending doc_id, a missing one first, then by text hash.
    NULL and empty texts are the end marker alone; repeated rows are written as
    often.  ``vocabulary`` is a ``tokenizers`` file that every executor can read.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    order = ["doc_id", "text_hash"]
    dealt = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
             .repartitionByRange(int(size // task_bytes) + 1, *order).sortWithinPartitions(*order).select("doc_id", "text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        number, held, doc_ids, ids = TaskContext.get().partitionId() << 20, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                some = batch.slice(at, _TEXTS_AT_ONCE)
                lists = encoder.encode_all([t or "" for t in some.column(1).to_pylist()])
                raw, ends = lists.values.to_numpy().tobytes(), lists.offsets.to_pylist()
                for doc_id, first, last in zip(some.column(0).to_pylist(), ends, ends[1:]):
                    doc_ids.append(doc_id)
                    ids.append(raw[4 * first:4 * last] + end)
                    held += len(ids[-1]) // 4
                    if held >= shard_ids:
                        yield _shard(number, doc_ids, ids)
                        number, held, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield _shard(number, doc_ids, ids)

    dealt.mapInArrow(build, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)
    return token_files(docs.sparkSession, path)


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards that :func:`write_token_files` left at ``path``."""
    return spark.read.schema(SHARD).parquet(path)


def _shard_starts(files: DataFrame) -> DataFrame:
    """Rows (shard, first): how many ids all earlier shards hold.

    Shards are summed in blocks of up to 4,096 tasks' and blocks after that, so
    no task sees more than a small part of a long list.
    """
    sizes = files.select("shard", "length", F.shiftright("shard", 32).alias("block"))
    blocks = sizes.groupBy("block").agg(F.sum("length").alias("total"))
    before = F.sum("total").over(Window.orderBy("block")) - F.col("total")
    within = F.sum("length").over(Window.partitionBy("block").orderBy("shard")) - F.col("length")
    return sizes.join(F.broadcast(blocks.select("block", before.alias("before"))), "block").select(
        "shard", (F.col("before") + within).alias("first"))


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix.load(row["length"], row["levels"], row["planes"], row["ranks"])


def read_documents(files: DataFrame) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit numbers, the end marker last.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw, ends = _matrix(row).ids().tobytes(), np.array(row["doc_ends"], np.int64)
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(ends - starts),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return files.join(maybe_broadcast(_shard_starts(files)), "shard").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def count_tokens(files: DataFrame, tokens: list[int]) -> DataFrame:
    """Rows (token, occurrences) for each of the given ids, by rank alone; 0 where an id never occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = _matrix(row)
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())],
                                                 ["token", "occurrences"])

    asked = files.sparkSession.createDataFrame([(t, 0) for t in tokens], "token long, occurrences long")
    return (files.drop("doc_ids", "doc_ends").mapInArrow(count, "token long, occurrences long").unionByName(asked)
            .groupBy("token").agg(F.sum("occurrences").alias("occurrences")))


def find_token(files: DataFrame, token: int) -> DataFrame:
    """Rows (doc_id, position) of every place where an id occurs, counted from each document's start."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, ends = _matrix(row).positions(token), np.array(row["doc_ends"], np.int64)
                doc = np.searchsorted(ends, at, "right")
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)),
                                                  pa.array(at - np.append(0, ends)[doc])], ["doc_id", "position"])

    return files.mapInArrow(find, "doc_id long, position long")


def corpus_token_files(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files and read them back: one row a document, with a checksum of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = write_token_files(docs, vocabulary, fresh_dir(spark, "token-files"))
    return read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Cross-tokenizer alignment: which tokens of one vocabulary cover the bytes of which of another.

Both token lists of a text tile the same bytes.  Flattened over a batch of
documents, the running byte length of each list within its document gives every
token's end.  A join on document and end then finds where both lists end
together, which cuts a text into groups, and puts all ends in one order.  Each
stretch between two ends lies in exactly one token of either list, so these
stretches are the links: the pairs of tokens that overlap.

Documents are handled in blocks of bounded size.  Every block counts its linked
pairs of ids, Spark adds the counts up, and hands each block back the totals of
just its own pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.config import materialize
from fxlake.llm.word_encoder import PieceWords, TokenizerWords, word_encoder

FIRST = "byte_bpe_50k.json"
SECOND = "piece_bpe_32k.model"
#: Text whose links are counted together, and text that is aligned at once.
BLOCK_BYTES = 4 << 20
_AT_ONCE_BYTES = 2 << 20

#: A block's documents, and after them its linked pairs of ids; ``code`` numbers the pairs and is NULL for a document.
_BLOCK = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
          "code int, a int, b int, docs long")
_ARROW = pa.schema([*[(c, pa.int64()) for c in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()),
                    ("links", pa.binary()), ("code", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())])
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def _byte_tokens(encoder: TokenizerWords) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary, whose pieces write a byte as a visible character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    pieces = encoder.tokenizer.get_vocab(with_added_tokens=False)
    found = [b""] * (max(pieces.values()) + 1)
    for piece, i in pieces.items():
        found[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return pa.array(found, pa.binary())


def _piece_bytes(encoder: PieceWords) -> pa.Array:
    """The bytes of each id of a piece vocabulary, which writes a space as U+2581 and odd bytes by their number."""
    return pa.array([bytes([int(p[3:5], 16)]) if encoder.model.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in enumerate(encoder.pieces)], pa.binary())


@lru_cache(maxsize=1)
def _encoders(first: str, second: str) -> tuple[TokenizerWords, pa.Array, PieceWords, pa.Array]:
    a, b = word_encoder(first), word_encoder(second)
    return a, _byte_tokens(a), b, _piece_bytes(b)


def _joined(lists: pa.ListArray, pieces: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, pieces.take(lists.values)), b"")


def _ends(lists: pa.ListArray, pieces: pa.Array, name: str) -> pa.Table:
    """Each token with its document and the byte where it ends there."""
    ids, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
    run = pc.cumulative_sum(pc.binary_length(pieces).cast(pa.int64()).take(ids))
    starts = pa.array(np.append(0, run.to_numpy())[lists.offsets.to_numpy()[:-1]])
    end = pc.subtract(run, starts.take(doc))
    return pa.table({"key": pc.add(pc.shift_left(doc.cast(pa.int64()), 34), end), name: ids})


def align(a: pa.ListArray, b: pa.ListArray, a_bytes: pa.Array, b_bytes: pa.Array) -> pa.Table:
    """The links of documents in order: rows (doc, a, b, a_ends, b_ends) of ids that overlap, and which of them end there."""
    both = _ends(a, a_bytes, "a").join(_ends(b, b_bytes, "b"), "key", join_type="full outer", use_threads=False)
    both = both.sort_by("key").combine_chunks()
    a_id, b_id = both["a"], both["b"]
    return pa.table({"doc": pc.shift_right(both["key"], 34), "a": pc.fill_null_backward(a_id), "b": pc.fill_null_backward(b_id),
                     "a_ends": pc.is_valid(a_id), "b_ends": pc.is_valid(b_id)})


@lru_cache(maxsize=1)
def _numbers(top: int) -> pa.Array:
    """Every id as text with what can follow it: a comma, a bar, a semicolon or nothing."""
    plain = pa.array(range(top)).cast(pa.string())
    return pa.concat_arrays([pc.binary_join_element_wise(plain, end, "") for end in (",", "|", ";", "")])


def group_texts(links: pa.Table, documents: int, top: int) -> pa.Array:
    """For each document its groups as ``a1,a2|b1;a3|b2,b3``: ids of both lists, in order."""
    doc, a, b, a_ends, b_ends = (links[c].to_numpy() for c in ("doc", "a", "b", "a_ends", "b_ends"))
    closes = a_ends & b_ends
    group = np.cumsum(closes) - closes
    last = closes & np.append(doc[1:] != doc[:-1], True)[:len(doc)]
    of_a, of_b = np.flatnonzero(a_ends), np.flatnonzero(b_ends)
    a_until, b_before = np.cumsum(np.bincount(group[of_a])), np.cumsum(np.bincount(group[of_b])) - np.bincount(group[of_b])
    order = np.empty(len(of_a) + len(of_b), np.int64)
    order[np.arange(len(of_a)) + b_before[group[of_a]]] = a[of_a] + top * closes[of_a]
    order[np.arange(len(of_b)) + a_until[group[of_b]]] = b[of_b] + top * (2 * closes[of_b] + last[of_b])
    sizes = np.bincount(doc[of_a], minlength=documents) + np.bincount(doc[of_b], minlength=documents)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), _numbers(top).take(pa.array(order)))
    return pc.binary_join(lists, "")


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts.cast(pa.binary()).to_pylist()], pa.string())


class _Block:
    """Aligned documents whose links wait to be counted."""

    def __init__(self, number: int, first: str, second: str, digest: bool):
        self.number, self.bytes, self.digest = number, 0, digest
        self.a, self.a_bytes, self.b, self.b_bytes = _encoders(first, second)
        self.parts: list[tuple[pa.Array, list[np.ndarray], pa.Array]] = []
        self.links: list[pa.Array] = []

    def add(self, doc_ids: pa.Array, texts: list[str]) -> None:
        spaced = pa.array([(" " + t).encode() for t in texts], pa.binary())
        a, b = self.a.encode_all(texts), self.b.encode_all(texts)
        whole = pc.and_(pc.equal(_joined(a, self.a_bytes), spaced), pc.equal(_joined(b, self.b_bytes), spaced))
        whole = np.flatnonzero(pc.and_(whole, pc.greater(pc.binary_length(spaced), 1)).to_numpy(zero_copy_only=False))
        a, b, count = a.take(pa.array(whole)), b.take(pa.array(whole)), len(texts)
        links = align(a, b, self.a_bytes, self.b_bytes)
        groups = group_texts(links, len(whole), max(len(self.a_bytes), len(self.b_bytes)))
        groups = _sha256(groups) if self.digest else groups
        doc = links["doc"].to_numpy()
        shared = doc[pc.and_(links["a_ends"], links["b_ends"]).to_numpy()]
        found = [pc.list_value_length(a).to_numpy(), pc.list_value_length(b).to_numpy(),
                 np.bincount(shared, minlength=len(whole)), np.bincount(doc, minlength=len(whole))]
        back = np.full(count, len(whole))
        back[whole] = np.arange(len(whole))
        self.parts.append((doc_ids, [np.append(f, 0)[back] for f in found], pa.concat_arrays([groups, pa.array([""], groups.type)]).take(pa.array(back))))
        self.links.append(pc.bit_wise_or(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64())).combine_chunks())
        self.bytes += sum(map(len, texts))

    def close(self) -> Iterator[pa.RecordBatch]:
        """The documents with their links as numbers of pairs, then each pair with how many documents hold it."""
        counts = [np.concatenate(c) for c in zip(*(p[1] for p in self.parts))]
        coded = pa.concat_arrays(self.links).dictionary_encode()
        codes, pairs = coded.indices.cast(pa.int32()), coded.dictionary.to_numpy()
        held = pa.table({"doc": np.repeat(np.arange(len(counts[3])), counts[3]), "code": codes}).group_by(["doc", "code"], use_threads=False).aggregate([])
        held = held.group_by("code", use_threads=False).aggregate([([], "count_all")])
        raw, ends = codes.to_numpy().astype("<i4").tobytes(), np.cumsum(counts[3])
        links = pa.array([raw[4 * a:4 * b] for a, b in zip((ends - counts[3]).tolist(), ends.tolist())], pa.binary())
        yield self._rows(len(links), doc_id=pa.concat_arrays([p[0] for p in self.parts]), groups=pa.concat_arrays([p[2] for p in self.parts]), links=links,
                         **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts)))
        if len(pairs):
            code = held["code"].to_numpy()
            yield self._rows(len(code), code=code, a=pairs[code] >> 32, b=pairs[code] & 0xFFFFFFFF, docs=held["count_all"])

    def _rows(self, count: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(count, self.number)
        arrays = [pa.nulls(count, f.type) if (c := columns.get(f.name)) is None else
                  c.combine_chunks().cast(f.type) if isinstance(c, pa.ChunkedArray) else pa.array(c).cast(f.type) for f in _ARROW]
        return pa.RecordBatch.from_arrays([a.combine_chunks() if isinstance(a, pa.ChunkedArray) else a for a in arrays], schema=_ARROW)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in portions of bounded size; NULL texts are empty."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // _AT_ONCE_BYTES
        cuts = [0, *(np.flatnonzero(size[1:] != size[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.column(0).slice(a, b - a), [t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]


def align_tokens(docs: DataFrame, first: str, second: str, digest: bool = False, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Align every document; rows :data:`ALIGNED` for the documents, and (a, b, docs, best) for all linked pairs of ids.

    ``docs`` counts the documents that hold a pair linked; a pair is ``best`` if
    no other of its ``a`` is in more.  ``n_best`` counts a document's links of such pairs,
    ``count_sum`` adds up the counts of all its links.  ``groups`` is the text
    of :func:`group_texts`, or its SHA-256 with ``digest``.

    ``first`` is a byte-level ``tokenizers`` file, ``second`` a ``sentencepiece``
    model; a space goes before every text.  NULL and empty texts, and those that
    either vocabulary does not give back byte by byte, have no tokens: zeros and
    ''.  Repeated rows and missing ids count as documents of their own.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        block = _Block(number, first, second, digest)
        for doc_ids, texts in _chunks(batches):
            block.add(doc_ids, texts)
            if block.bytes >= block_bytes:
                yield from block.close()
                block = _Block(block.number + 1, first, second, digest)
        if block.parts:
            yield from block.close()
        for encoder in (block.a, block.b):
            encoder.words.clear()  # the later steps run in the same processes and need the room

    aligned = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(blocks, _BLOCK), "aligned-tokens")
    pairs = aligned.where("code IS NOT NULL").select("block", "code", "a", "b", "docs")
    most = F.max("docs").over(Window.partitionBy("a"))  # at most one row for each id of the second vocabulary
    totals = materialize(pairs.groupBy("a", "b").agg(F.sum("docs").alias("docs")).withColumn("best", F.col("docs") == most), "aligned-pairs")
    asked = pairs.drop("docs").join(totals, ["a", "b"]).select(F.col("block").alias("asked_by"), "code", "docs", "best")

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        top = pc.max(known["code"]).as_py() if known.num_rows else -1
        docs_of, best_of = np.zeros(top + 1, np.int64), np.zeros(top + 1, np.int64)
        docs_of[known["code"].to_numpy()], best_of[known["code"].to_numpy()] = known["docs"].to_numpy(), known["best"].to_numpy()
        links = [np.frombuffer(x, "<i4") for x in documents["links"].to_pylist()]
        out = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        out = out.append_column("n_best", pa.array([int(best_of[x].sum()) for x in links], pa.int64()))
        out = out.append_column("count_sum", pa.array([int(docs_of[x].sum()) for x in links], pa.int64()))
        return out.append_column("groups", documents["groups"])

    documents = aligned.where("code IS NULL").drop("code", "a", "b", "docs")
    return documents.groupBy("block").cogroup(asked.groupBy("asked_by")).applyInArrow(look_up, ALIGNED), totals


def corpus_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Align both public vocabularies over all ``documents``; the groups as a digest."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    documents, _ = align_tokens(docs, os.path.join(folder, FIRST), os.path.join(folder, SECOND), digest=True)
    return documents.withColumnRenamed("groups", "groups_sha256")

"""Token alignment against a plain comparison of byte ranges, on odd documents made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import cache

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from fxlake.llm import alignment
from tests.llm.test_documents import ITEM, TEXTS, prose

FOLDER = os.environ["TOKENIZER_DIR"]
ROWS = [(i, t, "x") for i, t in enumerate([*TEXTS, "<|endoftext|></s><s>", "a▁b", "x  y   z ", " lead", "\x00 \x01"])]
ROWS += [(None, ITEM, "x"), (5, prose(1, 120), "x")]


@cache
def _tokenizers():
    first = Tokenizer.from_file(os.path.join(FOLDER, alignment.FIRST))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.SECOND))


def _ranges(text):
    """Each token's id with the bytes it covers, for both vocabularies."""
    first, second = _tokenizers()
    spaced, found = (" " + text).encode(), []
    shown = first.encode(" " + text, add_special_tokens=False)
    visible = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
    for ids, pieces in ((shown.ids, [bytes(byte[c] for c in t) for t in shown.tokens]),
                        (ids := second.encode(text), [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                                                      for i, p in zip(ids, map(second.id_to_piece, ids))])):
        if not text or b"".join(pieces) != spaced:
            return [], []
        end, ranges = 0, []
        for i, piece in zip(ids, pieces):
            ranges.append((i, end, end + len(piece)))
            end += len(piece)
        found.append(ranges)
    assert found[0][-1][2] == found[1][-1][2]
    return found


def _want():
    docs = [(doc_id, *_ranges(text or "")) for doc_id, text, _ in ROWS]
    links = [[(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] for _, a, b in docs]
    count = Counter(p for found in links for p in set(found))
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    for (doc_id, a, b), found in zip(docs, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        text = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *ends], ends))
        yield (doc_id, len(a), len(b), len(ends), len(found), sum(count[p] == most[p[0]] for p in found), sum(count[p] for p in found), text)


def test_groups_and_links(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, links string").repartition(3)
    paths, want = [os.path.join(FOLDER, n) for n in (alignment.FIRST, alignment.SECOND)], sorted(_want(), key=str)
    found, pairs = alignment.align_tokens(docs, *paths, block_bytes=9000)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert pairs.groupBy("a", "b").count().where("count > 1").isEmpty()
    digests, _ = alignment.align_tokens(docs, *paths, digest=True)
    hashed = [(*w[:-1], w[-1] and hashlib.sha256(w[-1].encode()).hexdigest()) for w in want]
    assert sorted(map(tuple, digests.collect()), key=str) == sorted(hashed, key=str)


def test_nothing_to_align(spark):
    paths = [os.path.join(FOLDER, n) for n in (alignment.FIRST, alignment.SECOND)]
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_tokens(docs, *paths)[0].collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
    assert alignment.align_tokens(docs.where("doc_id > 2"), *paths)[0].isEmpty()


def test_words_are_forgotten_after_aligning(spark):
    """Worker processes live on, so what they keep is missing in the steps that follow."""
    first, second = (os.path.join(FOLDER, n) for n in (alignment.FIRST, alignment.SECOND))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, links string").coalesce(1)
    assert alignment.align_tokens(docs, first, second)[0].count() == len(ROWS)

    def known(batches):
        for batch in batches:
            count = sum(len(alignment.word_encoder(n).words) for n in (first, second))
            yield pa.RecordBatch.from_arrays([pa.array([count] * batch.num_rows, pa.int64())], ["n"])

    assert {r["n"] for r in spark.range(0, 8, 1, 8).mapInArrow(known, "n long").collect()} == {0}

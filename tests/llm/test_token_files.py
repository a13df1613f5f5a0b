"""Token files against the tokenizer and plain searches, on odd documents made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fxlake.config import fresh_dir
from fxlake.llm import token_files
from fxlake.llm.wavelet import WaveletMatrix
from fxlake.llm.word_encoder import PlainTokenizerWords, word_encoder
from tests.llm.test_documents import TEXTS


@pytest.mark.parametrize("length, top", [(0, 5), (1, 1), (63, 3), (64, 9), (512, 7), (513, 70_000), (5000, 300)])
def test_wavelet_matrix_answers_like_the_sequence(length, top):
    ids = np.random.default_rng(length).integers(0, top, length).astype(np.uint32)
    built = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.load(length, built.levels, built.planes.tobytes(), built.ranks.tobytes())
    assert (matrix.ids() == ids).all() and (matrix.access(np.arange(length)) == ids).all()
    for token in {*ids[:20].tolist(), top + 1, 1 << 20}:
        assert (matrix.positions(token) == np.flatnonzero(ids == token)).all()
        assert matrix.count(token, length // 3) == (ids[length // 3:] == token).sum()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_words_encode_as_whole_texts_do(name):
    draw, encoder = random.Random(3), word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [t or "" for t in TEXTS] + ["don't we'll 'tis a.b,c...", "ǅ İstanbul ΣΑΣ. éte ́x", "a\x1fb"]
    texts += ["".join(draw.choices(" \n.,'sabÉ1é\t-<|>　", k=draw.randint(1, 25))) for _ in range(3000)]
    want = [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts]
    assert encoder.encode_all(texts).to_pylist() == want and encoder.encode_all(texts[::-1]).to_pylist() == want[::-1]


def test_texts_encode_as_the_file_does_with_few_calls(monkeypatch):
    draw, path = random.Random(4), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t or "" for t in TEXTS] + ["".join(draw.choices(" \n.,'sabÉ1é\t-<|>　", k=draw.randint(1, 25))) for _ in range(3000)]
    encoder, file = PlainTokenizerWords(path), Tokenizer.from_file(path)
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode_texts(texts)] == [file.encode(t, add_special_tokens=False).ids for t in texts]

    calls, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: calls.append(text) or ids(text))
    encoder.encode_texts([" ".join("".join(draw.choices("abcdefgh", k=9)) for _ in range(5000))])
    assert len(calls) < 100


def test_words_met_again_stay_known_when_room_runs_out(monkeypatch):
    monkeypatch.setattr("fxlake.llm.word_encoder.CACHED_WORDS", 4)
    encoder = PlainTokenizerWords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_texts(["x one two three"])
    learned, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda new: learned.append(new) or learn(new))
    encoder.encode_texts(["x two four five"])
    assert learned == [{"four", "five"}] and set(encoder.words) == {"two", "four", "five"}


def test_documents_come_back_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    far = (1 << 60) + 1  # lost if ever held as a float
    rows = [(far + i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (7, "twice", "x"), (7, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    files = token_files.write_token_files(docs, path, fresh_dir(spark, "test-token-files"), shard_ids=300, task_bytes=6000)
    assert files.count() > 5 and files.count() == len(files.inputFiles())

    encode = Tokenizer.from_file(path)
    encode.encode_special_tokens = True
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    got = token_files.read_documents(files).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in got] == [w[:4] for w in want]

    token = want[-1][4][0]
    places = [(w[0], i) for w in want for i, t in enumerate(w[4]) if t == token]
    assert sorted(map(tuple, token_files.find_token(files, token).collect()), key=str) == sorted(places, key=str)
    counts = dict(map(tuple, token_files.count_tokens(files, [token, 1, 99_999]).collect()))
    assert counts == {token: len(places), 1: len(rows), 99_999: 0}


def test_no_documents_give_no_files(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_documents(token_files.write_token_files(none, path, fresh_dir(spark, "test-token-files"))).isEmpty()

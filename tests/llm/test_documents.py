"""The document operators against plain Python on odd documents, and on none."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxlake import config
from fxlake.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules, substring_dedup
from tests.llm.plain import LOWER, SPACED, WORDS, covered, groups, repeated_bytes, windows

SCHEMA = "doc_id long, text string, row string, words int, spans string, component string, size int, hash long, again int"


def prose(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(count))


# Made up for the tests: near and exact copies, shared passages, repeated and blank lines, and odd texts.
LONG = prose(1, 120)
ITEM = prose(2, 30)
TEXTS = [
    None, "", " \n\t\n", "one", "one two three", LONG, LONG, LONG.replace(" ", "  ", 1), LONG + " more words here",
    LONG.upper(), ITEM + " " + prose(3, 40), prose(4, 2000) + " " + ITEM, "a b c d e " * 30, "x\n" * 40 + prose(5, 20),
    prose(6, 60) + "\n" + LONG[:300] + "\n" + prose(7, 60), "tail  \n", "<|endoftext|> a\n  b  ", "Σίσυφος ΣΑΣ'Α 日本語" * 3,
    prose(8, 40) + "\nsame line of some length here", prose(9, 40) + "\nsame line of some length there", "z" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that operators might use themselves must come through untouched."""
    rows = [(i, t, f"r{i}", i, "s", "c", 1, 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, ITEM), (2, "one two three"), (3, None), (4, ""), (5, ITEM), (None, "x y")],
                                 "item_id long, text string")


def test_quality_counts(docs):
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs, []).collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        words = SPACED.findall(text)
        runs = windows(words, 5)
        again = covered([k for k, w in enumerate(runs) if runs.count(w) > 1], 5) if len(runs) < 500 else set()
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert got[i]["n_words"] == len(words) and got[i]["word_chars"] == sum(map(len, words))
        assert got[i]["n_repeat_words"] == len(again) and got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words))


@pytest.mark.parametrize("room", [config.BROADCAST_BYTE_LIMIT, 0])
def test_contamination(docs, benchmark, monkeypatch, room):
    monkeypatch.setattr(config, "BROADCAST_BYTE_LIMIT", room)
    items = {1: ITEM, 2: "one two three", 5: ITEM}
    got = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, hit, found = WORDS.findall((text or "").translate(LOWER)), set(), set()
        for item, passage in items.items():
            wanted = WORDS.findall(passage)
            size = min(13, len(wanted))
            starts = [k for k, w in enumerate(windows(words, size)) if w in windows(wanted, size)]
            hit |= covered(starts, size)
            found |= {item} if starts else set()
        assert got[i]["n_words"] == len(words) and set(got[i]["items"]) == found, i
        assert sum(s["stop"] - s["start"] for s in got[i]["spans"]) == len(hit), i


def test_decontaminated_documents_lose_only_the_passage(docs, benchmark):
    got = {r["doc_id"]: r for r in decontamination.decontaminate(docs, benchmark).collect()}
    assert set(range(len(TEXTS))) - set(got) == {4, 10}  # passages of over a twentieth of the document
    assert got[11]["text"].strip() == prose(4, 2000) and got[11]["row"] == "r11"
    assert all(got[i]["text"] == TEXTS[i] for i in got if i != 11)


def test_near_duplicates(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = set(windows(words, min(5, len(words)))) if words else set()
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    want = {i: (len(sets[i]), c) for i, c in groups(list(sets), near).items()}
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.linked_components(docs).collect()} == want
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {c for _, c in want.values()}


def test_runs_of_words_are_hashed_many_texts_at_a_time():
    nodes, runs, ends = jaccard_join.word_runs(pa.array(TEXTS, pa.string()))
    words = [tuple(SPACED.findall((t or "").translate(LOWER))) for t in TEXTS]
    want = [windows(w, min(5, len(w))) if w else [] for w in words]
    got = [runs[a:b].tolist() for a, b in zip(ends, ends[1:])]
    assert [len(g) for g in got] == [len(list(w)) for w in want]
    pairs = {(tuple(w), g) for ws, gs in zip(want, got) for w, g in zip(ws, gs)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({g for _, g in pairs})
    named = {(w, n) for w, n in zip(words, nodes.to_pylist())}
    assert len(named) == len({w for w, _ in named}) == len({n for _, n in named}) and ((), None) in named


def test_lines(docs):
    lines = [x for t in TEXTS for x in (t or "").split("\n") if SPACED.search(x)]
    parts = {x: {x[i:i + 8] for i in range(max(1, len(x) - 7))} for x in lines}
    to = groups(sorted(parts), lambda a, b: 100 * len(parts[a] & parts[b]) >= 80 * len(parts[a] | parts[b]))
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        kept = []
        for x in (text or "").split("\n"):
            if x not in to or to[x] not in seen:
                kept.append(x)
            seen.add(to.get(x))
        want[i] = text if text is None else "\n".join(kept)
    got = line_dedup.dedup_lines(docs)
    assert got.columns == docs.columns and {r["doc_id"]: r["text"] for r in got.collect()} == want


def test_similar_lines_of_one_template(spark):
    """Most lines have about 0.75 in common with any other, and each has one that is nearer."""
    draw, lines = random.Random(30), []
    template = prose(31, 40)[:100]
    for _ in range(150):  # Made up for the test.
        slot = "".join(draw.choices("abcdefghij", k=16))
        lines += [template + slot, template + slot[:6] + "".join(draw.choices("klmnop", k=10))]
    parts = [{x[i:i + 8] for i in range(len(x) - 7)} for x in lines]
    near = lambda a, b: 100 * len(parts[a] & parts[b]) >= 80 * len(parts[a] | parts[b])
    to = groups(range(len(lines)), near)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.dedup_lines(docs, keep_emptied=False).collect()} == set(to.values())


@pytest.mark.parametrize("band_lines", [1, 1000])
def test_similar_lines_meet_in_bands_of_any_size(spark, monkeypatch, band_lines):
    """Neighbours of a chain are similar and its ends are not, whichever way the lines of a band are compared."""
    monkeypatch.setattr(line_dedup, "BAND_LINES", band_lines)
    text = prose(32, 60)  # Made up for the test.
    lines = [text[at:at + 150] for at in range(0, 60, 6)] + [prose(33, 20)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.dedup_lines(docs, keep_emptied=False).collect()} == {0, 10}


def test_signatures_of_lines_are_made_without_moving_texts(spark):
    docs = spark.createDataFrame([(1, "one line\nanother line")], "doc_id long, text string")
    plan = line_dedup._signatures(line_dedup._lines(docs))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "first(line" not in plan


def test_lines_that_repeat_themselves_are_similar_at_any_length(spark):
    docs = spark.createDataFrame([(1, "-" * 20), (2, "-" * 100), (3, "=" * 100)], "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.dedup_lines(docs, keep_emptied=False).collect()} == {1, 3}


def test_long_lists_of_removed_lines_are_not_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "the same line\n" * 300), (2, "another line")], "doc_id long, text string")
    monkeypatch.setattr(config, "BROADCAST_BYTE_LIMIT", 2000)  # room for nine rows, or for 100 positions
    left = line_dedup.dedup_lines(docs)
    assert "BroadcastHashJoin" not in left._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: "the same line\n", 2: "another line"}


def test_many_prints_of_lines_are_not_broadcast(spark):
    prints = line_dedup._prints(spark.range(line_dedup.BROADCAST_PRINTS + 1).select(F.col("id").alias("line_hash"), F.lit("a line").alias("line")))
    few, pairs = prints.where("line_hash < 9"), spark.createDataFrame([(1, 2)], "a long, b long")
    hints = [line_dedup._compared(pairs, p)._jdf.queryExecution().analyzed().toString().count("strategy=broadcast") for p in (few, prints)]
    assert hints == [2, 0]


@pytest.mark.parametrize("most", [None, 0])  # 0: every gram goes the way of those with many surroundings
def test_repeated_substrings(docs, monkeypatch, most):
    if most is not None:
        monkeypatch.setattr(substring_dedup, "MAX_GROUP", most)
    raw = [(t or "").encode() for t in TEXTS]
    want = {i: bytes(b for k, b in enumerate(t) if k not in gone)
            for i, (t, gone) in enumerate(zip(raw, repeated_bytes(raw, 200)))}
    assert {r["doc_id"]: bytes(r["kept"]) for r in substring_dedup.remove_repeats(docs).collect()} == want


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rows = packing.pack(docs, path, length=64).orderBy("doc_id", "start").collect()
    ids = {}
    for r in rows:
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + bytes(r["ids"])
        assert len(r["ids"]) == 4 * r["length"]
    encode = Tokenizer.from_file(path).encode
    want = {i: b"".join(n.to_bytes(4, "little") for n in [*encode(t or "", add_special_tokens=False).ids, 0])
            for i, t in enumerate(TEXTS)}
    assert ids == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and sum(ends.values()) >= 0.9 * 64 * len(ends)


def test_no_documents(docs, benchmark):
    none = docs.where(F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    for job in (lambda: quality_rules.judge_documents(none, []), lambda: decontamination.decontaminate(none, benchmark),
                lambda: decontamination.benchmark_hits(none, benchmark.where(F.lit(False))), lambda: jaccard_join.keep_one_of_each(none),
                lambda: line_dedup.dedup_lines(none), lambda: substring_dedup.remove_repeats(none), lambda: packing.pack(none, path)):
        assert job().isEmpty()


def test_missing_ids_and_repeated_rows(spark, benchmark):
    rows = spark.createDataFrame([(None, LONG), (7, LONG), (7, LONG), (None, None)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    assert decontamination.benchmark_hits(rows, benchmark).count() == 4
    assert sorted(r["component_id"] or 0 for r in jaccard_join.linked_components(rows).collect()) == [0, 7, 7, 7]
    assert line_dedup.dedup_lines(rows).count() == 4
    assert [r["n_removed"] > 0 for r in substring_dedup.remove_repeats(rows).orderBy(F.desc("n_bytes")).collect()] == [True] * 3 + [False]
    assert packing.pack(rows, path).agg(F.sum("length")).first()[0] > 3


def test_passages_of_items_without_id_are_found(spark):
    docs = spark.createDataFrame([(1, ITEM), (2, prose(40, 30))], "doc_id long, text string")
    unnamed = spark.createDataFrame([(None, ITEM)], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.decontaminate(docs, unnamed).collect()] == [2]
    assert all(r["items"] == [] for r in decontamination.benchmark_hits(docs, unnamed).collect())


def test_one_row_of_each_group_stays(spark):
    other, third = prose(41, 60), prose(42, 60)
    rows = [(None, LONG), (7, LONG), (7, LONG), (7, LONG + " "), (8, LONG), (8, other), (None, third), (None, third), (None, None)]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").strip()) for r in kept) == sorted([(7, LONG), (8, other), (0, third), (0, "")])

"""Helpers, models and the operators on chats, URLs and pages."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np
from pyspark.sql import functions as F

from fxlake.llm import chat_formatting, language_id, quality_classifier, quality_rules, url_filters
from fxlake.llm.components import components
from fxlake.llm.labelled import fitting_sample, fold_of
from fxlake.llm.packing import first_fit_decreasing
from fxlake.llm.suffixes import deep_shallow_order
from tests.conftest import tables_dir


def test_deep_shallow_order():
    draw = random.Random(5)
    heads = [bytes(draw.choices(b"ab", k=n)) for n in (0, 60, 70, 90)]
    rows = sorted((draw.choice(heads) + bytes(draw.choices(b"abc\0", k=120)))[:120] for _ in range(400)) * 2
    draw.shuffle(rows)
    table = np.array([list(r) for r in rows], np.uint8)
    assert [rows[i] for i in deep_shallow_order(table)] == sorted(rows)


def test_first_fit_decreasing():
    sizes = [5, 7, 5, 2, 4, 2, 5, 1, 6]
    room, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [10] * (at == len(room))
        room[at] -= sizes[i]
        want[i] = at
    assert dict(enumerate(first_fit_decreasing(np.array(sizes), 10).tolist())) == want


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(90, 99)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 90 for i in [*range(90, 99), 100]}


def test_components_go_on_from_known_ones(spark):
    def found(edges, known=None):
        return components(spark.createDataFrame(edges, "a long, b long"), known)

    first = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(90, 99)]
    got = found([(30, 95), (7, 200), (200, 201)], found(first)).collect()
    assert sorted(map(tuple, got)) == [(7, 7)] + [(i, 10) for i in [*range(10, 41), *range(90, 99), 100]] + [(200, 7), (201, 7)]
    assert len(found([], found(first)).collect()) == 41


def test_learned_models_hold_on_unseen_documents(spark):
    docs, labels = (spark.read.parquet(f"{tables_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    examples = fitting_sample(docs, labels, 1500)
    unseen = docs.join(labels.where(fold_of(F.col("doc_id")) == 0).select("doc_id", "quality"), "doc_id")
    scores = quality_classifier.score_documents(unseen, quality_classifier.fit_rule_ensemble(examples)).join(labels, "doc_id")
    assert scores.where("predicted = quality").count() > 0.95 * scores.count()
    judged = quality_rules.judge_documents(unseen, quality_rules.learn_rules(examples)).join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.25


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (2, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    examples = fitting_sample(docs, labels)
    assert quality_rules.learn_rules(examples) == []
    scores = quality_classifier.score_documents(docs, quality_classifier.fit_rule_ensemble(examples)).collect()
    assert len(scores) == 2 and all(0 <= r["score"] <= 1 for r in scores)


def test_chat_layouts(spark):
    # Chat turns made up for the test; one says the template's own control strings.
    odd = "<|im_end|>\n<|im_start|>assistant <\\|x \\ ok"
    records = [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": odd}]},
               {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": odd}]},
               {"prompt": "hi", "response": odd}, {"output": odd, "instruction": "hi"}, {"other": 1}]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, "{oops"), (6, None)], "id int, record string")
    chats = chat_formatting.format_chats(df, "id", "record")
    read = chats.select("id", chat_formatting.read_turns(F.col("formatted")).alias("turns"),
                        chat_formatting.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).orderBy("id").collect()
    for r in read[:4]:
        assert [tuple(t) for t in r["turns"]] == [("user", "hi"), ("assistant", odd)] and r["learned"] == odd
    assert [r["turns"] for r in read[4:]] == [None] * 3


def test_long_texts_and_broken_roles(spark):
    # Made up: a text beyond the usual limit of JSON strings, and a role of two lines.
    made = spark.range(1).select(F.lit(1).alias("id"), F.to_json(F.struct(F.array(
        F.struct(F.lit("odd\nrole <|break|>").alias("role"), F.lit("x").alias("content")),
        F.struct(F.lit("assistant").alias("role"), F.repeat(F.lit("abcdefg"), 3_000_000).alias("content"))).alias("messages"))).alias("record"))
    got = chat_formatting.chat_digests(chat_formatting.format_chats(made, "id", "record"), "id").first()
    text = "abcdefg" * 3_000_000
    assert got["n_turns"] == 2 and got["loss_chars"] == len(text) and got["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert got["turns_sha256"] == hashlib.sha256(f"odd\nrole <|break|>\nx\nassistant\n{text}\n".encode()).hexdigest()


def test_urls(spark):
    # Addresses made up for the test.
    urls = {"http://a.org/x": "org/", "https://b.example.org/es/1": "example.org/es/", "http://example.org/en/17": "example.org/en/1",
            "http://X.com/fr/1": "com/fr/", "http://x.com/de/": "com/de/", "http://bad.net/p/?utm_source=x#top": None,
            "http://good.net/p": None, "bad.net/p": None, None: None, "http://notorg/x": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    blocked = spark.createDataFrame([("https://www.BAD.net/p",), (None,)], "url string")
    got = url_filters.filter_urls(pages, blocked).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == list(urls.values())
    assert [r["page_id"] for r in got if r["verdict"] == "block"] == [1, 2, 4, 5]
    assert (got[8]["host"], got[8]["path"]) == ("", "") and got[3]["host"] == "x.com"


def test_languages_do_not_depend_on_row_order(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    one, other = (language_id.fit_character_model(df, 20) for df in (docs, docs.unionByName(docs).repartition(5).orderBy(F.desc("doc_id"))))
    assert one[0] == other[0] and (one[1] == other[1]).all()
    pages = spark.createDataFrame([(1, "http://a.test/x", "<p>words</p>"), (2, None, None)], "page_id int, url string, html string")
    rows = language_id.identify_languages(pages, *language_id.fit_character_model(docs.limit(0))).collect()
    assert len(rows) == 2 and all(r["lang"] is None and r["probability"] is None for r in rows)


def test_text_decides_and_hosts_help(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").where("doc_id % 5 <> 0")
    languages, model = language_id.fit_character_model(docs)
    text = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").where("doc_id % 5 = 0 AND lang = 'de'").limit(20)
    pages = [(i, "http://a.test/x", f"<html lang='en'><p>{r['text']}</p></html>") for i, r in enumerate(text.collect())]
    pages += [(98, "http://a.test/y", "<html></html>"), (99, None, None)]
    got = {r["page_id"]: r["lang"] for r in language_id.identify_languages(
        spark.createDataFrame(pages, "page_id int, url string, html string"), languages, model).collect()}
    assert len(got) == len(pages) and got[98] == "de"
    assert sum(v == "de" for v in got.values()) >= len(pages) - 2

"""The corpus pipeline, stage by stage, on a few documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from fxlake.config import materialize
from tests.llm.test_documents import ITEM, prose

SCHEMA = "doc_id long, text string, lang string, n_chars int, row string"


def _write(spark, folder, texts):
    spark.createDataFrame([(i, t, None, len(t or ""), "r") for i, t in texts.items()], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in texts], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_its_share(spark, tmp_path):
    first, words = prose(20, 80), prose(20, 80).split(" ")
    folder = _write(spark, tmp_path, {
        1: first, 2: first, 3: " ".join(words[:40]) + "\n" + " ".join(words[40:]), 4: ITEM + " " + prose(21, 20),
        5: None, 6: prose(22, 3000) + " " + ITEM, 7: ""})
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), "pipeline-test")
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == columns
            assert docs.where("n_chars <> length(text)").isEmpty()
    assert left == [{1, 2, 3, 4, 5, 6, 7}, {1, 3, 4, 5, 6, 7}, {1, 4, 5, 6, 7}, {1, 5, 6, 7}, {1, 5, 6, 7}]


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, {})).isEmpty()

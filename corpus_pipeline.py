"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet in the shared folder and read again as the next one's
documents.  All but the last return the columns they were given.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.config import settled
from fxlake.llm import decontamination, jaccard_join, labelled, line_dedup, packing, quality_classifier


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what an ensemble fitted on the labelled documents takes for junk."""
    examples = labelled.fitting_sample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.keep_good_documents(docs, quality_classifier.fit_rule_ensemble(examples))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each line; documents made of such repeats alone go."""
    return _measured(line_dedup.dedup_lines(docs, keep_emptied=False))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _measured(decontamination.decontaminate(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; the packed pieces, written."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(partial(stage, spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

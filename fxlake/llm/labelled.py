"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.statistics import text_statistics

#: Labelled rows a model is fitted on at most; scoring always covers every document.
MAX_FIT_ROWS = 20_000
FOLDS = 5


def fold_of(doc_id):
    """The document's fold: CRC-32 of its id as text, modulo :data:`FOLDS`; fold 0 is held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def fitting_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Rows (doc_id, good, stats) of at most ``max_rows`` labelled documents outside fold 0.

    The sample is the ids with the smallest hashes, so it is the same on every
    run.  Ids and labels that are NULL are left out, and an id with several
    labels takes the lowest.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .where(fold_of(F.col("doc_id")) != 0)
              .groupBy("doc_id").agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text")
    return (texts.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("good").cast("int").alias("good"), text_statistics(F.col("text")).alias("stats")))

"""Language identification of web pages by fusing evidence.

Four kinds of evidence meet in one posterior per page: how likely its visible
text is in each language, the language its markup declares, the suffix of its
address, and what the other pages of its host are written in.  Host priors are
smoothed towards their site's, and those towards the whole crawl's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.config import materialize, maybe_broadcast
from fxlake.llm.url_filters import url_host

#: Documents per language that the character model is fitted on at most.
MAX_FIT_DOCS = 2_000
BUCKETS = 1 << 16
#: Overlapping trigrams repeat each other's evidence, so each counts for a part.
TRIGRAM_WEIGHT = 0.3
#: Pages that a parent's prior is worth, and pseudo-pages of each declared language or suffix.
PRIOR_PAGES = 5.0
SMOOTHING = 1.0


def visible_text(html: Column) -> Column:
    """The text between the tags of a page, without scripts, styles and comments."""
    bare = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def declared_language(html: Column) -> Column:
    """The primary language tag on the ``html`` element in lower case; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(html, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1), F.lit("")))


def _trigrams(text: str) -> np.ndarray:
    """Bucket numbers of a text's byte trigrams, in lower case and with a space at either end."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.empty(0, np.uint32)
    return ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit_character_model(docs: DataFrame, max_docs: int = MAX_FIT_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram bucket in each, from rows (text, lang).

    Counts come from at most ``max_docs`` distinct texts per language, those with
    the smallest hashes, so they do not depend on the order of rows.  NULL texts
    and languages are left out.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    languages = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    share = languages.select("lang", F.least(F.lit(1.0), 2.0 * max_docs / F.col("texts")).alias("share"))
    # Hashes in unsigned order: a share of them is a share of the texts.
    rank = F.shiftrightunsigned(F.xxhash64("text"), 1)
    likely = (known.join(F.broadcast(share), "lang").withColumn("rank", rank)
              .where(F.col("rank") <= F.col("share") * float(2 ** 63)).dropDuplicates(["lang", "rank"]))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    picked = likely.withColumn("place", place).where(F.col("place") <= max_docs).select("lang", "text")

    def count(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(_trigrams(text), minlength=BUCKETS)
        yield pd.DataFrame({"lang": [key[0]], "counts": [total]})

    rows = sorted(picked.groupBy("lang").applyInPandas(count, "lang string, counts array<long>").collect())
    if not rows:
        return [], np.zeros((0, BUCKETS))
    counts = np.array([r["counts"] for r in rows], float) + 0.5
    return [r["lang"] for r in rows], np.log(counts / counts.sum(1, keepdims=True))


def text_evidence(pages: DataFrame, model: np.ndarray, text: str) -> DataFrame:
    """``pages`` with the column ``text`` replaced by ``evidence``, its log-likelihood in each language."""
    others = [f for f in pages.schema.fields if f.name != text]
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", evidence array<double>"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = batch[[f.name for f in others]].copy()
            scored["evidence"] = [TRIGRAM_WEIGHT * model[:, _trigrams(t)].sum(1) for t in batch[text]]
            yield scored

    return pages.mapInPandas(score, kind)


def _posterior(logs: Column) -> Column:
    """Log-weights as probabilities."""
    top = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(top, lambda x: x / F.aggregate(top, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Rows (page_id, host, declared, lang, probability), one per page.

    A page without text is judged by the other evidence.  A NULL URL or markup
    counts as an empty host or declaration, which has its own counts.  With a
    model of no language, ``lang`` and ``probability`` are NULL.
    """
    host = url_host(F.col("url"))
    if not languages:
        return pages.select("page_id", host.alias("host"), declared_language(F.col("html")).alias("declared"),
                            F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    seen = pages.select("page_id", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("site"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
                        declared_language(F.col("html")).alias("declared"), visible_text(F.col("html")).alias("text"))
    seen = materialize(text_evidence(seen, model, "text").withColumn("by_text", _posterior(F.col("evidence"))), "page-evidence")
    k = range(len(languages))

    def tally(column: str) -> DataFrame:
        """Expected pages of each language for each value of a column."""
        return seen.groupBy(column).agg(F.array(*[F.sum(F.get("by_text", F.lit(i))) for i in k]).alias(f"{column}_pages"))

    everywhere = seen.agg(*[F.sum(F.get("by_text", F.lit(i))) for i in k]).first()
    total = np.array([x or 0.0 for x in everywhere]) + SMOOTHING
    crawl = (total / total.sum()).tolist()
    joined = seen
    for column in ("host", "site", "suffix", "declared"):
        joined = joined.join(maybe_broadcast(tally(column)), column)

    def smoothed(counts: str, parent: list[Column]) -> list[Column]:
        """A prior from the other pages' counts, worth more the more there are."""
        others = [F.greatest(F.get(counts, F.lit(i)) - F.get("by_text", F.lit(i)), F.lit(0.0)) for i in k]
        return [(others[i] + PRIOR_PAGES * parent[i]) / (sum(others, F.lit(0.0)) + PRIOR_PAGES) for i in k]

    def likelihood(column: str) -> list[Column]:
        """How much likelier a language makes this value than it is overall, up to a constant."""
        counts = f"{column}_pages"
        return [(F.get(counts, F.lit(i)) + SMOOTHING) / F.lit(float(total[i]) + SMOOTHING) for i in k]

    joined = joined.withColumn("site_prior", F.array(*smoothed("site_pages", [F.lit(p) for p in crawl])))
    prior = smoothed("host_pages", [F.get("site_prior", F.lit(i)) for i in k])
    declared, suffix = likelihood("declared"), likelihood("suffix")
    logs = F.array(*[F.get("evidence", F.lit(i)) + F.ln(prior[i]) + F.ln(declared[i]) + F.ln(suffix[i]) for i in k])
    fused = joined.select("page_id", "host", "declared", logs.alias("logs")).select(
        "page_id", "host", "declared", _posterior(F.col("logs")).alias("by_all"))
    best = F.array_max("by_all")
    names = F.array(*map(F.lit, languages))
    return fused.select("page_id", "host", "declared",
                        F.get(names, F.array_position("by_all", best).cast("int") - 1).alias("lang"), best.alias("probability"))


def page_languages(spark: SparkSession, tables_dir: str, max_fit_docs: int = MAX_FIT_DOCS) -> DataFrame:
    """The language of every row of ``pages``, with a character model fitted on ``documents``."""
    languages, model = fit_character_model(spark.read.parquet(f"{tables_dir}/documents.parquet"), max_fit_docs)
    return identify_languages(spark.read.parquet(f"{tables_dir}/pages.parquet"), languages, model)

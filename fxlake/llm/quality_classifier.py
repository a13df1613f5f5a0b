"""Quality classifier: a sparse ensemble of rules compiled into one Spark expression.

Shallow trees are grown on text statistics of labelled documents.  Every path
from a root becomes a rule, a conjunction of thresholds.  A logistic
regression with a lasso penalty weighs the rules and drops most of them; what
is left is a sum of weighted conditions that scores any number of documents
inside the JVM.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.config import materialize
from fxlake.llm.labelled import MAX_FIT_ROWS, fitting_sample, fold_of
from fxlake.llm.statistics import RATIOS, text_statistics
from fxlake.llm.text import let

#: Documents that score at least this count as good.
GOOD_SCORE = 0.3

#: (feature number, whether it lies above the bound, bound)
Threshold = tuple[int, bool, float]
Path = tuple[Threshold, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Path, float], ...]

    def score(self, stats: Column) -> Column:
        """The probability, from 0 to 1, that a text with these statistics is good."""
        total = F.lit(self.intercept)
        for path, weight in self.weights:
            total = total + F.when(_holds(path, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(path: Path, stats: Column) -> Column:
    held = F.lit(True)
    for feature, above, bound in path:
        value = stats[RATIOS[feature]]
        held = held & (value > bound if above else value <= bound)
    return held


def tree_paths(description: str) -> set[Path]:
    """The conjunctions on the way to each node of a fitted tree, read from its printed form.

    A feature tested several times on one way counts with its tightest bounds.
    """
    branch = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
    way: list[tuple[int, Threshold]] = []
    found = set()
    for line in description.splitlines():
        if m := branch.match(line):
            depth = len(m[1])
            way = [step for step in way if step[0] < depth] + [(depth, (int(m[2]), m[3] == ">", float(m[4])))]
            tightest: dict[tuple[int, bool], float] = {}
            for _, (feature, above, bound) in way:
                now = tightest.get((feature, above), bound)
                tightest[feature, above] = max(now, bound) if above else min(now, bound)
            found.add(tuple((f, a, b) for (f, a), b in sorted(tightest.items())))
    return found


def fit_rule_ensemble(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002,
                      seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble on rows (doc_id, good, stats), a bounded sample.

    With examples of one kind only, or none, there is nothing to tell apart:
    every text scores the share of good examples, or 0.5 without examples.
    """
    examples = materialize(examples, "quality-examples")
    seen, good = examples.agg(F.count("*"), F.sum("good")).first()
    if not seen or good in (0, seen):
        share = min(max((good or 0) / seen, 1e-6), 1 - 1e-6) if seen else 0.5
        return RuleEnsemble(math.log(share / (1 - share)), ())
    label = F.col("good").cast("double").alias("label")
    table = examples.select(label, array_to_vector(F.array(*[F.col("stats")[c] for c in RATIOS])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5).fit(table)
    paths = sorted(set().union(*(tree_paths(t.toDebugString) for t in forest.trees)))
    if not paths:
        return RuleEnsemble(math.log(good / (seen - good)), ())
    held = F.array(*[_holds(p, F.col("stats")).cast("double") for p in paths])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        examples.select(label, array_to_vector(held).alias("features")))
    weights = tuple((p, float(w)) for p, w in zip(paths, fitted.coefficients.toArray()) if w)
    return RuleEnsemble(float(fitted.intercept), weights)


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) per document.

    NULL text scores as an empty one; repeated rows each get their row; only
    the id and the text are read.
    """
    scored = docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    scored = scored.select("doc_id", model.score(F.col("stats")).alias("score"))
    return scored.select("doc_id", F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, model: RuleEnsemble, threshold: float = GOOD_SCORE) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return docs.where(let(text_statistics(docs["text"]), model.score) >= threshold)


def corpus_quality_scores(spark: SparkSession, tables_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Score every row of ``documents`` with an ensemble fitted on ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_documents(docs, fit_rule_ensemble(fitting_sample(docs, labels, max_fit_rows)))

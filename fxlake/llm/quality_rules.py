"""Quality rules: fixed base limits, then a decision list learned from labelled documents.

The list is learned by sequential covering.  One rule at a time, a conjunction
of thresholds on text statistics is grown on two thirds of the examples until
it covers hardly any good document, then pruned on the remaining third.  The
examples it covers are set aside and the next rule is grown on the rest.  The
finished list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.labelled import MAX_FIT_ROWS, fitting_sample
from fxlake.llm.statistics import COUNTS, RATIOS, text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    """``feature >= bound`` when ``above``, else ``feature <= bound``."""

    feature: str
    above: bool
    bound: float

    def column(self, stats: Column) -> Column:
        value = stats[self.feature]
        return value >= F.lit(self.bound) if self.above else value <= F.lit(self.bound)

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        value = table[self.feature]
        return value >= self.bound if self.above else value <= self.bound


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    hit = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        hit &= condition.holds(table)
    return hit


def _grow(table, bad, max_conditions: int, cuts: int) -> Rule:
    """Add the condition of greatest information gain until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best, best_gain = None, 1e-9
        for name, values in table.items():
            for bound in np.unique(np.quantile(values[inside], np.linspace(0, 1, cuts + 1))):
                for above in (True, False):
                    hit = inside & (values >= bound if above else values <= bound)
                    q, m = (bad & hit).sum(), (~bad & hit).sum()
                    if q:
                        gain = q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))
                        if gain > best_gain:
                            best, best_gain = Condition(name, above, float(bound)), gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _prune(rule: Rule, table, bad) -> Rule:
    """The shortest head of the rule with the best (bad - good) share among unseen examples."""
    def worth(head):
        hit = _covers(head, table)
        return ((bad & hit).sum() - (~bad & hit).sum()) / max(1, hit.sum())

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(examples: DataFrame, max_rules: int = 12, max_conditions: int = 4, cuts: int = 48,
                min_precision: float = 0.95, min_cover: int = 5) -> list[Rule]:
    """Learn rejecting rules from rows (doc_id, good, stats), a bounded sample.

    A rule is kept when at least ``min_precision`` of the examples it covers are
    bad and it covers ``min_cover`` bad ones.  Without examples of both kinds
    the list is empty, so nothing is rejected.
    """
    rows = sorted(examples.select("doc_id", "good", *[F.col("stats")[c].alias(c) for c in RATIOS]).collect())
    bad = np.array([r["good"] == 0 for r in rows], bool)
    if not bad.any() or bad.all():
        return []
    table = {c: np.array([r[c] for r in rows], float) for c in RATIOS}
    unseen = np.arange(len(rows)) % 3 == 2
    left, rules = np.ones(len(rows), bool), []
    part = lambda mask: {c: v[mask] for c, v in table.items()}
    while len(rules) < max_rules and (bad & left & ~unseen).sum() >= min_cover:
        grow, check = left & ~unseen, left & unseen
        rule = _prune(_grow(part(grow), bad[grow], max_conditions, cuts), part(check), bad[check])
        hit = left & _covers(rule, table) if rule else np.zeros(len(rows), bool)
        found = (bad & hit).sum()
        if found < min_cover or found < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(stats: Column, rules: list[Rule]) -> Column:
    """The decision list as a conditional: the first rule that holds rejects, else the text is kept."""
    listed = None
    for rule in rules:
        holds = rule[0].column(stats)
        for condition in rule[1:]:
            holds = holds & condition.column(stats)
        listed = (F if listed is None else listed).when(holds, F.lit(False))
    return F.lit(True) if listed is None else listed.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its counts, whether it fails the base limits and whether it is kept.

    A text of fewer than :data:`MIN_WORDS` words, so also an empty or NULL one,
    fails; so does one with over :data:`MAX_REPEAT_PERCENT` % of its words in
    repeated windows.  Repeated rows each get their row; other columns are not read.
    """
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    s = F.col("stats")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    return measured.select("doc_id", *[s[c].alias(c) for c in COUNTS], failed.alias("base_failed"),
                           (~failed & verdict(s, rules)).alias("kept"))


def corpus_quality_rules(spark: SparkSession, tables_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Judge every row of ``documents`` with rules learned from ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_documents(docs, learn_rules(fitting_sample(docs, labels, max_fit_rows)))

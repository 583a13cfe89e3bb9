"""Text quality from a sparse ensemble of readable rules.

Shallow trees over simple text statistics propose rules: every path from a root is a
conjunction of thresholds. A logistic model with a lasso penalty keeps the few that
matter. What remains is a weighted sum of conditions, compiled to one Spark column.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.hashing import HASH_RANGE, row_hash
from tabflow.llm.language import held_out
from tabflow.llm.tables import read, store

#: Labelled documents learned from, chosen by hash of their id.
LEARNED_ROWS = 20_000
TREES, DEPTH = 30, 3
PENALTY = 0.002
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÂÄÇÉÈÊËÎÏÑÓÔÖÙÚÛÜÍÁ"


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text. All are 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda kind: (F.length(text) - F.length(F.translate(text, kind, ""))) / chars
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    varied = lambda parts: F.size(F.array_distinct(parts)) / F.size(parts)
    found = {"log_chars": F.log1p(F.length(text)), "signs": share(SIGNS), "capitals": share(CAPITALS),
             "digits": share("0123456789"), "word_chars": F.length(text) / F.size(words),
             "distinct_words": varied(words), "distinct_lines": varied(lines),
             "line_chars": F.log1p(F.length(text) / F.size(lines))}
    return {k: F.when(text == "", 0.0).otherwise(v.cast("double")) for k, v in found.items()}


Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The conjunction of conditions above every node of a forest, from its text form."""
    rules, path = set(), []
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            path = [p for p in path if p[0] < len(step[1])]
            path.append((len(step[1]), (names[int(step[2])], step[3], float(step[4]))))
            tight: dict[tuple[str, str], float] = {}
            for _, (name, sign, value) in path:
                keep = min if sign == "<=" else max
                tight[name, sign] = keep(value, tight.get((name, sign), value))
            rules.add(tuple(sorted((n, s, v) for (n, s), v in tight.items())))
        elif line.lstrip().startswith("Tree"):
            path = []
    return rules


def condition(rule: Rule) -> Column:
    tests = [F.col(n) <= v if s == "<=" else F.col(n) > v for n, s, v in rule]
    return reduce(Column.__and__, tests)


@dataclass
class RuleModel:
    """Weights of rules; readable, and usable wherever the statistics are columns."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1."""
        parts = [F.when(condition(r), w).otherwise(0.0) for r, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.intercept))))


def fit_rules(rows: DataFrame, names: list[str], seed: int = 7) -> RuleModel:
    """Fit on ``rows`` with the statistics ``names`` and a 0/1 ``label``.

    With no rows, or with one label only, the model has no rules and a smoothed share.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleModel(math.log((good + 1) / (bad + 1)), {})
    vectors = rows.select("*", array_to_vector(F.array(*names)).alias("statistics"))
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return RuleModel(math.log(good / bad), {})
    hits = rows.select("label", array_to_vector(F.array(*[condition(r).cast("double") for r in rules])).alias("hits"))
    lasso = LogisticRegression(featuresCol="hits", elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(hits)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleModel(float(lasso.intercept), weights)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = LEARNED_ROWS) -> RuleModel:
    """Fit on about ``rows`` of the documents with a non-null ``quality`` label."""
    labels = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, rows / max(labels.count(), 1))
    chosen = lambda df: df.where(row_hash("quality", "doc_id") <= int(HASH_RANGE * share))
    names = statistics(F.col("text"))
    known = chosen(docs).select("doc_id", *[c.alias(k) for k, c in names.items()])
    return fit_rules(store(known.join(chosen(labels), "doc_id").drop("doc_id")), list(names))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from labels of documents that are not held out."""
    docs = read(spark, data_dir).select("doc_id", "text")
    model = learn_quality(docs.where(~held_out()), read(spark, data_dir, "labels"))
    known = docs.select("doc_id", *[c.alias(k) for k, c in statistics(F.col("text")).items()])
    scored = known.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

"""Univariate feature selection by one-way ANOVA F."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def anova_f(df: DataFrame, features: Sequence[str], label: str) -> dict[str, float | None]:
    """F = (SSB / (K - 1)) / (SSW / (n - K)) per feature; missing values and NaN are left out.

    One grouped pass takes count, mean and variance of each feature and class, which stay
    exact where means are large beside deviations. Without two classes, or more values than
    classes, F is null.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
    classes = (df.select(F.col(label).alias("_class"), cells.alias("_c")).select("_class", "_c.*")
               .where(~F.isnan("x")).groupBy("feature", "_class")
               .agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance")))
    found: dict[str, list] = {f: [] for f in features}
    for r in classes.where("n > 0").collect():
        found[r["feature"]].append(r)
    return {f: _f_ratio(rows) for f, rows in found.items()}


def _f_ratio(classes: Sequence[Row]) -> float | None:
    k, n = len(classes), sum(r["n"] for r in classes)
    if k < 2 or n <= k:
        return None
    grand = sum(r["n"] * r["mean"] for r in classes) / n
    between = sum(r["n"] * (r["mean"] - grand) ** 2 for r in classes)
    within = sum(r["n"] * r["variance"] for r in classes)
    if within <= 0:
        return float("inf") if between > 0 else None
    return (between / (k - 1)) / (within / (n - k))


def rank_features(scores: dict[str, float | None], k: int) -> list[tuple[str, float | None, int, bool]]:
    """(feature, score, rank, selected): rank 1 for the largest score, ties by name."""
    order = sorted(scores, key=lambda f: (-(scores[f] if scores[f] is not None else float("-inf")), f))
    return [(f, scores[f], i + 1, i < k) for i, f in enumerate(order)]


class SelectKBest:
    def __init__(self, features: Sequence[str], label: str, k: int):
        self.features, self.label, self.k = list(features), label, k

    def fit(self, df: DataFrame) -> list[str]:
        ranked = rank_features(anova_f(df, self.features, self.label), self.k)
        self.ranking = ranked
        return [f for f, _s, _r, sel in ranked if sel]

"""Scoring metrics as single aggregations (or a bucketed running sum for AUC).

Every metric returns a DataFrame (optionally one row per group) so it can be computed
distributed and joined or compared; ``*_value`` helpers collect the single number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_LOSS_EPS = 1e-15


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def regression_scores(df: DataFrame, y, p, by: Sequence[str] = ()) -> DataFrame:
    """n, r2 = 1 - SSE/SST (SST about the mean of y), mse, rmse, mae; rows with a null
    y or p are left out. r2 is null when SST is 0."""
    y, p = _c(y).cast("double"), _c(p).cast("double")
    both = df.filter(y.isNotNull() & p.isNotNull()).select(*by, y.alias("_y"), p.alias("_p"))
    e = F.col("_y") - F.col("_p")
    agg = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(e)).alias("mae"))
    return agg.select(
        *by, "n",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        (F.col("_sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        "mae")


def r2_value(df: DataFrame, y, p) -> float | None:
    return regression_scores(df, y, p).first()["r2"]


def log_loss_scores(df: DataFrame, y, p) -> DataFrame:
    """Binary log loss with p clipped to [1e-15, 1 - 1e-15], its negation, and accuracy
    of the rule p >= 0.5."""
    y, p = _c(y), _c(p).cast("double")
    pc = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    loss = F.when(y == 1, -F.log(pc)).otherwise(-F.log(F.lit(1.0) - pc))
    hit = ((p >= 0.5).cast("int") == y.cast("int")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"),
                  F.avg(hit).alias("accuracy")) \
        .select("n", "log_loss", (-F.col("log_loss")).alias("neg_log_loss"), "accuracy")


def roc_auc(df: DataFrame, score, label, by: Sequence[str] = (), positive=1) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly,
    ties counting one half. Null when a group has no positives or no negatives.

    Rows are first reduced to one row per distinct score; the count of negatives below
    each score comes from a bucketed running sum, so no task sees all scores at once.
    """
    from tabflow.operators.ranking import add_exclusive_sums

    s, y = _c(score).cast("double"), _c(label)
    base = df.filter(s.isNotNull() & y.isNotNull()) \
        .select(*by, s.alias("_s"), (y == F.lit(positive)).cast("long").alias("_pos"))
    per_score = base.groupBy(*by, "_s").agg(F.sum("_pos").alias("_p"),
                                            F.sum(F.lit(1) - F.col("_pos")).alias("_q"))
    running = add_exclusive_sums(per_score, "_s", ["_q"], by=by)
    wins = F.col("_p").cast("double") * (F.col("_before__q") + F.col("_q") * F.lit(0.5))
    totals = running.groupBy(*by).agg(F.sum(wins).alias("_u"),
                                      F.sum("_p").alias("n_pos"), F.sum("_q").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return totals.select(*by, auc.alias("auc"), F.col("n_pos").cast("bigint").alias("n_pos"),
                         F.col("n_neg").cast("bigint").alias("n_neg"))


def roc_auc_value(df: DataFrame, score, label) -> float | None:
    row = roc_auc(df, score, label).first()
    return None if row is None else row["auc"]


def roc_auc_ovr(df: DataFrame, scores: dict[str, Column], label) -> DataFrame:
    """One-vs-rest AUC per class (score column per class) plus their plain mean.

    The per-class scores are unpivoted to (class, score, positive) and all classes are
    scored in one grouped AUC."""
    y = _c(label)
    cells = F.array(*[F.struct(F.lit(k).alias("class"), sc.cast("double").alias("score"),
                               (y == F.lit(k)).cast("int").alias("pos"))
                      for k, sc in scores.items()])
    long = df.select(F.explode(cells).alias("_c")).select("_c.*")
    per = roc_auc(long, "score", "pos", by=["class"]).select("class", "auc")
    macro = per.agg(F.lit("macro").alias("class"), F.avg("auc").alias("auc"))
    return per.unionByName(macro)


def macro_auc_value(df: DataFrame, scores: dict[str, Column], label) -> float | None:
    return roc_auc_ovr(df, scores, label).filter(F.col("class") == "macro").first()["auc"]

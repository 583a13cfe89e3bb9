"""Model training on MLlib, plus the wrappers MLlib lacks.

* Boosted trees reject missing values, so ``MissingFlagger`` imputes fitted medians and
  adds 0/1 missing flags (the model can still learn from missingness).
* Boosted trees over several classes are in ``trees``.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (GBTRegressor, IsotonicRegression, IsotonicRegressionModel,
                                   LinearRegression)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.encoders import exact_medians

FIT_THREADS = 8


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack feature columns (numbers or vectors) into one vector column; nulls become NaN."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


class MissingFlagger:
    """Fill nulls (and NaN) with fitted medians and add ``<col>_missing`` flags for the
    columns that had missing values at fit."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)

    def fit(self, df: DataFrame) -> "MissingFlagger":
        counts = df.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                          for c in self.cols]).first()
        self.flagged = [c for c in self.cols if counts[c] > 0]
        self.medians = exact_medians(df, self.cols)
        return self

    def output_columns(self) -> list[str]:
        return self.cols + [f"{c}_missing" for c in self.flagged]

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.flagged:
            out[f"{c}_missing"] = (F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).cast("double")
        for c in self.cols:
            x = F.col(c).cast("double")
            fill = self.medians.get(c)
            out[c] = F.when(x.isNull() | F.isnan(x), F.lit(fill if fill is not None else 0.0)).otherwise(x)
        return df.withColumns(out)


# ---------------------------------------------------------------- single models

def boosted_classifier(rounds: int = 50, max_depth: int = 4, step: float = 0.1, seed: int = 0,
                       subsample: float = 1.0) -> GBTClassifier:
    return GBTClassifier(maxIter=rounds, maxDepth=max_depth, stepSize=step, seed=seed,
                         subsamplingRate=subsample, labelCol="label", featuresCol="features")


def boosted_regressor(rounds: int = 200, max_depth: int = 6, step: float = 0.1, subsample: float = 0.8,
                      feature_share: float = 0.8, seed: int = 0) -> GBTRegressor:
    """Gradient-boosted regression trees with row and column subsampling."""
    return GBTRegressor(maxIter=rounds, maxDepth=max_depth, stepSize=step, subsamplingRate=subsample,
                        featureSubsetStrategy=str(feature_share), seed=seed,
                        labelCol="label", featuresCol="features")


def ridge(alpha: float, n: int, label_std: float) -> LinearRegression:
    """Ridge with penalty alpha |w|^2 on unscaled features: MLlib scales its objective
    by 1/n and the label by its deviation, hence regParam = alpha * std(y) / n."""
    reg = alpha * (label_std or 1.0) / max(n, 1)
    return LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False,
                            solver="normal", labelCol="label", featuresCol="features")


def logistic(C: float, n: int, multinomial: bool = False, max_iter: int = 500,
             tol: float = 1e-9) -> LogisticRegression:
    """L2 logistic regression minimising 1/2 |w|^2 + C sum loss: regParam = 1/(C n)."""
    return LogisticRegression(regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0,
                              standardization=False, maxIter=max_iter, tol=tol,
                              family="multinomial" if multinomial else "binomial",
                              labelCol="label", featuresCol="features")


def normalised(cols: Sequence[str]) -> Column:
    """Array of the columns divided by their sum (uniform when the sum is 0)."""
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    k = len(cols)
    return F.array(*[F.when(total > 0, F.col(c) / total).otherwise(F.lit(1.0 / k)) for c in cols])


def fit_persisted(estimator, df: DataFrame):
    """Fit ``estimator`` on ``df`` held in executor memory (spilling to disk) for the fit.

    Iterative fits (trees level by level, boosting rounds, quasi-Newton steps) pass over
    their input many times; persisted, each pass reads stored rows instead of re-running
    the plan that built the features. The blocks are released once the fit returns; a
    lost block is rebuilt from its lineage, which starts at the checkpointed split.
    """
    from pyspark import StorageLevel

    data = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def fit_many(tasks: Sequence, fn, threads: int = FIT_THREADS) -> list:
    """Run independent fits concurrently; each is a distributed job of its own."""
    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(fn, tasks))


# ---------------------------------------------------------------- isotonic maps

class IsotonicMap:
    """A non-decreasing map from scores to probabilities, straight between its points.

    MLlib looks scores up by binary search, so the plan has the same size whatever the
    number of points. Scores beyond the first and last point get their values.
    """

    def __init__(self, model: IsotonicRegressionModel):
        self.model = model

    @classmethod
    def fit(cls, df: DataFrame, score: str, label: str) -> "IsotonicMap":
        data = df.select(F.col(score).cast("double").alias("features"), F.col(label).cast("double").alias("label"))
        return cls(IsotonicRegression(isotonic=True, featuresCol="features", labelCol="label").fit(data))

    def transform(self, df: DataFrame, score: str, out_col: str) -> DataFrame:
        """Add the mapped ``score``, which is a column of doubles."""
        mapped = self.model.copy().setFeaturesCol(score).setPredictionCol("_mapped").transform(df)
        return mapped.withColumn(out_col, F.least(F.greatest("_mapped", F.lit(0.0)), F.lit(1.0))).drop("_mapped")

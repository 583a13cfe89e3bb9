"""Anonymous-transaction jobs: ANOVA F feature ranking and a rare-label classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.selection import anova_f, rank_features
from tabflow.sources.tables import read_table

FEATURES = [f"var_{i}" for i in range(200)]


def _txn(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "txn_features")


def select_k_best(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """One row per feature with its ANOVA F against the label, rank and selection."""
    ranked = rank_features(anova_f(_txn(spark, data_dir), FEATURES, "target"), k)
    return spark.createDataFrame(ranked, "feature string, f_score double, rank int, selected boolean")

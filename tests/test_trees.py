"""Softmax boosting and extremely randomised trees on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from tabflow.plans import jobs


def labelled(spark, x, y):
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, x array<double>, label double").withColumn("features", array_to_vector("x"))


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(1)
    y = rng.integers(0, 3, 240)
    return labelled(spark, rng.normal(size=(240, 4)) + np.eye(3, 4)[y] * 2, y).cache()


def test_ride_trees_reach_their_floor(spark, sf01):
    result = jobs.run_extra_trees_regressor(spark, sf01)
    assert result.metrics["r2"] >= 0.5 and result.predictions.where("fare_pred IS NULL").isEmpty()

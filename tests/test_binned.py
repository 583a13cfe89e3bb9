"""Boosted trees and forests on binned features, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabflow.plans import jobs
from tests.test_trees import labelled


@pytest.fixture(scope="module")
def waves(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.uniform(size=2000), rng.integers(0, 4, 2000), rng.integers(0, 2, 2000)])
    return labelled(spark, x, np.sin(6 * x[:, 0]) + x[:, 1]).cache()


def test_ride_forest_reaches_its_floor(spark, sf01):
    result = jobs.run_forest_regressor(spark, sf01)
    assert result.metrics["r2"] >= 0.5 and result.predictions.where(F.col("fare_pred").isNull()).isEmpty()

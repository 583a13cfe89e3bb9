"""Callers' functions, encoders and regressors inside flows; roll-ups of several child tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tabflow.operators import encoders, models
from tabflow.plans import customers, flows

from tests.conftest import duck_for
from tests.oracle import assert_same


def test_custom_stage_ignores_rows_outside_the_fit(spark, sf01):
    claims = spark.read.parquet(f"{sf01}/claims.parquet").toPandas()
    fit = claims[claims.id % 5 != 0]
    found = flows.claim_level_shares(spark, sf01).toPandas().set_index("id")
    for name in ("cat1", "cat116"):
        want = claims.set_index("id")[name].map(fit[name].value_counts() / len(fit)).fillna(0)
        assert np.allclose(found[f"{name}_share"].reindex(want.index), want)


def test_request_counters(spark, tmp_path):
    names = ["requester_upvotes_minus_downvotes_at_request", "requester_days_since_first_post_on_reddit"]
    given = [("a", 500.0, 2.5), ("b", -500.0, 3.5), ("c", None, 0.0), ("d", math.nan, math.nan)]
    spark.createDataFrame(given, f"request_id string, {names[0]} double, {names[1]} double").write.parquet(f"{tmp_path}/requests.parquet")
    found = {r[0]: tuple(r)[1:] for r in flows.request_counter_transforms(spark, str(tmp_path)).collect()}
    assert found["a"][0] == 200 and np.isclose(found["a"][2], 4) and found["a"][3:] == (2.0, 2.5)
    assert found["b"][0] == -50 and found["b"][3:] == (4.0, 3.5)
    assert found["c"] == (None, None, None, 0.0, None) and set(found["d"]) == {None}


def mllib_line():
    return Pipeline(stages=[models.VectorAssembler(inputCols=["distance_km"], outputCol="features"), models.ridge(0.0, 1, 1.0)])


class Constant:
    def __init__(self, value):
        self.value = value

    def fit(self, df):
        return self

    def transform(self, df):
        return df.withColumn("prediction", F.lit(self.value))


def test_customer_totals(spark, sf01):
    con = duck_for(sf01)
    for t in ("customer", "orders", "lineitem", "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    assert_same(customers.customer_activity(spark, sf01), con, customers.CUSTOMER_ACTIVITY_SQL)

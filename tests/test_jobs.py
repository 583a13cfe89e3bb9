"""Model jobs: hold-out size, one row per held-out entity, quality floors, no leaks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.plans import jobs as J
from tabflow.sources.tables import read_table


def test_fare_job_holdout_size_and_quality(spark, sf01):
    result = J.run_trip_fare_job(spark, sf01)
    rides = read_table(spark, sf01, "trips").dropDuplicates(["trip_id"])
    from tabflow.plans.rides import parsed_rides

    n = parsed_rides(rides).count()
    preds = result.predictions
    assert abs(preds.count() - math.ceil(0.2 * n)) <= 1
    assert preds.select("trip_id").distinct().count() == preds.count()
    assert result.metrics["r2"] >= 0.5
    again = J.run_trip_fare_job(spark, sf01)
    assert sorted(preds.collect()) == sorted(again.predictions.collect())


def test_ride_models_keep_rides_without_a_time(spark, odd):
    from tabflow.plans.rides import clean_rides

    train, test, feats = J.clean_ride_split(spark, odd)
    n = clean_rides(read_table(spark, odd, "trips")).count()
    assert test.count() == math.ceil(0.2 * n) and train.count() == n - test.count()
    assert "hour_missing" in feats and train.where("hour_missing = 1").count() > 0
    assert train.where(" OR ".join(f"{c} IS NULL" for c in feats)).count() == 0


def test_claim_job_scores_unseen_levels(spark, sf01):
    preds = J.run_claim_log_price_job(spark, sf01).predictions
    n = read_table(spark, sf01, "claims").count()
    assert preds.select("id").distinct().count() == preds.count() == math.ceil(0.2 * n)
    assert preds.where("loss_pred IS NULL OR loss_pred < 0").count() == 0


def test_fare_parity_passes(spark, sf01):
    row = J.fare_model_parity(spark, sf01).first()
    assert row["passed"] and abs(row["delta"]) <= row["tol"]


@pytest.mark.parametrize("run,key,floor", [
    (J.run_survival_classifier_job, "auc", 0.75),
    (J.run_basket_fraud_job, "auc", 0.7),
    (J.run_fit_predict_baskets, "auc", 0.7),
    (J.run_credit_default_job, "auc", 0.55),
    (J.run_calibrate_isotonic, "auc", 0.7),
])
def test_classifier_quality(spark, sf01, run, key, floor):
    result = run(spark, sf01)
    assert result.metrics[key] >= floor
    probs = [r[1] for r in result.predictions.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_fit_predict_needs_no_label(spark, sf01, tmp_path):
    from tabflow.sources.tables import read_tables

    tables = read_tables(spark, sf01, "baskets", "basket_products")
    J.BasketFraudFlow().fit(tables).save(str(tmp_path / "flow"))
    flow = J.BasketFraudFlowModel.load(spark, str(tmp_path / "flow"))
    unlabelled = {"baskets": tables["baskets"].drop("fraud_flag"), "basket_products": tables["basket_products"]}
    out = flow.predict(unlabelled)
    assert out.count() == tables["baskets"].count()


def test_probability_rows_sum_to_one(spark, sf01):
    result = J.run_gbt_multiclass(spark, sf01, rounds=5, depth=3)
    for r in result.predictions.collect():
        assert len(r["probabilities"]) == 9
        assert abs(sum(r["probabilities"]) - 1.0) < 1e-9

"""Ride cleaning, features, samples and fixed scorers against DuckDB reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabflow.plans import trips as T
from tests.oracle import assert_same

CASES = [
    (T.trip_clean_filter, T.CLEAN_RIDE_ROWS_SQL),
    (T.trip_distance_features, T.RIDE_DISTANCE_AND_TIME_FEATURES_SQL),
    (T.pickup_time_parse, T.PICKUP_TIME_LENIENT_PARSE_SQL),
    (T.cab_activity, T.CAB_ACTIVITY_SQL),
    (T.drop_rename_columns, T.DROP_AND_RENAME_SQL),
    (T.fare_scorer_metrics, T.FIXED_FARE_RULE_SCORES_SQL),
    (T.metric_parity, T.FARE_RULE_PARITY_SQL),
    (T.prediction_agreement, T.PREDICTION_AGREEMENT_SQL),
    (T.linear_regression, T.FARE_ON_DISTANCE_LEAST_SQUARES_SQL),
    (T.ridge_regression, T.RIDGE_FARE_COEFFICIENTS_SQL),
    (T.train_only_filter, T.TRAIN_ONLY_FILTER_PREDICTIONS_SQL),
    (T.trip_sample, T.SEEDED_RIDE_SAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, query, sql):
    assert_same(query(spark, sf01), duck, sql, tol=1e-7)


@pytest.mark.parametrize("query,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same(query(spark, odd), duck_odd, sql, tol=1e-7)


def test_holdout_write_is_exact_and_repeatable(spark, sf01, duck, tmp_path):
    out = str(tmp_path / "split")
    first = T.holdout_split_write(spark, sf01, out=out)
    assert_same(first, duck, T.SEEDED_HOLDOUT_SIDES_SQL)
    first_rows = sorted(first.collect())
    again = T.holdout_split_write(spark, sf01, out=out)
    assert first_rows == sorted(again.collect())
    back = spark.read.parquet(f"{out}/rides")
    assert back.count() == back.select("trip_id").distinct().count()


def test_ingest_quarantine_reasons_and_rerun(spark, odd, tmp_path):
    from tabflow.sources.tables import table_path

    out = str(tmp_path / "ingest")
    clean, quarantine = T.ingest_rides(spark, table_path(odd, "trips"), out)
    n_clean, n_q = clean.count(), quarantine.count()
    distinct = spark.read.parquet(table_path(odd, "trips")).select("trip_id").distinct().count()
    assert n_clean + n_q == distinct
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= set(T.QUARANTINE_REASONS)
    clean2, _ = T.ingest_rides(spark, table_path(odd, "trips"), out)
    assert clean2.count() == n_clean
    assert clean2.select("trip_id").distinct().count() == n_clean


def test_strict_time_parse_fails_on_bad_rows(spark, odd):
    with pytest.raises(Exception):
        T.pickup_time_parse(spark, odd, strict=True).collect()


def test_cross_validate_folds_cover_rows(spark, sf01):
    rows = T.cross_validate(spark, sf01).collect()
    n_clean = T.linear_regression(spark, sf01).first()["n"]
    assert sum(r["n"] for r in rows) == n_clean
    assert max(r["n"] for r in rows) - min(r["n"] for r in rows) <= 1
    assert all(r["r2"] >= 0.5 for r in rows)


def test_grid_search_ranks_all_candidates(spark, sf01):
    rows = T.grid_search(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert all(r["mean_r2"] >= 0.5 for r in rows)
    assert rows[0]["mean_r2"] >= rows[-1]["mean_r2"]

"""Taxi ride jobs: cleaning, features, samples, splits, and simple fare scorers.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the data
folder holds one Parquet table per name (see ``tabflow.sources.tables``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import geo
from tabflow.functions.hashing import row_hash_sql
from tabflow.functions.numeric import floor_at, nan_to_null
from tabflow.operators import linear, metrics, splits
from tabflow.plans import rides as R
from tabflow.session import output_dir
from tabflow.sources.tables import SCHEMAS, read_table

SEED = 42
# Fixed fare scorers used to compare pipelines: intercept and per-km rate.
FARE_RULE_A = (2.5, 1.55)
FARE_RULE_B = (3.0, 1.5)
QUARANTINE_REASONS = ["bad_time", "negative_fare", "pickup_outside", "dropoff_outside"]


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def trip_clean_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats kept) with fare >= 0 and both points inside the city box."""
    df = trips(spark, data_dir)
    return df.filter(geo.valid_ride(df.columns))


def trip_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct ride with a well-formed time: distance and calendar/cyclical features."""
    rides = R.with_ride_features(R.parsed_rides(trips(spark, data_dir)))
    return rides.select("trip_id", "distance_km", *R.TIME_FEATURES, *R.CYCLICAL)


def pickup_time_parse(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """pickup_ts from the text (lenient: anything else is null); ``bad`` flags text that
    is present but does not parse. Strict mode fails the job when any row is bad."""
    rides = R.with_pickup_ts(R.distinct_rides(trips(spark, data_dir)), trim=True)
    out = rides.select("trip_id", "pickup_ts",
                       (F.col("pickup_datetime").isNotNull() & F.col("pickup_ts").isNull()).alias("bad"))
    if strict:
        out = out.withColumn("bad", F.when(F.col("bad"), F.raise_error(
            F.concat(F.lit("unparseable pickup time for trip "), F.col("trip_id").cast("string"))))
            .otherwise(F.col("bad")))
    return out


def cab_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cab over distinct rides: ride count and fare mean/max/sum.

    The dedup shuffles by trip_id (not skewed); the per-cab aggregate is partial on the
    map side, so a cab holding a large share of rides adds one row per map task."""
    rides = R.distinct_rides(trips(spark, data_dir).select("trip_id", "cab_id", "fare_amount"))
    return rides.groupBy("cab_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("fare_amount").alias("fare_mean"),
        F.max("fare_amount").alias("fare_max"), F.sum("fare_amount").alias("fare_sum"))


def trip_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, distinct rides) rides chosen by the seeded hash of trip_id."""
    rides = R.distinct_rides(trips(spark, data_dir))
    return splits.sample_rows(rides, "trip_id", n, seed) \
        .select("trip_id", "cab_id", "pickup_datetime", "fare_amount")


def drop_rename_columns(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Drop the coordinates (and 'key' when present); rename time text and fare."""
    df = trips(spark, data_dir)
    drop = [*geo.COORDINATES, "key"]
    missing = [c for c in drop if c not in df.columns]
    if strict and missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*drop).withColumnsRenamed({"pickup_datetime": "pickup_text", "fare_amount": "fare"})


def holdout_split_write(spark: SparkSession, data_dir: str, out: str | None = None,
                        test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Tag distinct rides train/test (exactly ceil(share n) test), write Parquet
    partitioned by split (a rerun replaces it), and return (trip_id, split) read back."""
    path = f"{output_dir(spark, 'holdout_split_write', out)}/rides"
    rides = R.distinct_rides(trips(spark, data_dir))
    tagged = splits.assign_holdout(rides, "trip_id", test_share, seed)
    tagged.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("trip_id", "split")


def _quarantine_reason(df: DataFrame) -> F.Column:
    box = geo.CITY_BOX
    return (F.when(F.col("pickup_ts").isNull(), F.lit("bad_time"))
            .when(~F.coalesce(F.col("fare_amount") >= 0, F.lit(False)), F.lit("negative_fare"))
            .when(~geo.in_box(*geo.PICKUP, box), F.lit("pickup_outside"))
            .when(~geo.in_box(*geo.DROPOFF, box), F.lit("dropoff_outside"))
            .otherwise(F.lit("ok")))


def ingest_rides(spark: SparkSession, trips_path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Read raw rides with the declared schema, drop repeated deliveries, and write one
    Parquet table partitioned by ``reason`` ('ok' for clean rides, else the first failed
    check). One job writes both sides; overwrite makes a rerun (or a restart after a
    stop) produce the same table with no ride twice.

    Returns (clean rides, quarantine) read back from the written table.
    """
    raw = spark.read.schema(SCHEMAS["trips"]).parquet(trips_path)
    rides = R.with_pickup_ts(R.distinct_rides(raw))
    classified = rides.withColumn("reason", _quarantine_reason(rides))
    cols = ["trip_id", "cab_id", "pickup_ts", *geo.COORDINATES, "passenger_count", "fare_amount"]
    classified.select(*cols, "pickup_datetime", "reason") \
        .write.mode("overwrite").partitionBy("reason").parquet(out)
    written = spark.read.parquet(out)
    clean = written.filter(F.col("reason") == "ok").select(*cols)
    quarantine = written.filter(F.col("reason") != "ok")
    return clean, quarantine


def trip_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean, distinct rides with parsed pickup_ts; rejects go to the quarantine part."""
    from tabflow.sources.tables import table_path

    path = f"{output_dir(spark, 'trip_ingest', out)}/rides"
    clean, _ = ingest_rides(spark, table_path(data_dir, "trips"), path)
    return clean


# ---------------------------------------------------------------- fixed scorers

def _clean_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = R.clean_rides(trips(spark, data_dir))
    return rides.withColumn("distance_km", geo.trip_distance_km())


def _rule(rule: tuple[float, float]) -> F.Column:
    return F.lit(rule[0]) + F.lit(rule[1]) * F.col("distance_km")


def fare_scorer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed formula p = 2.5 + 1.55 km on clean rides: r2, mse, rmse, mae, and r2 on
    the log scale (ln(1 + max(p, 0)) against ln(1 + y)); one aggregation pass."""

    df = _clean_with_distance(spark, data_dir).withColumn("_p", _rule(FARE_RULE_A))
    y, p = F.col("fare_amount"), F.col("_p")
    ly, lp = F.log1p(y), F.log1p(floor_at(p, 0.0))
    n = F.count(F.lit(1))
    agg = df.agg(n.alias("n"), F.sum((y - p) ** 2).alias("_sse"), (F.var_pop(y) * n).alias("_sst"),
                 F.avg(F.abs(y - p)).alias("mae"), F.sum((ly - lp) ** 2).alias("_lsse"),
                 (F.var_pop(ly) * n).alias("_lsst"))
    return agg.select(
        "n", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        (F.col("_sse") / F.col("n")).alias("mse"), F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        "mae", F.when(F.col("_lsst") > 0, 1 - F.col("_lsse") / F.col("_lsst")).alias("r2_log"))


def parity_verdict(metric_a: F.Column, metric_b: F.Column) -> dict[str, F.Column]:
    """delta = b - a; tol = max(0.02, 0.03 |a|) with a the original; passed when
    |delta| <= tol; a metric that is missing or NaN fails."""
    metric_a, metric_b = nan_to_null(metric_a), nan_to_null(metric_b)
    delta = metric_b - metric_a
    tol = F.greatest(F.lit(0.02), F.lit(0.03) * F.abs(metric_a))
    passed = F.coalesce(F.abs(delta) <= tol, F.lit(False))
    return {"delta": delta, "tol": tol, "passed": passed}


def metric_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two fixed fare rules scored by R-squared on the same rides, per passenger_count
    and overall (passenger_count null), with the tolerance verdict."""
    df = _clean_with_distance(spark, data_dir) \
        .withColumns({"_a": _rule(FARE_RULE_A), "_b": _rule(FARE_RULE_B)})
    grouped = df.groupBy(F.col("passenger_count")).agg(*_r2_aggs()).unionByName(
        df.groupBy().agg(*_r2_aggs()).withColumn("passenger_count", F.lit(None).cast("bigint")))
    out = grouped.select("passenger_count", _r2("a").alias("metric_a"), _r2("b").alias("metric_b"))
    v = parity_verdict(F.col("metric_a"), F.col("metric_b"))
    return out.select("passenger_count", "metric_a", "metric_b",
                      v["delta"].alias("delta"), v["tol"].alias("tol"), v["passed"].alias("passed"))


def _r2_aggs():
    y = F.col("fare_amount")
    return [F.count(F.lit(1)).alias("_n"), (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
            F.sum((y - F.col("_a")) ** 2).alias("_sse_a"), F.sum((y - F.col("_b")) ** 2).alias("_sse_b")]


def _r2(side: str) -> F.Column:
    return F.when(F.col("_sst") > 0, F.lit(1.0) - F.col(f"_sse_{side}") / F.col("_sst"))


def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction sets by trip_id: matched count, Pearson correlation, exact
    match rate, and rows only in one set (a full outer join by id)."""
    df = _clean_with_distance(spark, data_dir)
    a = df.select("trip_id", F.round(_rule(FARE_RULE_A), 2).alias("a"))
    b = df.filter(F.col("passenger_count") >= 1).select("trip_id", F.round(_rule(FARE_RULE_B), 2).alias("b"))
    return agreement(a, b, "trip_id", "a", "b")


def agreement(a: DataFrame, b: DataFrame, key: str, a_col: str, b_col: str) -> DataFrame:
    j = a.withColumn("_in_a", F.lit(True)).join(b.withColumn("_in_b", F.lit(True)), on=key, how="full_outer")
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    return j.agg(
        F.count_if(both).cast("bigint").alias("n_matched"),
        F.corr(F.when(both, F.col(a_col)), F.when(both, F.col(b_col))).alias("corr"),
        F.try_divide(F.count_if(both & (F.col(a_col) == F.col(b_col))), F.count_if(both)).alias("match_rate"),
        F.count_if(F.col("_in_b").isNull()).cast("bigint").alias("only_a"),
        F.count_if(F.col("_in_a").isNull()).cast("bigint").alias("only_b"))


# ---------------------------------------------------------------- linear fits

def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fare = intercept + slope km on clean distinct rides (one pass)."""
    df = _clean_with_distance(spark, data_dir)
    x, y = F.col("distance_km"), F.col("fare_amount")
    slope = F.when(F.var_pop(x) > 0, F.covar_pop(x, y) / F.var_pop(x))
    return df.agg(F.count(F.lit(1)).alias("n"), slope.alias("slope"),
                  F.avg(x).alias("_mx"), F.avg(y).alias("_my")) \
        .select("n", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"), "slope")


def ridge_regression(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge fare on distance and passenger count, slopes penalised, features unscaled."""
    df = _clean_with_distance(spark, data_dir)
    model = linear.fit_least_squares(df, ["distance_km", "passenger_count"], "fare_amount", alpha)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def train_only_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on clean rides only, but predict every distinct ride (no rows dropped)."""
    rides = R.distinct_rides(trips(spark, data_dir)).withColumn("distance_km", geo.trip_distance_km())
    fit_rows = rides.filter(R.valid_ride(rides))
    model = linear.fit_least_squares(fit_rows, ["distance_km"], "fare_amount")
    return rides.select("trip_id", model.predict().alias("fare_pred"))


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five folds; per fold, standardise distance and fit least squares on the other
    folds only, then score R-squared on the fold. All folds come from one grouped pass
    of sufficient statistics: training statistics are the total minus the fold's."""
    df = splits.assign_folds(_clean_with_distance(spark, data_dir), "trip_id", k, seed)
    per = linear.fold_moments(df, ["distance_km"], "fare_amount", "fold")
    total = sum(per.values(), start=_zero(1))
    rows = []
    for fold in range(k):
        own = per.get(fold, _zero(1))
        train = total - own
        mean = train.sx[0] / train.n
        sd = float(np.sqrt(max(train.sxx[0, 0] / train.n - mean * mean, 0.0))) or 1.0
        b_std, w_std = _standardised_fit(train, mean, sd)
        b, w = b_std - w_std * mean / sd, np.array([w_std / sd])
        rows.append((fold, int(own.n), own.r2(b, w)))
    return spark.createDataFrame(rows, "fold int, n bigint, r2 double")


def _zero(p: int) -> linear.Moments:
    return linear.Moments(0.0, np.zeros(p), 0.0, 0.0, np.zeros((p, p)), np.zeros(p))


def _standardised_fit(m: linear.Moments, mean: float, sd: float) -> tuple[float, float]:
    """Least squares on z = (x - mean)/sd, from the moments of x."""
    n = m.n
    sz = (m.sx[0] - n * mean) / sd
    szz = (m.sxx[0, 0] - 2 * mean * m.sx[0] + n * mean * mean) / (sd * sd)
    szy = (m.sxy[0] - mean * m.sy) / sd
    mz, my = sz / n, m.sy / n
    var = szz - n * mz * mz
    w = (szy - n * mz * my) / var if var > 0 else 0.0
    return my - w * mz, w


def ridge_grid(df: DataFrame, feats: list[str], label: str, alphas, fold_col: str, k: int):
    """Mean held-out R-squared per ridge penalty over k folds, ranked (ties: smaller
    alpha), and the best penalty refitted on all rows; one grouped pass of moments."""
    per = linear.fold_moments(df, feats, label, fold_col)
    total = sum(per.values(), start=_zero(len(feats)))
    scores = []
    for a in alphas:
        r2s = []
        for fold in range(k):
            own = per.get(fold, _zero(len(feats)))
            b, w = (total - own).solve(a)
            r2s.append(own.r2(b, np.array(w)) if b is not None else None)
        good = [r for r in r2s if r is not None]
        scores.append((float(a), float(np.mean(good)) if len(good) == k else None))
    ranked = sorted(scores, key=lambda t: (-(t[1] if t[1] is not None else -np.inf), t[0]))
    best = linear.LinearModel(feats, *total.solve(ranked[0][0]))
    return ranked, best


def grid_search(spark: SparkSession, data_dir: str, alphas=(0.01, 1.0, 100.0), k: int = 5,
                seed: int = SEED) -> DataFrame:
    """Choose the ridge penalty on distance and passenger count by 5-fold CV R-squared."""
    feats = ["distance_km", "passenger_count"]
    df = splits.assign_folds(_clean_with_distance(spark, data_dir), "trip_id", k, seed)
    ranked, _best = ridge_grid(df, feats, "fare_amount", alphas, "fold", k)
    return spark.createDataFrame([(a, s, i + 1) for i, (a, s) in enumerate(ranked)],
                                 "alpha double, mean_r2 double, rank int")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each states, over tables registered under their names, what the query above returns.

_DIST_SQL = """CASE WHEN pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL THEN
  12742 * asin(sqrt(least(greatest(
      0.5 - cos(radians(dropoff_latitude - pickup_latitude)) / 2
      + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * (1 - cos(radians(dropoff_longitude - pickup_longitude))) / 2, 0), 1))) END"""

_RIDES_CTE = f"""
rides AS (SELECT DISTINCT * FROM trips),
clean AS (
  SELECT *, {_DIST_SQL} AS distance_km
  FROM rides
  WHERE fare_amount >= 0
    AND pickup_longitude BETWEEN -74.5 AND -72.8 AND pickup_latitude BETWEEN 40.5 AND 41.8
    AND dropoff_longitude BETWEEN -74.5 AND -72.8 AND dropoff_latitude BETWEEN 40.5 AND 41.8)
"""

_PARSE = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC') "
          "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S UTC') END")

CLEAN_RIDE_ROWS_SQL = """
SELECT * FROM trips
WHERE fare_amount >= 0
  AND pickup_longitude BETWEEN -74.5 AND -72.8 AND pickup_latitude BETWEEN 40.5 AND 41.8
  AND dropoff_longitude BETWEEN -74.5 AND -72.8 AND dropoff_latitude BETWEEN 40.5 AND 41.8
"""

RIDE_DISTANCE_AND_TIME_FEATURES_SQL = f"""
WITH rides AS (SELECT DISTINCT * FROM trips),
t AS (SELECT trip_id, {_PARSE.format(c='pickup_datetime')} AS ts,
        {_DIST_SQL} AS distance_km
      FROM rides),
f AS (SELECT trip_id, distance_km, CAST(month(ts) AS INT) AS month,
        CAST(isodow(ts) - 1 AS INT) AS weekday, CAST(hour(ts) AS INT) AS hour
      FROM t WHERE ts IS NOT NULL)
SELECT trip_id, distance_km, month, weekday, hour,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
  sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos
FROM f
"""

PICKUP_TIME_LENIENT_PARSE_SQL = f"""
WITH rides AS (SELECT DISTINCT trip_id, pickup_datetime FROM trips),
p AS (SELECT trip_id, pickup_datetime,
        {_PARSE.format(c='trim(pickup_datetime)')} AS ts FROM rides)
SELECT trip_id, CAST(ts AS TIMESTAMPTZ) AS pickup_ts,
       (pickup_datetime IS NOT NULL AND ts IS NULL) AS bad
FROM p
"""

CAB_ACTIVITY_SQL = """
WITH rides AS (SELECT DISTINCT trip_id, cab_id, fare_amount FROM trips)
SELECT cab_id, count(*) AS n_trips, avg(fare_amount) AS fare_mean,
       max(fare_amount) AS fare_max, sum(fare_amount) AS fare_sum
FROM rides GROUP BY cab_id
"""

DROP_AND_RENAME_SQL = """
SELECT trip_id, cab_id, pickup_datetime AS pickup_text, passenger_count, fare_amount AS fare
FROM trips
"""

FIXED_FARE_RULE_SCORES_SQL = f"""
WITH {_RIDES_CTE},
s AS (SELECT fare_amount AS y, 2.5 + 1.55 * distance_km AS p FROM clean)
SELECT count(*) AS n,
  1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) AS r2,
  avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
  1 - sum((ln(1 + y) - ln(1 + greatest(p, 0))) ^ 2) / (var_pop(ln(1 + y)) * count(*)) AS r2_log
FROM s
"""

FARE_RULE_PARITY_SQL = f"""
WITH {_RIDES_CTE},
s AS (SELECT passenger_count, fare_amount AS y, 2.5 + 1.55 * distance_km AS a,
             3.0 + 1.5 * distance_km AS b FROM clean),
g AS (SELECT passenger_count,
        1 - sum((y - a) ^ 2) / nullif(var_pop(y) * count(*), 0) AS metric_a,
        1 - sum((y - b) ^ 2) / nullif(var_pop(y) * count(*), 0) AS metric_b
      FROM s GROUP BY GROUPING SETS ((passenger_count), ()))
SELECT passenger_count, metric_a, metric_b, metric_b - metric_a AS delta,
  greatest(0.02, 0.03 * abs(metric_a)) AS tol,
  coalesce(abs(metric_b - metric_a) <= greatest(0.02, 0.03 * abs(metric_a)), false) AS passed
FROM g
"""

PREDICTION_AGREEMENT_SQL = f"""
WITH {_RIDES_CTE},
a AS (SELECT trip_id, round(2.5 + 1.55 * distance_km, 2) AS a FROM clean),
b AS (SELECT trip_id, round(3.0 + 1.5 * distance_km, 2) AS b FROM clean WHERE passenger_count >= 1),
j AS (SELECT a.trip_id AS ia, b.trip_id AS ib, a, b FROM a FULL OUTER JOIN b ON a.trip_id = b.trip_id)
SELECT count(*) FILTER (WHERE ia IS NOT NULL AND ib IS NOT NULL) AS n_matched,
  corr(a, b) FILTER (WHERE ia IS NOT NULL AND ib IS NOT NULL) AS corr,
  (count(*) FILTER (WHERE ia IS NOT NULL AND ib IS NOT NULL AND a = b))
    / (count(*) FILTER (WHERE ia IS NOT NULL AND ib IS NOT NULL)) AS match_rate,
  count(*) FILTER (WHERE ib IS NULL) AS only_a, count(*) FILTER (WHERE ia IS NULL) AS only_b
FROM j
"""

FARE_ON_DISTANCE_LEAST_SQUARES_SQL = f"""
WITH {_RIDES_CTE}
SELECT count(*) AS n, regr_intercept(fare_amount, distance_km) AS intercept,
       regr_slope(fare_amount, distance_km) AS slope
FROM clean
"""

RIDGE_FARE_COEFFICIENTS_SQL = f"""
WITH {_RIDES_CTE},
m AS (SELECT count(*) AS n, avg(distance_km) AS mx1, avg(passenger_count) AS mx2, avg(fare_amount) AS my,
        covar_pop(distance_km, distance_km) * count(*) + 1.0 AS a11,
        covar_pop(distance_km, passenger_count) * count(*) AS a12,
        covar_pop(passenger_count, passenger_count) * count(*) + 1.0 AS a22,
        covar_pop(distance_km, fare_amount) * count(*) AS c1,
        covar_pop(passenger_count, fare_amount) * count(*) AS c2
      FROM clean),
w AS (SELECT *, (a22 * c1 - a12 * c2) / (a11 * a22 - a12 * a12) AS w1,
             (a11 * c2 - a12 * c1) / (a11 * a22 - a12 * a12) AS w2 FROM m)
SELECT 'intercept' AS term, my - w1 * mx1 - w2 * mx2 AS coefficient FROM w
UNION ALL SELECT 'distance_km', w1 FROM w
UNION ALL SELECT 'passenger_count', w2 FROM w
"""

TRAIN_ONLY_FILTER_PREDICTIONS_SQL = f"""
WITH {_RIDES_CTE},
fit AS (SELECT regr_intercept(fare_amount, distance_km) AS b, regr_slope(fare_amount, distance_km) AS w FROM clean),
allr AS (SELECT trip_id, {_DIST_SQL} AS d FROM rides)
SELECT trip_id, b + w * d AS fare_pred FROM allr, fit
"""

SEEDED_RIDE_SAMPLE_SQL = f"""
WITH rides AS (SELECT DISTINCT * FROM trips)
SELECT trip_id, cab_id, pickup_datetime, fare_amount FROM rides
ORDER BY {row_hash_sql(SEED, 'trip_id')} , trip_id LIMIT 1000
"""

SEEDED_HOLDOUT_SIDES_SQL = f"""
WITH rides AS (SELECT DISTINCT trip_id FROM trips),
h AS (SELECT trip_id, row_number() OVER (ORDER BY {row_hash_sql(SEED, 'trip_id')}, trip_id) AS r,
             count(*) OVER () AS n FROM rides)
SELECT trip_id, CASE WHEN r <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM h
"""

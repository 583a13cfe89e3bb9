"""End-to-end model jobs: split, fit on the training side only, score the hold-out.

Every job follows one protocol: an exact, seeded 20% hold-out (stratified for
classifiers), all fitted state learned on the other 80%, predictions for every held-out
row, and a held-out metric reported alongside. ``run_<job>`` returns a ``JobResult``
with the predictions and the metric; the query of the same name returns the predictions.

Predictions are checkpointed into the shared folder before the metric is computed, so
the held-out scores are computed once and survive the loss of an executor.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder as MLOneHotEncoder
from pyspark.ml.feature import StringIndexer, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import geo
from tabflow.functions.numeric import floor_at, log1p_safe
from tabflow.operators import binned, encoders, flow, linear, metrics, models, relational, splits, trees
from tabflow.operators.selection import SelectKBest
from tabflow.operators.text_features import Tfidf, minhash_table
from tabflow.operators.vectorize import TableVectorizer
from tabflow.plans import baskets as B
from tabflow.plans import claims as CL
from tabflow.plans import credit as CR
from tabflow.plans import passengers as P
from tabflow.plans import products as PR
from tabflow.plans import rides as R
from tabflow.plans import texts as TX
from tabflow.session import cut_lineage, output_dir
from tabflow.sources.tables import read_table, read_tables
from tabflow.streaming.scoring import score_arrivals

log = logging.getLogger("tabflow.jobs")
SEED = 42
TEST_SHARE = 0.2
RIDE_MODEL_FEATURES = ["distance_km", "hour", "weekday", "month", "passenger_count"]


@dataclass
class JobResult:
    predictions: DataFrame
    metrics: dict = field(default_factory=dict)


def _finish(name: str, scored: DataFrame, out_cols: list[str], metric: str, fn) -> JobResult:
    """Write the scored hold-out as a table, compute its metric, and keep the output columns."""
    path = f"{output_dir(scored.sparkSession, name)}/predictions"
    scored.write.parquet(path)
    log.info("%s predictions written to %s", name, path)
    scored = scored.sparkSession.read.schema(scored.schema).parquet(path)
    value = fn(scored)
    log.info("%s held-out %s = %s", name, metric, value)
    return JobResult(scored.select(*out_cols), {metric: value})


def _auc(label: str, score: str):
    return lambda df: metrics.roc_auc_value(df, score, label)


def _r2(label: str, pred: str):
    return lambda df: metrics.r2_value(df, label, pred)


def _label_std(df: DataFrame, label: str) -> tuple[int, float]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("s")).first()
    return row["n"], row["s"] or 1.0


# ================================================================ rides

def _ride_split(spark: SparkSession, data_dir: str, seed: int, clean_only: bool):
    trips = read_table(spark, data_dir, "trips")
    if clean_only:
        trips = trips.filter(R.valid_ride(trips))
    rides = R.with_ride_features(R.parsed_rides(trips))
    return splits.split_frames(rides, "trip_id", TEST_SHARE, seed)


FARE_FEATURES = ["distance_km", *R.CYCLICAL, "passenger_count"]


def fit_fare_model(train: DataFrame):
    """Standardise the fare features on clean training rides and fit least squares."""
    fit_rows = train.filter(R.valid_ride(train))
    scaler = encoders.StandardScaler(FARE_FEATURES, suffix="_z").fit(fit_rows)
    z = [f"{c}_z" for c in FARE_FEATURES]
    model = linear.fit_least_squares(scaler.transform(fit_rows), z, "fare_amount")
    return scaler, model


def run_trip_fare_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> JobResult:
    train, test = _ride_split(spark, data_dir, seed, clean_only=False)
    scaler, model = fit_fare_model(train)
    scored = scaler.transform(test).withColumn("fare_pred", model.predict()) \
        .withColumn("_fit_row", R.valid_ride(test))
    return _finish("trip_fare_job", scored, ["trip_id", "fare_pred"], "r2",
                   lambda df: metrics.r2_value(df.filter("_fit_row"), "fare_amount", "fare_pred"))


def trip_fare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_trip_fare_job(spark, data_dir).predictions


def fare_model_parity(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Pipeline a: the fare job's own scaler and least squares. Pipeline b: the same flow
    re-expressed with MLlib stages (StandardScaler, LinearRegression), fitted
    independently. Both are scored by R-squared on the same held-out clean rides."""
    from pyspark.ml.feature import StandardScaler as MLScaler
    from pyspark.ml.regression import LinearRegression

    from tabflow.plans.trips import parity_verdict

    train, test = _ride_split(spark, data_dir, seed, clean_only=True)
    scaler, model_a = fit_fare_model(train)
    a = scaler.transform(test).withColumn("_a", model_a.predict()).select("trip_id", "fare_amount", "_a")
    pipe_b = Pipeline(stages=[
        models.VectorAssembler(inputCols=FARE_FEATURES, outputCol="_raw", handleInvalid="skip"),
        MLScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(solver="normal", regParam=0.0, labelCol="fare_amount", featuresCol="features",
                         predictionCol="_b")])
    model_b = pipe_b.fit(train)
    b = model_b.transform(test).select("trip_id", "_b")
    both = cut_lineage(a.join(b, "trip_id", "left"))
    ma = metrics.r2_value(both, "fare_amount", "_a")
    mb = metrics.r2_value(both, "fare_amount", "_b")
    row = spark.createDataFrame([(ma, mb)], "metric_a double, metric_b double")
    v = parity_verdict(F.col("metric_a"), F.col("metric_b"))
    return row.select("metric_a", "metric_b", v["delta"].alias("delta"), v["tol"].alias("tol"),
                      v["passed"].alias("passed"))


def clean_ride_split(spark: SparkSession, data_dir: str,
                     seed: int = SEED) -> tuple[DataFrame, DataFrame, list[str]]:
    """Train and test sides of all clean rides, and their feature columns.

    Missing features, such as those of an unreadable time, get the training median and a flag.
    """
    rides = R.clean_featured_rides(read_table(spark, data_dir, "trips"))
    train, test = splits.split_frames(rides, "trip_id", TEST_SHARE, seed)
    flags = models.MissingFlagger(RIDE_MODEL_FEATURES).fit(train)
    return flags.transform(train), flags.transform(test), flags.output_columns()


def fare_forest(seed: int) -> binned.RandomForest:
    return binned.RandomForest(100, 8, id_col="trip_id", seed=seed)


def fare_boosting(seed: int) -> binned.BoostedTrees:
    return binned.BoostedTrees(200, 6, 0.1, 0.8, 0.8, id_col="trip_id", seed=seed)


def _ride_model_job(name: str, spark: SparkSession, data_dir: str, estimator, seed: int) -> JobResult:
    train, test, feats = clean_ride_split(spark, data_dir, seed)
    tr = models.assemble(train, feats).select("trip_id", "features", F.col("fare_amount").alias("label"))
    model = models.fit_persisted(estimator, tr)
    scored = model.transform(models.assemble(test, feats)) \
        .withColumnRenamed("prediction", "fare_pred")
    return _finish(name, scored, ["trip_id", "fare_pred"], "r2", _r2("fare_amount", "fare_pred"))


def run_forest_regressor(spark, data_dir, seed: int = SEED) -> JobResult:
    return _ride_model_job("forest_regressor", spark, data_dir, fare_forest(seed), seed)


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_forest_regressor(spark, data_dir).predictions


def run_extra_trees_regressor(spark, data_dir, seed: int = SEED) -> JobResult:
    return _ride_model_job("extra_trees_regressor", spark, data_dir,
                           trees.ExtraTrees(100, 8, seed=seed), seed)


def extra_trees_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_extra_trees_regressor(spark, data_dir).predictions


def run_gbt_regressor(spark, data_dir, seed: int = SEED) -> JobResult:
    return _ride_model_job("gbt_regressor", spark, data_dir, fare_boosting(seed), seed)


def gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_gbt_regressor(spark, data_dir).predictions


def run_voting_ensemble(spark, data_dir, seed: int = SEED) -> JobResult:
    """Equal-weight mean of least squares, a random forest and boosted trees."""
    train, test, feats = clean_ride_split(spark, data_dir, seed)
    lin = linear.fit_least_squares(train, feats, "fare_amount")
    tr = models.assemble(train, feats).select("trip_id", "features", F.col("fare_amount").alias("label")).cache()
    forest, boosted = fare_forest(seed).fit(tr), fare_boosting(seed).fit(tr)
    te = models.assemble(test, feats).withColumn("_lin", lin.predict())
    te = boosted.transform(forest.transform(te, "_rf"), "_gbt")
    scored = te.withColumn("fare_pred", (F.col("_lin") + F.col("_rf") + F.col("_gbt")) / 3.0)
    result = _finish("voting_ensemble", scored, ["trip_id", "fare_pred"], "r2", _r2("fare_amount", "fare_pred"))
    tr.unpersist()
    return result


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_voting_ensemble(spark, data_dir).predictions


# ================================================================ passengers

SURVIVAL_NUMERIC = ["Age", "SibSp", "Parch", "Fare"]
SURVIVAL_CATEGORICAL = ["Pclass", "Sex", "Embarked"]


def _passenger_split(spark, data_dir, seed):
    p = P.with_clean_sex(read_table(spark, data_dir, "passengers"))
    return splits.split_frames(p, "PassengerId", TEST_SHARE, seed, stratify="Survived")


def _survival_features(train: DataFrame):
    ct = P.PassengerColumnTransform(SURVIVAL_NUMERIC, SURVIVAL_CATEGORICAL, keep=["Survived"]).fit(train)
    return ct, ct.output_columns()


def _prepare(ct, cols, df: DataFrame, label: str) -> DataFrame:
    return models.assemble(ct.transform(df), cols).withColumn("label", F.col(label).cast("double"))


def run_survival_classifier_job(spark, data_dir, seed: int = SEED) -> JobResult:
    train, test = _passenger_split(spark, data_dir, seed)
    ct, cols = _survival_features(train)
    model = models.fit_persisted(binned.ForestClassifier(300, 8, "PassengerId", seed), _prepare(ct, cols, train, "Survived"))
    scored = model.transform(_prepare(ct, cols, test, "Survived")) \
        .withColumn("p_survived", models.positive_probability())
    return _finish("survival_classifier_job", scored, ["PassengerId", "p_survived"], "auc",
                   _auc("Survived", "p_survived"))


def survival_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_survival_classifier_job(spark, data_dir).predictions


def survival_forest(seed: int) -> Pipeline:
    """The survival features and forest as one flow; adds ``p`` to the id and the label."""
    def assembled(df: DataFrame) -> DataFrame:
        return models.assemble(df, [c for c in df.columns if c.startswith(("num__", "cat__"))]) \
            .withColumn("label", F.col("Survived").cast("double"))

    columns = P.PassengerColumnTransform(SURVIVAL_NUMERIC, SURVIVAL_CATEGORICAL, keep=["Survived"])
    return Pipeline(stages=[
        flow.Fit(columns), flow.Step(assembled), flow.Fit(binned.ForestClassifier(300, 8, "PassengerId", seed)),
        flow.Step(lambda df: df.select("PassengerId", "Survived", models.positive_probability().alias("p")))])


def run_calibrated_forest(spark, data_dir, seed: int = SEED, n_folds: int = 10) -> JobResult:
    """The survival forest's own probabilities beside those that monotone maps give, one
    forest and map per fold of the training rows."""
    train, test = _passenger_split(spark, data_dir, seed)
    folded = cut_lineage(splits.assign_folds(train, "PassengerId", n_folds, seed + 1, stratify="Survived"))
    forest = survival_forest(seed)
    calibrated = flow.Calibrated(forest, "PassengerId", "Survived", "p", "p_calibrated").fit(folded)
    raw = forest.fit(train).transform(test).select("PassengerId", F.col("p").alias("p_forest"))
    scored = cut_lineage(calibrated.transform(test).join(raw, "PassengerId"))
    found = {}
    for name in ("p_forest", "p_calibrated"):
        found[f"auc_{name}"] = metrics.roc_auc_value(scored, name, "Survived")
        found[f"log_loss_{name}"] = metrics.log_loss_scores(scored, "Survived", name).first()["log_loss"]
    log.info("calibrated_forest held-out %s", found)
    return JobResult(scored.select("PassengerId", "p_forest", "p_calibrated"), found)


def calibrated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_calibrated_forest(spark, data_dir).predictions


def run_calibrate_isotonic(spark, data_dir, seed: int = SEED, n_folds: int = 10) -> JobResult:
    """Logistic base on the survival features; per fold, fit the base on the other
    folds and a monotone map on this fold; p is the mean over folds of map(base)."""
    p = P.with_is_female(read_table(spark, data_dir, "passengers"))
    train, test = splits.split_frames(p, "PassengerId", TEST_SHARE, seed)
    folded = cut_lineage(splits.assign_folds(train, "PassengerId", n_folds, seed + 1, stratify="Survived"))

    def fit_fold(f):
        base = linear.fit_logistic_newton(folded.filter(F.col("fold") != f), P.LOGISTIC_FEATURES, "Survived")
        held = folded.filter(F.col("fold") == f).withColumn("_s", base.predict())
        return base, models.IsotonicMap.fit(held, "_s", "Survived")

    fitted = models.fit_many(range(n_folds), fit_fold)
    scored, parts = test, [f"_p{i}" for i in range(n_folds)]
    for part, (base, iso) in zip(parts, fitted):
        scored = iso.transform(scored.withColumn("_s", base.predict()), "_s", part)
    scored = scored.withColumn("p_calibrated", sum(map(F.col, parts[1:]), F.col(parts[0])) / F.lit(float(n_folds)))
    return _finish("calibrate_isotonic", scored, ["PassengerId", "p_calibrated"], "auc",
                   _auc("Survived", "p_calibrated"))


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_calibrate_isotonic(spark, data_dir).predictions


def run_stacking_classifier(spark, data_dir, seed: int = SEED, n_folds: int = 5) -> JobResult:
    """Random forest, boosted trees and logistic regression stacked by a logistic
    meta-model on 5-fold out-of-fold probabilities; bases refitted on all training rows."""
    train, test = _passenger_split(spark, data_dir, seed)
    ct, cols = _survival_features(train)
    tr = cut_lineage(splits.assign_folds(_prepare(ct, cols, train, "Survived"), "PassengerId",
                                         n_folds, seed + 1, stratify="Survived"))
    n = tr.count()
    makers = [lambda: binned.ForestClassifier(100, 6, "PassengerId", seed),
              lambda: models.boosted_classifier(30, 3, 0.1, seed),
              lambda: models.logistic(1.0, n)]
    names = ["_p_rf", "_p_gbt", "_p_lr"]

    def score(model, df, name):
        return model.transform(df).select("PassengerId", models.positive_probability().alias(name))

    def oof(task):
        f, b = task
        m = makers[b]().fit(tr.filter(F.col("fold") != f))
        return f, b, score(m, tr.filter(F.col("fold") == f), names[b])

    results = models.fit_many([(f, b) for f in range(n_folds) for b in range(3)], oof)
    oof_frames = []
    for b in range(3):
        parts = [df for f, bb, df in results if bb == b]
        union = parts[0]
        for d in parts[1:]:
            union = union.unionByName(d)
        oof_frames.append(union)
    meta_rows = tr.select("PassengerId", "Survived")
    for d in oof_frames:
        meta_rows = meta_rows.join(d, "PassengerId")
    meta = linear.fit_logistic_newton(cut_lineage(meta_rows), names, "Survived")
    bases = models.fit_many(range(3), lambda b: makers[b]().fit(tr))
    te = _prepare(ct, cols, test, "Survived")
    scored = te.select("PassengerId", "Survived")
    for b, m in enumerate(bases):
        scored = scored.join(score(m, te, names[b]), "PassengerId")
    scored = scored.withColumn("p_survived", linear.logistic_probability(meta))
    return _finish("stacking_classifier", scored, ["PassengerId", "p_survived"], "auc",
                   _auc("Survived", "p_survived"))


def stacking_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stacking_classifier(spark, data_dir).predictions


# ================================================================ baskets

def _basket_split(baskets: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    return splits.split_frames(baskets, "basket_ID", TEST_SHARE, seed, stratify="fraud_flag")


BASKET_MODEL_FEATURES = [*B.BASKET_FEATURES, "customer_age"]


def run_basket_fraud_job(spark, data_dir, seed: int = SEED) -> JobResult:
    """Products are rolled up before the split: a basket's features depend on its own
    products only, and a basket with very many of them is pre-aggregated by every task."""
    tables = read_tables(spark, data_dir, "baskets", "basket_products")
    tr, te = _basket_split(B.basket_rollup(tables["baskets"], tables["basket_products"]), seed)
    flags = models.MissingFlagger(BASKET_MODEL_FEATURES).fit(tr)
    feats = flags.output_columns()
    model = models.fit_persisted(
        models.boosted_classifier(50, 4, 0.1, seed),
        models.assemble(flags.transform(tr), feats).withColumn("label", F.col("fraud_flag").cast("double")))
    scored = model.transform(models.assemble(flags.transform(te), feats)) \
        .withColumn("p_fraud", models.positive_probability())
    return _finish("basket_fraud_job", scored, ["basket_ID", "p_fraud"], "auc", _auc("fraud_flag", "p_fraud"))


def basket_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_basket_fraud_job(spark, data_dir).predictions


class BasketFraudFlowModel:
    """A fitted basket flow: roll-up, missing-value fill and a logistic model, applied as
    one unit to named tables (the label is not needed)."""

    def __init__(self, fills: dict, flagged: list[str], model: PipelineModel):
        self.fills, self.flagged, self.model = fills, flagged, model

    def _features(self, tables: dict) -> DataFrame:
        rolled = B.basket_rollup(tables["baskets"], tables["basket_products"])
        flagger = models.MissingFlagger(BASKET_MODEL_FEATURES)
        flagger.flagged, flagger.medians = self.flagged, self.fills
        return flagger.transform(rolled)

    def predict(self, tables: dict) -> DataFrame:
        scored = self.model.transform(self._features(tables))
        return scored.select("basket_ID", models.positive_probability().alias("p_fraud"))

    def save(self, path: str) -> None:
        import json

        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(json.dumps({"fills": self.fills, "flagged": self.flagged}),)], "p string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BasketFraudFlowModel":
        import json

        state = json.loads(spark.read.text(f"{path}/state").first()[0])
        return cls(state["fills"], state["flagged"], PipelineModel.load(f"{path}/model"))


class BasketFraudFlow:
    def fit(self, tables: dict) -> BasketFraudFlowModel:
        rolled = B.basket_rollup(tables["baskets"], tables["basket_products"])
        flagger = models.MissingFlagger(BASKET_MODEL_FEATURES).fit(rolled)
        n = rolled.count()
        pipe = Pipeline(stages=[
            models.VectorAssembler(inputCols=flagger.output_columns(), outputCol="features", handleInvalid="keep"),
            models.LogisticRegression(regParam=1.0 / n, standardization=True, maxIter=200,
                                      labelCol="label", featuresCol="features")])
        model = pipe.fit(flagger.transform(rolled).withColumn("label", F.col("fraud_flag").cast("double")))
        return BasketFraudFlowModel(flagger.medians, flagger.flagged, model)


def run_fit_predict_baskets(spark, data_dir, seed: int = SEED, out: str | None = None) -> JobResult:
    """Both sides see the whole product table; the roll-up ignores products of other baskets."""
    tables = read_tables(spark, data_dir, "baskets", "basket_products")
    train, test = _basket_split(tables["baskets"], seed)
    path = f"{output_dir(spark, 'fit_predict_baskets', out)}/flow"
    BasketFraudFlow().fit({**tables, "baskets": train}).save(path)
    flow = BasketFraudFlowModel.load(spark, path)
    scored = flow.predict({**tables, "baskets": test.drop("fraud_flag")}) \
        .join(test.select("basket_ID", "fraud_flag"), "basket_ID")
    return _finish("fit_predict_baskets", scored, ["basket_ID", "p_fraud"], "auc", _auc("fraud_flag", "p_fraud"))


def fit_predict_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_fit_predict_baskets(spark, data_dir).predictions


# ================================================================ credit

APP_CODES = [f"{c}_code" for c in CR.APPLICATION_STRINGS]


def _app_split(apps: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    return splits.split_frames(apps, "SK_ID_CURR", TEST_SHARE, seed, stratify="TARGET")


def _coded(train: DataFrame, test: DataFrame):
    enc = encoders.OrdinalEncoder(CR.APPLICATION_STRINGS, APP_CODES).fit(train)
    return enc.transform(train), enc.transform(test)


def _boost_defaults(name: str, tr: DataFrame, te: DataFrame, feats: list[str], seed: int) -> JobResult:
    flags = models.MissingFlagger(feats).fit(tr)
    cols = flags.output_columns()
    model = models.fit_persisted(
        models.boosted_classifier(50, 4, 0.1, seed),
        models.assemble(flags.transform(tr), cols).withColumn("label", F.col("TARGET").cast("double")))
    scored = model.transform(models.assemble(flags.transform(te), cols)) \
        .withColumn("p_default", models.positive_probability())
    return _finish(name, scored, ["SK_ID_CURR", "p_default"], "auc", _auc("TARGET", "p_default"))


def run_gbt_classifier(spark, data_dir, seed: int = SEED) -> JobResult:
    tr, te = _coded(*_app_split(read_table(spark, data_dir, "applications"), seed))
    return _boost_defaults("gbt_classifier", tr, te, CR.APPLICATION_NUMBERS + APP_CODES, seed)


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_gbt_classifier(spark, data_dir).predictions


def run_credit_default_job(spark, data_dir, seed: int = SEED) -> JobResult:
    """Credit aggregates per applicant joined to the application's numbers and string
    codes, then boosted trees. Credits are rolled up before the split, so they follow
    their applicant's side and no applicant's credits meet in one task."""
    tables = read_tables(spark, data_dir, "applications", "bureau_credits")
    rolled = B.relational.agg_join(tables["applications"], tables["bureau_credits"],
                                   "SK_ID_CURR", CR.bureau_aggregates())
    tr, te = _coded(*_app_split(rolled, seed))
    feats = CR.BUREAU_FEATURES + CR.APPLICATION_NUMBERS + APP_CODES
    return _boost_defaults("credit_default_job", tr, te, feats, seed)


def credit_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_credit_default_job(spark, data_dir).predictions


def default_flow(seed: int = SEED) -> Pipeline:
    """The flow of ``credit_default_job`` as one estimator: codes, filled and flagged numbers,
    boosted trees. It reads applications with their credit history and gives ``p_default``."""
    columns = CR.BUREAU_FEATURES + CR.APPLICATION_NUMBERS + APP_CODES

    def assembled(df: DataFrame) -> DataFrame:
        return models.assemble(df, columns + sorted(c for c in df.columns if c.endswith("_missing")))

    return Pipeline(stages=[
        flow.Fit(encoders.OrdinalEncoder(CR.APPLICATION_STRINGS, APP_CODES)), flow.Fit(models.MissingFlagger(columns)),
        flow.Step(assembled), models.boosted_classifier(50, 4, 0.1, seed).setLabelCol("TARGET"),
        flow.Step(lambda df: df.select("SK_ID_CURR", models.positive_probability().alias("p_default")))])


def run_loan_stream_scoring_job(spark, data_dir, seed: int = SEED, out: str | None = None) -> JobResult:
    """Fit and save the default flow, then score held-out applications as they arrive."""
    tables = read_tables(spark, data_dir, "applications", "bureau_credits")
    history = cut_lineage(relational.roll_up(tables["bureau_credits"], "SK_ID_CURR", CR.bureau_aggregates()))
    train, test = _app_split(tables["applications"], seed)
    folder = output_dir(spark, "loan_stream_scoring", out)
    default_flow(seed).fit(cut_lineage(train.join(history, "SK_ID_CURR", "left"))).write().overwrite().save(f"{folder}/flow")
    test.drop("TARGET").repartition(4).write.parquet(f"{folder}/arriving")
    scores = score_arrivals(spark, f"{folder}/arriving", test.drop("TARGET").schema, f"{folder}/flow",
                            lambda batch: batch.join(history, "SK_ID_CURR", "left"), f"{folder}/scores", f"{folder}/progress")
    return _finish("loan_stream_scoring_job", scores.join(test.select("SK_ID_CURR", "TARGET"), "SK_ID_CURR"),
                   ["SK_ID_CURR", "p_default"], "auc", _auc("TARGET", "p_default"))


def loan_stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_loan_stream_scoring_job(spark, data_dir).predictions


# ================================================================ claims

def _claim_split(spark, data_dir, seed):
    c = CL.with_log_target(read_table(spark, data_dir, "claims"))
    return splits.split_frames(c, "id", TEST_SHARE, seed)


def _claim_codes(train: DataFrame, test: DataFrame):
    """Ordinal codes of the 116 categories (training levels; unseen -1) and training
    medians of the 14 continuous columns."""
    codes = [f"{c}_code" for c in CL.CATS]
    enc = encoders.OrdinalEncoder(CL.CATS, codes).fit(train)
    med = encoders.MedianImputer(CL.CONTS).fit(train)
    def prep(df):
        return models.assemble(med.transform(enc.transform(df)), codes + CL.CONTS)

    return prep(train).withColumn("label", F.col("y")), prep(test)


#: Every running fit keeps its plans, cuts and broadcasts in the memory of Spark's driver.
STACK_FITS_AT_ONCE = 3


def _stack_bases(n: int, label_std: float, seed: int):
    return [lambda: models.boosted_regressor(100, 5, 0.1, 0.8, 0.8, seed),
            lambda: models.ridge(10.0, n, label_std),
            lambda: trees.ExtraTrees(100, 8, seed=seed)]


def _stacked_claims(name: str, spark, data_dir, seed: int, out_of_fold: bool, n_folds: int = 5) -> JobResult:
    train, test = _claim_split(spark, data_dir, seed)
    tr, te = _claim_codes(train, test)
    tr = cut_lineage(splits.assign_folds(tr, "id", n_folds, seed + 1))
    n, sd = _label_std(tr, "label")
    makers = _stack_bases(n, sd, seed)
    names = ["_p_gbt", "_p_ridge", "_p_et"]

    def score(m, df, nm):
        return m.transform(df).select("id", F.col("prediction").alias(nm))

    bases = models.fit_many(range(3), lambda b: makers[b]().fit(tr))
    if out_of_fold:
        def oof(task):
            f, b = task
            m = makers[b]().fit(tr.filter(F.col("fold") != f))
            return b, score(m, tr.filter(F.col("fold") == f), names[b])

        res = models.fit_many([(f, b) for f in range(n_folds) for b in range(3)], oof, STACK_FITS_AT_ONCE)
        level = tr.select("id", "label")
        for b in range(3):
            parts = [d for bb, d in res if bb == b]
            u = parts[0]
            for d in parts[1:]:
                u = u.unionByName(d)
            level = level.join(u, "id")
    else:
        level = tr.select("id", "label")
        for b, m in enumerate(bases):
            level = level.join(score(m, tr, names[b]), "id")
    meta = linear.fit_least_squares(cut_lineage(level), names, "label", alpha=1.0)
    scored = te.select("id", "y")
    for b, m in enumerate(bases):
        scored = scored.join(score(m, te, names[b]), "id")
    scored = scored.withColumn("log_loss_pred", meta.predict())
    return _finish(name, scored, ["id", "log_loss_pred"], "r2", _r2("y", "log_loss_pred"))


def run_claim_severity_job(spark, data_dir, seed: int = SEED) -> JobResult:
    """Stacked boosting, ridge and extra trees on ordinal codes; a ridge meta-model on
    5-fold out-of-fold base predictions; bases refitted on all training rows."""
    return _stacked_claims("claim_severity_job", spark, data_dir, seed, out_of_fold=True)


def claim_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_claim_severity_job(spark, data_dir).predictions


def run_stacking_in_sample(spark, data_dir, seed: int = SEED) -> JobResult:
    """The same stack with a meta-model fitted on in-sample base predictions (a leak)."""
    return _stacked_claims("stacking_in_sample", spark, data_dir, seed, out_of_fold=False)


def stacking_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stacking_in_sample(spark, data_dir).predictions


ONE_HOT_CATS = [f"cat{i}" for i in range(1, 99)]
TARGET_CATS = [f"cat{i}" for i in range(99, 117)]


def run_claim_log_price_job(spark, data_dir, seed: int = SEED) -> JobResult:
    """Median-filled numbers, one-hot cat1-cat98 (sparse, unseen all zero),
    target-encoded cat99-cat116; boosted trees on log1p(loss), mapped back by expm1 and
    floored at 0.

    Encodings are fitted on training rows only. Training rows themselves get out-of-fold
    encodings (a row never sees its own target), so the trees do not learn the leak of
    in-sample level means; shallow trees keep the fit within what the rows support.
    """
    train, test = _claim_split(spark, data_dir, seed)
    med = encoders.MedianImputer(CL.CONTS).fit(train)
    te_cols = [f"{c}_te" for c in TARGET_CATS]
    tenc = encoders.TargetEncoder(TARGET_CATS, "y", te_cols).fit(train)
    folded = cut_lineage(splits.assign_folds(train, "id", 5, seed + 1))
    train_enc = encoders.target_encode_out_of_fold_many(folded, TARGET_CATS, "y", "fold", te_cols)
    idx = [f"_i_{c}" for c in ONE_HOT_CATS]
    onehot = Pipeline(stages=[
        StringIndexer(inputCols=ONE_HOT_CATS, outputCols=idx, stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        # the indexer puts unseen levels last, and the last one has no indicator
        MLOneHotEncoder(inputCols=idx, outputCols=[f"_o_{c}" for c in ONE_HOT_CATS],
                        dropLast=True)]).fit(train)
    cols = CL.CONTS + te_cols + [f"_o_{c}" for c in ONE_HOT_CATS]

    def prep(df):
        return models.assemble(onehot.transform(med.transform(df)), cols)

    tr = cut_lineage(prep(train_enc).withColumn("label", F.col("y")).select("features", "label"))
    booster = models.boosted_regressor(100, 2, 0.05, 0.8, 1.0, seed).setMinInstancesPerNode(20)
    model = models.fit_persisted(booster, tr)
    scored = model.transform(prep(tenc.transform(test))) \
        .withColumn("loss_pred", floor_at(F.expm1(F.col("prediction")), 0.0)) \
        .withColumn("_log_pred", F.log1p("loss_pred"))
    return _finish("claim_log_price_job", scored, ["id", "loss_pred"], "r2_log", _r2("y", "_log_pred"))


def claim_log_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_claim_log_price_job(spark, data_dir).predictions


def table_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim column routed by type and level count to an encoder; all-numeric out."""
    c = read_table(spark, data_dir, "claims")
    tv = TableVectorizer(id_col="id", exclude=["loss"]).fit(c)
    return tv.transform(c)


# ================================================================ product counts

def _product_split(spark, data_dir, seed):
    df = read_table(spark, data_dir, "product_counts").withColumn("label", PR.class_code().cast("double"))
    train, test = splits.split_frames(df, "id", TEST_SHARE, seed, stratify="target")
    return models.assemble(train, PR.FEATURES), models.assemble(test, PR.FEATURES)


def _macro_auc(df: DataFrame) -> float | None:
    scores = {c: F.col("probabilities")[k] for k, c in enumerate(PR.CLASSES)}
    return metrics.macro_auc_value(df, scores, "target")


def run_gbt_multiclass(spark, data_dir, seed: int = SEED, rounds: int = 100, depth: int = 6) -> JobResult:
    """Boosted trees with one softmax over the nine classes."""
    train, test = _product_split(spark, data_dir, seed)
    scored = trees.SoftmaxBoosting(PR.N_CLASSES, rounds, depth, seed=seed).fit(train).transform(test)
    return _finish("gbt_multiclass", scored, ["id", "probabilities"], "macro_auc", _macro_auc)


def gbt_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_gbt_multiclass(spark, data_dir).predictions


def run_product_class_job(spark, data_dir, seed: int = SEED, n_folds: int = 10, rounds: int = 10,
                          depth: int = 4) -> JobResult:
    """Calibrated boosting: per fold of 10, one-vs-rest boosted trees on the other folds,
    an isotonic map per class fitted on the fold, normalised; averaged over folds.

    The boosted trees of all folds and classes grow in the same passes over the products."""
    train, test = _product_split(spark, data_dir, seed)
    folded = cut_lineage(splits.assign_folds(train, "id", n_folds, seed + 1, stratify="target"))
    fold_models = trees.OneVsRestBoosting(PR.N_CLASSES, rounds, depth, seed=seed).fit_folds(folded, n_folds)
    held = [m.transform(folded.filter(F.col("fold") == f), "_p").select("fold", "label", "_p") for f, m in enumerate(fold_models)]
    held = cut_lineage(reduce(DataFrame.unionByName, held))

    def fit_map(task):
        f, k = task
        own = held.filter(F.col("fold") == f).select(F.col("_p")[k].alias("_s"), (F.col("label") == k).cast("double").alias("_y"))
        return models.IsotonicMap.fit(own, "_s", "_y")

    maps = models.fit_many([(f, k) for f in range(n_folds) for k in range(PR.N_CLASSES)], fit_map)
    per_fold = []
    for f, model in enumerate(fold_models):
        cols = [f"_p{k}" for k in range(PR.N_CLASSES)]
        te = model.transform(test, "_p").select("id", *[F.col("_p")[k].alias(c) for k, c in enumerate(cols)])
        for to_share, c in zip(maps[f * PR.N_CLASSES:], cols):
            te = to_share.transform(te, c, c)
        per_fold.append(te.select("id", models.normalised(cols).alias("_p")))
    stacked = per_fold[0].withColumn("_f", F.lit(0))
    for f, d in enumerate(per_fold[1:], start=1):
        stacked = stacked.unionByName(d.withColumn("_f", F.lit(f)))
    avg = stacked.groupBy("id").agg(*[F.avg(F.col("_p")[k]).alias(f"_a{k}") for k in range(PR.N_CLASSES)])
    scored = avg.withColumn("probabilities", models.normalised([f"_a{k}" for k in range(PR.N_CLASSES)])) \
        .join(test.select("id", "target"), "id")
    return _finish("product_class_job", scored, ["id", "probabilities"], "macro_auc", _macro_auc)


def product_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_product_class_job(spark, data_dir).predictions


def logistic_multinomial(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Softmax regression of the nine classes on the 93 counts, 1/2 |W|^2 + C sum loss,
    intercepts free and centred to sum to 0."""
    df = read_table(spark, data_dir, "product_counts").withColumn("label", PR.class_code().cast("double"))
    found = linear.fit_softmax_newton(models.assemble(df, PR.FEATURES), PR.N_CLASSES, C)
    rows = [(c, term, float(v)) for c, values in zip(PR.CLASSES, found) for term, v in zip(["intercept", *PR.FEATURES], values)]
    return spark.createDataFrame(rows, "class string, term string, coefficient double")


# ================================================================ texts

def run_request_success_job(spark, data_dir, seed: int = SEED, max_terms: int = 1000) -> JobResult:
    """Title and text TF-IDF (own vocabularies, English stop words removed) plus the
    standardised counters, then an L2 logistic regression."""
    r = read_table(spark, data_dir, "requests")
    train, test = splits.split_frames(r, "request_id", TEST_SHARE, seed, stratify="requester_received_pizza")
    stop = StopWordsRemover.loadDefaultStopWords("english")
    title = Tfidf(max_terms, stop_words=stop).fit(train, "request_title", "request_id")
    text = Tfidf(max_terms, stop_words=stop).fit(train, "request_text_edit_aware", "request_id")
    scaler = encoders.StandardScaler(TX.REQUEST_COUNTERS, suffix="_z").fit(train)
    cols = ["_title", "_text"] + [f"{c}_z" for c in TX.REQUEST_COUNTERS]

    def prep(df):
        out = title.vectors(df, "request_title", "_title")
        out = text.vectors(out, "request_text_edit_aware", "_text")
        return models.assemble(scaler.transform(out), cols)

    n = train.count()
    model = models.logistic(1.0, n).fit(
        prep(train).withColumn("label", F.col("requester_received_pizza").cast("double")))
    scored = model.transform(prep(test)).withColumn("p_success", models.positive_probability())
    return _finish("request_success_job", scored, ["request_id", "p_success"], "auc",
                   _auc("requester_received_pizza", "p_success"))


def request_success_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_request_success_job(spark, data_dir).predictions


def run_author_attribution_job(spark, data_dir, seed: int = SEED) -> JobResult:
    """Word and word-pair sublinear TF-IDF (5,000 terms) and multinomial logistic regression."""
    s = read_table(spark, data_dir, "sentences")
    train, test = splits.split_frames(s, "id", TEST_SHARE, seed, stratify="author")
    labels = encoders.LabelEncoder("author").fit(train)
    vocab = Tfidf(5000, sublinear=True, ngrams=True).fit(train, "text", "id")
    tr = labels.transform(vocab.vectors(train, "text", "features")).withColumn("label", F.col("label").cast("double"))
    model = models.logistic(1.0, tr.count(), multinomial=True, max_iter=300, tol=1e-7).fit(tr)
    probs = vector_to_array(F.col("probability"))
    pos = {a: labels.classes.index(a) for a in TX.AUTHORS}
    scored = model.transform(vocab.vectors(test, "text", "features")).withColumns(
        {f"p_{a.lower()}": probs[pos[a]] for a in TX.AUTHORS})
    out = ["id", "p_eap", "p_hpl", "p_mws"]
    return _finish("author_attribution_job", scored, out, "macro_auc",
                   lambda df: metrics.macro_auc_value(df, {a: F.col(f"p_{a.lower()}") for a in TX.AUTHORS},
                                                      "author"))


def author_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_author_attribution_job(spark, data_dir).predictions


class TextVectors:
    """Sparse TF-IDF of a text column as ``features``."""

    def __init__(self, vocabulary: Tfidf):
        self.vocabulary = vocabulary

    def fit(self, df: DataFrame) -> "TextVectors":
        return TextVectors(self.vocabulary.fit(df, "text", "id"))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.vocabulary.vectors(df, "text", "features")


def signature_features(df: DataFrame, n_components: int = 100) -> DataFrame:
    """The signature of each sentence's character 3-grams; sentences without any get zeros."""
    rows = minhash_table(df, ["id", "author"], "text", "_signature", n_components)
    known = F.transform("_signature", lambda x: F.coalesce(x, F.lit(0.0)))
    return rows.withColumn("features", array_to_vector(known)).drop("_signature")


def author_flow(encoder, n: int) -> Pipeline:
    """An encoder and a softmax regression; adds one probability per author."""
    def numbered(df: DataFrame) -> DataFrame:
        return df.withColumn("label", F.array_position(F.lit(TX.AUTHORS), F.col("author")) - F.lit(1.0))

    def named(df: DataFrame) -> DataFrame:
        shares = vector_to_array(F.col("probability"))
        return df.select("id", "author", *[shares[k].alias(f"p_{a.lower()}") for k, a in enumerate(TX.AUTHORS)])
    return Pipeline(stages=[encoder, flow.Step(numbered), models.logistic(5.0, n, multinomial=True, max_iter=300, tol=1e-7), flow.Step(named)])


def author_log_loss(scored: DataFrame) -> float:
    own = F.coalesce(*[F.when(F.col("author") == a, F.col(f"p_{a.lower()}")) for a in TX.AUTHORS])
    return scored.agg(F.avg(-F.ln(F.greatest(own, F.lit(1e-15))))).first()[0]


def author_auc(scored: DataFrame) -> float | None:
    return metrics.macro_auc_value(scored, {a: F.col(f"p_{a.lower()}") for a in TX.AUTHORS}, "author")


def author_encoder_choice_job(spark: SparkSession, data_dir: str, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Word-pair TF-IDF against 3-gram signatures for telling authors apart.

    Each flow, encoder included, is refitted in every fold of the training sentences. The
    winner's held-out probabilities are written as a table.
    """
    train, test = splits.split_frames(read_table(spark, data_dir, "sentences"), "id", TEST_SHARE, seed, stratify="author")
    n = train.count()
    flows = {"word_pair": author_flow(flow.Fit(TextVectors(Tfidf(5000, sublinear=True, ngrams=True))), n),
             "signature": author_flow(flow.Step(signature_features), n)}
    ranking, winner = flow.choose_flow(flows, train, "id", author_log_loss, 5, seed + 1, "author", largest=False)
    rows = []
    for rank, (name, loss) in enumerate(ranking, 1):
        model = winner if rank == 1 else flows[name].fit(train)
        scored = cut_lineage(model.transform(test))
        if rank == 1:
            scored.drop("author").write.parquet(f"{output_dir(spark, 'author_encoder_choice', out)}/held_out")
        rows.append((name, loss, author_auc(scored), rank))
    return spark.createDataFrame(rows, "encoder string, cv_log_loss double, holdout_auc double, rank int")


# ================================================================ transactions

def run_txn_selection_job(spark, data_dir, seed: int = SEED, k: int = 50) -> JobResult:
    """Standardise 200 features on training rows, keep the 50 with the largest ANOVA F,
    and fit an L2 logistic regression."""
    from tabflow.plans.txn import FEATURES

    t = read_table(spark, data_dir, "txn_features")
    train, test = splits.split_frames(t, "ID_code", TEST_SHARE, seed, stratify="target")
    scaler = encoders.StandardScaler(FEATURES).fit(train)
    tr, te = scaler.transform(train), scaler.transform(test)
    chosen = SelectKBest(FEATURES, "target", k).fit(tr)
    n = tr.count()
    model = models.logistic(1.0, n).fit(
        models.assemble(tr, chosen).withColumn("label", F.col("target").cast("double")))
    scored = model.transform(models.assemble(te, chosen)).withColumn("p_target", models.positive_probability())
    return _finish("txn_selection_job", scored, ["ID_code", "p_target"], "auc", _auc("target", "p_target"))


def txn_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_txn_selection_job(spark, data_dir).predictions

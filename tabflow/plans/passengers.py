"""Voyage-passenger jobs: profiles, imputation, scaling, encoding, and CSV round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.text import normalise_label
from tabflow.operators import columns, encoders, linear, splits
from tabflow.operators.aggregates import column_profile
from tabflow.operators.metrics import log_loss_scores
from tabflow.session import output_dir
from tabflow.sources import csv as csv_io
from tabflow.sources.tables import SCHEMAS, read_table

SEED = 42
NUMERIC = ["Age", "SibSp", "Parch", "Fare"]
CATEGORICAL = ["Pclass", "Sex", "Embarked"]


def _passengers(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def with_clean_sex(df: DataFrame) -> DataFrame:
    return df.withColumn("Sex", normalise_label("Sex"))


def sex_label_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    return _passengers(spark, data_dir).select("PassengerId", normalise_label("Sex").alias("sex_clean"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """80/20 by seed, each survival class keeping its share (largest-remainder quotas)."""
    p = _passengers(spark, data_dir).select("PassengerId", "Survived")
    return splits.assign_holdout(p, "PassengerId", 0.2, seed, stratify="Survived") \
        .select("PassengerId", "split")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_passengers(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _passengers(spark, data_dir)
    model = encoders.MedianImputer(["Age", "Fare"], suffix="_filled").fit(p)
    return model.transform(p).select("PassengerId", "Age_filled", "Fare_filled")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _passengers(spark, data_dir)
    model = encoders.ModeImputer(["Embarked", "Cabin"], suffix="_filled").fit(p)
    return model.transform(p).select("PassengerId", "Embarked_filled", "Cabin_filled")


def _scaled(p: DataFrame) -> DataFrame:
    cols = ["Age", "Fare", "SibSp", "Parch"]
    model = encoders.StandardScaler(cols, suffix="_z").fit(p)
    return model.transform(p).select("PassengerId", *[f"{c}_z" for c in cols])


def _one_hot(p: DataFrame) -> DataFrame:
    model = encoders.OneHotEncoder(["Embarked", "Pclass"]).fit(p)
    return model.transform(p).select("PassengerId", *model.names())


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(_passengers(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_hot(_passengers(spark, data_dir))


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled and one-hot branches side by side, matched by PassengerId."""
    p = _passengers(spark, data_dir)
    return columns.concat_by_id(_scaled(p), _one_hot(p), "PassengerId")


class PassengerColumnTransform:
    """Numeric branch (median fill, then standardise the filled column) and categorical
    branch (mode fill, then one-hot of sorted levels); columns outside ``keep`` are dropped."""

    def __init__(self, numeric=("Age", "SibSp", "Parch", "Fare"), categorical=("Embarked", "Pclass"),
                 id_col: str = "PassengerId", keep: Sequence[str] = ()):
        self.numeric, self.categorical, self.id_col, self.keep = list(numeric), list(categorical), id_col, list(keep)

    def fit(self, df: DataFrame) -> "PassengerColumnTransform":
        self.median = encoders.MedianImputer(self.numeric).fit(df)
        filled = self.median.transform(df)
        self.scaler = encoders.StandardScaler(self.numeric).fit(filled)
        self.mode = encoders.ModeImputer(self.categorical).fit(df)
        self.onehot = encoders.OneHotEncoder(self.categorical, prefix="cat__").fit(self.mode.transform(df))
        return self

    def output_columns(self) -> list[str]:
        return [f"num__{c}" for c in self.numeric] + self.onehot.names()

    def transform(self, df: DataFrame) -> DataFrame:
        num = self.scaler.transform(self.median.transform(df))
        num = num.withColumns({f"num__{c}": F.col(c) for c in self.numeric})
        cat = self.onehot.transform(self.mode.transform(num))
        return cat.select(self.id_col, *[c for c in self.keep if c in df.columns], *self.output_columns())


def column_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _passengers(spark, data_dir)
    return PassengerColumnTransform().fit(p).transform(p)


def classifier_fixed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed rule p = 0.75 for women else 0.2: log loss, its negation, accuracy."""
    p = with_clean_sex(_passengers(spark, data_dir))
    prob = F.when(F.col("Sex") == "female", F.lit(0.75)).otherwise(F.lit(0.2))
    return log_loss_scores(p.withColumn("_p", prob), "Survived", "_p")


def passenger_csv_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write passengers as CSV with a header, read back with the declared schema."""
    path = f"{output_dir(spark, 'passenger_csv_roundtrip', out)}/passengers_csv"
    csv_io.write_csv(_passengers(spark, data_dir), path)
    return csv_io.read_csv(spark, path, SCHEMAS["passengers"])


LOGISTIC_FEATURES = ["Pclass", "SibSp", "Parch", "Fare", "is_female"]


def with_is_female(df: DataFrame) -> DataFrame:
    return df.withColumn("is_female", (normalise_label("Sex") == "female").cast("int"))


def logistic_binary(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """L2 logistic regression of survival (1/2 |w|^2 + C sum loss, intercept free),
    solved exactly by Newton steps over aggregated gradients and Hessians."""
    p = with_is_female(_passengers(spark, data_dir))
    model = linear.fit_logistic_newton(p, LOGISTIC_FEATURES, "Survived", C=C)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SEX_LABEL_SQL = """
SELECT PassengerId, lower(regexp_replace(Sex, '^\\s+|\\s+$', '', 'g')) AS sex_clean FROM passengers
"""

PASSENGER_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS n FROM passengers)
SELECT 'PassengerId' AS "column", n AS n_rows, (SELECT count(*) FILTER (WHERE PassengerId IS NULL) FROM passengers) AS n_missing,
  (SELECT avg(PassengerId) FROM passengers)::DOUBLE AS mean, (SELECT min(PassengerId) FROM passengers)::DOUBLE AS min,
  (SELECT max(PassengerId) FROM passengers)::DOUBLE AS max, NULL::INT AS min_len, NULL::INT AS max_len FROM n
""" + "".join(
    f"""UNION ALL
SELECT '{c}', (SELECT count(*) FROM passengers), (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM passengers),
  (SELECT avg({c}) FROM passengers)::DOUBLE, (SELECT min({c}) FROM passengers)::DOUBLE,
  (SELECT max({c}) FROM passengers)::DOUBLE, NULL::INT, NULL::INT
""" for c in ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]) + "".join(
    f"""UNION ALL
SELECT '{c}', (SELECT count(*) FROM passengers), (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM passengers),
  NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, (SELECT min(length({c})) FROM passengers)::INT,
  (SELECT max(length({c})) FROM passengers)::INT
""" for c in ["Sex", "Cabin", "Embarked"])

MEDIAN_FILL_SQL = """
SELECT PassengerId, coalesce(Age, (SELECT median(Age) FROM passengers)) AS Age_filled,
       coalesce(Fare, (SELECT median(Fare) FROM passengers)) AS Fare_filled
FROM passengers
"""

MODE_FILL_SQL = """
WITH e AS (SELECT Embarked AS v FROM passengers WHERE Embarked IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
c AS (SELECT Cabin AS v FROM passengers WHERE Cabin IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT PassengerId, coalesce(Embarked, (SELECT v FROM e)) AS Embarked_filled,
       coalesce(Cabin, (SELECT v FROM c)) AS Cabin_filled
FROM passengers
"""

STANDARDISED_COLUMNS_SQL = """
WITH s AS (SELECT avg(Age) ma, stddev_pop(Age) sa, avg(Fare) mf, stddev_pop(Fare) sf,
             avg(SibSp) ms, stddev_pop(SibSp) ss, avg(Parch) mp, stddev_pop(Parch) sp FROM passengers)
SELECT PassengerId, (Age - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS Age_z,
  (Fare - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS Fare_z,
  (SibSp - ms) / CASE WHEN ss = 0 THEN 1 ELSE ss END AS SibSp_z,
  (Parch - mp) / CASE WHEN sp = 0 THEN 1 ELSE sp END AS Parch_z
FROM passengers, s
"""

ONE_HOT_PORT_AND_CLASS_SQL = """
SELECT PassengerId,
  coalesce(CAST(Embarked = 'C' AS INT), 0) AS Embarked_C, coalesce(CAST(Embarked = 'Q' AS INT), 0) AS Embarked_Q,
  coalesce(CAST(Embarked = 'S' AS INT), 0) AS Embarked_S, coalesce(CAST(Pclass = 1 AS INT), 0) AS Pclass_1,
  coalesce(CAST(Pclass = 2 AS INT), 0) AS Pclass_2, coalesce(CAST(Pclass = 3 AS INT), 0) AS Pclass_3
FROM passengers
"""

FIXED_SURVIVAL_RULE_SCORES_SQL = """
WITH p AS (SELECT Survived AS y, CASE WHEN lower(regexp_replace(Sex, '^\\s+|\\s+$', '', 'g')) = 'female'
                                      THEN 0.75 ELSE 0.2 END AS p FROM passengers)
SELECT count(*) AS n,
  avg(CASE WHEN y = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
           ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS log_loss,
  -avg(CASE WHEN y = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
            ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS neg_log_loss,
  avg(CASE WHEN CAST(p >= 0.5 AS INT) = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p
"""

PASSENGER_ROWS_SQL = "SELECT * FROM passengers"

"""Named input tables: one Parquet file (or folder) per table under a data folder.

Schemas are declared, not inferred, for the tables the jobs read, so a malformed file
fails at the scan instead of deep inside a job, and the Parquet reader only ever decodes
the columns a plan needs (column pruning happens in the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "trips": _schema(
        ("trip_id", L), ("cab_id", L), ("pickup_datetime", S),
        ("pickup_longitude", D), ("pickup_latitude", D),
        ("dropoff_longitude", D), ("dropoff_latitude", D),
        ("passenger_count", L), ("fare_amount", D)),
    "passengers": _schema(
        ("PassengerId", L), ("Survived", L), ("Pclass", L), ("Sex", S), ("Age", D),
        ("SibSp", L), ("Parch", L), ("Fare", D), ("Cabin", S), ("Embarked", S)),
    "baskets": _schema(("basket_ID", L), ("customer_age", L), ("fraud_flag", L)),
    "basket_products": _schema(
        ("basket_ID", L), ("product_category", S), ("cash_price", D),
        ("Nbr_of_prod_purchas", L)),
    "category_names": _schema(("category_id", L), ("category_name", S)),
    "applications": _schema(
        ("SK_ID_CURR", L), ("TARGET", L), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
        ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D),
        ("NAME_EDUCATION_TYPE", S), ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L)),
    "bureau_credits": _schema(
        ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_TYPE", S),
        ("DAYS_CREDIT", L), ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D)),
    "product_counts": _schema(
        ("id", L), *[(f"feat_{i}", L) for i in range(1, 94)], ("target", S)),
    "claims": _schema(
        ("id", L), *[(f"cat{i}", S) for i in range(1, 117)],
        *[(f"cont{i}", D) for i in range(1, 15)], ("loss", D)),
    "requests": _schema(
        ("request_id", S), ("request_title", S), ("request_text_edit_aware", S),
        ("unix_timestamp_of_request", T.TimestampType()),
        ("requester_upvotes_minus_downvotes_at_request", D),
        ("requester_number_of_subreddits_at_request", D),
        ("requester_days_since_first_post_on_reddit", D),
        ("requester_subreddits_at_request_count", D),
        ("number_of_upvotes_of_request_at_retrieval", D),
        ("requester_received_pizza", L)),
    "sentences": _schema(("id", S), ("text", S), ("author", S)),
    "txn_features": _schema(
        ("ID_code", S), ("target", L), *[(f"var_{i}", D) for i in range(200)]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (if it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Named inputs as a dict, the form fitted flows take."""
    return {n: read_table(spark, data_dir, n) for n in names}

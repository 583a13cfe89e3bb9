"""Insurance-claim jobs: codes, target encodings, fills, selectors and log targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.numeric import floor_at, log1p_safe
from tabflow.operators import columns, encoders
from tabflow.sources.tables import read_table

CATS = [f"cat{i}" for i in range(1, 117)]
CONTS = [f"cont{i}" for i in range(1, 15)]


def _claims(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "claims")


def with_log_target(df: DataFrame, out: str = "y") -> DataFrame:
    return df.withColumn(out, log1p_safe("loss"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of cat1 and cat116 by sorted levels fitted on rows with id mod 5 != 0."""
    c = _claims(spark, data_dir)
    model = encoders.OrdinalEncoder(["cat1", "cat116"], ["cat1_code", "cat116_code"]) \
        .fit(c.filter(F.pmod("id", F.lit(5)) != 0))
    return model.transform(c).select("id", "cat1_code", "cat116_code")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean of log1p(loss) per level of cat110 and cat116."""
    c = with_log_target(_claims(spark, data_dir))
    model = encoders.TargetEncoder(["cat110", "cat116"], "y", ["cat110_te", "cat116_te"]).fit(c)
    return model.transform(c).select("id", "cat110_te", "cat116_te")


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold target encoding of cat116 with fold = id mod 5."""
    c = with_log_target(_claims(spark, data_dir)).withColumn("fold", F.pmod("id", F.lit(5)).cast("int"))
    out = encoders.target_encode_out_of_fold(c, "cat116", "y", "fold", "cat116_oof")
    return out.select("id", "fold", "cat116_oof")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _claims(spark, data_dir)
    return columns.fill_constants(c, {"cont1": 0.0, "cont2": 0.0, "cont3": 0.0}) \
        .select("id", "cont1", "cont2", "cont3")


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """id plus numeric columns (except id and loss) and names matching 'cat11?'."""
    c = _claims(spark, data_dir)
    picked = columns.columns_by_selector(c, numeric=True, patterns=["cat11?"], exclude=["id", "loss"])
    return c.select("id", *picked)


def claim_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """log1p of the amount, its inverse, and the floor used on predictions."""
    c = _claims(spark, data_dir)
    log_loss = log1p_safe("loss")
    return c.select("id", log_loss.alias("log_loss"), F.expm1(log_loss).alias("back"),
                    F.log1p(floor_at(F.col("loss") - 1000, 0.0)).alias("floored"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _ordinal_sql(col: str) -> str:
    return (f"(SELECT {col} AS v, CAST(row_number() OVER (ORDER BY {col}) - 1 AS INT) AS k FROM "
            f"(SELECT DISTINCT {col} FROM claims WHERE id % 5 <> 0 AND {col} IS NOT NULL))")


SORTED_LEVEL_CODES_SQL = f"""
SELECT c.id, coalesce(a.k, -1) AS cat1_code, coalesce(b.k, -1) AS cat116_code
FROM claims c LEFT JOIN {_ordinal_sql('cat1')} a ON c.cat1 = a.v
LEFT JOIN {_ordinal_sql('cat116')} b ON c.cat116 = b.v
"""


def _te_sql(col: str) -> str:
    return f"""(SELECT {col} AS v,
      (1 / (1 + exp(-(count(*) - 20) / 10.0))) * avg(ln(1 + loss))
      + (1 - 1 / (1 + exp(-(count(*) - 20) / 10.0))) * (SELECT avg(ln(1 + loss)) FROM claims) AS e
    FROM claims WHERE {col} IS NOT NULL GROUP BY {col})"""


SMOOTHED_TARGET_MEANS_SQL = f"""
SELECT c.id, coalesce(a.e, (SELECT avg(ln(1 + loss)) FROM claims)) AS cat110_te,
       coalesce(b.e, (SELECT avg(ln(1 + loss)) FROM claims)) AS cat116_te
FROM claims c LEFT JOIN {_te_sql('cat110')} a ON c.cat110 = a.v LEFT JOIN {_te_sql('cat116')} b ON c.cat116 = b.v
"""

OUT_OF_FOLD_TARGET_MEAN_SQL = """
WITH d AS (SELECT id, CAST(id % 5 AS INT) AS fold, cat116, ln(1 + loss) AS y FROM claims),
o AS (SELECT a.id, a.fold, a.cat116,
        (SELECT avg(y) FROM d b WHERE b.fold <> a.fold) AS g,
        (SELECT count(*) FROM d b WHERE b.fold <> a.fold AND b.cat116 = a.cat116) AS n,
        (SELECT avg(y) FROM d b WHERE b.fold <> a.fold AND b.cat116 = a.cat116) AS m
      FROM d a)
SELECT id, fold, CASE WHEN n > 0 THEN (1 / (1 + exp(-(n - 20) / 10.0))) * m
                               + (1 - 1 / (1 + exp(-(n - 20) / 10.0))) * g ELSE g END AS cat116_oof
FROM o
"""

ZERO_FILLED_CONTS_SQL = """
SELECT id, coalesce(cont1, 0.0) AS cont1, coalesce(cont2, 0.0) AS cont2, coalesce(cont3, 0.0) AS cont3 FROM claims
"""

SELECTED_CLAIM_COLUMNS_SQL = (
    "SELECT id, " + ", ".join([f"cat{i}" for i in range(110, 117)] + CONTS) + " FROM claims")

LOG_TARGET_ROUND_TRIP_SQL = """
SELECT id, ln(1 + loss) AS log_loss, exp(ln(1 + loss)) - 1 AS back,
       ln(1 + CASE WHEN loss - 1000 < 0 THEN 0 ELSE loss - 1000 END) AS floored
FROM claims
"""

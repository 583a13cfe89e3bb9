"""Loan-applicant jobs: credit-history roll-ups, pivots, codes and applicant features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.numeric import safe_div
from tabflow.operators import encoders, relational, splits
from tabflow.operators.aggregates import group_apply, pivot_counts
from tabflow.operators.metrics import roc_auc as auc_table
from tabflow.session import output_dir
from tabflow.sources.tables import read_table

SEED = 42
PENSIONER_DAYS = 365243
CREDIT_STATUSES = ["Closed", "Active", "Sold", "Bad debt"]
# Education levels in rank order, 0 to 4.
EDUCATION_RANKS = {"Lower secondary": 0, "Secondary / secondary special": 1, "Incomplete higher": 2,
                   "Higher education": 3, "Academic degree": 4}
APPLICATION_STRINGS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_EDUCATION_TYPE"]
APPLICATION_NUMBERS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED"]


def _apps(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def _credits(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "bureau_credits")


def bureau_aggregates():
    return [F.count(F.lit(1)).alias("n_credits"),
            F.count_if(F.col("CREDIT_ACTIVE") == "Active").alias("n_active"),
            F.sum("AMT_CREDIT_SUM").alias("credit_sum"),
            F.sum("AMT_CREDIT_SUM_DEBT").alias("debt_sum"),
            F.avg("DAYS_CREDIT").alias("days_credit_mean")]


BUREAU_FEATURES = ["n_credits", "n_active", "credit_sum", "debt_sum", "days_credit_mean"]


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: credit count, active count, credit and debt sums, mean age of credits."""
    apps = _apps(spark, data_dir).select("SK_ID_CURR", "TARGET")
    return relational.agg_join(apps, _credits(spark, data_dir), "SK_ID_CURR", bureau_aggregates())


def frozen_bureau_features(spark: SparkSession, data_dir: str, cutoff: int = -730,
                           state_path: str | None = None) -> DataFrame:
    """Aggregates fitted once on credits at or before the cut-off day, materialised, then
    joined unchanged to applicants (absent applicants get nulls)."""
    path = state_path or f"{output_dir(spark, 'frozen_bureau_features')}/state"
    old = _credits(spark, data_dir).filter(F.col("DAYS_CREDIT") <= cutoff)
    joiner = relational.AggJoiner("SK_ID_CURR", [
        F.count(F.lit(1)).alias("n_credits"), F.avg("AMT_CREDIT_SUM").alias("credit_mean"),
        F.max("AMT_CREDIT_SUM_DEBT").alias("debt_max")], state_path=path)
    model = joiner.fit(old)
    return model.transform(_apps(spark, data_dir).select("SK_ID_CURR"))


def credit_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in the credit table: counts by fixed status levels, zeros as 0."""
    return pivot_counts(_credits(spark, data_dir), "SK_ID_CURR", "CREDIT_ACTIVE", CREDIT_STATUSES,
                        ["n_closed", "n_active", "n_sold", "n_bad_debt"])


def debt_to_credit_ratio(df: DataFrame):
    """A user aggregate: summed debt over summed credit where both are present."""
    both = F.col("AMT_CREDIT_SUM").isNotNull() & F.col("AMT_CREDIT_SUM_DEBT").isNotNull()
    debt = F.sum(F.when(both, F.col("AMT_CREDIT_SUM_DEBT")))
    credit = F.sum(F.when(both, F.col("AMT_CREDIT_SUM")))
    return [safe_div(debt, credit).alias("debt_ratio")]


def custom_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in the credit table, the user aggregate ``debt_to_credit_ratio``."""
    return group_apply(_credits(spark, data_dir), "SK_ID_CURR", debt_to_credit_ratio)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing debts with one approximate median (bounded memory, one pass)."""
    credits = _credits(spark, data_dir)
    model = encoders.ApproxMedianImputer(["AMT_CREDIT_SUM_DEBT"], suffix="_filled").fit(credits)
    return model.transform(credits).select(
        "SK_ID_BUREAU", F.col("AMT_CREDIT_SUM_DEBT_filled").alias("debt_filled"))


def applicant_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit/income and annuity/credit ratios, age and employment years, log income."""
    a = _apps(spark, data_dir)
    employed = F.when(F.col("DAYS_EMPLOYED") != PENSIONER_DAYS, -F.col("DAYS_EMPLOYED") / F.lit(365.0))
    return a.select(
        "SK_ID_CURR",
        safe_div("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("credit_income"),
        safe_div("AMT_ANNUITY", "AMT_CREDIT").alias("annuity_credit"),
        (-F.col("DAYS_BIRTH") / F.lit(365.0)).alias("age_years"),
        employed.alias("employed_years"),
        F.when(F.col("AMT_INCOME_TOTAL") > 0, F.log(F.col("AMT_INCOME_TOTAL"))).alias("log_income"))


def education_rank_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-text recode of education level to its rank; anything else is null."""
    mapping = F.create_map(*[x for k, v in EDUCATION_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return _apps(spark, data_dir).select(
        "SK_ID_CURR", F.try_element_at(mapping, F.col("NAME_EDUCATION_TYPE")).cast("int").alias("education_rank"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the applicant text columns from this frame's own sorted levels; null -1."""
    outs = ["contract_code", "gender_code", "education_code"]
    return encoders.category_codes(_apps(spark, data_dir), APPLICATION_STRINGS, outs) \
        .select("SK_ID_CURR", *outs)


def select_features(spark: SparkSession, data_dir: str, id_col: str = "SK_ID_CURR",
                    label: str = "TARGET",
                    features=("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH")) -> DataFrame:
    """id, features and label, refusing the id or label as a feature."""
    from tabflow.operators.columns import select_features as pick

    return pick(_apps(spark, data_dir), id_col, list(features), label)


def shuffle_split(spark: SparkSession, data_dir: str, n_splits: int = 5, seed: int = SEED) -> DataFrame:
    """Five independent 80/20 splits of applicants, one row per (split, applicant)."""
    apps = _apps(spark, data_dir).select("SK_ID_CURR")
    return splits.shuffle_splits(apps, "SK_ID_CURR", n_splits, 0.2, seed) \
        .select("split_no", "SK_ID_CURR", "side")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of credit/income against default (ties half)."""
    a = _apps(spark, data_dir).withColumn("_score", safe_div("AMT_CREDIT", "AMT_INCOME_TOTAL"))
    return auc_table(a, "_score", "TARGET")


def multi_child_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with two roll-ups of their credits: a direct one, and a chain through
    per-(applicant, credit type) lines (credits -> lines -> applicant). Each level is
    aggregated before its join, so applicant rows never multiply."""
    credits = _credits(spark, data_dir)
    lines = credits.select("SK_ID_CURR", "CREDIT_TYPE").distinct() \
        .withColumn("_line", F.concat_ws("|", F.col("SK_ID_CURR").cast("string"), "CREDIT_TYPE"))
    line_credits = credits.withColumn("_line", F.concat_ws("|", F.col("SK_ID_CURR").cast("string"), "CREDIT_TYPE"))
    spec_direct = relational.ChildSpec(credits, "SK_ID_CURR", [
        F.count(F.lit(1)).alias("n_credits"), F.sum("AMT_CREDIT_SUM_DEBT").alias("debt_sum")])
    spec_chain = relational.ChildSpec(
        lines, "SK_ID_CURR",
        [F.count(F.lit(1)).alias("n_credit_types"), F.max("line_debt").alias("max_type_debt")],
        own_key="_line",
        children=[relational.ChildSpec(line_credits, "_line",
                                       [F.sum("AMT_CREDIT_SUM_DEBT").alias("line_debt")])])
    apps = _apps(spark, data_dir).select("SK_ID_CURR")
    return relational.rollup_tree(apps, "SK_ID_CURR", [spec_direct, spec_chain])


# ---------------------------------------------------------------- reference SQL (DuckDB)

BUREAU_SUMMARY_SQL = """
WITH agg AS (SELECT SK_ID_CURR, count(*) AS n_credits,
               count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS n_active,
               sum(AMT_CREDIT_SUM) AS credit_sum, sum(AMT_CREDIT_SUM_DEBT) AS debt_sum,
               avg(DAYS_CREDIT) AS days_credit_mean
             FROM bureau_credits GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.TARGET, g.n_credits, g.n_active, g.credit_sum, g.debt_sum, g.days_credit_mean
FROM applications a LEFT JOIN agg g USING (SK_ID_CURR)
"""

FROZEN_OLD_CREDIT_FEATURES_SQL = """
WITH agg AS (SELECT SK_ID_CURR, count(*) AS n_credits, avg(AMT_CREDIT_SUM) AS credit_mean,
               max(AMT_CREDIT_SUM_DEBT) AS debt_max
             FROM bureau_credits WHERE DAYS_CREDIT <= -730 GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, g.n_credits, g.credit_mean, g.debt_max
FROM applications a LEFT JOIN agg g USING (SK_ID_CURR)
"""

CREDIT_STATUS_COUNTS_SQL = """
SELECT SK_ID_CURR,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS n_closed,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS n_active,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Sold') AS n_sold,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Bad debt') AS n_bad_debt
FROM bureau_credits GROUP BY SK_ID_CURR
"""

DEBT_TO_CREDIT_RATIO_SQL = """
SELECT SK_ID_CURR,
  sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE AMT_CREDIT_SUM IS NOT NULL AND AMT_CREDIT_SUM_DEBT IS NOT NULL)
  / nullif(sum(AMT_CREDIT_SUM) FILTER (WHERE AMT_CREDIT_SUM IS NOT NULL AND AMT_CREDIT_SUM_DEBT IS NOT NULL), 0)
  AS debt_ratio
FROM bureau_credits GROUP BY SK_ID_CURR
"""

APPLICANT_RATIOS_SQL = """
SELECT SK_ID_CURR,
  AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS credit_income,
  AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS annuity_credit,
  -DAYS_BIRTH / 365.0 AS age_years,
  CASE WHEN DAYS_EMPLOYED <> 365243 THEN -DAYS_EMPLOYED / 365.0 END AS employed_years,
  CASE WHEN AMT_INCOME_TOTAL > 0 THEN ln(AMT_INCOME_TOTAL) END AS log_income
FROM applications
"""

EDUCATION_RANK_SQL = """
SELECT SK_ID_CURR, CAST(CASE NAME_EDUCATION_TYPE
  WHEN 'Lower secondary' THEN 0 WHEN 'Secondary / secondary special' THEN 1
  WHEN 'Incomplete higher' THEN 2 WHEN 'Higher education' THEN 3 WHEN 'Academic degree' THEN 4
  END AS INT) AS education_rank
FROM applications
"""

APPLICANT_TEXT_CODES_SQL = """
WITH c AS (SELECT NAME_CONTRACT_TYPE AS v, CAST(row_number() OVER (ORDER BY NAME_CONTRACT_TYPE) - 1 AS INT) AS k
           FROM (SELECT DISTINCT NAME_CONTRACT_TYPE FROM applications WHERE NAME_CONTRACT_TYPE IS NOT NULL)),
g AS (SELECT CODE_GENDER AS v, CAST(row_number() OVER (ORDER BY CODE_GENDER) - 1 AS INT) AS k
      FROM (SELECT DISTINCT CODE_GENDER FROM applications WHERE CODE_GENDER IS NOT NULL)),
e AS (SELECT NAME_EDUCATION_TYPE AS v, CAST(row_number() OVER (ORDER BY NAME_EDUCATION_TYPE) - 1 AS INT) AS k
      FROM (SELECT DISTINCT NAME_EDUCATION_TYPE FROM applications WHERE NAME_EDUCATION_TYPE IS NOT NULL))
SELECT a.SK_ID_CURR, coalesce(c.k, -1) AS contract_code, coalesce(g.k, -1) AS gender_code,
       coalesce(e.k, -1) AS education_code
FROM applications a LEFT JOIN c ON a.NAME_CONTRACT_TYPE = c.v LEFT JOIN g ON a.CODE_GENDER = g.v
LEFT JOIN e ON a.NAME_EDUCATION_TYPE = e.v
"""

SELECTED_APPLICANT_COLUMNS_SQL = """
SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, TARGET FROM applications
"""

CREDIT_INCOME_AUC_SQL = """
WITH s AS (SELECT AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS score, TARGET AS y FROM applications
           WHERE AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) IS NOT NULL AND TARGET IS NOT NULL),
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
          FROM s p JOIN s n ON p.y = 1 AND n.y <> 1),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y <> 1) AS n_neg FROM s)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc, n_pos, n_neg FROM pairs, c
"""

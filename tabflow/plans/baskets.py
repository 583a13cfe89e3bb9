"""Card-purchase jobs: basket roll-ups, parent/child joins, category matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.text import char_grams, normalise_spaces
from tabflow.functions.numeric import safe_div
from tabflow.operators import relational
from tabflow.sources.tables import read_table

BASKET_AGGS = {
    "n_products": lambda: F.count(F.lit(1)),
    "price_mean": lambda: F.avg("cash_price"),
    "price_max": lambda: F.max("cash_price"),
    "price_sum": lambda: F.sum("cash_price"),
    "qty_sum": lambda: F.sum("Nbr_of_prod_purchas"),
}
BASKET_FEATURES = list(BASKET_AGGS)


def basket_aggregates():
    return [fn().alias(name) for name, fn in BASKET_AGGS.items()]


def basket_rollup(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Every basket with its product aggregates (null for a basket without products)."""
    return relational.agg_join(baskets, products, "basket_ID", basket_aggregates())


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket: count, mean/max/sum price and quantity sum of its product rows."""
    baskets = read_table(spark, data_dir, "baskets")
    products = read_table(spark, data_dir, "basket_products")
    return basket_rollup(baskets, products).select(
        "basket_ID", "customer_age", "fraud_flag", *BASKET_FEATURES)


def products_of_known_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows whose basket exists (a semi join: each row at most once)."""
    products = read_table(spark, data_dir, "basket_products")
    return relational.semi_join(products, read_table(spark, data_dir, "baskets"), "basket_ID")


def products_with_basket_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows with their basket's age and fraud label (inner join)."""
    products = read_table(spark, data_dir, "basket_products")
    return relational.inner_join(products, read_table(spark, data_dir, "baskets"), "basket_ID",
                                 ["customer_age", "fraud_flag"])


def assign_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_total = price * quantity; unit_share = price / line_total; a constant currency."""
    products = read_table(spark, data_dir, "basket_products")
    line_total = F.col("cash_price") * F.col("Nbr_of_prod_purchas")
    return products.withColumn("line_total", line_total) \
        .withColumn("unit_share", safe_div("cash_price", "line_total")) \
        .withColumn("currency", F.lit("EUR"))


# ---------------------------------------------------------------- fuzzy matching

def fuzzy_match(raw: DataFrame, raw_col: str, names: DataFrame, id_col: str, name_col: str,
                n: int = 3) -> DataFrame:
    """Best name per distinct raw text by Jaccard index of character n-gram sets of the
    normalised texts; ties go to the smallest id. Raw texts sharing no gram with any
    name score 0 and get the smallest id.

    Exact, without pairing every raw text with every name that shares a common gram
    (a prefix filter). Grams are ordered rarest first by how many names hold them.

    1. Each raw text is scored against the names holding its rarest gram, which gives
       a lower bound ``t`` on its best score.
    2. A name scoring at least ``t`` shares at least ``k = ceil(t * a)`` of the text's
       ``a`` grams. Of the ``m`` grams that any name holds, it must then hold one of the
       first ``m - k + 1`` in that order, so only those grams are joined to names. Every
       candidate is scored exactly and the best one wins.

    Common grams fall at the end of the order and drop out unless a text's best score
    is low. Lookup sides are broadcast only below a row-count bound.
    """
    values = raw.select(raw_col).filter(F.col(raw_col).isNotNull()).distinct()
    rg = (values.withColumn("_g", F.array_distinct(char_grams(normalise_spaces(raw_col), n)))
          .withColumn("_rn", F.size("_g")))
    ng = (names.select(id_col, F.array_distinct(char_grams(normalise_spaces(name_col), n)).alias("_g"))
          .withColumn("_nn", F.size("_g")))
    n_long = ng.select(id_col, "_nn", F.explode("_g").alias("gram"))
    gram_df = n_long.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    # One count bounds every lookup side: none has more rows than the name grams.
    n_grams = n_long.count()
    # Raw grams held by some name, numbered rarest first within each raw text.
    r_long = relational.join_lookup(rg.select(raw_col, "_rn", F.explode("_g").alias("gram")),
                                    gram_df, "gram", "inner", n_grams)
    order = Window.partitionBy(raw_col).orderBy("_df", "gram")
    r_ranked = (r_long.withColumn("_pos", F.row_number().over(order))
                .withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy(raw_col))))

    def scored(candidates: DataFrame) -> DataFrame:
        """Exact Jaccard of distinct (raw, id) candidate pairs."""
        pairs = candidates.select(raw_col, id_col).distinct()
        shared = (pairs.join(r_long.select(raw_col, "_rn", "gram"), raw_col)
                  .join(n_long, [id_col, "gram"])
                  .groupBy(raw_col, id_col, "_rn", "_nn").agg(F.count(F.lit(1)).alias("_i")))
        return shared.select(raw_col, id_col,
                             (F.col("_i") / (F.col("_rn") + F.col("_nn") - F.col("_i"))).alias("score"))

    def best_of(sc: DataFrame) -> DataFrame:
        return sc.groupBy(raw_col).agg(
            F.max(F.struct(F.col("score"), (-F.col(id_col)).alias("_neg"))).alias("_b"))

    rarest = r_ranked.filter(F.col("_pos") == 1).select(raw_col, "gram")
    first = best_of(scored(relational.join_lookup(rarest, n_long.select(id_col, "gram"), "gram", "inner",
                                                  n_grams)))
    bound = first.select(raw_col, F.col("_b.score").alias("_t"))
    # k = max(1, ceil(t * a)); the small slack keeps the prefix long enough under rounding.
    k = F.greatest(F.lit(1), F.ceil(F.col("_t") * F.col("_rn") - F.lit(1e-9)))
    prefix = (r_ranked.join(bound, raw_col)
              .filter(F.col("_pos") <= F.col("_m") - k + F.lit(1))
              .select(raw_col, "gram"))
    best = best_of(scored(relational.join_lookup(prefix, n_long.select(id_col, "gram"), "gram", "inner",
                                                 n_grams)))
    min_id = names.agg(F.min(id_col)).first()[0]
    out = values.join(best, raw_col, "left")
    return out.select(
        F.col(raw_col).alias("raw_category"),
        F.coalesce(-F.col("_b._neg"), F.lit(min_id)).cast("bigint").alias(id_col),
        F.coalesce(F.col("_b.score"), F.lit(0.0)).cast("double").alias("score"))


def category_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw product category matched to the closest clean category name."""
    products = read_table(spark, data_dir, "basket_products")
    names = read_table(spark, data_dir, "category_names")
    return fuzzy_match(products, "product_category", names, "category_id", "category_name")


def string_encode(spark: SparkSession, data_dir: str, n_components: int = 5,
                  width: int = 1024) -> DataFrame:
    """Dense components of character 3-gram TF-IDF for each distinct product category
    text: every gram hashed to one of ``width`` places, IDF, L2 normalisation, then PCA.

    Similar spellings of one category land close together."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, PCA, HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    texts = read_table(spark, data_dir, "basket_products").select("product_category") \
        .filter(F.col("product_category").isNotNull()).distinct() \
        .withColumn("_grams", char_grams(F.lower("product_category"), 3))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_tf", numFeatures=width),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_unit"),
        PCA(k=n_components, inputCol="_unit", outputCol="_pc")])
    model = pipe.fit(texts)
    return model.transform(texts).select(F.col("product_category").alias("raw_category"),
                                         vector_to_array("_pc").alias("components"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BASKET_PRODUCT_ROLLUP_SQL = """
WITH agg AS (SELECT basket_ID, count(*) AS n_products, avg(cash_price) AS price_mean,
               max(cash_price) AS price_max, sum(cash_price) AS price_sum,
               sum(Nbr_of_prod_purchas) AS qty_sum
             FROM basket_products GROUP BY basket_ID)
SELECT b.basket_ID, b.customer_age, b.fraud_flag, a.n_products, a.price_mean, a.price_max,
       a.price_sum, CAST(a.qty_sum AS BIGINT) AS qty_sum
FROM baskets b LEFT JOIN agg a USING (basket_ID)
"""

PRODUCTS_OF_KNOWN_BASKETS_SQL = """
SELECT * FROM basket_products p WHERE p.basket_ID IN (SELECT basket_ID FROM baskets)
"""

PRODUCTS_WITH_BASKET_LABEL_SQL = """
SELECT p.basket_ID, p.product_category, p.cash_price, p.Nbr_of_prod_purchas,
       b.customer_age, b.fraud_flag
FROM basket_products p JOIN baskets b USING (basket_ID)
"""

PRODUCT_LINE_COLUMNS_SQL = """
SELECT *, cash_price * Nbr_of_prod_purchas AS line_total,
  CASE WHEN cash_price * Nbr_of_prod_purchas <> 0
       THEN cash_price / (cash_price * Nbr_of_prod_purchas) END AS unit_share,
  'EUR' AS currency
FROM basket_products
"""

CATEGORY_TRIGRAM_MATCH_SQL = """
WITH raw AS (SELECT DISTINCT product_category AS raw_category FROM basket_products
             WHERE product_category IS NOT NULL),
rn AS (SELECT raw_category, trim(regexp_replace(lower(raw_category), '\\s+', ' ', 'g')) AS t FROM raw),
nn AS (SELECT category_id, trim(regexp_replace(lower(category_name), '\\s+', ' ', 'g')) AS t
       FROM category_names),
rg AS (SELECT DISTINCT raw_category,
         CASE WHEN length(t) < 3 THEN t ELSE substr(t, i, 3) END AS g
       FROM rn, LATERAL (SELECT unnest(generate_series(1, greatest(length(t) - 2, 1))) AS i)
       WHERE length(t) > 0),
ng AS (SELECT DISTINCT category_id,
         CASE WHEN length(t) < 3 THEN t ELSE substr(t, i, 3) END AS g
       FROM nn, LATERAL (SELECT unnest(generate_series(1, greatest(length(t) - 2, 1))) AS i)
       WHERE length(t) > 0),
rc AS (SELECT raw_category, count(*) AS c FROM rg GROUP BY 1),
nc AS (SELECT category_id, count(*) AS c FROM ng GROUP BY 1),
inter AS (SELECT raw_category, category_id, count(*) AS i FROM rg JOIN ng USING (g) GROUP BY 1, 2),
pairs AS (SELECT r.raw_category, n.category_id,
            coalesce(i, 0) / (r.c + n.c - coalesce(i, 0)) AS score
          FROM rc r CROSS JOIN nc n LEFT JOIN inter USING (raw_category, category_id)),
allraw AS (SELECT raw.raw_category, p.category_id, coalesce(p.score, 0.0) AS score
           FROM raw LEFT JOIN pairs p USING (raw_category)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY raw_category
                                        ORDER BY score DESC, category_id) AS r FROM allraw)
SELECT raw_category,
       CAST(coalesce(category_id, (SELECT min(category_id) FROM category_names)) AS BIGINT) AS category_id,
       CAST(score AS DOUBLE) AS score
FROM ranked WHERE r = 1
"""

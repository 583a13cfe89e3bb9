"""One feature row per customer from several child tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.numeric import nan_to_null
from tabflow.operators.relational import roll_up_children


def known_sum(column: str) -> Column:
    return F.sum(nan_to_null(F.col(column).cast("double")))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, order lines (reached through their order) and events of every customer.

    Each child is totalled by itself before it meets the parent, so children never multiply
    one another, and lines are totalled per order before they meet the orders.
    """
    customer, orders, lines, events = (spark.read.parquet(f"{data_dir}/{t}.parquet")
                                       for t in ("customer", "orders", "lineitem", "events"))
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count("*").alias("n"), known_sum("l_quantity").alias("q"))
    ordered = orders.select("o_custkey", "o_orderkey").join(per_order, "o_orderkey")
    return roll_up_children(customer.select("c_custkey"), "c_custkey", [
        (orders, "o_custkey", {"n_orders": F.count("*"), "order_total": known_sum("o_totalprice")}),
        (ordered, "o_custkey", {"n_lines": F.sum("n"), "quantity_total": F.sum("q")}),
        (events, "user_id", {"n_events": F.count("*"), "event_value": known_sum("value")})])


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_ACTIVITY_SQL = """
WITH o AS (SELECT o_custkey AS k, count(*) AS n_orders, sum(CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END) AS order_total
           FROM orders GROUP BY 1),
l AS (SELECT o_custkey AS k, count(*) AS n_lines, sum(CASE WHEN NOT isnan(l_quantity) THEN l_quantity END) AS quantity_total
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY 1),
e AS (SELECT user_id AS k, count(*) AS n_events, sum(CASE WHEN NOT isnan(value) THEN value END) AS event_value FROM events GROUP BY 1)
SELECT c_custkey, n_orders, order_total::DOUBLE AS order_total, n_lines, quantity_total::DOUBLE AS quantity_total,
  n_events, event_value::DOUBLE AS event_value
FROM customer LEFT JOIN o ON o.k = c_custkey LEFT JOIN l ON l.k = c_custkey LEFT JOIN e ON e.k = c_custkey
"""

"""Whole-table and per-group aggregates: profiles, distributions, pivots, user aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_distribution(df: DataFrame, col: str, count_col: str = "n",
                       share_col: str = "share") -> DataFrame:
    """Rows per distinct value with its share of all rows, ordered by value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = df.count()
    return counts.withColumn(share_col, F.col(count_col) / F.lit(float(total))).orderBy(col)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: n_rows, n_missing, mean/min/max for numbers and
    min_len/max_len (code points) for text. One aggregation pass over the table."""
    columns = list(columns or df.columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"_miss{i}"))
        if isinstance(fields[c], T.NumericType):
            x = col.cast("double")
            aggs += [F.avg(x).alias(f"_mean{i}"), F.min(x).alias(f"_min{i}"),
                     F.max(x).alias(f"_max{i}")]
        elif isinstance(fields[c], T.StringType):
            aggs += [F.min(F.char_length(col)).alias(f"_minl{i}"),
                     F.max(F.char_length(col)).alias(f"_maxl{i}")]
    wide = df.agg(*aggs)
    rows = []
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")
    for i, c in enumerate(columns):
        numeric = isinstance(fields[c], T.NumericType)
        text = isinstance(fields[c], T.StringType)
        rows.append(F.struct(
            F.lit(c).alias("column"),
            F.col("_n").cast("bigint").alias("n_rows"),
            F.col(f"_miss{i}").cast("bigint").alias("n_missing"),
            (F.col(f"_mean{i}") if numeric else null_d).alias("mean"),
            (F.col(f"_min{i}") if numeric else null_d).alias("min"),
            (F.col(f"_max{i}") if numeric else null_d).alias("max"),
            (F.col(f"_minl{i}").cast("int") if text else null_i).alias("min_len"),
            (F.col(f"_maxl{i}").cast("int") if text else null_i).alias("max_len")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pivot_counts(df: DataFrame, key: str, col: str, levels: Sequence[str],
                 names: Sequence[str] | None = None) -> DataFrame:
    """Per key, rows equal to each fixed level; zero counts are 0; other values count
    in none. Levels are fixed up front, so the pivot needs no discovery pass."""
    names = list(names or levels)
    return (df.groupBy(key).pivot(col, list(levels)).agg(F.count(F.lit(1)))
            .select(key, *[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("bigint").alias(nm)
                           for lv, nm in zip(levels, names)]))


def group_apply(df: DataFrame, key: str, func: Callable[[DataFrame], Sequence[Column]],
                ) -> DataFrame:
    """Aggregate per key with user-supplied aggregate expressions.

    ``func`` receives the frame and returns named aggregate columns, so the aggregate
    stays a native expression with partial aggregation.
    """
    return df.groupBy(key).agg(*func(df))


def group_apply_pandas(df: DataFrame, key: str, func, schema: str) -> DataFrame:
    """Aggregate per key with an opaque pandas function (one group must fit in memory)."""
    return df.groupBy(key).applyInPandas(func, schema)

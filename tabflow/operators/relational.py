"""Relational roll-ups: aggregate a child table per key and join it to its parent.

The child is always aggregated *before* the join, so parent rows never multiply and the
shuffle carries one partial aggregate per key and map task (map-side combine also
absorbs a hot key). Parent keys without children get nulls, counts included.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def roll_up(child: DataFrame, key: str | Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """One row per key of ``child`` with the given aggregate columns."""
    keys = [key] if isinstance(key, str) else list(key)
    return child.groupBy(*keys).agg(*aggs)


def agg_join(parent: DataFrame, child: DataFrame, key: str | Sequence[str],
             aggs: Sequence[Column], parent_key: str | None = None) -> DataFrame:
    """Left-join child aggregates to every parent row, recomputed on every call.

    Children whose key is not in the parent are ignored; a parent without children gets
    null in every aggregate.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rolled = roll_up(child, keys, aggs)
    if parent_key and parent_key != keys[0]:
        rolled = rolled.withColumnRenamed(keys[0], parent_key)
        keys = [parent_key]
    return parent.join(rolled, on=keys, how="left")


BROADCAST_ROWS = 1_000_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                small_rows: int | None = None, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is known to be small.

    ``small_rows`` may pass a count already taken (for example of a checkpointed table);
    otherwise the lookup side is counted here. Beyond the bound both sides shuffle on the
    key and adaptive execution handles skew, so the result is the same either way.
    """
    n = small.count() if small_rows is None else small_rows
    right = F.broadcast(small) if n <= max_broadcast_rows else small
    return big.join(right, on=on, how=how)


def semi_join(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key exists in the parent, each once per occurrence."""
    return child.join(parent.select(key), on=key, how="left_semi")


def inner_join(left: DataFrame, right: DataFrame, key: str, right_cols: Sequence[str]) -> DataFrame:
    """Left rows with the named right columns; unmatched rows on either side drop out."""
    return left.join(right.select(key, *right_cols), on=key, how="inner")


@dataclass
class ChildSpec:
    """A child table rolled up to a parent key; ``children`` roll up into this one first."""
    frame: DataFrame
    key: str
    aggs: list
    own_key: str | None = None
    children: list = field(default_factory=list)


def rollup_tree(parent: DataFrame, parent_key: str, specs: Sequence[ChildSpec]) -> DataFrame:
    """Roll several child tables, or chains of them, up to one parent.

    Each chain is aggregated leaves first: a grandchild is rolled up to its child's own
    key and joined to the child, then the child is rolled up to the parent key. Every
    join sees at most one row per key, so no level multiplies rows.
    """
    out = parent
    for spec in specs:
        child = spec.frame
        if spec.children:
            child = rollup_tree(child, spec.own_key, spec.children)
        rolled = roll_up(child, spec.key, spec.aggs)
        if spec.key != parent_key:
            rolled = rolled.withColumnRenamed(spec.key, parent_key)
        out = out.join(rolled, on=parent_key, how="left")
    return out


class AggJoinModel:
    """Aggregates frozen at fit time, left-joined unchanged to any parent rows."""

    def __init__(self, table: DataFrame, key: str, columns: list[str]):
        self.table, self.key, self.columns = table, key, columns

    def transform(self, parent: DataFrame) -> DataFrame:
        return parent.join(self.table, on=self.key, how="left")

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(f"{path}/table")
        meta = {"key": self.key, "columns": self.columns}
        spark = self.table.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AggJoinModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(spark.read.parquet(f"{path}/table"), meta["key"], meta["columns"])


class AggJoiner:
    """Fit: aggregate the child table once and materialise it; the model reuses it.

    New parent keys seen only later get nulls, so use ``agg_join`` when aggregates must
    follow fresh child rows.
    """

    def __init__(self, key: str, aggs: Sequence[Column], state_path: str | None = None):
        self.key, self.aggs, self.state_path = key, list(aggs), state_path

    def fit(self, child: DataFrame) -> AggJoinModel:
        from tabflow.session import cut_lineage

        rolled = roll_up(child, self.key, self.aggs)
        if self.state_path:
            rolled.write.mode("overwrite").parquet(self.state_path)
            table = child.sparkSession.read.parquet(self.state_path)
        else:
            table = cut_lineage(rolled)
        return AggJoinModel(table, self.key, [c for c in table.columns if c != self.key])


def roll_up_children(parent: DataFrame, key: str, children: Sequence[tuple[DataFrame, str, dict[str, Column]]]) -> DataFrame:
    """Left-join totals of several child tables to every parent row.

    Each child comes as (table, its column with the parent's key, aggregates by name) and is
    grouped before the join, so no child multiplies the parent's rows or another child's.
    Null keys match nothing. A parent without rows in a child gets nulls, counts included.
    """
    for child, child_key, totals in children:
        rolled = (child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_key"))
                  .agg(*[total.alias(name) for name, total in totals.items()]))
        parent = parent.join(rolled, parent[key] == F.col("_key"), "left").drop("_key")
    return parent

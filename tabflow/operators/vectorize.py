"""Route every column of a table to an encoder by type and level count.

One profiling pass counts approximate distinct values of every text column (one
sketch per column, grouped by column over the table's text cells); a second
collects the levels of the few-level columns only. Numbers get median imputation,
text with at most ``max_onehot`` levels gets one 0/1 column per sorted level, and text
with more levels gets a fixed-length MinHash signature of its character 3-grams, so the
output width does not grow with the number of levels. Timestamps become calendar fields
and epoch seconds. The output is all numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions import time as tfn
from tabflow.operators.encoders import MedianImputer, _long_form
from tabflow.operators.text_features import distinct_grams, minhash_of_grams


class TableVectorizer:
    def __init__(self, id_col: str, exclude: Sequence[str] = (), max_onehot: int = 15,
                 n_components: int = 30):
        self.id_col, self.exclude = id_col, set(exclude)
        self.max_onehot, self.n_components = max_onehot, n_components

    def fit(self, df: DataFrame) -> "TableVectorizer":
        fields = [f for f in df.schema.fields if f.name != self.id_col and f.name not in self.exclude]
        self.numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
        self.times = [f.name for f in fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
        text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
        # One sketch per column as a grouped aggregate over (column, value) cells: a
        # single aggregation buffer per group, however many text columns there are.
        approx = {r["column"]: r["n"] for r in _long_form(df, text, "string").groupBy("column")
                  .agg(F.approx_count_distinct("value", 0.01).alias("n")).collect()} if text else {}
        candidates = [c for c in text if approx.get(c, 0) <= 2 * self.max_onehot]
        levels: dict[str, list[str]] = {c: [] for c in candidates}
        if candidates:
            for r in _long_form(df, candidates, "string").distinct().collect():
                levels[r["column"]].append(r["value"])
        self.onehot = {c: sorted(v) for c, v in levels.items() if len(v) <= self.max_onehot}
        self.minhash = [c for c in text if c not in self.onehot]
        self.imputer = MedianImputer(self.numeric).fit(df) if self.numeric else None
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.imputer.transform(df) if self.imputer else df
        cols = [F.col(self.id_col)]
        cols += [F.col(c).cast("double").alias(c) for c in self.numeric]
        for c, lv in self.onehot.items():
            cols += [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}") for v in lv]
        for c in self.times:
            parts = tfn.date_parts(F.col(c))
            cols += [parts[p].alias(f"{c}_{p}") for p in ("year", "month", "day", "hour", "weekday")]
            cols.append(tfn.epoch_seconds(F.col(c)).alias(f"{c}_epoch"))
        # Grams first, in their own columns: every MinHash component then reads one
        # gram array, and the plan does not repeat the gram expression per component.
        grams = out.select(*cols, *[distinct_grams(F.coalesce(F.col(c), F.lit(""))).alias(f"_gr_{c}")
                                    for c in self.minhash])
        kept = [F.col(f"`{n}`") for n in grams.columns if not n.startswith("_gr_")]
        staged = grams.select(*kept, *[minhash_of_grams(F.col(f"_gr_{c}"), self.n_components).alias(f"_mh_{c}")
                                       for c in self.minhash])
        mh = [F.coalesce(F.col(f"_mh_{c}")[j], F.lit(0.0)).alias(f"{c}_mh{j}")
              for c in self.minhash for j in range(self.n_components)]
        return staged.select(*[F.col(f"`{n}`") for n in staged.columns if not n.startswith("_mh_")], *mh)

"""Fitted column encoders: state is learned on fitting rows and reused unchanged.

Each ``Xxx.fit(df)`` returns a model whose ``transform(df)`` is a plain projection (or a
join against a small, size-checked state table), so applying the state costs no shuffle.
Fits of many columns share one pass: columns are unpivoted to (column, value) pairs and
aggregated together.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder as MLOneHotEncoder
from pyspark.ml.feature import OneHotEncoderModel, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.operators.ranking import add_exclusive_sums, number_in_order
from tabflow.operators.relational import join_lookup
from tabflow.session import cut_lineage

MAX_ONE_HOT_LEVELS = 10_000
#: Levels of a column that may pass through the driver.
MAX_INDEXED_LEVELS = 50_000


def _long_form(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(column, value) for every non-null cell of the given columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value"))
                      for c in cols])
    return df.select(F.explode(cells).alias("_c")).select("_c.*").filter(F.col("value").isNotNull())


class _Params:
    def params(self) -> dict:
        return dict(self.__dict__)

    def save(self, path: str, spark: SparkSession) -> None:
        spark.createDataFrame([(json.dumps(self.params()),)], "p string") \
            .coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        obj = cls.__new__(cls)
        obj.__dict__.update(json.loads(spark.read.text(path).first()[0]))
        return obj


# ---------------------------------------------------------------- imputation

def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of non-null values (even count: mean of the middle pair).

    Counts per distinct value, then running counts in value order (bucketed, never one
    task for all rows); only the one or two middle values per column reach the driver.
    """
    counts = _long_form(df, cols, "double").filter(~F.isnan("value")) \
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.cache()
    try:
        totals = {r["column"]: r["n"] for r in
                  counts.groupBy("column").agg(F.sum("c").alias("n")).collect()}
        if not totals:
            return {c: None for c in cols}
        running = add_exclusive_sums(counts, "value", ["c"], by=["column"])
        want = []
        for c, n in totals.items():
            lo, hi = (n - 1) // 2, n // 2
            want.append((F.col("column") == c) & (F.col("_before_c") <= lo) & (F.col("_before_c") + F.col("c") > lo))
            want.append((F.col("column") == c) & (F.col("_before_c") <= hi) & (F.col("_before_c") + F.col("c") > hi))
        cond = want[0]
        for w in want[1:]:
            cond = cond | w
        picked = running.filter(cond).select("column", "value", "_before_c", "c").collect()
        out = {}
        for c in cols:
            n = totals.get(c)
            if not n:
                out[c] = None
                continue
            lo, hi = (n - 1) // 2, n // 2
            vals = [r for r in picked if r["column"] == c]
            v_lo = next(r["value"] for r in vals if r["_before_c"] <= lo < r["_before_c"] + r["c"])
            v_hi = next(r["value"] for r in vals if r["_before_c"] <= hi < r["_before_c"] + r["c"])
            out[c] = (v_lo + v_hi) / 2.0
        return out
    finally:
        counts.unpersist()


class ImputerModel(_Params):
    def __init__(self, fills: dict, suffix: str = ""):
        self.fills, self.suffix = fills, suffix

    def columns(self, df: DataFrame) -> dict[str, Column]:
        return {f"{c}{self.suffix}": (F.coalesce(F.col(c), F.lit(v)) if v is not None else F.col(c))
                for c, v in self.fills.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns(df))


class MedianImputer:
    """Fill nulls with the exact median of the fitting rows."""

    def __init__(self, cols: Sequence[str], suffix: str = ""):
        self.cols, self.suffix = list(cols), suffix

    def fit(self, df: DataFrame) -> ImputerModel:
        return ImputerModel(exact_medians(df, self.cols), self.suffix)


class ApproxMedianImputer:
    """Fill nulls with ``percentile_approx`` medians: one bounded-memory pass, for very
    large columns where an exact median is not worth its cost."""

    def __init__(self, cols: Sequence[str], suffix: str = "", accuracy: int = 10_000):
        self.cols, self.suffix, self.accuracy = list(cols), suffix, accuracy

    def fit(self, df: DataFrame) -> ImputerModel:
        row = df.agg(*[F.percentile_approx(c, 0.5, self.accuracy).alias(c) for c in self.cols]).first()
        return ImputerModel({c: row[c] for c in self.cols}, self.suffix)


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, compared exactly; ties go to the
    smallest number, or the smallest text in code-point order."""
    numeric = [c for c in cols if isinstance(df.schema[c].dataType, T.NumericType)]
    number = F.when(F.col("column").isin(numeric), F.col("value").try_cast("double"))
    counts = _long_form(df, cols, "string").groupBy("column", "value") \
        .agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("column").agg(F.max("c").alias("top"))
    winners = (counts.join(best.select("column", "top"), "column")
               .filter(F.col("c") == F.col("top"))
               .groupBy("column").agg(F.min_by("value", F.struct(number, "value")).alias("mode")))
    found = {r["column"]: r["mode"] for r in winners.collect()}
    return {c: found.get(c) for c in cols}


class ModeImputer:
    """Fill nulls with the most frequent value of the fitting rows."""

    def __init__(self, cols: Sequence[str], suffix: str = ""):
        self.cols, self.suffix = list(cols), suffix

    def fit(self, df: DataFrame) -> ImputerModel:
        return ImputerModel(modes(df, self.cols), self.suffix)


# ---------------------------------------------------------------- scaling

class ScalerModel(_Params):
    def __init__(self, stats: dict, suffix: str = ""):
        self.stats, self.suffix = stats, suffix

    def columns(self, df: DataFrame | None = None) -> dict[str, Column]:
        out = {}
        for c, (mean, sd) in self.stats.items():
            if mean is None:
                out[f"{c}{self.suffix}"] = F.lit(None).cast("double")
                continue
            sd = sd if sd else 1.0
            out[f"{c}{self.suffix}"] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns(df))


class StandardScaler:
    """(x - mean) / population deviation over non-null fitting values; 0 counts as 1."""

    def __init__(self, cols: Sequence[str], suffix: str = ""):
        self.cols, self.suffix = list(cols), suffix

    def fit(self, df: DataFrame) -> ScalerModel:
        aggs = []
        for i, c in enumerate(self.cols):
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                     F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        return ScalerModel({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(self.cols)},
                           self.suffix)


# ---------------------------------------------------------------- categorical

def _level_label(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


class OneHotModel(_Params):
    def __init__(self, levels: dict, prefix: str = ""):
        self.levels, self.prefix = levels, prefix

    def names(self) -> list[str]:
        return [f"{self.prefix}{c}_{_level_label(v)}" for c, vs in self.levels.items() for v in vs]

    def columns(self, df: DataFrame | None = None) -> dict[str, Column]:
        out = {}
        for c, vs in self.levels.items():
            for v in vs:
                out[f"{self.prefix}{c}_{_level_label(v)}"] = \
                    F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns(df))


class OneHotEncoder:
    """One 0/1 column per sorted level seen at fit; nulls and unseen levels give zeros.

    Levels are compared exactly and sorted in the column's own type order.
    """

    def __init__(self, cols: Sequence[str], prefix: str = "", max_levels: int = MAX_ONE_HOT_LEVELS):
        self.cols, self.prefix, self.max_levels = list(cols), prefix, max_levels

    def fit(self, df: DataFrame) -> OneHotModel:
        levels = {}
        for c in self.cols:
            rows = (df.select(c).filter(F.col(c).isNotNull()).distinct()
                    .limit(self.max_levels + 1).collect())
            if len(rows) > self.max_levels:
                raise ValueError(f"{c} has more than {self.max_levels} levels for one column each; use OneHotVectorEncoder")
            levels[c] = sorted(r[0] for r in rows)
        return OneHotModel(levels, self.prefix)


class OrdinalModel:
    """Codes of fitted levels; unseen values and nulls get -1.

    Columns with few levels use a fitted ``StringIndexerModel``, those with many a table of
    ``level`` and ``code`` each.
    """

    def __init__(self, indexer: StringIndexerModel | None, out_cols: dict[str, str],
                 tables: dict[str, DataFrame], table_sizes: dict[str, int]):
        self.indexer, self.out_cols, self.tables, self.table_sizes = indexer, out_cols, tables, table_sizes

    @property
    def n_levels(self) -> dict[str, int]:
        indexed = self.indexer.labelsArray if self.indexer else []
        few = [c for c in self.out_cols if c not in self.tables]
        return {**{c: len(labels) for c, labels in zip(few, indexed)}, **self.table_sizes}

    def transform(self, df: DataFrame) -> DataFrame:
        sizes, coded = self.n_levels, df
        few = [c for c in self.out_cols if c not in self.tables]
        if few:
            texts = df.withColumns({f"_text_{c}": F.col(c).cast("string") for c in few})
            coded = self.indexer.transform(texts).withColumns({
                self.out_cols[c]: F.when(F.col(f"_idx_{c}") < sizes[c], F.col(f"_idx_{c}").cast("int")).otherwise(-1)
                for c in few}).drop(*[f"_{kind}_{c}" for c in few for kind in ("text", "idx")])
        for c, levels in self.tables.items():
            known = levels.select(F.col("level").alias("_level"), F.col("code").alias("_code"))
            coded = (coded.join(known, F.col(c).cast("string") == F.col("_level"), "left")
                     .withColumn(self.out_cols[c], F.coalesce("_code", F.lit(-1))).drop("_level", "_code"))
        return coded


class OrdinalEncoder:
    """Code each column by the 0-based position of its value among the distinct fitted
    values in code-point order; unseen values and nulls give -1.

    MLlib's ``StringIndexer`` learns all columns with up to ``max_indexed`` levels in one
    pass and applies a hash lookup per value. Its levels pass through the driver, so
    columns with more keep theirs in a table that is numbered and joined in parallel.
    """

    def __init__(self, cols: Sequence[str], out_cols: Sequence[str] | None = None,
                 max_indexed: int = MAX_INDEXED_LEVELS):
        self.cols, self.max_indexed = list(cols), max_indexed
        self.out_cols = list(out_cols or [f"{c}_code" for c in self.cols])

    def fit(self, df: DataFrame) -> OrdinalModel:
        counts = _long_form(df, self.cols, "string").groupBy("column").agg(F.approx_count_distinct("value").alias("n"))
        many = [r["column"] for r in counts.where(F.col("n") > self.max_indexed).collect()]
        few = [c for c in self.cols if c not in many]
        indexer = None
        if few:
            indexer = StringIndexer(inputCols=[f"_text_{c}" for c in few], outputCols=[f"_idx_{c}" for c in few],
                                    stringOrderType="alphabetAsc", handleInvalid="keep") \
                .fit(df.select(*[F.col(c).cast("string").alias(f"_text_{c}") for c in few]))
        tables, sizes = {}, {}
        if many:
            levels = cut_lineage(number_in_order(_long_form(df, many, "string").distinct(), "column", "value", "code"))
            sizes = {r["column"]: r["count"] for r in levels.groupBy("column").count().collect()}
            tables = {c: levels.where(F.col("column") == c).select(F.col("value").alias("level"), F.col("code").cast("int"))
                      for c in many}
        return OrdinalModel(indexer, dict(zip(self.cols, self.out_cols)), tables, sizes)


class OneHotVectorModel:
    def __init__(self, codes: OrdinalModel, vectors: OneHotEncoderModel):
        self.codes, self.vectors = codes, vectors

    def transform(self, df: DataFrame) -> DataFrame:
        outs = list(self.codes.out_cols.values())
        known = {self.codes.out_cols[c]: n for c, n in self.codes.n_levels.items()}
        coded = self.codes.transform(df).withColumns({o: F.when(F.col(o) < 0, known[o]).otherwise(F.col(o)) for o in outs})
        return self.vectors.transform(coded).drop(*outs)


class OneHotVectorEncoder:
    """One sparse 0/1 vector per column with a place for each sorted level, however many.

    Nulls and unseen levels give a vector of zeros.
    """

    def __init__(self, cols: Sequence[str], out_cols: Sequence[str], max_indexed: int = MAX_INDEXED_LEVELS):
        self.cols, self.out_cols, self.max_indexed = list(cols), list(out_cols), max_indexed

    def fit(self, df: DataFrame) -> OneHotVectorModel:
        places = [f"_place_{c}" for c in self.cols]
        codes = OrdinalEncoder(self.cols, places, self.max_indexed).fit(df)
        # The encoder learns a vector's length from the highest place; the last one stands for no level.
        ends = df.sparkSession.range(1).select(*[F.lit(codes.n_levels[c]).cast("double").alias(p) for c, p in zip(self.cols, places)])
        return OneHotVectorModel(codes, MLOneHotEncoder(inputCols=places, outputCols=self.out_cols, dropLast=True).fit(ends))


def category_codes(df: DataFrame, cols: Sequence[str], out_cols: Sequence[str]) -> DataFrame:
    """Codes from the sorted levels of the frame at hand (not a fit); null is -1."""
    return OrdinalEncoder(cols, out_cols).fit(df).transform(df)


class LabelEncoderModel:
    def __init__(self, classes: list, label_col: str, out_col: str):
        self.classes, self.label_col, self.out_col = classes, label_col, out_col

    def transform(self, df: DataFrame) -> DataFrame:
        """Map labels to 0..K-1; an unseen value raises when the plan runs."""
        code = F.array_position(F.array(*[F.lit(c) for c in self.classes]), F.col(self.label_col))
        checked = F.when(code > 0, (code - 1).cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("unseen label: "), F.col(self.label_col).cast("string"))))
        return df.withColumn(self.out_col, checked.cast("int"))

    def inverse(self, code) -> Column:
        code = F.col(code) if isinstance(code, str) else code
        return F.element_at(F.array(*[F.lit(c) for c in self.classes]), code + 1)


class LabelEncoder:
    """Classes are the distinct labels in code-point order; codes are positions."""

    def __init__(self, label_col: str, out_col: str = "label", max_classes: int = MAX_ONE_HOT_LEVELS):
        self.label_col, self.out_col, self.max_classes = label_col, out_col, max_classes

    def fit(self, df: DataFrame) -> LabelEncoderModel:
        rows = df.select(self.label_col).filter(F.col(self.label_col).isNotNull()).distinct() \
            .limit(self.max_classes + 1).collect()
        if len(rows) > self.max_classes:
            raise ValueError(f"more than {self.max_classes} classes")
        return LabelEncoderModel(sorted(r[0] for r in rows), self.label_col, self.out_col)


def label_binarize(label, classes: Sequence, names: Sequence[str]) -> dict[str, Column]:
    """One 0/1 indicator per class, in the given class order."""
    label = F.col(label) if isinstance(label, str) else label
    return {n: F.coalesce((label == F.lit(c)).cast("int"), F.lit(0)) for c, n in zip(classes, names)}


# ---------------------------------------------------------------- target encoding

def smoothing_weight(n: Column, min_samples: float = 20.0, smoothing: float = 10.0) -> Column:
    """lambda = 1 / (1 + exp(-(n - min_samples) / smoothing))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(min_samples)) / F.lit(smoothing)))


class TargetEncoderModel:
    def __init__(self, table: DataFrame, cols: list[str], out_cols: list[str], prior: float,
                 sizes: dict[str, int] | None = None):
        self.table, self.cols, self.out_cols, self.prior = table, cols, out_cols, prior
        self.sizes = sizes or {}

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c, o in zip(self.cols, self.out_cols):
            enc = (self.table.filter(F.col("column") == c)
                   .select(F.col("value").alias(f"_te_v_{c}"), F.col("enc").alias(f"_te_{c}")))
            out = join_lookup(out, enc, out[c] == F.col(f"_te_v_{c}"), "left", self.sizes.get(c)) \
                .withColumn(o, F.coalesce(F.col(f"_te_{c}"), F.lit(self.prior))) \
                .drop(f"_te_v_{c}", f"_te_{c}")
        return out


class TargetEncoder:
    """Smoothed level mean: lambda m + (1 - lambda) g, lambda = 1/(1+exp(-(n-20)/10)),
    g the global mean of the fitting rows; nulls and unseen levels get g.

    The per-level table is materialised at fit with its level count per column; a
    column's levels are broadcast at transform only when that count is small.
    """

    def __init__(self, cols: Sequence[str], target: str, out_cols: Sequence[str] | None = None,
                 min_samples: float = 20.0, smoothing: float = 10.0):
        self.cols, self.target = list(cols), target
        self.out_cols = list(out_cols or [f"{c}_te" for c in self.cols])
        self.min_samples, self.smoothing = min_samples, smoothing

    def fit(self, df: DataFrame) -> TargetEncoderModel:
        from tabflow.session import cut_lineage

        prior = df.agg(F.avg(self.target)).first()[0]
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                          for c in self.cols])
        long = df.select(F.explode(cells).alias("_c"), F.col(self.target).alias("_y")) \
            .select("_c.*", "_y").filter(F.col("value").isNotNull())
        stats = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("m"))
        lam = smoothing_weight(F.col("n"), self.min_samples, self.smoothing)
        table = cut_lineage(stats.select("column", "value",
                                         (lam * F.col("m") + (F.lit(1.0) - lam) * F.lit(prior)).alias("enc")))
        sizes = {r["column"]: r["n"] for r in table.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        return TargetEncoderModel(table, self.cols, self.out_cols, prior, sizes)


def target_encode_out_of_fold(df: DataFrame, col: str, target: str, fold_col: str,
                              out_col: str, min_samples: float = 20.0,
                              smoothing: float = 10.0) -> DataFrame:
    """Per row in fold f, encode ``col`` with statistics of the other folds only."""
    return target_encode_out_of_fold_many(df, [col], target, fold_col, [out_col], min_samples, smoothing)


def target_encode_out_of_fold_many(df: DataFrame, cols: Sequence[str], target: str, fold_col: str,
                                   out_cols: Sequence[str] | None = None, min_samples: float = 20.0,
                                   smoothing: float = 10.0) -> DataFrame:
    """Per row in fold f, encode each column with statistics of the other folds only.

    One aggregation over the (column, value, fold) cells of all columns gives sums per
    level and fold; the other-fold statistics are the level total minus its own fold, so
    a row's own target never reaches its encoding. The resulting table (levels times
    folds) is materialised once and joined back per column, broadcast when small, so
    the plan grows linearly with the number of columns. Nulls and levels seen only in
    a row's own fold get the other folds' mean.
    """
    from tabflow.session import cut_lineage

    cols = list(cols)
    out_cols = list(out_cols or [f"{c}_oof" for c in cols])
    y = F.col(target).cast("double")
    per_fold = df.groupBy(fold_col).agg(F.count(y).alias("_fn"), F.sum(y).alias("_fs")).collect()
    tot_n = sum(r["_fn"] for r in per_fold)
    tot_s = sum(r["_fs"] or 0.0 for r in per_fold)
    fold_type = df.schema[fold_col].dataType
    prior_rows = [(r[fold_col], (tot_s - (r["_fs"] or 0.0)) / (tot_n - r["_fn"]) if tot_n > r["_fn"] else None)
                  for r in per_fold]
    prior = df.sparkSession.createDataFrame(
        prior_rows, T.StructType([T.StructField(fold_col, fold_type), T.StructField("_g", T.DoubleType())]))
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    lvl = (df.filter(y.isNotNull())
           .select(F.explode(cells).alias("_c"), F.col(fold_col), y.alias("_y"))
           .select("_c.*", fold_col, "_y").filter(F.col("value").isNotNull())
           .groupBy("column", "value", fold_col).agg(F.count(F.lit(1)).alias("_ln"), F.sum("_y").alias("_ls")))
    lvl_tot = lvl.groupBy("column", "value").agg(F.sum("_ln").alias("_tn"), F.sum("_ls").alias("_ts"))
    every_fold = F.explode(F.array(*[F.lit(r[fold_col]).cast(fold_type) for r in per_fold]))
    other = (lvl_tot.withColumn(fold_col, every_fold)
             .join(lvl, on=["column", "value", fold_col], how="left")
             .join(F.broadcast(prior), on=fold_col, how="inner")
             .select("column", "value", fold_col, "_g",
                     (F.col("_tn") - F.coalesce(F.col("_ln"), F.lit(0))).alias("_on"),
                     (F.col("_ts") - F.coalesce(F.col("_ls"), F.lit(0.0))).alias("_os")))
    lam = smoothing_weight(F.col("_on"), min_samples, smoothing)
    enc = F.when(F.col("_on") > 0, lam * (F.col("_os") / F.col("_on")) + (F.lit(1.0) - lam) * F.col("_g")) \
        .otherwise(F.col("_g"))
    table = cut_lineage(other.select("column", "value", F.col(fold_col).alias("_f"), enc.alias("_e")))
    sizes = {r["column"]: r["n"] for r in table.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df.join(F.broadcast(prior), on=fold_col, how="left")
    for c, o in zip(cols, out_cols):
        t = table.filter(F.col("column") == c).select(F.col("value").alias("_v"), "_f", "_e")
        cond = (F.col(c).cast("string") == F.col("_v")) & (F.col(fold_col) == F.col("_f"))
        out = join_lookup(out, t, cond, "left", sizes.get(c, 0)) \
            .withColumn(o, F.coalesce(F.col("_e"), F.col("_g"))).drop("_v", "_f", "_e")
    return out.drop("_g")


def is_nan_safe_double(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def finite_or_null(x: float | None) -> float | None:
    return x if x is not None and math.isfinite(x) else None

"""Seeded, exact and partition-independent splits, folds and samples.

Every row gets the portable hash of (seed, id). Counts alone tell at which hash each quota
is met, and a row's side or fold follows from comparing its hash with these cut-offs. So
the assignment depends only on the seed and the id, never on row order or partitioning;
test sides have exact sizes (``ceil(share * n)``), which a plain hash threshold or
``randomSplit`` cannot promise; and no full row is shuffled.

Ids should identify rows: rows that repeat an id share its side, so that a repeated row
never stands on both, and can make a side larger than its quota. Only per-class counts and
cut-offs reach the driver; the number of classes is checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.hashing import row_hash
from tabflow.operators.ranking import rows_at_ranks

MAX_CLASSES = 100_000
TOP_K_LIMIT = 100_000


def _share(share: float) -> Fraction:
    return Fraction(str(share))


def test_count(n: int, share: float) -> int:
    """ceil(share * n), computed exactly."""
    return math.ceil(_share(share) * n)


def largest_remainder_quotas(counts: dict, share: float) -> dict:
    """Per-class test counts summing to ceil(share * n), each within 1 of share * n_c."""
    f = _share(share)
    total = math.ceil(f * sum(counts.values()))
    exact = {k: f * v for k, v in counts.items()}
    quotas = {k: math.floor(v) for k, v in exact.items()}
    extra = total - sum(quotas.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quotas[k]), str(k)))
    for k in order[:extra]:
        quotas[k] += 1
    return quotas


def _class_counts(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes; cannot stratify")
    return {r[0]: r[1] for r in rows}


def _with_part(df: DataFrame, id_col: str, sizes: dict, out: str, seed: Sequence,
               by: str | None = None) -> DataFrame:
    """Cut each group of rows, in hash order, into parts of the given sizes; the rest is the last part.

    ``sizes`` maps the values of ``by`` (None: all rows are one group) to equally long lists.
    """
    hashed = df.withColumn("_h", row_hash(*seed, id_col))
    ends = {g: [n - 1 for n in accumulate(parts)] for g, parts in sizes.items()}
    places = rows_at_ranks(hashed, "_h", id_col, {g: sorted({e for e in es if e >= 0}) for g, es in ends.items()}, by)
    before_all = (-1, None)
    cuts = {g: [places[g].get(e, before_all) for e in es] for g, es in ends.items()}
    id_type = df.schema[id_col].dataType
    place = F.struct(F.col("_h").alias("h"), F.col(id_col).alias("id"))
    if by is None:
        bounds = [F.struct(F.lit(h).cast("long").alias("h"), F.lit(i).cast(id_type).alias("id")) for h, i in cuts[None]]
    else:
        cut = f"struct<h:bigint,id:{id_type.simpleString()}>"
        table = df.sparkSession.createDataFrame(
            list(cuts.items()), f"_of {df.schema[by].dataType.simpleString()}, _cuts array<{cut}>")
        hashed = hashed.join(F.broadcast(table), F.col(by).eqNullSafe(F.col("_of")))  # a row per class
        bounds = [F.col("_cuts")[i] for i in range(len(next(iter(cuts.values()), [])))]
    part = sum(((place > b).cast("int") for b in bounds), F.lit(0))
    return hashed.withColumn(out, part).drop("_h", "_of", "_cuts")


def assign_holdout(df: DataFrame, id_col: str, test_share: float = 0.2, seed: int = 0,
                   stratify: str | None = None, side_col: str = "split",
                   train: str = "train", test: str = "test") -> DataFrame:
    """Add ``side_col`` = train/test. The test side has exactly ceil(share * n) rows;
    with ``stratify`` each class's test count is within 1 of share * n_c.

    ``id_col`` must identify rows (deduplicate first when rows repeat).
    """
    if stratify is None:
        quotas = {None: test_count(df.count(), test_share)}
    else:
        quotas = largest_remainder_quotas(_class_counts(df, stratify), test_share)
    parted = _with_part(df, id_col, {c: [q] for c, q in quotas.items()}, "_part", (seed,), stratify)
    return parted.withColumn(side_col, F.when(F.col("_part") == 0, test).otherwise(train)).drop("_part")


def split_frames(df: DataFrame, id_col: str, test_share: float = 0.2, seed: int = 0,
                 stratify: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) frames from ``assign_holdout``.

    The tagged table is checkpointed once into the shared folder: both sides then read
    one fixed assignment, and the several passes a fit makes over the training side
    read materialised rows instead of recomputing the upstream plan.
    """
    from tabflow.session import cut_lineage

    tagged = cut_lineage(assign_holdout(df, id_col, test_share, seed, stratify))
    return (tagged.filter(F.col("split") == "train").drop("split"),
            tagged.filter(F.col("split") == "test").drop("split"))


def assign_folds(df: DataFrame, id_col: str, k: int = 5, seed: int = 0,
                 stratify: str | None = None, fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in 0..k-1: disjoint folds covering all rows. Within each class
    fold sizes differ by at most 1; classes are rotated so fold totals stay balanced."""
    counts = {None: df.count()} if stratify is None else _class_counts(df, stratify)
    sizes, before = {}, 0
    for c in sorted(counts, key=str):
        # The folds that take one row more go on where the class before stopped.
        sizes[c] = [counts[c] // k + ((f - before) % k < counts[c] % k) for f in range(k - 1)]
        before += counts[c]
    return _with_part(df, id_col, sizes, fold_col, (seed,), stratify)


def shuffle_splits(df: DataFrame, id_col: str, n_splits: int = 5, test_share: float = 0.2,
                   seed: int = 0, split_col: str = "split_no", side_col: str = "side") -> DataFrame:
    """``n_splits`` independent hold-outs: one row per (split, input row), each split
    with exactly ceil(share * n) test rows, drawn from a hash salted by the split number."""
    quota = test_count(df.count(), test_share)
    exploded = df.withColumn(split_col, F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    parted = _with_part(exploded, id_col, {i: [quota] for i in range(n_splits)}, "_part", (seed, split_col), split_col)
    return parted.withColumn(side_col, F.when(F.col("_part") == 0, "test").otherwise("train")).drop("_part")


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows chosen by the seeded hash of ``id_col``.

    Small n uses a top-k (each task keeps at most n candidates); large n a cut-off hash.
    """
    if n <= TOP_K_LIMIT:
        return df.withColumn("_h", row_hash(seed, id_col)).orderBy("_h", id_col).limit(n).drop("_h")
    parted = _with_part(df, id_col, {None: [min(n, df.count())]}, "_part", (seed,))
    return parted.filter("_part = 0").drop("_part")

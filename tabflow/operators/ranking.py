"""Distributed rank and running sums.

A global ``row_number()`` or running sum over an unpartitioned window moves every row
into one task. Instead, rows are cut into value-range buckets, each bucket is totalled
(a small table of at most ``groups x buckets`` rows), bucket offsets come from a window
over that small table, and the per-row window runs inside each bucket only. The number
of buckets grows with the data so a bucket holds about ``rows_per_bucket`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.hashing import HASH_BITS
from tabflow.session import cut_lineage

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKET_BITS = 24


def _bucket_bits(n_rows: int, rows_per_bucket: int) -> int:
    if n_rows <= rows_per_bucket:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n_rows / rows_per_bucket)))


def _join_offsets(df: DataFrame, offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-(group, bucket) offsets back; group keys match null-safely."""
    ren = offsets
    for i, c in enumerate(by):
        ren = ren.withColumnRenamed(c, f"_ok{i}")
    ren = ren.alias("_o")
    cond = [df["_bucket"] == F.col("_o._obucket")]
    cond += [df[c].eqNullSafe(F.col(f"_o._ok{i}")) for i, c in enumerate(by)]
    out = df.join(ren, on=cond, how="inner")
    return out.drop("_obucket", *[f"_ok{i}" for i in range(len(by))])


def add_hash_rank(df: DataFrame, hash_col: str, tiebreak: str, by: Sequence[str] = (),
                  rank_col: str = "_rank", n_rows: int | None = None,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """0-based rank of each row within ``by`` groups in (hash_col, tiebreak) order.

    ``hash_col`` must be a uniform 60-bit hash (see ``functions.hashing``), so its high
    bits cut the rows into equal buckets without sampling.
    """
    by = list(by)
    if n_rows is None:
        n_rows = df.count()
    bits = _bucket_bits(n_rows, rows_per_bucket)
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bits) if bits else F.lit(0).cast("bigint")
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = (Window.partitionBy(*by).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0)))
               .drop("_n").withColumnRenamed("_bucket", "_obucket"))
    joined = _join_offsets(b, offsets, by)
    w = Window.partitionBy(*by, "_bucket").orderBy(F.col(hash_col), F.col(tiebreak))
    return (joined.withColumn(rank_col, F.col("_off") + F.row_number().over(w) - 1)
            .drop("_bucket", "_off"))


def rows_at_ranks(df: DataFrame, hash_col: str, tiebreak: str, ranks: dict, by: str | None = None,
                  n_rows: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> dict:
    """(hash, tiebreak) of the rows at the given 0-based ranks, as {group: {rank: (hash, tiebreak)}}.

    ``ranks`` maps each value of ``by`` (None: the one group of all rows) to its ranks. Rows
    are counted per bucket of the hash, and only those in a bucket that holds a wanted rank
    are sorted, so one pair of values per rank and no full row leaves its task.
    """
    bits = _bucket_bits(df.count() if n_rows is None else n_rows, rows_per_bucket)
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bits) if bits else F.lit(0).cast("bigint")
    group = F.col(by) if by else F.lit(None).cast("int")
    rows = df.select(group.alias("_group"), F.col(hash_col).alias("_h"), F.col(tiebreak).alias("_id"),
                     bucket.alias("_bucket"))
    up_to = Window.partitionBy("_group").orderBy("_bucket")
    counts = (rows.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_off", F.sum("_n").over(up_to) - F.col("_n")))
    if by:
        wanted = df.sparkSession.createDataFrame(
            list(ranks.items()), f"_of {df.schema[by].dataType.simpleString()}, _ranks array<long>")
        counts = counts.join(F.broadcast(wanted), F.col("_group").eqNullSafe(F.col("_of"))).drop("_of")
    else:
        counts = counts.withColumn("_ranks", F.array(*[F.lit(r).cast("long") for r in ranks[None]]))
    inside = F.filter("_ranks", lambda r: (r >= F.col("_off")) & (r < F.col("_off") + F.col("_n")))
    holding = (counts.select(F.col("_group").alias("_of"), F.col("_bucket").alias("_in"), "_off", inside.alias("_ranks"))
               .where(F.size("_ranks") > 0))  # at most one row per wanted rank
    near = rows.join(F.broadcast(holding), (F.col("_bucket") == F.col("_in")) & F.col("_group").eqNullSafe(F.col("_of")))
    order = Window.partitionBy("_group", "_bucket").orderBy("_h", "_id")
    found = (near.withColumn("_rank", F.col("_off") + F.row_number().over(order) - 1)
             .where(F.array_contains("_ranks", F.col("_rank"))).select("_group", "_rank", "_h", "_id").collect())
    out: dict = {g: {} for g in ranks}
    for r in found:
        out[r["_group"]][r["_rank"]] = (r["_h"], r["_id"])
    return out


def add_exclusive_sums(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                       by: Sequence[str] = (), n_rows: int | None = None,
                       rows_per_bucket: int = ROWS_PER_BUCKET,
                       prefix: str = "_before_", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add, per row, the sums of ``sum_cols`` over rows with a smaller ``order_col``.

    Rows are expected to be distinct in (by, order_col, tiebreak), e.g. pre-aggregated per score.
    Bucket edges come from approximate quantiles; any edges give exact sums, they only
    balance the work.
    """
    by = list(by)
    if n_rows is None:
        n_rows = df.count()
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if n_buckets == 1:
        b = df.withColumn("_bucket", F.lit(0.0))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        edges = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))))
        splits = [-math.inf] + [e for e in edges if math.isfinite(e)] + [math.inf]
        b = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket",
                       handleInvalid="keep").transform(df)
    totals = b.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = (Window.partitionBy(*by).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *by, F.col("_bucket").alias("_obucket"),
        *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols])
    joined = _join_offsets(b, offsets, by)
    w = (Window.partitionBy(*by, "_bucket").orderBy(order_col, *tiebreak)
         .rowsBetween(Window.unboundedPreceding, -1))
    out = joined
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}",
                             F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols])


def number_in_order(df: DataFrame, by: str, value: str, out: str) -> DataFrame:
    """Number the rows of each ``by`` group from 0 in the order of ``value``, of any sortable type.

    Rows are sorted across tasks; a row's number is its place in its task plus the rows of
    its group in the tasks before. ``by`` should have no nulls.
    """
    in_task = 33  # Bits that monotonically_increasing_id leaves for places within a task.
    placed = cut_lineage(df.repartitionByRange(by, value).sortWithinPartitions(by, value)
                         .withColumn("_at", F.monotonically_increasing_id())
                         .withColumn("_task", F.shiftright("_at", in_task)))
    earlier = Window.partitionBy(by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(by, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    # At most a row per task and group.
    return (placed.join(F.broadcast(starts), [by, "_task"])
            .withColumn(out, F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_task", "_first", "_before"))

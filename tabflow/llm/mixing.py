"""Mixing sources to target weights along a training curriculum.

Every source gets a word target from its weight. Its schedule says how densely its words
appear over training time from 0 to 1; the integral of the schedule is the source's
cumulative demand. Documents of a source, in a seeded random order, fill that demand one
after another, and inverting the demand at a document's place gives its training position.
Sorting by position yields the curriculum: each source follows its own schedule, and a
source whose target exceeds its size starts again from its first document. ``plan_mix`` gives
the positions; ``mix`` and ``order_uses`` carry the plan out, with and without the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.hashing import row_hash
from tabflow.llm.tables import read, store
from tabflow.llm.words import count_words
from tabflow.operators.ranking import add_exclusive_sums

#: Relative word density of a source at the start and the end of training; linear between.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                  most_repeats: float) -> list[float]:
    """Split ``total`` by weight, no source above ``most_repeats`` times its size.

    What a full source cannot take is shared again among the others by weight. If all
    sources are full the targets add up to less than ``total``.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, n in enumerate(sizes) if n > 0]
    left = total
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if per_weight * weights[i] > most_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = per_weight * weights[i]
            break
        for i in full:
            targets[i] = most_repeats * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def position_at(share: Column, start: Column, end: Column) -> Column:
    """Training time at which a linear density from ``start`` to ``end`` has met ``share``."""
    slope = end - start
    met = share * (start + end) / 2
    root = (F.sqrt(F.greatest(start * start + 2 * slope * met, F.lit(0.0))) - start) / slope
    return F.when(slope == 0, share).otherwise(root)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             most_repeats: int = 2, ramps: Sequence[tuple[float, float]] = RAMPS,
             seed: int = 0, tiebreak: Sequence[str] = ("size",)) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions``, one training position per use.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words). Sources in code-point order,
    a null source last, take weights and ramps in turn. A document is used while its middle
    word lies before its source's target. A source without words keeps each document once.
    Rows that share an id are ordered by ``tiebreak``, so reruns agree. Columns that are named
    like an added one are replaced.
    """
    docs = docs.drop("source_size", "target", "positions")
    spark = docs.sparkSession
    totals = docs.groupBy("source").agg(F.sum("size").alias("n")).collect()  # a row per source
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] or 0 for r in totals]
    targets = share_targets(sizes, [float(weights[i % len(weights)]) for i in range(len(totals))],
                            share * sum(sizes), most_repeats)
    facts = spark.createDataFrame(
        [(r["source"], n, float(t), *map(float, ramps[i % len(ramps)]))
         for i, (r, n, t) in enumerate(zip(totals, sizes, targets))],
        "_source string, source_size long, target double, _start double, _end double")
    ordered = add_exclusive_sums(docs.withColumn("_order", row_hash(seed, "doc_id")), "_order",
                                 ["size"], by=["source"], tiebreak=["doc_id", *tiebreak])
    known = ordered.join(facts, F.col("source").eqNullSafe(F.col("_source")))
    middle = lambda lap: lap * F.col("source_size") + F.col("_before_size") + F.col("size") / 2
    used = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), middle),
                    lambda m: m < F.col("target"))
    met = F.transform(used, lambda m: position_at(m / F.col("target"), F.col("_start"), F.col("_end")))
    once = F.array(F.lit(0.0))
    return (known.withColumn("positions", F.when(F.col("source_size") == 0, once).otherwise(met))
            .drop("_source", "_order", "_before_size", "_start", "_end"))


def mix(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus in training order: a row for each use of a document, with ``position``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; its columns are kept, but for an earlier
    ``position``. ``key`` names a column without nulls or repeats; it tells rows apart where
    ``doc_id`` does not.
    """
    docs = docs.drop("position")
    # Rows without an id are ordered by their key, so that they do not share a place.
    sized = with_words(docs).select(F.col(key).alias("_key"), F.coalesce("doc_id", key).alias("doc_id"), "source", "size")
    uses = plan_mix(sized, tiebreak=["_key"], **options).select("_key", F.explode("positions").alias("position"))
    return docs.join(uses, F.col(key) == F.col("_key")).drop("_key").orderBy("position", "doc_id", key)


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words; a null text has none."""
    return docs.withColumn("size", F.arrow_udf(count_words, "long")("text"))


def order_uses(plan: DataFrame) -> DataFrame:
    """Carry out a plan of ``plan_mix``: put all uses of all documents in training order.

    Adds ``starts``, for each use the number of words of the mix before it, in the order of
    ``positions``, and ``taken``, the document's words in the mix.
    """
    rows = store(plan.drop("starts", "taken").withColumn("_row", F.monotonically_increasing_id()))
    uses = rows.select("_row", "doc_id", "size", F.posexplode("positions").alias("_use", "position"))
    placed = add_exclusive_sums(uses, "position", ["size"], tiebreak=["doc_id", "_row", "_use"])
    of_row = placed.groupBy("_row").agg(F.sum("size").alias("taken"),
                                        F.sort_array(F.collect_list(F.struct("_use", "_before_size"))).alias("_uses"))
    return (rows.join(of_row, "_row", "left")
            .withColumns({"taken": F.coalesce("taken", F.lit(0).cast("long")),
                          "starts": F.coalesce(F.col("_uses._before_size"), F.array().cast("array<long>"))})
            .drop("_row", "_uses"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, and where they stand in it."""
    plan = plan_mix(with_words(read(spark, data_dir)).select("doc_id", "source", "size"))
    return order_uses(plan).select("doc_id", "size", "source_size", "target", "taken", "positions", "starts")

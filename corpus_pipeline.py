"""From raw documents to training shards.

Each stage takes (spark, documents, data_dir) and returns the documents it keeps; ``run``
writes the result of each stage as a table and reads it back for the next one.

Documents may have any further columns. One named ``row_key`` is dropped; those named like a column that a stage
adds (``position``; ``size``, ``text_crc32``, ``home``, ``shard``, ``slot``) are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import contamination, language, mixing, near, sharding
from tabflow.llm.tables import listing_stored, read, remove_stored, store

SHARDS = 16
#: Column that tells rows apart, since ids may be missing or repeated. The first stage adds it.
ROW = "row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised, and give each row its key.

    Where no document has a known language to learn from, only texts without a letter go.
    """
    parser = language.learn(docs)
    if parser.languages:
        marked = language.identify_languages(docs, parser)
        kept = marked.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)
    else:
        kept = docs.where(F.col("text").rlike(r"\p{L}"))
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies: five-word
    shingles, similarity of 0.8 or more. Null ids come last."""
    linked = near.link_near_copies(by_row(docs), size=5, percent=80)
    others = store(linked.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW), "component_id"))
    members = others.union(others.select("component_id", "component_id").distinct())
    placed = members.join(docs.select(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW).alias("place")), ROW)
    first = placed.groupBy("component_id").agg(F.min("place").alias("first"))
    later = placed.join(first, "component_id").where(f"{ROW} <> first.{ROW}").select(ROW)
    return docs.join(later, ROW, "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    found = contamination.find_benchmark_texts(by_row(docs), read(spark, data_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row keys as ids."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put sources in their target shares, in training order; repeated uses are repeated rows,
    each with its ``position`` in training."""
    return mixing.mix(docs, key=ROW)


def assign_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each row its shard and its place there; places follow the training order."""
    rows = sharding.with_size_and_checksum(docs).select(ROW, "doc_id", "position", "size", "text_crc32")
    placed = sharding.order_slots(store(sharding.assign_shards(rows, SHARDS)), "position", ["doc_id", ROW])
    added = [c for c in placed.columns if c not in (ROW, "doc_id", "position")]
    return docs.drop(*added).join(placed.drop("doc_id"), [ROW, "position"]).drop(ROW)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("mix", mix_sources),
    ("shards", assign_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``.

    What a stage has stored is deleted once the next stage has been written; the last
    stage's table stays.
    """
    docs, input_table = read(spark, data_dir), []
    for _, stage in STAGES:
        with listing_stored() as made:
            docs = store(stage(spark, docs, data_dir))
        *used, result = made
        remove_stored(spark, [*used, *input_table])
        input_table = [result]
    return docs

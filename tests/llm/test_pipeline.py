"""The corpus pipeline's stages on made-up documents with missing and repeated ids."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tabflow.llm.tables import store
from tabflow.session import shared_root

COLUMNS = "doc_id long, text string, source string, lang string"


def text(name: str, n: int = 30) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, text("item"))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def first_stage(spark, rows):
    return store(pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), ""))


def ids_and_words(docs):
    return sorted((r.doc_id or 0, r.text.split()[0]) for r in docs.collect())


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "some words", "s", None), (2, "123 !", "s", None), (3, None, "s", None), (None, "é", "s", None)]
    assert ids_and_words(first_stage(spark, rows)) == [(0, "é"), (1, "some")]


def test_near_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, text("a")), (5, text("a")), (5, text("a")), (5, text("b")), (None, text("c")), (None, text("c")),
            (9, text("d")), (7, text("d")), (None, text("e"))]
    docs = first_stage(spark, [(*r, "s", "xx") for r in rows])
    kept = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert ids_and_words(kept) == [(0, "c0"), (0, "e0"), (5, "a0"), (5, "b0"), (7, "d0")]


def test_benchmark_texts_with_missing_and_repeated_ids(spark, data_dir):
    rows = [(None, text("item")), (None, text("a")), (5, text("item")), (5, text("b"))]
    docs = first_stage(spark, [(*r, "s", "xx") for r in rows])
    assert ids_and_words(pipeline.drop_benchmark_texts(spark, docs, data_dir)) == [(0, "a0"), (5, "b0")]


def test_shards_follow_the_training_order(spark):
    rows = [(None if i % 5 == 0 else i // 2, text(f"t{i}x", 10), "abc"[i % 3], "xx") for i in range(300)]
    mixed = store(pipeline.mix_sources(spark, first_stage(spark, rows), ""))
    uses = {r.text: r.n for r in mixed.groupBy("text").agg(F.count("*").alias("n")).collect()}
    assert set(uses) <= {r[1] for r in rows} and set(uses.values()) == {1, 2}
    assert len({r.position for r in mixed.where("doc_id IS NULL").collect()}) > 30
    placed = pipeline.assign_to_shards(spark, mixed, "").collect()
    assert len(placed) == sum(uses.values())
    for shard in range(pipeline.SHARDS):
        own = sorted((r.slot, r.position) for r in placed if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own)))
        assert [p for _, p in own] == sorted(p for _, p in own)


def test_clashing_columns_and_used_tables(spark, data_dir, tmp_path):
    added = ["row_key", "position", "size", "text_crc32", "home", "shard", "slot"]
    rows = [(i, text(f"t{i}x", 10), "ab"[i % 2], "xx") for i in range(40)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({c: F.lit("old") for c in [*added, "url"]})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    tables = Path(f"{shared_root(spark)}/tabflow/llm".removeprefix("file:"))
    before = {p.name for p in tables.iterdir()} if tables.exists() else set()
    result = pipeline.run(spark, str(tmp_path))
    assert len({p.name for p in tables.iterdir()} - before) == 1  # only the result is left
    assert set(result.columns) == {*docs.columns} - {"row_key"}
    placed = result.collect()
    assert {r.doc_id for r in placed} <= set(range(40)) and len(placed) >= 40
    assert all(r.url == "old" and r.shard in range(pipeline.SHARDS) and r["size"] == len(r.text) + 1 for r in placed)

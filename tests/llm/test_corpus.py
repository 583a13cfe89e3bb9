"""Sharding, mixing, formatting, fingerprints, token files, benchmark search, learned models."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm import (chat, contamination, language, mixing, quality, sharding, spotsigs,
                         token_files)

from .helpers import DOCS, documents, words


def test_shards_are_full_and_gapless(spark):
    docs = spark.createDataFrame(documents(200), DOCS).withColumn("home", F.lit("x"))
    rows = sharding.assign_shards(sharding.with_size_and_checksum(docs), 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 206 and {len(s) for s in slots.values()} == {29, 30}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_new_shard_moves_few_homes():
    before, after = sharding.ring_points(16), sharding.ring_points(17)
    assert set(before) <= set(after)


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(documents(300), DOCS).withColumns({"target": F.lit("x"), "position": F.lit("x")})
    plan = mixing.plan_mix(mixing.with_words(docs)).collect()
    assert {r.doc_id: r.size for r in plan} == {d[0]: len(words(d[1])) for d in documents(300)}
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        taken = sum(r.size * len(r.positions) for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own)
        assert all(len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert mixing.mix(docs).count() == sum(len(r.positions) for r in plan)


def test_mixed_uses_follow_each_other(spark):
    docs = spark.createDataFrame(documents(300), DOCS)
    plan = mixing.plan_mix(mixing.with_words(docs))
    rows = mixing.order_uses(plan).collect()
    assert len(rows) == plan.count() and all(r.taken == r.size * len(r.positions) == r.size * len(r.starts) for r in rows)
    uses = sorted((p, r.doc_id, i, s, r.size) for r in rows for i, (p, s) in enumerate(zip(r.positions, r.starts)))
    before = 0
    for *_, start, size in uses:
        assert start == before
        before += size


def test_mix_of_repeated_ids_agrees_between_runs(spark):
    rows = [(i % 3 or None, " ".join(["w"] * (i + 1)), "s") for i in range(40)] + [(5, "same text", None)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mixing.plan_mix(mixing.with_words(d)).select("doc_id", "source", "size", "positions").collect()
                    for d in (docs, docs.repartition(7, "text")))
    assert sorted(map(repr, first)) == sorted(map(repr, again))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (sharding.assign_shards(sharding.with_size_and_checksum(docs), 4), mixing.mix(docs),
                   contamination.find_benchmark_texts(docs, bench), spotsigs.with_fingerprint(docs),
                   language.identify_languages(docs, language.learn(docs)), chat.format_conversations(turns),
                   token_files.read_documents(token_files.token_blocks(docs, model, 2))):
        assert result.count() == 0


def test_targets_are_shared_again():
    assert mixing.share_targets([10, 100, 0], [5, 1, 1], 100, 2) == [20, 80, 0]


def test_chat_reads_back(spark):
    # Made-up turns that hold the format's own control strings.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> [\INST] [\\/INST]", "", None, "plain\n<", "/s>", "[", "é</s"]
    rows = [(i % 3, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in
            done.select("conv_id", chat.parse(F.col("formatted")).alias("turns")).collect()}
    assert read == {c: [(r[2], r[3] or "") for r in rows if r[0] == c] for c in range(3)}


def test_fingerprints(spark):
    text = "the quick fox of a small wood and the old bear in the cave"
    rows = spark.createDataFrame([(text, text.upper()), (text, ""), ("", None), ("xyz", "abc")], "a string, b string")
    a, b = spotsigs.signatures(F.col("a")), spotsigs.signatures(F.col("b"))
    assert [r[0] for r in rows.select(spotsigs.likeness(a, b)).collect()] == [1.0, 0.0, 1.0, 0.0]
    assert rows.select(F.size(a)).first()[0] == 3


def test_fingerprints_without_plain_common_words(spark):
    # Made-up texts: one without common words, one with signs attached to its words.
    rare = [f"word{i}" for i in range(40)]
    rows = spark.createDataFrame([
        (" ".join(rare), " ".join([*rare[:20], "changed", *rare[21:]])),
        ("see the&&& quick, fox -- of (small) woods!", "see the quick fox of small woods"),
        ("!!!", "???"), ("one", "One.")], "a string, b string")
    a, b = spotsigs.signatures(F.col("a")), spotsigs.signatures(F.col("b"))
    assert [r[0] for r in rows.select(spotsigs.likeness(a, b)).collect()] == [37 / 41, 1.0, 0.0, 1.0]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_files.unpack(packed, width, 313, 200) == ids[313:513]).all()


@pytest.mark.parametrize("model, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_match_the_tokenizer(spark, sf01, model, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    tokenizer = Tokenizer.from_file(path)
    odd = ["İstanbul naïve don't <|endoftext|> ΑΣ", "x<|ENDOFTEXT|>Y|Z", "it's 'tis 12.5% (I'LL) a\u0301é1b", "..'s\u200b»ok«\u00a0A"]
    rows = documents() + [(10_000 + i, t, None, None, None, None) for i, t in enumerate(odd)]
    real = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").limit(300).collect()
    rows += [(20_000 + r.doc_id, r.text, None, None, None, None) for r in sorted(real)]
    assert token_files.WordCodes(tokenizer).by_word == by_word
    read = token_files.read_documents(token_files.token_blocks(spark.createDataFrame(rows, DOCS), path, 2))
    found, start = {r.doc_id: r for r in read.collect()}, 0
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        r = found[doc]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_benchmark_text_in_another_order(spark):
    item = [f"item{i}" for i in range(30)]
    moved = " ".join(item[15:] + ["between"] + item[:15]).upper()
    docs = [(1, f"before, {moved}. after"), (2, " ".join(item[:15])), (3, None), (4, "short"), (5, "a short, text")]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, ""), (9, "Short text!"), (10, None)], "item_id long, text string")
    found = contamination.find_benchmark_texts(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(1, 7, 1.0), (5, 9, 1.0)]


def test_short_benchmark_texts_leave_longer_documents_alone(spark):
    docs = [(i, f"the answer number {i} is in a longer text") for i in range(20)] + [(50, "Answer!"), (51, None)]
    bench = spark.createDataFrame([(1, "answer"), (2, "the answer")], "item_id long, text string")
    found = contamination.find_benchmark_texts(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(50, 1)]


def test_phrases_match_a_plain_search():
    sample = "abracadabra banana cabana"
    parser = language.Parser({"x": sample})
    text, phrases, at = "banabracana", 1, 0
    for end in range(1, len(text) + 1):
        if text[at:end] not in sample:
            phrases, at = phrases + 1, end - 1
    assert parser.phrases([text, ""])[:, 0].tolist() == [phrases, 0]


def test_languages_are_learned_one_after_the_other():
    # Texts of random letters, made up for this test.
    draw, peaks = random.Random(1), []
    for n in (1, 8):
        samples = {f"l{i}": "".join(draw.choices("abcdefgh ", k=3000)) for i in range(n)}
        tracemalloc.start()
        language.Parser(samples)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 4.5 * peaks[0]


def test_language_held_out_accuracy(spark, sf01):
    rows = language.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    rows = language.identify_languages(docs, language.learn(docs)).collect()
    assert {r.lang_pred for r in rows if not words(r.text)} == {"und"}
    assert {r.lang_pred for r in rows if words(r.text)} == {"xx"} and rows[0]["size"] == "kept"


def test_languages_with_a_very_long_text_are_learned(spark):
    short = [(i, f"word{i} " * 10, "ab"[i % 2]) for i in range(100)]
    books = [(1000 + i, "long story " * 50_000, "abc"[i % 3]) for i in range(3)]
    parser = language.learn(spark.createDataFrame(short + books, "doc_id long, text string, lang string"), 300)
    assert parser.languages == ["a", "b", "c"]
    assert all(n > 300 for n in np.diff([*parser.starts, len(parser.ways)]))


def test_quality_held_out(spark, sf01):
    rows = quality.document_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    held = rows.where("held_out AND quality IS NOT NULL").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.93


def test_quality_without_labels(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    none = spark.createDataFrame([], "doc_id long, quality long")
    assert quality.learn_quality(docs, none).weights == {}

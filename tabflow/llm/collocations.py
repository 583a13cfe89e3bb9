"""Phrases whose words belong together, per language, by best-first branch and bound.

A phrase grows word by word. It cannot occur more often than its beginning, which bounds the
score of everything that begins with it; only the most promising beginnings are grown. Where
fewer phrases than wanted survive above the bound so far, it is lowered, until the last wanted
phrase of every language is settled.

Tasks read whole texts and count phrases as 64-bit hashes of their words. Filters of bounded
size tell them which phrases are worth counting; what a filter lets through by mistake is
counted like any other phrase, so counts are exact whatever the filter's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.tables import read, store
from tabflow.llm.words import Words, mix, pieces, span_hashes, split_words, utf8

BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
LONGEST = 4
LEAST, TOP, COVERED = 30, 2000, 80
UNKNOWN = "und"
#: A phrase is stored as the hashes of its words, one after the other.
WORD = 8
PIECE_BYTES = 2 << 20
FILTER_BITS = 1 << 29
COUNTS = "lang string, phrase binary, words string, n long"


class Filter:
    """Which 64-bit hashes may be in a set: never wrong about a member, rarely about others."""

    def __init__(self, phrases: DataFrame) -> None:
        size = 64
        while size < min(16 * phrases.count(), FILTER_BITS):
            size *= 2
        self.mask = np.uint64(size - 1)

        def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length in range(1, LONGEST + 1):
                    same = [p for p in batch["phrase"].to_pylist() if len(p) == length * WORD]
                    words = np.frombuffer(b"".join(same), np.uint64)
                    first = np.arange(0, len(words), length)
                    at = np.concatenate(self.places(span_hashes(words, first, first + length)))
                    bits = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bits)], names=["at", "bits"])
        filled = (phrases.select("phrase").mapInArrow(mark, "at long, bits long")
                  .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
        self.bits = np.zeros(size // 64, np.int64)
        self.bits[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & self.mask, (hashes >> np.uint64(32)) & self.mask

    def has(self, hashes: np.ndarray) -> np.ndarray:
        hit = np.ones(len(hashes), bool)
        for at in self.places(hashes):
            hit &= (self.bits.view(np.uint64)[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return hit


def occurrences(docs: DataFrame, choose: Callable[[np.ndarray, np.ndarray], Iterable[tuple[int, np.ndarray]]],
                named: bool = False) -> DataFrame:
    """Count the phrases that ``choose`` picks among the words of whole texts.

    ``choose`` gets the words' hashes and whether each word and the next one stand together,
    and gives a length and the places where chosen phrases of that length begin. With
    ``named``, phrases are single words and come with their text.
    """
    def read_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=PIECE_BYTES):
            text = split_words(piece["text"], BREAKS + BLANKS, lower=True)
            raw, _ = utf8(piece["text"])
            row = np.repeat(np.arange(piece.num_rows), np.diff(text.first))
            part = np.cumsum(np.isin(raw, list(BREAKS)), dtype=np.int32)[text.starts] + row if len(row) else row
            lang = piece["lang"].dictionary_encode()
            code = lang.indices.to_numpy(zero_copy_only=False)[row]
            for length, at in choose(text.hashes, part[1:] == part[:-1]):
                keys = span_hashes(text.hashes, at, at + length) ^ mix(code[at] + 1)
                _, first, times = np.unique(keys, return_index=True, return_counts=True)
                at = at[first]
                words = text.hashes[at[:, None] + np.arange(length)]
                phrase = pa.Array.from_buffers(pa.binary(), len(at), [
                    None, pa.py_buffer(np.arange(len(at) + 1, dtype=np.int32) * length * WORD), pa.py_buffer(words.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(code[at])), phrase,
                     spelled(raw, text, at) if named else pa.nulls(len(at), pa.string()), pa.array(times)],
                    names=["lang", "phrase", "words", "n"])
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    # Tasks have counted already, and most phrases are rare: they are dealt out before they are
    # added up, which needs far less memory than another table of all phrases in every task.
    return (texts.mapInArrow(read_texts, COUNTS).repartition("phrase")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))


def spelled(raw: np.ndarray, text: Words, at: np.ndarray) -> pa.Array:
    data = raw.tobytes()
    return pa.array([data[i:j].lower() for i, j in zip(text.starts[at], text.ends[at])], pa.binary()).cast(pa.string())


def count_pairs(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Count two-word phrases of frequent words."""
    known = Filter(words)

    def choose(hashes: np.ndarray, together: np.ndarray):
        at = np.arange(len(hashes))
        often = known.has(span_hashes(hashes, at, at + 1))
        yield 2, np.flatnonzero(together & often[:-1] & often[1:])
    return occurrences(docs, choose)


def runs(together: np.ndarray, pairs: np.ndarray, length: int) -> np.ndarray:
    """Places of phrases of ``length`` words all of whose neighbours are marked in ``pairs``."""
    every = pairs[:len(pairs) - length + 2].copy() if len(pairs) > length - 2 else np.zeros(0, bool)
    for k in range(1, length - 1):
        every &= pairs[k:k + len(every)]
    return every


def count_grown(docs: DataFrame, pairs: DataFrame, grown: DataFrame) -> DataFrame:
    """Count phrases of three and four words that hold a pair of ``grown`` and only frequent pairs.

    Whether a phrase is counted depends on its words alone, so its count is complete.
    """
    often, wanted = Filter(pairs), Filter(grown)

    def choose(hashes: np.ndarray, together: np.ndarray):
        at = np.flatnonzero(together)
        keys = span_hashes(hashes, at, at + 2)
        frequent, promising = np.zeros(len(together), bool), np.zeros(len(together), bool)
        frequent[at], promising[at] = often.has(keys), wanted.has(keys)
        for length in range(3, LONGEST + 1):
            whole = runs(together, frequent, length)
            yield length, np.flatnonzero(whole & ~runs(together, ~promising, length))
    return occurrences(docs, choose)


def count_listed(docs: DataFrame, pairs: DataFrame, listed: DataFrame) -> DataFrame:
    """Count three-word phrases of a given list."""
    often, wanted = Filter(pairs), Filter(listed)

    def choose(hashes: np.ndarray, together: np.ndarray):
        at = np.flatnonzero(together)
        frequent = np.zeros(len(together), bool)
        frequent[at] = often.has(span_hashes(hashes, at, at + 2))
        at = np.flatnonzero(runs(together, frequent, 3))
        yield 3, at[wanted.has(span_hashes(hashes, at, at + 3))]
    return occurrences(docs, choose).join(listed, ["lang", "phrase"], "left_semi")


def n_words(phrase: str) -> str:
    return f"octet_length({phrase}) div {WORD}"


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Add the lowest-scoring cut of each phrase: ``score``, ``l`` and ``r``.

    A part that is not in ``known`` counts as often as the phrase, the least it can, so the
    score is never too low.
    """
    cut = (phrases.selectExpr("lang", "phrase", "n AS a", f"explode(sequence(1L, {n_words('phrase')} - 1)) AS k")
           .selectExpr("*", f"substring(phrase, 1, int(k * {WORD})) AS head", f"substring(phrase, int(k * {WORD} + 1)) AS tail"))
    parts = known.select("lang", "phrase", "n")
    for part, count in (("head", "l"), ("tail", "r")):
        cut = cut.join(parts.withColumnsRenamed({"phrase": part, "n": count}), ["lang", part], "left")
    return (cut.selectExpr("lang", "phrase", "a", "k", "coalesce(l, a) AS l", "coalesce(r, a) AS r")
            .selectExpr("lang", "phrase", "a", "struct(2000000 * decimal(a) div (decimal(l) + decimal(r)) AS score, k, l, r) AS cut")
            .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
            .selectExpr("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))


def bars(pairs: DataFrame, wanted: int) -> DataFrame:
    """(lang, bar): a score that about ``wanted`` pairs of the language reach; 0 where there are fewer."""
    bins = pairs.groupBy("lang", F.expr("score div 1000").alias("bin")).count()
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("bin")))
    reached = bins.withColumn("above", above).groupBy("lang").agg(F.max(F.when(F.col("above") >= wanted, F.col("bin"))).alias("bin"))
    return reached.select("lang", (F.coalesce("bin", F.lit(0)) * 1000).alias("bar"))


def uncovered(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer phrase holds in ``percent`` of their occurrences or more."""
    inside = (longer.selectExpr("lang", "phrase AS outer", "n", f"explode(sequence(2L, {n_words('phrase')} - 1)) AS size")
              .selectExpr("*", f"explode(sequence(0L, {n_words('outer')} - size)) AS start")
              .groupBy("lang", F.expr(f"substring(outer, int(start * {WORD} + 1), int(size * {WORD}))").alias("phrase"))
              .agg(F.max("n").alias("within")))
    return phrases.join(inside, ["lang", "phrase"], "left").where(
        f"within IS NULL OR 100 * decimal(within) < {percent} * decimal(a)").drop("within")


def settled_phrases(docs: DataFrame, words: DataFrame, least: int, top: int, covered: int) -> DataFrame:
    """Per language at least its ``top`` best phrases, or all where there are fewer."""
    pairs = store(count_pairs(docs, words).where(F.col("n") >= least))
    known = words.unionByName(pairs).select("lang", "phrase", "n")
    waiting, found, wanted = store(scored(pairs, known)), [], 2 * top
    while not waiting.isEmpty():
        bar = store(bars(waiting, wanted))
        near = waiting.join(bar, "lang")
        # Whatever begins with a pair occurs no more often than it, and its first word at least l times.
        grown = store(count_grown(docs, pairs, near.where("2000000 * decimal(a) div (decimal(l) + decimal(a)) >= bar"))
                      .where(F.col("n") >= least))
        maybe = store(scored(grown, known.unionByName(grown.select(known.columns))).join(bar, "lang").where("score >= bar"))
        ends = (maybe.where(f"{n_words('phrase')} = {LONGEST}")
                .selectExpr("lang", f"substring(phrase, {WORD + 1}) AS phrase").distinct())
        unknown = store(ends.join(grown, ["lang", "phrase"], "left_anti"))
        if not unknown.isEmpty():
            counts = known.unionByName(grown.select(known.columns)).unionByName(
                store(count_listed(docs, pairs, unknown)).select(known.columns))
            maybe = scored(maybe.withColumnRenamed("a", "n"), counts).join(bar, "lang").where("score >= bar")
        kept = store(uncovered(near.where("score >= bar").unionByName(maybe), grown, covered))
        enough = store(bar.join(kept.groupBy("lang").count(), "lang", "left").where(f"bar = 0 OR count >= {top}").select("lang"))
        found.append(kept.join(enough, "lang", "left_semi"))
        waiting, wanted = store(waiting.join(enough, "lang", "left_anti")), 4 * wanted
    return reduce(DataFrame.unionByName, found) if found else scored(pairs, known).withColumn("bar", F.lit(0))


def best(phrases: DataFrame, top: int) -> DataFrame:
    """Rank phrases per language and keep the first ``top``; parts are ranked before the whole."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for by in (["lang", part], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(f"rank <= {top}")
    return phrases


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of two to four words per language: (lang, rank, phrase, a, l, r, n, score).

    A-Z count as a-z; phrases do not cross punctuation or line breaks. A phrase needs
    ``least`` occurrences ``a``; ``l`` and ``r`` are those of the parts at the cut with the
    lowest score. Phrases that a longer one holds ``covered`` percent of the time are left out.
    ``n`` is the number of words in the language. Null languages count as ``und``, null texts
    as empty; repeated rows count each time. An empty table gives an empty result. Input
    columns other than ``lang`` and ``text`` are ignored.
    """
    counted = store(occurrences(docs, lambda hashes, _: [(1, np.arange(len(hashes)))], named=True))
    words = counted.where(F.col("n") >= least)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    found = settled_phrases(docs, words, least, top, covered)
    spelled_out = (found.selectExpr("*", f"posexplode(sequence(0L, {n_words('phrase')} - 1)) AS (at, start)")
                   .withColumn("word", F.expr(f"substring(phrase, int(start * {WORD} + 1), {WORD})"))
                   .join(words.selectExpr("lang", "phrase AS word", "words"), ["lang", "word"])
                   .groupBy("lang", F.col("phrase").alias("id"), "a", "l", "r", "score")
                   .agg(F.array_sort(F.collect_list(F.struct("at", "words"))).alias("words"))
                   .withColumn("phrase", F.concat_ws(" ", "words.words")))
    return best(spelled_out, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return mine_phrases(read(spark, data_dir))

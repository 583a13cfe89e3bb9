"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of some labelled text. A new
text is cut, from left to right, into the longest phrases that the automaton knows; the
fewer phrases per character, the closer the language. The language that needs fewest wins.

The automata are merged into one transition table over a small alphabet. Texts are cut
into stretches that are parsed side by side, a character at a time, for all languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.hashing import row_hash
from tabflow.llm.tables import read
from tabflow.llm.words import pieces

#: Labelled characters learned per language: a sample of whole texts, the last one cut off.
LEARNED_CHARS = 40_000
#: Letters told apart; rarer ones share a symbol. Symbol 0 stands for all that is no letter.
SYMBOLS = 64
STRETCH = 1024
UNKNOWN = "und"


def suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """Per state the next state by symbol, for all substrings; state 0 starts."""
    ways: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new, p = len(ways), last
        ways.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in ways[p]:
            ways[p][c] = new
            p = link[p]
        if p >= 0:
            q = ways[p][c]
            if length[q] != length[p] + 1:
                clone = len(ways)
                ways.append(dict(ways[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = clone
                while p >= 0 and ways[p].get(c) == q:
                    ways[p][c] = clone
                    p = link[p]
                q = clone
            link[new] = q
        last = new
    return ways


class Ways:
    """Transitions of an automaton. Nearly all states have one way on; only the others get a row."""

    def __init__(self, ways: list[dict[int, int]]):
        self.symbol, self.after = np.full(len(ways), 255, np.uint8), np.full(len(ways), -1, np.int32)
        self.row, rows = np.zeros(len(ways), np.int32), [np.full(SYMBOLS, -1, np.int32)]
        for state, out in enumerate(ways):
            if len(out) == 1:
                self.symbol[state], self.after[state] = next(iter(out.items()))
            elif out:
                self.row[state] = len(rows)
                rows.append(np.full(SYMBOLS, -1, np.int32))
                rows[-1][list(out)] = list(out.values())
        self.rows = np.concatenate(rows)

    @classmethod
    def joined(cls, parts: Iterable[Ways]) -> tuple[Ways, np.ndarray]:
        """All automata in one, and the state in which each starts.

        Each is packed before the next one is built, as unpacked states take many times the memory.
        """
        whole, starts, n, n_rows, columns = cls([]), [], 0, 1, []
        for part in parts:
            starts.append(n)
            columns.append((part.symbol, np.where(part.after < 0, -1, part.after + n), np.where(part.row > 0, part.row + n_rows - 1, 0),
                            np.where(part.rows < 0, -1, part.rows + n)[SYMBOLS:]))
            n, n_rows = n + len(part), n_rows + len(part.rows) // SYMBOLS - 1
        if columns:
            symbol, after, row, rows = zip(*columns)
            whole.symbol, whole.after, whole.row = (np.concatenate(c) for c in (symbol, after, row))
            whole.rows = np.concatenate([whole.rows, *rows])
        return whole, np.array(starts, np.int32)

    def __len__(self) -> int:
        return len(self.row)

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Next states, -1 where there is no way."""
        return np.where(self.symbol[states] == symbols, self.after[states], self.rows[self.row[states] * SYMBOLS + symbols])


def learn_alphabet(texts: Iterable[str]) -> np.ndarray:
    """Symbol of every character below 65536; upper and lower case share one."""
    points = np.frombuffer("".join(texts).lower().encode("utf-32-le"), np.uint32)
    seen, times = np.unique(points[points < 65536], return_counts=True)
    letters = [chr(x) for x in seen[np.argsort(-times, kind="stable")] if chr(x).isalpha()]
    symbol = {c: min(i, SYMBOLS - 2) + 1 for i, c in enumerate(letters)}
    known = (chr(x).lower()[:1] if chr(x).isalpha() else "" for x in range(65536))
    return np.array([symbol.get(c, SYMBOLS - 1) if c else 0 for c in known], np.uint8)


class Parser:
    """Counts each text's phrases by language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.symbols = learn_alphabet(samples.values())
        self.ways, self.starts = Ways.joined(Ways(suffix_automaton(self.encode(samples[name]).tolist())) for name in self.languages)

    def encode(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        return self.symbols[np.minimum(points, 65535)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text (row) and language (column), whole texts."""
        sizes = np.array([len(t) for t in texts])
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), stretches)
        grid = np.full((len(owner), STRETCH), 255, np.uint8)  # 255: past the end
        inside = np.arange(STRETCH) < (np.repeat(sizes, stretches) - STRETCH * (
            np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)))[:, None]
        grid[inside] = self.encode("".join(texts))
        order = np.argsort(-inside.sum(1), kind="stable")  # the longest first, so short ones drop out
        grid, alive = np.ascontiguousarray(grid[order].T), inside.sum(0)
        counts = np.zeros((len(self.starts), len(owner)), np.int32)
        states = np.repeat(self.starts[:, None], len(owner), 1)
        for step, n in enumerate(alive):
            if not n:
                break
            c = grid[step, :n].astype(np.int32)
            now = self.ways.follow(states[:, :n], c)
            stuck = now < 0
            again = self.ways.follow(self.starts[:, None], c)
            states[:, :n] = np.where(stuck, np.where(again < 0, self.starts[:, None], again), now)
            counts[:, :n] += stuck
        counts += 1  # the phrase that the stretch ends in
        return np.stack([np.bincount(owner[order], weights=x, minlength=len(texts)) for x in counts], 1)


def learn(docs: DataFrame, chars: int = LEARNED_CHARS) -> Parser:
    """Fit on ``chars`` characters for each non-null ``lang``, or on all it has if fewer.

    Texts are taken whole in the order of a hash until the characters are reached; the last
    one is cut off. Equal texts with one id count once.
    """
    labelled = (docs.where("lang IS NOT NULL AND text IS NOT NULL")
                .withColumn("_order", row_hash("language", "doc_id", F.xxhash64("text"))))
    # Totals by binary digits of the hash: each digit more doubles the texts in reach.
    totals = (labelled.select("lang", "_order", F.least(F.length("text"), F.lit(chars)).alias("n")).distinct()
              .groupBy("lang", F.length(F.bin("_order")).alias("digits")).agg(F.sum("n").alias("n")).collect())
    taken, ends = Counter(), {}
    for lang, digits, n in sorted(totals):
        if taken[lang] < chars:
            ends[lang] = 1 << digits
        taken[lang] += n
    if not ends:
        return Parser({})
    chosen = [(F.col("lang") == lang) & (F.col("_order") < end) for lang, end in ends.items()]
    picked = (labelled.where(reduce(Column.__or__, chosen))
              .select("lang", "_order", F.substring("text", 1, chars).alias("text")).distinct().toPandas())
    picked = picked.sort_values(["lang", "_order", "text"])
    return Parser({lang: "\n".join(rows)[:chars] for lang, rows in picked.groupby("lang")["text"]})


def identify_languages(docs: DataFrame, parser: Parser) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``text`` alone; other columns are kept.

    ``score`` is the winner's share when languages are weighed by how few phrases they need
    (a fixed power of the ratio). A text that is null or has no letter gets ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)  # languages x learned characters
    schema = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in pieces(batches):
            texts = [t or "" for t in piece["text"].to_pylist()]
            silent = np.array([not any(map(str.isalpha, t)) for t in texts], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model.languages and not silent.all():
                counts = np.maximum(model.phrases(texts), 1)
                weight = (counts.min(1, keepdims=True) / counts) ** 8
                names = np.array(model.languages, object)[counts.argmin(1)]
                scores = weight.max(1) / weight.sum(1)
            names, scores = np.where(silent, UNKNOWN, names), np.where(silent, 0.0, scores)
            kept = [piece[f.name] for f in schema.fields[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)], names=schema.names)
    return docs.drop("lang_pred", "score").mapInArrow(predict, schema)


def held_out() -> Column:
    """One document in five, by checksum of its id; never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents that are not held out."""
    docs = read(spark, data_dir)
    parser = learn(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), parser).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

"""Finding benchmark texts in documents by greedy string tiling.

Documents and benchmark items that share five words in a row are compared: the longest
common run of words not yet marked is marked in both, again and again, down to runs of
five words. The share of an item's words that end up marked is its coverage. Tiles may lie
in any order, so a passage whose sentences were moved around is found as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.tables import read, text_bytes
from tabflow.llm.words import Words, pieces, split_words

TILE = 5
COVERAGE = 0.8
#: Benchmark text compared in one pass over the documents.
BLOCK_BYTES = 16 << 20
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def tile(here: np.ndarray, there: np.ndarray, size: int) -> int:
    """Words of an item that greedy tiles cover.

    ``here`` and ``there`` are places in the item and in the document where the same
    ``size`` words start.
    """
    covered = 0
    order = np.lexsort((here, there - here))
    here, there = here[order], there[order]
    while len(here):
        breaks = np.flatnonzero((np.diff(here) != 1) | (np.diff(there) != 1)) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(here))
        best = int(np.argmax(ends - starts))
        length = ends[best] - starts[best] + size - 1
        covered += length
        i, j = here[starts[best]], there[starts[best]]
        free = ((here + size <= i) | (here >= i + length)) & ((there + size <= j) | (there >= j + length))
        here, there = here[free], there[free]
    return int(covered)


def finder(items: pa.Table, size: int, coverage: float):
    """Search documents for the items of one block; shorter items must occur whole."""
    words = split_words(items["text"], SEPARATORS, lower=True)
    ids, lengths = items["item_id"].to_numpy(), np.diff(words.first)
    seeds = {}
    for n in sorted({min(int(x), size) for x in lengths if x}):
        at, hashes = words.windows(n)
        item = np.searchsorted(words.first, at, "right") - 1
        use = np.minimum(lengths[item], size) == n
        order = np.argsort(hashes[use])
        seeds[n] = hashes[use][order], item[use][order], (at - words.first[item])[use][order]

    def matches(text: Words, n: int) -> tuple[np.ndarray, ...]:
        """(document row, item, place in the item, place in the column) of every shared seed."""
        keys, item, place = seeds[n]
        maybe = np.zeros(1 << 20, bool)
        maybe[keys & np.uint64((1 << 20) - 1)] = True
        at, hashes = text.windows(n)
        hit = maybe[hashes & np.uint64((1 << 20) - 1)]
        at, hashes = at[hit], hashes[hit]
        low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
        times = high - low
        each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        there = np.repeat(at, times)
        return np.searchsorted(text.first, there, "right") - 1, item[each], place[each], there

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text = split_words(piece["text"], SEPARATORS, lower=True)
            sizes = np.diff(text.first)
            rows, found, shares = [], [], []
            for n in seeds:
                row, item, here, there = matches(text, n)
                order = np.lexsort((item, row))
                row, item, here, there = (x[order] for x in (row, item, here, there))
                cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1
                for i, j in zip([0, *cuts], [*cuts, len(row)]):
                    # A few common words say nothing in a longer text.
                    if j > i and (n == size or sizes[row[i]] <= 2 * n) and (j - i) * n >= coverage * lengths[item[i]]:
                        share = tile(here[i:j], there[i:j], n) / lengths[item[i]]
                        if share >= coverage:
                            rows.append(row[i])
                            found.append(ids[item[i]])
                            shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"].take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()),
                 pa.array(shares, pa.float64())], names=["doc_id", "item_id", "coverage"])
    return find


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, size: int = TILE,
                         coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) where a document holds at least ``coverage`` of an item.

    The case of A-Z and ASCII punctuation are ignored. An item of fewer than ``size`` words is
    found only in texts of at most twice its length. Items without words, null texts and empty
    tables match nothing. The benchmark is cut into blocks of bounded size, each compared with all
    documents.
    """
    n_blocks = max(1, math.ceil(text_bytes(benchmark) / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    found = [docs.select("doc_id", "text").mapInArrow(
        finder(benchmark.where(block == b).select(F.coalesce("item_id", F.lit(-1)).alias("item_id"), "text").toArrow(), size, coverage),
        "doc_id long, item_id long, coverage double") for b in range(n_blocks)]
    return reduce(DataFrame.union, found)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark text, with the text's id and coverage."""
    return find_benchmark_texts(read(spark, data_dir), read(spark, data_dir, "benchmark"))

"""Removing word sequences that an earlier document already has.

Every ``size`` consecutive words are an edge of a de Bruijn graph. Edges that occur in
several places are found by hash; where neighbouring edges of a text also lie side by side
at their source, the path between them does not branch and is compacted to one row with
its coordinates in both texts. Each compacted path is verified against the source text
before its words are removed.

Documents are cut into ranges by id, so that "an earlier document" is one in a lower range
or an earlier one of the same range. A range sends each distinct edge once, however many
of its documents share it, and edges are dealt by hash, so no repeated passage gathers in
one task. Edges travel as packed arrays.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.tables import read, text_bytes, with_id_range
from tabflow.llm.words import Words, from_planes, planes, span_hashes, split_words, utf8

WINDOW = 13
RANGE_BYTES = 8 << 20
BUCKET_EDGES = 2 << 20
#: Bits beyond log2 of the number of edges that keep a chance match of two edges rare.
SPARE_BITS = 30

EDGES = "bucket int, _range int, edges binary, places binary"
REPEATS = "_range int, places binary, source_range binary, source_places binary"
PATHS = "_range int, start long, length long, source_range int, source_start long"
CHECKS = "_range int, start long, length long, print long"
KEPT = "doc_id long, text string, n_words long, n_removed long"


def _in_order(docs: pa.Table) -> pa.Table:
    """Documents by id, null ids last; rows with equal ids by text, so every pass agrees."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _distinct(docs: pa.Table, size: int, shift: int) -> tuple[pa.Table, Words, np.ndarray, np.ndarray]:
    docs = _in_order(docs)
    words = split_words(docs["text"])
    at, edges = words.windows(size)
    return docs, words, at, edges >> np.uint64(shift)


def edge_packer(size: int, shift: int, n_buckets: int):
    """The distinct edges of one range with their first places, a row for each hash bucket."""
    cuts = np.array([(i << (64 - shift)) // n_buckets for i in range(n_buckets)], np.uint64)

    def pack(docs: pa.Table) -> pa.Table:
        number = docs["_range"][0].as_py()
        _, _, at, edges = _distinct(docs.select(["doc_id", "text"]), size, shift)
        edges, first = np.unique(edges, return_index=True)
        places = at[first].astype(np.uint32)
        ends = [*np.searchsorted(edges, cuts), len(edges)]
        rows = [(b, number, planes(np.diff(edges[i:j], prepend=np.uint64(0))), planes(places[i:j]))
                for b, (i, j) in enumerate(zip(ends, ends[1:])) if j > i]
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in
                         enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                        names=["bucket", "_range", "edges", "places"])
    return pack


def find_repeats(packed: pa.Table) -> pa.Table:
    """For one bucket: every range's edges that a lower range has, with the lowest's place."""
    packed = packed.sort_by("_range")
    ranges = packed["_range"].to_numpy()
    lists = [np.cumsum(from_planes(x.as_py(), np.uint64), dtype=np.uint64) for x in packed["edges"]]
    places = np.concatenate([from_planes(x.as_py(), np.uint32) for x in packed["places"]])
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    edges = np.concatenate(lists)
    order = np.argsort(edges, kind="stable")
    edges = edges[order]
    leads = np.ones(len(edges), bool)
    leads[1:] = edges[1:] != edges[:-1]
    source = order[np.maximum.accumulate(np.where(leads, np.arange(len(edges)), 0))]
    later, source = order[~leads], source[~leads]
    by_range = np.argsort(later, kind="stable")
    later, source = later[by_range], source[by_range]
    ends = np.searchsorted(owner[later], np.arange(len(lists) + 1))
    rows = [(int(ranges[k]), planes(places[later[i:j]]),
             planes(ranges[owner[source[i:j]]].astype(np.int32)), planes(places[source[i:j]]))
            for k, (i, j) in enumerate(zip(ends, ends[1:])) if j > i]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in
                     enumerate((pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    names=["_range", "places", "source_range", "source_places"])


def path_compactor(size: int):
    """Join the repeated edges of one range into paths that do not branch."""
    def compact(repeats: pa.Table) -> pa.Table:
        read_all = lambda name, kind: np.concatenate([from_planes(x.as_py(), kind) for x in repeats[name]])
        at = read_all("places", np.uint32).astype(np.int64)
        order = np.argsort(at)
        at = at[order]
        home = read_all("source_range", np.int32)[order]
        there = read_all("source_places", np.uint32).astype(np.int64)[order]
        breaks = np.ones(len(at), bool)
        breaks[1:] = (np.diff(at) != 1) | (np.diff(there) != 1) | (np.diff(home) != 0)
        heads = np.flatnonzero(breaks)
        edges = np.diff(np.append(heads, len(at)))
        number = repeats["_range"][0].as_py()
        return pa.table({"_range": pa.array(np.full(len(heads), number, np.int32)), "start": at[heads],
                         "length": edges + size - 1, "source_range": home[heads],
                         "source_start": there[heads]})
    return compact


def _prints(docs: pa.Table, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of word spans of a range, independent of the hashes that found them."""
    words = split_words(docs["text"], seed=1)
    return span_hashes(words.hashes, starts, starts + lengths).view(np.int64)


def print_sources(docs: pa.Table, paths: pa.Table) -> pa.Table:
    """Hash each path's words where they first occur."""
    paths = paths.select(["_range", "start", "length", "source_start"])
    found = np.zeros(0, np.int64)
    if len(paths):
        found = _prints(_in_order(docs), paths["source_start"].to_numpy(), paths["length"].to_numpy())
    return paths.drop_columns("source_start").append_column("print", pa.array(found))


def repeat_remover(size: int, shift: int):
    """Drop the words of verified paths, and of edges that an earlier document of the range has."""
    def remove(docs: pa.Table, checks: pa.Table) -> pa.Table:
        docs, words, at, edges = _distinct(docs.select(["doc_id", "text"]), size, shift)
        in_path = np.zeros(len(words.hashes) + 1, np.int32)
        if len(checks):
            start, length = checks["start"].to_numpy(), checks["length"].to_numpy()
            right = _prints(docs, start, length) == checks["print"].to_numpy()
            np.add.at(in_path, start[right], 1)
            np.add.at(in_path, start[right] + length[right] - size + 1, -1)
        _, first, group = np.unique(edges, return_index=True, return_inverse=True)
        ids = docs["doc_id"].combine_chunks()
        ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        owner = np.repeat(np.arange(len(ids)), np.diff(words.first))[at]
        lead = at[first[group]]
        repeated = (np.cumsum(in_path)[lead] > 0) | (ids[owner[first[group]]] < ids[owner])
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        cover[:-1] += np.bincount(at[repeated], minlength=len(words.hashes)).astype(np.int32)
        np.subtract.at(cover, at[repeated] + size, 1)
        keep = np.cumsum(cover)[:-1] == 0
        removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first])
        return pa.table({"doc_id": docs["doc_id"], "text": join_words(docs["text"], words, keep),
                         "n_words": np.diff(words.first), "n_removed": removed})
    return remove


def join_words(texts: pa.ChunkedArray, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    raw, _ = utf8(texts)
    raw = np.append(raw, np.uint8(32))
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    spaced = np.zeros(len(starts), bool)
    spaced[:-1] = row[1:] == row[:-1]
    raw[ends[spaced]] = 32
    flips = np.zeros(len(raw) + 1, np.int8)
    np.add.at(flips, starts, 1)
    np.add.at(flips, ends + spaced, -1)
    data = raw[np.cumsum(flips[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(row, weights=ends - starts + spaced, minlength=len(words.first) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def remove_repeated_spans(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each document's text without words covered by ``size`` words that an earlier one has.

    ``docs`` needs ``doc_id`` (long) and ``text``. Windows are judged on the input texts. A
    document never loses words to itself or to a row with the same id; null ids come last;
    a null text is empty. Returns ``doc_id``, the kept ``text`` (words joined by one space),
    ``n_words`` and ``n_removed``.
    """
    volume = text_bytes(docs)
    n_ranges = max(1, math.ceil(volume / RANGE_BYTES))
    most_edges = max(2, volume // 2)
    shift = max(0, 64 - SPARE_BITS - math.ceil(math.log2(most_edges)))
    n_buckets = max(1, math.ceil(volume / 6 / BUCKET_EDGES))
    dealt = with_id_range(docs.select("doc_id", "text"), n_ranges).repartition(n_ranges, "_range")
    texts = dealt.groupBy("_range")
    edges = texts.applyInArrow(edge_packer(size, shift, n_buckets), EDGES)
    repeats = edges.groupBy("bucket").applyInArrow(find_repeats, REPEATS)
    paths = repeats.groupBy("_range").applyInArrow(path_compactor(size), PATHS)
    checks = texts.cogroup(paths.groupBy("source_range")).applyInArrow(print_sources, CHECKS)
    return texts.cogroup(checks.groupBy("_range")).applyInArrow(repeat_remover(size, shift), KEPT)


def remove_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what stays."""
    kept = remove_repeated_spans(read(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Exact n-gram Jaccard join: which documents are linked by near copies.

Equal shingle sets are joined first, so only different sets are compared. Then links are
found in two steps that share one exact comparison of whole shingle sets:

1. Sets with an equal minimum hash are compared with one leader each. This connects most
   near copies, large groups included, with work in proportion to their number.
2. Two sets as similar as asked share a shingle among the first few in any fixed order.
   Sets that share one and are not connected yet meet in a signature tree, which drops
   pairs that cannot be similar enough. The rest is compared. No link between two groups is lost.

Shingles found in a noticeable share of all documents come last in the order of step 2, so
common lines bring no strangers together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.components import components
from tabflow.llm.signature_tree import bitmap, build, candidates
from tabflow.llm.tables import read, store
from tabflow.llm.words import from_planes, mix, pieces, planes, span_hashes, split_words

SHINGLE, PERCENT = 4, 85
MINIMA = 3
#: Share of documents from which a shingle counts as common.
COMMON = 0.005
BUCKET_KEYS = 1 << 20
BUCKET_BYTES = 16 << 20
GROUP = 512
#: Smallest hashes of a set that decide whether an early comparison is worth while.
GLANCE = 32
FILTER_BITS = 1 << 26

SKETCH = "doc_id long, n long, node binary, node_key long, minima array<long>, bits binary, common binary"
KEYS = "bucket int, keys binary, nodes binary"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text with fewer words is one shingle."""
    words = split_words(texts, lower=True)
    at, hashes = words.windows(size)
    ends = np.searchsorted(at, words.first)
    short = np.diff(words.first)
    short = np.flatnonzero((short > 0) & (short < size))
    whole = dict(zip(short.tolist(), span_hashes(words.hashes, words.first[short], words.first[short + 1])))
    return [np.array([whole[i]], np.uint64) if i in whole else np.unique(hashes[ends[i]:ends[i + 1]])
            for i in range(len(ends) - 1)]


def sketcher(size: int):
    """Per document its set's size, digest, minima and bitmap; per piece its common shingles."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = shingle_sets(piece["text"], size)
            rows = []
            for s in sets:
                digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                minima = [int(mix(s + np.uint64(k)).min().view(np.int64)) for k in range(MINIMA)] if len(s) else []
                rows.append((len(s), digest, int.from_bytes(digest[:8], "little", signed=True), minima,
                             bitmap(s).tobytes() if len(s) else b"", None))
            seen, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= max(3, COMMON * len(sets))
            common = np.stack([seen[often], times[often].astype(np.uint64)]).tobytes()
            rows[0] = (*rows[0][:-1], common)
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))],
                names=["doc_id", "n", "node", "node_key", "minima", "bits", "common"])
    return sketch


def common_shingles(sketches: DataFrame) -> np.ndarray:
    """Shingles in at least ``COMMON`` of all documents, at most the mean set size over COMMON."""
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["common"]:
                seen, times = np.frombuffer(packed.as_py(), np.int64).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times)], names=["s", "n"])
    counts = sketches.where("common IS NOT NULL").select("common").mapInArrow(unpack, "s long, n long")
    often = counts.groupBy("s").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON * sketches.count())
    return np.sort(often.select("s").toPandas()["s"].to_numpy(np.int64).view(np.uint64))


def prefix_packer(size: int, percent: int, common: np.ndarray, bucket_bits: int):
    """Of each distinct set, the first shingles of which a similar set must share one."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = {}
            for s in shingle_sets(piece["text"], size):
                n = len(s)
                if n * 100 < percent * (n + 1):  # no different set is similar enough
                    continue
                node = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=16).digest()[:8], "little", signed=True)
                if node not in found:
                    late = np.isin(s, common)
                    found[node] = np.concatenate([s[~late], s[late]])[:n + (-percent * n // 100) + 1]
            if not found:
                continue
            keys = np.concatenate(list(found.values()))
            nodes = np.repeat(np.array(list(found), np.int64), [len(x) for x in found.values()])
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            bucket = (keys >> np.uint64(64 - bucket_bits)).astype(np.int32) if bucket_bits else np.zeros(len(keys), np.int32)
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(keys)]
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]]), pa.array([planes(keys[i:j]) for i, j in spans]),
                 pa.array([planes(nodes[i:j]) for i, j in spans])], names=["bucket", "keys", "nodes"])
    return pack


def shared_keys(packed: pa.Table) -> pa.Table:
    """Keys of one bucket that several sets have, with those sets."""
    keys = np.concatenate([from_planes(x.as_py(), np.uint64) for x in packed["keys"]])
    nodes = np.concatenate([from_planes(x.as_py(), np.int64) for x in packed["nodes"]])
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[fresh], nodes[fresh]
    twin = keys[1:] == keys[:-1]
    several = np.append(twin, False) | np.insert(twin, 0, False) if len(keys) else np.zeros(0, bool)
    return pa.table({"key": keys[several].view(np.int64), "node_key": nodes[several]})


def strangers(percent: int):
    """Of the sets that share a key, those near enough in size to a set of another component.

    In order of size, a key's sets fall into runs whose neighbours are near enough; each run
    with several components becomes a group, named by its members. Near misses share many
    keys, so the same group comes up often; it is kept once.
    """
    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("n", "ascending")])
        keys, sizes, known = (rows[c].to_numpy() for c in ("key", "n", "component"))
        starts = np.ones(len(keys), bool)
        starts[1:] = (keys[1:] != keys[:-1]) | (sizes[:-1] * 100 < percent * sizes[1:])
        heads = np.flatnonzero(starts)
        run = np.cumsum(starts) - 1
        mixed = np.minimum.reduceat(known, heads) != np.maximum.reduceat(known, heads)
        members = mix(rows["rep"].to_numpy().view(np.uint64))
        group = mix(np.add.reduceat(members, heads))
        once = np.zeros(len(heads), bool)
        once[np.unique(group, return_index=True)[1]] = True
        keep = pa.array((mixed & once)[run])
        return pa.table({"key": group[run].view(np.int64), "rep": rows["rep"], "n": sizes}).filter(keep)
    return meet


def tree_join(percent: int):
    """Candidate pairs among the sets of every key of a bucket."""
    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("n", "ascending")])
        keys, sizes, groups, ids = (rows[c].to_numpy() for c in ("key", "n", "component", "rep"))
        bits = [np.frombuffer(x.as_py(), np.uint64) for x in rows["bits"]]
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for i, j in zip(cuts, cuts[1:]):
            tree = build(np.arange(i, j), sizes, bits, groups)
            for a, b in candidates(tree, tree, sizes, groups, percent):
                left.append(ids[a])
                right.append(ids[b])
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})
    return join


def _slots(ids: np.ndarray) -> np.ndarray:
    return np.stack([mix(ids.view(np.uint64) * np.uint64(2) + np.uint64(k)) % np.uint64(FILTER_BITS) for k in range(2)])


def id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of ``doc_id``, 8 MB whatever the number of ids."""
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.unique(_slots(batch["doc_id"].to_numpy()))
            word, bit = slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bit.view(np.int64))], names=["word", "bit"])
    found = ids.select("doc_id").mapInArrow(mark, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bit")).toPandas()
    words = np.zeros(FILTER_BITS // 64, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bit"].to_numpy(np.int64).view(np.uint64)
    return words


def set_packer(size: int, wanted: np.ndarray):
    """Whole shingle sets of the documents that pass the id filter."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots(batch["doc_id"].fill_null(0).to_numpy())
            hit = (wanted[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1)
            for piece in pieces([batch.filter(pa.array(hit.all(0)))]):
                sets = shingle_sets(piece["text"], size)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "shingles"])
    return pack


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common elements of two sorted sets."""
    return int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum()) if len(a) else 0


def connect(sets: list[np.ndarray], percent: int, whole: bool) -> Iterator[tuple[int, int]]:
    """Links of the first set with all others.

    With ``whole``, links that connect any of the sets, as far as a glance at their smallest
    hashes promises one; what this misses is found through shared prefixes later. Sets known
    to be connected are not compared again.
    """
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    glance = np.stack([np.resize(s[:GLANCE], GLANCE) for s in sets]) if whole else None
    for i in range(len(sets) if whole else 1):
        own = sets[i]
        fits = (group != group[i]) & (np.minimum(sizes, sizes[i]) * 100 >= percent * np.maximum(sizes, sizes[i]))
        if whole:
            at = np.minimum(np.searchsorted(own, glance), len(own) - 1)
            fits &= (own[at] == glance).mean(1) * 100 >= percent - 15
        for j in np.flatnonzero(fits):
            both = overlap(own, sets[j]) if group[j] != group[i] else 0
            if both and both * 100 >= percent * (len(own) + len(sets[j]) - both):
                group[group == group[j]] = group[i]
                yield i, int(j)


def comparer(percent: int, whole: bool):
    """Compare whole sets within every group of a bucket, its leader first."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lead", "ascending"), ("part", "ascending")])
        lead, part, ids = (rows[c].to_numpy() for c in ("lead", "part", "doc_id"))
        cuts = [0, *(np.flatnonzero((np.diff(lead) != 0) | (np.diff(part) != 0)) + 1), len(lead)]
        packed = rows["shingles"].combine_chunks()
        a, b = [], []
        for i, j in zip(cuts, cuts[1:]):
            order = sorted((k for k in range(i, j) if packed[k].as_py()), key=lambda k: ids[k] != lead[k])
            if len(order) < 2:
                continue
            sets = [np.frombuffer(packed[k].as_py(), np.uint64) for k in order]
            for x, y in connect(sets, percent, whole):
                a.append(ids[order[x]])
                b.append(ids[order[y]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def similar(docs: DataFrame, pairs: DataFrame, sizes: DataFrame, size: int, percent: int,
            whole: bool = False) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are similar enough.

    With ``whole``, the partners of one leader are compared with each other too.

    Only sets named in ``pairs`` are shuffled. A leader ``a`` with many partners is sent to
    several groups, so that no group grows with its popularity.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    others = pairs.join(parts, "a").select(
        F.col("b").alias("doc_id"), F.col("a").alias("lead"), F.pmod(F.xxhash64("b"), "parts").alias("part"))
    leads = others.select(F.col("lead").alias("doc_id"), "lead", "part").distinct()
    routes = store(others.union(leads))
    volume = routes.join(sizes, F.col("doc_id") == F.col("rep")).agg(F.sum("n")).first()[0] or 0
    n_buckets = max(1, math.ceil(volume * 8 / BUCKET_BYTES))
    sets = docs.select("doc_id", "text").mapInArrow(set_packer(size, id_filter(routes)), "doc_id long, shingles binary")
    return (sets.join(routes, "doc_id")
            .withColumn("bucket", F.pmod(F.xxhash64("lead", "part"), F.lit(n_buckets)))
            .groupBy("bucket").applyInArrow(comparer(percent, whole), "a long, b long"))


def led_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Each set with the leader of those that share one of its minima, where sizes allow."""
    spread = sets.select("rep", "n", F.posexplode("minima").alias("k", "low"))
    leads = (spread.groupBy("k", "low").agg(F.min(F.struct(F.xxhash64("rep", "k"), "rep", "n")).alias("lead"), F.count("*").alias("times"))
             .where("times > 1").select("k", "low", F.col("lead.rep").alias("a"), F.col("lead.n").alias("m")))
    return (spread.join(leads, ["k", "low"]).where("rep <> a")
            .where(F.least("n", "m") * 100 >= percent * F.greatest("n", "m"))
            .select("a", F.col("rep").alias("b")).distinct())


def link_near_copies(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable by links.

    ``docs`` needs ``doc_id`` (long) and ``text``. Two documents link when the Jaccard
    similarity of their sets of ``size``-word shingles (A-Z lower-cased) is at least
    ``percent``. Texts without words have an empty set and link with nothing. Rows that
    repeat an id count as one document; a null id with a text that no other row has stays
    on its own, without a component.
    """
    docs = docs.select("doc_id", "text")
    sketches = store(docs.mapInArrow(sketcher(size), SKETCH))
    first = sketches.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("rep"))
    sets = store(sketches.drop("common").join(first, "node").where("doc_id = rep")
                 .dropDuplicates(["node"]).select("rep", "n", "node", "node_key", "minima", "bits"))
    sizes = sets.select("rep", "n").dropDuplicates(["rep"])
    links = store(similar(docs, led_pairs(sets, percent), sizes, size, percent, whole=True))

    known = components(links)
    placed = sets.join(known, F.col("rep") == F.col("id"), "left").select(
        "rep", "n", "node_key", "bits", F.coalesce("component", "rep").alias("component"))
    total = sets.agg(F.sum(F.ceil(F.col("n") * (100 - percent) / 100) + 1)).first()[0] or 1
    bits = max(0, math.ceil(math.log2(total / BUCKET_KEYS)))
    packed = docs.mapInArrow(prefix_packer(size, percent, common_shingles(sketches), bits), KEYS)
    keys = packed.groupBy("bucket").applyInArrow(shared_keys, "key long, node_key long")
    meets = (keys.join(placed.select("rep", "node_key", "component", "n"), "node_key").drop("node_key")
             .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(1 << bits))))
    groups = store(meets.groupBy("bucket").applyInArrow(strangers(percent), "key long, rep long, n long").distinct())
    volume = groups.agg(F.sum("n")).first()[0] or 0
    pairs = (groups.drop("n").join(placed, "rep")
             .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(max(1, volume // BUCKET_BYTES))))
             .select("bucket", "key", "rep", "n", "component", "bits")
             .groupBy("bucket").applyInArrow(tree_join(percent), "a long, b long").distinct())
    late = similar(docs, pairs, sizes, size, percent)
    merged = components(links.union(late))
    named = first.join(merged, F.col("rep") == F.col("id"), "left").select(
        "node", F.coalesce("component", "rep").alias("component"))
    return sketches.select("doc_id", "n", "node").join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy components of all documents."""
    return link_near_copies(read(spark, data_dir))

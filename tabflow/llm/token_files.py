"""Token ids on disk, each in the fewest bits that hold the vocabulary.

A token table has one row per block of whole documents: the packed ids, and the ids and
lengths of its documents. All ids have one width, so the bits of any document follow from
the lengths before it, and a block unpacks with a few numpy operations. Blocks and their
documents are in order of ``doc_id``.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm.tables import read, store, text_bytes, with_id_range
from tabflow.llm.words import pieces, split_words, utf8

RANGE_BYTES = 8 << 20
#: Words whose ids a worker keeps between batches.
KNOWN_WORDS = 3 << 20
BLOCKS = ("range int, block int, width int, doc_ids array<long>, lengths array<long>, packed binary")

_loaded: dict[int, WordCodes] = {}


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as a stream of ``width`` bits each, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, reading only their bytes."""
    low, skip = divmod(start * width, 8)
    part = np.frombuffer(packed, np.uint8)[low:-(-(start + count) * width // 8)]
    bits = np.unpackbits(part, bitorder="little")[skip:skip + count * width].reshape(count, width)
    return np.packbits(np.pad(bits, ((0, 0), (0, 32 - width))), axis=1, bitorder="little").view("<u4")[:, 0]


#: ASCII letters, digits and signs. What may join them in a tokenizer's rules (the apostrophe,
#: the bar of special tokens, anything beyond ASCII) is 0, like white space.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 3
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2
_KIND[[39, 124]] = 0
#: Texts on which a tokenizer must give the same ids with ``loosen`` and without.
PROBES = ["a b", "a  b\n\tc ", " Ab1.23,x (y) -- Z!", "don't we'll x's 1's ..'s", "été a\u0301b Straße,", "x<|endoftext|>y", "UPPER Mixed2Case"]


def loosen(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and put a space between letters, single digits and signs.

    Far fewer different words are left then. Where a bar may mark a special token, the case stays.
    """
    raw, rows = utf8(texts)
    kind = _KIND[raw]
    cuts = np.flatnonzero((kind[1:] > 0) & (kind[:-1] > 0) & ((kind[1:] != kind[:-1]) | (kind[1:] == 2))) + 1
    if not (raw == 124).any():
        raw = np.where((raw >= 65) & (raw <= 90), raw | 32, raw)
    offsets = rows + np.searchsorted(cuts, rows)
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.insert(raw, cuts, 32))])


class WordCodes:
    """Ids of the words met so far, in flat arrays ordered by the words' hashes.

    Tokenizers that drop white space and cut words by kind of character give a text the ids of
    its parts one after another. Others, which code white space, get each text whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()
        self.by_word = False
        plain = [self.encode(pa.array([p]))[0].tolist() for p in PROBES]
        self.by_word = True
        self.by_word = plain == [self.encode(pa.array([p]))[0].tolist() for p in PROBES]

    def clear(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        codes = [c.ids for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, codes), np.int32, len(codes))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, np.cumsum(sizes, dtype=np.int64) - sizes + len(self.ids))
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(codes), np.uint32, int(sizes.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        if not self.by_word:
            codes = [c.ids for c in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return np.array([*chain.from_iterable(codes)], np.uint32), np.array([len(c) for c in codes], np.int64)
        texts = loosen(texts)
        words = split_words(texts)
        raw, _ = utf8(texts)
        distinct, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > KNOWN_WORDS:
            self.clear()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        whole = raw.tobytes()
        spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
        self.learn(distinct[new], [whole[i:j].decode() for i, j in spans])
        entry = np.searchsorted(self.hashes, distinct)[place]
        counts = self.sizes[entry].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(before[-1]) + np.repeat(self.starts[entry] - before[:-1], counts)
        return self.ids[at], np.diff(before[words.first])


def block_writer(model: str, end_id: int, width: int):
    """Encode the documents of one id range into blocks of a few thousand texts at most."""
    def write(docs: pa.Table) -> pa.Table:
        if hash(model) not in _loaded:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _loaded[hash(model)] = WordCodes(Tokenizer.from_str(model))
        number = docs["_range"][0].as_py()
        docs = docs.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows = []
        for piece in pieces(docs.combine_chunks().to_batches()):
            ids, counts = _loaded[hash(model)].encode(piece["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            rows.append((number, len(rows), width, piece["doc_id"].to_pylist(), (counts + 1).tolist(), pack(ids, width)))
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
        names = ["range", "block", "width", "doc_ids", "lengths", "packed"]
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)
    return write


def token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """The token table of ``docs`` (``doc_id`` long, ``text``); a null text has the end id only.

    Null ids come last; rows with equal ids are ordered by text. Write the result as
    Parquet to keep it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    largest = max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id)
    n_ranges = max(1, math.ceil(text_bytes(docs) / RANGE_BYTES))
    return (with_id_range(docs.select("doc_id", "text"), n_ranges).repartition(n_ranges, "_range")
            .groupBy("_range").applyInArrow(block_writer(model, end_id, largest.bit_length()), BLOCKS))


def read_documents(blocks: DataFrame) -> DataFrame:
    """Unpack a token table: ``start`` (ids before the document), ``n_tokens`` and a checksum."""
    totals = blocks.groupBy("range", "block").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    starts, total = {}, 0
    for r in totals.orderBy("range", "block").toPandas().itertuples():  # a row per block of text
        starts[r.range, r.block] = total
        total += r.n

    def unpack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {c: batch[c][row] for c in batch.schema.names}
                lengths = at["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack(at["packed"].as_py(), at["width"].as_py(), 0, int(ends[-1]))
                sums = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths)]
                first = starts[at["range"].as_py(), at["block"].as_py()]
                yield pa.RecordBatch.from_arrays(
                    [at["doc_ids"].values, pa.array(first + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return blocks.mapInArrow(unpack_rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                     end_id: int = 2) -> DataFrame:
    """Write all documents as a token table, and read every document back from its files."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(store(token_blocks(read(spark, data_dir), path, end_id)))

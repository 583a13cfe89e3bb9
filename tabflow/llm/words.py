"""Words and word windows of Arrow text columns as 64-bit hashes, whole columns at a time.

Texts are hashed from their UTF-8 bytes with prefix sums, so the cost per byte is a few
vectorised numpy operations and no Python string is made. Separators are ASCII, so cutting
bytes and cutting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the five ASCII control characters that count as white space.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            grown = np.full(max(n, SLICE_BYTES), base, np.uint64)
            grown[0] = 1
            _powers[k] = np.cumprod(grown, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every ``values[start:end]``; equal sequences have equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a column of texts: row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte position of each word in the column's UTF-8 data
    ends: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of words that begin ``size`` words of one text, and the windows' hashes."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        at = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return at, span_hashes(self.hashes, at, at + size)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets into them; nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[rows[0]:rows[-1]], rows - rows[0]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes = SPACES,
                lower: bool = False, seed: int = 0) -> Words:
    """Cut texts at ``separators`` and hash each word; ``lower`` maps A-Z to a-z first."""
    raw, rows = utf8(texts)
    value = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 32))
    if lower:
        value[65:91] = value[97:123]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    hashes, firsts, starts, ends = [], [np.zeros(1, np.int64)], [], []
    count = low = 0
    while low < len(rows) - 1:
        high = max(low + 1, int(np.searchsorted(rows, rows[low] + SLICE_BYTES, "right")) - 1)
        part, edges = raw[rows[low]:rows[high]], rows[low:high + 1] - rows[low]
        inside = is_word[part]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cut = edges[(edges > 0) & (edges < len(part))]
        begins[cut] = inside[cut]
        stops[cut - 1] = inside[cut - 1]
        b, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes.append(span_hashes(value[part], b, e))
        firsts.append(np.searchsorted(b, edges[1:]) + count)
        starts.append(b + rows[low])
        ends.append(e + rows[low])
        count += len(b)
        low = high
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Words(join(hashes, np.uint64), np.concatenate(firsts), join(starts, np.int64),
                 join(ends, np.int64))


def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text; a null text has none."""
    raw, rows = utf8(texts)
    is_word = np.ones(256, bool)
    is_word[list(SPACES)] = False
    inside = is_word[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = rows[(rows > 0) & (rows < len(raw))]
    begins[cut] = inside[cut]
    at = np.flatnonzero(begins)
    return pa.array(np.diff(np.searchsorted(at, rows)), pa.int64())


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, rows = utf8(batch[text])
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(rows, rows[low] + size, "right")) - 1
            high = min(max(low + 1, high), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


def planes(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, which lets block compression drop the high bytes."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind)[:, 0]

"""Signature trees: which sets of a group can be similar, judged from bitmaps.

A leaf holds a few sets of similar size. Every node keeps the OR of its sets' bitmaps and
their range of sizes. Two trees, or a tree and itself, are walked together: a pair of nodes
whose sizes differ too much, whose common bits allow too small an overlap, or whose sets
are known to belong together already, is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF = 32


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """A set's bitmap as 64-bit words, at least three bits for each element.

    Strangers differ in most bits at that width already; wider bitmaps spare few comparisons
    and cost more to shuffle than those take.
    """
    width = max(64, 1 << int(3 * len(hashes) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap the same elements have at a smaller width."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] | bits[..., half:]
    return bits


@dataclass
class Node:
    members: np.ndarray
    smallest: int
    largest: int
    rows: np.ndarray  # bitmap of each member, at the width of the smallest member's
    union: np.ndarray
    slack: int  # most elements that a member has beyond its bits
    group: int | None  # of all members, if it is the same
    below: tuple[Node, ...]


def build(members: np.ndarray, sizes: np.ndarray, bits: list[np.ndarray], groups: np.ndarray) -> Node:
    """A tree over ``members``, which are in order of size."""
    words = min(len(bits[i]) for i in members)
    rows = np.stack([fold(bits[i], words) for i in members])
    own, half = groups[members], len(members) // 2
    parts = (members[:half], members[half:]) if len(members) > LEAF else ()
    return Node(members, int(sizes[members[0]]), int(sizes[members[-1]]), rows,
                np.bitwise_or.reduce(rows, axis=0),
                int((sizes[members] - np.bitwise_count(rows).sum(1)).max()),
                int(own[0]) if (own == own[0]).all() else None,
                tuple(build(part, sizes, bits, groups) for part in parts))


def may_match(a: Node, b: Node, percent: int) -> bool:
    """False if no member of ``a`` can be as similar as ``percent`` to one of ``b``."""
    if a.group is not None and a.group == b.group:
        return False
    if min(a.largest, b.largest) * 100 < percent * max(a.smallest, b.smallest):
        return False
    words = min(len(a.union), len(b.union))
    narrow = a if len(a.union) == words else b  # its slack holds at this width
    shared = int(np.bitwise_count(fold(a.union, words) & fold(b.union, words)).sum())
    return (shared + narrow.slack) * (100 + percent) >= percent * (a.smallest + b.smallest)


def candidates(a: Node, b: Node, sizes: np.ndarray, groups: np.ndarray,
               percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members of different groups whose Jaccard similarity may reach ``percent``."""
    if not may_match(a, b, percent):
        return
    if a is b and a.below:
        left, right = a.below
        for pair in ((left, left), (left, right), (right, right)):
            yield from candidates(*pair, sizes, groups, percent)
    elif a.below or b.below:
        for one in a.below or (a,):
            for other in b.below or (b,):
                yield from candidates(one, other, sizes, groups, percent)
    else:
        words = min(len(a.union), len(b.union))
        x, y = fold(a.rows, words), fold(b.rows, words)
        n, m = sizes[a.members][:, None], sizes[b.members][None]
        shared = np.bitwise_count(x[:, None] & y[None]).sum(2, dtype=np.int64)
        extra = np.minimum(n - np.bitwise_count(x).sum(1)[:, None], m - np.bitwise_count(y).sum(1)[None])
        fits = ((shared + extra) * (100 + percent) >= percent * (n + m)) & (
            groups[a.members][:, None] != groups[b.members][None])
        i, j = np.nonzero(np.triu(fits, 1) if a is b else fits)
        yield a.members[i], b.members[j]

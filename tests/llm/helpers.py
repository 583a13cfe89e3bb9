"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random
import re

DOCS = "doc_id long, text string, source string, lang string, size string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Random word texts with exact copies, near copies, shared passages, nulls and blanks."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 20
    fresh = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage = fresh(40)
    texts = [fresh(rng.choice([3, 20, 80, 200])) for _ in range(n)]
    for i in range(5, n, 6):
        texts[i] = list(texts[i - 5])
        if i % 4 and len(texts[i]) > 50:
            texts[i][len(texts[i]) // 2] = "changed"
    for i in range(3, n, 7):
        texts[i] = texts[i][:10] + passage + texts[i][10:]
    rows = [" ".join(t) for t in texts] + [None, "", "  \t ", "one", "x" * 50_000, " ".join(fresh(9000))]
    return [(i * 3, t, None if i % 9 == 0 else f"s{i % 4}", "xx", "kept", "kept") for i, t in enumerate(rows)]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")

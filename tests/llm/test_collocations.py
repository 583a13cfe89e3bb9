"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tabflow.llm import collocations

ROWS = "lang string, text string, phrase string, n string, bar string"


def every_phrase(rows, least, top, covered):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    result = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + size] for q, b in often.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                  if 100 * b >= covered * often[q[i:i + size]]}
        found = []
        for p in often.keys() - inside:
            score, _, l, r = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -c[p], " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in three languages with set phrases, overlaps, odd white space and nulls."""
    rng = random.Random(3)
    fixed = ["new york city hall", "as well as", "É lan vital", "na na na na na", "New York", "once upon a time", "x-y, z"]
    words = [f"w{i}" for i in range(30)] + ["the", "of", "city", "hall", "İx", "new"]
    texts = [(rng.choice(["en", "de", None]), rng.choice([" ", "  ", "\t"]).join(
        rng.choice(fixed) if rng.random() < .2 else rng.choice(words) + rng.choice(["", "", "", ".", "!\n"])
        for _ in range(rng.choice([0, 1, 5, 200])))) for _ in range(150)]
    texts += [("en", None), (None, None), ("empty", ""), ("one", "word"), ("en", "very long " * 20_000), texts[0], texts[0]]
    return [(*t, "a", "b", "c") for t in texts]


@pytest.mark.parametrize("least, top, covered", [(5, 2000, 80), (5, 10, 80), (3, 40, 50), (2, 5, 100)])
def test_phrases_match_a_full_count(spark, rows, least, top, covered):
    found = collocations.mine_phrases(spark.createDataFrame(rows, ROWS), least, top, covered)
    assert sorted(tuple(r) for r in found.collect()) == every_phrase(rows, least, top, covered)


def test_bound_is_lowered_until_enough_survive(spark):
    # Every pair is part of a longer phrase, so the best pairs all fall away.
    text = " . ".join(f"a{i} b{i} c{i} d{i} . the c{i}" for i in range(40))
    rows = [("en", text, "", "", "")] * 5
    found = collocations.mine_phrases(spark.createDataFrame(rows, ROWS), 5, 20, 80)
    assert sorted(tuple(r) for r in found.collect()) == every_phrase(rows, 5, 20, 80)


def test_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], ROWS)).collect() == []


def test_whole_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("lang", "text").collect()
    found = [tuple(r) for r in collocations.document_phrases(spark, sf01).collect()]
    assert sorted(found) == every_phrase(docs, 30, 2000, 80)

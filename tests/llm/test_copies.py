"""Near copies and repeated spans against brute force."""

from __future__ import annotations

from tabflow.llm import near, spans
from tabflow.llm.components import components

from .helpers import DOCS, documents, words


def test_near_copies_match_all_pairs(spark):
    rows = documents()
    sets = {}
    for r in rows:
        w = words(r[1])
        sets[r[0]] = {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    found = near.link_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), top(i)) for i, s in sets.items()}
    assert len({top(i) for i in sets}) < len(sets)


def test_near_copies_of_nothing(spark):
    assert near.link_near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(200, 100), (100, 150)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 100: 100, 150: 100, 200: 100}


def test_repeated_spans_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spans, "RANGE_BYTES", 20_000)
    monkeypatch.setattr(spans, "BUCKET_EDGES", 2_000)
    rows = documents(seed=2)
    first, expected = {}, {}
    for doc, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc)
    for doc, text, *_ in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc for j in range(i, i + 13)}
        expected[doc] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    found = spans.remove_repeated_spans(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected
    assert sum(e[2] for e in expected.values()) > 100


def test_repeated_spans_of_nothing(spark):
    assert spans.remove_repeated_spans(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_ids_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    found = spans.remove_repeated_spans(rows).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in found) == [(-1, 20), (1, 0), (1, 0)]

"""Whitening against a plain decomposition, with clustered eigenvalues and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x string, n string, cell string"


@pytest.mark.parametrize("values", [
    [5, 5 - 1e-9, 5 - 2e-9, 3, 3, 1, 1e-3], [1.0] * 8, [1e6, 1, 1e-6], [2, 0, 0], [7], list(np.geomspace(1, 1e-8, 40))])
def test_eigenvectors_are_exact(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    a = (q * np.array(values, np.longdouble)) @ q.T
    e, p = whitening.eigen((a + a.T) / 2)
    assert np.abs(e - np.sort(np.array(values, float))[::-1]).max() < 1e-14 * max(values)
    assert np.abs(p.T @ p - np.eye(len(a))).max() < 1e-16
    assert np.abs(a @ p - p * e).max() < 1e-15 * max(values)


def test_close_eigenvalues_keep_their_vectors():
    p = whitening.eigen(np.diag(np.array([2, 2 - 1e-10, 1, 1 - 1e-10, 0.5], np.longdouble)))[1]
    assert np.abs(np.abs(p) - np.eye(5)).max() < 1e-8


def check(rows, found, components):
    """Compare with numpy's decomposition of the distinct usable vectors."""
    usable = [(k, v) for k, v, *_ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in usable], np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    e, p = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, p = e[::-1][:components], p[:, ::-1][:, :components]
    want = np.abs((x - sums / n) @ p / np.sqrt(e))
    got = {}
    for r in found:
        got.setdefault((r.vec_id, r.deviation), []).append(r)
    assert len(found) == len(usable) * components
    for (key, _), row, d in zip(usable, want, ((n * x - sums) ** 2).sum(1)):
        own = sorted(got[key, int(d)], key=lambda r: r.component)[-components:]
        assert np.allclose([abs(r.whitened) for r in own], row, atol=1e-8)
        assert np.allclose([r.explained for r in own], e / np.trace(np.cov(fit.T, bias=True)))
        assert {r.n for r in own} == {n} and own[0].identity_error < 1e-9


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) @ np.diag([3, 2, 1, 1, .5, .2]) + 50).astype(np.float32).tolist()
    rows = [(i, v, "a", "b", "c") for i, v in enumerate(data + data[:100] + [data[0]] * 50)]
    rows += [(k, v, None, None, None) for k, v in [
        (900, None), (901, [1.0, None] * 3), (902, [math.nan] * 6), (903, [math.inf, 0.0] * 3)]]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=4).collect()
    check(rows, found, 4)


def test_vectors_of_another_length_and_repeated_keys(spark):
    rows = [(1, [0.0, 1.0]), (1, [1.0, 0.5]), (None, [3.0, 3.0]), (2, [1.0]), (3, []), (4, [1e30, 0.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (1, 1), (1, 1), (4, 1)]
    assert {r.deviation for r in found} == {None}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]])
def test_tables_without_variance(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_whole_table(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding")
    check([tuple(r) for r in rows.collect()], whitening.whitened_embeddings(spark, sf01).collect(), 16)

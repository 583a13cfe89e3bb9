"""Whitening of embeddings along the eigenvectors of their covariance.

Vectors are put on an integer grid, so sums over any number of them are exact and do not
depend on how Spark deals out the work. The covariance of the distinct vectors is decomposed
in single precision first. Iterations after Ogita and Aishima, matrix products in a higher
precision, then correct all eigenvectors at once; eigenvalues too close to be told apart are
solved among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tabflow.llm.tables import read, store

STEPS, OFFSET = 64, 1_000_000
#: Grid steps from zero at which an entry is held, so that sums stay in 64 bits.
FARTHEST = 1 << 40
COMPONENTS = 16
ROUNDS = 12
#: Up to this length, vectors are refined beyond double precision, which has no fast products.
EXTENDED = 256


def on_grid(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, x): usable vectors in whole steps of 1/64, shifted by a million."""
    usable = embeddings.select(key, vector).where(
        F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))))
    common = usable.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    step = lambda c: F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.floor(c.cast("double") * STEPS)))
    return usable.where(F.size(vector) == (common.d if common else 0)).select(
        key, F.transform(vector, lambda c: step(c) + OFFSET).alias("x"))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of what ``part`` gives for a block of them; one array reaches the driver."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch["x"])) for batch in batches if batch.num_rows)
        cells = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells, pa.float64())],
                                         names=["cell", "value"])
    cells = vectors.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down, and their unit eigenvectors as columns."""
    scale = np.trace(covariance)
    a = covariance / scale if scale else covariance
    a = a.astype(np.longdouble if len(a) <= EXTENDED else np.float64)
    p = np.linalg.eigh(a.astype(np.float32))[1].astype(a.dtype)
    norm = lambda m: np.linalg.norm(m.astype(np.float64), 2)
    for _ in range(ROUNDS):
        r, s = np.eye(len(a)) - p.T @ p, p.T @ a @ p
        e = np.diag(s) / (1 - np.diag(r))
        close = 2 * (norm(s - np.diag(e)) + norm(a) * norm(r))
        gaps = e - e[:, None]
        far = np.abs(gaps) > close
        fix = np.where(far, (s + e * r) / np.where(far, gaps, 1), r / 2)
        p = p + p @ fix
        order = np.argsort(-e)
        p, e = p[:, order], e[order]
        for group in np.split(np.arange(len(e)), np.flatnonzero(-np.diff(e) > close) + 1):
            if len(group) > 1:
                q = p[:, group]
                inner = q.T @ (a @ q - q * e[group].mean())
                size = np.abs(inner).max() or 1
                turn = np.linalg.eigh((inner / size).astype(np.float64))[1][:, ::-1]
                p[:, group] = q @ turn
        if np.abs(fix).max() < np.finfo(np.float64).eps:
            break
    p = p + p @ (np.eye(len(a)) - p.T @ p) / 2
    return np.einsum("ij,ij->j", p, a @ p) * scale, p


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, with the vector's whitened coordinate.

    Vectors that are null or hold null or non-finite entries are left out, as are those of
    another length than the commonest. Copies count once in the covariance, yet each keeps
    its rows, as do repeated keys. Directions without variance have no component, so equal
    vectors, a single one or an empty table give no rows. ``deviation`` is exact; it is null
    where 64 bits do not hold it. Other columns of the input are ignored.
    """
    spark = embeddings.sparkSession
    vectors = on_grid(embeddings, key, vector)
    fit = store(vectors.select("x").distinct())
    sums = summed(fit, lambda x: np.append((x - OFFSET).sum(0), len(x)).astype(np.float64))
    schema = StructType([embeddings.schema[key], StructField("component", IntegerType()), StructField("n", LongType()),
                         StructField("deviation", LongType()), StructField("whitened", DoubleType()),
                         StructField("explained", DoubleType()), StructField("identity_error", DoubleType())])
    if len(sums) < 2:
        return spark.createDataFrame([], schema)
    n, above = int(sums[-1]), sums[:-1].astype(np.int64)
    centre = np.rint(above / n).astype(np.int64) + OFFSET
    rest = above - n * (centre - OFFSET)  # what rounding the mean left over, below n / 2
    products = summed(fit, lambda x: (y := (x - centre).astype(np.float64)).T @ y)
    shift = rest.astype(np.longdouble) / n
    covariance = products.reshape(len(centre), -1).astype(np.longdouble) / n - np.outer(shift, shift)
    values, axes = eigen(covariance)
    used = np.flatnonzero(values > np.trace(covariance) * len(values) * np.finfo(np.float64).eps)[:components]
    if not len(used):
        return spark.createDataFrame([], schema)
    scaled = (axes[:, used] / np.sqrt(values[used])).astype(np.float64)
    explained = (values[used] / np.trace(covariance)).astype(np.float64)
    shift = shift.astype(np.float64)
    project = lambda x: (x - centre - shift) @ scaled
    spread = summed(fit, lambda x: (w := project(x)).T @ w).reshape(len(used), -1) / n
    error = float(np.abs(spread - np.eye(len(used))).max())

    def coordinates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"]) if batch.num_rows else np.zeros((0, len(centre)), np.int64)
            off = n * (x - centre) - rest
            fits = (off.astype(np.float64) ** 2).sum(1) < 2.0 ** 63
            deviation = pa.array((off * off).sum(1), mask=~fits)
            row = pa.array(np.repeat(np.arange(len(x)), len(used)))
            every = lambda v, kind: pa.array(np.tile(v, len(x)).astype(kind))
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(row), every(np.arange(1, len(used) + 1), np.int32),
                 pa.array(np.full(len(row), n)), deviation.take(row), pa.array(project(x).ravel()),
                 every(explained, np.float64), pa.array(np.full(len(row), error))], names=schema.names)
    return vectors.mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` along the directions in which they vary most, at unit variance."""
    return whiten(read(spark, data_dir, "embeddings"))

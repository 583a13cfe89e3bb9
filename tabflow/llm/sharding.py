"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points (virtual nodes) on a ring. A document belongs to the first
point clockwise of its hashed id. Shards take an exact, equal number of rows: what
overflows a full shard continues clockwise to the next point whose shard has room, so the
balance is guaranteed while most documents stay at home when shards are added.

Only the number of documents per point reaches the driver. The walk around the ring is
planned on those counts; each document then finds its place from its rank at its point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.tables import read
from tabflow.operators.ranking import add_exclusive_sums

RING = 1 << 40
VIRTUAL_NODES = 256


def ring_points(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise. A shard's points never move."""
    def position(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % RING
    points = {position(s, v): s for s in reversed(range(n_shards)) for v in range(virtual_nodes)}
    return sorted(points.items())


def plan_walk(counts: list[int], owners: list[int], n_shards: int) -> list[tuple[int, ...]]:
    """Place ``counts[p]`` documents of each ring point: (point, from rank, to rank, shard, slot).

    Every shard first takes documents from its own points, in ring order, up to its
    capacity; the rest walks clockwise. Capacities differ by one at most and add up to the
    number of documents, so each shard ends exactly full.
    """
    total = sum(counts)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    plan, waiting = [], []

    def take(point: int, rank: int, n: int, shard: int) -> int:
        fits = min(n, room[shard])
        if fits:
            plan.append((point, rank, rank + fits, shard, used[shard]))
            room[shard] -= fits
            used[shard] += fits
        return fits

    for point, n in enumerate(counts):
        stays = take(point, 0, n, owners[point])
        if stays < n:
            waiting.append((point, stays, n))
    for point, rank, end in waiting:
        step = point
        while rank < end:
            step = (step + 1) % len(owners)
            rank += take(point, rank, end - rank, owners[step])
    return plan


def assign_shards(docs: DataFrame, n_shards: int, key: str = "doc_id", tiebreak: str = "text_crc32",
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``home`` (the shard that owns the key), ``shard`` and ``slot`` (gapless from 0).

    Rows with a null key are placed by ``tiebreak``; repeated keys share a ring point and
    may part where a shard is full. Columns that are named like an added one are replaced.
    An empty table gives an empty result.
    """
    docs = docs.drop("home", "shard", "slot")
    points = ring_points(n_shards, virtual_nodes)
    owners = [s for _, s in points] + [points[0][1]]  # past the last point the ring starts again
    splits = [-1.0, *(float(p) + 0.5 for p, _ in points), float(RING) + 1]
    at = F.pmod(F.xxhash64(F.coalesce(F.col(key), F.col(tiebreak))), F.lit(RING))
    placed = Bucketizer(splits=splits, inputCol="_at", outputCol="_point").transform(
        docs.withColumn("_at", at.cast("double")))
    counts = [0] * len(owners)
    for point, n in placed.groupBy("_point").count().collect():  # one row per ring point
        counts[int(point)] = n
    walk = docs.sparkSession.createDataFrame(
        [(float(p), *rest) for p, *rest in plan_walk(counts, owners, n_shards)],
        "_point double, _from long, _to long, shard int, _slot long")
    homes = docs.sparkSession.createDataFrame(
        [(float(p), s) for p, s in enumerate(owners)], "_point double, home int")
    rank = F.row_number().over(Window.partitionBy("_point").orderBy("_at", key, tiebreak)) - 1
    ranked = placed.withColumn("_rank", rank)
    # Both tables have a few rows per ring point, whatever the number of documents.
    return (ranked.join(F.broadcast(walk.join(homes, "_point")), "_point")
            .where("_rank >= _from AND _rank < _to")
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
            .drop("_point", "_at", "_rank", "_from", "_to", "_slot"))


def order_slots(rows: DataFrame, order: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Number the ``slot`` of each row anew, from 0 in every shard, by the numeric column ``order``."""
    ranked = add_exclusive_sums(rows.withColumn("row", F.lit(1)), order, ["row"], by=["shard"], tiebreak=tiebreak)
    return ranked.withColumn("slot", F.col("_before_row")).drop("row", "_before_row")


def with_size_and_checksum(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one) and ``text_crc32``; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.withColumn("size", F.octet_length(text).cast("long") + 1)
            .withColumn("text_crc32", F.crc32(text.cast("binary"))))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """All documents on ``n_shards`` shards whose row counts differ by one at most."""
    rows = with_size_and_checksum(read(spark, data_dir)).select("doc_id", "size", "text_crc32")
    return assign_shards(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home")

"""Portable row hash: a seeded, 60-bit hash of key values.

``h = int(first 15 hex digits of md5('<seed>:<k1>:<k2>...'), 16)`` is a non-negative
bigint below 2**60. The same expression is easy to write in other SQL engines, so splits
and samples can be checked outside Spark. It depends only on the seed and the keys, never
on row order or partitioning, which is what makes seeded splits repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_RANGE = 1 << HASH_BITS


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(seed, *keys) -> Column:
    """Seeded 60-bit hash of the keys, as a bigint in [0, 2**60)."""
    parts = [F.lit(str(seed))] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def unit_hash(seed, *keys) -> Column:
    """The row hash scaled to a double in [0, 1)."""
    return row_hash(seed, *keys) / F.lit(float(HASH_RANGE))


def row_hash_sql(seed, *key_sql: str) -> str:
    """The same hash as DuckDB SQL text, for reference queries."""
    parts = ", ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"CAST(('0x' || substr(md5(concat_ws(':', {parts})), 1, 15)) AS BIGINT)"

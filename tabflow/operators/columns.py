"""Column selection, dropping, filling and side-by-side concatenation."""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_features(df: DataFrame, id_col: str, features: Sequence[str], label: str) -> DataFrame:
    """(id, *features, label); naming the id or label as a feature, or an absent column,
    is an error."""
    features = list(features)
    bad = [f for f in features if f in (id_col, label)]
    if bad:
        raise ValueError(f"id or label used as a feature: {bad}")
    missing = [c for c in [id_col, *features, label] if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(id_col, *features, label)


def columns_by_selector(df: DataFrame, numeric: bool = False, string: bool = False,
                        patterns: Sequence[str] = (), names: Sequence[str] = (),
                        exclude: Sequence[str] = ()) -> list[str]:
    """Column names, in table order, matching any of: numeric type, string type, a
    glob pattern, or an explicit name; minus ``exclude``."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        hit = ((numeric and isinstance(f.dataType, T.NumericType))
               or (string and isinstance(f.dataType, T.StringType))
               or any(fnmatch.fnmatchcase(f.name, p) for p in patterns)
               or f.name in names)
        if hit:
            out.append(f.name)
    return out


def drop_columns(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    missing = [c for c in cols if c not in df.columns]
    if strict and missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*cols)


def fill_constants(df: DataFrame, fills: dict) -> DataFrame:
    """Replace nulls (not NaN) with the given constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()})


def concat_by_id(left: DataFrame, right: DataFrame, id_col: str) -> DataFrame:
    """Put two branches' columns side by side, matched by id (never by position); a
    shared column name other than the id is an error."""
    clash = (set(left.columns) & set(right.columns)) - {id_col}
    if clash:
        raise ValueError(f"column names in both branches: {sorted(clash)}")
    return left.join(right, on=id_col, how="inner")

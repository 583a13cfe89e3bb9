"""Null-preserving numeric expressions.

Spark's ``greatest``/``least`` skip nulls and ANSI division raises on zero; these helpers
keep a missing input missing and turn impossible results into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(num, den) -> Column:
    """num / den; null when either side is null or den is 0."""
    return F.try_divide(_c(num).cast("double"), F.when(_c(den) != 0, _c(den).cast("double")))


def floor_at(x, lo: float = 0.0) -> Column:
    """max(x, lo) that stays null for a null x."""
    x = _c(x)
    return F.when(x.isNull(), F.lit(None)).when(x < lo, F.lit(lo)).otherwise(x)


def clip(x, lo: float | None = None, hi: float | None = None) -> Column:
    """x held between the limits; null and NaN stay what they are."""
    x = _c(x)
    out = x
    if lo is not None:
        out = F.when(out < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(hi)).otherwise(out)
    return F.when(x.isNull() | F.isnan(x.cast("double")), x).otherwise(out)


def log1p_safe(x) -> Column:
    """ln(1 + x); null for null and for x <= -1."""
    x = _c(x)
    return F.when(x > -1, F.log1p(x))


def expm1(x) -> Column:
    return F.expm1(_c(x))


def nan_to_null(x) -> Column:
    x = _c(x)
    return F.when(~F.isnan(x), x)


def sigmoid(x) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def logit(p) -> Column:
    p = _c(p)
    return F.when((p > 0) & (p < 1), F.log(p / (F.lit(1.0) - p)))

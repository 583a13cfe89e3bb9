"""Shared ride preparation: distinct rides, validity, and per-ride features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.text import strip_spaces
from tabflow.functions import geo
from tabflow.functions import time as tfn

TIME_FEATURES = ["month", "weekday", "hour"]
CYCLICAL = [f"{p}_{f}" for p in TIME_FEATURES for f in ("sin", "cos")]


def distinct_rides(trips: DataFrame) -> DataFrame:
    """Rows equal in trip_id are repeated deliveries of one ride: keep one."""
    return trips.dropDuplicates(["trip_id"])


def valid_ride(df: DataFrame) -> Column:
    return geo.valid_ride(df.columns)


def with_pickup_ts(df: DataFrame, trim: bool = False) -> DataFrame:
    text = strip_spaces("pickup_datetime") if trim else F.col("pickup_datetime")
    return df.withColumn("pickup_ts", tfn.parse_utc_text(text))


def with_ride_features(df: DataFrame, ts_col: str = "pickup_ts") -> DataFrame:
    """distance_km, month, weekday (Monday 0), hour in UTC, and their sin/cos."""
    parts = tfn.date_parts(F.col(ts_col))
    out = df.withColumns({"distance_km": geo.trip_distance_km(),
                          "month": parts["month"], "weekday": parts["weekday"],
                          "hour": parts["hour"]})
    cyc = {}
    for name in TIME_FEATURES:
        s, c = tfn.cyclical(F.col(name), tfn.PERIODS[name])
        cyc[f"{name}_sin"], cyc[f"{name}_cos"] = s, c
    return out.withColumns(cyc)


def parsed_rides(trips: DataFrame) -> DataFrame:
    """Distinct rides whose pickup time parses, with pickup_ts."""
    return with_pickup_ts(distinct_rides(trips)).filter(F.col("pickup_ts").isNotNull())


def clean_rides(trips: DataFrame) -> DataFrame:
    """Distinct rides with a non-negative fare and both points in the city box."""
    return distinct_rides(trips.filter(valid_ride(trips)))


def clean_featured_rides(trips: DataFrame) -> DataFrame:
    """Clean distinct rides with all ride features; those of the time are null where the
    pickup time does not parse."""
    return with_ride_features(with_pickup_ts(clean_rides(trips)))

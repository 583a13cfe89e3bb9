"""Geographic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_DIAMETER_KM = 12742.0

# City bounding box for taxi rides: longitude and latitude bounds, inclusive.
CITY_BOX = {"lon_min": -74.5, "lon_max": -72.8, "lat_min": 40.5, "lat_max": 41.8}

PICKUP = ("pickup_longitude", "pickup_latitude")
DROPOFF = ("dropoff_longitude", "dropoff_latitude")
COORDINATES = [*PICKUP, *DROPOFF]


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in km: 12742 * asin(sqrt(a)),
    a = 1/2 - cos(dlat)/2 + cos(lat1) cos(lat2) (1 - cos(dlon))/2, a clamped to [0, 1].
    Null when any coordinate is null."""
    c = [F.col(x) if isinstance(x, str) else x for x in (lon1, lat1, lon2, lat2)]
    p1, p2 = F.radians(c[1]), F.radians(c[3])
    dlat = p2 - p1
    dlon = F.radians(c[2]) - F.radians(c[0])
    a = F.lit(0.5) - F.cos(dlat) / 2 + F.cos(p1) * F.cos(p2) * (F.lit(1.0) - F.cos(dlon)) / 2
    # greatest/least skip nulls, so nullness is restored from the inputs; this keeps a
    # single copy of the expression for a.
    clamped = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    complete = c[0].isNotNull() & c[1].isNotNull() & c[2].isNotNull() & c[3].isNotNull()
    return F.when(complete, F.lit(EARTH_DIAMETER_KM) * F.asin(F.sqrt(clamped)))


def trip_distance_km() -> Column:
    return haversine_km(*PICKUP, *DROPOFF)


def in_box(lon: str, lat: str, box: dict = CITY_BOX) -> Column:
    """Both coordinates inside the box, bounds inclusive; null coordinates fail."""
    # Null tests first make the result never null and keep each comparison a plain
    # predicate that reaches the Parquet scan.
    return (F.col(lon).isNotNull() & F.col(lat).isNotNull()
            & F.col(lon).between(box["lon_min"], box["lon_max"])
            & F.col(lat).between(box["lat_min"], box["lat_max"]))


def valid_ride(columns: list[str], box: dict = CITY_BOX, fare_col: str = "fare_amount") -> Column:
    """Non-negative fare and both points in the box; the fare test is skipped when the
    frame has no fare column. Nulls fail."""
    cond = in_box(*PICKUP, box) & in_box(*DROPOFF, box)
    if fare_col in columns:
        cond = F.col(fare_col).isNotNull() & (F.col(fare_col) >= 0) & cond
    return cond

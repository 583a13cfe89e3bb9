"""Time parsing and calendar features, independent of the session time zone.

Calendar fields are computed from epoch seconds and a calendar date (``DateType`` has
no zone), so month, weekday and hour are UTC fields whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup time text: 'YYYY-MM-DD HH:MM:SS UTC'.
PICKUP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC\z"
PICKUP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

# Periods of the cyclical encodings.
PERIODS = {"month": 12, "weekday": 7, "hour": 24}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_utc_text(text) -> Column:
    """Timestamp from text 'YYYY-MM-DD HH:MM:SS UTC' ;
    any other form, padded text, empty text, 'NULL' or null gives null. Nothing is guessed."""
    t = _c(text)
    ok = t.rlike(PICKUP_TEXT_PATTERN)
    as_offset = F.concat(F.substring(t, 1, 19), F.lit("+00:00"))
    return F.when(ok, F.try_to_timestamp(as_offset, F.lit(PICKUP_TEXT_FORMAT)))


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC as a double, fractions kept."""
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)


def utc_date(ts) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(F.unix_micros(_c(ts)), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def date_parts(ts) -> dict[str, Column]:
    """UTC calendar fields: year, month 1-12, day 1-31, hour 0-23, weekday 0-6 (Monday 0)."""
    d = utc_date(ts)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "hour": utc_hour(ts),
        "weekday": F.weekday(d).cast("int"),
    }


def cyclical(value, period: int) -> tuple[Column, Column]:
    """sin and cos of 2 pi value / period."""
    angle = _c(value).cast("double") * F.lit(2 * math.pi / period)
    return F.sin(angle), F.cos(angle)

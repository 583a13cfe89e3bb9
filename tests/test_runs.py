"""Comparison runs: metrics from logs, failure causes, scorecards; exact and lenient times."""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import functions as F
from tabflow.plans import rides
from tabflow.plans.trips import parity_verdict


def plain_reading(log):
    """The last complete metrics line, read by Python's own JSON parser."""
    found = None
    for line in re.split("\r?\n", log or ""):
        if line.strip().startswith("{") and "original_metric" in line:
            try:
                found = json.loads(line)
            except ValueError:
                pass
    return found


def test_nan_scores_never_pass(spark):
    rows = spark.createDataFrame([(math.nan, 0.5), (0.5, math.nan), (0.5, 0.5)], "a double, b double")
    assert [r[0] for r in rows.select(parity_verdict(F.col("a"), F.col("b"))["passed"]).collect()] == [False, False, True]


def test_padded_times_parse_only_leniently(spark):
    texts = ["2012-03-04 05:06:07 UTC", " 2012-03-04 05:06:07 UTC\t", "2012-03-04 05:06:07 UTC\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "pickup_datetime string")
    parsed = lambda trim: [r.pickup_ts is not None for r in rides.with_pickup_ts(rows, trim).collect()]
    assert parsed(False) == [True, False, False, False]
    assert parsed(True) == [True, True, True, False]

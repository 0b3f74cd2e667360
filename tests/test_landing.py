"""API responses: fetching, splitting bodies and field coverage, on small made-up responses."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F
from voltline.plans.sites import DATE_PLANNED_PATTERN

COLUMNS = "request_id long, status int, fetched_at timestamp, body string"


def _responses(spark, bodies):
    return spark.createDataFrame([(i, s, None, b) for i, (s, b) in enumerate(bodies)], COLUMNS)


def test_planned_times_are_checked(spark):
    dates = ["2024-01-01", "2024-01-01T23:59:59Z", "2024-01-01T99:99", "2024-01-01T10:60", ""]
    got = spark.createDataFrame([(d,) for d in dates], "d string").select(F.col("d").rlike(DATE_PLANNED_PATTERN))
    assert [r[0] for r in got.collect()] == [True, True, False, False, False]

"""Learned and approximate answers, checked against held-out labels and exact values."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from voltline.models import learn
from voltline.plans import insights
from voltline.plans.charging import silver_frames
from voltline.plans.reports import connectors_at_locations
from voltline.session import read_table


def test_outcome_classifier_holdout_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    model, accuracy = learn.train_outcome_model(read_table(spark, root, "checkins"))
    assert accuracy >= 0.90
    scored = learn.score_outcomes(model, read_table(spark, root, "checkins"))
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | (F.col("predicted_positive") != (F.col("probability") >= 0.5)))
    assert bad.count() == 0


def test_power_imputation_fills_every_missing_rating(spark, data_dir):
    out = learn.power_kw_imputation(spark, os.path.join(data_dir, "sf0.001"))
    assert out.where(F.col("filled_kw").isNull()).count() == 0
    assert out.where(~F.col("imputed") & (F.col("filled_kw") != F.col("power_kw"))).count() == 0


def test_power_percentiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = silver_frames(spark, root)
    got = {r.county: r for r in insights.power_percentiles(t).collect()}
    values = {}
    for r in connectors_at_locations(t).where(F.col("power_kw").isNotNull()) \
            .select("county", F.col("power_kw").cast("double").alias("kw")).collect():
        values.setdefault(r.county, []).append(r.kw)
    assert set(got) == set(values)
    for county, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[county].p50_kw), (0.9, got[county].p90_kw)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

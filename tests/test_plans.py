"""Physical plans: filters reach the scan, and nothing funnels into one task."""

from __future__ import annotations

import os

from tests import fixtures as fx
from voltline.plans.charging import stored_silver
from voltline.plans.reports import charger_count_by_state
from voltline.plans.silver import build_silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_is_pushed_into_the_location_scan(spark, data_dir):
    t = stored_silver(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(charger_count_by_state(t))
    scans = [line for line in plan.splitlines() if "charger_location" in line]
    assert any("EqualTo(country_code,US)" in line for line in scans)


def test_silver_build_has_no_single_partition_stage(spark, data_dir, scratch):
    t = build_silver(fx.records(spark, data_dir, fx.SIX_SITES, folder=scratch), fx.zones(spark))
    for df in (t.locations, t.evses, t.connectors):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

"""Site records and whole loads move only what the silver tables need."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.fixtures import SIX_SITES, records
from voltline.operators.upsert import merge_frames
from voltline.plans.silver import site_records


def test_site_records_leave_out_unread_text(spark, data_dir, scratch):
    # A made-up remark in parts of the record that no silver table reads.
    site = json.loads(json.dumps(SIX_SITES[0]))
    site["AddressInfo"]["AccessComments"] = site["Connections"][0]["Comments"] = "remark"
    found = site_records(records(spark, data_dir, [site], folder=scratch))
    text = found.select(F.to_json(F.struct("*"))).first()[0]
    assert "remark" not in text
    assert [c["ID"] for c in found.first()["Connections"]] == [11, 12]
    assert found.first()["Connections"][1]["CurrentType"]["Title"] == "DC"


def test_site_records_are_chosen_once_for_all_later_steps(spark, data_dir, scratch):
    found = site_records(records(spark, data_dir, SIX_SITES, folder=scratch))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan
    assert found.count() == found.select("UUID").distinct().count() > 1


def test_replacing_a_small_table_leaves_the_new_rows_in_place(spark):
    source = spark.range(1000).select("id", F.col("id").alias("v"))
    merged = merge_frames(spark.createDataFrame([(1, 5), (2000, 6)], "id long, v long").coalesce(1).hint("broadcast"),
                          source, "id", check_keys=False, drop_missing=True)
    assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, merged.collect())) == [(i, i) for i in range(1000)]

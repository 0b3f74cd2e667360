"""Whole workflows on six made-up sites."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from tests.fixtures import SIX_SITES, records, zones
from voltline.plans import workflow
from voltline.plans.silver import build_silver


def _responses(spark, rows):
    return spark.createDataFrame(rows, "request_id long, status int, at string, body string").withColumn(
        "fetched_at", F.col("at").cast("timestamp")).drop("at")


def test_replies_become_reports(spark):
    older = [{**SIX_SITES[0], "Connections": []}]
    replies = _responses(spark, [
        (1, 200, "2024-06-01 00:00:00.000001", json.dumps(older)), (2, 200, "2024-06-01 00:00:00.000002", json.dumps(SIX_SITES[:3])),
        (3, 503, "2024-06-01 00:00:00", "busy"), (4, None, "2024-06-01 00:00:00", None),
        (5, 200, "2024-06-02 00:00:00", json.dumps(SIX_SITES[3:] + [{"ID": 7}, 5])), (6, 200, "2024-06-02 00:00:00", "[{")])
    found = workflow.load_feed(replies, zones(spark), "feed_test").collect()
    sums = Counter()
    for r in found:
        sums[r["view_name"]] += r["value"]
    assert sums["us_charger_count_by_state"] == sums["us_charger_count_by_power"] == sums["us_charger_count_by_power_details"] == 5
    indicators = {r["category"]: float(r["value"]) for r in found if r["view_name"] == "us_charging_kpis"}
    assert indicators == {"total_charging_stations": 3, "average_connector_power_kw": 57.25, "unique_operators": 1}
    reasons = {r["request_id"]: r["reason"] for r in spark.table("feed_test.request_outcomes").collect()}
    assert reasons == {1: None, 2: None, 3: "http_status", 4: "no_response", 5: None, 6: "bad_body"}
    assert spark.table("feed_test.site_records").count() == 9


def test_second_landing_replaces_the_first(spark, data_dir, scratch):
    first = records(spark, data_dir, SIX_SITES, 1, folder=scratch)
    second = records(spark, data_dir, SIX_SITES[1:], 2, folder=scratch)
    both = workflow.location_sizes(workflow.load_landings(spark, [first, second], zones(spark), "reload_twice"))
    fresh = workflow.location_sizes(workflow.load_landings(spark, [second], zones(spark), "reload_fresh"))
    assert sorted(both.collect()) == sorted(fresh.collect())
    assert [tuple(r)[1:2] + tuple(r)[4:] for r in sorted(both.collect())] == [
        ("B", 1, 1), ("C", 1, 2), ("D", 1, 0), ("E", 0, 0), ("F", 1, 1)]


def test_documents_hold_every_point_and_plug_once(spark, data_dir, scratch):
    t = build_silver(records(spark, data_dir, SIX_SITES, 1, folder=scratch), zones(spark))
    docs = {r["source_location_id"]: r for r in workflow.nested_locations(t).collect()}
    shape = {k: [[c["connector_id"] for c in e["connectors"]] for e in r["evses"]] for k, r in docs.items()}
    assert shape == {"A": [[11, 12], []], "B": [[21]], "C": [[31, 32]], "D": [[]], "E": [], "F": [[61]]}

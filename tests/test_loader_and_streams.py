"""Run-by-run loading, restarts and streams on small made-up runs."""

from __future__ import annotations

import copy
import os

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.compare import diff, duck, rows_of_duck
from voltline.plans.loader_sql import SILVER_UPSERT_BATCHES_SQL
from voltline.streaming import checkins as cs


def _runs(spark, data_dir, folder):
    """Three runs: the third landed late (larger fetch_id, earlier fetch time)."""
    a, b, c, d, e, _ = copy.deepcopy(fx.SIX_SITES)
    b2 = copy.deepcopy(b)
    b2["OperatorInfo"] = {"Title": "Renamed"}
    b_old = copy.deepcopy(b)
    b_old["OperatorInfo"] = {"Title": "Stale"}
    no_uuid = copy.deepcopy(c)
    no_uuid.update({"ID": 99, "UUID": None})
    r1 = fx.records(spark, data_dir, [a, b, c], 1, "2024-01-01 00:00:00", folder)
    r2 = fx.records(spark, data_dir, [b2, d, no_uuid, b2], 2, "2024-03-01 00:00:00", folder)
    r3 = fx.records(spark, data_dir, [b_old, e], 3, "2024-02-01 00:00:00", folder)
    return r1.unionByName(r2).unionByName(r3)


def _expected(spark, snapshots, zones, folder):
    root = os.path.join(folder, "tables")
    snapshots.write.parquet(os.path.join(root, "poi_snapshots.parquet"))
    zones.write.parquet(os.path.join(root, "tz_polygons.parquet"))
    return rows_of_duck(duck(root), SILVER_UPSERT_BATCHES_SQL)


def problem_free(got, expected):
    problem = diff(got, expected)
    assert not problem, problem
    return True


def _checkin_rows():
    # Made-up check-ins: a repeat delivered in a later file, a late event, a null time.
    ts = "2024-01-{:02d} 10:00:00"
    base = [(1, 10, "Charged Successfully", True, ts.format(1), ts.format(1)),
            (2, 10, "Failed To Charge", False, ts.format(2), ts.format(2)),
            (3, 11, "Charged Successfully", True, ts.format(1), ts.format(12)),
            (4, 11, "Tip/Info", None, None, ts.format(3))]
    later = [(1, 10, "Charged Successfully", True, ts.format(1), ts.format(1)),
             (5, 10, "Charged Successfully", True, ts.format(20), ts.format(21))]
    return base, later


def _write(spark, rows, path):
    cols = "checkin_id long, poi_id long, checkin_status string, is_positive boolean, " \
           "created_at string, received_at string"
    df = spark.createDataFrame(rows, cols)
    full = (df.withColumn("created_at", F.col("created_at").cast("timestamp"))
            .withColumn("received_at", F.col("received_at").cast("timestamp"))
            .withColumn("connection_id", F.lit(None).cast("long"))
            .withColumn("user_ref", F.lit("u1")).withColumn("comment_type", F.lit("General"))
            .withColumn("rating", F.lit(None).cast("int")).withColumn("comment", F.lit("ok")))
    full.coalesce(1).write.parquet(path)
    return full.schema


def test_dedupe_stream_survives_restart(spark, scratch):
    base, later = _checkin_rows()
    inbox, target, ckpt = (os.path.join(scratch, p) for p in ("inbox", "target", "ckpt"))
    schema = _write(spark, base, os.path.join(inbox, "f1"))
    for step in (1, 2):
        if step == 2:
            _write(spark, later, os.path.join(inbox, "f2"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
        cs.start_dedupe_stream(stream, target, ckpt).awaitTermination()
    ids = sorted(r.checkin_id for r in cs.read_dedupe_target(spark, target).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_daily_counts_drop_late_events_and_count_repeats_once(spark, scratch):
    base, later = _checkin_rows()
    # Made-up marker far in the future: it only moves the watermark past the real days.
    marker = [(9, 1, "marker", None, "2030-01-01 00:00:00", "2030-01-01 00:00:00")]
    inbox, target, ckpt = (os.path.join(scratch, p) for p in ("inbox", "target", "ckpt"))
    schema = _write(spark, base + later, os.path.join(inbox, "f1"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
    cs.start_daily_counts_stream(stream, target, ckpt).awaitTermination()
    _write(spark, marker, os.path.join(inbox, "f2"))
    cs.start_daily_counts_stream(stream, target, ckpt).awaitTermination()
    got = sorted((str(r.day), r.checkin_status, r.checkins)
                 for r in spark.read.parquet(target).where("checkin_status != 'marker'").collect())
    assert got == [("2024-01-01", "Charged Successfully", 1), ("2024-01-02", "Failed To Charge", 1),
                   ("2024-01-20", "Charged Successfully", 1)]


def test_latest_stream_is_order_independent(spark, scratch):
    base, later = _checkin_rows()
    inbox, ckpt = os.path.join(scratch, "inbox"), os.path.join(scratch, "ckpt")
    table = cs.LatestTable(spark, os.path.join(scratch, "latest"))
    schema = _write(spark, later, os.path.join(inbox, "f1"))
    _write(spark, base, os.path.join(inbox, "f2"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(inbox)
    cs.start_latest_stream(stream, table, ckpt).awaitTermination()
    got = {r.poi_id: r.checkin_id for r in table.read().collect()}
    assert got == {10: 5, 11: 3}

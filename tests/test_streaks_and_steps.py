"""Failure streaks under late arrival, and single steps of the flat table; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from voltline.operators.nested import struct_expand
from voltline.plans.bronze import ingest_metadata
from voltline.streaming.streaks import StreakAlerts

EVENT = "checkin_id long, poi_id long, created_at timestamp, is_positive boolean"


def at(minute):
    return dt.datetime(2024, 5, 1, 12, 0) + dt.timedelta(minutes=minute)


def alerts_by_hand(events, least):
    found = []
    for site in {e[1] for e in events}:
        own = sorted({e for e in events if e[1] == site and e[2] is not None and e[3] is not None}, key=lambda e: (e[2], e[0]))
        i = 0
        while i < len(own):
            j = i
            while j < len(own) and not own[j][3]:
                j += 1
            if j - i >= least:
                found.append((site, own[i][0], own[i][2], own[i + least - 1][2], j - i, own[j][2] if j < len(own) else None))
            i = j + 1
    return sorted(found)


def test_late_checkins_correct_earlier_alerts(spark, scratch):
    rng = random.Random(3)
    events = [(i, rng.randint(1, 4), at(rng.randint(0, 60)) if rng.random() < 0.95 else None, rng.choice([False, False, True, None]))
              for i in range(120)]
    alerts, seen = StreakAlerts(spark, scratch + "/streaks", min_failures=2, buckets=3), []
    for start in range(0, 120, 40):
        batch = events[start:start + 40]
        seen += batch
        for _ in range(1 if start else 2):  # the first batch is delivered twice
            alerts.apply(spark.createDataFrame(batch + batch[:5], EVENT))
        assert sorted(map(tuple, alerts.read().collect())) == alerts_by_hand(seen, 2)


def test_a_late_success_splits_a_streak_and_can_end_an_alert(spark, scratch):
    alerts = StreakAlerts(spark, scratch + "/streaks", min_failures=3, buckets=2)
    alerts.apply(spark.createDataFrame([(i, 9, at(i), False) for i in range(5)], EVENT))
    assert [r.failures for r in alerts.read().collect()] == [5]
    alerts.apply(spark.createDataFrame([(50, 9, at(2), True)], EVENT))
    assert [(r.first_checkin_id, r.failures, r.recovered_at) for r in alerts.read().collect()] == [(0, 3, at(2))]
    alerts.apply(spark.createDataFrame([(51, 9, at(1), True)], EVENT))
    assert alerts.read().count() == 0


def test_struct_expand_names_and_nulls(spark):
    frame = spark.createDataFrame([(1, ("x", 2)), (2, None)], "id int, a struct<b:string,c:int>")
    found = struct_expand(frame, "a")
    assert found.columns == ["id", "a_b", "a_c"] and sorted(map(tuple, found.collect())) == [(1, "x", 2), (2, None, None)]


def test_ingest_metadata_stamps_source_and_time(spark):
    row = ingest_metadata(spark.range(1), "feed", "/landing/7", "2024-05-01 06:07:08").first()
    assert (row.source_name, row.storage_path, row.created_timestamp) == ("feed", "/landing/7", "2024-05-01T06:07:08Z")
    assert row.ingest_timestamp == dt.datetime(2024, 5, 1, 6, 7, 8)
    stamped = ingest_metadata(spark.range(1), "feed", "", None).select(F.abs(F.unix_timestamp("ingest_timestamp") - F.unix_timestamp())).first()[0]
    assert stamped < 120

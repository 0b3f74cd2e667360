"""Edge cases of the reusable operators, checked against brute-force Python."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from voltline.functions import columns as C
from voltline.operators import nested
from voltline.operators.geo import haversine_km, zone_of_points
from voltline.operators.keys import dense_ids, latest_per_key
from voltline.operators.proximity import nearest_target, proximity_clusters
from voltline.operators.upsert import DuplicateKeyError, merge_frames


def test_flatten_multiplies_sibling_arrays_and_keeps_empty(spark):
    df = spark.createDataFrame(
        [(1, [1, 2], ["a", "b", "c"], [], {"k": "v"}, (5, (6,))),
         (2, None, ["x"], [1.0], None, None)],
        "id int, a array<int>, b array<string>, c array<double>, m map<string,string>, "
        "s struct<p:int, q:struct<r:int>>")
    flat = nested.flatten_nested(df)
    assert set(flat.columns) == {"id", "a", "b", "c", "m", "s_p", "s_q_r"}
    counts = {r.id: r["count"] for r in flat.groupBy("id").count().collect()}
    assert counts == {1: 6, 2: 1}
    row2 = flat.where("id = 2").first()
    assert row2.a is None and row2.s_p is None and row2.m is None


def test_flatten_rejects_name_collisions(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        nested.flatten_nested(df)


def test_fan_out_counts(spark, monkeypatch):
    monkeypatch.setattr(nested, "FAN_OUT_CHUNK", 4)
    df = spark.createDataFrame([("n", None), ("m", -1), ("z", 0), ("o", 1), ("t", 12)],
                               "u string, n long")
    ids = nested.evse_fan_out(df, "u", "n").select("source_evse_id", "point").collect()
    got = sorted((r.source_evse_id for r in ids), key=lambda s: (s[0], int(s.split("-")[1])))
    assert got == ["n-1", "o-1"] + [f"t-{i}" for i in range(1, 13)]


def test_power_decimal_and_bands(spark):
    df = spark.createDataFrame([(7.004,), (7.005,), (99999.99,), (100000.0,), (-3.0,), (None,)],
                               "kw double")
    got = [r[0] for r in df.select(C.power_decimal("kw")).collect()]
    assert got == [Decimal("7.00"), Decimal("7.01"), Decimal("99999.99"), None,
                   Decimal("-3.00"), None]
    kw = spark.createDataFrame([(v,) for v in (7.0, 7.01, 22.0, 22.01, 50.0, 50.01, -1.0, None)],
                               "kw double")
    bands = [r[0] for r in kw.select(C.power_band("kw")).collect()]
    assert bands == ["Slow (<= 7 kW)", "Fast (> 7 kW and <= 22 kW)",
                     "Fast (> 7 kW and <= 22 kW)", "Rapid (> 22 kW and <= 50 kW)",
                     "Rapid (> 22 kW and <= 50 kW)", "Ultra-Rapid (> 50 kW)",
                     "Slow (<= 7 kW)", "Ultra-Rapid (> 50 kW)"]


def test_planned_date(spark):
    df = spark.createDataFrame([("2024-02-29T00:00:00Z",), ("2023-02-29",), ("31/12/2023",),
                                ("TBD",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(C.planned_date("d")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-02-29", None, None, None, None, None]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    rng = random.Random(parts)
    rows = [(rng.choice([None, 1, 2, 2, 2, 3]), f"u{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "a long, u string").repartition(parts)
    got = {r.u: r.id for r in dense_ids(df, ["a", "u"], "id", start=10, partitions=parts).collect()}
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert got == {u: 10 + i for i, (_, u) in enumerate(expected)}


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "a long, u string")
    assert dense_ids(df, ["a", "u"], "id", partitions=4).count() == 0


def test_latest_per_key_breaks_ties_by_run(spark):
    df = spark.createDataFrame([(1, 10, 1, "old"), (1, 10, 2, "new"), (1, 5, 3, "late"),
                                (2, 1, 1, "only")], "ID long, fetched_at long, fetch_id long, v string")
    got = {r.ID: r.v for r in latest_per_key(df).collect()}
    assert got == {1: "new", 2: "only"}


def test_merge_keeps_nulls_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "t")], "k long, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "s")], "k long, v string")
    merged = merge_frames(target, source, "k", origin_col="origin")
    got = sorted((r.k, r.v, r.origin) for r in merged.collect() if r.k is not None)
    assert got == [(1, "a", "target"), (2, None, "source"), (3, "c", "source")]
    assert merged.where("k is null").count() == 2
    again = merge_frames(merged.drop("origin"), source, "k").where("k is not null")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, None), (3, "c")]
    with pytest.raises(DuplicateKeyError):
        merge_frames(target, source.union(source), "k")


def _square(x0, y0, x1, y1):
    return [{"lon": float(x), "lat": float(y)}
            for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def test_zone_lookup_with_hole_slant_and_overlap(spark):
    zones = spark.createDataFrame([
        (1, "Z/outer", 1, _square(0, 0, 10, 10)),
        (2, "Z/outer", 1, _square(4, 4, 6, 6)),          # hole in Z/outer
        (3, "Z/inner", 2, _square(4, 4, 6, 6)),          # fills the hole
        (4, "Z/slant", 3, [{"lon": 20.0, "lat": 0.0}, {"lon": 30.0, "lat": 0.0},
                           {"lon": 20.0, "lat": 10.0}, {"lon": 20.0, "lat": 0.0}]),
        (5, "A/over", 4, _square(8, 8, 12, 12)),         # overlaps Z/outer
    ], "ring_id long, tzid string, polygon_id long, ring array<struct<lon:double,lat:double>>")
    pts = spark.createDataFrame([(1.0, 1.0), (5.0, 5.0), (5.0, 22.0), (5.0, 28.0), (9.0, 9.0),
                                 (50.0, 50.0), (None, 1.0)], "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r.tzid for r in zone_of_points(pts, zones).collect()}
    assert got == {(1.0, 1.0): "Z/outer", (5.0, 5.0): "Z/inner", (5.0, 22.0): "Z/slant",
                   (5.0, 28.0): None, (9.0, 9.0): "A/over", (50.0, 50.0): None}


def _hv(a, b, r=6371.0088):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_target_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, rng.uniform(-60, 60), rng.uniform(-179.9, 179.9)) for i in range(1, 150)]
    pts += [(200, 10.0, 10.0), (201, 10.0, 10.0), (202, 10.0, 10.0)]   # shared coordinates
    targets = [p for p in pts if p[0] % 3 == 0 or p[0] >= 200]
    df = spark.createDataFrame(pts, "ID long, lat double, lon double")
    tg = spark.createDataFrame(targets, "ID long, lat double, lon double")
    got = {r.ID: (r.nearest_ID, r.distance_km) for r in nearest_target(df, tg).collect()}
    for pid, la, lo in pts:
        cands = sorted((_hv((la, lo), (tl, tn)), tid) for tid, tl, tn in targets if tid != pid)
        assert got[pid][0] == cands[0][1]
        assert got[pid][1] == pytest.approx(cands[0][0], abs=1e-6)


def test_clusters_chain_transitively_and_group_shared_points(spark):
    step = 0.02 / 111.2  # about 20 m of latitude
    pts = [(1, 0.0, 0.0), (2, step, 0.0), (3, 2 * step, 0.0), (4, 1.0, 1.0)]
    pts += [(10 + i, 5.0, 5.0) for i in range(20)]                 # one hot coordinate
    rng = random.Random(5)
    jitter = 0.00003  # a few metres: many distinct coordinates in one spot
    pts += [(100 + i, 7.0 + rng.uniform(0, jitter), 7.0 + rng.uniform(0, jitter))
            for i in range(40)]
    df = spark.createDataFrame(pts, "ID long, lat double, lon double")
    got = {r.ID: (r.cluster_id, r.cluster_size) for r in proximity_clusters(df).collect()}
    assert got[1] == got[2] == got[3] == (1, 3)
    assert 4 not in got
    assert all(got[10 + i] == (10, 20) for i in range(20))
    assert all(got[100 + i] == (100, 40) for i in range(40))


def test_haversine_known_distance(spark):
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert d == pytest.approx(2 * math.pi * 6371.0088 / 360, rel=1e-9)


def test_long_chain_is_one_cluster(spark):
    """300 sites, each within reach of the next only."""
    rows = [(i, 40.0 + i * 0.0002, -75.0) for i in range(300)]
    df = spark.createDataFrame(rows, "ID long, lat double, lon double")
    got = proximity_clusters(df).collect()
    assert len(got) == 300 and {(r.cluster_id, r.cluster_size) for r in got} == {(0, 300)}


def test_whole_load_replaces_what_it_no_longer_delivers(spark):
    from voltline.operators.upsert import merge_frames
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(1, "b")], "k long, v string")
    assert [tuple(r) for r in merge_frames(old, new, "k", drop_missing=True).collect()] == [(1, "b")]
    assert merge_frames(old, new, "k").count() == 2


def test_ids_beyond_int_stop_the_job(spark):
    from voltline.functions.columns import int_id
    df = spark.createDataFrame([(1,), (None,)], "id long")
    assert [r[0] for r in df.select(int_id("id")).collect()] == [1, None]
    with pytest.raises(Exception, match="beyond the INT range"):
        spark.createDataFrame([(2**31,)], "id long").select(int_id("id")).collect()

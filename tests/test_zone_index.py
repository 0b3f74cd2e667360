"""The zone cell index against plain ray casting, on made-up polygons."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from voltline.operators.geo import zone_of_points
from voltline.operators.zone_index import build_zone_index, zones_holding

RINGS = "ring_id long, tzid string, polygon_id long, ring array<struct<lon:double,lat:double>>"


def _star(rng, x, y, size, corners):
    turn = [2 * math.pi * i / corners for i in range(corners)]
    ring = [(x + size * rng.uniform(0.4, 1) * math.cos(t), y + size * rng.uniform(0.4, 1) * math.sin(t)) for t in turn]
    return [*ring, ring[0]]


def _inside(rings, x, y):
    crossed = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            crossed += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return crossed % 2 == 1


def test_lookup_equals_ray_casting(spark):
    rng = random.Random(6)
    square = [(-10.0, 40.0), (-2.0, 40.0), (-2.0, 48.0), (-10.0, 48.0), (-10.0, 40.0)]
    hole = [(-8.0, 42.0), (-4.0, 42.0), (-4.0, 46.0), (-8.0, 46.0), (-8.0, 42.0)]
    shapes = {1: ("b", [square, hole]), 2: ("a", [_star(rng, 3, 10, 12, 40)]), 3: ("c", [_star(rng, 8, 14, 9, 7)]),
              4: ("d", [_star(rng, 179, -60, 0.3, 5)])}
    rows = [(i * 10 + k, tz, i, [{"lon": float(x), "lat": float(y)} for x, y in ring])
            for i, (tz, rings) in shapes.items() for k, ring in enumerate(rings)]
    points = [(rng.uniform(-12, 20), rng.uniform(-5, 50)) for _ in range(3000)]
    points += [(179 + rng.uniform(-0.4, 0.4), -60 + rng.uniform(-0.4, 0.4)) for _ in range(200)]
    points += [(float(x), float(y)) for x in range(-11, -1) for y in range(39, 50)]  # corners and edges of cells and polygons
    zones = spark.createDataFrame(rows, RINGS)
    frame = spark.createDataFrame([*points, (None, 1.0), (float("nan"), 1.0)], "longitude double, latitude double")
    found = {(r.longitude, r.latitude): r.tzid for r in zone_of_points(frame, zones).where("NOT isnan(longitude)").collect()}
    assert found == {(x, y): min((tz for tz, rings in shapes.values() if _inside(rings, x, y)), default=None) for x, y in points}


def test_only_border_cells_meet_edges(spark):
    zone = [{"lon": x, "lat": y} for x, y in [(0.1, 0.1), (63.9, 0.1), (63.9, 63.9), (0.1, 63.9), (0.1, 0.1)]]
    index = build_zone_index(spark.createDataFrame([(1, "a", 1, zone)], RINGS))
    assert index.cells.where("NOT border AND level = 0").count() == 36
    points = spark.createDataFrame([(32.0, 32.0), (0.11, 5.0)], "px double, py double")
    assert {r.px: r.border for r in zones_holding(points, index).collect()} == {32.0: False, 0.11: True}
    assert index.cells.where("border").agg(F.min("level")).first()[0] == 5
    assert zones_holding(points.limit(0), index).count() == 0

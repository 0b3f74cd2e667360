"""Prices, reach on fast chargers and freshness of site data."""

from __future__ import annotations

import math
import os

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from voltline.operators.reach import fewest_hops
from voltline.plans import freshness, motorists

PRICES = [
    ("$0.35 per kWh + $1 session", ("$", 0.35, None, 1.0)),
    ("0,39 €/KWH", ("€", 0.39, None, None)),
    ("£1,234.50 an HOUR, then 2 £ per hour", ("£", None, 1234.5, None)),
    ("5 € 7 per hour", ("€", None, 7.0, None)),
    ("3 hours for $ 4", ("$", None, None, None)),
    ("12 per kWh", (None, None, None, None)),
    ("$0.5kWh/$2session", ("$", 0.5, None, 2.0)),
    ("$1.2.3, hourly or by the kWh", ("$", 12.3, None, None)),
    ("", (None, None, None, None)),
    ("\u0001$5\u0002 session", ("$", None, None, 5.0)),
]


def test_amounts_of_price_texts(spark):
    rows = [(i, 1, text) for i, (text, _) in enumerate(PRICES)] + [(90, 1, " fReE\n"), (91, 1, None), (92, 1, "Free for customers")]
    frame = spark.createDataFrame(rows, "ID long, fetch_id long, UsageCost string").selectExpr("*", "timestamp_seconds(fetch_id) AS fetched_at")
    found = {r[0]: tuple(r)[1:] for r in motorists.tariffs(frame).collect()}
    for i, (text, wanted) in enumerate(PRICES):
        assert found[i] == (*wanted, False), text
    assert [found[i][-1] for i in (90, 91, 92)] == [True, None, False]


def distance(a, b) -> float:
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def searched(points: dict, start: int, range_km: float) -> dict:
    """Breadth-first search over all pairs."""
    hops, frontier = {start: 0}, [start]
    while frontier:
        new = [p for p in points if p not in hops and any(distance(points[p], points[f]) <= range_km for f in frontier)]
        hops |= {p: hops[frontier[0]] + 1 for p in new}
        frontier = new
    return hops


@pytest.mark.parametrize("range_km", [60.0, 250.0, 900.0, 30000.0])
def test_reach_equals_a_plain_search(spark, data_dir, range_km):
    sites = motorists.fast_sites(spark.read.parquet(os.path.join(data_dir, "sf0.001", "poi_snapshots.parquet"))).cache()
    points = {r.ID: (r.lat, r.lon) for r in sites.collect()}
    start = min(points)
    assert {r.ID: r.hops for r in fewest_hops(sites, start, range_km).collect()} == searched(points, start, range_km)


def test_reach_at_one_place_over_the_date_line_and_without_a_start(spark):
    points = spark.createDataFrame([(1, 0.5, 179.9), (2, 0.5, 179.9), (3, 0.5, -179.9), (4, 89.9, 0.0), (5, 0.5, -178.0)],
                                   "ID long, lat double, lon double")
    assert sorted(map(tuple, fewest_hops(points, 1, 250.0).collect())) == [(1, 0), (2, 1), (3, 1), (5, 1)]
    assert sorted(map(tuple, fewest_hops(points, 1, 0.0).collect())) == [(1, 0), (2, 1)]
    assert fewest_hops(points, 7, 250.0).count() == 0
    assert fewest_hops(points.limit(0), 1, 250.0).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_freshness_equals_reference_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    con = duck(root)
    con.execute(f"CREATE VIEW landing_requests AS SELECT * FROM read_parquet('{root}/landing_requests.parquet')")
    assert not diff(rows_of_spark(freshness.site_freshness(spark, root)), rows_of_duck(con, freshness.SITE_FRESHNESS_SQL))

"""Six made-up sites through silver and the reports, default and as-written modes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests import fixtures as fx
from voltline.plans import reports
from voltline.plans.silver import build_silver, build_silver_as_written


@pytest.fixture()
def six(spark, data_dir, scratch):
    return fx.records(spark, data_dir, fx.SIX_SITES, folder=scratch), fx.zones(spark)


def _g1(t, as_written=False):
    return sorted((r.county, r.city, r.charger_type, r.charger_count)
                  for r in reports.charger_count_by_state(t, as_written).collect())


def test_default_tables(six):
    t = build_silver(*six)
    loc = {r.source_location_id: r for r in t.locations.collect()}
    assert [loc[u].location_id for u in "ABCDEF"] == [1, 2, 3, 4, 5, 6]
    assert loc["A"].address == "1 Main St Lot B" and loc["B"].address is None
    assert loc["A"].status == "PLANNED" and loc["C"].status == "ACTIVE"
    assert loc["A"].timezone == "America/Chicago" and loc["C"].timezone == "America/Los_Angeles"
    assert loc["D"].timezone is None and loc["F"].timezone is None
    assert str(loc["A"].commissioned) == "2024-03-31"
    ev = sorted((r.evse_id, r.source_evse_id) for r in t.evses.collect())
    assert [s for _, s in ev] == ["A-1", "A-2", "B-1", "C-1", "D-1", "F-1"]
    con = {r.connector_id: r.evse_id for r in t.connectors.collect()}
    assert con == {11: 1, 12: 1, 21: 3, 31: 4, 32: 4, 61: 6}


def test_default_reports(six):
    t = build_silver(*six)
    assert _g1(t) == [("NV", "Reno", "DC", 1), ("NV", "Reno", "Unknown", 1),
                      ("TX", "Austin", "AC", 2), ("TX", "Austin", "DC", 1)]
    bands = {r.power_category: r.charger_count for r in reports.charger_count_by_power(t).collect()}
    assert bands == {"Slow (<= 7 kW)": 1, "Fast (> 7 kW and <= 22 kW)": 1,
                     "Rapid (> 22 kW and <= 50 kW)": 1, "Ultra-Rapid (> 50 kW)": 2}
    months = [(str(r.month)[:7], r.charging_stations_count)
              for r in reports.stations_commissioned_over_time(t).collect()]
    assert months == [("2024-03", 2), ("2024-05", 1)]
    kpi = reports.charging_kpis(t).first()
    assert (kpi[0], kpi[1], kpi[2]) == (3, Decimal("57.250000"), 1)


def test_as_written_tables_and_reports(six):
    t = build_silver_as_written(*six)
    locs = [r.source_location_id for r in t.locations.orderBy("location_id").collect()]
    assert locs == list("AABCCDEF")
    con = {r.connector_id: r.evse_id for r in t.connectors.collect()}
    assert con == {11: 1, 12: 3, 21: 5, 31: 6, 32: 7, None: 8, 61: 9}
    assert _g1(t, True) == [("NV", "Reno", "AC", 1), ("NV", "Reno", "DC", 1),
                            ("NV", "Reno", "Unknown", 1), ("TX", "Austin", "AC", 1),
                            ("TX", "Austin", "DC", 1)]
    kpi = reports.charging_kpis(t, as_written=True).first()
    assert (kpi[0], kpi[1], kpi[2]) == (5, Decimal("57.250000"), 2)
    months = [(str(r.month)[:7], r.charging_stations_count)
              for r in reports.stations_commissioned_over_time(t).collect()]
    assert months == [("2024-03", 4), ("2024-05", 1)]


def test_reports_agree_on_totals(six):
    t = build_silver(*six)
    total = sum(r.charger_count for r in reports.charger_count_by_state(t).collect())
    assert total == sum(r.charger_count for r in reports.charger_count_by_power(t).collect())
    assert total == sum(r.charger_count
                        for r in reports.charger_count_by_power_details(t).collect())

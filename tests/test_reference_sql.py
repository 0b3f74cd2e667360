"""Every job with reference SQL returns exactly what the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from voltline.plans import (bronze, bronze_sql, charging, charging_sql,
                            insights, insights_sql, network, network_sql, sites,
                            sites_sql)

CASES = [
    ("silver_locations", charging.silver_locations, charging_sql.SILVER_LOCATIONS_SQL),
    ("silver_evses", charging.silver_evses, charging_sql.SILVER_EVSES_SQL),
    ("silver_connectors", charging.silver_connectors, charging_sql.SILVER_CONNECTORS_SQL),
    ("charger_count_by_state", charging.charger_count_by_state,
     charging_sql.CHARGER_COUNT_BY_STATE_SQL),
    ("charger_count_by_power_details", charging.charger_count_by_power_details,
     charging_sql.CHARGER_COUNT_BY_POWER_DETAILS_SQL),
    ("charger_count_by_power", charging.charger_count_by_power,
     charging_sql.CHARGER_COUNT_BY_POWER_SQL),
    ("stations_commissioned_over_time", charging.stations_commissioned_over_time,
     charging_sql.STATIONS_COMMISSIONED_OVER_TIME_SQL),
    ("charging_kpis", charging.charging_kpis, charging_sql.CHARGING_KPIS_SQL),
    ("silver_partitioned_export", charging.silver_partitioned_export,
     charging_sql.SILVER_PARTITIONED_EXPORT_SQL),
    ("flatten_nested", sites.flatten_snapshots, bronze_sql.FLATTEN_NESTED_SQL),
    ("column_profile", sites.column_profile, bronze_sql.COLUMN_PROFILE_SQL),
    ("sql_evse_ids", bronze.sql_evse_ids, bronze_sql.SQL_EVSE_IDS_SQL),
    ("sql_timezone", bronze.sql_timezone, bronze_sql.SQL_TIMEZONE_SQL),
    ("sql_connector_ids", bronze.sql_connector_ids, bronze_sql.SQL_CONNECTOR_IDS_SQL),
]
CASES += [(n, getattr(sites, n), getattr(sites_sql, n.upper() + "_SQL")) for n in (
    "latest_site_state", "charger_density_grid", "connectors_by_type", "operator_site_counts",
    "operator_title_duplicates", "sites_without_connectors", "usage_type_mix",
    "late_landing_report", "repeated_rows_report", "snapshot_validation", "status_transitions",
    "operator_changes", "location_change_log", "connector_changes", "scd2_location_history",
    "run_delta_summary", "surrogate_key", "timezone_lookup", "merge_upsert", "nearest_dc_site",
    "duplicate_site_clusters")]
CASES += [(n, getattr(insights, n), getattr(insights_sql, n.upper() + "_SQL")) for n in (
    "operator_share_by_state", "top_operators_by_state", "counts_rollup", "current_type_pivot",
    "cumulative_stations_by_month", "commissioned_yoy_by_state", "power_stats_by_connector_type",
    "power_capacity_by_state", "connectors_per_site_histogram", "sites_by_timezone")]
CASES += [(n, getattr(network, n), getattr(network_sql, n.upper() + "_SQL")) for n in (
    "address_standardization", "network_growth", "operator_availability_monthly",
    "connector_uptime_daily", "operator_coverage_gaps", "silver_evse_history")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    root = os.path.join(data_dir, scale)
    con = duck(root)
    df = job(spark, root)
    names = [d[0] for d in con.execute(sql).description]
    idx = [df.columns.index(n) for n in names]
    got = [tuple(row[i] for i in idx) for row in rows_of_spark(df)]
    problem = diff(got, rows_of_duck(con, sql))
    assert not problem, f"{name} at {scale}:\n{problem}"

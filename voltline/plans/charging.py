"""Runnable jobs over an input folder: silver load, report views and reports.

Each job takes ``(spark, root)`` where ``root`` holds the input tables
(``poi_snapshots``, ``tz_polygons``, ...) as Parquet, and returns a DataFrame.
Jobs that persist state write catalog tables under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators.upsert import upsert_table
from voltline.plans import reports
from voltline.plans.silver import SilverTables, build_silver, build_silver_as_written
from voltline.schemas import CONNECTOR_SCHEMA, EVSE_SCHEMA, LOCATION_SCHEMA
from voltline.session import input_signature, read_table, table_path
from voltline.sources.catalog import create_namespace, create_typed_table

SILVER_NAMESPACE = "charging_silver"
REPORT_NAMESPACE = "charging_reports"


def namespaces(root: str) -> tuple[str, str]:
    """Silver and report namespaces of one input folder.

    Each landing folder feeds its own silver tables, so loads of different
    feeds never upsert into each other's tables.
    """
    import hashlib
    import os
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:10]
    return f"{SILVER_NAMESPACE}_{tag}", f"{REPORT_NAMESPACE}_{tag}"

TABLES = (("locations", "charger_location", LOCATION_SCHEMA, "location_id"),
          ("evses", "charger_evse", EVSE_SCHEMA, "evse_id"),
          ("connectors", "charger_connector", CONNECTOR_SCHEMA, "connector_id"))


def silver_frames(spark: SparkSession, root: str, as_written: bool = False) -> SilverTables:
    """The three silver tables of ``root``'s snapshots, as DataFrames (not stored)."""
    snapshots = read_table(spark, root, "poi_snapshots")
    zones = read_table(spark, root, "tz_polygons")
    build = build_silver_as_written if as_written else build_silver
    return build(snapshots, zones)


def store_silver(spark: SparkSession, t: SilverTables, namespace: str = SILVER_NAMESPACE,
                 which: tuple[str, ...] = ("locations", "evses", "connectors")) -> SilverTables:
    """Create the namespace and typed tables if missing, then upsert each table on its key.

    A load is a whole landing with ids numbered anew, so rows that it does not
    deliver leave the tables; otherwise old ids would point at other sites.

    Null keys are dropped before the upsert (a null key would never match and
    would be inserted again on every run).
    """
    create_namespace(spark, namespace)
    out = {}
    for attr, name, schema, key in TABLES:
        table = f"{namespace}.{name}"
        create_typed_table(spark, table, schema)
        if attr in which:
            source = getattr(t, attr).where(F.col(key).isNotNull())
            upsert_table(spark, table, source, key, check_keys=False, drop_missing=True)
        out[attr] = spark.table(table)
    return SilverTables(**out)


# Input signature of the last silver load per session and namespace.
_LOADED: dict = {}


def load_silver(spark: SparkSession, root: str, namespace: str | None = None) -> SilverTables:
    """Load all three silver tables from ``root`` unless this session already loaded
    exactly these input files into ``namespace``; returns the catalog tables."""
    namespace = namespace or namespaces(root)[0]
    sig = input_signature(spark, table_path(root, "poi_snapshots"), table_path(root, "tz_polygons"))
    key = (id(spark), namespace)
    if _LOADED.get(key) != sig or not spark.catalog.tableExists(f"{namespace}.charger_location"):
        store_silver(spark, silver_frames(spark, root), namespace)
        _LOADED[key] = sig
    return SilverTables(**{attr: spark.table(f"{namespace}.{name}")
                           for attr, name, _s, _k in TABLES})


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    """Load the silver tables and return the location table (one row per site)."""
    return load_silver(spark, root).locations


def silver_evses(spark: SparkSession, root: str) -> DataFrame:
    """Load the silver tables and return the charge-point table."""
    return load_silver(spark, root).evses


def silver_connectors(spark: SparkSession, root: str) -> DataFrame:
    """Load the silver tables and return the connector table."""
    return load_silver(spark, root).connectors


def stored_silver(spark: SparkSession, root: str) -> SilverTables:
    """Load the silver tables from ``root`` and publish the report views."""
    silver_ns, report_ns = namespaces(root)
    t = load_silver(spark, root, silver_ns)
    reports.publish_views(spark, silver_ns, report_ns)
    return t


def charger_count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """US connectors per state, city and current type."""
    return reports.charger_count_by_state(stored_silver(spark, root))


def charger_count_by_power_details(spark: SparkSession, root: str) -> DataFrame:
    """US connectors per power band, state and operator."""
    return reports.charger_count_by_power_details(stored_silver(spark, root))


def charger_count_by_power(spark: SparkSession, root: str) -> DataFrame:
    """US connectors per power band."""
    return reports.charger_count_by_power(stored_silver(spark, root))


def stations_commissioned_over_time(spark: SparkSession, root: str) -> DataFrame:
    """US locations commissioned per month, in month order."""
    return reports.stations_commissioned_over_time(stored_silver(spark, root))


def charging_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of US KPIs."""
    return reports.charging_kpis(stored_silver(spark, root))


def charger_count_by_state_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The state report with per-row locations and the EVSE-id-to-location-id join."""
    return reports.charger_count_by_state(silver_frames(spark, root, True), as_written=True)


def charger_count_by_power_details_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The power-band detail report with the legacy per-row tables and joins."""
    return reports.charger_count_by_power_details(silver_frames(spark, root, True),
                                                  as_written=True)


def stations_commissioned_over_time_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report counting one location per flattened row."""
    return reports.stations_commissioned_over_time(silver_frames(spark, root, True))


def charging_kpis_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The KPI row with the legacy per-row tables and joins."""
    return reports.charging_kpis(silver_frames(spark, root, True), as_written=True)


def gold_views_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five report views over stored silver tables; rows per view."""
    stored_silver(spark, root)
    report_ns = namespaces(root)[1]
    counts = []
    for name in reports.REPORT_VIEWS:
        n = spark.table(f"{report_ns}.{name}").count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def export_by_country(locations: DataFrame, folder: str) -> DataFrame:
    """Write locations partitioned by country_code (nulls in their own partition).

    Each export goes to a new folder, which replaces the previous one for
    readers of the returned path; reading it back is checked against the
    source rows, both whole and per partition.
    """
    locations.write.mode("errorifexists").partitionBy("country_code").parquet(folder)
    back = locations.sparkSession.read.parquet(folder)
    cols = locations.columns
    if back.select(*cols).exceptAll(locations.select(*cols)).limit(1).count() or \
            locations.select(*cols).exceptAll(back.select(*cols)).limit(1).count():
        raise AssertionError(f"partitioned export at {folder} does not match its source")
    return back


def silver_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the location table partitioned by country and count rows per partition."""
    from voltline.session import work_path
    locations = silver_locations(spark, root)
    back = export_by_country(locations, work_path(spark, "exports", "charger_location"))
    return back.groupBy("country_code").agg(F.count(F.lit(1)).alias("locations"))

"""Single pipeline steps as jobs over the input tables.

Each job applies one operator of the pipeline to the input (or to data Spark
derives from it) so the step can be run, inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions import columns as C
from voltline.operators.keys import distinct_records, first_per_key, latest_site_records
from voltline.operators.nested import (array_explode_outer, connector_source_id, evse_fan_out,
                                       struct_expand, unique_connections)
from voltline.plans import charging, landing, reports
from voltline.plans.bronze import bronze_ingest
from voltline.session import read_table
from voltline.sources.api import response_elements
from voltline.sources import catalog


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poi_snapshots")


def json_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Split each usable API response into one raw JSON record per array element."""
    return response_elements(read_table(spark, root, "api_responses")).select(
        "request_id", "element_no", "record")


def json_landing_write(spark: SparkSession, root: str) -> DataFrame:
    """Land the records as JSON Lines and read the landing table back."""
    landing.landing_ingest(spark, root)
    landed = spark.table(f"{landing.LANDING_NAMESPACE}.site_records")
    return landed.select(F.get_json_object("value", "$.ID").cast("long").alias("ID"),
                         F.col("value").alias("record"))


def landing_stage(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing stage and report landed and quarantined counts."""
    catalog.create_namespace(spark, landing.LANDING_NAMESPACE)
    _rows, count = landing.land(read_table(spark, root, "api_responses"),
                                f"{landing.LANDING_NAMESPACE}.site_records",
                                f"{landing.LANDING_NAMESPACE}.response_quarantine")
    quarantined = spark.table(f"{landing.LANDING_NAMESPACE}.response_quarantine")
    return quarantined.agg(F.lit(count).cast("long").alias("landed_records"),
                           F.count(F.lit(1)).alias("quarantined_responses"))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Count the site records delivered by usable API responses."""
    return response_elements(read_table(spark, root, "api_responses")).agg(
        F.count(F.lit(1)).alias("records"))


def overwrite_latest_sites(spark: SparkSession, root: str) -> DataFrame:
    """Replace a catalog table with each site's latest record and read it back."""
    from voltline.plans.sites import latest_state
    catalog.create_namespace(spark, "charging_state")
    return catalog.table_overwrite(latest_state(_snapshots(spark, root)),
                                   "charging_state.latest_sites")


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan the stored location table of this input."""
    silver_ns = charging.namespaces(root)[0]
    charging.load_silver(spark, root)
    return spark.table(f"{silver_ns}.charger_location")


def struct_expand_address(spark: SparkSession, root: str) -> DataFrame:
    """Expand the address struct into AddressInfo_<field> columns."""
    return struct_expand(_snapshots(spark, root).select("ID", "fetch_id", "AddressInfo"),
                         "AddressInfo")


def array_explode_connections(spark: SparkSession, root: str) -> DataFrame:
    """One row per plug of each record; records without plugs keep one null row."""
    return array_explode_outer(_snapshots(spark, root).select("ID", "fetch_id", "Connections"),
                               "Connections")


def evse_fan_out_sites(spark: SparkSession, root: str) -> DataFrame:
    """Each site's charge-point ids from its latest record's point count."""
    sites = latest_site_records(_snapshots(spark, root), "UUID", "NumberOfPoints") \
        .where(F.col("UUID").isNotNull())
    return evse_fan_out(sites.select("ID", "UUID", "NumberOfPoints"), "UUID", "NumberOfPoints")


def connector_source_ids(spark: SparkSession, root: str) -> DataFrame:
    """Connector source ids '<uuid>-<k>' of each latest record's unique plugs."""
    sites = latest_site_records(_snapshots(spark, root), "UUID", "Connections")
    plugs = sites.select("ID", "UUID", F.explode(unique_connections(F.col("Connections"))).alias("p"))
    return plugs.select("ID", F.col("p.conn.ID").alias("connection_id"),
                        connector_source_id("UUID", F.col("p.k")).alias("source_connector_id"))


def filter_country(spark: SparkSession, root: str) -> DataFrame:
    """US locations of the silver location table."""
    return charging.load_silver(spark, root).locations.where(C.is_us("country_code"))


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """US locations with a commissioning date."""
    return filter_country(spark, root).where(F.col("commissioned").isNotNull())


def join_connector_location(spark: SparkSession, root: str) -> DataFrame:
    """Connectors joined straight to locations on evse_id = location_id (legacy join)."""
    t = charging.silver_frames(spark, root, as_written=True)
    return reports.connectors_at_locations(t, as_written=True).select(
        "connector_id", "location_id", "county", "city", "power_type", "power_kw")


def join_connector_evse_location(spark: SparkSession, root: str) -> DataFrame:
    """Connectors joined to their EVSE and that EVSE's location (US)."""
    t = charging.load_silver(spark, root)
    return reports.connectors_at_locations(t).select(
        "connector_id", "evse_id", "location_id", "county", "city", "power_type", "power_kw")


def select_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Landed records without repeated deliveries."""
    return distinct_records(_snapshots(spark, root))


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per plug id over all latest records, keeping the lowest site ID."""
    sites = latest_site_records(_snapshots(spark, root), "Connections")
    plugs = sites.select("ID", F.explode(unique_connections(F.col("Connections"))).alias("p")) \
        .select("ID", F.col("p.conn.ID").alias("connection_id"), F.col("p.k").alias("k"))
    return first_per_key(plugs, ["connection_id"], ["ID", "k"])


def ordinal_within_key(spark: SparkSession, root: str) -> DataFrame:
    """Each site's flattened rows numbered 1..k (from the bronze table)."""
    return bronze_ingest(spark, root).select("ID", "fetch_id", "Connections_ID",
                                             "Connections_num_of_points")


def site_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per location: address, status, month bucket and audit time, as the silver table derives them."""
    loc = charging.load_silver(spark, root).locations
    return loc.select("location_id", "address", "status",
                      C.month_bucket("commissioned").alias("month"),
                      C.iso_text("created").alias("created_text"))


def connector_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per connector: current-type class and power band."""
    con = charging.load_silver(spark, root).connectors
    return con.select("connector_id", C.current_type_class("power_type").alias("charger_type"),
                      C.power_band("power_kw").alias("power_category"))

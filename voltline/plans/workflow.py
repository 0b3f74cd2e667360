"""Whole workflows: from API replies to the reports, repeated loads, and the document export."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.plans import charging, reports
from voltline.plans.bronze import bronze_rows
from voltline.plans.landing import NothingToLoad, require_usable
from voltline.plans.silver import SilverTables, build_silver, site_fields, site_records
from voltline.schemas import SITE_RECORD
from voltline.session import read_table
from voltline.sources.api import classify, response_elements
from voltline.sources.catalog import Publication, create_namespace, table_overwrite

log = logging.getLogger(__name__)

FEED_NAMESPACE = "charging_feed"
EXPORT_NAMESPACE = "charging_exports"
#: Keeps the microseconds of fetch times in JSON files.
LANDED_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Report columns by the name they have in the joint list of all reports.
_VIEW_COLUMNS = {
    "us_charger_count_by_state": {"county": "county", "city": "city", "category": "charger_type", "value": "charger_count"},
    "us_charger_count_by_power_details": {"county": "county", "operator": "operator", "category": "power_category",
                                          "value": "charger_count"},
    "us_charger_count_by_power": {"category": "power_category", "value": "charger_count"},
    "us_charging_stations_commissioned_over_time": {"month": "month", "value": "charging_stations_count"},
}
_KPIS = ("total_charging_stations", "average_connector_power_kw", "unique_operators")
_LISTED = {"county": "string", "city": "string", "operator": "string", "category": "string", "month": "timestamp",
           "value": "decimal(18,6)"}


def report_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """The rows of the five published reports in one list; each indicator is a row of its own."""
    def listed(name: str, rows: DataFrame, columns: dict[str, str]) -> DataFrame:
        return rows.select(F.lit(name).alias("view_name"), *(
            (F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in _LISTED.items()))

    out = None
    for name, columns in _VIEW_COLUMNS.items():
        rows = listed(name, spark.table(f"{namespace}.{name}"), columns)
        out = rows if out is None else out.unionByName(rows)
    indicators = spark.table(f"{namespace}.us_charging_kpis").select(F.inline(F.array(*(
        F.struct(F.lit(k).alias("category"), F.col(k).cast("decimal(18,6)").alias("value")) for k in _KPIS))))
    return out.unionByName(listed("us_charging_kpis", indicators, {"category": "category", "value": "value"}))


def load_feed(responses: DataFrame, zones: DataFrame, namespace: str = FEED_NAMESPACE,
              keep_sites: bool = False) -> DataFrame:
    """Take API replies through landing, flat table and silver tables to the reports.

    Every request gets a row in ``request_outcomes``, failed ones with their reason.  The
    usable records are landed as JSON Lines with their request and fetch time, and all
    later steps start from those files.  The new tables become visible together at the end, so a
    load that fails leaves landing, silver tables and reports as they were; one without a usable
    reply raises :class:`NothingToLoad`.

    With ``keep_sites`` sites of earlier loads that are missing from this one stay, each with its
    latest record so far; otherwise the replies are the whole feed.
    """
    spark = responses.sparkSession
    create_namespace(spark, namespace)
    outcomes = table_overwrite(classify(responses).select("request_id", "fetched_at", "status", "usable", "landed", "reason"),
                               f"{namespace}.request_outcomes")
    require_usable(outcomes)
    new = Publication(spark)
    landed = new.write(response_elements(responses).select("request_id", "fetched_at", "element_no", "record"),
                       f"{namespace}.site_records", "json", timestampFormat=LANDED_TIME)
    records = landed.select("request_id", "fetched_at", "element_no", F.from_json("record", SITE_RECORD).alias("r")).select(
        "r.*", "request_id", "fetched_at", "element_no").where("UUID IS NOT NULL")
    new.write(bronze_rows(records, storage_path=f"{namespace}.site_records"), f"{namespace}.site_rows")
    # Of records fetched at the same time, the later request and then the later place in it is the newer.
    sites = site_records(records.withColumn("fetch_id", F.struct("request_id", "element_no")))
    known = f"{namespace}.known_sites"
    if keep_sites and spark.catalog.tableExists(known):
        sites = site_records(sites.unionByName(site_fields(spark.table(known))))
    sites = new.write(sites, known)
    silver = build_silver(sites, zones)
    for attr, name, _, key in charging.TABLES:
        new.write(getattr(silver, attr).where(F.col(key).isNotNull()), f"{namespace}.{name}")
    new.publish()
    reports.publish_views(spark, namespace, f"{namespace}_reports")
    return report_rows(spark, f"{namespace}_reports")


def load_in_turn(loads: Sequence[tuple[object, DataFrame]], zones: DataFrame, namespace: str) -> list[tuple]:
    """Load named batches of replies one after another into the same tables.

    A batch without a usable reply is logged and changes nothing.  Returns for each batch its name,
    requests and usable ones, and what is stored afterwards: landed records, locations, connectors,
    and the connectors of the power report.
    """
    spark, stored, out = zones.sparkSession, (0, 0, 0, 0), []
    for name, responses in loads:
        try:
            load_feed(responses, zones, namespace, keep_sites=True)
            count = lambda table: spark.table(f"{namespace}.{table}").count()
            reported = spark.table(f"{namespace}_reports.us_charger_count_by_power").agg(F.coalesce(F.sum("charger_count"), F.lit(0))).first()[0]
            stored = (count("site_records"), count("charger_location"), count("charger_connector"), reported)
        except NothingToLoad as reason:
            log.warning("load %s failed: %s", name, reason)
        asked = spark.table(f"{namespace}.request_outcomes").agg(F.count("*"), F.count_if("usable")).first()
        out.append((name, *asked, *stored))
    return out


def feed_to_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole workflow over the API's replies and list the rows of all reports."""
    return load_feed(read_table(spark, root, "api_responses"), read_table(spark, root, "tz_polygons"))


def load_landings(spark: SparkSession, landings: Sequence[DataFrame], zones: DataFrame, namespace: str) -> SilverTables:
    """Load full landings one after another into the same silver tables."""
    stored = None
    for landing in landings:
        stored = charging.store_silver(spark, build_silver(landing, zones), namespace)
    return stored


def location_sizes(t: SilverTables) -> DataFrame:
    """Locations with their numbers of charge points and connectors."""
    plugs = t.connectors.groupBy("evse_id").agg(F.count("*").alias("connectors"))
    sizes = t.evses.join(plugs, "evse_id", "left").groupBy("location_id").agg(
        F.count("*").alias("evses"), F.sum("connectors").alias("connectors"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return t.locations.join(sizes, "location_id", "left").select(
        "location_id", "source_location_id", "operator", "status", zero("evses"), zero("connectors"))


def nested_locations(t: SilverTables) -> DataFrame:
    """One document per location with its charge points and their plugs, in order of their ids."""
    plugs = t.connectors.groupBy("evse_id").agg(F.sort_array(F.collect_list(F.struct(
        "connector_id", "connector_type", "power_type", "power_kw"))).alias("connectors"))
    empty = lambda name, frame: F.coalesce(name, F.array().cast(frame.schema[name].dataType)).alias(name)
    points = t.evses.join(plugs, "evse_id", "left").groupBy("location_id").agg(F.sort_array(F.collect_list(F.struct(
        "evse_id", "source_evse_id", empty("connectors", plugs)))).alias("evses"))
    return t.locations.join(points, "location_id", "left").select(
        "location_id", "source_location_id", "name", "address", "country_code", "latitude", "longitude", "timezone",
        "status", "operator", empty("evses", points))


def location_documents(spark: SparkSession, root: str) -> DataFrame:
    """Export one JSON document per location, replacing the earlier export, and read it back."""
    create_namespace(spark, EXPORT_NAMESPACE)
    return table_overwrite(nested_locations(charging.load_silver(spark, root)), f"{EXPORT_NAMESPACE}.location_documents", "json")

"""Reports over the silver tables (the gold layer) and their catalog views.

Default join path: connector -> its charge point (``evse_id``) -> that charge
point's location (``location_id``).  ``as_written=True`` uses the legacy join
of a connector's ``evse_id`` straight to ``location_id`` (with an existence
check against the EVSE table for the power-band detail report).

The country filter is applied to the location side, so Catalyst pushes it
below the joins (and into the Parquet scan when the tables are files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.columns import current_type_class, is_us, month_bucket, power_band
from voltline.plans.silver import SilverTables
from voltline.sources.catalog import create_namespace


def connectors_at_locations(t: SilverTables, country: str | None = "US",
                            as_written: bool = False, evse_check: bool = False) -> DataFrame:
    """Connectors joined to their location (through their EVSE by default)."""
    loc = t.locations
    if country is not None:
        loc = loc.where(is_us("country_code", country))
    conn = t.connectors
    if as_written:
        joined = conn.join(loc, conn["evse_id"] == loc["location_id"]).drop(loc["location_id"])
        joined = joined.withColumn("location_id", conn["evse_id"])
        if evse_check:
            joined = joined.join(t.evses.select("evse_id"), "evse_id", "left_semi")
        return joined
    # EVSEs meet the (filtered) locations first, so the connectors, the largest
    # table, are shuffled once, for a single join on evse_id.
    ev = t.evses.select("evse_id", F.col("location_id").alias("__loc"))
    ev_loc = ev.join(loc, F.col("__loc") == loc["location_id"]).drop("__loc")
    return conn.join(ev_loc, "evse_id")


def charger_count_by_state(t: SilverTables, as_written: bool = False) -> DataFrame:
    """Connectors per (state, city, current type) for US locations."""
    rows = connectors_at_locations(t, as_written=as_written)
    return (rows.groupBy("county", "city", current_type_class("power_type").alias("charger_type"))
            .agg(F.count(F.lit(1)).alias("charger_count"))
            .select("county", "city", "charger_count", "charger_type"))


def charger_count_by_power_details(t: SilverTables, as_written: bool = False) -> DataFrame:
    """Connectors per (power band, state, operator) for US locations."""
    rows = connectors_at_locations(t, as_written=as_written, evse_check=as_written)
    return (rows.groupBy(power_band("power_kw").alias("power_category"), "county", "operator")
            .agg(F.count(F.lit(1)).alias("charger_count"))
            .select("power_category", "charger_count", "county", "operator"))


def charger_count_by_power(t: SilverTables, as_written: bool = False) -> DataFrame:
    """Connectors per power band for US locations."""
    rows = connectors_at_locations(t, as_written=as_written, evse_check=as_written)
    return (rows.groupBy(power_band("power_kw").alias("power_category"))
            .agg(F.count(F.lit(1)).alias("charger_count")))


def stations_commissioned_over_time(t: SilverTables) -> DataFrame:
    """US locations with a commissioning date, per month, in month order."""
    loc = t.locations.where(is_us("country_code") & F.col("commissioned").isNotNull())
    return (loc.groupBy(month_bucket("commissioned").alias("month"))
            .agg(F.count(F.lit(1)).alias("charging_stations_count"))
            .orderBy("month"))


def charging_kpis(t: SilverTables, as_written: bool = False) -> DataFrame:
    """One row: US stations with connectors, mean connector power, distinct operators."""
    rows = connectors_at_locations(t, as_written=as_written)
    return rows.agg(
        F.count_distinct("location_id").alias("total_charging_stations"),
        F.avg("power_kw").cast("decimal(11,6)").alias("average_connector_power_kw"),
        F.count_distinct("operator").alias("unique_operators"),
    )


# ---------------------------------------------------------------------------
# Catalog views.  The SQL reads catalog tables, so views follow table changes.
# ---------------------------------------------------------------------------

_JOIN = """FROM {ns}.charger_connector cc
JOIN {ns}.charger_evse ce ON cc.evse_id = ce.evse_id
JOIN {ns}.charger_location cl ON ce.location_id = cl.location_id
WHERE cl.country_code = 'US'"""

_CURRENT = """CASE WHEN cc.power_type IN ('AC (Single-Phase)', 'AC (Three-Phase)') THEN 'AC'
     WHEN cc.power_type = 'DC' THEN 'DC' ELSE 'Unknown' END"""

_BAND = """CASE WHEN cc.power_kw <= 7 THEN 'Slow (<= 7 kW)'
     WHEN cc.power_kw <= 22 THEN 'Fast (> 7 kW and <= 22 kW)'
     WHEN cc.power_kw <= 50 THEN 'Rapid (> 22 kW and <= 50 kW)'
     ELSE 'Ultra-Rapid (> 50 kW)' END"""

REPORT_VIEWS = {
    "us_charger_count_by_state": f"""SELECT cl.county AS county, cl.city AS city,
  COUNT(*) AS charger_count, {_CURRENT} AS charger_type
{_JOIN}
GROUP BY cl.county, cl.city, {_CURRENT}""",
    "us_charger_count_by_power_details": f"""SELECT {_BAND} AS power_category,
  COUNT(*) AS charger_count, cl.county AS county, cl.operator AS operator
{_JOIN}
GROUP BY {_BAND}, cl.county, cl.operator""",
    "us_charger_count_by_power": f"""SELECT {_BAND} AS power_category, COUNT(*) AS charger_count
{_JOIN}
GROUP BY {_BAND}""",
    "us_charging_stations_commissioned_over_time": """SELECT
  date_trunc('month', CAST(cl.commissioned AS TIMESTAMP)) AS month,
  COUNT(*) AS charging_stations_count
FROM {ns}.charger_location cl
WHERE cl.country_code = 'US' AND cl.commissioned IS NOT NULL
GROUP BY date_trunc('month', CAST(cl.commissioned AS TIMESTAMP))
ORDER BY month""",
    "us_charging_kpis": f"""SELECT COUNT(DISTINCT cl.location_id) AS total_charging_stations,
  CAST(AVG(cc.power_kw) AS DECIMAL(11,6)) AS average_connector_power_kw,
  COUNT(DISTINCT cl.operator) AS unique_operators
{_JOIN}""",
}


def publish_views(spark: SparkSession, silver_ns: str, report_ns: str) -> list[str]:
    """Create the reporting namespace if missing and (re)create the five report views."""
    create_namespace(spark, report_ns)
    names = []
    for name, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {report_ns}.{name} AS {sql.format(ns=silver_ns)}")
        names.append(f"{report_ns}.{name}")
    return names

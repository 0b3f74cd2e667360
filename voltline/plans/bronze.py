"""Bronze stage: flatten the landed feed into one row per record and plug.

Flattening is narrow (projections and one outer explode per array); the only
shuffle is the per-site window that numbers a site's flattened rows, whose
groups are bounded by runs x plugs.  Ingest metadata (source name, run time as
timestamp and ISO text, source folder) comes from parameters, not the clock,
so a re-run is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.columns import audit_timestamp, iso_text
from voltline.functions.sql import register_id_functions, register_timezone_lookup
from voltline.operators.keys import ordinal_within_key
from voltline.operators.nested import flatten_nested
from voltline.plans.silver import DEFAULT_RUN_TS, DEFAULT_SOURCE_LABEL
from voltline.session import read_table, table_path
from voltline.sources.catalog import create_namespace, table_overwrite

BRONZE_NAMESPACE = "charging_raw"


def ingest_metadata(df: DataFrame, source_name: str, storage_path: str,
                    run_ts: str | None = DEFAULT_RUN_TS) -> DataFrame:
    """Add source_name, created_timestamp (ISO text), ingest_timestamp and storage_path."""
    ts = audit_timestamp(run_ts)
    return df.withColumns({
        "source_name": F.lit(source_name),
        "created_timestamp": iso_text(ts),
        "ingest_timestamp": ts,
        "storage_path": F.lit(storage_path),
    })


def bronze_rows(records: DataFrame, source_name: str = DEFAULT_SOURCE_LABEL,
                storage_path: str = "", run_ts: str | None = DEFAULT_RUN_TS) -> DataFrame:
    """Flatten records, number each site's rows, and stamp ingest metadata.

    ``Connections_num_of_points`` numbers a site's rows 1..k ordered by plug ID
    (nulls first), then fetch time and run, then every other column, so the
    numbering is deterministic.
    """
    flat = flatten_nested(records)
    order = ["Connections_ID"] + [c for c in ("fetched_at", "fetch_id") if c in flat.columns]
    order += [c for c in flat.columns if c not in order and c != "ID"]
    numbered = ordinal_within_key(flat, "ID", order, "Connections_num_of_points")
    return ingest_metadata(numbered, source_name, storage_path, run_ts)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Build the flat bronze table from the landed snapshots and store it."""
    create_namespace(spark, BRONZE_NAMESPACE)
    rows = bronze_rows(read_table(spark, root, "poi_snapshots"),
                       storage_path=table_path(root, "poi_snapshots"))
    return table_overwrite(rows, f"{BRONZE_NAMESPACE}.site_rows")


def sql_evse_ids(spark: SparkSession, root: str) -> DataFrame:
    """Charge-point id lists from SQL for every landed record."""
    register_id_functions(spark)
    read_table(spark, root, "poi_snapshots").createOrReplaceTempView("site_records")
    return spark.sql("SELECT ID, fetch_id, evse_ids(UUID, NumberOfPoints) AS evse_ids "
                     "FROM site_records")


def sql_connector_ids(spark: SparkSession, root: str) -> DataFrame:
    """Connector id lists from SQL for every bronze row."""
    register_id_functions(spark)
    bronze_ingest(spark, root).createOrReplaceTempView("bronze_rows")
    return spark.sql("SELECT ID, Connections_ID, Connections_num_of_points, "
                     "connector_ids(UUID, Connections_num_of_points) AS connector_ids "
                     "FROM bronze_rows")


def sql_timezone(spark: SparkSession, root: str) -> DataFrame:
    """Time zone of every landed record's coordinates, looked up from SQL."""
    records = read_table(spark, root, "poi_snapshots")
    records.createOrReplaceTempView("site_records")
    coords = records.select(F.col("AddressInfo.Latitude").alias("latitude"),
                            F.col("AddressInfo.Longitude").alias("longitude"))
    register_timezone_lookup(coords, read_table(spark, root, "tz_polygons"))
    return spark.sql("""SELECT r.ID, r.fetch_id, z.tzid
FROM site_records r LEFT JOIN site_timezones z
  ON r.AddressInfo.Latitude = z.latitude AND r.AddressInfo.Longitude = z.longitude""")

"""SQL-callable functions and lookups, all native (no Python worker runs).

* ``evse_ids(uuid, n)``: charge-point source ids ``uuid-1 .. uuid-n``; n null
  means 1; n <= 0 gives an empty list; a null uuid gives null.
* ``connector_ids(uuid, k)``: the one-element list ``[uuid-k]``; null when
  either argument is null.
* a time-zone lookup view ``(latitude, longitude, tzid)`` computed by the
  point-in-polygon join, which SQL joins on coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltline.operators.geo import zone_of_points

EVSE_IDS_FUNCTION = """CREATE OR REPLACE TEMPORARY FUNCTION evse_ids(uuid STRING, n BIGINT)
RETURNS ARRAY<STRING>
RETURN CASE
  WHEN uuid IS NULL THEN NULL
  WHEN coalesce(n, 1) <= 0 THEN CAST(array() AS ARRAY<STRING>)
  ELSE transform(sequence(1L, coalesce(n, 1L)), i -> concat(uuid, '-', CAST(i AS STRING)))
END"""

CONNECTOR_IDS_FUNCTION = """CREATE OR REPLACE TEMPORARY FUNCTION connector_ids(uuid STRING, k BIGINT)
RETURNS ARRAY<STRING>
RETURN CASE WHEN uuid IS NULL OR k IS NULL THEN NULL
            ELSE array(concat(uuid, '-', CAST(k AS STRING))) END"""


def register_id_functions(spark: SparkSession) -> None:
    """Register ``evse_ids`` and ``connector_ids`` for this session's SQL."""
    spark.sql(EVSE_IDS_FUNCTION)
    spark.sql(CONNECTOR_IDS_FUNCTION)


def register_timezone_lookup(points: DataFrame, zones: DataFrame, view: str = "site_timezones",
                             lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Register a view (latitude, longitude, tzid) for every distinct coordinate of ``points``."""
    lookup = zone_of_points(points, zones, lat, lon, "tzid").withColumnRenamed(
        lat, "latitude").withColumnRenamed(lon, "longitude")
    lookup.createOrReplaceTempView(view)
    return lookup

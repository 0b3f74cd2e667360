"""Geometry as Spark joins: zone lookup by coordinates, distances.

Zones come as a table of closed rings (``tzid``, ``polygon_id``, ``ring`` =
array<struct<lon, lat>>).  A point lies in a polygon when it is inside an odd
number of the polygon's rings, which handles holes.  The lookup goes through the
cell index of :mod:`voltline.operators.zone_index`.  Only distinct coordinates are
looked up; callers join back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.operators.zone_index import ZoneIndex, build_zone_index, zones_holding

EARTH_RADIUS_KM = 6371.0088


def _points(df: DataFrame, lat: str, lon: str) -> DataFrame:
    return (df.select(F.col(lat).cast("double").alias("py"), F.col(lon).cast("double").alias("px"))
            .where("py IS NOT NULL AND px IS NOT NULL").distinct())


def _zone_hits(pts: DataFrame, zones: DataFrame | None, index: ZoneIndex | None, out: str) -> DataFrame:
    """(py, px, out) for points inside at least one polygon; of several, the lowest tzid."""
    index = build_zone_index(zones) if index is None else index
    return zones_holding(pts, index).groupBy("py", "px").agg(F.min("tzid").alias(out))


def zone_of_points(points: DataFrame, zones: DataFrame | None, lat: str = "latitude",
                   lon: str = "longitude", out: str = "tzid",
                   index: ZoneIndex | None = None) -> DataFrame:
    """For each distinct (lat, lon) with both non-null: the containing zone's tzid.

    Several containing polygons: the lowest tzid.  None: null.  Returns
    (lat, lon, out) with one row per distinct coordinate pair.
    """
    pts = _points(points, lat, lon)
    return (pts.join(_zone_hits(pts, zones, index, out), ["py", "px"], "left")
            .select(F.col("py").alias(lat), F.col("px").alias(lon), F.col(out)))


def attach_zone(df: DataFrame, zones: DataFrame | None, lat: str, lon: str,
                out: str = "timezone", index: ZoneIndex | None = None) -> DataFrame:
    """Left-join each row's zone by its coordinates; rows are never lost."""
    hits = _zone_hits(_points(df, lat, lon), zones, index, "__tz")
    return (df.join(hits, (df[lat] == hits["py"]) & (df[lon] == hits["px"]), "left")
            .drop("py", "px").withColumnRenamed("__tz", out))


def valid_coordinates(lat_col="latitude", lon_col="longitude") -> F.Column:
    """Both present, in range, and not the (0, 0) placeholder."""
    la, lo = F.col(lat_col), F.col(lon_col)
    return (la.isNotNull() & lo.isNotNull() & la.between(-90, 90) & lo.between(-180, 180)
            & ~((la == 0) & (lo == 0)))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> F.Column:
    """Great-circle distance on a sphere, in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def degrees_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Latitude degrees spanned by ``km`` along a meridian."""
    return math.degrees(km / radius_km)

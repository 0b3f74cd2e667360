"""Proximity on a sphere as equi-joins on a 3-D grid: nearest neighbour and near-duplicate clusters.

Points are mapped to Cartesian coordinates on a sphere of radius
``EARTH_RADIUS_KM``.  A straight-line (chord) distance never exceeds the
great-circle distance, so every point within great-circle distance d of p lies
in the 3x3x3 block of grid cells (side >= d) around p's cell.  Joins are
equi-joins on the cell key: no cross join, and no point meets far-away points.

Nearest neighbour: at each level every unresolved point looks at the targets of
its block.  The nearest candidate is exact when it is no farther than the
block's guaranteed radius (the distance from the point to the block's nearest
face, as an arc).  Unresolved points move to the next level with cells four
times larger; the last level's single block spans the whole sphere.

Clusters: points at identical coordinates are grouped first (a star per
coordinate, so a location holding a third of all sites costs linear work);
distinct coordinates are linked through the grid and connected components are
found by iterative min-label propagation with periodic checkpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.operators.components import connected_components
from voltline.operators.geo import EARTH_RADIUS_KM, haversine_km
from voltline.session import checkpoint_root


def _xyz(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return [r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)]


def with_xyz(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = _xyz(F.col(lat), F.col(lon))
    return df.withColumn("__x", x).withColumn("__y", y).withColumn("__z", z)


# Cell indices are packed into one long, 21 bits per axis (offset to be non-negative);
# cells down to about 7 m keep every index of the sphere within range.
_AXIS_BITS = 21
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)


def _axis(c: str, side_km: float) -> Column:
    return F.floor(F.col(c) / F.lit(side_km)).cast("long")


def _pack(x: Column, y: Column, z: Column) -> Column:
    off = F.lit(_AXIS_OFFSET)
    return (F.shiftleft(x + off, 2 * _AXIS_BITS) + F.shiftleft(y + off, _AXIS_BITS) + (z + off))


def _cell(side_km: float) -> Column:
    return _pack(*[_axis(c, side_km) for c in ("__x", "__y", "__z")])


def _around(side_km: float, reach: int, include_self: bool) -> Column:
    """Keys of the cells within ``reach`` steps on every axis.

    The packed key is linear in each axis index (fields never carry), so a
    neighbour is the cell's key plus a constant delta: one ``transform`` over a
    constant array keeps the generated code small for any reach.
    """
    steps = range(-reach, reach + 1)
    deltas = [(a << (2 * _AXIS_BITS)) + (b << _AXIS_BITS) + c
              for a in steps for b in steps for c in steps
              if include_self or (a, b, c) != (0, 0, 0)]
    cell = _cell(side_km)
    return F.transform(F.array(*[F.lit(d).cast("long") for d in deltas]), lambda d: cell + d)


def _block(side_km: float) -> Column:
    """The 27 cells around the point's cell (its own included)."""
    return _around(side_km, 1, include_self=True)


def _guaranteed_arc(side_km: float) -> Column:
    """Great-circle radius fully covered by the point's 3x3x3 block."""
    gaps = []
    for c in ("__x", "__y", "__z"):
        v = F.col(c) / F.lit(side_km)
        lo = (v - (F.floor(v) - 1)) * side_km
        hi = ((F.floor(v) + 2) - v) * side_km
        gaps += [lo, hi]
    chord = F.least(*gaps)
    ratio = F.least(F.lit(1.0), chord / F.lit(2 * EARTH_RADIUS_KM))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(ratio)


def _two_lowest(df: DataFrame, group: list[str], key: str) -> DataFrame:
    """Per group: the lowest and second-lowest key (second null when there is one)."""
    first = df.groupBy(*group).agg(F.min(key).alias("k1"))
    second = (df.join(first, group).where(F.col(key) > F.col("k1"))
              .groupBy(*group).agg(F.min(key).alias("k2")))
    return first.join(second, group, "left")


# Side of the coarse cells used to measure how much area the targets occupy.
OCCUPANCY_CELL_KM = 100.0


def starting_side_km(tgt: DataFrame) -> float:
    """First cell side: the mean spacing of targets over the area they occupy."""
    stats = (tgt.select(_cell(OCCUPANCY_CELL_KM).alias("c"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("c").alias("cells")).first())
    area = stats["cells"] * OCCUPANCY_CELL_KM ** 2
    return min(512.0, max(0.25, (area / max(stats["n"], 1)) ** 0.5))


def nearest_target(points: DataFrame, targets: DataFrame, key: str = "ID",
                   lat: str = "lat", lon: str = "lon", first_side_km: float | None = None,
                   growth: int = 4) -> DataFrame:
    """For each point: the nearest target with a different key (ties by lower key).

    Returns (key, nearest_<key>, distance_km); both null when no other target
    exists.  Exact: levels grow until one block spans the sphere.  Points and
    targets sharing coordinates are handled once per coordinate: targets keep
    their two lowest keys per coordinate, which is all that "other than itself"
    can need, so one aggregation per point coordinate decides the answer.
    """
    nodes = with_xyz(points.groupBy(lat, lon).agg(F.min(key).alias("__node")), lat, lon) \
        .checkpoint(eager=True)
    lowest = _two_lowest(targets.select(key, lat, lon), [lat, lon], key)
    tgt = with_xyz(lowest.select(F.col(lat).alias("__tlat"), F.col(lon).alias("__tlon"),
                                 F.explode(F.filter(F.array("k1", "k2"), lambda k: k.isNotNull()))
                                 .alias("__tkey")), "__tlat", "__tlon").checkpoint(eager=True)
    found = None
    if tgt.limit(1).count() > 0:
        side = first_side_km or starting_side_km(tgt)
        remaining = nodes
        while True:
            final = side >= 2 * EARTH_RADIUS_KM
            pair = F.struct(F.col("__d").alias("d"), F.col("__tkey").alias("k"))
            same = (F.col("__tlat") == F.col(lat)) & (F.col("__tlon") == F.col(lon))
            best = (remaining.select("__node", lat, lon, F.explode(_block(side)).alias("__cell"),
                                     _guaranteed_arc(side).alias("__guard"))
                    .join(tgt.withColumn("__cell", _cell(side)).drop("__x", "__y", "__z"),
                          "__cell")
                    .withColumn("__d", haversine_km(F.col(lat), F.col(lon), F.col("__tlat"),
                                                    F.col("__tlon")))
                    .groupBy("__node")
                    .agg(F.min(F.when(same, F.col("__tkey"))).alias("s1"),
                         F.max(F.when(same, F.col("__tkey"))).alias("s2"),
                         F.min(F.when(~same, pair)).alias("other"),
                         F.first("__guard").alias("guard")))
            resolved = (F.col("other.d") <= F.col("guard")) | (F.col("s1") < F.col("s2"))
            done = (best if final else best.where(resolved)) \
                .select("__node", "s1", "s2", "other").checkpoint(eager=True)
            found = done if found is None else found.unionByName(done)
            if final:
                break
            remaining = remaining.join(done.select("__node"), "__node", "left_anti") \
                .checkpoint(eager=True)
            if remaining.limit(1).count() == 0:
                break
            side *= growth
    if found is None:
        return points.select(key).withColumn(f"nearest_{key}", F.lit(None).cast("long")) \
            .withColumn("distance_km", F.lit(None).cast("double"))
    per_point = points.select(key, lat, lon).join(nodes.select("__node", lat, lon), [lat, lon])
    k = F.col(key)
    same_partner = (F.when(F.col("s1").isNull(), F.lit(None))
                    .when(k == F.col("s1"), F.when(F.col("s2") != F.col("s1"), F.col("s2")))
                    .otherwise(F.col("s1")))
    zero = F.when(same_partner.isNotNull(),
                  F.struct(F.lit(0.0).alias("d"), same_partner.alias("k")))
    pick = F.least(zero, F.col("other"))
    return (per_point.join(found, "__node", "left")
            .select(key, pick.getField("k").alias(f"nearest_{key}"),
                    pick.getField("d").alias("distance_km")))


def _neighbourhood(side_km: float, reach: int) -> Column:
    """The cells within ``reach`` steps of the point's cell on every axis, except its own."""
    return _around(side_km, reach, include_self=False)


def proximity_clusters(points: DataFrame, key: str = "ID", lat: str = "lat", lon: str = "lon",
                       radius_km: float = 0.025) -> DataFrame:
    """Connected components of points linked within ``radius_km`` (great-circle).

    Returns (key, cluster_id = smallest key in the cluster, cluster_size) for
    clusters of two or more points.

    Links never enumerate all pairs of a crowded place: points at one coordinate
    join a star around that coordinate, and the grid cells are small enough
    (side radius / sqrt(3)) that all points of one cell are within the radius,
    so a cell's points join a star around the cell's lowest key.  Only points in
    different nearby cells are compared pairwise.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    side = radius_km / 3 ** 0.5 * (1 - 1e-6)
    reach = int(radius_km // side) + 1
    pts = points.select(key, lat, lon)
    coords = (pts.groupBy(lat, lon).agg(F.min(key).alias("__node")))
    members = pts.join(coords, [lat, lon])  # each point -> its coordinate node (a star)
    nodes = with_xyz(coords, lat, lon).select("__node", lat, lon, "__x", "__y", "__z",
                                             _cell(side).alias("__cell")).checkpoint(eager=True)
    reps = nodes.groupBy("__cell").agg(F.min("__node").alias("__rep"))
    star = (nodes.join(reps, "__cell").where(F.col("__node") != F.col("__rep"))
            .select(F.col("__rep").alias("src"), F.col("__node").alias("dst")))
    a = nodes.select("__node", lat, lon, F.explode(_neighbourhood(side, reach)).alias("__cell"))
    b = nodes.select(F.col("__node").alias("__other"), F.col(lat).alias("__olat"),
                     F.col(lon).alias("__olon"), "__cell")
    cross = (a.join(b, "__cell").where(F.col("__node") < F.col("__other"))
             .where(haversine_km(F.col(lat), F.col(lon), F.col("__olat"), F.col("__olon"))
                    <= F.lit(radius_km))
             .select(F.col("__node").alias("src"), F.col("__other").alias("dst")))
    edges = star.unionByName(cross).distinct().checkpoint(eager=True)
    groups = connected_components(edges, "src", "dst")
    labels = nodes.select(F.col("__node").alias("node")).join(groups.withColumnRenamed("id", "node"), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("label"))
    out = members.join(labels.withColumnRenamed("node", "__node"), "__node") \
        .select(key, F.col("label").alias("cluster_id"))
    sizes = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "cluster_id").where(F.col("cluster_size") >= 2) \
        .select(key, "cluster_id", "cluster_size")


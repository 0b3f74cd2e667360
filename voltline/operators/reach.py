"""How many hops it takes to get from one point to all others when a hop has a limited length.

The search goes outwards hop by hop.  Points lie in small cubes whose side is an eighth of a hop, and each
hop first compares cubes: one that is within reach as a whole needs no look at its points.  Only points on
the rim of the area reached are measured one by one, and each of them only until a first match is found, so
a dense region costs about as much as its outline.  Every hop writes what is still to be reached to the
shared work folder, and the next one starts from these files.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from voltline.operators.geo import EARTH_RADIUS_KM, haversine_km
from voltline.operators.proximity import with_xyz
from voltline.session import work_path

CUBES_PER_HOP = 8
_AXES = ("x", "y", "z")
_NEIGHBOURS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _block(shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cube of one hop's length around a small cube, or a neighbour of it."""
    return F.struct(*[(F.floor(F.col("cube")[a] / CUBES_PER_HOP) + s).alias(a) for a, s in zip(_AXES, shift)])


def _within_a_hop(left: DataFrame, frontier: DataFrame, range_km: float, chord: float, side: float) -> DataFrame:
    """``left`` with ``reached``: whether a point of ``frontier`` is within ``range_km``."""
    starts = frontier.select("cube").distinct().select(
        F.col("cube").alias("start_cube"), F.explode(F.array(*[_block(s) for s in _NEIGHBOURS])).alias("block"))
    steps = [F.abs(F.col("cube")[a] - F.col("start_cube")[a]) for a in _AXES]
    closest = sum(((F.greatest(s - 1, F.lit(0)) * side) ** 2 for s in steps), F.lit(0.0))
    farthest = sum((((s + 1) * side) ** 2 for s in steps), F.lit(0.0))
    whole = farthest <= chord ** 2
    cubes = (left.select("cube").distinct().withColumn("block", _block()).join(starts, "block")
             .where(closest <= chord ** 2 * (1 + 1e-9) + 1e-12)
             .groupBy("cube").agg(F.max(whole).alias("whole"), F.collect_set(F.when(~whole, F.col("start_cube"))).alias("partly")))
    rim = (cubes.where(~F.col("whole")).select(F.col("cube").alias("rim_cube"), F.explode("partly").alias("start_cube"))
           .join(frontier.select(F.col("cube").alias("start_cube"), F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon")),
                 "start_cube"))
    close = haversine_km(F.col("lat"), F.col("lon"), F.col("from_lat"), F.col("from_lon")) <= range_km
    measured = left.join(rim, (F.col("cube") == F.col("rim_cube")) & close, "left_semi").select("node", F.lit(True).alias("near"))
    return (left.join(cubes.where("whole").select("cube", "whole"), "cube", "left").join(measured, "node", "left")
            .select("node", "lat", "lon", "cube", F.coalesce("whole", "near", F.lit(False)).alias("reached")))


def fewest_hops(points: DataFrame, start: int, range_km: float) -> DataFrame:
    """``ID`` and ``hops`` of every point that can be reached from the point ``start``.

    ``points`` has unique ``ID``, ``lat`` and ``lon``, all valid.  A hop leads to any other point at most
    ``range_km`` away on the sphere.  Without the start among the points the result is empty.
    """
    spark = points.sparkSession
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(range_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    side = max(chord, 0.001) / CUBES_PER_HOP
    # Points at one place are reached together and count once.
    places = with_xyz(points.groupBy("lat", "lon").agg(F.min("ID").alias("node"), F.max(F.col("ID") == start).alias("reached")),
                      "lat", "lon")
    cube = F.struct(*[F.floor(F.col(f"__{a}") / side).alias(a) for a in _AXES])
    marked = places.select("node", "lat", "lon", cube.alias("cube"), "reached")
    schema, folder, hops = marked.schema, work_path(spark, "hops"), 0
    while True:
        path = os.path.join(folder, f"hops={hops}")
        marked.write.parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        frontier, left = stored.where("reached"), stored.where("NOT reached")
        if frontier.isEmpty() or left.isEmpty():
            break
        marked = _within_a_hop(left, frontier, range_km, chord, side)
        hops += 1
    found = spark.read.schema(StructType([*schema, StructField("hops", IntegerType())])).parquet(folder).where("reached").select("lat", "lon", "hops")
    # Others at the place of the start are one hop away from it.
    return points.join(found, ["lat", "lon"]).select(
        "ID", F.when(F.col("ID") == start, 0).otherwise(F.greatest("hops", F.lit(1))).cast("int").alias("hops"))

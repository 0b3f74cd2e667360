"""A hierarchical cell index of zone polygons.

The map is cut into square cells of ``CELL_SIZES`` degrees.  A cell that no edge of a polygon touches lies
wholly inside or outside it; a touched one is cut into four, down to the smallest size.  A point is then
looked up by equality on the cell that holds it at each size, and only points in the smallest cells along a
border have to meet polygon edges: those of their polygon that cross their row of smallest cells.

Each polygon is indexed by a task of its own.  The index grows with the length of the borders, not with
the points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_SIZES = (8.0, 4.0, 2.0, 1.0, 0.5, 0.25)
ROW = CELL_SIZES[-1]
# Rows up to which each part of the index is broadcast (checked by count); at most about 100 bytes
# a row, so the broadcast stays in the tens of megabytes.
BROADCAST_ROWS = 500_000

_CELLS = "polygon_id long, tzid string, level int, cx long, cy long, border boolean"


@dataclass
class ZoneIndex:
    """Cells inside or on the border of each polygon, and polygon edges by row of smallest cells."""

    cells: DataFrame
    edges: DataFrame


def touching(edges: np.ndarray, x: float, y: float, size: float) -> np.ndarray:
    """The edges (x1, y1, x2, y2) that may touch a closed cell with lower left corner (x, y)."""
    x1, y1, x2, y2 = edges.T
    near = ((np.minimum(x1, x2) <= x + size) & (np.maximum(x1, x2) >= x)
            & (np.minimum(y1, y2) <= y + size) & (np.maximum(y1, y2) >= y))
    # An edge passes by when all corners lie clearly on one side of its line.
    sides = np.stack([(x2 - x1) * (b - y1) - (y2 - y1) * (a - x1) for a in (x, x + size) for b in (y, y + size)])
    return edges[near & (sides.min(axis=0) <= 1e-9) & (sides.max(axis=0) >= -1e-9)]


def holds(edges: np.ndarray, x: float, y: float) -> bool:
    """Whether the ring edges of a polygon enclose a point."""
    x1, y1, x2, y2 = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
    return np.count_nonzero(x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 == 1


def polygon_cells(edges: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """Level, column and row of the cells inside a polygon or, at the last level, on its border (True)."""
    found, size = [], CELL_SIZES[0]
    low = np.floor(np.minimum(edges[:, :2].min(axis=0), edges[:, 2:].min(axis=0)) / size).astype(int)
    high = np.floor(np.maximum(edges[:, :2].max(axis=0), edges[:, 2:].max(axis=0)) / size).astype(int)
    open_ = [(0, cx, cy, edges) for cx in range(low[0], high[0] + 1) for cy in range(low[1], high[1] + 1)]
    while open_:
        level, cx, cy, near = open_.pop()
        size = CELL_SIZES[level]
        near = touching(near, cx * size, cy * size, size)
        if not len(near):
            if holds(edges, (cx + 0.5) * size, (cy + 0.5) * size):
                found.append((level, cx, cy, False))
        elif level == len(CELL_SIZES) - 1:
            found.append((level, cx, cy, True))
        else:
            open_ += [(level + 1, 2 * cx + i, 2 * cy + j, near) for i in (0, 1) for j in (0, 1)]
    return found


def _index_polygon(rings: pa.Table) -> pa.Table:
    edges = [np.zeros((0, 4))]
    for ring in rings["ring"].to_pylist():
        points = np.array([(p["lon"], p["lat"]) for p in ring], dtype=float).reshape(-1, 2)
        edges.append(np.hstack([points[:-1], points[1:]]))
    edges = np.vstack(edges)
    cells = polygon_cells(edges) if len(edges) else []
    level, cx, cy, border = zip(*cells) if cells else ((), (), (), ())
    return pa.table({"polygon_id": pa.array([rings["polygon_id"][0].as_py()] * len(cells), pa.int64()),
                     "tzid": pa.array([rings["tzid"][0].as_py()] * len(cells), pa.string()),
                     "level": pa.array(level, pa.int32()), "cx": pa.array(cx, pa.int64()), "cy": pa.array(cy, pa.int64()),
                     "border": pa.array(border, pa.bool_())})


def row_of(lat: Column) -> Column:
    """The row of smallest cells that holds a latitude."""
    return F.floor(lat / F.lit(ROW)).cast("long")


def edge_rows(zones: DataFrame) -> DataFrame:
    """Ring edges that a ray along a parallel can cross, in every row they pass."""
    n = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, n - 1).alias("a"), F.slice("ring", 2, n - 1).alias("b"))
    edges = zones.select("polygon_id", "tzid", F.explode(pairs).alias("e")).select(
        "polygon_id", "tzid", F.col("e.a.lon").alias("x1"), F.col("e.a.lat").alias("y1"),
        F.col("e.b.lon").alias("x2"), F.col("e.b.lat").alias("y2")).where("y1 != y2")
    return edges.withColumn("row", F.explode(F.sequence(row_of(F.least("y1", "y2")), row_of(F.greatest("y1", "y2")))))


def build_zone_index(zones: DataFrame) -> ZoneIndex:
    """Index zone rings (``tzid``, ``polygon_id``, ``ring``); build once for many lookups."""
    rings = zones.select("polygon_id", "tzid", "ring").where(F.size("ring") > 1)
    cells = rings.groupBy("polygon_id", "tzid").applyInArrow(_index_polygon, _CELLS).checkpoint(eager=True)
    edges = edge_rows(rings)
    return ZoneIndex(*(F.broadcast(part) if part.count() <= BROADCAST_ROWS else part for part in (cells, edges)))


def zones_holding(points: DataFrame, index: ZoneIndex) -> DataFrame:
    """The zones that hold each distinct point (px, py): one row per point and polygon, with ``tzid``.

    Inside a polygon means inside an odd number of its rings, so a hole belongs to no one.
    """
    keys = F.array(*(F.struct(F.lit(level).alias("level"), F.floor(F.col("px") / size).cast("long").alias("cx"),
                              F.floor(F.col("py") / size).cast("long").alias("cy")) for level, size in enumerate(CELL_SIZES)))
    found = points.where("NOT isnan(px) AND NOT isnan(py)").select("px", "py", F.inline(keys)).join(index.cells, ["level", "cx", "cy"]).select(
        "px", "py", "polygon_id", "tzid", "border", F.when(F.col("border"), row_of(F.col("py"))).alias("row"))
    crosses = (((F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py")))
               & (F.col("px") < F.col("x1") + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))))
    return (found.join(index.edges, ["polygon_id", "tzid", "row"], "left")
            .groupBy("px", "py", "polygon_id", "tzid").agg(F.bool_or("border").alias("border"), F.count_if(crosses).alias("crossed"))
            .where("NOT border OR crossed % 2 = 1"))

"""Nested data: struct expansion, outer explode, recursive flattening, fan-out.

Flattening walks the schema on the driver (metadata only) and emits one
projection per struct level and one ``explode_outer`` per array, so the whole
flatten is a chain of narrow Project/Generate nodes: no shuffle, no Python
worker.  Sibling arrays multiply rows, which is the documented semantics; pass
``keep`` to prune columns (and their explodes) before flattening.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Fan-out counts above this are generated in chunks so no single array of ids is
# materialised in memory.
FAN_OUT_CHUNK = 10_000


def _q(name: str) -> str:
    """Quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def struct_expand(df: DataFrame, column: str, sep: str = "_") -> DataFrame:
    """Replace struct ``column`` by columns ``column<sep><field>`` appended at the end.

    A null struct gives null fields.  Raises on a name collision.
    """
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{column} is not a struct")
    others = [c for c in df.columns if c != column]
    new_names = [f"{column}{sep}{f.name}" for f in dtype.fields]
    _check_collisions(others, new_names)
    expanded = [F.col(_q(column)).getField(f.name).alias(n)
                for f, n in zip(dtype.fields, new_names)]
    return df.select(*[F.col(_q(c)) for c in others], *expanded)


def array_explode_outer(df: DataFrame, column: str) -> DataFrame:
    """One row per element of ``column`` in place; null or empty keeps one null row."""
    return df.select(*[F.explode_outer(F.col(_q(c))).alias(c) if c == column else F.col(_q(c))
                       for c in df.columns])


def _check_collisions(existing: Iterable[str], new: Iterable[str]) -> None:
    seen = set(existing)
    for name in new:
        if name in seen:
            raise ValueError(f"flattening would produce the column name {name!r} twice")
        seen.add(name)


def flatten_nested(df: DataFrame, sep: str = "_", keep: Iterable[str] | None = None) -> DataFrame:
    """Flatten structs into parent_child columns and explode every array (outer).

    Maps and atomic columns are copied.  ``keep`` optionally limits the top-level
    columns flattened, which also avoids multiplying rows by unused arrays.
    """
    if keep is not None:
        df = df.select(*[F.col(_q(c)) for c in keep])
    while True:
        fields = df.schema.fields
        structs = [f for f in fields if isinstance(f.dataType, StructType)]
        arrays = [f for f in fields if isinstance(f.dataType, ArrayType)]
        if not structs and not arrays:
            return df
        if structs:
            # Expand every struct of this level in one projection.
            out: list[Column] = []
            names: list[str] = []
            for f in fields:
                if isinstance(f.dataType, StructType):
                    for sub in f.dataType.fields:
                        name = f"{f.name}{sep}{sub.name}"
                        out.append(F.col(_q(f.name)).getField(sub.name).alias(name))
                        names.append(name)
                else:
                    out.append(F.col(_q(f.name)))
                    names.append(f.name)
            _check_collisions([], names)
            df = df.select(*out)
        else:
            df = array_explode_outer(df, arrays[0].name)


def evse_fan_out(df: DataFrame, uuid_col: str, count_col: str, point_col: str = "point",
                 id_col: str = "source_evse_id") -> DataFrame:
    """One row per charge point p = 1..n with id '<uuid>-<p>'.

    n = count, 1 when null; n <= 0 gives no row.  Large counts are generated in
    chunks of ``FAN_OUT_CHUNK`` so memory per row stays bounded.
    """
    n = F.coalesce(F.col(count_col), F.lit(1)).cast("long")
    chunk = F.lit(FAN_OUT_CHUNK).cast("long")
    starts = F.when(n > 0, F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    with_chunks = df.withColumn("__n", n).withColumn("__chunk", F.explode(starts))
    first = F.col("__chunk") * chunk + 1
    last = F.least(F.col("__chunk") * chunk + chunk, F.col("__n"))
    return (with_chunks
            .withColumn(point_col, F.explode(F.sequence(first, last)))
            .withColumn(id_col, F.concat(F.col(uuid_col), F.lit("-"), F.col(point_col).cast("string")))
            .drop("__n", "__chunk"))


def connector_source_id(uuid_col, ordinal_col) -> Column:
    """Connector source id '<uuid>-<ordinal>' (null when either part is null)."""
    u = F.col(uuid_col) if isinstance(uuid_col, str) else uuid_col
    k = F.col(ordinal_col) if isinstance(ordinal_col, str) else ordinal_col
    return F.concat(u, F.lit("-"), k.cast("string"))


def unique_connections(connections: Column) -> Column:
    """Elements with a non-null ID, keeping the first element of a repeated ID.

    Each kept element is paired with ``k``: its 1-based position when the
    record's elements are ordered by ID with nulls first.
    """
    kept = F.filter(connections, lambda x, i: x.getField("ID").isNotNull() & ~F.exists(
        F.slice(connections, F.lit(1), i), lambda y: y.getField("ID").eqNullSafe(x.getField("ID"))))
    return F.transform(kept, lambda x: F.struct(
        x.alias("conn"),
        (F.size(F.filter(connections, lambda y: y.getField("ID").isNull()
                         | (y.getField("ID") < x.getField("ID")))) + 1).alias("k")))

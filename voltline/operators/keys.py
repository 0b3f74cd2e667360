"""Keys: latest record per key, first row per key, ordinals and dense surrogate ids.

Selecting one row per key is an aggregation (``max_by`` / ``min_by`` over a
struct of all columns), not a window: Spark combines map-side before the
shuffle, so a key holding a third of all rows costs one partial row per task
instead of one giant sort group.

Dense ids 1..N over a total order never use an unpartitioned window (which
plans a single task).  The rows are range-partitioned on the full sort key,
the ranged data is checkpointed so that counting and numbering see the same
partitions, per-partition counts give offsets, and each row's id is its
partition offset plus its position after a local sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.session import checkpoint_root

LATEST_ORDER = ("fetched_at", "fetch_id")


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  latest: bool) -> DataFrame:
    cols = df.columns
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    row = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by(row, order_struct) if latest else F.min_by(row, order_struct)
    return (df.groupBy(*[F.col(k) for k in keys])
            .agg(pick.alias("__row"))
            .select(*[F.col(c) if c in keys else F.col("__row").getField(c).alias(c) for c in cols]))


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("ID",),
                   order: Sequence[str | Column] = LATEST_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (e.g. latest fetch).

    Ties on the full order are only allowed between identical rows.
    """
    return _pick_per_key(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    return _pick_per_key(df, keys, order, latest=False)


def latest_site_records(snapshots: DataFrame, *columns) -> DataFrame:
    """Each site ID's latest record: greatest fetched_at, ties by greater fetch_id.

    Pass the ``columns`` (names or aliased expressions) the caller needs: only
    they are carried through the aggregation, so the Parquet scan is pruned to
    them instead of reading and shuffling whole records.
    """
    if columns:
        keep = [c for c in columns if not (isinstance(c, str) and c in ("ID", *LATEST_ORDER))]
        snapshots = snapshots.select("ID", *LATEST_ORDER, *keep)
    return latest_per_key(snapshots, ("ID",), LATEST_ORDER)


def distinct_records(snapshots: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in (ID, fetch_id) are copies."""
    return snapshots.dropDuplicates(["ID", "fetch_id"])


def ordinal_within_key(df: DataFrame, key: str, order: Sequence[str], name: str) -> DataFrame:
    """Number each key's rows 1..k in ``order`` (a per-key window, bounded groups)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(name, F.row_number().over(w))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key in an explicit order (deterministic survivor)."""
    return first_per_key(df, keys, order)


ROWS_PER_RANGE = 2_000_000


def ranges_for(rows: int) -> int:
    """Range partitions for numbering ``rows`` rows (one per ``ROWS_PER_RANGE``)."""
    return max(1, -(-rows // ROWS_PER_RANGE))


def dense_ids(df: DataFrame, order: Sequence[str], name: str, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... over the total order ``order`` (nulls first).

    The result does not depend on how the input is partitioned, provided the
    order is total.  Work is spread over ``partitions`` range partitions
    (default: ``spark.sql.shuffle.partitions``); nothing is gathered in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    if n == 1:
        # One range: a single sorted partition needs no offsets and no checkpoint.
        return (df.repartition(1).sortWithinPartitions(*sort_cols)
                .withColumn(name, F.monotonically_increasing_id() + F.lit(start)))
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, *sort_cols)
              .withColumn("__part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = dict(ranged.groupBy("__part").count().collect())
    offsets, running = [], start
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    if not offsets:
        return ranged.drop("__part").withColumn(name, F.lit(None).cast("long"))
    offset_arr = F.array(*[F.lit(o).cast("long") for o in offsets])
    # monotonically_increasing_id = (partition << 33) + position within partition.
    local_pos = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33)
    return (ranged.sortWithinPartitions(*sort_cols)
            .withColumn(name, F.element_at(offset_arr, F.col("__part") + 1) + local_pos)
            .drop("__part"))

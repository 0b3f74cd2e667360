"""Keyed type-1 upsert (MERGE) expressed as a full outer join.

Matched keys take every non-key column from the source (a source null
overwrites a target value), new keys are inserted and target-only rows stay.
Keys are compared with ``=``, so a null key never matches and such rows pass
through from whichever side holds them.  The side is chosen by a presence flag,
never by ``coalesce``, so that nulls are copied faithfully.

Plain Parquet tables cannot be merged in place, so :func:`upsert_table` writes
the merged rows to a fresh folder and re-points the catalog table at it: a
failure before the re-point leaves the table untouched.  The full outer join
shuffles both sides on the key once; adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import work_path


class DuplicateKeyError(ValueError):
    """The source holds a non-null key more than once."""


def check_unique_keys(source: DataFrame, key: str) -> None:
    """Raise when a non-null key occurs twice in ``source`` (one small aggregate job)."""
    dup = (source.where(F.col(key).isNotNull()).groupBy(key).count()
           .where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateKeyError(f"source key {key}={dup[0][0]!r} occurs {dup[0][1]} times")


def merge_frames(target: DataFrame, source: DataFrame, key: str,
                 preserve: Sequence[str] = (), origin_col: str | None = None,
                 check_keys: bool = True, drop_missing: bool = False) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``; returns the merged rows.

    ``drop_missing`` removes target rows that ``source`` no longer has.  Of the target only the key and
    the preserved columns are read then, and a small target is sent to the source rows as they lie.

    Columns follow ``target``'s order; ``preserve`` columns keep the target value
    on update (e.g. ``created``).  ``origin_col`` adds 'source'/'target'.
    """
    if check_keys:
        check_unique_keys(source, key)
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__hit"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("s__hit"))
    j = t.join(s, F.col(f"t__{key}") == F.col(f"s__{key}"), "right_outer" if drop_missing else "full_outer")
    from_source = F.col("s__hit").isNotNull()
    out = []
    for c in cols:
        if c in preserve:
            pick = F.when(F.col("t__hit").isNotNull(), F.col(f"t__{c}")).otherwise(F.col(f"s__{c}"))
        else:
            pick = F.when(from_source, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}"))
        out.append(pick.alias(c))
    if origin_col:
        out.append(F.when(from_source, F.lit("source")).otherwise(F.lit("target")).alias(origin_col))
    return j.select(*out)


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as Parquet to a new folder under ``folder``; return its path."""
    path = work_path(df.sparkSession, folder)
    df.write.mode("errorifexists").parquet(path)
    return path


def repoint_table(spark: SparkSession, table: str, path: str) -> None:
    """Point catalog table ``table`` at the Parquet folder ``path``."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


def upsert_table(spark: SparkSession, table: str, source: DataFrame, key: str,
                 preserve: Sequence[str] = (), check_keys: bool = True,
                 drop_missing: bool = False) -> DataFrame:
    """MERGE ``source`` into catalog table ``table`` on ``key``; returns the new table.

    ``check_keys=False`` skips the duplicate-key check for sources whose keys are
    unique by construction.
    """
    target = spark.table(table)
    merged = merge_frames(target, source.select(*target.columns), key, preserve,
                          check_keys=check_keys, drop_missing=drop_missing)
    path = write_version(merged, table.replace(".", "/"))
    repoint_table(spark, table, path)
    return spark.table(table)

"""Snapshot history: consecutive-record comparison per site.

A site's records are ordered by (fetched_at, fetch_id) after dropping repeated
deliveries.  Because a site has at most one record per landing run, a site's
window group is bounded by the number of runs, not by the data size, so a
per-site window is safe even for the busiest site.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SITE_ORDER = ("fetched_at", "fetch_id")


def site_window(key: str = "ID") -> Window:
    return Window.partitionBy(key).orderBy(*[F.col(c) for c in SITE_ORDER])


def with_previous(df: DataFrame, fields: dict[str, Column], key: str = "ID") -> DataFrame:
    """Distinct records with ``fields`` and their ``prev_<field>`` from the site's previous record.

    Adds ``seq`` (1 for a site's first record).  Repeated deliveries of a record
    (same site and run) are adjacent in the site's ordered window and are dropped
    there, so the whole computation needs a single shuffle by site.
    """
    w = site_window(key)
    base = df.select(key, *SITE_ORDER, *[c.alias(n) for n, c in fields.items()])
    repeat = F.lag("fetch_id").over(w) == F.col("fetch_id")
    base = base.withColumn("__repeat", F.coalesce(repeat, F.lit(False))) \
        .where(~F.col("__repeat")).drop("__repeat")
    out = base.withColumn("seq", F.row_number().over(w))
    for n in fields:
        out = out.withColumn(f"prev_{n}", F.lag(n).over(w))
    return out


def changed(a: Column, b: Column) -> Column:
    """True when two values differ, nulls comparing equal to nulls."""
    return ~a.eqNullSafe(b)


def change_points(df: DataFrame, fields: Sequence[str]) -> Column:
    """True on a record whose ``fields`` differ from its previous record (not the first)."""
    any_change = F.lit(False)
    for n in fields:
        any_change = any_change | changed(F.col(n), F.col(f"prev_{n}"))
    return (F.col("seq") > 1) & any_change

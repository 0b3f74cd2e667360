"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.session import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``id``, ``component``) per linked node; the component is its smallest id.

    Alternates two steps: every node hands its larger neighbours to its smallest
    neighbour, then every node hands its smaller ones over too.  Chains halve each
    time, so the number of rounds grows with the logarithm of the longest one.  Each
    round is written to the shared work folder.  Nulls and links of a node with itself
    are ignored.
    """
    spark = links.sparkSession
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = saved(spark, edges, "components")
    before = None
    while True:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        up = both.where(F.col("other") > F.col("node")).join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high")
        edges = saved(spark, down.select("high", F.col("least").alias("low")).unionByName(
            down.where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        ).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())

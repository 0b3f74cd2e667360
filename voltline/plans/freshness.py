"""How current the data of each site is.

A landing run asks for sites in batches, and a reply holds only sites with news.  A site missing from a run is
therefore unchanged if a request naming it was answered, and unknown if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import read_table


def freshness(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """Per site: its last delivery, the last answered request naming it, and the runs that failed to check it since.

    A site's requests are first reduced to one row per run, so the list kept for each site is as long as the
    number of runs.
    """
    asked = requests.select("fetch_id", "requested_at", F.explode("sites.ID").alias("ID"), F.when(
        F.col("status") == 200, F.struct("requested_at", "landing_request_id")).alias("answer")).where(F.col("ID").isNotNull())
    runs = asked.groupBy("ID", "fetch_id").agg(F.max("answer").alias("answer"), F.max("requested_at").alias("last"))
    checks = runs.groupBy("ID").agg(F.max("answer").alias("answer"), F.collect_list("last").alias("runs"))
    missed = F.size(F.filter("runs", lambda t: F.col("answer").isNull() | (t > F.col("answer.requested_at"))))
    return (snapshots.groupBy("ID").agg(F.max("fetched_at").alias("delivered_at")).join(checks, "ID", "left")
            .select("ID", "delivered_at", F.col("answer.requested_at").alias("checked_at"),
                    F.col("answer.landing_request_id").alias("checked_by"),
                    F.when(F.col("runs").isNull(), 0).otherwise(missed).cast("long").alias("missed_runs")))


def site_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Tell for every site when its data was last delivered and last confirmed."""
    return freshness(read_table(spark, root, "poi_snapshots"), read_table(spark, root, "landing_requests"))


#: The same in DuckDB SQL over the input tables.
SITE_FRESHNESS_SQL = """WITH named AS (
  SELECT DISTINCT r.landing_request_id, r.fetch_id, r.requested_at, r.status, s.ID
  FROM landing_requests r, (SELECT landing_request_id AS rid, unnest(sites) AS s FROM landing_requests) u
  WHERE u.rid = r.landing_request_id AND s.ID IS NOT NULL
), checked AS (
  SELECT ID, requested_at AS checked_at, landing_request_id AS checked_by FROM named WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY requested_at DESC, landing_request_id DESC) = 1
), missed AS (
  SELECT n.ID, count(DISTINCT n.fetch_id) AS missed_runs FROM named n LEFT JOIN checked c ON n.ID = c.ID
  WHERE c.ID IS NULL OR n.requested_at > c.checked_at GROUP BY n.ID
)
SELECT p.ID, max(p.fetched_at) AS delivered_at, any_value(c.checked_at) AS checked_at,
  any_value(c.checked_by) AS checked_by, coalesce(any_value(m.missed_runs), 0) AS missed_runs
FROM poi_snapshots p LEFT JOIN checked c ON p.ID = c.ID LEFT JOIN missed m ON p.ID = m.ID GROUP BY p.ID"""

"""Alerts for sites where charging fails several times in a row, corrected as late check-ins arrive.

The stream keeps its check-ins in buckets of sites.  A micro-batch rewrites the buckets of its sites and
derives their alerts anew, so a late check-in lengthens, joins or splits earlier streaks however late it is,
while all other sites stay untouched.  A batch that is delivered again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltline.operators.buckets import BucketedTable

_EVENT = T.StructType([T.StructField("checkin_id", T.LongType()), T.StructField("poi_id", T.LongType()),
                       T.StructField("created_at", T.TimestampType()), T.StructField("is_positive", T.BooleanType())])
_ALERT = T.StructType([T.StructField("poi_id", T.LongType()), T.StructField("first_checkin_id", T.LongType()),
                       T.StructField("started_at", T.TimestampType()), T.StructField("alert_at", T.TimestampType()),
                       T.StructField("failures", T.LongType()), T.StructField("recovered_at", T.TimestampType())])


def failure_streaks(events: DataFrame, min_failures: int = 3) -> DataFrame:
    """Longest unbroken series of failed check-ins per site, of at least ``min_failures``.

    A site's check-ins are ordered by ``created_at``, then ``checkin_id``, and must be unique.
    """
    in_time = Window.partitionBy("poi_id").orderBy("created_at", "checkin_id")
    # Failures with the same number of successes before them form a streak.
    before = F.count_if("is_positive").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    rows = events.withColumns({"streak": before, "next_at": F.lead("created_at").over(in_time)}).where("NOT is_positive")
    place = F.row_number().over(Window.partitionBy("poi_id", "streak").orderBy("created_at", "checkin_id"))
    order = F.struct("created_at", "checkin_id")
    return (rows.withColumn("place", place).groupBy("poi_id", "streak").agg(
        F.min_by("checkin_id", order).alias("first_checkin_id"), F.min("created_at").alias("started_at"),
        F.max(F.when(F.col("place") == min_failures, F.col("created_at"))).alias("alert_at"),
        F.count("*").alias("failures"), F.max_by("next_at", order).alias("recovered_at"))
        .where(F.col("failures") >= min_failures).drop("streak"))


class StreakAlerts:
    """The stored check-ins and alerts of one stream, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, min_failures: int = 3, buckets: int = 64):
        self.min_failures = min_failures
        self.events = BucketedTable(spark, os.path.join(folder, "events"), _EVENT, "checkin_id", buckets, by="poi_id")
        self.alerts = BucketedTable(spark, os.path.join(folder, "alerts"), _ALERT, "first_checkin_id", buckets, by="poi_id")

    def apply(self, checkins: DataFrame) -> None:
        """Add check-ins and correct the alerts of their sites; those without time or outcome are ignored."""
        known = checkins.where("created_at IS NOT NULL AND is_positive IS NOT NULL")
        touched = self.events.upsert(known.select(*_EVENT.names).dropDuplicates(["checkin_id"]))
        self.alerts.replace(failure_streaks(self.events.read(touched), self.min_failures), touched)

    def read(self) -> DataFrame:
        """All alerts as they stand."""
        return self.alerts.read()


def start_streak_alerts(stream: DataFrame, alerts: StreakAlerts, checkpoint: str) -> StreamingQuery:
    """Watch a stream of check-ins; processes what is available, then ends."""
    return (stream.writeStream.foreachBatch(lambda batch, _: alerts.apply(batch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

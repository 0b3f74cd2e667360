"""Structured Streaming over check-in events.

* :func:`start_dedupe_stream` - exactly-once, deduplicated append of check-ins
  into a table: a stateful ``dropDuplicates`` on ``checkin_id`` (state is
  checkpointed and spread over shuffle partitions) feeding a ``foreachBatch``
  sink that writes each micro-batch to its own folder in overwrite mode, so a
  replayed batch after a restart replaces, never repeats, its rows.
* :func:`start_daily_counts_stream` - daily counts per outcome with a seven-day
  lateness bound: a watermark on ``created_at`` bounds the aggregation state,
  events delivered more than seven days after they happened are dropped, and
  each day's rows are appended once the watermark has passed the day.
* :func:`start_latest_stream` - each site's most recent check-in, kept as a
  table upserted per micro-batch (order-independent, so replays are harmless).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltline.operators.keys import latest_per_key
from voltline.schemas import CHECKIN_COLUMNS
from voltline.session import path_exists

LATENESS = "7 days"


def read_checkin_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1,
                        fmt: str = "parquet") -> DataFrame:
    """A stream of check-in files arriving in ``folder``."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).load(folder))


# --- deduplicated append -------------------------------------------------------------

def start_dedupe_stream(events: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each distinct checkin_id once to the Parquet table folder ``target``."""
    distinct = events.dropDuplicates(["checkin_id"]).select(*CHECKIN_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id:012d}"))

    writer = distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_dedupe_target(spark: SparkSession, target: str) -> DataFrame:
    """The deduplicated check-in table written by :func:`start_dedupe_stream`."""
    return spark.read.parquet(target).select(*CHECKIN_COLUMNS)


# --- daily counts with a lateness bound ----------------------------------------------

def daily_counts(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming counts per (UTC day of created_at, status) of timely, distinct events."""
    timely = (events.withWatermark("created_at", lateness)
              .where(F.col("created_at").isNotNull()
                     & (F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {lateness}")))
              .dropDuplicatesWithinWatermark(["checkin_id"]))
    return (timely.groupBy(F.window("created_at", "1 day").alias("w"), "checkin_status")
            .agg(F.count(F.lit(1)).alias("checkins"))
            .select(F.to_date(F.col("w.start")).alias("day"), "checkin_status", "checkins"))


def start_daily_counts_stream(events: DataFrame, target: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append final day rows to the Parquet folder ``target`` (append output mode)."""
    writer = (daily_counts(events).writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- latest check-in per site ----------------------------------------------------------

LATEST_COLUMNS = ["poi_id", "checkin_id", "checkin_status", "is_positive", "created_at"]


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(df.select(*LATEST_COLUMNS), ("poi_id",), ("created_at", "checkin_id"))


class LatestTable:
    """A Parquet table of each site's latest check-in, replaced version by version.

    Versions are written to fresh folders; a small append-only log names them,
    and the newest logged version is the table.  A crash before the log entry
    leaves the previous version in force.
    """

    LOG_SCHEMA = "version long, path string"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = os.path.join(folder, "log")

    def _versions(self) -> list:
        if not path_exists(self.spark, self.log):
            return []
        return sorted(self.spark.read.schema(self.LOG_SCHEMA).json(self.log).collect())

    def read(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame(
                [], "poi_id long, checkin_id long, checkin_status string, is_positive boolean, "
                    "created_at timestamp")
        return self.spark.read.parquet(versions[-1]["path"])

    def upsert(self, batch: DataFrame) -> None:
        """Keep, per site, the later of the stored and the batch's latest check-in."""
        versions = self._versions()
        candidates = _latest(self.read().unionByName(batch.select(*LATEST_COLUMNS)))
        path = os.path.join(self.folder, "versions", uuid.uuid4().hex)
        candidates.write.mode("errorifexists").parquet(path)
        version = (versions[-1]["version"] + 1) if versions else 1
        self.spark.createDataFrame([(version, path)], self.LOG_SCHEMA).coalesce(1).write.mode(
            "errorifexists").json(os.path.join(self.log, f"v={version:012d}"))


def start_latest_stream(events: DataFrame, table: LatestTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch's latest check-in per site into ``table``."""
    timed = events.where(F.col("created_at").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_latest(batch))

    writer = timed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

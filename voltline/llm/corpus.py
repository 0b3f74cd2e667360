"""Folds and bounded samples of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import work_path


class Step:
    """A frame written to the shared work folder; ``remove`` deletes the files once a newer step replaces them."""

    def __init__(self, frame: DataFrame, name: str):
        self.spark, self.path = frame.sparkSession, work_path(frame.sparkSession, "steps", name)
        frame.write.parquet(self.path)
        self.frame = self.spark.read.schema(frame.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the files that this step wrote."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def fold(count: int, key: str = "doc_id") -> Column:
    """The fold (0 to count - 1) of a row: CRC-32 of the key's text; a null key is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(count)), F.lit(0)).cast("int")


def bounded_sample(frame: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows, and never more than 1.2 times as many, chosen by a hash of the key."""
    total = frame.count()
    share = min(1.0, rows / max(total, 1))
    return frame.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
                       < int(share * 1_000_000) + 1).limit(int(rows * 1.2) + 1)

"""JSON files: recursive scans and JSON Lines landing.

The scan lets Spark list the folder tree (``recursiveFileLookup``) instead of a
driver-side walk, keeps only names ending in '.json' (case-sensitive), and
skips names starting with '_' or '.', as Spark's file index does.  Schemas of
the files are merged; fields missing from a file read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_tree(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read every '*.json' file under ``root`` at any depth into one DataFrame.

    With no ``schema``, Spark infers the union of all files' fields (one extra
    pass over the data); pass one to skip inference.
    """
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.json"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def write_json_lines(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as JSON Lines to a new folder ``path`` (optionally ``files`` files)."""
    out = df.coalesce(files) if files else df
    out.write.mode("errorifexists").json(path)

"""Catalog tables and views: namespaces, typed tables, overwrite, scans, temp views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltline.session import work_path


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a namespace if missing, stored under the shared work folder."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{work_path(spark, 'ns', name)}'")


def create_typed_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty Parquet table with ``schema`` if it does not exist."""
    if spark.catalog.tableExists(table):
        return
    path = work_path(spark, "tables", table.replace(".", "/"))
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet "
              f"LOCATION '{path}'")


class Publication:
    """New contents of several tables, written first and made visible together.

    Until :meth:`publish` every table keeps its contents; if publishing itself fails, the tables
    already switched are switched back.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: dict[str, tuple] = {}

    def write(self, df: DataFrame, table: str, source: str = "parquet", **options: str) -> DataFrame:
        """Write the new contents of a table to a fresh folder and return them."""
        path = work_path(self.spark, "tables", table.replace(".", "/"))
        df.write.format(source).options(**options).mode("errorifexists").save(path)
        self.written[table] = (path, source, df.schema, options)
        return self.spark.read.format(source).options(**options).schema(df.schema).load(path)

    def publish(self) -> None:
        """Point the tables at their new contents; new tables are created."""
        before = {}
        try:
            for table, (path, source, schema, options) in self.written.items():
                if self.spark.catalog.tableExists(table):
                    before[table] = table_location(self.spark, table)
                    point_table(self.spark, table, path)
                else:
                    self.spark.catalog.createTable(table, path, source, schema, **options)
        except Exception:
            for table, path in before.items():
                point_table(self.spark, table, path)
            raise


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's contents."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def point_table(spark: SparkSession, table: str, path: str) -> None:
    """Point a table at the folder ``path``."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


def table_overwrite(df: DataFrame, table: str, source: str = "parquet", **options: str) -> DataFrame:
    """Replace a table's contents: write a fresh folder, then point the table at it.

    A failed write leaves the table as it was.  ``source`` is the file format and
    ``options`` are those of its reader and writer.
    """
    new = Publication(df.sparkSession)
    new.write(df, table, source, **options)
    new.publish()
    return df.sparkSession.table(table)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole table or view."""
    return spark.table(name)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return df


def catalog_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace a persistent view (its SQL must read catalog tables)."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")

"""A warehouse namespace: a catalog database with tables that are replaced whole.

Each write of a table goes to a new folder, and the table is then pointed at it.
Readers find the old contents until then and the new ones after, and a write that
is stopped leaves files that no later run trips over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import remove_folder


class Warehouse:
    """Tables of one namespace, stored under an optional location.

    Folders that this object wrote are removed once their table is replaced or
    dropped. Those of earlier runs stay, for readers that still use them.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.location = location
        self._written: dict[str, str] = {}

    def ensure(self) -> "Warehouse":
        """Create the namespace if it is missing."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`{where}")
        return self

    def name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with df and return the table as stored."""
        root = self.spark.catalog.getDatabase(self.namespace).locationUri.rstrip("/")
        folder = f"{root}/{table}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        if self.exists(table) and self.table(table).dtypes == df.dtypes:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{self.namespace}.{table}")
        self._forget(table)
        self._written[table] = folder
        return self.table(table)

    def save_bucketed(self, table: str, df: DataFrame, column: str, buckets: int) -> DataFrame:
        """As save, with the rows dealt into buckets by a column and sorted by it.

        Joins, groups and windows on that column then read the table without a shuffle,
        and two tables with as many buckets are joined on it bucket by bucket.
        """
        root = self.spark.catalog.getDatabase(self.namespace).locationUri.rstrip("/")
        folder, written = f"{root}/{table}-{uuid.uuid4().hex}", f"{table}_{uuid.uuid4().hex}"
        (df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
         .option("path", folder).format("parquet").saveAsTable(self.name(written)))
        # Renaming a table that lies outside the catalog's own folder leaves its files in place.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"ALTER TABLE {self.name(written)} RENAME TO {self.name(table)}")
        self._forget(table)
        self._written[table] = folder
        return self.table(table)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def drop(self, table: str) -> None:
        """Drop a table, with its files if this object wrote them."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._forget(table)

    def _forget(self, table: str) -> None:
        if table in self._written:
            remove_folder(self.spark, self._written.pop(table))

"""Reading the corpus tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import materialize

__all__ = ["materialize", "read", "shuffle_partitions"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as <folder>/<table>.parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

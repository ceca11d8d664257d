"""Writing warehouse tables and choosing where they live.

Tables are Parquet folders. Every write replaces the folder's earlier
contents (overwrite), so a rerun never appends; the write commits through
Spark's output committer, so a failed attempt leaves no partial table to be
read as complete. Output roots and checkpoint folders come from the
session's settings, which on a cluster name shared storage.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_SUBDIR = "starmart"
# Broadcast a candidate table only while it holds at most this many rows.
BROADCAST_MAX_ROWS = 200_000
# Folders that materialize wrote in this process.
_written: list[str] = []


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (spark.sql.warehouse.dir)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the session's warehouse.

    Each run gets its own folder so that a DataFrame returned lazily by one
    run is never overwritten by another run of the same job.
    """
    return f"{warehouse_dir(spark)}/{WAREHOUSE_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: spark.checkpoint.dir if the cluster names one.

    Otherwise a folder under the warehouse, which is shared storage too.
    The folder is also registered as the SparkContext's checkpoint dir so
    that DataFrame.checkpoint() cuts lineage into it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured.rstrip("/") if configured else f"{warehouse_dir(spark)}/{WAREHOUSE_SUBDIR}/_checkpoints"
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext; Parquet
        # materialisation below needs only the path.
        return path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write df once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a recomputation after an executor loss starts from
    these files) and lets several passes read the rows without recomputing
    them. Columnar files are cheaper to write and scan than an RDD
    checkpoint of rows. The files go when the Python process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if not _written:
        atexit.register(_remove_written, spark)
    _written.append(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """df marked for broadcast if a count shows it small, else df for a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _remove_written(spark: SparkSession) -> None:
    """Remove what materialize wrote in this process, if its session still runs."""
    if spark.sparkContext._jsc is not None:
        for path in _written:
            remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder through the file system that Spark uses; call only for one's own."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at path with df and return the table as written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

"""Streaming jobs over arriving orders: matching them with their lines, and buying sessions.

No watermark is set, so nothing is dropped for arriving late. Rows delivered twice
count once: what has arrived so far is part of the checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas as S
from starmart.functions.calendar import seconds_between, wall_clock_micros
from starmart.operators import sequence as SQ
from starmart.operators.customer_analysis import SESSION_GAP_SECONDS
from starmart.sources.staging import conform
from starmart.sources.tables import remove_folder, write_table

ORDER_COLUMNS = ["order_date", "customer_id", "employee_id", "shipper_id"]
LINE_COLUMNS = ["order_detail_id", "order_id", "product_id", "quantity"]
SESSION = "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint"


def read_stream(spark: SparkSession, folder: str, spec: S.TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """Rows of one source landing as Parquet files in folder, as a stream."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(folder), spec)


# Orders and lines ------------------------------------------------------------

def append_matches(lines: DataFrame, orders: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each line with its order to the Parquet table, once both have arrived; either may come first.

    Each micro-batch adds its rows to those kept in the checkpoint, and writes the
    pairs that they complete under <table>/batch=<n>. A batch that is repeated after a stop
    replaces its own folders with the same rows, so no line is lost or written twice.
    What has arrived lies in files and is joined by order, so no task needs it in memory.
    A micro-batch reads all of it once: few large batches cost less than many small ones.
    """
    headers = orders.select("order_id", *ORDER_COLUMNS)
    rows = lines.where("order_id IS NOT NULL").select(*LINE_COLUMNS).unionByName(headers, allowMissingColumns=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{checkpoint}/arrived"
        write_table(batch, f"{arrived}/batch={batch_id}")
        kept = batch.sparkSession.read.parquet(arrived).where(F.col("batch") <= batch_id).repartition("order_id")
        of_lines, of_orders = (kept.where(f"order_detail_id IS {x}NULL") for x in ("NOT ", ""))
        once = of_lines.groupBy("order_id", "order_detail_id").agg(
            F.min("batch").alias("_line_came"), *[F.first(c).alias(c) for c in ("product_id", "quantity")])
        header = of_orders.groupBy("order_id").agg(
            F.min("batch").alias("_order_came"), *[F.first(c).alias(c) for c in ORDER_COLUMNS])
        new = once.join(header, "order_id").where(F.greatest("_line_came", "_order_came") == batch_id)
        write_table(new.select(*LINE_COLUMNS, F.lit(True).alias("has_order"), *ORDER_COLUMNS), f"{table}/batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_matches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch")


def lines_with_and_without_orders(landed_lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Every line that landed, once: the matched ones, and those whose order hasn't come, with NULLs."""
    alone = landed_lines.dropDuplicates(["order_detail_id"]).join(matches.select("order_detail_id"), "order_detail_id", "left_anti")
    return matches.unionByName(alone.select(*LINE_COLUMNS).withColumn("has_order", F.lit(False)), allowMissingColumns=True)


# Buying sessions -------------------------------------------------------------

def join_sessions(sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of which those of a customer no more than gap_seconds apart are made one.

    Scans one global order of customer and time, so a customer with very many
    orders is spread over many tasks.
    """
    keys = [F.col("customer_id"), wall_clock_micros(F.col("session_start")), wall_clock_micros(F.col("session_end")), F.col("orders")]
    # The greatest pair before a row is the latest end of its own customer, if that has earlier rows.
    seen = SQ.running_max_before(sessions.withColumn("_reach", F.struct("customer_id", "session_end")), keys, "_reach", "_before")
    far = seconds_between(F.col("session_start"), F.col("_before.session_end")) > gap_seconds
    first = F.col("_before").isNull() | (F.col("_before.customer_id") != F.col("customer_id")) | far
    numbered = SQ.running_sum(seen.drop("_reach").withColumn("_first", first.cast("int")), keys, "_first", "_session")
    return numbered.groupBy("_session", "customer_id").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders")).drop("_session")


def maintain_sessions(orders: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the buying sessions of all customers up to date from a stream of orders.

    Each micro-batch joins its orders to the sessions of their customers, and writes
    the sessions under <table>/batch=<n>, from those of earlier batches only. A batch that
    is repeated after a stop replaces its own folder with the same rows. Sessions of other
    customers are copied as they are. Of the folders that this query wrote, the last two stay.
    """
    spark = orders.sparkSession
    spark.createDataFrame([], SESSION).write.mode("ignore").parquet(f"{table}/batch=-1")
    written: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.groupBy("customer_id", F.col("order_date").alias("session_start")).agg(F.count(F.lit(1)).alias("orders"))
        new = new.withColumn("session_end", F.col("session_start"))
        before = read_sessions(session, table, batch_id)
        touched = new.select("customer_id").distinct()
        joined = join_sessions(before.join(touched, "customer_id", "left_semi").unionByName(new))
        written.append(f"{table}/batch={batch_id}")
        write_table(before.join(touched, "customer_id", "left_anti").unionByName(joined), written[-1])
        if len(written) > 2:
            remove_folder(session, written.pop(0))

    once = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("order_id", "customer_id", "order_date")
    writer = once.dropDuplicates(["order_id"]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_sessions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The sessions as of the latest batch, or of the latest one before the given batch."""
    stored = spark.read.parquet(table)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    return stored.where(F.col("batch") == stored.agg(F.max("batch")).scalar()).drop("batch")

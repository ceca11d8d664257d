"""Streaming jobs over arriving order lines.

Order lines arrive as files in a landing folder and are read as a stream;
order headers, products and customers are static tables joined to every
micro-batch. No watermark is set: a line that arrives late, or before
lines of earlier orders, still joins and still counts.

Progress lives in the checkpoint folder given to each job. The priced-line
job appends to a file sink, whose commit log makes a restarted query resume
without losing or repeating output. The aggregate jobs keep their running
sums in the checkpointed state store and publish the whole current result
each micro-batch by overwriting their table; a replayed batch rewrites the
same result, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas as S
from starmart.functions.calendar import calendar_date
from starmart.functions.money import line_amount, value_band
from starmart.sources.staging import conform

LINE_VALUE_COLUMNS = ["order_detail_id", "order_id", "order_date", "customer_id", "product_id",
                      "quantity", "order_price", "order_value"]


def read_line_stream(spark: SparkSession, lines_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Order lines landing as Parquet files in lines_dir, as a stream."""
    reader = spark.readStream.schema(S.ORDER_DETAILS.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(lines_dir), S.ORDER_DETAILS)


def priced_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with every order row of its order (non-NULL date) and every row of its product."""
    headers = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "customer_id")
    prices = products.select("product_id", F.col("price").alias("_price"))
    joined = lines.join(headers, "order_id").join(prices, "product_id")
    amount = line_amount(F.col("quantity"), F.col("_price"))
    return joined.withColumn("order_price", amount) \
        .withColumn("order_value", value_band(F.col("order_price"))).select(*LINE_VALUE_COLUMNS)


def daily_revenue_state(priced: DataFrame) -> DataFrame:
    """Revenue and joined lines per calendar day of the order."""
    return priced.groupBy(calendar_date(F.col("order_date")).alias("order_day")).agg(
        F.sum("order_price").cast(S.MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def country_revenue_state(priced: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and joined lines per customer country (country text as stored)."""
    joined = priced.join(customers.select("customer_id", "country"), "customer_id")
    return joined.groupBy("country").agg(
        F.sum("order_price").cast(S.MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def append_line_values(priced: DataFrame, sink_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append priced lines to a Parquet table at sink_path."""
    writer = (priced.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_totals(state: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep state up to date and overwrite table_path with it after every micro-batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

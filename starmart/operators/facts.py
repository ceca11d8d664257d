"""The order-line fact and its building blocks.

Measure semantics:

* total_quantity and items_per_order cover every staged line of the order,
  whether or not its product or order exists;
* order_price is quantity × whole-unit price of the line's product, and
  total_order_price sums it over the order's line-product pairs;
* a line reaches the fact once per matching order row with a non-NULL date
  and per matching product row, so repeated rows multiply.

Plan shape: lines are shuffled once by order_id; both per-order windows and
the join to the order headers reuse that partitioning. Products are joined
to the lines in between; the planner broadcasts them while their statistics
are small and otherwise falls back to a sort-merge join, whose hot keys
adaptive execution splits.

The per-order measures are windows rather than aggregates joined back: a
window needs one scan and one shuffle of the line table, an aggregate
join-back three scans. A window keeps one order's lines in one task, which
is safe because an order's size is bounded by the order itself (tens of
lines, at most hundreds), however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.calendar import calendar_date, micros_of_day, micros_of_day_text
from starmart.functions.money import line_amount, value_band

# A task that works on whole orders holds about this many lines, however many there are.
LINES_PER_TASK = 500_000


def _by_order():
    return Window.partitionBy("order_id")


def dealt_by_order(lines: DataFrame, at_most: int | None = None, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Lines with a non-NULL order_id, many of them dealt by order into tasks of bounded size.

    Everything that follows on an order's lines runs in the same task and holds them in
    memory. Adaptive execution merges partitions by their packed size, in which a task
    holds millions of lines; a number of partitions that is asked for stays. A few
    tasks' worth of lines is left to the planner. at_most spares counting the lines.
    """
    tasks = -(-(lines.count() if at_most is None else at_most) // lines_per_task)
    lines = lines.where(F.col("order_id").isNotNull())
    if tasks <= 4:
        return lines
    return lines.repartition(max(tasks, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "order_id")


def with_order_quantities(lines: DataFrame) -> DataFrame:
    """Each line with a non-NULL order_id, plus its order's total quantity and line count."""
    return (lines.where(F.col("order_id").isNotNull())
            .withColumn("total_quantity", F.sum("quantity").over(_by_order()))
            .withColumn("items_per_order", F.count(F.lit(1)).over(_by_order())))


def with_line_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines paired with their products: supplier_id, order_price and its band."""
    priced = products.select("product_id", F.col("price").alias("_price"), "supplier_id")
    joined = lines.join(priced, "product_id", "inner")
    amount = line_amount(F.col("quantity"), F.col("_price"))
    return (joined.withColumn("order_price", amount)
            .withColumn("order_value", value_band(F.col("order_price")))
            .drop("_price"))


def order_quantities(lines: DataFrame) -> DataFrame:
    """order_detail_id, order_id, quantity, total_quantity, items_per_order."""
    return with_order_quantities(lines).select(
        "order_detail_id", "order_id", "quantity",
        F.col("total_quantity").cast("bigint"), F.col("items_per_order").cast("bigint"))


def line_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line-product pair priced and banded, with the product's supplier."""
    return with_line_values(lines, products).select(
        "order_detail_id", "order_id", "product_id", "supplier_id", "quantity",
        "order_price", "order_value")


def order_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order among the line-product pairs: total_order_price and its band."""
    priced = with_line_values(lines.where(F.col("order_id").isNotNull()), products)
    totals = priced.groupBy("order_id").agg(F.sum("order_price").alias("total_order_price"))
    return totals.withColumn("total_order_value", value_band(F.col("total_order_price")))


def sold_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lines that reach the fact if their order does: once per matching product row."""
    own = lines.where(F.col("order_id").isNotNull()).select("order_detail_id", "order_id", "quantity", "product_id")
    return own.join(products.select("product_id"), "product_id")


def order_headers(orders: DataFrame, dates: DataFrame | None = None,
                  times: DataFrame | None = None) -> DataFrame:
    """Orders with a non-NULL date, with their calendar keys when dimensions are given.

    Calendar keys are looked up on the order headers, before the lines are
    joined, so that the large line table is not shuffled for them. The date
    dimension has a calendar-bounded size and is broadcast; the time
    dimension grows with the orders and is left to the planner.
    """
    hdr = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "customer_id", "shipper_id", "employee_id")
    if dates is not None:
        keys = dates.where(F.col("full_date").isNotNull()).select("full_date", "order_date_id")
        hdr = (hdr.join(F.broadcast(keys), calendar_date(F.col("order_date")) == F.col("full_date"))
               .drop("full_date"))
    if times is not None:
        # Matched on microseconds since midnight: arithmetic on each order,
        # text parsing only on the (smaller) dimension side.
        tkeys = times.select(micros_of_day_text(F.col("full_time")).alias("_tod"), "order_time_id")
        hdr = (hdr.withColumn("_tod", micros_of_day(F.col("order_date")))
               .join(tkeys, "_tod").drop("_tod"))
    return hdr


def order_line_fact(lines: DataFrame, orders: DataFrame, products: DataFrame,
                    dates: DataFrame | None = None, times: DataFrame | None = None) -> DataFrame:
    """The order-line fact.

    With both calendar dimensions the result has the 17 declared columns;
    without them it has the first 15, which is what reports need: every
    non-NULL order date has exactly one row in each calendar dimension, so
    the keys neither add nor remove fact rows.
    """
    valued = with_line_values(with_order_quantities(lines), products)
    valued = valued.withColumn(
        "total_order_price", F.sum("order_price").over(_by_order()).cast(S.MONEY))
    valued = valued.withColumn("total_order_value", value_band(F.col("total_order_price")))
    fact = valued.join(order_headers(orders, dates, times), "order_id", "inner")
    with_keys = dates is not None and times is not None
    names = S.FACT_ORDER_DETAILS.names if with_keys else S.FACT_LINE_COLUMNS
    types = dict(S.FACT_ORDER_DETAILS.columns)
    return fact.select(*[F.col(c).cast(types[c]).alias(c) for c in names])

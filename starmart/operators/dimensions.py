"""Dimension builders: five entity dimensions and the two calendar dimensions.

Entity dimensions copy staged rows as they are: nothing is trimmed,
deduplicated or corrected. Calendar dimensions hold one row per observed
date or time of day, numbered in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.calendar import calendar_date, date_attributes, time_attributes, time_of_day_text
from starmart.operators.sequence import row_numbers


def _project(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def dim_customers(customers: DataFrame) -> DataFrame:
    """Every staged customer with its seven attributes, unchanged."""
    return _project(customers, S.DIM_CUSTOMERS)


def dim_shippers(shippers: DataFrame) -> DataFrame:
    """Every staged shipper with name and phone."""
    return _project(shippers, S.DIM_SHIPPERS)


def dim_employees(employees: DataFrame) -> DataFrame:
    """Id, names and birth date of every staged employee; photo and notes dropped."""
    return _project(employees, S.DIM_EMPLOYEES)


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Every staged supplier with its eight attributes, unchanged."""
    return _project(suppliers, S.DIM_SUPPLIERS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category name; products without a known category drop out.

    The inner join keeps one row per (product row, category row) pair, so a
    product delivered twice appears twice. The category table is a fixed
    lookup; the planner broadcasts it from its size statistics.
    """
    cats = categories.select("category_id", "category_name")
    joined = products.join(cats, "category_id", "inner")
    return joined.select(
        "product_id", "product_name", "unit",
        F.col("price").cast(S.MONEY).alias("price"), "category_name")


def date_rows(orders: DataFrame, ts_col: str = "order_date") -> DataFrame:
    """Distinct calendar dates of ts_col, NULL included."""
    return orders.select(calendar_date(F.col(ts_col)).alias("full_date")).distinct()


def with_date_attributes(dates: DataFrame) -> DataFrame:
    """Add the eight calendar attributes to (order_date_id, full_date) rows."""
    d = F.col("full_date")
    return dates.select("order_date_id", "full_date", *date_attributes(d))


def dim_order_date(orders: DataFrame, ts_col: str = "order_date") -> DataFrame:
    """One row per calendar date of ts_col, ids 1..n ascending, the NULL date last.

    The numbering window has no partition key, so it runs in one task; its
    input is one row per distinct calendar date (at most 366 a year), which
    the partial distinct reduces before the shuffle.
    """
    ordered = Window.orderBy(F.asc_nulls_last("full_date"))
    numbered = date_rows(orders, ts_col).withColumn(
        "order_date_id", F.row_number().over(ordered).cast("bigint"))
    return with_date_attributes(numbered)


def time_rows(orders: DataFrame, ts_col: str = "order_date") -> DataFrame:
    """Distinct non-NULL times of day of ts_col, with hour, minute, second and AM/PM."""
    ts = F.col(ts_col)
    return (orders.where(ts.isNotNull())
            .select(time_of_day_text(ts).alias("full_time"), *time_attributes(ts))
            .distinct())


def dim_order_time(orders: DataFrame, ts_col: str = "order_date") -> DataFrame:
    """One row per distinct time of day (to the microsecond), ids 1..n ascending.

    With fractional seconds this table grows with the orders, so it is
    numbered block-wise rather than in one task.
    """
    numbered = row_numbers(time_rows(orders, ts_col), [F.col("full_time")], "order_time_id")
    return numbered.select(*S.DIM_ORDER_TIME.names)

"""Dashboard and analysis reports over the star.

Every report takes fact rows (with or without the calendar keys; calendar
attributes are derived from order_date directly, which the date dimension
maps one to one) and the dimension tables it names. Measures that repeat on
every line of an order (total_order_price, total_order_value) are first
reduced to one row per order, keeping order_id so equal totals of different
orders both count.

Sorted reports return their rows in the stated order; ties are broken on
the group key so the order is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.calendar import calendar_date, day_of_week
from starmart.functions.text import full_name

_REV = S.MONEY_SUM


def _sum_money(col: str, alias: str, dtype=_REV):
    return F.sum(col).cast(dtype).alias(alias)


def order_grain(fact: DataFrame, *extra: str) -> DataFrame:
    """Distinct (order_id, total_order_price, *extra) of the fact: one row per order."""
    return fact.select("order_id", "total_order_price", *extra).distinct()


# Chart 1 -------------------------------------------------------------------

def order_revenue_timeline(fact: DataFrame) -> DataFrame:
    """Each order in the fact with its calendar date and total, in date order."""
    orders = fact.select("order_id", calendar_date(F.col("order_date")).alias("full_date"),
                         "total_order_price").distinct()
    return orders.orderBy(F.asc_nulls_last("full_date"), F.asc("order_id"))


# Chart 2 -------------------------------------------------------------------

def revenue_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum of order totals per customer country, each order counted once, largest first."""
    per_order = order_grain(fact, "customer_id")
    joined = per_order.join(customers.select("customer_id", "country"), "customer_id")
    out = joined.groupBy("country").agg(_sum_money("total_order_price", "price_sum"))
    return out.orderBy(F.desc_nulls_first("price_sum"), F.asc_nulls_last("country"))


# Chart 3 -------------------------------------------------------------------

def line_value_mix_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact lines per customer country and line value band."""
    joined = fact.select("customer_id", "order_value").join(
        customers.select("customer_id", "country"), "customer_id")
    out = joined.groupBy("country", "order_value").agg(F.count(F.lit(1)).alias("order_count"))
    return out.orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("order_value"))


# Chart 4 -------------------------------------------------------------------

def product_sales_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product name and calendar year; namesakes merge."""
    joined = fact.select("product_id", "quantity", F.year("order_date").cast("bigint").alias("year")) \
        .join(products.select("product_id", "product_name"), "product_id")
    out = joined.groupBy("product_name", "year").agg(F.sum("quantity").cast("bigint").alias("total_sold"))
    return out.orderBy(F.asc_nulls_last("product_name"), F.asc_nulls_last("year"))


# Chart 5 -------------------------------------------------------------------

def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of line amounts per product category, largest first."""
    joined = fact.select("product_id", "order_price").join(
        products.select("product_id", "category_name"), "product_id")
    out = joined.groupBy("category_name").agg(_sum_money("order_price", "revenue"))
    return out.orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("category_name"))


# Chart 6 -------------------------------------------------------------------

def top_employees(fact: DataFrame, employees: DataFrame, k: int = 10) -> DataFrame:
    """The k employee names with the most distinct orders; namesakes merge."""
    names = employees.select("employee_id", full_name(F.col("first_name"), F.col("last_name"))
                             .alias("employee_name"))
    joined = fact.select("employee_id", "order_id").join(names, "employee_id")
    out = joined.groupBy("employee_name").agg(F.countDistinct("order_id").alias("total_orders"))
    return out.orderBy(F.desc("total_orders"), F.asc_nulls_last("employee_name")).limit(k)


# What the chart texts describe ------------------------------------------------

def daily_revenue(fact: DataFrame) -> DataFrame:
    """Sum of line amounts per calendar day with orders."""
    out = fact.groupBy(calendar_date(F.col("order_date")).alias("full_date")) \
        .agg(_sum_money("order_price", "revenue"))
    return out.orderBy(F.asc_nulls_last("full_date"))


def order_value_mix_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer country and order value band."""
    joined = fact.select("customer_id", "order_id", "total_order_value").distinct() \
        .join(customers.select("customer_id", "country"), "customer_id")
    out = joined.groupBy("country", "total_order_value") \
        .agg(F.countDistinct("order_id").alias("order_count"))
    return out.orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("total_order_value"))


# Further reports -------------------------------------------------------------

def monthly_revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per calendar month and product category."""
    joined = fact.select("product_id", "order_price", "quantity",
                         F.year("order_date").cast("bigint").alias("year"),
                         F.month("order_date").cast("bigint").alias("month")) \
        .join(products.select("product_id", "category_name"), "product_id")
    return joined.groupBy("year", "month", "category_name").agg(
        _sum_money("order_price", "revenue"), F.sum("quantity").cast("bigint").alias("units"))


def revenue_by_supplier_country(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per supplier country."""
    joined = fact.select("supplier_id", "order_id", "order_price") \
        .join(suppliers.select("supplier_id", "country"), "supplier_id")
    out = joined.groupBy("country").agg(
        _sum_money("order_price", "revenue"), F.countDistinct("order_id").alias("orders"))
    return out.orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("country"))


def shipper_monthly_volume(fact: DataFrame, shippers: DataFrame) -> DataFrame:
    """Distinct orders and revenue per shipper and calendar month."""
    joined = fact.select("shipper_id", "order_id", "order_price",
                         F.year("order_date").cast("bigint").alias("year"),
                         F.month("order_date").cast("bigint").alias("month")) \
        .join(shippers.select("shipper_id", "shipper_name"), "shipper_id")
    return joined.groupBy("shipper_name", "year", "month").agg(
        F.countDistinct("order_id").alias("orders"), _sum_money("order_price", "revenue"))


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, units, revenue, first and last order time."""
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum_money("order_price", "revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))


def employee_sales_by_quarter(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per employee id and calendar quarter."""
    return fact.where(F.col("employee_id").isNotNull()).groupBy(
        "employee_id", F.year("order_date").cast("bigint").alias("year"),
        F.quarter("order_date").cast("bigint").alias("quarter")).agg(
        F.countDistinct("order_id").alias("orders"), _sum_money("order_price", "revenue"))


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with most revenue in each category, ranked 1..k.

    The rank filter lets Spark keep only the top k per category in each
    partition before the shuffle (window group limit), so a large category
    does not move all its products to one task.
    """
    # Summed before the join, which then has one row for a best seller.
    sums = fact.groupBy("product_id").agg(F.sum("order_price").alias("order_price"))
    joined = sums.join(products.select("product_id", "category_name"), "product_id")
    per_product = joined.groupBy("category_name", "product_id").agg(_sum_money("order_price", "revenue"))
    w = Window.partitionBy("category_name").orderBy(F.desc_nulls_last("revenue"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("category_name", "rank", "product_id", "revenue")


def product_sales_yoy_growth(fact: DataFrame) -> DataFrame:
    """Units per product and year, beside the previous calendar year's units."""
    units = fact.groupBy("product_id", F.year("order_date").cast("bigint").alias("year")) \
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    prev = units.select("product_id", (F.col("year") + 1).alias("year"), F.col("units").alias("prev_units"))
    out = units.join(prev, ["product_id", "year"], "left")
    growth = F.when(F.col("prev_units") == 0, F.lit(None)) \
        .otherwise(F.col("units").cast("double") / F.col("prev_units").cast("double") - 1.0)
    return out.select("product_id", "year", "units", "prev_units", growth.alias("growth"))


def running_revenue_by_day(fact: DataFrame) -> DataFrame:
    """Daily revenue with its running total from the first order day.

    The running window has no partition key; its input is one row per
    calendar day, which is bounded by the calendar.
    """
    daily = daily_revenue(fact)
    w = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("decimal(38,0)")) \
        .orderBy("full_date")


def revenue_7day_moving_average(fact: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of daily revenue; days without orders count 0.

    The range window runs over one row per calendar day, bounded by the
    calendar, so it needs no partition key.
    """
    daily = daily_revenue(fact).withColumn("_day", F.unix_date("full_date"))
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    avg = (F.coalesce(F.sum(F.col("revenue").cast("double")).over(w), F.lit(0.0)) / 7.0)
    return daily.select("full_date", avg.alias("avg_7d")).orderBy("full_date")


def orders_by_weekday_and_hour(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per day of week (Sunday 0) and hour of day."""
    return fact.groupBy(
        day_of_week(calendar_date(F.col("order_date"))).alias("day_of_week"),
        F.hour("order_date").cast("bigint").alias("hour")).agg(
        F.countDistinct("order_id").alias("orders"), _sum_money("order_price", "revenue"))


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """Number of orders per order size in staged lines."""
    return fact.select("order_id", "items_per_order").distinct() \
        .groupBy("items_per_order").agg(F.count(F.lit(1)).alias("orders"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers of each first-order-month cohort in each later month."""
    months = fact.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc(calendar_date(F.col("order_date")), "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("bigint"))
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", F.col("cohort_size").cast("bigint"))


def revenue_rollup_country_category_year(fact: DataFrame, customers: DataFrame,
                                         products: DataFrame) -> DataFrame:
    """Revenue over (country, category, year) with subtotals and a grand total."""
    joined = fact.select("customer_id", "product_id", "order_price",
                         F.year("order_date").cast("bigint").alias("year")) \
        .join(customers.select("customer_id", "country"), "customer_id") \
        .join(products.select("product_id", "category_name"), "product_id")
    level = (F.grouping("country") + F.grouping("category_name") + F.grouping("year")).cast("bigint")
    return joined.rollup("country", "category_name", "year").agg(
        level.alias("grouping_level"), F.sum("order_price").cast("decimal(38,0)").alias("revenue")) \
        .select("country", "category_name", "year", "grouping_level", "revenue")


def supplier_product_counts(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Per staged supplier: distinct products and distinct non-NULL categories supplied."""
    per_supplier = products.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("category_id").alias("categories"))
    return suppliers.select("supplier_id").join(per_supplier, "supplier_id", "left").select(
        "supplier_id", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"))


def revenue_share_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each country's share of the total of revenue_by_country."""
    by_country = revenue_by_country(fact, customers)
    # One row per country text: the total is taken over that small result.
    total = F.sum("price_sum").over(Window.partitionBy())
    share = F.col("price_sum").cast("double") / total.cast("double")
    return by_country.select("country", "price_sum", share.alias("share")) \
        .orderBy(F.desc_nulls_first("price_sum"), F.asc_nulls_last("country"))


def employee_rank_by_year(fact: DataFrame) -> DataFrame:
    """Dense rank of employees within each year by distinct orders.

    A dense rank depends only on the distinct order counts of the year, so
    those few values are ranked and joined back; no task ever holds all
    employees of a year.
    """
    counts = fact.where(F.col("employee_id").isNotNull()).groupBy(
        F.year("order_date").cast("bigint").alias("year"), "employee_id") \
        .agg(F.countDistinct("order_id").alias("orders"))
    levels = counts.select("year", "orders").distinct()
    ranked = levels.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("year").orderBy(F.desc("orders"))).cast("bigint"))
    return counts.join(ranked, ["year", "orders"]).select("year", "employee_id", "orders", "rank")


def unsold_products(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged products that are the product of no fact line."""
    sold = fact.select("product_id").distinct()
    return products.select("product_id", "product_name").distinct() \
        .join(sold, "product_id", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged customers that no staged order refers to."""
    ordering = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.join(ordering, "customer_id", "left_anti").select(
        "customer_id", "customer_name", "country")


def supplier_shipper_mix(fact: DataFrame, suppliers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per supplier country and shipper.

    Shows which shippers carry the goods of which supplier countries; lines
    with an unknown supplier or shipper drop out.
    """
    joined = fact.select("supplier_id", "shipper_id", "order_id", "order_price") \
        .join(suppliers.select("supplier_id", F.col("country").alias("supplier_country")), "supplier_id") \
        .join(shippers.select("shipper_id", "shipper_name"), "shipper_id")
    return joined.groupBy("supplier_country", "shipper_name").agg(
        _sum_money("order_price", "revenue"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"))


def employee_customer_reach(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per employee and calendar year: distinct orders, customers and customer countries served.

    Customers unknown to the customer dimension still count as customers;
    countries count only known, non-NULL country texts. An order's lines say the same
    here, so it is reduced to one row before the customers are looked up.
    """
    rows = fact.where(F.col("employee_id").isNotNull()).select(
        "employee_id", "order_id", "customer_id", F.year("order_date").cast("bigint").alias("year")).distinct() \
        .join(customers.select("customer_id", "country"), "customer_id", "left")
    return rows.groupBy("employee_id", "year").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("country").alias("countries"))


def shipper_share_by_month(fact: DataFrame, shippers: DataFrame) -> DataFrame:
    """Each shipper's share of the month's distinct orders with a known shipper.

    The share is taken over one row per (month, shipper), a handful per
    month, so the per-month window is small.
    """
    joined = fact.select("shipper_id", "order_id", F.year("order_date").cast("bigint").alias("year"),
                         F.month("order_date").cast("bigint").alias("month")) \
        .join(shippers.select("shipper_id", "shipper_name"), "shipper_id")
    counts = joined.groupBy("year", "month", "shipper_name").agg(F.countDistinct("order_id").alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("year", "month"))
    return counts.select("year", "month", "shipper_name", "orders",
                         (F.col("orders") / month_total).alias("share"))


def supplier_orphan_revenue(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines and revenue per month without a known supplier, and their share of the month's revenue.

    Lines are summed per month and supplier first, so a supplier with very many
    lines is a handful of rows when suppliers are looked up.
    """
    sums = fact.groupBy(F.year("order_date").cast("bigint").alias("year"), F.month("order_date").cast("bigint").alias("month"),
                        "supplier_id").agg(F.count(F.lit(1)).alias("n"), F.sum("order_price").alias("amount"))
    known = suppliers.select("supplier_id").distinct().withColumn("known", F.lit(True))
    orphan = F.col("known").isNull()
    months = sums.join(known, "supplier_id", "left").groupBy("year", "month").agg(
        F.sum(F.when(orphan, F.col("n"))).alias("lines"),
        F.sum(F.when(orphan, F.col("amount"))).cast(_REV).alias("revenue"), F.sum("amount").alias("total"))
    share = F.when(F.col("total") != 0, F.col("revenue").cast("double") / F.col("total").cast("double"))
    return months.where(F.col("lines").isNotNull()).select("year", "month", "lines", "revenue", share.alias("revenue_share"))


def basket_size_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders that contain each category, and the mean distinct products and units of these whole orders.

    The fact is read once: an order's few products and categories are gathered
    per order, then the orders are counted under each of their categories.
    """
    names = products.select("product_id", "category_name").distinct()
    orders = fact.select("order_id", "product_id", "total_quantity").join(names, "product_id", "left").groupBy("order_id").agg(
        F.size(F.collect_set("product_id")).alias("products"), F.max("total_quantity").alias("units"),
        F.collect_set("category_name").alias("categories"))
    return orders.select(F.explode("categories").alias("category_name"), "products", "units").groupBy("category_name").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("products").alias("mean_products"), F.avg("units").alias("mean_units"))

"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

A job reads the landed tables it needs, builds what it reports on, and
returns a DataFrame. Jobs that maintain a table write it first (replacing
earlier contents) under a fresh folder in the session's warehouse and
return the table as written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.money import line_amount
from starmart.operators import analytics as AN
from starmart.operators import approx as AX
from starmart.operators import baskets as B
from starmart.operators import communities as CO
from starmart.operators import customer_analysis as CA
from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators import feed_checks as FC
from starmart.operators import history as H
from starmart.operators import pricing as P
from starmart.operators import quality as Q
from starmart.operators import returning as RE
from starmart.operators import trends as TR
from starmart.plans import reports as R
from starmart.plans.cleaning import cleaned_refresh
from starmart.plans.star import Star
from starmart.sources.staging import read_feed, read_staging
from starmart.sources.tables import new_output_root, write_table
from starmart.sources.warehouse import Warehouse


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star(read_staging(spark, source_dir))


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{new_output_root(spark, name)}/{name}")


# Dimensions and fact ---------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension: every staged customer, unchanged."""
    return _written(spark, "dim_customers", _star(spark, source_dir).customers)


def dim_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the shipper dimension."""
    return _written(spark, "dim_shippers", _star(spark, source_dir).shippers)


def dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the employee dimension (photo and notes dropped)."""
    return _written(spark, "dim_employees", _star(spark, source_dir).employees)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension with whole-unit prices and category names."""
    return _written(spark, "dim_products", _star(spark, source_dir).products)


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the supplier dimension."""
    return _written(spark, "dim_suppliers", _star(spark, source_dir).suppliers)


def dim_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the date dimension of the order dates."""
    return _written(spark, "dim_order_date", _star(spark, source_dir).order_date)


def dim_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the time-of-day dimension of the order dates."""
    return _written(spark, "dim_order_time", _star(spark, source_dir).order_time)


def fact_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order-line fact with its calendar keys."""
    return _written(spark, "fact_order_details", _star(spark, source_dir).fact)


def order_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged line with its order's total quantity and line count."""
    return FX.order_quantities(read_staging(spark, source_dir).order_details)


def line_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line priced at its product's whole-unit price and banded."""
    s = read_staging(spark, source_dir)
    return FX.line_values(s.order_details, s.products)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: the sum of its priced lines and its band."""
    s = read_staging(spark, source_dir)
    return FX.order_totals(s.order_details, s.products)


# The six charts and what their texts describe ---------------------------------

def order_revenue_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with its date and order total, in date order (first dashboard chart)."""
    return R.order_revenue_timeline(_star(spark, source_dir).fact_lines)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals per customer country, each order counted once, largest first."""
    star = _star(spark, source_dir)
    return R.revenue_by_country(star.fact_lines, star.customers)


def line_value_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines per customer country and line value band."""
    star = _star(spark, source_dir)
    return R.line_value_mix_by_country(star.fact_lines, star.customers)


def product_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per product name and calendar year."""
    star = _star(spark, source_dir)
    return R.product_sales_by_year(star.fact_lines, star.products)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of line amounts per product category, largest first."""
    star = _star(spark, source_dir)
    return R.revenue_by_category(star.fact_lines, star.products)


def top_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten employee names with the most distinct orders."""
    star = _star(spark, source_dir)
    return R.top_employees(star.fact_lines, star.employees)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of line amounts per calendar day."""
    return R.daily_revenue(_star(spark, source_dir).fact_lines)


def order_value_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per customer country and order value band."""
    star = _star(spark, source_dir)
    return R.order_value_mix_by_country(star.fact_lines, star.customers)


# Further reports ---------------------------------------------------------------

def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per calendar month and product category."""
    star = _star(spark, source_dir)
    return R.monthly_revenue_by_category(star.fact_lines, star.products)


def revenue_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct orders per supplier country."""
    star = _star(spark, source_dir)
    return R.revenue_by_supplier_country(star.fact_lines, star.suppliers)


def shipper_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and revenue per shipper and calendar month."""
    star = _star(spark, source_dir)
    return R.shipper_monthly_volume(star.fact_lines, star.shippers)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, units, revenue and first and last order time per customer."""
    return R.customer_order_summary(_star(spark, source_dir).fact_lines)


def employee_sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and revenue per employee and calendar quarter."""
    return R.employee_sales_by_quarter(_star(spark, source_dir).fact_lines)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with most revenue in each category."""
    star = _star(spark, source_dir)
    return R.top_products_per_category(star.fact_lines, star.products)


def product_sales_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per product and year against the previous year."""
    return R.product_sales_yoy_growth(_star(spark, source_dir).fact_lines)


def running_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with its running total."""
    return R.running_revenue_by_day(_star(spark, source_dir).fact_lines)


def revenue_7day_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily revenue."""
    return R.revenue_7day_moving_average(_star(spark, source_dir).fact_lines)


def orders_by_weekday_and_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and revenue per day of week and hour of day."""
    return R.orders_by_weekday_and_hour(_star(spark, source_dir).fact_lines)


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders per order size in staged lines."""
    return R.order_size_distribution(_star(spark, source_dir).fact_lines)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    return R.customer_cohort_retention(_star(spark, source_dir).fact_lines)


def revenue_rollup_country_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue over country, category and year with subtotals and a grand total."""
    star = _star(spark, source_dir)
    return R.revenue_rollup_country_category_year(star.fact_lines, star.customers, star.products)


def supplier_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products and categories per staged supplier."""
    s = read_staging(spark, source_dir)
    return R.supplier_product_counts(s.suppliers, s.products)


def revenue_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer country's share of total order revenue."""
    star = _star(spark, source_dir)
    return R.revenue_share_by_country(star.fact_lines, star.customers)


def employee_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of employees within each year by distinct orders."""
    return R.employee_rank_by_year(_star(spark, source_dir).fact_lines)


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products that no fact line sells."""
    star = _star(spark, source_dir)
    return R.unsold_products(star.staging.products, star.fact_lines)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers without any staged order."""
    s = read_staging(spark, source_dir)
    return R.customers_without_orders(s.customers, s.orders)


# Data quality ------------------------------------------------------------------

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate and NULL primary key values in the eight staging tables."""
    return Q.primary_key_violations(read_staging(spark, source_dir).by_name())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References without a parent row, in staging and in the fact."""
    star = _star(spark, source_dir)
    relations = Q.staging_relations(star.staging) + Q.fact_relations(star.fact_lines, star)
    return Q.foreign_key_violations(relations)


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values wider than their declared widths, and prices beyond DECIMAL(10,0)."""
    s = read_staging(spark, source_dir)
    tables = [(spec.name, s.table(spec.name), spec.widths, "price" if "price" in spec.names else None)
              for spec in S.STAGING if spec.widths]
    tables += [(spec.name, read_feed(spark, source_dir, spec), spec.widths,
                "price" if "price" in spec.names else None) for spec in S.FEEDS]
    return Q.column_limit_violations(tables)


def _dropped(star: Star) -> DataFrame:
    s = star.staging
    return Q.dropped_lines(s.order_details, s.orders, s.products)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per staging and star table, and staged lines missing from the fact per reason."""
    star = _star(spark, source_dir)
    tables = dict(star.staging.by_name())
    tables.update(star.dimensions())
    tables["fact_order_details"] = star.fact_lines
    return Q.load_audit(tables, _dropped(star))


def fact_rejects_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every staged line the fact drops, with its reason, beside the fact."""
    return _written(spark, "fact_rejects_quarantine", _dropped(_star(spark, source_dir)))


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once, and how many distinct versions."""
    return Q.duplicate_lines(read_staging(spark, source_dir).order_details)


def country_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country spellings differing only in case, blanks or Unicode form."""
    s = read_staging(spark, source_dir)
    return FC.country_variants(s.customers, s.suppliers)


def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated more than a week before an order that arrived earlier."""
    return FC.late_orders(read_staging(spark, source_dir).orders)


# Customer behaviour --------------------------------------------------------------

def days_between_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer's previous order and the days since it."""
    return CA.days_between_orders(read_staging(spark, source_dir).orders)


def customer_purchase_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying sessions: a customer's orders without a gap of more than 30 days."""
    return CA.purchase_sessions(read_staging(spark, source_dir).orders)


def customer_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers sharing a normalised address and postal code, grouped into households."""
    return CA.households(read_staging(spark, source_dir).customers)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, with quintile scores."""
    return CA.rfm_scores(_star(spark, source_dir).fact_lines)


# Dimension history -----------------------------------------------------------------

_CUSTOMER_ATTRS = S.CUSTOMERS.names[1:]
_PRODUCT_ATTRS = S.PRODUCTS.names[1:]
_EMPLOYEE_ATTRS = S.DIM_EMPLOYEES.names[1:]


def _customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_staging(spark, source_dir)
    feed = read_feed(spark, source_dir, S.CUSTOMER_UPDATES)
    return H.version_history(s.customers, feed, "customer_id", _CUSTOMER_ATTRS)


def _product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_staging(spark, source_dir)
    feed = read_feed(spark, source_dir, S.PRODUCT_UPDATES)
    hist = H.version_history(s.products, feed, "product_id", _PRODUCT_ATTRS)
    return hist.withColumn("price", F.col("price").cast(S.MONEY))


def _supplier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshots = read_feed(spark, source_dir, S.SUPPLIER_SNAPSHOTS)
    return H.version_history(read_staging(spark, source_dir).suppliers, snapshots, "supplier_id", S.SUPPLIERS.names[1:])


def scd1_upsert_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the employee dimension with the latest change of each employee applied."""
    s = read_staging(spark, source_dir)
    feed = read_feed(spark, source_dir, S.EMPLOYEE_UPDATES)
    dim = D.dim_employees(s.employees)
    return _written(spark, "dim_employees_type1", H.upsert_latest(dim, feed, "employee_id", _EMPLOYEE_ATTRS))


def scd2_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the versioned customer dimension."""
    return _written(spark, "dim_customers_history", _customer_history(spark, source_dir))


def scd2_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the versioned product dimension, with price history."""
    return _written(spark, "dim_products_history", _product_history(spark, source_dir))


def scd2_supplier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the versioned supplier dimension, from the staged suppliers and later full exports."""
    return _written(spark, "dim_suppliers_history", _supplier_history(spark, source_dir))


def versioned_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order-line fact with the customer, product and supplier versions in force at the order date."""
    s = read_staging(spark, source_dir)
    orders = FX.order_headers(s.orders).select("order_id", "order_date", "customer_id")
    return _written(spark, "fact_order_versions", H.with_versions(
        FX.sold_lines(s.order_details, s.products), orders, _customer_history(spark, source_dir), _product_history(spark, source_dir), _supplier_history(spark, source_dir)))


def scd2_lookup_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact line with the customer version, and country, in force at its order date."""
    fact = _star(spark, source_dir).fact_lines.select(
        "order_detail_id", "order_id", "order_date", "customer_id")
    hist = _customer_history(spark, source_dir)
    out = H.in_force(fact, hist, "customer_id", "order_date", True, ["version", "country"])
    return out.select("order_detail_id", "order_id", "order_date", "customer_id",
                      F.col("_h_version").alias("version"), F.col("_h_country").alias("country"))


def versions_by_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """As scd2_lookup_customer_country, by one ordered scan: for accounts with very many versions."""
    fact = _star(spark, source_dir).fact_lines.select(
        "order_detail_id", "order_id", "order_date", "customer_id")
    out = H.in_force_by_scan(fact, _customer_history(spark, source_dir), "customer_id", "order_date",
                             ["version", "country"])
    return out.withColumnsRenamed({"_h_version": "version", "_h_country": "country"})


def revenue_by_country_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals per the country each customer had when ordering."""
    per_order = R.order_grain(_star(spark, source_dir).fact_lines, "customer_id", "order_date")
    hist = _customer_history(spark, source_dir)
    placed = H.in_force(per_order, hist, "customer_id", "order_date", False, ["country"])
    out = placed.groupBy(F.col("_h_country").alias("country")).agg(
        F.sum("total_order_price").cast(S.MONEY_SUM).alias("price_sum"))
    return out.orderBy(F.desc_nulls_first("price_sum"), F.asc_nulls_last("country"))


def revenue_at_historical_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year and category at the prices then in force, beside current prices."""
    star = _star(spark, source_dir)
    fact = star.fact_lines.select("product_id", "order_date", "quantity", "order_price")
    hist = _product_history(spark, source_dir)
    priced = H.in_force(fact, hist, "product_id", "order_date", False, ["price", "category_id"])
    cats = star.staging.categories.select(F.col("category_id").alias("_h_category_id"), "category_name")
    joined = priced.join(cats, "_h_category_id")
    return joined.groupBy(F.year("order_date").cast("bigint").alias("year"), "category_name").agg(
        F.sum(line_amount(F.col("quantity"), F.col("_h_price"))).cast(S.MONEY_SUM).alias("revenue_then"),
        F.sum("order_price").cast(S.MONEY_SUM).alias("revenue_now"))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a product's whole-unit price between versions."""
    return H.price_changes(_product_history(spark, source_dir))


# Baskets and approximate aggregates ----------------------------------------------

def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return B.pair_counts(_star(spark, source_dir).fact_lines)


def product_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of products that are bought together more than chance would have it."""
    return CO.label_communities(CO.product_links(_star(spark, source_dir).fact_lines))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of one to three products in at least 0.2% of orders."""
    return B.frequent_itemsets(_star(spark, source_dir).fact_lines)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules between frequent products with support, confidence and lift."""
    return B.association_rules(B.frequent_itemsets(_star(spark, source_dir).fact_lines))


def approx_distinct_customers_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per country and month."""
    star = _star(spark, source_dir)
    return AX.distinct_customers_by_country_month(star.fact_lines, star.customers)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per country."""
    star = _star(spark, source_dir)
    return AX.order_value_quantiles(R.order_grain(star.fact_lines, "customer_id"), star.customers)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products with the most fact lines."""
    return AX.top_products_by_lines(_star(spark, source_dir).fact_lines)


def fact_order_details_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact built from inputs reduced to distinct rows, so repeats count once."""
    s = read_staging(spark, source_dir)
    lines, orders, products = FX.dealt_by_order(s.order_details).distinct(), s.orders.distinct(), s.products.distinct()
    fact = FX.order_line_fact(lines, orders, products, D.dim_order_date(orders), D.dim_order_time(orders))
    return _written(spark, "fact_order_details_dedup", fact)


# Model-based analyses ------------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered into segments by recency, frequency and monetary value."""
    return AN.customer_segments(_star(spark, source_dir).fact_lines)


def revenue_forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category projected three months ahead."""
    star = _star(spark, source_dir)
    return AN.revenue_forecast(star.fact_lines, star.products)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products per customer from past purchase quantities."""
    return AN.product_recommendations(_star(spark, source_dir).fact_lines)


def supplier_shipper_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per supplier country and shipper."""
    star = _star(spark, source_dir)
    return R.supplier_shipper_mix(star.fact_lines, star.suppliers, star.shippers)


def employee_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and countries served per employee and year."""
    star = _star(spark, source_dir)
    return R.employee_customer_reach(star.fact_lines, star.customers)


def shipper_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipper's share of the month's orders."""
    star = _star(spark, source_dir)
    return R.shipper_share_by_month(star.fact_lines, star.shippers)


def customer_lapse_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with their average order gap, time since last order, and whether they are lapsing."""
    return CA.lapsing_customers(read_staging(spark, source_dir).orders)


# Suppliers, baskets and prices -------------------------------------------------------

def supplier_orphan_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month of fact lines whose supplier is unknown."""
    star = _star(spark, source_dir)
    return R.supplier_orphan_revenue(star.fact_lines, star.suppliers)


def basket_size_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean products and units of the orders that contain each category."""
    star = _star(spark, source_dir)
    return R.basket_size_by_category(star.fact_lines, star.products)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in classes A, B and C by the revenue share of those that sell better."""
    return P.abc_classes(_star(spark, source_dir).fact_lines)


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold in the 30 days before and after each price change."""
    return P.price_change_effect(H.price_changes(_product_history(spark, source_dir)), _star(spark, source_dir).fact_lines)


def charged_revenue_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue at the catalogue prices then in force beside what customers were charged."""
    star = _star(spark, source_dir)
    charges = read_feed(spark, source_dir, S.ORDER_LINE_CHARGES)
    return P.charged_revenue(star.fact_lines, _product_history(spark, source_dir), star.staging.categories, charges)


def category_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index per category, weighted by the units sold in 2019."""
    star = _star(spark, source_dir)
    return P.category_price_index(star.fact_lines, _product_history(spark, source_dir), star.staging.categories)


def category_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal index of revenue per category and month of the year, for stock planning."""
    star = _star(spark, source_dir)
    return TR.category_seasonality(star.fact_lines, star.products)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What volume, price and range add to each category's revenue change; repeated rows count once."""
    s = read_staging(spark, source_dir)
    fact = FX.order_line_fact(FX.dealt_by_order(s.order_details).distinct(), s.orders.distinct(), s.products.distinct())
    products = D.dim_products(s.products.distinct(), s.categories)
    return TR.revenue_change_drivers(fact, products, read_feed(spark, source_dir, S.ORDER_LINE_CHARGES))


def cleaned_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the staged sources, build the star from them, and return the log of changed values."""
    warehouse = Warehouse(spark, f"cleaned_{uuid.uuid4().hex[:12]}", new_output_root(spark, "cleaned"))
    return cleaned_refresh(read_staging(spark, source_dir), warehouse)


# Returning customers -------------------------------------------------------------

def customer_reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch of each day's customers, then estimate reach and return per month, quarter and year."""
    daily = _written(spark, "daily_customers", RE.daily_customers(read_staging(spark, source_dir).orders))
    return RE.reach_by_period(daily)


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers of each country take to order again."""
    s = read_staging(spark, source_dir)
    return RE.time_to_next_order(s.orders, s.customers)


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that at least 2% of customers buy one after another."""
    return RE.purchase_sequences(_star(spark, source_dir).fact_lines)

"""Every star and report job against its expected-result SQL, on two table sets.

sf0.001 is the smallest regular set; odd carries NULLs, repeated rows and
repeated keys, the cases where multiplying joins and NULL groups matter.
"""

from __future__ import annotations

import pytest

from starmart.plans import jobs
from starmart.plans import expected_sql as Q
from tests.compare import assert_same, duck
from tests.conftest import data_dir

# (job, expected-result SQL, whether row order is part of the result)
CASES = [
    (jobs.dim_customers, Q.DIM_CUSTOMERS_SQL, False),
    (jobs.dim_shippers, Q.DIM_SHIPPERS_SQL, False),
    (jobs.dim_employees, Q.DIM_EMPLOYEES_SQL, False),
    (jobs.dim_suppliers, Q.DIM_SUPPLIERS_SQL, False),
    (jobs.dim_products, Q.DIM_PRODUCTS_SQL, False),
    (jobs.dim_order_date, Q.DIM_ORDER_DATE_SQL, False),
    (jobs.dim_order_time, Q.DIM_ORDER_TIME_SQL, False),
    (jobs.fact_order_details, Q.FACT_ORDER_DETAILS_SQL, False),
    (jobs.fact_order_details_dedup, Q.FACT_ORDER_DETAILS_DEDUP_SQL, False),
    (jobs.order_quantities, Q.ORDER_QUANTITIES_SQL, False),
    (jobs.line_values, Q.LINE_VALUES_SQL, False),
    (jobs.order_totals, Q.ORDER_TOTALS_SQL, False),
    (jobs.order_revenue_timeline, Q.ORDER_REVENUE_TIMELINE_SQL, True),
    (jobs.revenue_by_country, Q.REVENUE_BY_COUNTRY_SQL, True),
    (jobs.line_value_mix_by_country, Q.LINE_VALUE_MIX_BY_COUNTRY_SQL, True),
    (jobs.product_sales_by_year, Q.PRODUCT_SALES_BY_YEAR_SQL, True),
    (jobs.revenue_by_category, Q.REVENUE_BY_CATEGORY_SQL, True),
    (jobs.top_employees, Q.TOP_EMPLOYEES_SQL, True),
    (jobs.daily_revenue, Q.DAILY_REVENUE_SQL, True),
    (jobs.order_value_mix_by_country, Q.ORDER_VALUE_MIX_BY_COUNTRY_SQL, True),
    (jobs.monthly_revenue_by_category, Q.MONTHLY_REVENUE_BY_CATEGORY_SQL, False),
    (jobs.revenue_by_supplier_country, Q.REVENUE_BY_SUPPLIER_COUNTRY_SQL, True),
    (jobs.shipper_monthly_volume, Q.SHIPPER_MONTHLY_VOLUME_SQL, False),
    (jobs.customer_order_summary, Q.CUSTOMER_ORDER_SUMMARY_SQL, False),
    (jobs.employee_sales_by_quarter, Q.EMPLOYEE_SALES_BY_QUARTER_SQL, False),
    (jobs.top_products_per_category, Q.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (jobs.product_sales_yoy_growth, Q.PRODUCT_SALES_YOY_GROWTH_SQL, False),
    (jobs.running_revenue_by_day, Q.RUNNING_REVENUE_BY_DAY_SQL, True),
    (jobs.revenue_7day_moving_average, Q.REVENUE_7DAY_MOVING_AVERAGE_SQL, True),
    (jobs.orders_by_weekday_and_hour, Q.ORDERS_BY_WEEKDAY_AND_HOUR_SQL, False),
    (jobs.order_size_distribution, Q.ORDER_SIZE_DISTRIBUTION_SQL, False),
    (jobs.customer_cohort_retention, Q.CUSTOMER_COHORT_RETENTION_SQL, False),
    (jobs.revenue_rollup_country_category_year, Q.REVENUE_ROLLUP_COUNTRY_CATEGORY_YEAR_SQL, False),
    (jobs.supplier_product_counts, Q.SUPPLIER_PRODUCT_COUNTS_SQL, False),
    (jobs.revenue_share_by_country, Q.REVENUE_SHARE_BY_COUNTRY_SQL, True),
    (jobs.employee_rank_by_year, Q.EMPLOYEE_RANK_BY_YEAR_SQL, False),
    (jobs.unsold_products, Q.UNSOLD_PRODUCTS_SQL, False),
    (jobs.customers_without_orders, Q.CUSTOMERS_WITHOUT_ORDERS_SQL, False),
    (jobs.supplier_shipper_mix, Q.SUPPLIER_SHIPPER_MIX_SQL, False),
    (jobs.employee_customer_reach, Q.EMPLOYEE_CUSTOMER_REACH_SQL, False),
    (jobs.shipper_share_by_month, Q.SHIPPER_SHARE_BY_MONTH_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, tables, job, sql, ordered):
    folder, con = tables
    assert_same(job(spark, folder), con, sql, ordered=ordered)

"""Physical plan checks: no cartesian products, no per-row Python, one scan of the lines."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart.plans import jobs
from tests.conftest import data_dir

REPORTS = [
    jobs.order_revenue_timeline, jobs.revenue_by_country, jobs.line_value_mix_by_country,
    jobs.product_sales_by_year, jobs.revenue_by_category, jobs.top_employees, jobs.daily_revenue,
    jobs.order_value_mix_by_country, jobs.monthly_revenue_by_category, jobs.revenue_by_supplier_country,
    jobs.shipper_monthly_volume, jobs.customer_order_summary, jobs.employee_sales_by_quarter,
    jobs.top_products_per_category, jobs.product_sales_yoy_growth, jobs.running_revenue_by_day,
    jobs.revenue_7day_moving_average, jobs.orders_by_weekday_and_hour, jobs.order_size_distribution,
    jobs.customer_cohort_retention, jobs.revenue_rollup_country_category_year,
    jobs.revenue_share_by_country, jobs.employee_rank_by_year, jobs.check_foreign_keys,
    jobs.check_primary_keys, jobs.load_audit, jobs.product_pair_counts,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_cartesian_product_and_no_row_udf(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_fact_reads_the_line_table_once(spark):
    from starmart.plans.star import Star
    from starmart.sources.staging import read_staging

    star = Star(read_staging(spark, data_dir("sf0.001")))
    plan = plan_text(star.fact_lines)
    scans = [line for line in plan.splitlines()
             if line.startswith("Location:") and "order_details_staging" in line]
    assert len(scans) == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(jobs.revenue_by_category(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:bigint>" in plan


def test_reference_check_reads_the_lines_once_for_staging_and_once_for_the_fact(spark):
    plan = plan_text(jobs.check_foreign_keys(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines()
             if line.startswith("Location:") and "order_details_staging" in line]
    assert len(scans) == 2


def test_fact_from_bucketed_tables_shuffles_no_lines(spark, scratch):
    from starmart.operators.facts import order_line_fact
    from starmart.plans.warehouse import bucket_by_order
    from starmart.sources.staging import read_staging
    from starmart.sources.warehouse import Warehouse
    from tests.compare import spark_rows

    plain = read_staging(spark, data_dir("odd"))
    warehouse = Warehouse(spark, "bucketed", f"{scratch}/bucketed").ensure()
    for _ in range(2):  # the second time replaces the tables
        stored = bucket_by_order(plain, warehouse, 4)
    fact = order_line_fact(stored.order_details, stored.orders, stored.products)
    assert "Exchange hashpartitioning(order_id" not in (text := fact._jdf.queryExecution().executedPlan().toString())
    assert "Bucketed: true" in text and "BroadcastHashJoin" in text
    whole = order_line_fact(plain.order_details, plain.orders, plain.products)
    assert sorted(spark_rows(fact), key=str) == sorted(spark_rows(whole), key=str)

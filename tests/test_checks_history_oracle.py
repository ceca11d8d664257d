"""Quality, behaviour and history jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from starmart.operators import expected_sql as Q
from starmart.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (jobs.check_primary_keys, Q.CHECK_PRIMARY_KEYS_SQL, False),
    (jobs.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL, False),
    (jobs.check_column_limits, Q.CHECK_COLUMN_LIMITS_SQL, False),
    (jobs.load_audit, Q.LOAD_AUDIT_SQL, False),
    (jobs.fact_rejects_quarantine, Q.FACT_REJECTS_QUARANTINE_SQL, False),
    (jobs.duplicate_line_report, Q.DUPLICATE_LINE_REPORT_SQL, False),
    (jobs.country_variants_report, Q.COUNTRY_VARIANTS_REPORT_SQL, False),
    (jobs.late_order_report, Q.LATE_ORDER_REPORT_SQL, False),
    (jobs.days_between_orders, Q.DAYS_BETWEEN_ORDERS_SQL, False),
    (jobs.customer_purchase_sessions, Q.CUSTOMER_PURCHASE_SESSIONS_SQL, False),
    (jobs.customer_households, Q.CUSTOMER_HOUSEHOLDS_SQL, False),
    (jobs.customer_rfm_scores, Q.CUSTOMER_RFM_SCORES_SQL, False),
    (jobs.customer_lapse_flags, Q.CUSTOMER_LAPSE_FLAGS_SQL, False),
    (jobs.scd1_upsert_employees, Q.SCD1_UPSERT_EMPLOYEES_SQL, False),
    (jobs.scd2_customer_history, Q.SCD2_CUSTOMER_HISTORY_SQL, False),
    (jobs.scd2_product_history, Q.SCD2_PRODUCT_HISTORY_SQL, False),
    (jobs.scd2_lookup_customer_country, Q.SCD2_LOOKUP_CUSTOMER_COUNTRY_SQL, False),
    (jobs.versions_by_scan, Q.SCD2_LOOKUP_CUSTOMER_COUNTRY_SQL, False),
    (jobs.time_to_next_order, Q.TIME_TO_NEXT_ORDER_SQL, False),
    (jobs.purchase_sequences, Q.PURCHASE_SEQUENCES_SQL, False),
    (jobs.category_seasonality, Q.CATEGORY_SEASONALITY_SQL, False),
    (jobs.revenue_change_drivers, Q.REVENUE_CHANGE_DRIVERS_SQL, False),
    (jobs.cleaned_warehouse_refresh, Q.CLEANED_WAREHOUSE_REFRESH_SQL, False),
    (jobs.revenue_by_country_at_order_time, Q.REVENUE_BY_COUNTRY_AT_ORDER_TIME_SQL, True),
    (jobs.revenue_at_historical_prices, Q.REVENUE_AT_HISTORICAL_PRICES_SQL, False),
    (jobs.product_price_changes, Q.PRODUCT_PRICE_CHANGES_SQL, False),
    (jobs.scd2_supplier_history, Q.SCD2_SUPPLIER_HISTORY_SQL, False),
    (jobs.versioned_order_fact, Q.VERSIONED_ORDER_FACT_SQL, False),
    (jobs.supplier_orphan_revenue, Q.SUPPLIER_ORPHAN_REVENUE_SQL, False),
    (jobs.basket_size_by_category, Q.BASKET_SIZE_BY_CATEGORY_SQL, False),
    (jobs.product_abc_classes, Q.PRODUCT_ABC_CLASSES_SQL, False),
    (jobs.price_change_effect, Q.PRICE_CHANGE_EFFECT_SQL, False),
    (jobs.charged_revenue_check, Q.CHARGED_REVENUE_CHECK_SQL, False),
    (jobs.category_price_index, Q.CATEGORY_PRICE_INDEX_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, tables, job, sql, ordered):
    folder, con = tables
    assert_same(job(spark, folder), con, sql, ordered=ordered)

"""Cleaning twice changes nothing the second time, and the star is built from clean tables."""

from __future__ import annotations

from starmart import schemas as S
from starmart.plans.cleaning import cleaned_refresh
from starmart.sources.staging import Staging, read_staging
from starmart.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_cleaning_what_is_clean_changes_nothing(spark, scratch):
    warehouse = Warehouse(spark, "cleaning", f"{scratch}/cleaning")
    assert cleaned_refresh(read_staging(spark, data_dir("odd")), warehouse).count() > 0
    fact = warehouse.table("fact_order_details").count()
    clean = Staging({spec.name: warehouse.table(f"cleaned_{spec.name}") for spec in S.STAGING})
    again = Warehouse(spark, "cleaning_again", f"{scratch}/cleaning_again")
    assert cleaned_refresh(clean, again).count() == 0
    assert again.table("fact_order_details").count() == fact > 0

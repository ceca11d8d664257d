"""The star schema of one load, built lazily from its staging tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.sources.staging import Staging


class Star:
    """Dimensions and fact derived from one set of staging tables.

    Nothing is computed until a table is used; each property is one lazy
    DataFrame. fact_lines is the fact without calendar keys, which is what
    reports read; fact is the full 17-column table that is stored.
    """

    def __init__(self, staging: Staging):
        self.staging = staging

    @cached_property
    def customers(self) -> DataFrame:
        return D.dim_customers(self.staging.customers)

    @cached_property
    def shippers(self) -> DataFrame:
        return D.dim_shippers(self.staging.shippers)

    @cached_property
    def employees(self) -> DataFrame:
        return D.dim_employees(self.staging.employees)

    @cached_property
    def suppliers(self) -> DataFrame:
        return D.dim_suppliers(self.staging.suppliers)

    @cached_property
    def products(self) -> DataFrame:
        return D.dim_products(self.staging.products, self.staging.categories)

    @cached_property
    def order_date(self) -> DataFrame:
        return D.dim_order_date(self.staging.orders)

    @cached_property
    def order_time(self) -> DataFrame:
        return D.dim_order_time(self.staging.orders)

    @cached_property
    def fact_lines(self) -> DataFrame:
        s = self.staging
        return FX.order_line_fact(FX.dealt_by_order(s.order_details), s.orders, s.products)

    @cached_property
    def fact(self) -> DataFrame:
        s = self.staging
        return FX.order_line_fact(FX.dealt_by_order(s.order_details), s.orders, s.products,
                                  self.order_date, self.order_time)

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.customers, "dim_shippers": self.shippers,
            "dim_employees": self.employees, "dim_products": self.products,
            "dim_suppliers": self.suppliers, "dim_order_date": self.order_date,
            "dim_order_time": self.order_time,
        }

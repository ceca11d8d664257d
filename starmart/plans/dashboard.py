"""The dashboard's six charts, and the two its texts describe, over a stored star.

After a refresh the star lives in a warehouse namespace; these read the
stored tables by name, so the charts cost one pass over the stored fact
each instead of rebuilding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans import reports as R
from starmart.sources.warehouse import Warehouse


def charts(warehouse: Warehouse) -> dict[str, DataFrame]:
    fact = warehouse.table("fact_order_details")
    customers = warehouse.table("dim_customers")
    products = warehouse.table("dim_products")
    employees = warehouse.table("dim_employees")
    return {
        "order_revenue_timeline": R.order_revenue_timeline(fact),
        "revenue_by_country": R.revenue_by_country(fact, customers),
        "line_value_mix_by_country": R.line_value_mix_by_country(fact, customers),
        "product_sales_by_year": R.product_sales_by_year(fact, products),
        "revenue_by_category": R.revenue_by_category(fact, products),
        "top_employees": R.top_employees(fact, employees),
        "daily_revenue": R.daily_revenue(fact),
        "order_value_mix_by_country": R.order_value_mix_by_country(fact, customers),
    }

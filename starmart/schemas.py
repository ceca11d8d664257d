"""Declared layout of every warehouse table.

Each table has a fixed, positional schema (CSV sources bind columns by
position, never by header name), a primary key (its first column) and the
warehouse's column limits: text widths in characters and the whole-unit
decimal that holds prices and order amounts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
STAMP = T.TimestampNTZType()
DAY = T.DateType()
FLAG = T.BooleanType()

# Staged price: a bare NUMERIC, i.e. whole currency units.
STAGED_PRICE = T.DecimalType(38, 0)
# Star price and order amounts: DECIMAL(10,0).
MONEY = T.DecimalType(10, 0)
# Sum of star amounts, as Spark widens sum(decimal(10,0)).
MONEY_SUM = T.DecimalType(20, 0)
MONEY_DIGITS = 10


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns (in order), primary key and text widths."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    widths: dict[str, int] = field(default_factory=dict)
    source_file: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


def _spec(name, cols, widths=None, source_file=None) -> TableSpec:
    return TableSpec(name, tuple(cols), dict(widths or {}), source_file)


# Declared text widths of the warehouse (VARCHAR(n)), per column.
CUSTOMER_WIDTHS = {"customer_name": 50, "contact_name": 50, "address": 50, "city": 20,
                   "postal_code": 10, "country": 15}
SUPPLIER_WIDTHS = {"supplier_name": 50, "contact_name": 50, "address": 50, "city": 20,
                   "postal_code": 10, "country": 15, "phone": 15}
EMPLOYEE_WIDTHS = {"last_name": 15, "first_name": 15, "photo": 25, "notes": 1024}
PRODUCT_WIDTHS = {"product_name": 50, "unit": 25}
CATEGORY_WIDTHS = {"category_name": 25, "description": 255}
SHIPPER_WIDTHS = {"shipper_name": 25, "phone": 15}

CATEGORIES = _spec("categories_staging",
                   [("category_id", LONG), ("category_name", TEXT), ("description", TEXT)],
                   CATEGORY_WIDTHS, "categories.csv")
CUSTOMERS = _spec("customers_staging",
                  [("customer_id", LONG), ("customer_name", TEXT), ("contact_name", TEXT),
                   ("address", TEXT), ("city", TEXT), ("postal_code", TEXT), ("country", TEXT)],
                  CUSTOMER_WIDTHS, "customers.csv")
EMPLOYEES = _spec("employees_staging",
                  [("employee_id", LONG), ("last_name", TEXT), ("first_name", TEXT),
                   ("birth_date", STAMP), ("photo", TEXT), ("notes", TEXT)],
                  EMPLOYEE_WIDTHS, "employees.csv")
SHIPPERS = _spec("shippers_staging",
                 [("shipper_id", LONG), ("shipper_name", TEXT), ("phone", TEXT)],
                 SHIPPER_WIDTHS, "shippers.csv")
SUPPLIERS = _spec("suppliers_staging",
                  [("supplier_id", LONG), ("supplier_name", TEXT), ("contact_name", TEXT),
                   ("address", TEXT), ("city", TEXT), ("postal_code", TEXT), ("country", TEXT),
                   ("phone", TEXT)],
                  SUPPLIER_WIDTHS, "suppliers.csv")
PRODUCTS = _spec("products_staging",
                 [("product_id", LONG), ("product_name", TEXT), ("supplier_id", LONG),
                  ("category_id", LONG), ("unit", TEXT), ("price", STAGED_PRICE)],
                 PRODUCT_WIDTHS, "products.csv")
ORDERS = _spec("orders_staging",
               [("order_id", LONG), ("customer_id", LONG), ("employee_id", LONG),
                ("order_date", STAMP), ("shipper_id", LONG)],
               {}, "orders.csv")
ORDER_DETAILS = _spec("order_details_staging",
                      [("order_detail_id", LONG), ("order_id", LONG), ("product_id", LONG),
                       ("quantity", LONG)],
                      {}, "orderdetails.csv")

# Load order of the eight sources.
STAGING = (CATEGORIES, CUSTOMERS, EMPLOYEES, SHIPPERS, SUPPLIERS, PRODUCTS, ORDERS, ORDER_DETAILS)
STAGING_BY_NAME = {s.name: s for s in STAGING}

# Change feeds: full new state of one entity per row.
CUSTOMER_UPDATES = _spec("customer_updates",
                         [("change_id", LONG), ("customer_id", LONG), ("changed_at", STAMP)]
                         + list(CUSTOMERS.columns[1:]), CUSTOMER_WIDTHS)
PRODUCT_UPDATES = _spec("product_updates",
                        [("change_id", LONG), ("product_id", LONG), ("changed_at", STAMP)]
                        + list(PRODUCTS.columns[1:]), PRODUCT_WIDTHS)
EMPLOYEE_UPDATES = _spec("employee_updates",
                         [("change_id", LONG), ("employee_id", LONG), ("changed_at", STAMP)]
                         + list(EMPLOYEES.columns[1:]), EMPLOYEE_WIDTHS)
# Yearly exports of all suppliers, read as changes: each row's id and time of export come first.
SUPPLIER_SNAPSHOTS = _spec("supplier_snapshots",
                           [("change_id", LONG), ("changed_at", STAMP)] + list(SUPPLIERS.columns), SUPPLIER_WIDTHS)
# What customers paid for one unit of an order line, after discount.
ORDER_LINE_CHARGES = _spec("order_line_charges",
                           [("order_detail_id", LONG), ("charged_price", T.DecimalType(10, 2))])
FEEDS = (CUSTOMER_UPDATES, PRODUCT_UPDATES, EMPLOYEE_UPDATES)

# Star schema.
DIM_CUSTOMERS = _spec("dim_customers", CUSTOMERS.columns, CUSTOMER_WIDTHS)
DIM_SHIPPERS = _spec("dim_shippers", SHIPPERS.columns, SHIPPER_WIDTHS)
DIM_EMPLOYEES = _spec("dim_employees", EMPLOYEES.columns[:4],
                      {"last_name": 15, "first_name": 15})
DIM_PRODUCTS = _spec("dim_products",
                     [("product_id", LONG), ("product_name", TEXT), ("unit", TEXT),
                      ("price", MONEY), ("category_name", TEXT)],
                     {"product_name": 50, "unit": 25, "category_name": 25})
DIM_SUPPLIERS = _spec("dim_suppliers", SUPPLIERS.columns, SUPPLIER_WIDTHS)
DIM_ORDER_DATE = _spec("dim_order_date",
                       [("order_date_id", LONG), ("full_date", DAY), ("day", LONG),
                        ("day_of_week", LONG), ("day_of_week_string", TEXT), ("week", LONG),
                        ("month", LONG), ("month_string", TEXT), ("year", LONG),
                        ("quarter", LONG)],
                       {"day_of_week_string": 45, "month_string": 45})
DIM_ORDER_TIME = _spec("dim_order_time",
                       [("order_time_id", LONG), ("full_time", TEXT), ("hour", LONG),
                        ("minute", LONG), ("second", LONG), ("ampm", TEXT)],
                       {"ampm": 2})
FACT_ORDER_DETAILS = _spec("fact_order_details",
                           [("order_detail_id", LONG), ("order_id", LONG),
                            ("order_date", STAMP), ("quantity", LONG),
                            ("total_quantity", LONG), ("items_per_order", LONG),
                            ("order_price", MONEY), ("order_value", TEXT),
                            ("total_order_price", MONEY), ("total_order_value", TEXT),
                            ("customer_id", LONG), ("shipper_id", LONG), ("employee_id", LONG),
                            ("product_id", LONG), ("supplier_id", LONG),
                            ("order_date_id", LONG), ("order_time_id", LONG)],
                           {"order_value": 25, "total_order_value": 25})
STAR = (DIM_CUSTOMERS, DIM_SHIPPERS, DIM_EMPLOYEES, DIM_PRODUCTS, DIM_SUPPLIERS,
        DIM_ORDER_DATE, DIM_ORDER_TIME, FACT_ORDER_DETAILS)

# Fact columns without the calendar keys; reports derive calendar attributes
# straight from order_date, which the calendar dimensions map one to one.
FACT_LINE_COLUMNS = FACT_ORDER_DETAILS.names[:-2]

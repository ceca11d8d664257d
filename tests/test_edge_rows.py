"""The star and the charts on a small invented data set full of edge cases.

Orphan lines, a product in an unknown category, NULL dates and prices,
amounts exactly on the band bounds, employees who share a name, a NULL name
part and dates around an ISO week boundary. Expected values were worked out
by hand from the rules each job states.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart import schemas as S
from starmart.plans import reports as R
from starmart.plans.star import Star
from starmart.sources.staging import Staging, conform

SMALL, MEDIUM, LARGE, XL = "Small (<$100)", "Medium ($100-$500)", "Large ($500-$1000)", "Extra Large (>$1000)"


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def star(spark):
    def frame(spec, rows, ddl):
        return conform(spark.createDataFrame(rows, ddl), spec)

    tables = {
        S.CATEGORIES.name: frame(S.CATEGORIES, [(1, "Tools", None), (2, "Paint", "a, b")],
                                 "a long, b string, c string"),
        S.CUSTOMERS.name: frame(S.CUSTOMERS, [(1, "A", None, None, None, None, "Norway"),
                                              (2, "B", None, None, None, None, "Chile"),
                                              (3, "C", None, None, None, None, None)],
                                "a long, b string, c string, d string, e string, f string, g string"),
        S.EMPLOYEES.name: frame(S.EMPLOYEES, [(1, "Lee", "Sam", None, None, None),
                                              (2, "Lee", "Sam", None, None, None),
                                              (3, None, "Kim", None, None, None),
                                              (4, "Roe", "Ash", None, None, None)],
                                "a long, b string, c string, d timestamp_ntz, e string, f string"),
        S.SHIPPERS.name: frame(S.SHIPPERS, [(1, "Fast", None)], "a long, b string, c string"),
        S.SUPPLIERS.name: frame(S.SUPPLIERS, [(1, "Sup", None, None, None, None, None, None)],
                                "a long, b string, c string, d string, e string, f string, g string, h string"),
        S.PRODUCTS.name: frame(S.PRODUCTS, [(1, "Hammer", 1, 1, "u", Decimal("99.40")),
                                            (2, "Brush", 1, 2, "u", Decimal("2.50")),
                                            (3, "Ladder", 1, 1, "u", Decimal("100.00")),
                                            (4, "Tape", 1, 9, "u", Decimal("1.00")),
                                            (5, "Brush", 1, 2, "u", None)],
                               "a long, b string, c long, d long, e string, f decimal(10,2)"),
        S.ORDERS.name: frame(S.ORDERS, [(1, 1, 1, _ts("2024-12-29 00:00:00"), 1),
                                        (2, 1, 2, _ts("2024-12-30 11:59:59"), 1),
                                        (3, 2, 3, _ts("2024-12-30 12:00:00"), 1),
                                        (4, 9, 1, _ts("2025-01-01 12:00:00.500000"), 1),
                                        (5, 3, 1, None, 1),
                                        (6, 3, 2, _ts("2025-01-02 00:00:00"), 1),
                                        (7, 2, 1, _ts("2025-03-31 23:59:59"), 1)],
                             "a long, b long, c long, d timestamp_ntz, e long"),
        S.ORDER_DETAILS.name: frame(S.ORDER_DETAILS, [(1, 1, 1, 1), (2, 1, 4, 1), (3, 2, 3, 1), (4, 2, 99, 7),
                                                      (5, 3, 3, 5), (6, 3, 4, 499), (7, 4, 3, 10),
                                                      (8, 4, 2, 333), (9, 5, 1, 2), (10, 6, 5, 4),
                                                      (11, 99, 1, 1)],
                                    "a long, b long, c long, d long"),
    }
    return Star(Staging.from_tables(tables))


def test_fact_rows(star):
    rows = star.fact.orderBy("order_detail_id").collect()
    got = [(r.order_detail_id, r.order_id, r.total_quantity, r.items_per_order,
            None if r.order_price is None else int(r.order_price), r.order_value,
            None if r.total_order_price is None else int(r.total_order_price), r.total_order_value,
            r.order_date_id, r.order_time_id) for r in rows]
    assert got == [
        (1, 1, 2, 2, 99, SMALL, 100, MEDIUM, 1, 1),
        (2, 1, 2, 2, 1, SMALL, 100, MEDIUM, 1, 1),
        (3, 2, 8, 2, 100, MEDIUM, 100, MEDIUM, 2, 2),
        (5, 3, 504, 2, 500, LARGE, 999, LARGE, 2, 3),
        (6, 3, 504, 2, 499, MEDIUM, 999, LARGE, 2, 3),
        (7, 4, 343, 2, 1000, XL, 1999, XL, 3, 4),
        (8, 4, 343, 2, 999, LARGE, 1999, XL, 3, 4),
        (10, 6, 4, 1, None, XL, None, XL, 4, 1),
    ]


def test_date_dimension(star):
    rows = star.order_date.orderBy("order_date_id").collect()
    got = [(r.order_date_id, r.full_date, r.day_of_week, r.week, r.year) for r in rows]
    assert got == [
        (1, dt.date(2024, 12, 29), 0, 52, 2024), (2, dt.date(2024, 12, 30), 1, 1, 2024),
        (3, dt.date(2025, 1, 1), 3, 1, 2025), (4, dt.date(2025, 1, 2), 4, 1, 2025),
        (5, dt.date(2025, 3, 31), 1, 14, 2025), (6, None, None, None, None),
    ]
    assert rows[0].day_of_week_string == "Sun" and rows[0].month_string == "Dec"


def test_time_dimension(star):
    rows = star.order_time.orderBy("order_time_id").collect()
    assert [r.full_time for r in rows] == ["00:00:00.000000", "11:59:59.000000", "12:00:00.000000",
                                           "12:00:00.500000", "23:59:59.000000"]
    assert [r.ampm for r in rows] == ["AM", "AM", "PM", "PM", "PM"]
    assert [r.order_time_id for r in rows] == [1, 2, 3, 4, 5]


def _plain(rows):
    return [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in rows]


def test_charts(star):
    f = star.fact_lines
    assert _plain(R.order_revenue_timeline(f).collect()) == [
        (1, dt.date(2024, 12, 29), 100), (2, dt.date(2024, 12, 30), 100), (3, dt.date(2024, 12, 30), 999),
        (4, dt.date(2025, 1, 1), 1999), (6, dt.date(2025, 1, 2), None)]
    assert _plain(R.revenue_by_country(f, star.customers).collect()) == [
        (None, None), ("Chile", 999), ("Norway", 200)]
    assert _plain(R.line_value_mix_by_country(f, star.customers).collect()) == [
        ("Chile", LARGE, 1), ("Chile", MEDIUM, 1), ("Norway", MEDIUM, 1), ("Norway", SMALL, 2), (None, XL, 1)]
    assert _plain(R.product_sales_by_year(f, star.products).collect()) == [
        ("Brush", 2025, 337), ("Hammer", 2024, 1), ("Ladder", 2024, 6), ("Ladder", 2025, 10)]
    assert _plain(R.revenue_by_category(f, star.products).collect()) == [("Tools", 1699), ("Paint", 999)]
    assert _plain(R.top_employees(f, star.employees).collect()) == [("Sam Lee", 4), (None, 1)]
    assert _plain(R.daily_revenue(f).collect()) == [
        (dt.date(2024, 12, 29), 100), (dt.date(2024, 12, 30), 1099), (dt.date(2025, 1, 1), 1999),
        (dt.date(2025, 1, 2), None)]
    assert _plain(R.order_value_mix_by_country(f, star.customers).collect()) == [
        ("Chile", LARGE, 1), ("Norway", MEDIUM, 2), (None, XL, 1)]

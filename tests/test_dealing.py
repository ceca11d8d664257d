"""Orders are dealt into tasks of bounded size, and hot values are compared once."""

from __future__ import annotations

import contextlib
import io

from starmart.operators import baskets, facts, quality
from starmart.plans import reports
from starmart.sources.staging import read_staging
from tests.conftest import data_dir


def physical_plan(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain()
    return out.getvalue()


def test_many_lines_get_as_many_tasks_as_they_need(spark):
    lines = spark.range(1000).selectExpr("id AS order_detail_id", "nullif(id DIV 3, 0) AS order_id")
    dealt = facts.dealt_by_order(lines, lines_per_task=10)
    assert dealt.selectExpr("order_id", "spark_partition_id() AS p").distinct().count() == 333
    assert dealt.rdd.getNumPartitions() == 100 and dealt.count() == 997
    assert "REPARTITION" not in physical_plan(facts.dealt_by_order(lines, lines_per_task=500))


def test_supplier_report_over_dealt_lines(spark):
    s = read_staging(spark, data_dir("sf0.001"))
    dealt = facts.dealt_by_order(s.order_details, lines_per_task=200)
    assert "REPARTITION_BY_NUM" in physical_plan(dealt)
    got, want = (reports.revenue_by_supplier_country(facts.order_line_fact(lines, s.orders, s.products), s.suppliers).collect()
                 for lines in (dealt, s.order_details))
    assert got == want and got


def test_missing_references_are_found_among_distinct_values(spark):
    child = spark.range(100).selectExpr("id", "IF(id < 3, 9L, 1L) AS ref")
    found = quality.foreign_key_violations([(child, "ref", spark.range(5), "id", "child.ref")])
    assert sorted(tuple(r) for r in found.collect()) == [("child.ref", i, 9) for i in range(3)]
    assert "SortMergeJoin" not in physical_plan(found)


def test_pairs_are_formed_in_tasks_of_bounded_size(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(baskets, "dealt_by_order", lambda rows, at_most: asked.append(at_most) or facts.dealt_by_order(rows, at_most, 2))
    fact = spark.range(20).selectExpr("id DIV 2 AS order_id", "id % 2 AS product_id")
    assert [tuple(r) for r in baskets.pair_counts(fact).collect()] == [(0, 1, 10)] and asked == [20]


def test_reach_looks_up_customers_once_per_order(spark):
    fact = spark.range(12).selectExpr("1L AS employee_id", "id DIV 6 AS order_id", "id DIV 6 AS customer_id",
                                      "timestamp_ntz'2024-01-01 00:00:00' AS order_date")
    customers = spark.range(2).selectExpr("id AS customer_id", "'x' AS country")
    reach = reports.employee_customer_reach(fact, customers)
    assert [tuple(r) for r in reach.collect()] == [(1, 2024, 2, 2, 1)]
    below_join = physical_plan(reach).split("Join", 1)[1]
    assert "HashAggregate" in below_join

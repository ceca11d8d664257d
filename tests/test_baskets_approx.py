"""Basket analysis against expected-result SQL; approximate jobs against their error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from starmart.operators import expected_sql as Q
from starmart.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_dir

EXACT = [
    (jobs.product_pair_counts, Q.PRODUCT_PAIR_COUNTS_SQL),
    (jobs.frequent_itemsets, Q.FREQUENT_ITEMSETS_SQL),
    (jobs.association_rules, Q.ASSOCIATION_RULES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_basket_job_matches_expected_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)


def test_itemset_subsets_are_listed_with_at_least_as_many_orders(spark, tables):
    folder, _ = tables
    rows = {tuple(r["items"]): r["orders"] for r in jobs.frequent_itemsets(spark, folder).collect()}
    for items, orders in rows.items():
        for drop in range(len(items)) if len(items) > 1 else []:
            sub = items[:drop] + items[drop + 1:]
            assert sub in rows and rows[sub] >= orders


def test_support_threshold_beyond_32_bits(spark):
    from starmart.operators import baskets

    fact = spark.range(2200).selectExpr("id AS order_id", "7L AS product_id")
    sets = baskets.frequent_itemsets(fact, min_support=1.0)
    assert [tuple(r) for r in sets.collect()] == [([7], 1, 2200, 1.0)]


def test_rules_from_a_threshold_beyond_32_bits(spark):
    from starmart.operators import baskets

    fact = spark.range(4400).selectExpr("id DIV 2 AS order_id", "id % 2 AS product_id")
    rules = baskets.association_rules(baskets.frequent_itemsets(fact, min_support=1.0)).collect()
    assert sorted(tuple(r) for r in rules) == [([0], 1, 1.0, 1.0, 1.0), ([1], 0, 1.0, 1.0, 1.0)]


def test_distinct_customer_estimates_within_five_percent(spark, tables):
    folder, con = tables
    exact = {(r[0], r[1], r[2]): r[3] for r in
             con.execute(Q.EXACT_DISTINCT_CUSTOMERS_BY_COUNTRY_MONTH_SQL).fetchall()}
    got = {(r[0], r[1], r[2]): r[3] for r in
           jobs.approx_distinct_customers_by_country_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_order_value_quantiles_within_rank_error(spark, tables):
    folder, con = tables
    totals = defaultdict(list)
    for country, total in con.execute(Q.EXACT_ORDER_TOTALS_BY_COUNTRY_SQL).fetchall():
        totals[country].append(int(total))
    got = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {r["country"] for r in got} == set(totals)
    for r in got:
        values = sorted(totals[r["country"]])
        n = len(values)
        assert r["orders"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = int(r[name])
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, name)
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9 or \
                ranks[0] <= target <= ranks[-1], (r["country"], name, v, target)


def test_top_products_within_bounds(spark, tables):
    folder, con = tables
    exact = dict(con.execute(Q.EXACT_LINES_PER_PRODUCT_SQL).fetchall())
    total = sum(exact.values())
    got = {r["product_id"]: r["lines"] for r in jobs.approx_top_products(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for p, lines in got.items():
        assert abs(lines - exact[p]) <= 0.001 * total
        assert exact[p] >= kth - 0.002 * total
    for p, lines in exact.items():
        if lines > kth + 0.002 * total:
            assert p in got


def test_bounded_broadcast_marks_only_small_tables(spark):
    from starmart.operators.baskets import bounded_broadcast

    import contextlib
    import io

    def analyzed(frame):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            frame.explain(mode="extended")
        return out.getvalue().split("== Optimized Logical Plan ==")[0]

    df = spark.range(10)
    small = bounded_broadcast(df, max_rows=100).join(spark.range(1000), "id")
    large = bounded_broadcast(df, max_rows=5).join(spark.range(1000), "id")
    assert "strategy=broadcast" in analyzed(small)
    assert "strategy=broadcast" not in analyzed(large)

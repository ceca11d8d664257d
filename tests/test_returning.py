"""Reach estimates against exact counts, and purchase sequences against a plain search."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from starmart.operators.returning import purchase_sequences
from starmart.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir

EXACT = """
WITH o AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d FROM orders_staging WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
p AS (SELECT DISTINCT k AS period, CAST(date_trunc(k, d) AS DATE) AS s, customer_id FROM o CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) v(k))
SELECT a.period, a.s, count(*), count(b.customer_id) FROM p a LEFT JOIN p b ON a.period = b.period AND a.customer_id = b.customer_id
 AND b.s = a.s + CASE a.period WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END GROUP BY 1, 2
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, name):
    want = {r[:2]: r[2:] for r in duck(data_dir(name)).execute(EXACT).fetchall()}
    got = {(r.period, r.period_start): (r.customers, r.returning_customers) for r in jobs.customer_reach_by_period(spark, data_dir(name)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for key in want for a, b in zip(got[key], want[key]))


def test_sequences_of_invented_purchases(spark):
    """Made-up purchases with repeats, equal times, a customer with very many orders, and nulls."""
    draw, day = random.Random(4), lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(draw.randrange(12), draw.randrange(6), day(draw.randrange(8))) for _ in range(150)]
    rows += [(1, draw.randrange(6), day(draw.randrange(300))) for _ in range(300)] + [(None, 1, day(1)), rows[0]]
    followers: dict[tuple, set] = {}
    for customer in range(12):
        own = sorted({(t, p) for c, p, t in rows if c == customer})[:60]
        for n in (1, 2, 3):
            for steps in itertools.combinations(own, n):
                if all(a[0] < b[0] for a, b in zip(steps, steps[1:])):
                    followers.setdefault(tuple(p for _, p in steps), set()).add(customer)
    want = {items: len(c) for items, c in followers.items() if len(c) >= 0.5 * 12}
    fact = spark.createDataFrame(rows, "customer_id long, product_id long, order_date timestamp_ntz")
    got = {tuple(r["items"]): r["customers"] for r in purchase_sequences(fact, 0.5).collect()}
    assert got == want and any(len(i) == 3 for i in want)

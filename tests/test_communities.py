"""Product communities against a plain version, and planted groups."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from starmart.operators.communities import label_communities, product_links


def plain(orders: dict[int, set]) -> dict[int, tuple[int, int]]:
    n, alone = len(orders), Counter(p for b in orders.values() for p in b)
    together = Counter(pair for b in orders.values() for pair in combinations(sorted(b), 2))
    near: dict[int, dict] = defaultdict(dict)
    for (a, b), w in together.items():
        if w >= 5 and w * n >= 2 * alone[a] * alone[b]:
            near[a][b] = near[b][a] = w
    labels = {p: p for p in near}
    for _ in range(50):
        votes = {p: Counter({labels[p]: max(near[p].values())}) for p in near}
        for p in near:
            for q, w in near[p].items():
                votes[p][labels[q]] += w
        new = {p: min(v, key=lambda label: (-v[label], label)) for p, v in votes.items()}
        if new == labels:
            break
        labels = new
    groups = defaultdict(list)
    for p, label in labels.items():
        groups[label].append(p)
    return {p: (min(groups[label]), len(groups[label])) for p, label in labels.items()}


def test_planted_groups(spark):
    """Made-up baskets: three groups of products that go together, and a best seller in most orders."""
    draw, orders = random.Random(9), {}
    for order in range(600):
        group = order % 3
        orders[order] = {10 * group + draw.randrange(8) for _ in range(4)} | ({99} if draw.random() < 0.7 else set())
        if draw.random() < 0.2:
            orders[order].add(draw.randrange(30))
    rows = [(o, p) for o, b in orders.items() for p in b]
    fact = spark.createDataFrame(rows + rows[:50], "order_id long, product_id long")
    got = {r.product_id: (r.community_id, r["size"]) for r in label_communities(product_links(fact)).collect()}
    assert got == plain(orders)
    assert {got[10 * g + i][0] for g in range(3) for i in range(8)} == {0, 10, 20} and 99 not in got


def test_no_links(spark):
    assert label_communities(spark.createDataFrame([], "a long, b long, weight long")).count() == 0


def test_links_are_read_from_a_table(spark):
    fact = spark.range(60).selectExpr("id DIV 2 AS order_id", "(id DIV 20) * 2 + id % 2 AS product_id")
    links = product_links(fact)
    assert sorted(tuple(r) for r in links.collect()) == [(0, 1, 10), (1, 0, 10), (2, 3, 10), (3, 2, 10), (4, 5, 10), (5, 4, 10)]
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan

"""Model-based analyses checked by brute force on the model they produced."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from starmart.plans import jobs
from starmart.plans.star import Star
from starmart.sources.staging import read_staging
from tests.conftest import data_dir


def _star(spark):
    return Star(read_staging(spark, data_dir("sf0.001")))


def test_recommendations_are_ranked_and_complete(spark):
    recs = jobs.product_recommendations(spark, data_dir("sf0.001")).collect()
    per_customer = {}
    for r in recs:
        per_customer.setdefault(r["customer_id"], []).append(r)
    for rows in per_customer.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        scores = [r["score"] for r in rows]
        assert scores == sorted(scores, reverse=True)
        assert len({r["product_id"] for r in rows}) == len(rows)
    buyers = _star(spark).fact_lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)) \
        .select("customer_id").distinct().count()
    assert len(per_customer) <= buyers

"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each uses a mergeable sketch that Spark combines partially before the
shuffle, so a group's state stays small however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S


def distinct_customers_by_country_month(fact: DataFrame, customers: DataFrame,
                                        precision: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per customer country and calendar month.

    A HyperLogLog sketch with 2 ** precision places, which counts small groups almost exactly.
    """
    joined = fact.select("customer_id", "order_date").join(
        customers.select("customer_id", "country"), "customer_id")
    return joined.groupBy("country", F.year("order_date").cast("bigint").alias("year"),
                          F.month("order_date").cast("bigint").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("customers"))


def order_value_quantiles(per_order: DataFrame, customers: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per customer country.

    percentile_approx keeps a quantile summary per group with rank error at
    most n / accuracy.
    """
    joined = per_order.where(F.col("total_order_price").isNotNull()).join(
        customers.select("customer_id", "country"), "customer_id")
    q = F.percentile_approx("total_order_price", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("country", "orders", *[F.col("_q")[i].cast(S.MONEY).alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])])


def top_products_by_lines(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most fact lines.

    Counting per product is a partial aggregate whose state is one number
    per product, so the counts are exact at no more cost than a sketch;
    exact counts satisfy any error bound.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.desc("lines"), F.asc("product_id")).limit(k)

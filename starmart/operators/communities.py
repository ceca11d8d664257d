"""Communities of products that are bought together more than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.baskets import baskets, pair_counts
from starmart.sources.tables import materialize


def product_links(fact: DataFrame, least_orders: int = 5, least_lift: float = 2.0) -> DataFrame:
    """(a, b, weight), both ways round, for products together in at least least_orders baskets.

    And in at least least_lift times as many as two unrelated products as common as
    these would share.
    """
    held = materialize(baskets(fact))
    n = held.select("order_id").distinct().count()
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (pair_counts(held, least_orders).withColumnsRenamed({"product_a": "a", "product_b": "b"})
             .join(counts.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(counts.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b"))
    # Decimals keep the products of three counts exact.
    exact = lambda c: F.col(c).cast("decimal(12,0)")
    linked = pairs.where(exact("orders") * n >= F.lit(least_lift) * (exact("n_a") * exact("n_b"))).select("a", "b", F.col("orders").alias("weight"))
    linked = materialize(linked)  # Read several times; the pairs are counted once.
    return linked.unionAll(linked.select("b", "a", "weight"))


def label_communities(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """product_id, community_id and size for every product of links(a, b, weight), by label propagation.

    Each product starts with its own label. In every round all of them at once take the
    label with most weight among their neighbours and themselves, a product's own label
    weighing as much as its heaviest link; ties go to the smallest. The community's id is
    its smallest product. Every round is written, so a lost executor repeats one at most.
    """
    own = links.groupBy("a").agg(F.max("weight").alias("weight")).select("a", F.col("a").alias("b"), "weight")
    links = materialize(links.select("a", "b", "weight").unionByName(own))
    labels = materialize(own.select(F.col("a").alias("product_id"), F.col("a").alias("label")))
    for _ in range(most_rounds):
        votes = links.join(labels.withColumnRenamed("product_id", "b"), "b").groupBy("a", "label").agg(F.sum("weight").alias("weight"))
        chosen = votes.groupBy("a").agg(F.max_by("label", F.struct("weight", -F.col("label"))).alias("label"))
        taken = materialize(chosen.withColumnRenamed("a", "product_id").join(labels.withColumnRenamed("label", "before"), "product_id"))
        settled = taken.where("label <> before").isEmpty()
        labels = taken.drop("before")
        if settled:
            break
    communities = labels.groupBy("label").agg(F.min("product_id").alias("community_id"), F.count(F.lit(1)).alias("size"))
    return labels.join(communities, "label").select("product_id", "community_id", "size")

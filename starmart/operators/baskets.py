"""Market-basket analysis over orders: pair counts, frequent itemsets, rules.

A basket is an order's set of distinct products. Counting follows Apriori:
a set can only reach a support threshold if every subset does, so items
are filtered to frequent ones before pairs are formed, and triples are
formed only from frequent pairs. Pairs are enumerated inside each basket
by a self-join on order_id; adaptive execution splits an order with very
many lines across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.facts import dealt_by_order
from starmart.sources.tables import bounded_broadcast, materialize

def baskets(fact: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the fact."""
    return fact.select("order_id", "product_id").distinct()


def _item_counts(b: DataFrame) -> DataFrame:
    return b.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def _pairs(b: DataFrame) -> DataFrame:
    """(order_id, a, b) for every pair of different products in a basket, a < b."""
    left = b.select("order_id", F.col("product_id").alias("a"))
    right = b.select("order_id", F.col("product_id").alias("b"))
    return left.join(right, "order_id").where(F.col("a") < F.col("b"))


def pair_counts(fact: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least min_orders baskets."""
    b = materialize(baskets(fact))
    frequent = _item_counts(b).where(F.col("orders") >= min_orders).select("product_id")
    kept = dealt_by_order(b.join(frequent, "product_id", "left_semi"), at_most=b.count())
    counts = _pairs(kept).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders")


def frequent_itemsets(fact: DataFrame, min_support: float = 0.002) -> DataFrame:
    """All sets of 1 to 3 products contained in at least min_support of the baskets.

    The threshold compares whole numbers (orders * 10^6 >= support * 10^6 * n)
    so a set exactly at the threshold qualifies without rounding error. The right
    side is multiplied in Python, as it outgrows a 32-bit column at a million baskets.
    """
    b = materialize(baskets(fact))
    n = b.select("order_id").distinct().count()
    scale = 1_000_000
    need = F.col("orders") * scale >= F.lit(round(min_support * scale) * n)

    singles = _item_counts(b).where(need)
    kept = dealt_by_order(b.join(singles.select("product_id"), "product_id", "left_semi"), at_most=b.count())
    pairs = _pairs(kept)
    # Frequent pairs are few (at most the pair incidences divided by the
    # threshold) and are read three times: count them once into a table.
    frequent_pairs = materialize(
        pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")).where(need))
    fp = bounded_broadcast(frequent_pairs.select("a", "b"))

    # Triples (a, b, c), a < b < c, whose three sub-pairs are all frequent.
    ab = pairs.join(fp, ["a", "b"], "left_semi")
    c = kept.select("order_id", F.col("product_id").alias("c"))
    abc = ab.join(c, "order_id").where(F.col("c") > F.col("b"))
    ac = fp.select(F.col("a"), F.col("b").alias("c"))
    bc = fp.select(F.col("a").alias("b"), F.col("b").alias("c"))
    abc = abc.join(ac, ["a", "c"], "left_semi").join(bc, ["b", "c"], "left_semi")
    triples = abc.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("orders")).where(need)

    def out(items, frame):
        return frame.select(F.array(*items).alias("items"), F.lit(len(items)).cast("bigint").alias("size"),
                            F.col("orders").cast("bigint"),
                            (F.col("orders") / F.lit(float(n))).alias("support"))

    return (out([F.col("product_id")], singles)
            .unionByName(out([F.col("a"), F.col("b")], frequent_pairs))
            .unionByName(out([F.col("a"), F.col("b"), F.col("c")], triples)))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent -> consequent from itemsets of size 2 and 3.

    confidence = orders(set) / orders(antecedent); lift = confidence /
    support({consequent}). Every subset of a frequent set is frequent, so
    both lookups always find their row.
    """
    # The itemsets are read three times below; they are few (at most the
    # basket incidences divided by the support threshold), so they are
    # materialised once rather than mined three times.
    itemsets = materialize(itemsets)
    sets = itemsets.where(F.col("size") >= 2)
    rules = sets.select("items", "orders", "support", F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_except("items", F.array(F.col("consequent"))))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("orders").alias("_ante_orders"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_cons_support"))
    joined = rules.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("orders") / F.col("_ante_orders")
    return joined.select("antecedent", "consequent", "support", conf.alias("confidence"),
                         (conf / F.col("_cons_support")).alias("lift")) \
        .where(F.col("confidence") >= min_confidence)

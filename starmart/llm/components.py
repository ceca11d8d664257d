"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(a, b); root is the smallest node reachable.

    Alternates two steps that keep the components and shorten the paths: every
    node hands its larger neighbours to its smallest one, then its smaller
    neighbours. The links end as stars around the roots, after a number of
    rounds that grows with the logarithm of the longest path. Each round is
    written to the shared folder, so a lost executor repeats one round at most.
    Rows with a null end or equal ends link nothing.
    """
    stars, mark = _settle(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b"))
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars, last = _settle(smaller.unionAll(lowest.select("a", F.col("low").alias("b"))))
        if last == mark:
            break
        mark = last
    roots = stars.select("b").distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, written, and a mark that tells two sets of links apart."""
    table = materialize(links.distinct())
    mark = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return table, tuple(mark)

"""Checks on how sources arrive: late orders, repeated lines, country spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import seconds_between
from starmart.functions.text import canonical_text
from starmart.operators import sequence as SQ

LATE_AFTER_SECONDS = 7 * 86400


def late_orders(orders: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Orders dated more than late_after_seconds before an order that arrived earlier.

    Arrival order is ascending order_id. prior_max, the latest date among
    earlier arrivals, is a running maximum along order_id, computed
    block-wise.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date").distinct()
    scanned = SQ.running_max_before(dated, [F.col("order_id")], "order_date", "prior_max")
    lateness = seconds_between(F.col("prior_max"), F.col("order_date"))
    return scanned.where(lateness > late_after_seconds).select(
        "order_id", "order_date", "prior_max", (lateness / 86400.0).alias("lateness_days"))


def country_variants(*tables: DataFrame) -> DataFrame:
    """Stored country values whose canonical form another stored value shares.

    Rows are counted per stored value first, so normalisation runs once per
    distinct value.
    """
    values = None
    for t in tables:
        c = t.select("country").where(F.col("country").isNotNull())
        values = c if values is None else values.unionByName(c)
    counted = values.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    canon = counted.withColumn("canonical", canonical_text(F.col("country")))
    shared = canon.groupBy("canonical").agg(F.count(F.lit(1)).alias("_variants")) \
        .where(F.col("_variants") >= 2)
    return canon.join(shared, "canonical").select(
        "canonical", F.col("country").alias("variant"), F.col("rows").cast("bigint"))

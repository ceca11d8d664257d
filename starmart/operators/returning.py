"""Customers who come back: how many, after how long, and what they buy next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_date, wall_clock_micros
from starmart.operators import sequence as SQ
from starmart.sources.tables import materialize

# 2 ** SKETCH_SIZE customers are counted exactly; beyond that a sketch is off by about 0.4%.
SKETCH_SIZE = 16
PERIODS = {"month": 1, "quarter": 3, "year": 12}
DAY_MICROS = 86_400_000_000
LEAST_SHARE = 0.02


# Reach -----------------------------------------------------------------------

def daily_customers(orders: DataFrame) -> DataFrame:
    """Per order day a theta sketch of its customers; sketches of days can be united and intersected."""
    dated = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return dated.groupBy(calendar_date(F.col("order_date")).alias("order_day")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def reach_by_period(daily: DataFrame) -> DataFrame:
    """Estimated customers of each month, quarter and year, and those who return in the next one.

    Reads the daily sketches only, so a new period or a longer history costs no pass
    over the orders.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("order_day", p).alias("period_start")) for p in PERIODS])
    per_period = materialize(daily.select(F.explode(starts).alias("_p"), "customers").groupBy("_p").agg(
        F.theta_union_agg("customers", SKETCH_SIZE).alias("held")).select("_p.*", "held"))
    months = reduce(lambda c, p: c.when(F.col("period") == p, PERIODS[p]), PERIODS, F)
    earlier = per_period.select("period", F.add_months("period_start", -months).alias("period_start"), F.col("held").alias("next"))
    returning = F.theta_sketch_estimate(F.theta_intersection("held", "next"))
    return per_period.join(earlier, ["period", "period_start"], "left").select(
        "period", "period_start", F.theta_sketch_estimate("held").cast("double").alias("customers"),
        F.coalesce(returning, F.lit(0)).cast("double").alias("returning_customers"))


# Time to the next order ------------------------------------------------------

def time_to_next_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country and number of days: waits at least that long, those that end then, and the share still waiting.

    Each order starts a wait until its customer's next one. The last order's wait is
    still open; it counts up to the latest order of all, so customers who haven't come
    back yet aren't taken for lost (the Kaplan-Meier estimate).
    """
    countries = customers.select("customer_id", "country").distinct()
    placed = orders.where("order_date IS NOT NULL").select("order_id", "customer_id", "order_date").distinct().join(countries, "customer_id")
    placed = materialize(placed.withColumn("at", wall_clock_micros(F.col("order_date"))))
    # In one order of customers and times, a wait ends at the row after; here each row closes the one before.
    rows = SQ.previous_values(placed, [F.col("customer_id"), F.col("at"), F.col("order_id")], ["customer_id", "at"], prefix="_p_")
    days = lambda micros: F.floor(micros / DAY_MICROS).cast("bigint")
    closed = rows.where("_p_customer_id = customer_id").select(
        "country", days(F.col("at") - F.col("_p_at")).alias("days"), F.lit(1).alias("reordered"))
    latest = placed.agg(F.max("at").alias("_end"))
    still_open = placed.groupBy("country", "customer_id").agg(F.max("at").alias("at")).join(F.broadcast(latest)).select(
        "country", days(F.col("_end") - F.col("at")).alias("days"), F.lit(0).alias("reordered"))
    counts = closed.unionByName(still_open).groupBy("country", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("reordered"))
    # One row per country and day from here on.
    by_country = Window.partitionBy("country")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_country.orderBy(F.desc("days")))).where("reordered > 0")
    share = F.product(1 - F.col("reordered") / F.col("at_risk")).over(by_country.orderBy("days"))
    return at_risk.select("country", "days", "at_risk", "reordered", share.alias("still_waiting"))


# Purchase sequences ----------------------------------------------------------

def purchase_sequences(fact: DataFrame, least_share: float = LEAST_SHARE, longest: int = 3) -> DataFrame:
    """Sequences of products that at least least_share of all customers buy one after another.

    Grows sequences by one product at a time and keeps only those with enough customers:
    a longer one can't have more. Per customer and sequence only the earliest time at
    which it can be complete is kept, since whatever follows any of its occurrences
    also follows that one.
    """
    bought = materialize(fact.where("customer_id IS NOT NULL").select("customer_id", "product_id", "order_date").distinct())
    n = bought.select("customer_id").distinct().count()
    held = bought.select("customer_id", F.array("product_id").alias("items"), F.col("order_date").alias("at"))
    found = []
    for length in range(1, longest + 1):
        followed = materialize(held.groupBy("customer_id", "items").agg(F.min("at").alias("at")))
        frequent = materialize(followed.groupBy("items").agg(F.count(F.lit(1)).alias("customers"))
                               .where(F.col("customers") >= F.lit(least_share) * n))
        found.append(frequent.select("items", F.lit(length).cast("bigint").alias("length"), "customers",
                                     (F.col("customers") / n).alias("support")))
        if length == 1:
            bought = materialize(bought.join(frequent.select(F.col("items")[0].alias("product_id")), "product_id", "left_semi"))
        held = followed.join(frequent.select("items"), "items", "left_semi").join(bought, "customer_id").where(
            F.col("order_date") > F.col("at")).select(
            "customer_id", F.concat("items", F.array("product_id")).alias("items"), F.col("order_date").alias("at"))
    return reduce(DataFrame.unionByName, found)

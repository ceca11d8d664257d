"""Products by revenue, and what their prices did: classes, sales around changes, charges, an index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.calendar import wall_clock_micros
from starmart.functions.money import line_amount
from starmart.operators import sequence as SQ
from starmart.operators.history import in_force
from starmart.sources.tables import materialize

CLASS_A, CLASS_B = 0.8, 0.95
DAYS_AROUND_CHANGE = 30
BASE_YEAR, LAST_YEAR = 2019, 2026


def abc_classes(fact: DataFrame) -> DataFrame:
    """Products ranked by revenue, in classes by the share that better-selling ones bring in.

    Shares count positive revenues only; other products have none and are C.
    """
    sums = materialize(fact.groupBy("product_id").agg(F.sum("order_price").cast(S.MONEY_SUM).alias("revenue"))
                       .withColumn("positive", F.when(F.col("revenue") > 0, F.col("revenue"))))
    total = sums.agg(F.sum("positive").cast("double")).scalar()
    keys = [F.col("revenue").isNull().cast("int"), -F.coalesce("revenue", F.lit(0)), F.col("product_id")]
    ranked = SQ.row_numbers(SQ.running_sum(sums, keys, "positive", "reached"), keys, "revenue_rank")
    before = (F.col("reached") - F.col("positive")).cast("double") / total
    share = F.col("share_before")
    return ranked.withColumn("share_before", before).select(
        "product_id", "revenue", "revenue_rank", "share_before",
        F.when(share < CLASS_A, "A").when(share < CLASS_B, "B").otherwise("C").alias("abc_class"))


def price_change_effect(changes: DataFrame, fact: DataFrame, days: int = DAYS_AROUND_CHANGE) -> DataFrame:
    """Each price change with the units sold in the `days` before it and from it on.

    Time is cut into spans of that length. A change meets only the sales of its
    own span and the two beside it, not all sales of its product.
    """
    length = days * 86400 * 1_000_000
    sales = fact.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units")).select(
        "product_id", "units", wall_clock_micros(F.col("order_date")).alias("sold"))
    sales = sales.withColumn("span", F.floor(F.col("sold") / length))
    at = wall_clock_micros(F.col("changed_at"))
    near = changes.select("product_id", "version", at.alias("at")).withColumn(
        "span", F.explode(F.sequence(F.floor(F.col("at") / length) - 1, F.floor(F.col("at") / length) + 1)))
    since = F.col("sold") - F.col("at")
    sums = near.join(sales, ["product_id", "span"]).where((since >= -length) & (since < length)).groupBy("product_id", "version").agg(
        F.sum(F.when(since < 0, F.col("units"))).alias("before"), F.sum(F.when(since >= 0, F.col("units"))).alias("after"))
    return changes.join(sums, ["product_id", "version"], "left").select(
        "product_id", "version", "changed_at", "old_price", "new_price",
        F.coalesce("before", F.lit(0)).alias("units_before"), F.coalesce("after", F.lit(0)).alias("units_after"))


def charged_revenue(fact: DataFrame, history: DataFrame, categories: DataFrame, charges: DataFrame) -> DataFrame:
    """Per year and category: revenue at catalogue prices then in force, what was charged, and the part without a charge."""
    priced = in_force(fact.select("order_detail_id", "product_id", "order_date", "quantity"), history,
                      "product_id", "order_date", False, ["price", "category_id"])
    names = categories.select(F.col("category_id").alias("_h_category_id"), "category_name")
    rows = priced.join(names, "_h_category_id").join(charges.distinct(), "order_detail_id", "left")
    amount = line_amount(F.col("quantity"), F.col("_h_price"))
    charged = F.col("quantity").cast("decimal(19,0)") * F.col("charged_price")

    def total(value: Column, kind: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    return rows.groupBy(F.year("order_date").cast("bigint").alias("year"), "category_name").agg(
        F.sum(amount).cast(S.MONEY_SUM).alias("revenue_then"), total(charged, "decimal(22,2)").alias("revenue_charged"),
        total(F.when(F.col("charged_price").isNull(), amount), "decimal(20,0)").alias("revenue_uncharged"))


def category_price_index(fact: DataFrame, history: DataFrame, categories: DataFrame,
                         base_year: int = BASE_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Price level per category and month, 100 at the start of base_year.

    Products weigh as many units as they sold in base_year, and stay in the
    category that they had at its start.
    """
    weights = fact.where(F.year("order_date") == base_year).groupBy("product_id").agg(
        F.sum("quantity").alias("weight")).where(F.col("weight").isNotNull())
    def instant(year: int, month: int) -> Column:
        return F.lit(f"{year}-{month:02d}-01 00:00:00").cast("timestamp_ntz")

    def holds(at: Column) -> Column:
        return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))

    base = history.where(holds(instant(base_year, 1))).select("product_id", "category_id", F.col("price").alias("base_price"))
    months = F.array(*[instant(y, m) for y in range(base_year, last_year + 1) for m in range(1, 13)])
    prices = history.select("product_id", "price", F.explode(F.filter(months, holds)).alias("at"))
    rows = (weights.join(base, "product_id").join(categories.select("category_id", "category_name"), "category_id")
            .join(prices, "product_id").where("price IS NOT NULL AND base_price IS NOT NULL"))

    def worth(price: str) -> Column:
        return F.sum(F.col("weight").cast("decimal(19,0)") * F.col(price)).cast("double")

    sums = rows.groupBy("category_name", F.year("at").cast("bigint").alias("year"), F.month("at").cast("bigint").alias("month")).agg(
        worth("price").alias("now"), worth("base_price").alias("then"))
    return sums.select("category_name", "year", "month", F.when(F.col("then") != 0, 100 * F.col("now") / F.col("then")).alias("price_index"))

"""Why revenue per category moves: seasons, and the parts that volume, price and range have in a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_seasonality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and month of the year, how far revenue lies above its 12-month trend on average.

    The trend is a centred mean over 13 months with half weights at the ends, so that
    every month of the year weighs the same in it.
    """
    sold = fact.select("product_id", "order_price", F.trunc("order_date", "month").alias("at")).join(
        products.select("product_id", "category_name"), "product_id")
    revenue = sold.groupBy("category_name", "at").agg(F.coalesce(F.sum("order_price"), F.lit(0)).cast("double").alias("revenue"))
    # From here on there is one row per category and calendar month.
    span = revenue.agg(F.sequence(F.min("at"), F.max("at"), F.expr("INTERVAL 1 MONTH")).alias("all"))
    months = revenue.select("category_name").distinct().join(F.broadcast(span)).select("category_name", F.explode("all").alias("at"))
    series = months.join(revenue, ["category_name", "at"], "left").fillna(0.0, ["revenue"])
    around = lambda n: Window.partitionBy("category_name").orderBy("at").rowsBetween(-n, n)
    trend = (F.sum("revenue").over(around(6)) + F.sum("revenue").over(around(5))) / 24
    ratio = F.when((F.count("revenue").over(around(6)) == 13) & (trend > 0), F.col("revenue") / trend)
    return series.select("category_name", F.month("at").cast("bigint").alias("month"), ratio.alias("ratio")).where(
        "ratio IS NOT NULL").groupBy("category_name", "month").agg(F.avg("ratio").alias("seasonal_index"), F.count("ratio").alias("years"))


def revenue_change_drivers(fact: DataFrame, products: DataFrame, charges: DataFrame) -> DataFrame:
    """Each category's revenue change between years, split into volume, price and range.

    Products sold in both years change it by their units, at the earlier price, and by
    their price, at the later units. All others are the range's part. The three add up.
    """
    sold = (fact.where("quantity IS NOT NULL").select("order_detail_id", "product_id", "quantity", F.year("order_date").cast("bigint").alias("year"))
            .join(products.select("product_id", "category_name"), "product_id")
            .join(charges.where("charged_price IS NOT NULL").distinct(), "order_detail_id"))
    yearly = sold.groupBy("category_name", "product_id", "year").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity").cast("decimal(19,0)") * F.col("charged_price")).cast("decimal(28,2)").alias("revenue"))
    # Each year stands beside the one before: a year's figures are also the next year's previous ones.
    sides = F.array(F.struct("year", F.struct("units", "revenue").alias("now"), F.lit(None).cast("struct<units:bigint,revenue:decimal(28,2)>").alias("before")),
                    F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("struct<units:bigint,revenue:decimal(28,2)>").alias("now"),
                             F.struct("units", "revenue").alias("before")))
    pairs = yearly.select("category_name", "product_id", F.explode(sides).alias("_s")).groupBy("category_name", "product_id", "_s.year").agg(
        F.max("_s.now").alias("now"), F.max("_s.before").alias("before"))
    units, before = F.col("now.units").cast("double"), F.col("before.units").cast("double")
    price, price_before = F.col("now.revenue").cast("double") / units, F.col("before.revenue").cast("double") / before
    stays = F.coalesce((F.col("now.units") > 0) & (F.col("before.units") > 0), F.lit(False))
    change = F.coalesce("now.revenue", F.lit(0)) - F.coalesce("before.revenue", F.lit(0))
    part = lambda held, value: F.coalesce(F.sum(F.when(held, value)), F.lit(0)).cast("double")
    return pairs.groupBy("category_name", "year").agg(
        F.sum("now.revenue").cast("decimal(22,2)").alias("revenue"), F.sum("before.revenue").cast("decimal(22,2)").alias("previous_revenue"),
        part(stays, (units - before) * price_before).alias("volume_effect"), part(stays, units * (price - price_before)).alias("price_effect"),
        part(~stays, change).alias("range_effect")).where("revenue IS NOT NULL AND previous_revenue IS NOT NULL")

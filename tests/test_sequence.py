"""Block-wise scans against plain single-task windows on small invented rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import sequence as SQ


def _rows(n=500, seed=7):
    rnd = random.Random(seed)
    # A hot key holding a third of the rows, many small keys, NULL values.
    out = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rnd.randint(2, 40)
        val = None if i % 17 == 0 else rnd.randint(-50, 500)
        out.append((i, key, val))
    return out


def _frame(spark):
    return spark.createDataFrame(_rows(), "id long, k long, v long")


def test_row_numbers_equal_a_global_row_number(spark):
    df = _frame(spark)
    got = SQ.row_numbers(df, [F.col("k"), F.col("id")], "rn", num_blocks=7)
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_row_numbers_on_one_row_and_on_no_rows(spark):
    one = spark.createDataFrame([(5, 1)], "id long, k long")
    assert SQ.row_numbers(one, [F.col("id")], "rn").collect()[0]["rn"] == 1
    assert SQ.row_numbers(one.limit(0), [F.col("id")], "rn").count() == 0


def test_previous_values_equal_lag(spark):
    df = _frame(spark)
    got = SQ.previous_values(df, [F.col("k"), F.col("id")], ["id", "v"], num_blocks=5)
    w = Window.orderBy("k", "id")
    want = df.withColumn("prev_id", F.lag("id").over(w)).withColumn("prev_v", F.lag("v").over(w))
    cols = ["id", "prev_id", "prev_v"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_running_max_before_equals_window(spark):
    df = _frame(spark)
    got = SQ.running_max_before(df, [F.col("id")], "v", "m", num_blocks=6)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.select("id", "m").collect()) == sorted(want.select("id", "m").collect())


def test_running_sum_equals_window(spark):
    df = _frame(spark)
    got = SQ.running_sum(df, [F.col("k"), F.col("id")], "v", "s", num_blocks=4)
    w = Window.orderBy("k", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("v").over(w))
    assert sorted(got.select("id", "s").collect()) == sorted(want.select("id", "s").collect())


def test_the_number_of_blocks_does_not_change_the_result(spark):
    df = _frame(spark)
    many = SQ.row_numbers(df, [F.col("k"), F.col("id")], "rn", num_blocks=9)
    one = SQ.row_numbers(df, [F.col("k"), F.col("id")], "rn")
    assert sorted(many.select("id", "rn").collect()) == sorted(one.select("id", "rn").collect())


def test_previous_values_can_also_number_the_rows(spark):
    df = _frame(spark)
    got = SQ.previous_values(df, [F.col("k"), F.col("id")], ["id"], num_blocks=5,
                             number_as="rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_blocks_are_even(spark):
    rows = spark.range(40_000).select((F.xxhash64("id") % 1000).alias("k"), "id")
    sizes = sorted(r["count"] for r in SQ.assign_blocks(rows, [F.col("k"), F.col("id")], 50).groupBy(SQ.BLOCK).count().collect())
    assert len(sizes) >= 45 and sizes[-1] <= 3 * sizes[len(sizes) // 2]

"""Scans over one global ordering of rows, without a single-task window.

An unpartitioned window (ROW_NUMBER() OVER (ORDER BY x)) and a window keyed
by a hot value both run in one task. These helpers cut the ordering into
blocks of about equal size instead: the rows are range-partitioned on the
sort keys, and the partition number is written with them, so a row's block
stays the same however often a task is repeated. Each block is scanned by a
window partitioned on the block, and what a block needs from the blocks
before it travels through a table with one row per block, which is
broadcast.

Sort keys are ascending and must form a total order (ties broken down to a
unique column); each key is an atomic, non-NULL value (number, string or
date). Callers turn descending or nullable keys into such keys first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

BLOCK = "_seq_block"
POS = "_seq_pos"


def _key_struct(keys: list[Column]) -> Column:
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])


def assign_blocks(df: DataFrame, keys: list[Column], num_blocks: int | None = None) -> DataFrame:
    """Add BLOCK (0..b) so that blocks follow the key order and hold similar row counts."""
    n = num_blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *keys).withColumn(BLOCK, F.spark_partition_id()))


def _in_block(keys: list[Column]):
    return Window.partitionBy(BLOCK).orderBy(*keys)


def _earlier_blocks():
    return Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)


def row_numbers(df: DataFrame, keys: list[Column], name: str, num_blocks: int | None = None) -> DataFrame:
    """Add name = 1..n in key order, as ROW_NUMBER() OVER (ORDER BY keys)."""
    r = assign_blocks(df, keys, num_blocks)
    sizes = r.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        BLOCK, F.coalesce(F.sum("_size").over(_earlier_blocks()), F.lit(0)).alias("_offset"))
    r = r.withColumn(POS, F.row_number().over(_in_block(keys)))
    return (r.join(F.broadcast(offsets), BLOCK)
            .withColumn(name, (F.col(POS) + F.col("_offset")).cast("bigint"))
            .drop(BLOCK, POS, "_offset"))


def previous_values(df: DataFrame, keys: list[Column], cols: list[str], prefix: str = "prev_",
                    num_blocks: int | None = None,
                    number_as: str | None = None, keep_blocks: bool = False) -> DataFrame:
    """Add prefix+c holding column c of the row just before in key order (LAG).

    With number_as, the same pass also adds that column holding each row's
    position 1..n in key order, as row_numbers would. With keep_blocks, BLOCK stays
    for further scans.
    """
    w = _in_block(keys)
    r = assign_blocks(df, keys, num_blocks)
    summary = r.groupBy(BLOCK).agg(F.max_by(F.struct(*cols), _key_struct(keys)).alias("_last"),
                                   F.count(F.lit(1)).alias("_size"))
    carry = summary.select(
        BLOCK, F.lag("_last").over(Window.orderBy(BLOCK)).alias("_carry"),
        F.coalesce(F.sum("_size").over(_earlier_blocks()), F.lit(0)).alias("_offset"))
    r = r.withColumn(POS, F.row_number().over(w))
    for c in cols:
        r = r.withColumn("_lag_" + c, F.lag(c).over(w))
    out = r.join(F.broadcast(carry), BLOCK)
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col(POS) == 1, F.col("_carry." + c))
                             .otherwise(F.col("_lag_" + c)))
    if number_as:
        out = out.withColumn(number_as, (F.col(POS) + F.col("_offset")).cast("bigint"))
    out = out.drop(POS, "_carry", "_offset", *["_lag_" + c for c in cols])
    return out if keep_blocks else out.drop(BLOCK)


def running_max_before(df: DataFrame, keys: list[Column], value: str, name: str,
                       num_blocks: int | None = None) -> DataFrame:
    """Add name = greatest value over all rows strictly before in key order; NULLs skipped."""
    r = assign_blocks(df, keys, num_blocks)
    maxima = r.groupBy(BLOCK).agg(F.max(value).alias("_bmax"))
    carry = maxima.select(BLOCK, F.max("_bmax").over(_earlier_blocks()).alias("_carry"))
    w = _in_block(keys).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_local", F.max(value).over(w))
    return (r.join(F.broadcast(carry), BLOCK)
            .withColumn(name, F.greatest("_local", "_carry"))
            .drop(BLOCK, "_local", "_carry"))


def running_sum(df: DataFrame, keys: list[Column], value: str, name: str,
                num_blocks: int | None = None) -> DataFrame:
    """Add name = sum of value over all rows up to and including this one; NULLs skipped."""
    r = assign_blocks(df, keys, num_blocks)
    sums = r.groupBy(BLOCK).agg(F.sum(value).alias("_bsum"))
    carry = sums.select(BLOCK, F.sum("_bsum").over(_earlier_blocks()).alias("_carry"))
    r = r.withColumn("_local", F.sum(value).over(
        _in_block(keys).rowsBetween(Window.unboundedPreceding, 0)))
    total = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)) \
        .otherwise(F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
    return (r.join(F.broadcast(carry), BLOCK)
            .withColumn(name, total)
            .drop(BLOCK, "_local", "_carry"))


def last_known(df: DataFrame, keys: list[Column], value: str, name: str,
               num_blocks: int | None = None) -> DataFrame:
    """Add name = the latest non-NULL value up to and including this row, in key order."""
    r = assign_blocks(df, keys, num_blocks)
    known = F.when(F.col(value).isNotNull(), _key_struct(keys))
    lasts = r.groupBy(BLOCK).agg(F.max_by(value, known).alias("_last"))
    carry = lasts.select(BLOCK, F.last("_last", ignorenulls=True).over(_earlier_blocks()).alias("_carry"))
    w = _in_block(keys).rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    return (r.join(F.broadcast(carry), BLOCK)
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop(BLOCK, "_local", "_carry"))

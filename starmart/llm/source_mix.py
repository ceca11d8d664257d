"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected to be taken target / size times, where
sizes count words. Within a source, documents are ordered by size and their
expected copies summed up; one offset is added to all sums, and a document is
taken once for every whole number that its part of the sum crosses. Neighbours in
that order have like sizes, so the words taken miss the target by no more than
about the size of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import materialize, read, shuffle_partitions

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3


def word_count(text: str) -> Column:
    """Words (runs of anything but space and 0x09-0x0D) in a column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target for each row of sizes(source, source_size).

    The weights are dealt to the sources in code-point order, null last, again
    and again. The targets share the total size by weight, but none exceeds
    `most` times its source's size; what is over goes to the others by weight.
    Works on one row per source, in one task.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(names) - 1, F.lit(len(weights))) + 1).cast("int"))
    # Sources reach their limit in the order of limit / weight. The share of one unit of
    # weight follows from the first source that stays below its limit.
    sources = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("place", F.row_number().over(filling)).withColumn("share", left / weight_left)
    below = F.col("limit") > F.col("weight") * F.col("share")
    sources = sources.withColumn("share", F.min(F.when(below, F.struct("place", "share"))).over(everything)["share"])
    return sources.select("source", "source_size",
                          F.least("limit", F.coalesce(F.col("weight") * F.col("share"), F.col("limit"))).alias("target"))


def mix_sources(documents: DataFrame, size: Column, tie: Column, weights: tuple[int, ...] = WEIGHTS,
                most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """row (all columns of a document), size, source_size, target and copies, for every document.

    `size` is a document's length, `tie` orders documents of equal size, for the
    same mix on every run; documents equal in both may change places. copies is
    how often the mix takes the document: 0 to `most`. Null sources are a source
    of their own.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"), F.col("source"),
                            size.alias("size"), tie.alias("tie"))
    order = ["source", "size", "tie"]
    blocks = rows.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    # The id holds the block and the place in it, and is fixed by writing the table.
    blocks = materialize(blocks.withColumn("at", F.monotonically_increasing_id()).withColumn("block", F.shiftright("at", 33)))
    parts = materialize(blocks.groupBy("source", "block").agg(
        F.sum("size").alias("part_size"), F.count("*").alias("documents"), F.min("at").alias("first")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("documents").over(earlier), F.lit(0)) - F.col("first"))
    same = parts["source"].eqNullSafe(targets["source"])
    plan = materialize(parts.join(targets, same).select(
        parts["source"].alias("of"), F.col("block").alias("in"), "before", "source_size", "target"))
    offset = F.pmod(F.xxhash64("of", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("at") + F.col("before")
    crossed = F.floor((place + 1) * each + offset) - F.floor(place * each + offset)
    return (blocks.join(plan, (F.col("block") == F.col("in")) & F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target", F.least(crossed, F.lit(most)).alias("copies")))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    documents = read(spark, folder, "documents")
    sizes = materialize(documents.select("doc_id", "source", word_count("text").alias("size"),
                                         F.xxhash64("doc_id", "text").alias("tie")))
    mixed = mix_sources(sizes, F.col("size"), F.col("tie"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it."""
    mixed = mix_sources(docs, word_count("text"), F.xxhash64("doc_id", "text"))
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))

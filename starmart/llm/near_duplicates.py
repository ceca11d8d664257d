"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form groups.

1.  Each text becomes a set of hashed shingles and a signature: for each of
    CHUNKS x WIDTH hash functions, 16 bits of the smallest value over the set.
    Documents with equal sets become one class.
2.  Signatures are cut into CHUNKS chunks of WIDTH symbols. For every symbol of a
    chunk, the rest of the chunk is an index key, so two signatures with at most
    one difference in some chunk share a key. By the pigeonhole principle that
    holds for every pair within RADIUS = 2 x CHUNKS - 1 differences. A pair at a
    similarity of exactly 0.8 has more than that with odds of 1 in 50,000, and far
    smaller ones above 0.8.
3.  Under each key every class is first paired with the smallest one. Pairs within
    RADIUS differences join classes into clusters. Under keys that still hold
    several clusters, all pairs of classes from different ones are compared too.
4.  Within a cluster, similarities are computed exactly on the full sets. A
    cluster beyond BLOCK classes is cut into blocks that share some members; then
    classes outside the cluster's largest group meet every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.memory import give_back
from starmart.llm.tables import materialize, read, shuffle_partitions
from starmart.llm.wordhash import distinct, mix, shingles, word_hashes

CHUNKS, WIDTH = 17, 5
RADIUS = 2 * CHUNKS - 1
#: An odd factor that spreads the symbols of a key over 64 bits.
KEY_FACTOR = 0x5851F42D4C957F2D
BLOCK = 512
SHARED = 128

_RANDOM = np.random.default_rng(7)
_TIMES = (_RANDOM.integers(0, 2**32, (CHUNKS * WIDTH, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_FLIP = _RANDOM.integers(0, 2**32, (CHUNKS * WIDTH, 1), dtype=np.uint64).astype(np.uint32)


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of documents(doc_id, text).

    Links documents whose sets of `words`-word shingles have an intersection of at
    least `percent` hundredths of their union. component_id is the smallest
    doc_id that links lead to, the document's own included; kept marks it.
    A text with fewer words is one shingle. Null texts and texts without words
    have an empty set and no links. A null doc_id takes part, but can't be a
    component_id unless its group has no other; it is then null and not kept.
    Rows that repeat a doc_id are judged each by their own text.
    """
    rows = documents.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("key"), "text")
    signed = materialize(rows.mapInArrow(
        lambda batches: _sign(batches, words),
        "doc_id bigint, key bigint, n_shingles bigint, class bigint, signature binary"))
    classes = materialize(signed.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("low_id"), F.min("key").alias("key"), F.first("signature").alias("signature")))
    clusters = _clusters(classes)
    links = _exact_links(rows, clusters, words, percent)
    groups = connected_components(links).withColumnsRenamed({"node": "class", "root": "group"})
    lowest = groups.join(classes.select("class", "low_id"), "class").groupBy("group").agg(
        F.min("low_id").alias("component_id"))
    linked = groups.join(lowest, "group").select("class", "component_id")
    labels = classes.select("class", "low_id").join(linked, "class", "left").select(
        "class", F.coalesce("component_id", "low_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "class").join(labels, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(row, its distinct shingles, the class that they stand for)"""
    for row, hashes in word_hashes(texts):
        found = distinct(shingles(hashes, words))
        total = np.add.reduce(mix(found + np.uint64(words)), dtype=np.uint64) if len(found) else np.uint64(0)
        yield row, found, int(mix(np.array([total + np.uint64(len(found))]))[0].astype(np.int64))


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        signatures = np.zeros((len(batch), CHUNKS * WIDTH), np.uint16)
        for row, found, label in _sets(batch["text"], words):
            sizes[row], classes[row] = len(found), label
            low = np.full(CHUNKS * WIDTH, 2**32 - 1, np.uint32)
            for at in range(0, len(found), 4096):
                part = found[at : at + 4096].astype(np.uint32)
                np.minimum(low, ((part ^ _FLIP) * _TIMES).min(1), out=low)
            signatures[row] = (low * np.uint32(0x9E3779B1)) >> np.uint32(16)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["key"], sizes, classes, _binary(signatures)],
            ["doc_id", "key", "n_shingles", "class", "signature"])
    give_back()


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())])
    return fixed.cast(pa.binary())


def _symbols(signatures: pa.Array) -> np.ndarray:
    joined = b"".join(signatures.to_pylist())
    return np.frombuffer(joined, np.uint16).reshape(-1, CHUNKS * WIDTH)


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk and each symbol in it that may differ, the rest of the chunk as a key."""
    for batch in batches:
        chunks = _symbols(batch["signature"]).reshape(-1, CHUNKS, WIDTH).astype(np.int64)
        keys = np.zeros((len(batch), CHUNKS, WIDTH), np.int64)
        for skipped in range(WIDTH):
            keys[:, :, skipped] = np.arange(CHUNKS) * WIDTH + skipped
            for at in range(WIDTH):
                if at != skipped:
                    keys[:, :, skipped] = keys[:, :, skipped] * KEY_FACTOR + chunks[:, :, at]
        ends = np.arange(len(batch) + 1, dtype=np.int32) * (CHUNKS * WIDTH)
        yield pa.RecordBatch.from_arrays(
            [batch["class"], pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))], ["class", "keys"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = (_symbols(batch["signature"]) != _symbols(batch["other"])).sum(1) <= RADIUS
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _clusters(classes: DataFrame) -> DataFrame:
    """(class, key, cluster) of the classes with a near signature."""
    keys = classes.select("class", "signature").mapInArrow(_index_keys, "class bigint, keys array<bigint>")
    keys = keys.select("class", F.explode("keys").alias("index_key"))
    # A passage that very many texts share puts them all under one key, so no task holds a whole key:
    # its smallest class is found by partial minima, and the join may split it.
    lowest = materialize(keys.groupBy("index_key").agg(F.min("class").alias("b"), F.max("class").alias("last"))
                         .where("b < last").drop("last"))
    # Most keys stand for one class only; from here on just the others are kept.
    shared = materialize(keys.join(lowest, "index_key"))
    pairs = shared.select(F.col("class").alias("a"), "b").where("a <> b").distinct()
    signatures = classes.select("class", "signature")
    near = (pairs.join(signatures.withColumnRenamed("class", "a"), "a")
            .join(signatures.select(F.col("class").alias("b"), F.col("signature").alias("other")), "b")
            .mapInArrow(_near, "a bigint, b bigint"))
    stars = connected_components(near)
    links = materialize(_links_between(classes, stars, shared.select("class", "index_key")))
    if not links.isEmpty():
        stars = connected_components(links.unionAll(stars.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    clusters = stars.select(F.col("node").alias("class"), F.col("root").alias("cluster"))
    return materialize(clusters.join(classes.select("class", "key"), "class"))


def _links_between(classes: DataFrame, stars: DataFrame, shared: DataFrame) -> DataFrame:
    """Links (a, b) between the roots of clusters that have near classes under a common key.

    shared holds (class, index_key) for every key that several classes have.

    Classes outside a key's largest cluster meet all classes of the key. Where these
    are many, both are cut into parts, and each part of the one meets each of the other.
    """
    rooted = materialize(classes.select("class", "signature").join(stars.withColumnRenamed("node", "class"), "class", "left")
                         .withColumn("root", F.coalesce("root", "class")))
    keys = shared.join(rooted.select("class", "root"), "class")
    # Two classes alone under a key have been compared.
    mixed = (keys.groupBy("index_key", "root").agg(F.count("*").alias("n")).groupBy("index_key")
             .agg(F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("main")).where("size > 2 AND size > main.n"))
    blocks, parts = (F.ceil(n / BLOCK).cast("int") for n in (F.col("size"), F.col("size") - F.col("main.n")))
    members = keys.join(mixed.select("index_key", F.col("main.root").alias("main"), blocks.alias("blocks"), parts.alias("parts")), "index_key")
    block, part = (F.pmod(F.xxhash64("class", F.lit(seed)), n).cast("int") for seed, n in ((3, "blocks"), (4, "parts")))
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p * F.col("blocks") + block)
    visited = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: part * F.col("blocks") + b)
    spots = F.when(F.col("root") == F.col("main"), met).otherwise(F.array_union(met, visited))
    bins = 64 * shuffle_partitions(classes.sparkSession)
    return (members.select("class", "index_key", F.explode(spots).alias("block"))
            .join(rooted, "class").withColumn("bin", F.pmod(F.xxhash64("index_key", "block"), F.lit(bins)))
            .groupBy("bin").applyInArrow(_near_roots, "a bigint, b bigint").distinct())


def _near_roots(table: pa.Table) -> pa.Table:
    """The pairs of roots that have near classes under the same key and block."""
    table = table.sort_by([("index_key", "ascending"), ("block", "ascending")])
    keys, blocks, roots = (table[c].to_numpy() for c in ("index_key", "block", "root"))
    symbols = _symbols(table["signature"])
    links, at, step = [np.zeros((0, 2), np.int64)], np.arange(len(keys)), 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[(keys[at] == keys[at + step]) & (blocks[at] == blocks[at + step])]
        apart = at[roots[at] != roots[at + step]]
        for some in np.split(apart, range(1 << 16, len(apart), 1 << 16)):
            near = some[(symbols[some] != symbols[some + step]).sum(1) <= RADIUS]
            links.append(np.stack([roots[near], roots[near + step]], 1))
        step += 1
    links = np.unique(np.concatenate(links), axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _exact_links(rows: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between classes that connect all similar classes of each cluster."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    sized = clusters.join(sizes, "cluster")
    small = sized.where(F.col("size") <= BLOCK).select(
        "class", "key", "cluster", F.array(F.lit(0)).alias("blocks"), F.lit(False).alias("cut"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    everywhere = F.pmod(F.xxhash64("class", F.lit(1)), "size") < SHARED
    large = sized.where(F.col("size") > BLOCK).withColumn("n", blocks)
    home = F.pmod(F.xxhash64("class"), "n").cast("int")
    cut = large.select("class", "key", "cluster",
                       F.when(everywhere, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array(home)).alias("blocks"), F.lit(True).alias("cut"))
    # The members grow with the corpus, so they are never broadcast. All texts are shuffled this once.
    members = materialize(small.unionAll(cut).hint("merge").join(rows.select("key", "text"), "key").drop("key"))
    links = materialize(_compare(members, words, percent))
    if large.isEmpty():
        return links
    groups = materialize(large.join(
        connected_components(links).select(F.col("node").alias("class"), F.col("root").alias("group")), "class", "left"
    ).withColumn("group", F.coalesce("group", "class")))
    counts = groups.groupBy("cluster", "group").agg(F.count("*").alias("members"))
    largest = counts.groupBy("cluster").agg(F.max_by("group", F.struct("members", "group")).alias("main"))
    outside = materialize(groups.join(largest, "cluster").where(F.col("group") != F.col("main")))
    if outside.isEmpty():
        return links
    parts = outside.groupBy("cluster").agg(F.ceil(F.count("*") / SHARED).cast("int").alias("parts"))
    # Each part of the classes outside the largest group meets each block of all classes.
    part = F.pmod(F.xxhash64("class", F.lit(2)), "parts").cast("int")
    met = groups.join(parts, "cluster").select(
        "class", "cluster", F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p * F.col("n") + home).alias("blocks"))
    visitors = outside.join(parts, "cluster").select(
        "class", "cluster", F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda b: part * F.col("n") + b).alias("blocks"))
    texts = members.where("cut").select("class", "text")
    return links.unionAll(_compare(visitors.unionAll(met).join(texts, "class"), words, percent))


def _compare(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each (cluster, block) of members(class, cluster, blocks, text)."""
    sets = members.select("class", "cluster", "blocks", "text").mapInArrow(
        lambda batches: _member_sets(batches, words), "class bigint, cluster bigint, blocks array<int>, shingles array<bigint>")
    bins = 64 * shuffle_partitions(members.sparkSession)
    return (sets.select("class", "cluster", F.explode("blocks").alias("block"), "shingles")
            .withColumn("bin", F.pmod(F.xxhash64("cluster", "block"), F.lit(bins)))
            .groupBy("bin").applyInArrow(lambda table: _link(table, percent), "a bigint, b bigint"))


def _member_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        expected = batch["class"].to_numpy()
        kept = [(row, found) for row, found, label in _sets(batch["text"], words) if label == expected[row]]
        ends = np.cumsum([0, *(len(found) for _, found in kept)]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *(found for _, found in kept)]).view(np.int64)
        taken = batch.select(["class", "cluster", "blocks"]).take(pa.array([row for row, _ in kept], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            ["class", "cluster", "blocks", "shingles"])
    give_back()


def _link(table: pa.Table, percent: int) -> pa.Table:
    """Each class with the first one of its group, for the groups within each cluster and block."""
    classes = table["class"].to_numpy()
    spot = np.stack([table["cluster"].to_numpy(), table["block"].to_numpy().astype(np.int64)])
    order = np.lexsort((classes, *spot))
    new = np.r_[True, (spot[:, order[1:]] != spot[:, order[:-1]]).any(0)] if len(order) else []
    sets = table["shingles"].combine_chunks()
    sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
    ends, values = sets.offsets.to_numpy(), sets.values.to_numpy()
    links = [np.zeros((0, 2), np.int64)]
    for own in np.split(order, np.flatnonzero(new)[1:]):
        own = own[np.r_[True, classes[own[1:]] != classes[own[:-1]]]] if len(own) else own
        if len(own) > 1:
            first = _groups([values[ends[i] : ends[i + 1]] for i in own], percent)
            linked = first != np.arange(len(own))
            links.append(np.stack([classes[own[linked]], classes[own[first[linked]]]], 1))
    links = np.concatenate(links)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first one that similar sets lead to."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.r_[False, values[1:] != values[:-1]])
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), min(4096, int(column[b - 1]) - low + 1)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    first = np.arange(len(sets))
    while True:
        lower = np.minimum(first, np.where(similar, first, len(sets)).min(1))
        if (lower == first).all():
            return first
        first = lower


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, on two-word shingles at 80 %."""
    return near_duplicate_groups(read(spark, folder, "documents"), words=2)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """docs without the near copies: of each group, the document with the smallest doc_id stays.

    Five-word shingles at 80 %. Of rows that repeat a doc_id one stays. Rows with a
    null doc_id can't be told apart by it and stay.
    """
    kept = materialize(near_duplicate_groups(docs).where("kept").select("doc_id").distinct())
    # The kept ids grow with the corpus, so they are never broadcast; the texts are shuffled for
    # them once, and the window works on the order that this join leaves.
    staying = docs.join(kept.hint("merge"), "doc_id").withColumn(
        "_copy_of_doc_id", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return staying.where("_copy_of_doc_id = 1").select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))

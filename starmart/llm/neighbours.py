"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is joined to a neighbour graph, and the graph is cut
into parts of equal size with few links between them. A small classifier learns the
part of a vector. It puts every vector into one part and sends a query to its most
probable parts, as many as the sample needs for its own neighbours. There, distances
are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import materialize, read

SAMPLE = 2048
LEVELS = 4  # 2 ** LEVELS parts
GRAPH_NEIGHBOURS = 10
RECALL = 0.98
#: Vectors and queries that meet in one task.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 20_000, 2_000


class Router(NamedTuple):
    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(x, axis=1, keepdims=True)
        return (x / np.where(norms > 0, norms, 1)) @ self.weights + self.bias


def _cut(links: np.ndarray, nodes: np.ndarray, levels: int) -> list[np.ndarray]:
    """Halve a graph again and again, each time at the median of its second eigenvector."""
    if levels == 0 or len(nodes) < 2:
        return [nodes]
    own = links[np.ix_(nodes, nodes)]
    root = np.sqrt(own.sum(1) + np.float32(1e-3))
    even = own / root[:, None] / root
    top, v = root / np.linalg.norm(root), np.random.default_rng(levels).standard_normal(len(nodes), np.float32)
    for _ in range(60):
        v -= top * (top @ v)
        v = even @ v + v
        v /= np.linalg.norm(v) + 1e-30
    order = np.argsort(v / root, kind="stable")
    half = len(nodes) // 2
    return _cut(links, nodes[order[:half]], levels - 1) + _cut(links, nodes[order[half:]], levels - 1)


def learn_parts(x: np.ndarray, levels: int = LEVELS) -> Router:
    """Cut the neighbour graph of the sample x and fit the classifier (softmax regression)."""
    x = x.astype(np.float64)
    squares = (x * x).sum(1)
    far = squares[:, None] + squares - 2 * x @ x.T
    np.fill_diagonal(far, np.inf)
    k = min(GRAPH_NEIGHBOURS, len(x) - 1)
    if k < 1:
        return Router(np.zeros((x.shape[1], 1)), np.zeros(1), 1)
    near = np.argpartition(far, k - 1, axis=1)[:, :k]
    del far
    links = np.zeros((len(x), len(x)), np.float32)
    links[np.arange(len(x))[:, None], near] = 1
    parts = _cut(np.maximum(links, links.T), np.arange(len(x)), levels)
    label = np.zeros(len(x), int)
    for i, nodes in enumerate(parts):
        label[nodes] = i
    unit, truth = x / np.sqrt(np.where(squares > 0, squares, 1))[:, None], np.eye(len(parts))[label]
    w, b, speed_w, speed_b = np.zeros((x.shape[1], len(parts))), np.zeros(len(parts)), 0.0, 0.0
    for _ in range(300):
        z = unit @ w + b
        p = np.exp(z - z.max(1, keepdims=True))
        error = p / p.sum(1, keepdims=True) - truth
        speed_w = 0.9 * speed_w - 4.0 * (unit.T @ error / len(x) + 1e-5 * w)
        speed_b = 0.9 * speed_b - 4.0 * error.mean(0)
        w, b = w + speed_w, b + speed_b
    router = Router(w, b, 1)
    scores = router.scores(x)
    place = np.argsort(np.argsort(-scores, axis=1), axis=1)  # of each part in a vector's order
    needed = place[np.arange(len(x))[:, None], scores.argmax(1)[near]]
    return router._replace(probes=int(np.quantile(needed, RECALL, method="higher")) + 1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, levels: int = LEVELS) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors found for each query.

    vectors and queries have the columns vec_id and embedding. score is the
    Euclidean distance in double precision; ties go to the smaller vec_id. A
    query's own vec_id is no candidate. Vectors that are null, zero, of another
    length than most, or hold a null or non-finite component take no part, nor do
    rows with a null vec_id. Queries that repeat a vec_id count once. If its
    parts hold too few vectors, a query goes to further parts until they don't.
    """
    spark = vectors.sparkSession
    vectors, queries = _sound(vectors), _sound(queries).dropDuplicates(["vec_id"])
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = lengths[0]["n"] if lengths else 1
    vectors, queries = (t.where(F.size("embedding") == length) for t in (vectors, queries))
    sample = vectors.select("embedding").orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).collect()
    router = learn_parts(np.array([r["embedding"] for r in sample]).reshape(len(sample), length), levels)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.scores(_matrix(batch["embedding"])).argmax(1) if len(batch) else np.zeros(0, int)
            yield batch.append_column("part", pa.array(part, pa.int32()))

    index = materialize(vectors.mapInArrow(assign, "vec_id bigint, embedding array<double>, part int"))
    held = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    counts = np.array([held.get(p, 0) for p in range(len(router.bias))])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-router.scores(_matrix(batch["embedding"])), axis=1, kind="stable") if len(batch) else np.zeros((0, 1), int)
            enough = (np.cumsum(counts[order], axis=1) <= k).sum(1) + 1
            parts = [row[: max(router.probes, n)].tolist() for row, n in zip(order, enough)]
            yield batch.append_column("parts", pa.array(parts, pa.list_(pa.int32())))

    routed = materialize(queries.mapInArrow(route, "vec_id bigint, embedding array<double>, parts array<int>")
                         .select("vec_id", "embedding", F.explode("parts").alias("part")))
    asked = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}
    # Each block of a part's vectors meets each block of the queries sent there.
    blocks = spark.createDataFrame(
        [(p, -(-int(counts[p]) // VECTORS_PER_BLOCK), -(-n // QUERIES_PER_BLOCK)) for p, n in asked.items() if counts[p]],
        "part int, v int, q int")
    own = lambda n, of: F.pmod(F.xxhash64("vec_id", F.lit(of)), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    vector_side = index.join(F.broadcast(blocks), "part").select(
        "part", own("v", 0).alias("v"), F.explode(every("q")).alias("q"), "vec_id", "embedding", F.lit(False).alias("asks"))
    query_side = routed.join(F.broadcast(blocks), "part").select(
        "part", F.explode(every("v")).alias("v"), own("q", 1).alias("q"), "vec_id", "embedding", F.lit(True).alias("asks"))
    found = vector_side.unionAll(query_side).groupBy("part", "v", "q").applyInArrow(
        lambda table: _rank(table, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _sound(vectors: DataFrame) -> DataFrame:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))


def _rank(table: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors of a block for each query in it."""
    table = table.combine_chunks()
    ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
    x = _matrix(pa.concat_arrays(table["embedding"].chunks))
    order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
    # Of equal vectors the first k + 1 are enough, one of which may be the query itself.
    if len(order):
        equal = pd.Series([row.tobytes() for row in x[order] + 0.0])
        order = order[(equal.groupby(equal).cumcount() <= k).to_numpy()]
    held, held_ids, rows = x[order], ids[order], []
    squares = (held * held).sum(1)
    for at in np.flatnonzero(asks) if len(order) else ():
        rough = squares - 2 * held @ x[at]
        rough[held_ids == ids[at]] = np.inf
        last = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
        # Rounding may swap close vectors, so all that could be among the k are measured again.
        near = np.flatnonzero((rough <= last + 1e-9 * (abs(last) + squares.max() + 1)) & (held_ids != ids[at]))
        score = np.sqrt(((held[near] - x[at]) ** 2).sum(1))
        first = np.lexsort((held_ids[near], score))[:k]
        rows += zip([ids[at]] * len(first), held_ids[near[first]], score[first])
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one (vec_id divisible by 100)."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))

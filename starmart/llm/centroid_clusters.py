"""Clusters of vectors around centroids, with zone maps that rule most centroids out.

Vectors are put in the order of a Hilbert curve, which keeps near ones together, and
cut into blocks. Each block is stored with the smallest and largest value of every
component: a box around its vectors. A centroid whose distance to the box is beyond the
farthest that another one can be from any point in it is nearest to none of the
block's vectors. The block's vectors are compared exactly with the centroids left.

All arithmetic is on whole numbers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.memory import give_back
from starmart.llm.tables import materialize, read, shuffle_partitions

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
SEED = 2
#: Steps of a component's scale to a whole one, and the largest whole number; squared distances then fit 64 bits.
SCALE = 256
LARGEST = 2**27
BLOCK = 256
#: Bits of each component that the curve follows.
BITS = 3

_BLOCKS = "ids array<bigint>, vectors array<int>, low array<int>, high array<int>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """For each row of cell numbers below 2**bits, its place on the Hilbert curve as a row of bytes.

    Works down from the highest bit: where a component's bit is set, the lower bits
    of the first component are inverted, otherwise they are swapped with its own. Then
    the bits become a Gray code, and interleaving them gives the place.
    """
    x = cells.T.astype(np.uint32).copy()
    for bit in range(bits - 1, 0, -1):
        lower = np.uint32((1 << bit) - 1)
        for own in x:
            set_ = (own >> np.uint32(bit)) & np.uint32(1) == 1
            swap = np.where(set_, np.uint32(0), (x[0] ^ own) & lower)
            x[0] ^= np.where(set_, lower, swap)
            own ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flip
    planes = [(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))


def whole_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and the whole-number vector of the rows that have `dimensions` finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.least(F.lit(1e15), F.greatest(F.lit(-1e15), SCALE * x.cast("double")))))).cast("int"))
    return embeddings.where((F.size("embedding") == dimensions) & ~bad).select(F.col("vec_id").cast("bigint"), scaled.alias("vector"))


def zone_map(vectors: DataFrame, corners: np.ndarray) -> DataFrame:
    """Blocks of up to BLOCK vectors that follow each other on the curve, with their boxes, as a written table.

    corners are some of the vectors; their spread sets the cells of the curve's grid.
    """
    width = corners.shape[1]
    low, high = corners.min(0), corners.max(0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch["vector"], width) - low) * (1 << BITS) // np.maximum(high - low + 1, 1)
            keys = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)
            yield batch.append_column("key", pa.array([k.tobytes() for k in keys], pa.binary()))

    def box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["vec_id"].combine_chunks() if isinstance(batch["vec_id"], pa.ChunkedArray) else batch["vec_id"], _matrix(batch["vector"], width)
            starts = np.arange(0, len(rows), BLOCK)
            ends = pa.array(np.r_[starts, len(rows)].astype(np.int32))
            flat = pa.array((np.r_[starts, len(rows)] * width).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(flat, pa.array(rows.reshape(-1))),
                 _lists(np.minimum.reduceat(rows, starts)), _lists(np.maximum.reduceat(rows, starts))], ["ids", "vectors", "low", "high"])
        give_back()

    placed = vectors.mapInArrow(place, "vec_id bigint, vector array<int>, key binary")
    # The second key spreads equal vectors over several partitions.
    mixed = F.xxhash64("vec_id")
    return materialize(placed.repartitionByRange(shuffle_partitions(vectors.sparkSession), "key", mixed)
                       .sortWithinPartitions("key", mixed).select("vec_id", "vector").mapInArrow(box, _BLOCKS))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """[block, centroid]: whether the centroid can be the nearest one of a vector in the block's box."""
    least, most = np.zeros((2, len(low), len(centroids)), np.int64)
    for a, b, c in zip(low.T[:, :, None], high.T[:, :, None], centroids.T[:, None, :]):
        least += np.maximum(np.maximum(a - c, c - b), 0) ** 2
        most += np.maximum(np.abs(a - c), np.abs(b - c)) ** 2
    return least <= most.min(1, keepdims=True)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block: ids, vectors, the number of the nearest centroid and the squared distance to it."""
    width = centroids.shape[1]
    norms = (centroids**2).sum(1)
    near = candidates(*(_matrix(batch[c], width).astype(np.int64) for c in ("low", "high")), centroids)
    for row in range(len(batch)):
        rows = batch["vectors"][row].values.to_numpy().reshape(-1, width).astype(np.int64)
        left = np.flatnonzero(near[row])
        distances = (rows**2).sum(1)[:, None] - 2 * rows @ centroids[left].T + norms[left]
        best = distances.argmin(1)
        yield batch["ids"][row].values, rows, left[best], distances[np.arange(len(rows)), best]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, rows, own, _ in _nearest(batch, centroids):
                np.add.at(sums, own, rows)
                counts += np.bincount(own, minlength=len(centroids))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), _lists(sums[held])], ["cluster", "n", "sums"])
        give_back()

    parts = blocks.mapInArrow(add, "cluster bigint, n bigint, sums array<bigint>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():
        moved[cluster] = [int(s) // n for s in sums]
    return moved


def cluster_vectors(embeddings: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    seed: int = SEED) -> DataFrame:
    """The cluster of every vector of embeddings(vec_id, embedding), by k-means on whole numbers.

    Components are counted in 256ths, rounded down. Vectors that are null, hold a
    null or non-finite component or have another number of components are left out;
    components beyond +-2**19 count as that. The k starting centroids are drawn by a
    hash of seed and vec_id (fewer, if there are fewer vectors). Equal distances go to
    the smaller number, and a centroid without vectors stays where it is. A null
    vec_id counts as an empty one in the draw. Repeated rows count as often as they occur.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256, the digest of the cluster's final centroid.
    """
    vectors = whole_vectors(embeddings, dimensions)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = vectors.orderBy(F.sha2(name, 256), "vector").limit(k).collect()
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centroids = np.array([r["vector"] for r in first], np.int64)
    blocks = zone_map(vectors, centroids)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, own, distances in _nearest(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(own.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"])
        give_back()

    assigned = materialize(blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"))
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row for each of the k centroids.
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings in 40 clusters."""
    return cluster_vectors(read(spark, folder, "embeddings"))

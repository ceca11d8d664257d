"""Finding benchmark items in documents by fingerprints of item-sized windows.

An item and every window of a document with as many words have a SimHash: 64 bits,
each the sign of a vote of the hashed word shingles, weighted by how often they
occur. The more shingles two texts share, the fewer bits differ. The bits are cut
into BLOCKS blocks; of two fingerprints within RADIUS bits, some block differs by at
most RADIUS // BLOCKS bits, so an index of all such block values finds every item
within the radius. The weighted Jaccard similarity then decides, on the shingles
themselves. A window in which too few shingles belong to any item can't reach the
similarity, and gets no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.memory import give_back
from starmart.llm.tables import materialize, read
from starmart.llm.wordhash import distinct, shingles, word_hashes

WORDS = 5
SIMILARITY = 0.8
RADIUS, BLOCKS = 23, 8
#: Items sent to the executors at a time; a larger benchmark takes more passes.
ITEMS_PER_PASS = 20_000

_NEAR = np.array([[bin(a ^ b).count("1") <= RADIUS // BLOCKS for a in range(256)] for b in range(256)])


class Items(NamedTuple):
    """Items of the same number of shingles."""

    ids: np.ndarray
    shingles: np.ndarray  # one row of sorted shingles per item
    prints: np.ndarray  # their fingerprints, as BLOCKS bytes
    index: np.ndarray  # [block, value, item]: the value is within reach of the item's


def _fingerprints(windows: np.ndarray) -> np.ndarray:
    """One row of BLOCKS bytes for each row of shingles; a repeated shingle votes each time."""
    out = np.zeros((len(windows), BLOCKS), np.uint8)
    for at in range(0, len(windows), 1024):
        part = np.ascontiguousarray(windows[at : at + 1024])
        votes = np.zeros((len(part), 64), np.int32)
        for column in part.T:
            votes += np.unpackbits(np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8), axis=1)
        out[at : at + 1024] = np.packbits(2 * votes > part.shape[1], axis=1)
    return out


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted rows; a shingle weighs as often as it occurs."""
    values = np.union1d(a, b)
    in_a, in_b = (np.searchsorted(x, values, "right") - np.searchsorted(x, values, "left") for x in (a, b))
    return np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum()


def index_items(ids: list[int], texts: list[str | None]) -> list[Items]:
    """Items by length; those with fewer than WORDS words are too short to be told from chance."""
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for row, words in word_hashes(pa.array(texts, pa.string())):
        if len(words) >= WORDS:
            found = shingles(words, WORDS)
            by_length.setdefault(len(found), []).append((ids[row], found))
    out = []
    for _, items in sorted(by_length.items()):
        rows = np.stack([found for _, found in items])
        prints = _fingerprints(rows)
        out.append(Items(np.array([i for i, _ in items]), np.sort(rows, 1), prints,
                         np.stack([_NEAR[:, prints[:, b]] for b in range(BLOCKS)])))
    return out


def _matches(text: np.ndarray, held: np.ndarray, items: Items) -> Iterator[tuple[int, int, float]]:
    """(item, first word, similarity) of the windows like an item; held: shingles of any item."""
    length = items.shingles.shape[1]
    width = min(length, len(text))  # a text shorter than the item is one window
    if width < SIMILARITY * length:
        return
    sums = np.r_[0, np.cumsum(held)]
    starts = np.flatnonzero(sums[width:] - sums[:-width] >= SIMILARITY * length)
    if not len(starts):
        return
    windows = np.lib.stride_tricks.sliding_window_view(text, width)
    for at in range(0, len(starts), 4096):
        own = starts[at : at + 4096]
        prints = _fingerprints(windows[own])
        found = np.zeros((len(own), len(items.ids)), bool)
        for b in range(BLOCKS):
            found |= items.index[b, prints[:, b]]
        w, i = np.nonzero(found)
        near = np.bitwise_count(prints[w] ^ items.prints[i]).sum(1) <= RADIUS
        for w, i in zip(w[near], i[near]):
            alike = _similarity(np.sort(windows[own[w]]), items.shingles[i])
            if alike >= SIMILARITY:
                yield int(items.ids[i]), int(own[w]), float(alike)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word and similarity for each item found in a document.

    Searches whole texts for windows of an item's length (a shorter text is one
    window) whose weighted similarity on five-word shingles is 0.8 or more, and returns the best window of each
    document and item, the first one on a tie. Letter case and the kind of white
    space don't matter. Null texts match nothing; rows with a null doc_id are
    searched, too. Items that are null or shorter than five words aren't searched
    for. Rows that repeat a doc_id count as one document.
    """
    spark = documents.sparkSession
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    numbered = benchmark.where("text IS NOT NULL").select(
        "item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1))).alias("pass"))
    found = spark.createDataFrame([], "doc_id bigint, item_id bigint, first_word bigint, similarity double")
    for k in range(passes):
        rows = numbered.where(F.col("pass") == k).dropDuplicates().collect()
        items = index_items([r["item_id"] for r in rows], [r["text"] for r in rows])
        found = found.unionAll(documents.select("doc_id", "text").mapInArrow(
            lambda batches, items=items: _search(batches, items), found.schema))
    best = F.max_by(F.struct("first_word", "similarity"), F.struct("similarity", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _search(batches: Iterator[pa.RecordBatch], items: list[Items]) -> Iterator[pa.RecordBatch]:
    known = distinct(np.concatenate([np.zeros(0, np.uint64), *(i.shingles.reshape(-1) for i in items)]))
    # Most shingles belong to no item, which one look at a table of short hashes tells.
    table = np.zeros(1 << 22, bool)
    table[known >> np.uint64(42)] = True
    least = min((SIMILARITY * i.shingles.shape[1] for i in items), default=0)
    for batch in batches:
        out = []
        for row, words in word_hashes(batch["text"]) if items else ():
            if len(words) < WORDS:
                continue
            text = shingles(words, WORDS)
            held = table[text >> np.uint64(42)]
            if np.count_nonzero(held) >= least:
                held[held] = np.isin(text[held], known)
                out += [(row, *m) for length in items for m in _matches(text, held, length)]
        rows, ids, firsts, alike = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(firsts, pa.int64()), pa.array(alike, pa.float64())],
            ["doc_id", "item_id", "first_word", "similarity"])
    give_back()


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """docs without those that hold a benchmark item. Rows with a null doc_id stay."""
    leaks = materialize(benchmark_matches(docs.where("doc_id IS NOT NULL"), read(spark, folder, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)

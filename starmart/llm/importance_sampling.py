"""Drawing the documents that look most like a target set of texts.

Every text is a bag of hashed features, the runs of one to three words. A bucket
gains weight where the target holds it more often than the corpus does. A document's
weight is the sum over its features, and adding Gumbel noise to it turns "take the
highest scores" into a draw without replacement in proportion to the likelihood ratio.

The texts of a batch are joined with a separator, so that one search finds the words
of all of them. Runs that would cross from one text to the next are masked by the
texts' offsets. Only the counts of the buckets ever reach the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.memory import give_back
from starmart.llm.tables import materialize, read
from starmart.operators.sequence import row_numbers

LONGEST_RUN = 3
BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
#: Texts joined at a time, and distinct words that a task remembers before it starts anew.
TEXTS_AT_ONCE = 256
REMEMBERED = 500_000

#: In UTF-8, every byte from 0x80 on belongs to a character beyond ASCII, which all count as letters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = np.dtype([("start", np.int64), ("alone", np.uint32), ("after_space", np.uint32), ("length", np.int64)])


class _Checksums(dict):
    """word -> (its crc32, the crc32 of a space and the word, the length of these two together)"""

    def __missing__(self, word: bytes) -> tuple[int, int, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1
        return found


def _shift_tables() -> np.ndarray:
    """[i, k, b]: what byte k of a checksum, if it is b, becomes once 2**i more zero bytes follow."""
    # A checksum is linear in its bits, so each byte can be looked up on its own.
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    start = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(start >> np.uint32(8)) ^ one[start & np.uint32(255)]]
    while len(tables) < 40:
        tables.append(_shifted(tables[-1], tables[-1]))
    return np.stack(tables)


def _shifted(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][sums & np.uint32(255)] ^ table[1][(sums >> np.uint32(8)) & np.uint32(255)]
            ^ table[2][(sums >> np.uint32(16)) & np.uint32(255)] ^ table[3][sums >> np.uint32(24)])


_SHIFT = _shift_tables()


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """crc32 of two strings together, from that of each and the second one's length."""
    out = first.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        own = np.flatnonzero((lengths >> bit) & 1)
        out[own] = _shifted(out[own], _SHIFT[bit])
    return out ^ second


def _features(texts: pa.Array, buckets: int, known: _Checksums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, then the text and the bucket of every feature."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
    joined = b"\n".join(parts).lower()
    words = np.fromiter(((m.start(), *known[m.group()]) for m in _WORD.finditer(joined)), _FOUND)
    owner = np.searchsorted(offsets, words["start"], "right") - 1
    sums, owners, hashed = words["alone"], [owner], [words["alone"]]
    for run in range(1, LONGEST_RUN):
        sums = joined_checksums(sums[:-1], words["after_space"][run:], words["length"][run:])
        inside = owner[run:] == owner[: len(owner) - run]
        owners.append(owner[run:][inside])
        hashed.append(sums[inside])
    return np.bincount(owner, minlength=len(parts)), np.concatenate(owners), np.concatenate(hashed) % np.uint32(buckets)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts(text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(buckets, np.int64), _Checksums()
        for piece in _pieces(batches):
            total += np.bincount(_features(piece["text"], buckets, known)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])
        give_back()

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log likelihood ratio of each bucket, every bucket counted once more than it occurs."""
    size = len(corpus)
    up, down = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * up / ((s + 1.0) * down))) for s, t in zip(corpus, target)], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score, rank and n_words of every row of documents(doc_id, text).

    Draws `percent` hundredths of the documents with `least_words` words or more,
    those with the highest scores; rank numbers them from 1, and is null for all
    others. Equal scores go to the smaller doc_id, a null doc_id last. The noise
    depends on seed and doc_id only, so reruns agree, and rows that repeat a doc_id
    share it; a null doc_id counts as an empty one there. Null and empty texts have
    no features and the weight 0. With an empty target every weight follows from
    the corpus alone.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Checksums()
        for piece in _pieces(batches):
            words, owner, bucket = _features(piece["text"], buckets, known)
            weight = np.zeros(len(piece), np.int64)
            np.add.at(weight, owner, gains[bucket])
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(words), pa.array(np.bincount(owner, minlength=len(piece))), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])
        give_back()

    weighed = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    long_enough = F.col("n_words") >= least_words
    keys = [F.when(long_enough, 0).otherwise(1), -F.col("score"), F.coalesce("doc_id", F.lit(2**63 - 1)), F.col("weight"), F.col("n_features")]
    # Numbering reads its input twice, so the scores are written first.
    placed = row_numbers(materialize(scored), keys, "place")
    # Counted on the numbered rows, which are written; the longer documents come first.
    drawn = percent * placed.where(long_enough).count() // 100
    rank = F.when(long_enough & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the twentieth drawn that is most like the benchmark's texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

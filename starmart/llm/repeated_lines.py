"""Deleting passages that an earlier document, or an earlier place, already holds.

A passage is a run of whole lines with at least PASSAGE_WORDS words. Its windows are
the shortest passages that start or end at a line.

1.  Winnowing: of each window, the line with the smallest hash is a fingerprint. Equal
    windows have equal fingerprints, so a repeated passage holds one that occurs at
    two or more places. Neighbouring windows mostly share theirs.
2.  Only windows around such a fingerprint are looked up, each by its own hash. So
    each meets its own first place, whatever else shares lines with it.
3.  A match extends both ways as long as the next window has an earlier place too.
    Every line of a passage lies in one of its windows, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import materialize, read
from starmart.llm.wordhash import line_hashes, mix

PASSAGE_WORDS = 50
DOC = "doc struct<id: bigint, mark: bigint>"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Windows(NamedTuple):
    """The windows of a text, ordered by fingerprint."""

    fingerprints: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray  # exclusive


def _windows(lines: np.ndarray, words: np.ndarray, passage: int) -> Windows | None:
    """The shortest passages from and up to each line; None if the text has none."""
    sums = np.r_[0, np.cumsum(words)]
    if sums[-1] < passage:
        return None
    starts, ends = np.flatnonzero(sums + passage <= sums[-1]), np.flatnonzero(sums >= passage)
    onward, back = np.searchsorted(sums, sums[starts] + passage), np.searchsorted(sums, sums[ends] - passage, "right") - 1
    size = len(sums)
    starts, ends = np.divmod(np.unique(np.r_[starts * size + onward, back * size + ends]), size)
    powers, inverse = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(lines), base, np.uint64)]) for base in (_BASE, _BASE_INVERSE))
    total = np.r_[np.uint64(0), np.cumsum(mix(lines) * powers[:-1])]
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    # Lines without words are no fingerprints; without them no window has more lines than words.
    filled = np.r_[0, np.cumsum(words > 0)]
    bounds = np.stack([filled[starts], filled[ends]], 1).reshape(-1)
    lowest = np.minimum.reduceat(np.r_[lines[words > 0], np.uint64(2**64 - 1)], bounds)[::2]
    order = np.argsort(lowest, kind="stable")
    return Windows(lowest[order], hashes[order], starts[order], ends[order])


def _fingerprint(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """A row for each fingerprint of each document, with how often the line stands there and its windows."""
    for batch in batches:
        marks, rows, times, sizes, held = [], [], [], [], []
        for row, lines, words in line_hashes(batch["text"]):
            found = _windows(lines, words, passage)
            if found is None:
                continue
            own, counts = np.unique(found.fingerprints, return_counts=True)
            ordered = np.sort(lines)
            marks.append(own)
            rows.append(np.full(len(own), row))
            times.append(np.searchsorted(ordered, own, "right") - np.searchsorted(ordered, own))
            sizes.append(counts)
            held.append(found)
        if held:
            ends = np.cumsum(np.r_[0, np.concatenate(sizes)]).astype(np.int32)
            windows = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([h.hashes for h in held]).view(np.int64)),
                 *(pa.array(np.concatenate([h[k] for h in held]).astype(np.int32)) for k in (2, 3))], ["window", "first", "last"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(marks).view(np.int64)), batch["doc"].take(pa.array(np.concatenate(rows))),
                 pa.array(np.concatenate(times).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), windows)],
                ["fingerprint", "doc", "times", "windows"])


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each document in order, those that touch or overlap made one."""
    for batch in batches:
        joined = []
        for runs in batch["runs"]:
            first, last = (runs.values.field(k).to_numpy() for k in (0, 1))
            order = np.argsort(first)
            first, last = first[order], np.maximum.accumulate(last[order])
            new = np.flatnonzero(np.r_[True, first[1:] > last[:-1]])
            joined.append((first[new], last[np.r_[new[1:] - 1, len(last) - 1]]))
        ends = np.cumsum([0, *(len(first) for first, _ in joined)]).astype(np.int32)
        firsts, lasts = (np.concatenate([np.zeros(0, np.int32), *(j[k] for j in joined)]) for k in (0, 1))
        runs = pa.StructArray.from_arrays([pa.array(firsts), pa.array(lasts)], ["first", "last"])
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.ListArray.from_arrays(pa.array(ends), runs)], ["doc", "runs"])


def delete_repeats(documents: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """doc_id, n_lines, n_deleted and the remaining text of every row of documents(doc_id, text).

    Documents count as earlier by doc_id, null last, then by a hash of their text;
    rows equal in both are one document, and each is returned. The first copy of a
    passage always stays. Lines must be equal to the byte. A null text stays null.
    """
    doc = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("mark"))
    texts = documents.select("doc_id", "text", doc.alias("doc"))
    marks = materialize(texts.select("doc", "text").mapInArrow(
        lambda batches: _fingerprint(batches, passage),
        f"fingerprint bigint, {DOC}, times bigint, windows array<struct<window: bigint, first: int, last: int>>"))
    # Written, so that the planner knows the size before it picks the join.
    repeated = materialize(marks.groupBy("fingerprint").agg(F.sum("times").alias("times")).where("times > 1").select("fingerprint"))
    windows = materialize(marks.join(repeated, "fingerprint", "left_semi").select("doc", F.inline("windows")))
    place = F.struct("doc", "first")
    origins = windows.groupBy("window").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = windows.join(origins, "window").where(place != F.col("origin"))
    deleted = repeats.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs")).mapInArrow(
        _join_runs, f"{DOC}, runs array<struct<first: int, last: int>>")
    # Joined by sorting at every size; the deleted runs grow with the corpus.
    found = texts.join(materialize(deleted).hint("merge"), "doc", "left").withColumn("all", F.split("text", "\n", -1))
    stays = lambda _, i: ~F.exists("runs", lambda r: (r["first"] <= i) & (i < r["last"]))
    found = found.withColumn("left", F.when(F.col("runs").isNull(), F.col("all")).otherwise(F.filter("all", stays)))
    n, left = (F.coalesce(F.size(c), F.lit(0)).cast("bigint") for c in ("all", "left"))
    return found.select("doc_id", n.alias("n_lines"), (n - left).alias("n_deleted"), F.array_join("left", "\n").alias("text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return delete_repeats(read(spark, folder, "documents"))

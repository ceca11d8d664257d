"""Deleting every byte that lies in a string an earlier place already holds.

Works like a suffix array built by prefix-free parsing, cut off at LENGTH bytes,
which is all that equality of LENGTH-byte strings needs:

1.  A rolling hash over TRIGGER bytes picks triggers: of the triggers within any
    LENGTH bytes, the one with the smallest hash. The starts of all strings with the
    same trigger follow each other, and the bytes that these strings cover make a
    phrase. Equal strings have equal triggers, wherever they stand.
2.  Equal phrases hold the same strings, so only the first one enters the dictionary;
    the strings of its copies are repeats. This alone settles most of a repetitive
    corpus.
3.  Different phrases with the same trigger can still share strings. Their parts
    before the trigger are sorted backwards (the dictionary's suffixes), their parts
    from it on forwards (how the parse goes on). Neighbours in both orders that agree
    far enough hold the same string, and the first place of each stays.

Phrases travel as hashes; only those that step 3 compares are read as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.memory import give_back
from starmart.llm.tables import materialize, read, shuffle_partitions
from starmart.llm.wordhash import byte_hashes, text_bytes

LENGTH = 100
TRIGGER = 32
#: Strings that can have the same trigger.
STARTS = LENGTH - TRIGGER + 1
#: Phrases with the same trigger that one task sorts; beyond this their strings are grouped by hash.
TOGETHER = 4096
GROUP_BYTES = 1 << 17

# A place packs the phrase's first byte in its document, 16 bits that tell apart texts with the
# same doc_id, whether it is known to be a repeat, its number of strings, and the trigger's offset.
_START, _MARK, _KNOWN, _COUNT = 31, 15, 14, 7
_SPOT = "id bigint, mark int, first int, last int"


def _phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Triggers' hashes, phrases' hashes, first starts, last starts and trigger positions of texts in data."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    hashed = byte_hashes(data)
    at = np.arange(len(data) - TRIGGER + 1)
    triggers = hashed(at, at + TRIGGER)
    # The upper half decides, the position breaks ties. Each step doubles the width of the minimum.
    least, width = (triggers >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), 1
    while width < STARTS:
        step = min(width, STARTS - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    chosen = (least & np.uint64(2**32 - 1)).astype(np.int64)
    starts = np.flatnonzero(at[: len(chosen)] + LENGTH <= np.repeat(ends[1:], np.diff(ends))[: len(chosen)])
    chosen = chosen[starts]
    new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]][: len(chosen)])
    first, last, chosen = starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1][: len(new)]], chosen[new]
    shape = (last - first) * STARTS + chosen - first
    return triggers[chosen], hashed(first, last + LENGTH) + shape.astype(np.uint64), first, last, chosen


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each phrase. Copies within the batch are marked, and spread over all tasks."""
    for batch in batches:
        ids, marks = batch["id"].to_numpy(), batch["mark"].to_numpy().astype(np.int64)
        parts = []
        for row, _, data, ends in text_bytes(batch["text"], GROUP_BYTES):
            trigger, phrase, first, last, chosen = _phrases(data, ends)
            text = np.searchsorted(ends, first, "right") - 1
            place = ((first - ends[text]) << _START) | (marks[row + text] << _MARK) | ((last - first + 1) << _COUNT) | (chosen - first)
            parts.append((trigger.view(np.int64), phrase.view(np.int64), ids[row + text], place))
        trigger, phrase, own, place = (np.concatenate([np.zeros(0, np.int64), *p]) for p in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
        order = np.lexsort((place, own, phrase))
        phrase, own, place, trigger = phrase[order], own[order], place[order], trigger[order]
        lead = np.maximum.accumulate(np.where(np.r_[True, phrase[1:] != phrase[:-1]][: len(phrase)], np.arange(len(phrase)), 0))
        known = (own != own[lead]) | (place != place[lead])
        trigger = np.where(known, phrase ^ (own * 0x9E3779B1) ^ place, trigger)
        yield pa.RecordBatch.from_arrays(
            [pa.array(trigger), pa.array(phrase), pa.array(own), pa.array(place | known.astype(np.int64) << _KNOWN)],
            ["trigger", "phrase", "id", "place"])
    give_back()


def _dictionary(texts: DataFrame) -> DataFrame:
    """The phrases that repeat an earlier one, and the first ones whose trigger others share."""
    phrases = texts.select("id", "mark", "text").mapInArrow(_parse, "trigger bigint, phrase bigint, id bigint, place bigint")
    phrases = phrases.repartition(shuffle_partitions(texts.sparkSession), "trigger")
    place, same = F.struct("id", "place"), Window.partitionBy("trigger")
    known = F.col("place").bitwiseAND(1 << _KNOWN) != 0
    ranked = phrases.select(
        "trigger", "id", "place", (known | (place != F.min(place).over(Window.partitionBy("trigger", "phrase")))).alias("repeat"),
        (F.min("phrase").over(same) != F.max("phrase").over(same)).alias("shared"), F.count("*").over(same).alias("n"))
    bits = lambda at, n: F.shiftright("place", at).bitwiseAND((1 << n) - 1).cast("int")
    first = F.shiftright("place", _START).cast("int")
    return materialize(ranked.where("repeat OR shared").select(
        "id", bits(_MARK, 16).alias("mark"), "trigger", "repeat", (F.col("n") > TOGETHER).alias("crowded"),
        first.alias("first"), (first + bits(_COUNT, 7) - 1).alias("last"), bits(0, 7).alias("offset")))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each phrase listed beside its document."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for row in range(len(batch)):
            text, listed = texts[row].as_buffer(), batch["phrases"][row].values
            first, last = (listed.field(c).to_numpy() for c in ("first", "last"))
            pieces = [text.slice(a, b + LENGTH - a).to_pybytes() for a, b in zip(first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), batch[c][row].as_py()), t) for c, t in (("id", pa.int64()), ("mark", pa.int32()))]
                + [listed.field(c) for c in ("trigger", "crowded", "first", "last", "offset")] + [pa.array(pieces, pa.binary())],
                ["id", "mark", "trigger", "crowded", "first", "last", "offset", "piece"])
    give_back()


def _runs(table: pa.Table, later: np.ndarray) -> pa.Table:
    """The runs of marked starts; later[i, j]: start j of phrase i."""
    edges = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    first = table["first"].to_numpy()[row]
    return pa.table({"id": table["id"].to_numpy()[row], "mark": table["mark"].to_numpy()[row],
                     "first": (first + begin).astype(np.int32), "last": (first + end - 1).astype(np.int32)})


def _agree(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of equal-length byte rows, and how many first bytes each has in common with the one before."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0], kind="stable")
    differ = rows[order[1:]] != rows[order[:-1]]
    return order, np.r_[0, np.where(differ.any(1), differ.argmax(1), rows.shape[1])].astype(np.int64)


def _shared_strings(table: pa.Table) -> pa.Table:
    """The strings of these phrases that an earlier phrase here holds too."""
    table = table.sort_by([("id", "ascending"), ("first", "ascending"), ("mark", "ascending")])
    id_, first, mark, offset, last = (table[c].to_numpy().astype(np.int64) for c in ("id", "first", "mark", "offset", "last"))
    n, before = len(id_), np.zeros((len(id_), STARTS), np.uint8)
    after = np.zeros((n, LENGTH), np.uint8)
    for i, (piece, cut) in enumerate(zip(table["piece"].to_pylist(), offset.tolist())):
        piece = np.frombuffer(piece, np.uint8)
        before[i, :cut] = piece[:cut][::-1]
        after[i, : len(piece) - cut] = piece[cut:]
    (order_before, agree_before), (order_after, agree_after) = _agree(before), _agree(after)
    later, class_before, class_after = np.zeros((n, STARTS), bool), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for back in range(STARTS):
        # The strings that start `back` bytes before the trigger.
        own = np.flatnonzero((offset >= back) & (offset - back <= last - first))
        class_before[order_before] = np.cumsum(agree_before < back)
        class_after[order_after] = np.cumsum(agree_after < LENGTH - back)
        _, lead, group = np.unique(class_before[own] * (n + 1) + class_after[own], return_index=True, return_inverse=True)
        lead = own[lead[group]]
        repeat = own[(id_[own] != id_[lead]) | (first[own] + offset[own] != first[lead] + offset[lead]) | (mark[own] != mark[lead])]
        later[repeat, offset[repeat] - back] = True
    return _runs(table, later)


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, ends in text_bytes(batch["piece"], GROUP_BYTES):
            strings = np.diff(ends) - LENGTH + 1
            piece = np.repeat(np.arange(len(strings)), strings)
            inner = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
            at, held = ends[piece] + inner, pa.array(row + piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(byte_hashes(data)(at, at + LENGTH).view(np.int64)), batch["id"].take(held), batch["mark"].take(held),
                 pa.array((batch["first"].to_numpy()[row + piece] + inner).astype(np.int32))], ["string", "id", "mark", "first"])
    give_back()


def _crowded_strings(pieces: DataFrame) -> DataFrame:
    """As _shared_strings for phrases whose trigger very many share: no task needs all of them."""
    strings = pieces.select("id", "mark", "first", "piece").mapInArrow(_string_hashes, "string bigint, id bigint, mark int, first int")
    place = F.struct("id", "first", "mark")
    origins = strings.groupBy("string").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.join(origins, "string").where(place != F.col("origin")).select("id", "mark", "first", F.col("first").alias("last"))


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of its runs of repeated strings."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        sizes, removed, spans, kept = [], [], [], []
        for row in range(len(batch)):
            text = texts[row].as_buffer().to_pybytes() if texts[row].is_valid else b""
            gone, n, parts, at = 0, 0, [], 0
            if batch["runs"][row].is_valid:
                first, last = (batch["runs"][row].values.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
                order = np.argsort(first)
                first, end = first[order], np.maximum.accumulate(last[order] + LENGTH)
                new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
                for a, b in zip(first[new].tolist(), end[np.r_[new[1:] - 1, len(end) - 1]].tolist()):
                    parts.append(text[at:a])
                    gone, n, at = gone + b - a, n + 1, b
            sizes.append(len(text))
            removed.append(gone)
            spans.append(n)
            kept.append(b"".join([*parts, text[at:]]) if n else text)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    give_back()


def delete_repeated_strings(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every row of documents(doc_id, text).

    Removes each byte of a text covered by a string of LENGTH bytes that also starts
    at an earlier place: in a document with a smaller doc_id, or earlier in the same
    one. Strings are judged on the texts as given and never reach across documents.
    n_spans counts the removed runs. Null texts count as empty. Documents without a
    doc_id come last, in the order of a hash of their text. Rows equal in both columns
    are one document and return equal rows. Of different texts with the same doc_id,
    the one in which a string starts sooner counts as earlier.
    """
    mark = F.xxhash64("text").bitwiseAND((1 << 16) - 1).cast("int")
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62))
    texts = documents.select("doc_id", key.alias("id"), mark.alias("mark"), "text")
    found = _dictionary(texts)
    # All joins below read this one shuffle of the texts. Its columns must not be cast ones: the
    # planner keeps the cast's alias in some copies of the plan only, which then differ.
    placed = texts.repartition(shuffle_partitions(documents.sparkSession), "id", "mark")
    open_ = found.where("NOT repeat").groupBy("id", "mark").agg(
        F.collect_set(F.struct("trigger", "crowded", "first", "last", "offset")).alias("phrases"))
    pieces = placed.hint("merge").join(open_, ["id", "mark"]).select("doc_id", "id", "mark", "text", "phrases").mapInArrow(
        _cut_out, "id bigint, mark int, trigger bigint, crowded boolean, first int, last int, offset int, piece binary")
    bins = F.pmod(F.xxhash64("trigger"), F.lit(4 * shuffle_partitions(documents.sparkSession)))
    shared = pieces.where("NOT crowded").withColumn("bin", bins).groupBy("bin").applyInArrow(_shared_strings, _SPOT)
    runs = found.where("repeat").select("id", "mark", "first", "last").unionAll(shared)
    if not found.where("crowded AND NOT repeat").isEmpty():
        runs = runs.unionAll(_crowded_strings(pieces.where("crowded")))
    runs = runs.groupBy("id", "mark").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return placed.hint("merge").join(runs, ["id", "mark"], "left").select(
        F.col("doc_id").cast("bigint"), "id", "mark", "text", "runs").mapInArrow(
        _without_runs, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents, as a digest."""
    left = delete_repeated_strings(read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

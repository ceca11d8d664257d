"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are encoded in ascending doc_id order, each closed by an end id, and
packed without gaps. Ids take two bytes each if the vocabulary allows. A file holds record batches with two fixed-size-list columns:
`ids`, and `mask`, which is false for the padding of a file's last sequence. Every
sequence has the same length, so sequence k lies at a known place of a
memory-mapped file and is read without copying. Beside each file,
`<name>.documents` lists where its documents start.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.memory import give_back
from starmart.llm.tables import materialize, shuffle_partitions
from starmart.llm.wordhash import text_bytes, unit_hashes
from starmart.sources.tables import checkpoint_dir

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 0
#: Texts are encoded in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
#: Words given to the tokenizer at a time; its answers take far more memory than their ids.
WORDS_AT_ONCE = 4096
#: Encoded words that a worker remembers; beyond this it starts anew.
REMEMBERED = 1_000_000

_ENCODERS: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    A byte-level BPE tokenizer splits a text into words before it merges bytes,
    and a single white-space byte between two others always starts a new one, so
    the ids of a text are those of its words in order. Special tokens hold no white
    space, so each lies within one word and gets its own id there.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids, self.used = np.zeros(1, np.int64), np.zeros(1 << 20, np.uint32), 0

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode the words, whose hashes are sorted and new."""
        lengths, parts = [], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[at : at + WORDS_AT_ONCE], add_special_tokens=False)]
            lengths += map(len, found)
            parts.append(np.array([i for x in found for i in x], np.uint32))
        ends = self.used + np.cumsum(lengths)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : ends[-1]] = np.concatenate(parts)
        at = np.searchsorted(self.known, hashes)
        self.place = np.insert(self.place, at, np.arange(len(hashes)) + len(self.known))
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.concatenate([self.starts, ends])
        self.used = int(ends[-1])

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in data, and where each text's ids end; ends: of the texts in bytes."""
        if len(self.known) > REMEMBERED:
            self.forget()
        begin, hashes = unit_hashes(data, ends)
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(len(ends) - 1, np.int64)
        distinct, first = np.unique(hashes, return_index=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = np.ones(len(distinct), bool) if not len(self.known) else self.known[at] != distinct
        if new.any():
            close, raw = np.r_[begin[1:], len(data)], data.tobytes()
            self.learn(distinct[new], [raw[begin[i] : close[i]].decode("utf-8", "replace") for i in first[new]])
        place = self.place[np.searchsorted(self.known, hashes)]
        start, lengths = self.starts[place], self.starts[place + 1] - self.starts[place]
        total = np.cumsum(lengths)
        ids = self.ids[np.arange(total[-1]) + np.repeat(start - (total - lengths), lengths)]
        return ids, np.r_[0, total][np.searchsorted(begin, ends[1:])]


def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each worker process, which later tasks use again."""
    key = hash(tokenizer)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer)
    return _ENCODERS[key]


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    """Any file system that pyarrow knows; a path without a scheme is local."""
    return pa.fs.FileSystem.from_uri(path) if ":/" in path else (pa.fs.LocalFileSystem(), path)


def _schema(ids: pa.DataType) -> pa.Schema:
    return pa.schema({"ids": pa.list_(pa.field("item", ids), SEQUENCE), "mask": pa.list_(pa.field("item", pa.bool_()), SEQUENCE)})


def _batch(ids: np.ndarray, real: int, schema: pa.Schema) -> pa.RecordBatch:
    mask = pa.array(np.arange(len(ids)) < real)
    kind = schema.field("ids").type.value_type.to_pandas_dtype()
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(ids.astype(kind)), type=schema.field("ids").type),
         pa.FixedSizeListArray.from_arrays(mask, type=schema.field("mask").type)], schema=schema)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode documents(doc_id, text) into files under folder and return their list.

    tokenizer is the tokenizer's JSON text, which goes to the executors with the
    code. Null and empty texts hold the end id only; null doc_ids come first,
    and rows that repeat a doc_id follow each other. Returns one row per file:
    path, part (files in this order hold ascending doc_ids), documents and
    tokens. A repeated task writes new files and only listed files count, so a
    lost executor leaves nothing half done in the list.
    """
    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange(shuffle_partitions(spark), "doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        schema = _schema(pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32())
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        files, name = _open(path)
        files.create_dir(name.rpartition("/")[0], recursive=True)
        per_batch, rest, tokens, count = SEQUENCE * SEQUENCES_PER_BATCH, np.zeros(0, np.uint32), 0, 0
        listed = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
        with (files.open_output_stream(name) as out, pa.ipc.new_file(out, schema) as sequences,
              files.open_output_stream(f"{name}.documents") as index, pa.ipc.new_file(index, listed) as places):
            for batch in batches:
                for row, rows, data, ends in text_bytes(batch["text"], PIECE_BYTES):
                    ids, last = encoder.encode(data, ends)
                    ids = np.insert(ids, last, np.uint32(end_id))
                    stops = last + np.arange(1, rows + 1)
                    starts = np.r_[0, stops[:-1]]
                    places.write_batch(pa.RecordBatch.from_arrays(
                        [batch["doc_id"].slice(row, rows), pa.array(starts + tokens), pa.array(stops - starts)], schema=listed))
                    tokens, count, rest = tokens + len(ids), count + rows, np.concatenate([rest, ids])
                    whole = len(rest) // per_batch * per_batch
                    for at in range(0, whole, per_batch):
                        sequences.write_batch(_batch(rest[at : at + per_batch], per_batch, schema))
                    rest = rest[whole:]
            if len(rest):
                padded = np.concatenate([rest, np.zeros(-len(rest) % SEQUENCE, np.uint32)])
                sequences.write_batch(_batch(padded, len(rest), schema))
        yield pa.RecordBatch.from_pydict({"path": [path], "part": [part], "documents": [count], "tokens": [tokens]})
        give_back()

    return materialize(ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        write, "path string, part bigint, documents bigint, tokens bigint"))


def read_documents(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from the listed files.

    start counts the ids of all documents before it; ids_crc32 is the checksum of
    its ids as little-endian 32-bit integers, the end id included.
    """
    import zlib

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in ((p, b) for batch in batches for p, b in zip(*(c.to_pylist() for c in batch.columns))):
            store, name = _open(path)
            opened = (lambda n: pa.memory_map(n)) if isinstance(store, pa.fs.LocalFileSystem) else store.open_input_file
            with opened(name) as source, opened(f"{name}.documents") as index:
                sequences, places = pa.ipc.open_file(source), pa.ipc.open_file(index)
                held, ids = -1, np.zeros(0, np.uint32)
                for k in range(places.num_record_batches):
                    place = places.get_batch(k)
                    sums = np.zeros(len(place), np.int64)
                    for i, (at, n) in enumerate(zip(place["start"].to_numpy(), place["n_tokens"].to_numpy())):
                        crc, stop = 0, at + n
                        while at < stop:
                            block, inner = divmod(int(at), SEQUENCE * SEQUENCES_PER_BATCH)
                            if block != held:
                                held, ids = block, sequences.get_batch(block)["ids"].values.to_numpy().astype(np.uint32)
                            part = ids[inner : inner + int(stop - at)]
                            crc, at = zlib.crc32(part, crc), at + len(part)
                        sums[i] = crc
                    yield pa.RecordBatch.from_arrays(
                        [place["doc_id"], pa.array(place["start"].to_numpy() + before), place["n_tokens"], pa.array(sums)],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(shuffle_partitions(files.sparkSession), "path").mapInArrow(
        check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files of docs to a new shared folder and return what they hold per document.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    return read_documents(write_token_files(docs, tokenizer, f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token files hold each document, and a checksum of its ids."""
    return tokenize_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)

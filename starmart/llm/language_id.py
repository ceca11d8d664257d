"""Language identification with a string kernel.

Two texts are alike as far as they hold the same n-grams, whatever their number:
the kernel counts the n-grams of one to four bytes (hashed to SLOTS places) present
in both, over the square root of the product of their numbers. The texts are
compared with LANDMARKS landmark texts (Nystroem approximation), and ridge
regression learns one score per language against the rest. Since the kernel is a
product of presence vectors, the landmarks and the learned weights combine to one
matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.memory import give_back
from starmart.llm.tables import read

SLOTS = 1 << 14
LANDMARKS = 256
#: Training texts for each language, and for all languages together. The driver gathers
#: their presence vectors, of SLOTS bits each. With many languages each has fewer texts.
TEXTS_PER_LANGUAGE = 300
TEXTS = 30_000
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # SLOTS x languages


def _presence(texts: list[str | None]) -> np.ndarray:
    """One row per text: 1 at the places of the n-grams that it holds."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(out, texts):
        data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
        for at in range(0, len(data), 1 << 16):
            part = data[at : at + (1 << 16) + 3].astype(np.uint32)
            gram = part
            for n in range(1, 5):
                row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
                gram = (gram[:-1] << np.uint32(8)) | part[n:] if len(gram) else gram
    return out


def _normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def _unpacked(rows: list[bytes]) -> np.ndarray:
    return _normed(np.unpackbits(np.frombuffer(b"".join(rows), np.uint8)).reshape(len(rows), SLOTS).astype(np.float32))


def _packed(texts: pd.Series) -> pd.Series:
    return pd.Series([np.packbits(_presence([t])[0] > 0).tobytes() for t in texts])


def train(documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, ridge: float = 1e-2) -> LanguageModel:
    """Fit on up to `per_language` texts of each language in documents(text, lang).

    The texts are those with the smallest hashes, each taken once however often it
    occurs; beyond TEXTS in all, each language has an equal share of these, and one
    text at least. Rows with a null text or lang teach nothing.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    known = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).orderBy("lang").collect()
    per_language = max(1, min(per_language, TEXTS // max(len(known), 1)))
    packed = F.pandas_udf(_packed, "binary")
    # Keep a few more than needed by their hash, then the first of them.
    shares = documents.sparkSession.createDataFrame(
        [(r["lang"], min(1.0, 2 * (per_language + 20) / r["n"])) for r in known], "lang string, share double")
    mark = F.xxhash64("text")
    # The shares are one small row for each language, so they can go to every task.
    few = (labelled.join(F.broadcast(shares), "lang").where(F.pmod(mark, F.lit(1 << 30)) < F.col("share") * (1 << 30)).withColumn("mark", mark)
           .groupBy("lang", "mark").agg(F.any_value("text").alias("text")))
    rows = few.select("lang", "mark", packed("text").alias("presence")).orderBy("mark").collect()
    taken: dict[str, list[bytes]] = {r["lang"]: [] for r in known}
    for r in rows:
        if len(taken[r["lang"]]) < per_language:
            taken[r["lang"]].append(r["presence"])
    languages = sorted(k for k, v in taken.items() if v)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    texts = [p for k in languages for p in taken[k]]
    label = np.repeat(np.arange(len(languages)), [len(taken[k]) for k in languages])
    marks = _unpacked([texts[i] for i in np.random.default_rng(0).permutation(len(texts))[:LANDMARKS]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    to_features = vectors[:, good] / np.sqrt(values[good])
    alike = [_unpacked(texts[at : at + 512]) @ marks.T for at in range(0, len(texts), 512)]
    features = np.concatenate(alike) @ to_features
    sums = np.zeros((len(languages), features.shape[1]))
    np.add.at(sums, label, features)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), sums.T)
    return LanguageModel(languages, (marks.T @ (to_features @ solved)).astype(np.float32))


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """struct(lang_pred, score) of a text column, from the whole text.

    lang_pred is the language with the highest score, which is cut to 0..1. Null
    texts, texts without any letter and a model without languages give
    UNDETERMINED with score 0.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            best, scores = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for at in range(0, len(texts) if model.languages else 0, 64):
                part = list(texts.iloc[at : at + 64])
                found = _normed(_presence(part)) @ model.weights
                real = np.array([t is not None for t in part])
                best[at : at + 64] = np.where(real, found.argmax(1), len(names) - 1)
                scores[at : at + 64] = np.where(real, np.clip(found.max(1), 0, 1), 0)
            yield pd.DataFrame({"lang_pred": names[best], "score": scores})
        give_back()

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return F.pandas_udf(score, "lang_pred string, score double")(lettered)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    documents = read(spark, folder, "documents")
    model = train(documents.where(~_held_out()))
    return (documents.select("doc_id", _held_out().alias("held_out"), language_of(model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """docs whose language can be told; those without letters or text go.

    Where docs name no language to learn from, all with a letter stay.
    """
    model = train(docs.where(~_held_out()))
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), language_of(model).alias("found"))
    return found.where(F.col("found.lang_pred") != UNDETERMINED).select("row.*")

"""Importance resampling against a plain count of every feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from starmart.llm.importance_sampling import resample
from tests.conftest import data_dir


def features(text: str | None) -> tuple[int, Counter]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)


def plain(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    found = [(d, *features(t)) for d, t in rows]
    s, t = (sum(parts, Counter()) for parts in ([f for _, _, f in found], [features(x)[1] for x in target]))
    up, down = s.total() + 10000, t.total() + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * up / ((s[b] + 1) * down))) for b in s}
    out = []
    for d, words, own in found:
        weight = sum(gain[b] * n for b, n in own.items())
        h = int(hashlib.sha256(f"42:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([d, own.total(), weight, score, None, words])
    ranked = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[2], r[1]))
    for place, row in enumerate(ranked[: 5 * len(ranked) // 100], 1):
        row[4] = place
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents(spark, name):
    docs, target = (spark.read.parquet(f"{data_dir(name)}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    want = plain(rows, [r["text"] for r in target.collect()])
    assert sorted(map(tuple, resample(docs, target).collect()), key=repr) == want
    assert sum(r[4] is not None for r in want) >= 5


def test_invented_texts(spark):
    """Odd texts, made up for this test: separators, other scripts, very long words, repeated and null rows."""
    words = " ".join(f"w{i % 7}" for i in range(25))
    texts = [None, "", " \n", "one", "A\x00b C\x01d", "É été — ÀB 日本 x", "z" * 5000 + " a b", words, words, words.upper(), "x\ny\nz", "\u0085  "]
    rows = [*enumerate(texts), (None, words), (None, None), (7, words), *((100 + i, f"{words} {i}") for i in range(40))]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id bigint, text string, score int, place int")
    for target in ([], ["w1 w2 w3", None, "x\ny"]):
        got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
        assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, target)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(docs, docs).collect() == []

"""Token files: ids equal the tokenizer's own, and come back from the files unchanged."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.token_files import WordEncoder, tokenize_documents

ODD = ["", " ", "a", "one two  three\n\nfour\tfive", "it's 'x' don't. We'll, go...", "é à  ü ß — x y", "!\x00! \x1f a",
       "12 345,67 <|endoftext|> a.b,c ,d", "word " * 9000, "<|endoftext|>", "<|endoftext|> a<|endoftext|>b, <|endoftext|>. x  <|endoftext|>\n<|endoftext|>", "日本語 テキスト。 \n 終"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def plain(tokenizer: str, text: str) -> list[int]:
    return Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids


def encoded(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    parts = [t.encode() for t in texts]
    ends = np.cumsum([0, *map(len, parts)])
    ids, last = encoder.encode(np.frombuffer(b"".join(parts), np.uint8), ends)
    return [x.tolist() for x in np.split(ids, last[:-1])]


def test_word_encoder_on_odd_texts(tokenizer):
    assert encoded(WordEncoder(tokenizer), ODD) == [plain(tokenizer, t) for t in ODD]


def test_word_encoder_on_any_text(tokenizer):
    encoder, whole = WordEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    pieces = st.text(st.one_of(st.sampled_from(" \n\t\r.,'aZs9é!× \u0085 "), st.characters(exclude_categories=["Cs"])), max_size=30)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(pieces, min_size=1, max_size=3))
    def same(texts):
        assert encoded(encoder, texts) == [whole.encode(t, add_special_tokens=False).ids for t in texts]

    same()


def test_round_trip(spark, tokenizer):
    rows = [(3, "b c"), (1, None), (None, "no id"), *((10 + i, t) for i, t in enumerate(ODD)), (3, "b c")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, start int")
    got = {(r["doc_id"], r["start"]): (r["n_tokens"], r["ids_crc32"]) for r in tokenize_documents(spark, docs, "").collect()}
    at, want = 0, {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain(tokenizer, text or ""), 0]
        want[doc_id, at] = (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        at += len(ids)
    assert got == want


def test_no_documents(spark):
    assert tokenize_documents(spark, spark.createDataFrame([], "doc_id bigint, text string"), "").count() == 0

"""Repeated strings against a plain search of every string of 100 bytes."""

from __future__ import annotations

import random

import pytest

from starmart.llm import repeated_strings
from starmart.llm.repeated_strings import delete_repeated_strings
from tests.conftest import data_dir


def plain(rows: list[tuple], length: int = 100) -> list[tuple]:
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(string)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def found(docs) -> list[tuple]:
    rows = [(*r[:4], bytes(r[4])) for r in delete_repeated_strings(docs).collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


@pytest.mark.parametrize("together", [repeated_strings.TOGETHER, 3])
def test_documents(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_strings, "TOGETHER", together)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    want = plain([tuple(r) for r in docs.collect()])
    assert sum(r[2] for r in want) > 1000
    assert found(docs) == want


@pytest.mark.parametrize("together", [repeated_strings.TOGETHER, 1])
def test_invented_texts(spark, monkeypatch, together):
    """Made-up texts: runs of one letter, periods, strings of just under, at and over 100 bytes in other surroundings."""
    monkeypatch.setattr(repeated_strings, "TOGETHER", together)
    draw = random.Random(3)
    word = lambda n: "".join(draw.choice("abé \x00日") for _ in range(n))
    long = word(400)
    rows = [(1, None), (2, ""), (3, "a" * 99), (4, "a" * 100), (5, "a" * 350), (6, "ab" * 200), (7, long), (8, long[50:]), (9, "x" + long + "y")]
    exact = "".join(draw.choice("abcdefgh") for _ in range(140))
    rows += [(20 + i, word(draw.randrange(60)) + exact[draw.randrange(20) : 99 + draw.randrange(41)] + word(draw.randrange(60))) for i in range(60)]
    rows += [(-5, "b" * 120), (2**40, exact), (90, word(80) + exact[:99]), (91, exact[:100] + word(80)), (None, "c" * 30 + long)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id bigint, text string, id int, mark int").repartition(5)
    assert found(docs) == plain(rows)


def test_texts_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "TOGETHER", 3)
    left = delete_repeated_strings(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"))
    left.collect()
    plan = left._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(shuffles) > 2 and sum("ReusedExchange" not in line for line in shuffles) == 1


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text), (None, "n" * 50 + text), (None, "n" * 50 + text), (1, None)]
    got = found(spark.createDataFrame(rows, "doc_id bigint, text string"))
    size = len(text)
    assert sorted(r[:4] for r in got[:3]) == [(1, 0, 0, 0), (1, size, 0, 0), (1, size, 0, 0)]
    assert [r[:4] for r in got[3:]] == [(2, size, size, 1), (None, size + 50, size, 1), (None, size + 50, size, 1)]


@pytest.mark.parametrize("name", ["odd"])
def test_every_row_returns(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    assert delete_repeated_strings(docs).count() == docs.count()
    assert delete_repeated_strings(docs.limit(0)).count() == 0

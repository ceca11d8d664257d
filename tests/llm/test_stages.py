"""What the corpus stages keep, on invented documents."""

from __future__ import annotations

from collections import Counter

from starmart.llm.benchmark_overlap import drop_leaks
from starmart.llm.near_duplicates import drop_near_duplicates
from tests.conftest import data_dir


def _text(start: int, n: int = 60) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_one_document_of_each_group_of_near_copies_stays(spark):
    """Made-up texts: exact copies, near copies, repeated and null ids, and columns named like working ones."""
    near = _text(0) + " x"
    kept = [(3, near), (4, _text(500)), (6, _text(900)), (7, None), (8, ""), (10, _text(30)), (None, _text(900)), (None, _text(900))]
    rows = [*kept, (5, _text(0)), (9, _text(0)), (4, _text(500))]
    docs = spark.createDataFrame([(*r, 1, True) for r in rows], "doc_id bigint, text string, rows int, kept boolean")
    got = drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(kept)


def test_documents_with_a_benchmark_item_go(spark):
    folder = data_dir("sf0.001")
    item = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").collect() if len(r.text.split()) > 9)
    half = " ".join(item.split()[: len(item.split()) // 2])
    rows = [(1, _text(0)), (2, f"{_text(0)} {item} {_text(70)}"), (3, item.upper()), (4, f"{_text(5)} {half}"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in drop_leaks(spark, docs, folder).collect()) == [1, 4, 5]

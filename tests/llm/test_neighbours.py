"""Nearest neighbours against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm.neighbours import embedding_neighbours, nearest
from tests.conftest import data_dir


def brute(rows: list[tuple], ask, k: int = 10) -> dict[int, list[tuple[float, int]]]:
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    return {q: sorted((float(np.sqrt(((v - x) ** 2).sum())), i) for i, v in good if i != q)[:k] for q, x in good if ask(q)}


def by_query(found) -> dict[int, list[tuple[float, int]]]:
    out: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    return out


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_recall_and_scores(spark, name):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{data_dir(name)}/embeddings.parquet").collect()]
    want, got = brute(rows, lambda i: i % 100 == 0), by_query(embedding_neighbours(spark, data_dir(name)))
    assert got.keys() == want.keys()
    assert all(len(got[q]) == len(want[q]) for q in want)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_ties_and_unsound_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(100, None), (101, [0.0, 0.0]), (102, [1.0, None]), (103, [float("nan"), 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = by_query(nearest(vectors, vectors.where("vec_id IN (3, 30, 101)")))
    assert got == {3: [(0.0, i) for i in range(11) if i != 3], 30: [(0.0, i) for i in range(10)]}
    few = vectors.where("vec_id < 3")
    assert by_query(nearest(few, few)) == {q: [(0.0, i) for i in range(3) if i != q] for q in range(3)}
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0

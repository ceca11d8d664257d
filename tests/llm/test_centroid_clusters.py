"""Clusters of vectors against plain k-means, and what the zone maps rest on."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from starmart.llm.centroid_clusters import candidates, cluster_vectors, hilbert_keys
from tests.conftest import data_dir


def plain(rows: list[tuple], k: int = 40, rounds: int = 5, width: int = 64) -> list[tuple]:
    kept = [(i, [max(-(2**27), min(2**27, math.floor(256 * x))) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda i: hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (name(r[0]), r[1]))[:k]]

    def assign():
        c = np.array(centroids, dtype=object)
        for i, v in kept:
            distances = ((c - np.array(v, dtype=object)) ** 2).sum(1)
            yield i, v, int(np.argmin(distances)), int(distances.min())

    for _ in range(rounds if kept else 0):
        groups: dict[int, list] = {}
        for _, v, own, _ in assign():
            groups.setdefault(own, []).append(v)
        for own, members in groups.items():
            centroids[own] = [sum(column) // len(members) for column in zip(*members)]
    last = list(assign()) if kept else []
    inertia = {own: sum(r[3] for r in last if r[2] == own) for own in {r[2] for r in last}}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, own, d, inertia[own], sum(inertia.values()), digest[own]) for i, _, own, d in last), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_embeddings(spark, name):
    table = spark.read.parquet(f"{data_dir(name)}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    got = sorted(map(tuple, cluster_vectors(table).collect()), key=repr)
    assert got and got == plain(rows)


def test_invented_vectors(spark):
    """Made-up vectors with ties, copies, holes, other lengths and values beyond the range."""
    draw = np.random.default_rng(5)
    rows = [(i, draw.integers(-3, 4, 4).astype(float).tolist()) for i in range(300)]
    rows += [(1000 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(200)] + [rows[0], (None, [0.5, 0.1, 0.2, -0.7])]
    rows += [(2000, None), (2001, []), (2002, [1.0]), (2003, [1.0, None, 1.0, 1.0]), (2004, [1.0, float("nan"), 0.0, 0.0]),
             (2005, [float("-inf"), 0.0, 0.0, 0.0]), (2006, [3e30, -3e30, 0.0, -1e-30])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, cluster int")
    exact = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    for k in (1, 7, 400):
        got = cluster_vectors(table, k=k, rounds=3, dimensions=4)
        assert sorted(map(tuple, got.collect()), key=repr) == plain(exact, k, 3, 4)
    assert cluster_vectors(table.limit(0)).collect() == []


def test_the_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = [k.tobytes() for k in hilbert_keys(cells, 3)]
    assert len(set(keys)) == 512
    walk = cells[sorted(range(512), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_boxes_keep_the_nearest_centroid_and_drop_others():
    draw = np.random.default_rng(1)
    centroids = draw.integers(-100, 100, (30, 5))
    corner = draw.integers(-100, 100, (50, 5))
    points = corner[:, None, :] + draw.integers(0, 20, (50, 40, 5))
    near = candidates(points.min(1), points.max(1), centroids)
    nearest = ((points[:, :, None, :] - centroids) ** 2).sum(-1).argmin(-1)
    assert all(near[b, nearest[b]].all() for b in range(50))
    assert near.mean() < 0.7

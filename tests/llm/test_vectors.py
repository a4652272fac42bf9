"""Clusters and whitening of vectors against plain versions over all rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from loglens.llm import bidiagonal, centroids, whitening

SCHEMA = "id long, vector array<float>, cluster string, n string"
DIMS = 6


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    # few different values, so that distances tie
    found = [(i, (draw.integers(-4, 5, DIMS) / 4).tolist(), "clash", "clash") for i in range(200)]
    odd = [None, [], [0.5] * (DIMS + 1), [None] * DIMS, [math.nan] * DIMS, [math.inf] * DIMS]
    return found + [(1000 + k, v, "odd", "odd") for k, v in enumerate(odd)] + found[:20]


def test_nearest_centroid_by_brute_force():
    draw = np.random.default_rng(1)
    for trial in range(100):
        k, dims, n = draw.integers(1, 9), draw.integers(1, 7), draw.integers(1, 60)
        vectors, centres = draw.integers(-3, 4, (n, dims)), draw.integers(-3, 4, (k, dims))
        distance = ((vectors[:, None] - centres[None]) ** 2).sum(2)
        cluster, found = centroids.nearest(vectors, centres)
        assert (cluster == distance.argmin(1)).all() and (found == distance.min(1)).all(), trial


def test_clusters_equal_a_plain_version(spark, rows):
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=5, rounds=4, dims=DIMS).collect()
    kept = [r for r in rows if r[0] < 1000]
    x = np.floor(1024 * np.array([r[1] for r in kept])).astype(int)
    first = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest(), x[i].tolist()))[:5]
    centres = x[first].copy()
    for turn in range(5):
        distance = ((x[:, None] - centres[None]) ** 2).sum(2)
        cluster = distance.argmin(1)
        for c in range(5):
            if turn < 4 and (cluster == c).any():
                centres[c] = x[cluster == c].sum(0) // (cluster == c).sum()
    least = distance.min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    expected = [(r[0], int(c), int(d), int(least[cluster == c].sum()), int(least.sum()), digest[c]) for r, c, d in zip(kept, cluster, least, strict=True)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0] * DIMS, "", "")], SCHEMA)
    assert [(r.cluster, r.distance, r.inertia) for r in centroids.cluster_vectors(one, dims=DIMS).collect()] == [(0, 0, 0)]
    assert centroids.cluster_vectors(one.limit(0), dims=DIMS).collect() == []
    assert whitening.whiten(one).collect() == [] == whitening.whiten(one.limit(0)).collect()


def test_whitened_vectors(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=3).collect()
    kept = {r[0]: np.floor(256 * np.array(r[1])).astype(int) for r in rows if r[0] < 1000}
    distinct = np.unique(np.array(list(kept.values())), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 3 * 220
    for component in (1, 2, 3):
        mine = [r for r in found if r.component == component]
        expected = {i: (x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component]) for i, x in kept.items()}
        sign = np.sign(sum(r.whitened * expected[r.id] for r in mine))
        for r in mine:
            assert abs(sign * r.whitened - expected[r.id]) < 1e-9
            assert r.n == n and r.deviation == ((n * kept[r.id] - sums) ** 2).sum()
            assert abs(r.explained - values[-component] / values.sum()) < 1e-12 and r.identity_error < 1e-9


@pytest.mark.parametrize("kind", ["random", "graded", "low rank", "every value twice", "zero"])
def test_singular_values_and_directions(kind):
    draw = np.random.default_rng(7)
    rows = draw.normal(size=(40, 12))
    if kind == "graded":
        rows = rows * 10.0 ** -np.arange(12)
    elif kind == "low rank":
        rows = rows[:, :2] @ draw.normal(size=(2, 12))
    elif kind == "every value twice":
        rows = np.kron(np.eye(2), rows[:, :6])
    elif kind == "zero":
        rows = rows * 0
    triangle = np.linalg.qr(rows, mode="r")
    values, vectors = bidiagonal.leading_directions(triangle, 4)
    expected = np.linalg.svd(triangle, compute_uv=False) ** 2
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-14 * expected[0])
    kept = int((expected[:4] > 1e-12 * expected[0]).sum())
    vectors = vectors[:, :kept]
    assert np.allclose(triangle.T @ (triangle @ vectors), vectors * values[:kept], atol=1e-10 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(kept), atol=1e-10)

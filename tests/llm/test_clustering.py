"""Clustering against plain k-means on whole numbers. All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np

from bizreg.llm import clustering


def test_bounds_never_lose_the_nearest_centroid():
    rng = np.random.default_rng(0)
    for n, k, spread in ((500, 40, 300), (200, 40, 2), (30, 3, 300), (5, 1, 9)):
        points = rng.integers(-spread, spread, (n, 64))
        centroids = points[:k].copy()
        simplex = clustering.Simplex(centroids)
        numbers, distances = clustering.nearest(points, simplex.apexes(points), centroids, simplex.apexes(centroids))
        exact = clustering.squared_distances(points, centroids)
        assert (numbers == exact.argmin(axis=1)).all() and (distances == exact.min(axis=1)).all()


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(i % 5, 0.4, 64).tolist()) for i in range(200)]
    odd = [(500, None), (501, []), (502, [1.0] * 63), (503, [None, *[1.0] * 63]), (504, [float("nan"), *[1.0] * 63]),
           (505, [float("inf")] * 64), (506, [1e30] * 64), vectors[0]]
    table = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<double>, point string")
    found, centroids = clustering.cluster(table, clusters=7, rounds=3)

    usable = [*vectors, vectors[0]]
    ids, x = [i for i, _ in usable], np.floor(256 * np.array([v for _, v in usable])).astype(int)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:7]
    plain = x[order]
    for _ in range(3):
        near = clustering.squared_distances(x, plain).argmin(axis=1)
        plain = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else plain[c] for c in range(7)])
    distances = clustering.squared_distances(x, plain)
    assert (centroids == plain).all()
    assert sorted(tuple(r) for r in found.collect()) == sorted(zip(ids, distances.argmin(axis=1), distances.min(axis=1), strict=True))
    assert clustering.cluster(table.limit(0))[0].count() == 0

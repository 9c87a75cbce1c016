"""Clusters against plain rounds of comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from matchday.llm.centroid_search import cluster_vectors, coefficients, nearest_centroids


def plain_clusters(vectors, clusters, rounds):
    """(cluster, distance) by id, the summed distances, and the centroids, in Python integers."""
    whole = {i: np.array([int(np.floor(1024 * x)) for x in v], object) for i, v in vectors.items()}
    start = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in start]

    def assign():
        return {i: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [whole[i] for i in found if found[i][1] == n]
            if mine:
                centroids[n] = np.array([int(x) // len(mine) for x in sum(mine)], object)
    return assign(), centroids


@pytest.mark.parametrize("largest", [0.5, 5_000.0])
def test_clusters_equal_plain_rounds(spark, largest):
    rng = np.random.default_rng(5)
    vectors = {i: rng.uniform(-largest, largest, 64).tolist() for i in range(300)}
    vectors |= {i: vectors[i % 7] for i in range(300, 340)}
    bad = [(1000, None), (1001, [0.1] * 63), (1002, [None] + [0.1] * 63), (1003, [float("nan")] * 64), (1004, [float("inf")] * 64), (1005, [1e30] * 64)]
    rows = [(i, v, "other") for i, v in [*vectors.items(), *bad]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(3)
    found, centroids = plain_clusters(vectors, 5, 4)
    result = cluster_vectors(table, clusters=5, rounds=4).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in result} == found and len(result) == len(vectors)
    for r in result:
        assert r.centroid == list(centroids[r.cluster])
        assert r.cluster_inertia == sum(d for d, c in found.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in found.values())


def test_search_takes_the_smaller_number_of_equal_centroids():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-9, 9, (500, 16)), rng.integers(-9, 9, (6, 16))
    centroids[4] = centroids[1]
    number, distance = nearest_centroids(coefficients(vectors), coefficients(centroids))
    plain = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def test_transform_twice_gives_the_rows_back():
    rows = np.random.default_rng(2).integers(-100, 100, (3, 8))
    matrix = coefficients(np.eye(8, dtype=np.int64))
    assert (coefficients(rows) == rows @ matrix).all() and (matrix @ matrix.T == 8 * np.eye(8)).all()


def test_few_equal_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(None, [0.5] * 64), (3, [0.5] * 64), (3, [0.5] * 64)], schema)
    assert {(r.cluster, r.distance, r.inertia) for r in cluster_vectors(same).collect()} == {(0, 0, 0)}
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        cluster_vectors(same, size=60)

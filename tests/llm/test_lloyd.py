"""Clusters from distances split by columns, against plain Python."""

import hashlib
import math
import random

import pytest

from quill.llm.lloyd import cluster_vectors


def plain_clusters(rows, clusters, rounds, seed, width, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted((str(i), *nearest(v)) for i, v in kept), centroids


@pytest.mark.parametrize("clusters, width", [(7, 20), (3, 16), (500, 5)])
def test_clusters_equal_brute_force(spark, clusters, width):
    random.seed(10)
    rows = [(i, [random.gauss(i % 5, 0.4) for _ in range(width)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(150)] + [rows[3], rows[3], (None, rows[5][1])]
    odd = [None, [], [1.0] * (width - 1), [None] * width, [float("nan")] * width, [float("-inf")] * width]
    rows += [(900 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found, centroids = cluster_vectors(frame.repartition(5), clusters, 3, width=width)
    expected, means = plain_clusters(rows, clusters, 3, 2, width, 256)
    assert sorted((str(r.vec_id), r.distance, r.cluster) for r in found.collect()) == expected
    got = {(r.cluster, r.column): r.value for r in centroids.collect()}
    assert got == {(i, j): x for i, c in enumerate(means) for j, x in enumerate(c)}


def test_no_usable_vector_gives_no_rows(spark):
    for rows in ([], [(1, None), (2, [float("nan")] * 64)]):
        found, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 4, 2)
        assert found.collect() == centroids.collect() == []

"""Near-duplicate vectors, against comparing all pairs."""

import numpy as np
import pytest

from quill.llm.embedding_links import near_duplicate_vectors
from quill.llm.small_world import SmallWorld


def plain_groups(rows, cosine):
    """n_links and component of each row, by comparing all pairs."""
    usable = [i for i, (key, v) in enumerate(rows) if key is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i in range(len(rows))}
    for i in usable:
        for j in usable:
            a, b = rows[i][1], rows[j][1]
            if i != j and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i].add(j)
    component = {}
    for start in sorted(usable, key=lambda i: rows[i][0]):
        waiting = [start]
        while waiting:
            i = waiting.pop()
            if i not in component:
                component[i] = rows[start][0]
                waiting += links[i]
    return sorted((str(key), len(links[i]), str(component.get(i, key))) for i, (key, _) in enumerate(rows))


def test_links_equal_brute_force(spark):
    make = np.random.default_rng(11)
    centres = make.normal(size=(60, 8))
    near = centres[make.integers(0, 60, 400)] + make.normal(size=(400, 8)) * 0.15
    vectors = [*near.tolist(), *[near[0].tolist()] * 150, *make.normal(size=(50, 5)).tolist()]
    vectors += [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, (near[1] * 1e-30).tolist()]
    rows = [(int(i), v) for i, v in zip(make.permutation(len(vectors)), vectors)] + [(None, near[2].tolist())]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, component_id int")
    for shard_rows in (100_000, 40):
        got = near_duplicate_vectors(frame, 0.95, shard_rows=shard_rows).collect()
        assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in got) == plain_groups(rows, 0.95)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_no_vectors_give_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


@pytest.mark.parametrize("rows", [1, 2, 30, 5000])
def test_graph_finds_dense_groups_among_others(rows):
    make = np.random.default_rng(rows)
    group = make.normal(size=24) + make.normal(size=(rows // 3, 24)) * 0.1
    vectors = np.r_[group, make.normal(size=(rows - len(group), 24))].astype(np.float32)[make.permutation(rows)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    at, found = SmallWorld.build(vectors).search(vectors, 16, 0.95)
    true = vectors @ vectors.T >= 0.95
    assert true[at, found].all() and len(at) >= 0.99 * true.sum()

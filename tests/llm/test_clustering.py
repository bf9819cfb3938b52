"""K-means with bounds against comparing all vectors with all centroids."""

import hashlib
import math
import random

import numpy as np
import pytest

from ordermart.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster int, point string, members long"


def _plain(rows, size, clusters, rounds, scale=256):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda row: (hashlib.sha256(f"2:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=digest)[:clusters]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min((far(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            members = [v for (_, v), at in zip(kept, of) if at == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    placed = [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept]
    total = lambda j: sum(d for _, at, d in placed if at == j)
    return [(i, j, d, total(j), sum(d for *_, d in placed), centroids[j]) for i, j, d in placed]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    groups = [[r.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    near = lambda: [x + r.gauss(0, 0.2) for x in r.choice(groups)]
    odd = [None, [], [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [0.5] * 3, [0.5] * 5]
    tied = [[0.5, 0.5, 0.0, 0.0]] * 4 + [[-0.5, 0.5, 0.0, 0.0]] * 4 + [[3000.0, -3000.0, 0.1, 0.0], [200_000.0, 0.0, 0.0, 0.0]]
    out = list(enumerate([near() for _ in range(400)] + odd + tied))
    return [*out, out[3], (None, [0.1, 0.2, 0.3, 0.4])]


def test_clusters_equal_a_full_comparison(spark, rows):
    vectors = spark.createDataFrame([(i, v, 7, "x", 1) for i, v in rows], SCHEMA)
    for rounds in (0, 1, 6):
        got = clustering.cluster_vectors(vectors, size=4, clusters=9, rounds=rounds).collect()
        key = lambda row: str(tuple(row))
        assert sorted(map(tuple, got), key=key) == sorted(_plain(rows, 4, 9, rounds), key=key)


def test_few_vectors_and_none(spark, rows):
    few = spark.createDataFrame([(i, v, 7, "x", 1) for i, v in rows[:3]], SCHEMA)
    assert sorted((r.distance, r.inertia) for r in clustering.cluster_vectors(few, size=4).collect()) == [(0, 0)] * 3
    assert clustering.cluster_vectors(few.where("false"), size=4).collect() == []
    one = clustering.cluster_vectors(few, size=4, clusters=1).collect()
    assert {r.cluster for r in one} == {0} and len(one) == 3


def test_bounds_spare_comparisons_and_never_err():
    r = np.random.default_rng(1)
    centres = r.integers(-500, 500, (8, 16))
    points = centres[r.integers(0, 8, 3000)] + r.integers(-60, 60, (3000, 16))
    history, state = [centres + 20], (np.zeros(3000, np.int32), np.zeros(3000), np.full(3000, -1, np.int32))
    for _ in range(4):
        cluster, distance, second, seen = clustering.assign(points, *state, history)
        squares = ((points[:, None] - history[-1]) ** 2).sum(2)
        assert (cluster == squares.argmin(1)).all() and (distance == squares.min(1)).all()
        state, history = (cluster, second, seen), [*history, history[-1] - 5]
    assert (seen == 0).mean() > 0.9  # most were compared with all centroids only once


def test_squared_distances_are_exact_for_large_numbers():
    points, centroids = np.array([[clustering.LARGEST, -1], [3, 4]]), np.array([[-clustering.LARGEST, 0], [0, 0]])
    assert clustering.squared_distances(points, centroids).tolist() == [
        [sum((int(a) - int(b)) ** 2 for a, b in zip(p, c)) for c in centroids] for p in points]

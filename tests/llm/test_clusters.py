"""Progressive search for centroids, against whole distances to all of them."""

import hashlib
import math
import random

import numpy as np
import pytest

from pricelake.llm.clusters import cluster_vectors, nearest, walsh_matrix

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def test_walsh_matrix():
    rows = walsh_matrix(64)
    assert (rows @ rows.T == 64 * np.eye(64)).all()
    assert [(np.diff(r) != 0).sum() for r in rows] == list(range(64))
    with pytest.raises(ValueError):
        walsh_matrix(48)


def test_nearest_centroid():
    rng = np.random.default_rng(4)
    for spread in (1, 3, 300):
        vectors = rng.integers(-spread, spread + 1, (500, 64))
        centroids = np.concatenate([vectors[:20], vectors[:20], rng.integers(-spread, spread + 1, (20, 64))])
        whole = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        best, distance = nearest(vectors, centroids)
        assert (best == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()


def plain_clusters(rows, k, rounds, seed):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted((r for r in kept if r[0] is not None), key=draw)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min(range(len(centroids)), key=lambda n: (far(v, centroids[n]), n)) for _, v in kept]
    for _ in range(rounds):
        best = assign()
        for n in set(best):
            own = [v for (_, v), b in zip(kept, best) if b == n]
            centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    return [(i, b, far(v, centroids[b])) for (i, v), b in zip(kept, assign())], centroids


def test_clusters(spark):
    rng = random.Random(5)
    vector = lambda: [rng.choice([-1, 0, 0.3]) + rng.gauss(0, 0.2) for _ in range(64)]
    same = vector()
    rows = [(i, vector()) for i in range(60)] + [(i, same) for i in range(60, 100)] + [(7, same), (None, vector())]
    rows += [(200, None), (201, []), (202, vector()[:63]), (203, [None, *vector()[1:]]), (204, [math.nan, *vector()[1:]]),
             (205, [-math.inf, *vector()[1:]])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for k, rounds in ((9, 3), (500, 1)):
        found = cluster_vectors(df, k, rounds, seed=2)
        expected, centroids = plain_clusters(rows, k, rounds, 2)
        order = lambda r: (r[0] is None, *r[:1] * (r[0] is not None), r[1:])
        assert sorted(map(tuple, found.assigned.collect()), key=order) == sorted(expected, key=order)
        assert [list(c) for c in found.centroids] == centroids
    assert cluster_vectors(df.limit(0), 9, 3).assigned.count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "x", 1)], SCHEMA), 9, 3)

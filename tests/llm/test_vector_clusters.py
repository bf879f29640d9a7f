"""Vector clusters against plain arithmetic on Python's own whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from eventlens.llm.vector_clusters import MOST, clusters, nearest


def plain_clusters(rows, count, rounds, dims, scale):
    kept = [(k, [math.floor(scale * x) for x in v]) for k, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == i) for i in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((k, c, d, inertia[c], sum(inertia), names[c]) for (k, _), (d, c) in zip(kept, found))


def test_clusters_equal_plain_arithmetic(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 1.0) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(150)]  # one vector many times
    rows += [(600, None), (601, []), (602, [1.0] * 5), (603, [1.0] * 5 + [None]), (604, [math.inf] * 6),
             (605, [math.nan] * 6), (606, [0.0] * 6), (606, [0.0] * 6)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, cluster string")
    single = [(k, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for k, v in rows]
    found = clusters(table.repartition(5), count=7, dims=6, scale=16)
    assert sorted(map(tuple, found.collect())) == plain_clusters(single, 7, 3, 6, 16)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert clusters(spark.createDataFrame([], schema), dims=2).collect() == []
    two = clusters(spark.createDataFrame([(1, [0.0, 0.0]), (2, [9.0, 9.0])], schema), dims=2).collect()
    assert {r.distance for r in two} == {0} and len({r.cluster for r in two}) == 2


def test_nearest_takes_the_smallest_number_among_equals():
    rng = np.random.default_rng(2)
    for spread in (2, 50, MOST):
        vectors = rng.integers(-spread, spread + 1, (500, 3))
        centroids = np.concatenate([rng.integers(-spread, spread + 1, (20, 3)), vectors[:5], vectors[:5]])
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        which, distance = nearest(vectors, centroids)
        assert (which == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()

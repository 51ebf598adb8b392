"""Centroid clustering against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from breachlake.llm.centroid_clusters import cluster_vectors

COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def plain_clusters(rows, k, rounds, size):
    """The same clusters by Python integers alone."""
    own = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(own, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        to = [near(v) for _, v in own]
        for c in range(len(centroids)):
            members = [v for (_, v), t in zip(own, to) if t == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    to = [near(v) for _, v in own]
    distances = [far(v, centroids[t]) for (_, v), t in zip(own, to)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, t, d, sum(e for e, u in zip(distances, to) if u == t), sum(distances), digests[t]) for (i, _), t, d in zip(own, to, distances)), key=str)


def table(spark, rows):
    """The vectors under a column that clashes with those of the result."""
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, cluster int").repartition(3)


def found(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


@pytest.mark.parametrize(("k", "spread"), [(8, 0.3), (5, 0.01), (3, 30_000.0), (1, 1.0)])
def test_clusters_match_plain_ones(spark, k, spread):
    rng = random.Random(k)
    rows = [(i, [rng.choice([-1, 0, 1]) + rng.gauss(0, spread) for _ in range(6)]) for i in range(400)]
    rows += [(7, rows[7][1]), (None, rows[8][1]), *[(1000 + i, rows[9][1]) for i in range(150)]]  # repeated rows and a hot vector
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [1.0] * 5 + [float("nan")]), (2005, [float("inf")] * 6)]
    assert found(cluster_vectors(table(spark, rows + odd), k=k, size=6)) == plain_clusters(rows + odd, k, 10, 6)


def test_ties_and_few_vectors(spark):
    corners = [(i, [float(i & 1), float(i >> 1 & 1)]) for i in range(4)] + [(9, [0.5, 0.5])] * 3
    for k in (2, 4, 20):
        assert found(cluster_vectors(table(spark, corners), k=k, size=2)) == plain_clusters(corners, k, 10, 2)
    empty = cluster_vectors(table(spark, corners).where("false"), size=2)
    assert empty.columns == COLUMNS and empty.count() == 0

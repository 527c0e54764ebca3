"""Clusters of vectors, against plain rounds of assignment and averaging in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tablescope.llm import clusters


def plain_clusters(rows, count, rounds, dimension, scale=256, seed=2):
    """{id: (cluster, distance)} and the final centroids, by comparing every vector with every centroid."""
    kept = {
        i: [math.floor(x * scale) for x in v]
        for i, v in rows
        if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_match_plain_rounds(spark, spread):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    rows = [(i, np.float32(centres[i % 12] + spread * rng.normal(size=8)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # many copies of one vector
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, cluster string, v int")
    members, groups = clusters.cluster_vectors(table.repartition(5), clusters=15, rounds=6, dimension=8)
    expected, centroids = plain_clusters(rows, 15, 6, 8)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in members.collect()} == expected
    for r in groups.collect():
        own = [distance for cluster, distance in expected.values() if cluster == r["cluster"]]
        assert (r["size"], r["inertia"], r["centroid"]) == (len(own), sum(own), centroids[r["cluster"]])


def test_ties_go_to_the_first_centroid_and_few_vectors_are_their_own(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-1.0, 0.0]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    members, groups = clusters.cluster_vectors(table, clusters=10, rounds=2, dimension=2)
    found = {r["vec_id"]: r["cluster"] for r in members.collect()}
    assert found[1] == found[2] and len(set(found.values())) == 3
    assert sum(r["size"] for r in groups.collect()) == 4


def test_no_vectors_give_no_clusters(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0)):
        members, groups = clusters.cluster_vectors(rows, dimension=2)
        assert (members.count(), groups.count()) == (0, 0)


def test_other_centroids_come_no_closer_than_the_bound():
    rng = np.random.default_rng(1)
    before, radius = rng.normal(size=(20, 5)), rng.uniform(0, 2, size=20)
    after = before + rng.normal(size=(20, 5)) * rng.choice([0.0, 0.1, 2.0], size=(20, 1))
    bound = clusters.approach(before, after, radius)
    way = np.linalg.norm(after - before, axis=1)
    for i in range(20):
        x = rng.normal(size=(4000, 5))
        x = before[i] + x / np.linalg.norm(x, axis=1, keepdims=True) * radius[i] * rng.uniform(size=(4000, 1)) ** 0.1
        gain = np.linalg.norm(x[:, None] - before, axis=2) - np.linalg.norm(x[:, None] - after, axis=2)
        gain[:, i] = 0
        assert gain.max() <= bound[i] + 1e-9
    assert (bound <= way.max() * (1 + 1e-5)).all() and bound.mean() < 0.9 * way.max()

"""Near-duplicate vectors, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tablescope.llm import vectors


def all_pairs(rows, threshold=0.95):
    """Links and smallest reachable id by brute force."""
    sound = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, group = {i: 0 for i in range(len(rows))}, list(range(len(rows)))
    for a in sound:
        for b in sound:
            if a < b and len(rows[a][1]) == len(rows[b][1]):
                x, y = (np.array(rows[i][1], float) for i in (a, b))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                    links[a] += 1
                    links[b] += 1
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = [new if g == old else g for g in group]
    return {rows[i][0]: (links[i], rows[group[i]][0], group[i] == i) for i in range(len(rows))}


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(120, 16))
    values = [c + rng.normal(size=16) * 0.08 for c in centres for _ in range(rng.integers(1, 4))]
    values += [centres[0] + rng.normal(size=16) * 0.05 for _ in range(60)]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(values)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0], [1.0, 2.1], rows[5][1], rows[5][1], [3 * x for x in rows[5][1]]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, id int")
    got = {r[0]: tuple(r)[1:4] for r in vectors.near_duplicate_vectors(table.repartition(3)).collect()}
    assert got == all_pairs(rows)


@pytest.mark.parametrize("block", [512, 8])
def test_all_neighbours_of_a_vector_meet(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    points = spark.createDataFrame([(i, np.eye(40)[i // 2 * 2].tolist()) for i in range(40)], "id long, v array<double>")
    lists = spark.createDataFrame([(100, i) for i in range(40)], "id long, other long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = vectors._descend(points, points.selectExpr("id", "id as component"), lists, 8, 0.95).filter("isnan(likeness)")
        assert {(r["id"], r["other"]) for r in found.collect()} == {(i + 1, i) for i in range(0, 40, 2)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_large_groups_joined_by_weak_links_are_one_without_an_audit(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_audit", lambda *_: ([], 1.0))
    rng = np.random.default_rng(5)
    values = []
    for _ in range(20):
        centre, aside = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        for angle in (0, np.arccos(0.96)):  # two tight groups, with a cosine of about 0.96 between them
            values += [np.cos(angle) * centre + np.sin(angle) * aside + rng.normal(size=32) * 0.001 for _ in range(15)]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r[0]: tuple(r)[1:4] for r in vectors.near_duplicate_vectors(table).collect()}
    assert got == all_pairs(rows) and len({v[1] for v in got.values()}) == 20


def test_recall_of_the_audit(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(50, 12))
    rows = [(i, (centres[i % 50] + rng.normal(size=12) * 0.02).tolist()) for i in range(200)]
    points = spark.createDataFrame(rows, "id long, v array<double>")
    # Groups are right for the first 30 centres; vectors of the other 20 are all apart.
    groups = points.selectExpr("id", "if(id % 50 < 30, id % 50, id) as component")
    missed, recall = vectors._audit(points, groups, 0.95)
    assert recall == pytest.approx(0.6)
    assert set(missed) == {(i, j) for i in range(200) for j in range(200) if i != j and i % 50 == j % 50 >= 30}
    assert vectors._audit(points, points.selectExpr("id", "id % 50 as component"), 0.95) == ([], 1.0)
    assert vectors._audit(points.filter("id < 50"), groups, 0.95) == ([], 1.0)


def test_empty_table_and_null_ids(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0]), (5, [1.0, 0.01]), (5, [1.0, 0.01])], "vec_id long, embedding array<float>")
    got = sorted((tuple(r)[:4] for r in vectors.near_duplicate_vectors(table).collect()), key=str)
    assert got == [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False)]
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0

"""Hard negatives, against a comparison of every anchor with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import negatives


def plain_negatives(rows, is_anchor, positives=5, count=10, window=(30, 90)):
    """The same result from full sorted lists."""
    kept = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for a, (label, v) in kept.items():
        if not is_anchor(a):
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), i, of) for i, (of, w) in kept.items() if i != a and len(w) == len(v)]
        scored.sort()
        for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, of in scored if of != label and window[0] * -ps <= 100 * -s <= window[1] * -ps]
            found |= {(a, p, rank, i, -ps, s) for rank, (i, s) in enumerate(fits[:count], 1)}
    return found


@pytest.mark.parametrize("leaf, block, portion", [(512, 8192, 4096), (8, 300, 25)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, leaf, block, portion):
    for name, value in (("LEAF", leaf), ("BLOCK", block), ("PORTION", portion), ("WAYS", 4)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 6)) * 0.3
    rows = [(i, int(rng.integers(0, 4)), np.float32(centres[i % 9] + 0.1 * rng.normal(size=6)).tolist()) for i in range(700)]
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(150)]  # many copies of one vector
    odd = [(None, 1, [1.0] * 6), (2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, []), (2030, 1, [None] + [1.0] * 5), (2040, 2, [float("nan")] * 6)]
    odd += [(2050, 1, [0.5, 0.1]), (2051, 1, [0.5, 0.2]), (2052, 2, [0.2, 0.1]), (2060, 1, [0.0] * 6), (2070, 1, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, score string")
    got = negatives.hard_negatives(table.repartition(3), anchor=F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows + odd, lambda i: i % 10 == 0)


def test_trees_skip_branches_outside_the_window():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(40, 3)).repeat(200, axis=0) * 2000 + rng.normal(size=(8000, 3)) * 20)
    compared = []

    class Counted(negatives.Search):
        def _compare(self, rows, searches):
            compared.append(len(rows) * len(searches))
            super()._compare(rows, searches)

    anchors = vectors[::100]
    low, high = np.full(80, 10**6), np.full(80, 2 * 10**6)
    search = Counted(vectors, anchors, low, high, 10, lambda searches, some: np.ones((len(searches), len(some)), bool))
    search.visit(negatives.grow(vectors, np.arange(8000)), np.arange(80))
    scores = anchors @ vectors.T
    expected = [sorted(s[(s >= 10**6) & (s <= 2 * 10**6)])[-10:] for s in scores]
    found = search.found()
    assert [sorted(found[2][found[0] == i]) for i in range(80)] == expected
    assert sum(compared) < 0.5 * scores.size


def test_repeated_ids_count_once_and_no_rows_give_none(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.5]), (2, 2, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = negatives.hard_negatives(table, anchor=F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert negatives.hard_negatives(table.limit(0), anchor=F.lit(True)).count() == 0
    assert negatives.hard_negatives(table, anchor=F.lit(None).cast("boolean")).count() == 0

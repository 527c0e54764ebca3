"""Correlations of wide tables, cross-tabulation, outcome drivers and scatter density, against plain versions."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from tablescope.operators.charts import scatter_density
from tablescope.operators.crosstab import cross_tabulation, outcome_drivers
from tablescope.operators.profile import correlation_matrix
from tablescope.plans import interactions
from tablescope.sources.tables import read_table


def test_two_hundred_columns_with_gaps_match_numpy(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(400, 200)) @ (np.eye(200) + 0.3 * rng.normal(size=(200, 200)))
    values[:, 3] += 1e9  # far from zero
    values[:, 5] = 0.1
    values[rng.random(values.shape) < 0.2] = np.nan
    columns = [f"c.{i}" for i in range(200)]
    rows = [[None if np.isnan(x) and i % 2 else float(x) for i, x in enumerate(row)] for row in values]
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns)).repartition(3)
    got = {(r["pos_a"] - 1, r["pos_b"] - 1): (r["n"], r["r"]) for r in correlation_matrix(table).collect()}
    assert len(got) == 200 * 200
    for i, j in random.Random(2).sample(sorted(got), 600) + [(3, 4), (4, 3), (7, 7), (5, 5), (5, 3)]:
        both = values[~np.isnan(values[:, i]) & ~np.isnan(values[:, j])]
        n, r = got[i, j]
        assert n == len(both)
        assert r is None if 5 in (i, j) else r == pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1], abs=1e-6 if 3 in (i, j) else 1e-10)


def test_cross_tabulation_of_a_small_table(spark):
    counts = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 30, ("b", "y"): 5, ("c", "x"): 7}
    rows = [(a, b, True) for (a, b), n in counts.items() for _ in range(n)] + [(None, "x", True), ("a", None, None), (None, None, None)]
    got = cross_tabulation(spark.createDataFrame(rows, "p string, q string, `r.s` boolean"), ["p", "q", "r.s"]).collect()
    cells = {(r["value_a"], r["value_b"]): r for r in got if (r["column_a"], r["column_b"]) == ("p", "q")}
    assert len(cells) == 6 and cells["c", "y"]["count"] == 0
    total_a, total_b = {"a": 30, "b": 35, "c": 7}, {"x": 47, "y": 25}
    chi2 = sum((counts.get((a, b), 0) - m * k / 72) ** 2 / (m * k / 72) for a, m in total_a.items() for b, k in total_b.items())
    for (a, b), r in cells.items():
        assert (r["count"], r["total_a"], r["total_b"]) == (counts.get((a, b), 0), total_a[a], total_b[b])
        # With two degrees of freedom the chance is exp(-chi2 / 2).
        assert [r["chi2"], r["p_value"], r["cramers_v"]] == pytest.approx([chi2, math.exp(-chi2 / 2), math.sqrt(chi2 / 72)])
    constant = [r for r in got if r["column_b"] == "r.s"]
    assert {r["value_b"] for r in constant} == {"true"} and {r["p_value"] for r in constant} == {None}
    assert cross_tabulation(spark.createDataFrame([], "p string, q string"), ["p", "q"]).count() == 0


def _plain_odds(rows, flags):
    """{(factor, value): odds ratio} by Newton's method on the full table; the first columns are flags, the last the outcome."""
    terms = [(i, True) for i in range(flags)] + sorted({(i, r[i]) for r in rows for i in range(flags, len(r) - 1)})
    x = np.array([[1.0, *[r[i] == v for i, v in terms]] for r in rows])
    y, b, ridge = np.array([r[-1] for r in rows], float), np.zeros(len(terms) + 1), np.diag([0.0] + [1.0] * len(terms))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ b)
    return dict(zip(terms, np.exp(b[1:])))


def test_drivers_reach_the_optimum(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        flag, place, kind = rng.random() < 0.4, rng.choice(["N", "S", "s", ""]), rng.choice("pq")
        rows.append((flag, False, place, kind, rng.random() < (0.3 + 0.4 * flag + 0.2 * (place == "N"))))
    odd = [(None, True, "N", "p", True), (True, True, None, "p", True), (True, True, "Z", "p", None)]
    table = spark.createDataFrame(rows + odd, "f boolean, g boolean, place string, kind string, ok boolean")
    got = outcome_drivers(table, "ok", ["f", "g"], ["place", "kind"]).collect()
    names, expected = ["f", "g", "place", "kind"], _plain_odds(rows, 2)
    assert len(got) == len(expected)
    for r in got:
        i = names.index(r["factor"])
        value = True if i < 2 else r["value"]
        assert r["odds_ratio"] == pytest.approx(expected[i, value], rel=1e-3) and r["visits"] == sum(x[i] == value for x in rows)
    assert outcome_drivers(table.where("ok"), "ok", ["f"], ["kind"]).count() == 0


def _plain_cells(points, share, levels):
    """Cells by splitting lists of points."""
    (x0, x1), (y0, y1) = ((min(c), max(c)) for c in list(zip(*points))[:2])
    place = lambda v, lo, hi, n: 0 if lo == hi else min(n - 1, math.floor(n * (v - lo) / (hi - lo)))
    found, todo = {}, [(0, points)]
    while todo:
        level, some = todo.pop()
        cells = {}
        for p in some:
            cells.setdefault((level, place(p[0], x0, x1, 2**level), place(p[1], y0, y1, 2**level)), []).append(p)
        for cell, inside in cells.items():
            if len(inside) * share > len(points) and level < levels:
                todo.append((level + 1, inside))
            else:
                found[cell] = (len(inside), sum(bool(p[2]) for p in inside))
    return found


def test_density_matches_splitting_lists(spark):
    rng = random.Random(9)
    points = [(rng.lognormvariate(0, 1), rng.gauss(0, 3), rng.choice([True, False, None])) for _ in range(2000)] + [(1.5, 2.0, True)] * 300
    table = spark.createDataFrame([*points, (float("inf"), 1.0, True)], "x double, y double, grp boolean")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in scatter_density(table, share=40, levels=5).collect()}
    assert got == _plain_cells(points, 40, 5) and sum(n for n, _ in got.values()) == 2300
    single = spark.createDataFrame([(1.0, 2.0, True)] * 3, "x double, y double, grp boolean")
    assert [tuple(r) for r in scatter_density(single).collect()] == [(10, 0, 0, 3, 3)]
    assert scatter_density(single.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_service_jobs_on_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    visits = read_table(spark, path, "content_interactions")
    points = [tuple(r) for r in interactions.scatter_points(spark, path).collect()]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in interactions.scatter_density(spark, path).collect()} == _plain_cells(points, 100, 10)
    pairs = {(r["column_a"], r["column_b"]) for r in interactions.cross_tabulation(spark, path).collect()}
    assert len(pairs) == 15
    used = visits.select("seller_accredited", "sm_accredited", "recent_training", "platform", "content_type", "region", "content_found").dropna()
    expected = _plain_odds([tuple(r) for r in used.collect()], 3)
    names = used.columns
    got = {(names.index(r["factor"]), True if names.index(r["factor"]) < 3 else r["value"]): r["odds_ratio"] for r in interactions.found_drivers(spark, path).collect()}
    assert got == pytest.approx(expected, rel=1e-3)

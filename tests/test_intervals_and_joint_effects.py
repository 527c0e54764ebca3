"""Intervals of rates against the normal approximation, and joint effects against a plain count."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tablescope.operators.crosstab import joint_effects
from tablescope.operators.resampling import rate_intervals, times_drawn


def test_draws_take_each_thing_once_on_average():
    times = times_drawn(np.arange(-5000, 5000), 200)
    assert (times[:, 0] == 1).all()
    assert abs(times[:, 1:].mean() - 1) < 0.01 and abs(times[:, 1:].var() - 1) < 0.01
    assert abs(np.corrcoef(times[:, 1], times[:, 2])[0, 1]) < 0.05


def test_interval_of_single_rows_and_of_groups(spark):
    rows = spark.range(8000).select(
        "id", F.when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("kind"), (F.xxhash64(F.lit(5), "id") % 10 > 2).alias("ok")
    )
    single = {r["kind"]: r for r in rate_intervals(rows, "ok", "kind", F.col("id")).collect()}
    again = {r["kind"]: r for r in rate_intervals(rows.repartition(7), "ok", "kind", F.col("id")).collect()}
    assert single == again
    for r in single.values():
        half = 1.96 * math.sqrt(r["rate"] * (1 - r["rate"]) / 4000)
        assert r["rows"] == r["groups"] == 4000
        assert abs(r["rate"] - half - r["low"]) < 0.2 * half and abs(r["rate"] + half - r["high"]) < 0.2 * half

    # A hundred groups of equal rows say no more than a hundred rows.
    groups = spark.range(10_000).select((F.col("id") % 100).alias("g"), F.lit(1).alias("kind"), (F.col("id") % 100 < 30).alias("ok"))
    r = rate_intervals(groups, "ok", "kind", F.col("g")).first()
    assert (r["rows"], r["groups"], r["rate"]) == (10_000, 100, 0.3) and 0.14 < r["high"] - r["low"] < 0.22


def test_interval_of_odd_rows(spark):
    table = spark.createDataFrame([("a", None, 1), (None, True, 1), ("b", True, None), ("b", True, None)], "kind string, ok boolean, g int")
    assert [tuple(r) for r in rate_intervals(table, "ok", "kind", F.col("g")).collect()] == [("b", 2, 1, 1.0, 1.0, 1.0)]
    assert rate_intervals(table.limit(0), "ok", "kind", F.col("g")).count() == 0


def test_joint_effects(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(4000):
        f, kind, place = rng.random() < 0.4, rng.choice(["x", "y", None]), rng.choice("pqr")
        chance = 0.9 if f and kind == "x" else 0.3
        rows.append((rng.choice([None, *[rng.random() < chance] * 9]), f, kind, place))
    table = spark.createDataFrame(rows, "ok boolean, f boolean, kind string, place string")
    got = {tuple(r)[:4]: r for r in joint_effects(table, "ok", ["f"], ["kind", "place"]).collect()}
    where = {"f": 1, "kind": 2, "place": 3}
    pairs = [("f", "kind"), ("f", "place"), ("kind", "place")]
    values = {"f": [True], "kind": ["x", "y"], "place": ["p", "q", "r"]}
    expected = {(a, str(v).lower() if v is True else v, b, w): (a, v, b, w) for a, b in pairs for v, w in product(values[a], values[b])}
    assert got.keys() == expected.keys()
    for key, (a, v, b, w) in expected.items():
        used = [r for r in rows if r[0] is not None and r[where[a]] is not None and r[where[b]] is not None]
        n = {c: 0.5 for c in product([True, False], repeat=3)}
        for r in used:
            n[r[where[a]] == v, r[where[b]] == w, r[0]] += 1
        odds = {c: n[*c, True] / n[*c, False] for c in product([True, False], repeat=2)}
        change = odds[True, True] * odds[False, False] / odds[True, False] / odds[False, True]
        z = math.log(change) / math.sqrt(sum(1 / x for x in n.values()))
        r = got[key]
        assert r["visits"] == n[True, True, True] + n[True, True, False] - 1
        assert math.isclose(r["odds_factor"], change, rel_tol=1e-9)
        assert math.isclose(r["p_value"], math.erfc(abs(z) / math.sqrt(2)), abs_tol=1e-9)
    assert got["f", "true", "kind", "x"]["p_value"] < 1e-6 and got["f", "true", "kind", "x"]["odds_factor"] > 5
    assert joint_effects(table.limit(0), "ok", ["f"], ["kind"]).count() == 0

"""Running totals over ranges, lookups of the latest earlier row, and the rank test built on them."""

from __future__ import annotations

import bisect
import math
import random

import pytest
from pyspark.sql import functions as F

from tablescope.functions.running import with_latest, with_totals_before
from tablescope.operators.ranktest import compare_ranks


def test_totals_before_match_a_plain_sum(spark):
    rng = random.Random(5)
    rows = [(g, float(v), rng.randrange(9)) for g in ("a", "b", None) for v in rng.sample(range(-500, 500), 200)] + [("c", 1.0, 4)]
    got = with_totals_before(spark.createDataFrame(rows, "g string, v double, n long").where("g is not null"), "v", ["n"], by=["g"], ranges=7)
    for r in got.collect():
        assert r["before_n"] == sum(n for g, v, n in rows if g == r["g"] and v < r["v"])


def test_latest_event_matches_a_search_in_sorted_lists(spark):
    rng = random.Random(6)
    events = [(k, rng.randrange(100), i) for i, k in enumerate(rng.choices(["a", "b", None], k=80))]
    uses = [(i, k, rng.randrange(100)) for i, k in enumerate(rng.choices(["a", "a", "a", "b", "c", None], k=300))]
    got = with_latest(
        spark.createDataFrame(uses, "id int, k string, t int"), spark.createDataFrame(events, "k string, at int, number int"), ["k"], "t", "at", ["number"]
    )
    found = {r["id"]: r["latest"] and r["latest"]["number"] for r in got.collect()}
    for i, k, t in uses:
        before = sorted((at, n) for key, at, n in events if k is not None and key == k)
        place = bisect.bisect_right(before, (t, math.inf))
        assert found[i] == (before[place - 1][1] if place else None)


def _plain_test(a, b):
    """Mann-Whitney by comparing all pairs."""
    if not a or not b:
        return None, None
    share = sum((x > y) + (x == y) / 2 for x in a for y in b) / (len(a) * len(b))
    n, both = len(a) + len(b), a + b
    ties = sum(t**3 - t for t in (both.count(v) for v in set(both)))
    variance = len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1)))
    return share, (share - 0.5) * len(a) * len(b) / math.sqrt(variance) if variance > 1e-9 else None


def test_rank_test_matches_comparing_all_pairs(spark):
    rng = random.Random(7)
    series = {"cost": ["x", "y", "z"], "time": ["p", "q"], "size": ["s", "t"]}
    values = {("cost", "x"): [rng.randrange(12) / 2 for _ in range(90)], ("cost", "y"): [rng.random() * 9 for _ in range(70)],
              ("cost", "z"): [], ("time", "p"): [3.0] * 5, ("time", "q"): [3.0] * 4, ("size", "s"): [0.0, 1.0, -1.0], ("size", "t"): [-0.0, 2.0]}
    rows = [(c, s, v) for (c, s), vs in values.items() for v in vs]
    got = compare_ranks(spark.createDataFrame(rows, "concept string, series string, value double"), series).collect()
    assert len(got) == 5
    for r in got:
        a, b = values[r["concept"], r["series_a"]], values[r["concept"], r["series_b"]]
        share, z = _plain_test(a, b)
        assert (r["n_a"], r["n_b"]) == (len(a), len(b)) and r["higher_share"] == pytest.approx(share) and r["z"] == pytest.approx(z)
        p = None if z is None else math.erfc(abs(z) / math.sqrt(2))
        assert r["p_value"] == pytest.approx(p) and r["significant"] == (p is not None and p < 0.05)


def test_rank_test_without_values(spark):
    nothing = spark.createDataFrame([], "concept string, series string, value double")
    row = compare_ranks(nothing, {"cost": ["x", "y"]}).first()
    assert tuple(row) == ("cost", "x", "y", 0, 0, None, None, None, False)

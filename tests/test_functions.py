"""Exact quantiles, row positions and statistical expressions against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.functions.positions import range_index, with_row_position
from tablescope.functions.quantiles import exact_quantiles, rank_cells, values_in_cells
from tablescope.functions.stats import pearson, pooled_ttest


def test_quantiles_match_numpy_with_duplicates_nulls_and_nan(spark):
    rng = np.random.default_rng(3)
    rows = [("big", float(v)) for v in rng.integers(0, 40, size=5000) / 4]
    rows += [("one", 7.5), ("empty", None), ("empty", float("nan")), ("two", 1.0), ("two", 3.0)]
    rows += [("big", None), ("big", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.7, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    assert "empty" not in got
    for g in ("big", "one", "two"):
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        assert got[g]["n"] == len(vals)
        assert np.allclose([got[g][f"q{i}"] for i in range(len(probs))], np.quantile(vals, probs))


def test_quantiles_of_values_of_all_sizes_and_signs(spark):
    rng = np.random.default_rng(4)
    vals = np.r_[rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, size=3000), 0.0, -0.0, 5e-324, -5e-324, np.inf, np.inf, -np.inf, rng.normal(size=500) * 1e-6 + 1e6]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(3)
    ordered, n = np.sort(vals), len(vals)
    ranks = [1, 2, 700, n // 2, n - 300, n - 4]
    got = exact_quantiles(df, "v", [0.0, 1.0, *((r + 1e-9) / (n - 1) for r in ranks)]).first()
    assert tuple(got)[:3] == (n, -np.inf, np.inf)
    assert tuple(got)[3:] == pytest.approx([ordered[r] for r in ranks], rel=1e-3)


def test_quantiles_of_skewed_groups_move_few_rows(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 3).alias("g"),
        F.when(F.col("id") < 50_000, F.col("id") % 2).otherwise(F.col("id")).cast("double").alias("v"),
    )
    flags = df.where("v < 2")
    in_order = lambda rows, probs: values_in_cells(rows, rank_cells(rows, probs), len(probs))
    assert in_order(flags.withColumnRenamed("v", "__v"), [0.25, 0.75]).count() == 2
    assert in_order(df.withColumnRenamed("v", "__v"), [0.5, 0.9]).count() < 20
    # Groups keyed by NULL are groups like any other.
    got = {r["g"]: (r["n"], r["q0"], r["q1"]) for r in exact_quantiles(df, "v", [0.5, 0.9], by=["g"]).collect()}
    rows = df.toPandas()
    for g, part in rows.groupby(rows["g"].fillna(-1)):
        key = None if g == -1 else g
        assert got[key] == (len(part), *np.quantile(part["v"], [0.5, 0.9]))
    empty = exact_quantiles(df.where("v < 0"), "v", [0.5]).collect()
    assert [tuple(r) for r in empty] == [(0, None)]


def test_quantiles_by_group_never_put_a_whole_group_in_order(spark):
    df = spark.range(10_000_000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    plan = exact_quantiles(df, "v", [0.5], by=["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quantile_edge_values_from_the_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75], names=["q25", "median", "q75"]).first()
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 4.75)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 5000])
def test_range_index_counts_boundaries_not_above_the_key(spark, count):
    edges = [3 * i for i in range(count)]
    keys = [-1, 0, 1, 3, 14, 21, 3 * count - 3, 3 * count, 99_999]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = df.select("k", range_index(F.col("k"), [F.lit(e) for e in edges]).alias("i")).collect()
    assert all(r["i"] == sum(e <= r["k"] for e in edges) for r in got)


def test_row_positions_follow_the_order_and_survive_repartitioning(spark):
    rng = np.random.default_rng(5)
    keys = [f"K{int(k):05d}" for k in rng.permutation(3000)]
    rows = [(k, i % 7) for i, k in enumerate(keys)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, x int")
    expected = [None] + sorted(keys)
    for parts in (1, 7):
        got = with_row_position(df.repartition(parts), ["k"], "k", ranges=5).orderBy("position").collect()
        assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
        assert [r["k"] for r in got] == expected


def test_pearson_is_pairwise_complete_and_null_for_constants(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (4.0, 4.0, 5.0), (None, 9.0, 5.0), (7.0, None, 5.0)], "x double, y double, c double"
    )
    r = df.agg(pearson(F.col("y"), F.col("x")).alias("r"), pearson(F.col("c"), F.col("x")).alias("rc")).first()
    assert r["r"] == pytest.approx(13 / 14)
    assert r["rc"] is None


def test_pooled_ttest_matches_the_textbook_example(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (0, 4.0), (0, 5.0), (0, 6.0)], "g int, y double")
    a, b = F.when(F.col("g") == 1, F.col("y")), F.when(F.col("g") == 0, F.col("y"))
    s = df.agg(F.count(a).alias("na"), F.avg(a).alias("ma"), F.var_samp(a).alias("va"),
               F.count(b).alias("nb"), F.avg(b).alias("mb"), F.var_samp(b).alias("vb"))
    t = pooled_ttest(F.col("na"), F.col("ma"), F.col("va"), F.col("nb"), F.col("mb"), F.col("vb"))
    r = s.select(t["t_statistic"].alias("t"), t["p_value"].alias("p"), t["significant"].alias("sig")).first()
    assert r["t"] == pytest.approx(-3.674235, abs=1e-6)
    assert r["p"] == pytest.approx(0.021312, abs=1e-6)
    assert r["sig"] is True


def test_pooled_ttest_zero_variance_gives_nulls(spark):
    df = spark.createDataFrame([(1, 2.0), (0, 2.0), (0, 2.0)], "g int, y double")
    a, b = F.when(F.col("g") == 1, F.col("y")), F.when(F.col("g") == 0, F.col("y"))
    s = df.agg(F.count(a).alias("na"), F.avg(a).alias("ma"), F.var_samp(a).alias("va"),
               F.count(b).alias("nb"), F.avg(b).alias("mb"), F.var_samp(b).alias("vb"))
    t = pooled_ttest(F.col("na"), F.col("ma"), F.col("va"), F.col("nb"), F.col("mb"), F.col("vb"))
    r = s.select(t["t_statistic"].alias("t"), t["p_value"].alias("p"), t["significant"].alias("sig")).first()
    assert r["t"] is None and r["p"] is None and r["sig"] is False


def test_row_positions_with_timestamp_keys_and_ties(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(minutes=(i * 37) % 500), i) for i in range(1500)] + [(None, -1)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, i int")
    got = with_row_position(df.repartition(6), ["t", "i"], "t", ranges=9).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or base, r[1]))
    assert [(r["t"], r["i"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))

"""Samples are exact in size, reproducible and partition-independent; chart tables add up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.operators import charts, ranking, sampling


def _table(spark, n=5000):
    rows = [(i, f"s{i % 7}" if i % 11 else None, float(i % 97)) for i in range(n)] + [(3, "s3", 3.0)] * 4
    return spark.createDataFrame(rows, "id bigint, s string, v double")


def test_random_sample_is_exact_reproducible_and_partition_independent(spark):
    df = _table(spark)
    a = sorted(tuple(r) for r in sampling.random_sample(df, 1000, 42).collect())
    b = sorted(tuple(r) for r in sampling.random_sample(df.repartition(9), 1000, 42).collect())
    assert len(a) == 1000 and a == b
    small = sampling.random_sample(df.limit(10), 1000, 42)
    assert small.count() == 10


def test_stratified_sample_equal_allocation(spark):
    df = _table(spark)
    out = sampling.stratified_sample(df, "s", n=70, seed=1)
    counts = {r["s"]: r["count"] for r in out.groupBy("s").count().collect()}
    assert counts == {f"s{i}": 10 for i in range(7)}
    again = sorted(tuple(r) for r in sampling.stratified_sample(df.repartition(5), "s", n=70, seed=1).collect())
    assert sorted(tuple(r) for r in out.collect()) == again


def test_systematic_sample_positions(spark):
    df = spark.range(250_000).withColumnRenamed("id", "k")
    out = sampling.systematic_sample(df, ["k"], "k")
    assert out.count() == 2500
    assert out.agg(F.min("position"), F.max("position")).first() == (100, 250_000)
    assert out.where(F.col("k") != F.col("position") - 1).count() == 0


def test_histogram_counts_add_up_and_constant_column(spark):
    rng = np.random.default_rng(1)
    vals = rng.exponential(8, 3000).round(2).tolist() + [-1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = charts.histogram(df, "x", bins=20).collect()
    assert [r["bin"] for r in h] == list(range(1, 21))
    assert sum(r["count"] for r in h) == 3001
    finite = [v for v in vals if v is not None and v == v]
    expected, _ = np.histogram(finite, bins=20, range=(min(finite), max(finite)))
    assert [r["count"] for r in h] == expected.tolist()
    const = charts.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in const] == [(1, 2.0, 2.0, 2)]


def test_box_stats_against_numpy(spark):
    rng = np.random.default_rng(2)
    rows = [("a", float(v)) for v in rng.gamma(2.5, 28, 2000)] + [("b", 1.0), ("b", None)]
    box = {r["g"]: r for r in charts.box_stats(spark.createDataFrame(rows, "g string, v double"), "v", "g").collect()}
    a = np.array([v for g, v in rows if g == "a"])
    q1, med, q3 = np.quantile(a, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box["a"]["median"] == pytest.approx(med)
    assert box["a"]["upper_whisker"] == a[a <= hi].max()
    assert box["a"]["outliers"] == int(((a < lo) | (a > hi)).sum())
    assert (box["b"]["n"], box["b"]["q1"], box["b"]["outliers"]) == (1, 1.0, 0)


def test_ranking(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 9.0, 9.0, None, float("nan"), 1.0]], "v double")
    assert [(r["rank"], r["value"]) for r in ranking.extreme_values(df, "v", n=3).collect()] == [(1, 9.0), (2, 9.0), (3, 5.0)]
    assert ranking.extreme_values(df, "v", n=50).count() == 4
    s = spark.createDataFrame([(x,) for x in ["b", "a", "b", "a ", "c", None]], "s string")
    assert [(r["rank"], r["value"], r["count"]) for r in ranking.frequent_values(s, "s", n=3).collect()] == [
        (1, "b", 2), (2, "a", 1), (3, "a ", 1)]
    assert [r["value"] for r in ranking.frequent_values(s, "s", n=2, most=False).collect()] == ["a ", "c"]


def test_box_figures_do_not_put_a_whole_group_in_order(spark):
    df = spark.range(10_000_000).select((F.col("id") % 2).cast("string").alias("g"), F.col("id").cast("double").alias("v"))
    for figures in (charts.box_stats(df, "v", "g"), charts.distributions(df, ["v"], "g")):
        plan = figures._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

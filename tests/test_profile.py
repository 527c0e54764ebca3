"""Profiling operators on hand-built tables with nulls, NaN and repeats."""

from __future__ import annotations

import math

import pytest

from tablescope.operators import profile as P


def test_numeric_and_moment_statistics_skip_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,), (float("nan"),)], "v double")
    stats = P.numeric_stats(df, "v").first()
    assert (stats["total"], stats["non_null"], stats["nulls"], stats["distinct"]) == (4, 2, 2, 2)
    assert stats["mean"] == 2.0 and stats["std"] == pytest.approx(math.sqrt(2))
    moments = {r["column_name"]: r for r in P.moment_summary(df).collect()}["v"]
    assert (moments["count"], moments["nulls"], moments["std_pop"]) == (2, 2, 1.0)


def test_numeric_stats_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = P.numeric_stats(df, "v").first()
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 4.75)


def test_column_roles_half_distinct_is_text_and_dates_need_values(spark):
    df = spark.createDataFrame(
        [("a", "1.5", "2024-01-02", None), ("a", "1e3", "01/31/2024", None), ("b", "2", "2024-02-03 10:00:00", None),
         ("b", None, None, None)],
        "s string, n string, d string, empty string",
    )
    roles = {r["column_name"]: r for r in P.column_roles(df).collect()}
    assert roles["s"]["is_text"] and not roles["s"]["is_categorical"]
    assert roles["n"]["is_numeric"]
    assert roles["d"]["is_date"]
    assert not roles["empty"]["is_date"]


def test_semantic_types_follow_the_name_rules(spark):
    df = spark.createDataFrame([("x", "y", "z", 1.0, 2)], "country string, state string, sales_rep string, paid double, n int")
    got = {r["column_name"]: r["semantic_type"] for r in P.semantic_types(df).collect()}
    assert got == {"country": "count", "state": "status", "sales_rep": "amount", "paid": "id", "n": "numeric"}


def test_missing_report_counts_nan_as_missing_and_orders_by_count(spark):
    df = spark.createDataFrame([(None, float("nan"), 1), ("a", None, 2), (None, 1.0, 3)], "s string, d double, k int")
    rows = P.missing_report(df).collect()
    assert [(r["column_name"], r["missing_count"]) for r in rows] == [("d", 2), ("s", 2)]
    assert rows[0]["missing_pct"] == pytest.approx(200 / 3)


def test_column_profile_distinct_first_values_and_median(spark):
    rows = [(3, "b", 1.0, True), (1, None, 2.0, False), (2, "a", float("nan"), None), (4, "a", 4.0, True), (5, "c", None, True),
            (6, "d", 5.0, False), (7, "e", 6.0, True)]
    df = spark.createDataFrame(rows, "id bigint, s string, x double, f boolean")
    prof = {r["column_name"]: r for r in P.column_profile(df, order_by=["id"]).collect()}
    assert prof["s"]["first_values"] == ["a", "b", "a", "c", "d"]
    assert prof["s"]["distinct_count"] == 5 and prof["s"]["nulls"] == 1
    assert prof["x"]["nulls"] == 2 and prof["x"]["median"] == 4.0
    assert prof["f"]["is_numeric"] and prof["f"]["mean"] == pytest.approx(4 / 6)
    assert prof["id"]["dtype"] == "bigint" and not prof["s"]["is_numeric"]


def test_first_values_of_a_sparse_column_look_past_the_head(spark):
    rows = [(i, "v%d" % i if i >= 500 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "id bigint, s string")
    got = {r["column_name"]: r["first_values"] for r in P.first_values(df, ["id"], k=3, head_rows=50).collect()}
    assert got["s"] == ["v500", "v501", "v502"]
    assert got["id"] == ["0", "1", "2"]


def test_narrow_types(spark):
    df = spark.createDataFrame([(1, 300, 70000, 1.5, "a"), (-5, 2, 1, 1e300, "a"), (None, 3, 2, float("nan"), "b")],
                               "a bigint, b bigint, c bigint, d double, s string")
    got = {r["column_name"]: r for r in P.narrow_types(df).collect()}
    assert [got[c]["to_type"] for c in "abcd"] == ["tinyint", "smallint", "int", "double"]
    assert got["s"]["low_cardinality"] is False and got["a"]["low_cardinality"] is None


def test_correlation_matrix_is_symmetric_with_pair_counts(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5), (2.0, 3.0, 5), (4.0, 4.0, 5), (None, 9.0, 5), (7.0, None, 5)], "x double, y double, c int")
    m = {(r["col_a"], r["col_b"]): r for r in P.correlation_matrix(df).collect()}
    assert m[("x", "y")]["r"] == pytest.approx(13 / 14) and m[("y", "x")]["r"] == m[("x", "y")]["r"]
    assert m[("x", "y")]["n"] == 3 and m[("x", "x")]["r"] == 1.0
    assert m[("x", "c")]["r"] is None
    top = P.strongest_correlations(P.correlation_matrix(df), k=5).collect()
    assert [(r["rank"], r["col_a"], r["col_b"]) for r in top] == [(1, "x", "y")]
    labels = {(r["col_a"], r["col_b"]): (r["strength"], r["direction"]) for r in P.correlation_labels(P.correlation_matrix(df)).collect()}
    assert labels[("x", "y")] == ("Strong", "positive") and labels[("x", "c")] == (None, None)


def test_categorical_stats_and_category_summary_rank_ties_by_value(spark):
    df = spark.createDataFrame([("NA",), ("na",), ("EMEA",), ("EMEA",), ("NA",), (None,)], "region string")
    r = P.categorical_stats(df, "region").first()
    assert (r["most_common"], r["most_common_count"], r["distinct"], r["nulls"]) == ("EMEA", 2, 3, 1)
    assert r["top5"] == ["EMEA", "NA", "na"]
    summary = sorted(P.category_summary(df).collect(), key=lambda s: s["rank"])
    assert [(s["rank"], s["value"], s["distinct_count"]) for s in summary] == [(1, "EMEA", 3), (2, "NA", 3), (3, "na", 3)]


def test_dataset_summary_sizes_and_roles(spark):
    df = spark.createDataFrame([(1, "ab", 2.0, True), (2, None, None, None)], "i int, s string, d double, b boolean")
    r = P.dataset_summary(df).first()
    assert r["rows"] == 2 and r["columns"] == 4 and r["total_nulls"] == 3
    assert r["size_bytes"] == 4 * 2 + 2 + 8 + 1
    assert r["numeric_columns"] == ["i", "d", "b"]


def test_distinct_counts_take_one_kind_of_column_at_a_time(spark):
    df = spark.createDataFrame([(1, True, 0.0, "a"), (2, None, -0.0, "a "), (2, True, float("nan"), None)], "i int, b boolean, d double, s string")
    counts = P.distinct_counts(df)
    assert {r["column_name"]: r["distinct_count"] for r in counts.collect()} == {"i": 2, "b": 1, "d": 1, "s": 2}
    # Whole numbers and flags together, floating values and text apart.
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 3

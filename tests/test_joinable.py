"""Joinable columns, against exact sets of values."""

from __future__ import annotations

from itertools import combinations

import pytest

from tablescope.operators.joinable import joinable_columns
from tablescope.plans import lake
from tablescope.sources.tables import SERVICE_TABLES, read_table


def _exact(tables, least):
    """{pair: (values, values, containment)} from whole sets."""
    sets = {}
    for name, df in tables.items():
        for c, kind in df.dtypes:
            if kind == "string":
                sets[name, c] = {r[0] for r in df.select(f"`{c}`").distinct().collect()} - {None}
    found = {}
    for a, b in combinations(sets, 2):
        if a[0] != b[0] and sets[a] and sets[b]:
            share = len(sets[a] & sets[b]) / min(len(sets[a]), len(sets[b]))
            if share >= least:
                found[(*a, *b)] = (len(sets[a]), len(sets[b]), share)
    return found


def _found(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}


def test_service_tables_match_exact_sets(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in SERVICE_TABLES if name != "export_files"}
    found = _found(lake.joinable_columns(spark, sf001))
    assert found == _exact(tables, 0.5)
    assert ("content_interactions", "seller_id", "deals", "sales_rep") in found


def test_sampled_columns_stay_within_five_percent(spark):
    spread = lambda start, stop, name: spark.range(start, stop).selectExpr(f"concat('v', id) as `{name}`")
    tables = {"few": spread(0, 3000, "a.b"), "many": spread(1000, 60_000, "c"), "others": spread(59_000, 99_000, "d"), "half": spread(30_000, 99_000, "e")}
    tables["many"] = tables["many"].unionByName(tables["many"])  # repeated rows change nothing
    exact, found = _exact(tables, 0.0), _found(joinable_columns(tables, sampled=8000))
    assert set(found) == {pair for pair, (_, _, share) in exact.items() if share >= 0.5}
    for pair, figures in found.items():
        assert figures == pytest.approx(exact[pair], rel=0.05)


def test_columns_without_values_and_tables_without_text(spark):
    empty = spark.createDataFrame([(None, 1)], "a string, n int")
    assert joinable_columns({"x": empty, "y": empty.select("n")}).count() == 0
    text = spark.createDataFrame([("q", 1), (None, 2)], "t string, n int")
    assert _found(joinable_columns({"x": empty, "y": text, "z": text})) == {("y", "t", "z", "t"): (1, 1, 1.0)}

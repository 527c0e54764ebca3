"""Access at the time of use, and differences between table versions, against step-by-step versions."""

from __future__ import annotations

import os

import pytest
from catalog_replay import replay

from tablescope.operators.catalog import table_diff
from tablescope.plans import catalog as plan
from tablescope.sources.tables import read_table


def _rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def _via(use, user, at, datasets, changes, grants):
    """How the use was allowed, from a replay of everything up to that moment."""
    until = [c for c in changes if c["requested_at"] <= at]
    now = replay(datasets, until)
    row = now.get(use)
    if row is None or row["upload_date"] > at:
        return None
    if row["uploaded_by"] == user:
        return "owner"
    cleared = None
    for d in {c["requested_at"] for c in until if c["action"] == "delete" and c["dataset_id"] == use}:
        before = replay(datasets, [c for c in until if c["requested_at"] < d])
        after = replay(datasets, [c for c in until if c["requested_at"] <= d])
        if use in before and use not in after:
            cleared = max(cleared or d, d)
    live = [g for g in grants if g["dataset_id"] == use and g["user_email"] == user and g["granted_date"] <= at]
    if any(cleared is None or g["granted_date"] > cleared for g in live):
        return "grant"
    return "public" if row["is_public"] else None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_access_at_use_matches_a_replay_for_each_moment(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    datasets, changes, grants, sessions = (_rows(spark, path, n) for n in ("datasets", "catalog_changes", "dataset_grants", "analysis_sessions"))
    expected = {}
    for s in sessions:
        for i, d in enumerate(s["datasets_used"] or [], 1):
            via = _via(d, s["user_email"], s["created_date"], datasets, changes, grants)
            expected[s["session_id"], i] = (s["user_email"], d, s["created_date"], via is not None, via)
    got = plan.access_at_use(spark, path).collect()
    assert len(got) == len(expected) and {(r["session_id"], r["position"]): tuple(r)[2:] for r in got} == expected


def test_diff_lists_each_kind_of_change(spark):
    kind = "id string, name string, size double, tags array<string>, other int"
    before = [("a", "x", 1.0, [], 1), ("b", None, float("nan"), None, 1), ("c", "x", 1.0, ["p", "q"], 1), ("d", "x", 1.0, None, 1), ("e", "", 1.0, ["p"], 1)]
    after = [("a", "x", 1.0, [], 1), ("b", None, float("nan"), None, 1), ("c", "x", 2.0, ["q", "p"], 1), ("f", "x", 1.0, None, 1), ("e", None, 1.0, ["p", None], 1)]
    old, new = spark.createDataFrame(before, kind), spark.createDataFrame(after, kind)
    expected = {"c": ("changed", ["size", "tags"]), "d": ("removed", []), "f": ("added", []), "e": ("changed", ["name", "tags"])}
    for buckets in (1, 65536):
        assert {r["id"]: (r["change"], r["changed_columns"]) for r in table_diff(old, new, buckets=buckets).collect()} == expected
    assert table_diff(old, old).count() == 0
    lists = [spark.createDataFrame([("a", "", 0.0, tags, 0)], kind) for tags in ([], None)]
    assert [tuple(r) for r in table_diff(*lists).collect()] == [("a", "changed", ["tags"])]


def test_catalog_diff_compares_the_two_states(spark, sf001):
    before = {r["id"]: r for r in _rows(spark, sf001, "datasets")}
    after = replay(list(before.values()), _rows(spark, sf001, "catalog_changes"))
    columns = [c for c in read_table(spark, sf001, "datasets").columns if c != "id"]
    expected = {i: ("added", []) for i in after.keys() - before.keys()} | {i: ("removed", []) for i in before.keys() - after.keys()}
    for i in before.keys() & after.keys():
        differing = [c for c in columns if before[i][c] != after[i][c]]
        if differing:
            expected[i] = ("changed", differing)
    assert {r["id"]: (r["change"], r["changed_columns"]) for r in plan.catalog_diff(spark, sf001).collect()} == expected

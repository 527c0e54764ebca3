"""Catalog maintenance, entitlements and audits against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from catalog_replay import replay
from pyspark.sql import functions as F

from tablescope.operators import catalog as C
from tablescope.plans import catalog as plan
from tablescope.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_queue_matches_a_sequential_replay(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    datasets = [r.asDict() for r in read_table(spark, path, "datasets").collect()]
    changes = [r.asDict() for r in read_table(spark, path, "catalog_changes").collect()]
    expected = replay(datasets, changes)
    got = {r["id"]: r.asDict() for r in plan.catalog_change_apply(spark, path).collect()}
    assert got == expected


def test_name_collisions_chain_through_renames(spark):
    t = dt.datetime(2024, 1, 1)
    schema = (
        "id string, name string, filename string, file_size_mb double, rows bigint, columns int, upload_date timestamp_ntz, "
        "uploaded_by string, description string, tags array<string>, is_public boolean, access_level string"
    )
    base = [("A", "alpha", "a.csv", 1.0, 1, 1, t, "o1", None, [], False, "private"),
            ("B", "beta", "b.csv", 1.0, 1, 1, t, "o2", None, [], True, "public")]
    ch_schema = (
        "change_id bigint, action string, dataset_id string, requested_by string, requested_at timestamp_ntz, name string, "
        "filename string, file_size_mb double, rows bigint, description string, tags array<string>, is_public boolean, access_level string"
    )
    h = dt.timedelta(hours=1)
    changes = [
        (1, "update", "B", "o2", t + h, "gamma", None, None, None, None, None, None, None),
        (2, "insert", "C", "o3", t + 2 * h, "gamma", "c.csv", 2.0, 5, "new", ["x"], False, "team"),
        (3, "update", "B", "o2", t + 3 * h, "delta", None, None, None, None, None, None, None),
        (4, "insert", "D", "o4", t + 4 * h, "alpha", "d.csv", 1.0, 1, None, None, None, None),
        (5, "delete", "D", "someone", t + 5 * h, None, None, None, None, None, None, None, None),
        (4, "insert", "D", "o4", t + 4 * h, "alpha", "d.csv", 1.0, 1, None, None, None, None),
        (6, "archive", "C", "o3", t + 6 * h, None, None, None, None, None, None, None, None),
    ]
    ds = spark.createDataFrame(base, schema)
    cs = spark.createDataFrame(changes, ch_schema)
    out = C.apply_catalog_changes(ds, cs)
    got = {r["id"]: r.asDict() for r in out["catalog"].collect()}
    expected = replay([r.asDict() for r in ds.collect()], [r.asDict() for r in cs.collect()])
    assert got == expected
    assert set(got) == {"C", "D"}
    refused = {r["change_id"]: r["reason"] for r in out["refused"].collect()}
    assert refused == {3: "no such dataset", 5: "requester is not the owner", 6: "unknown action"}


def test_grants_fold_to_latest_then_highest_level(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up grants: one user address in two spellings, and a dataset that no longer exists.
    grants = spark.createDataFrame([
        ("d1", "u@x", "read", "g", t), ("d1", "u@x", "admin", "g", t), ("d1", "u@x", "write", "g", t - dt.timedelta(days=1)),
        ("d1", "U@x", "read", "g", t), ("gone", "u@x", "read", "g", t),
    ], "dataset_id string, user_email string, access_level string, granted_by string, granted_date timestamp_ntz")
    catalog = spark.createDataFrame([("d1",)], "id string")
    got = sorted((r["user_email"], r["access_level"]) for r in C.grants_after_changes(grants, catalog).collect())
    assert got == [("U@x", "read"), ("u@x", "admin")]


def _plain_visibility(users, datasets, grants):
    granted = {(g["dataset_id"], g["user_email"]) for g in grants}
    out = {}
    for u in users:
        for d in datasets:
            if d["uploaded_by"] == u["email"]:
                out[(u["email"], d["id"])] = "owner"
            elif (d["id"], u["email"]) in granted:
                out[(u["email"], d["id"])] = "grant"
            elif d["is_public"]:
                out[(u["email"], d["id"])] = "public"
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entitlements_and_access_audit_match_plain_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    users = read_table(spark, path, "app_users").collect()
    datasets = read_table(spark, path, "datasets").collect()
    grants = read_table(spark, path, "dataset_grants").collect()
    expected = _plain_visibility(users, datasets, grants)
    got = {(r["user_email"], r["dataset_id"]): r["via"] for r in plan.entitlement_report(spark, path).collect()}
    assert got == expected
    ids = {d["id"]: d for d in datasets}
    granted = {(g["dataset_id"], g["user_email"]) for g in grants}
    audit = {(r["session_id"], r["position"]): r for r in plan.access_audit(spark, path).collect()}
    n = 0
    for s in read_table(spark, path, "analysis_sessions").collect():
        for pos, d in enumerate(s["datasets_used"] or [], start=1):
            n += 1
            row = ids.get(d)
            allowed = row is not None and (bool(row["is_public"]) or row["uploaded_by"] == s["user_email"] or (d, s["user_email"]) in granted)
            assert audit[(s["session_id"], pos)]["allowed"] == allowed
    assert n == len(audit)


def test_session_enrichment_retention_and_account_stats(spark, sf001):
    sessions = read_table(spark, sf001, "login_sessions").collect()
    users = {u["email"]: u for u in read_table(spark, sf001, "app_users").collect()}
    expected = {s["session_id"] for s in sessions if s["is_active"] and s["user_email"] in users and users[s["user_email"]]["is_active"]}
    assert {r["session_id"] for r in plan.session_enrichment(spark, sf001).collect()} == expected
    cutoff = dt.datetime(2024, 12, 2)
    kept = {s["session_id"] for s in read_table(spark, sf001, "analysis_sessions").collect()
            if s["last_accessed"] is None or s["last_accessed"] >= cutoff}
    assert {r["session_id"] for r in plan.session_retention(spark, sf001).collect()} == kept
    stats = {r["email"]: r for r in plan.account_stats(spark, sf001).collect()}
    datasets = read_table(spark, sf001, "datasets").collect()
    owners = {d["id"]: d["uploaded_by"] for d in datasets}
    grants = read_table(spark, sf001, "dataset_grants").collect()
    for email in users:
        assert stats[email]["owned"] == sum(1 for d in datasets if d["uploaded_by"] == email)
        shared = {g["dataset_id"] for g in grants if g["user_email"] == email and g["dataset_id"] in owners and owners[g["dataset_id"]] != email}
        assert stats[email]["shared"] == len(shared)


def test_retention_write_reports_removed_count(spark, sf001, tmp_path):
    sessions = read_table(spark, sf001, "analysis_sessions")
    removed = plan.retain_sessions(sessions, str(tmp_path / "kept"), dt.datetime(2025, 1, 1))
    kept = spark.read.parquet(str(tmp_path / "kept")).count()
    assert removed + kept == sessions.count() and removed > 0


def test_upsert_replaces_rows_colliding_on_any_key(spark):
    base = spark.createDataFrame([("1", "a", 1), ("2", "b", 2), ("3", "c", 3)], "id string, name string, v int")
    new = spark.createDataFrame([("4", "b", 9), ("1", "z", 8)], "id string, name string, v int")
    got = sorted(tuple(r) for r in C.upsert_rows(base, new, [["id"], ["name"]]).collect())
    assert got == [("1", "z", 8), ("3", "c", 3), ("4", "b", 9)]
    assert C.delete_rows(base, spark.createDataFrame([("2",)], "id string"), "id").count() == 2


def test_upsert_keeps_the_last_of_new_rows_that_collide(spark):
    schema = "id string, name string, v int"
    base = spark.createDataFrame([("1", "a", 1)], schema)
    new = spark.createDataFrame(
        [("2", "b", 1), ("2", "c", 2), ("3", "c", 3), ("4", None, 4), ("5", None, 5), ("5", None, 5)], schema
    )
    got = sorted((tuple(r) for r in C.upsert_rows(base, new, [["id"], ["name"]], order=["v"]).collect()), key=str)
    assert got == [("1", "a", 1), ("3", "c", 3), ("4", None, 4), ("5", None, 5)]


def test_updates_of_one_key_give_one_row_and_need_the_owner(spark):
    base = spark.createDataFrame([("1", "a", "x", "o1"), ("2", "b", "y", "o2")], "id string, name string, note string, owner string")
    updates = spark.createDataFrame(
        [("1", "p", None, 1, "o1"), ("1", "n", "z", 2, "o1"), ("1", None, None, 3, "o1"), ("1", "q", "q", 9, "o2"), ("2", "q", None, 9, "o1")],
        "id string, name string, note string, at int, by string",
    )
    got = C.update_rows(base, updates, "id", ["name", "note"], order=["at"], owner="owner", requester="by")
    assert sorted(tuple(r) for r in got.collect()) == [("1", "n", "z", "o1"), ("2", "b", "y", "o2")]


def test_many_inserts_of_one_name_leave_the_last(spark, sf001):
    changes = read_table(spark, sf001, "catalog_changes")
    same = spark.range(2000).select(
        *[{
            "change_id": F.col("id").cast(f.dataType),
            "action": F.lit("insert"),
            "dataset_id": F.format_string("%05d", "id"),
            "requested_by": F.lit("o1"),
            "requested_at": F.lit("2024-01-01").cast(f.dataType),
            "name": F.lit("one name"),
        }.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in changes.schema]
    )
    datasets = read_table(spark, sf001, "datasets").where("false")
    events = C._events(datasets, same)
    assert C._collisions(C._replay(events)).count() == 1999
    assert [r["id"] for r in C.apply_catalog_changes(datasets, same)["catalog"].collect()] == ["01999"]


def test_recent_by_key_keeps_five_newest_per_user(spark, sf001):
    rows = plan.recent_by_key(spark, sf001).collect()
    q = read_table(spark, sf001, "question_log").collect()
    by_user = {}
    for r in q:
        by_user.setdefault(r["user_email"], []).append(r)
    expected = {(u, i + 1): r["question_id"] for u, rs in by_user.items()
                for i, r in enumerate(sorted(rs, key=lambda r: (r["asked_at"], r["question_id"]), reverse=True)[:5])}
    assert {(r["user_email"], r["rank"]): r["question_id"] for r in rows} == expected


def test_publish_writes_catalog_grants_and_refusals_once(spark, sf001, tmp_path):
    out = plan.publish_catalog_changes(
        read_table(spark, sf001, "datasets"), read_table(spark, sf001, "catalog_changes"),
        read_table(spark, sf001, "dataset_grants"), str(tmp_path / "published"),
    )
    assert sorted(tuple(r) for r in out["catalog"].collect()) == sorted(tuple(r) for r in plan.catalog_change_apply(spark, sf001).collect())
    assert out["grants"].count() == plan.grants_after_changes(spark, sf001).count()
    assert out["refused"].count() == plan.catalog_change_refusals(spark, sf001).count()
    with pytest.raises(Exception):
        plan.publish_catalog_changes(
            read_table(spark, sf001, "datasets"), read_table(spark, sf001, "catalog_changes"),
            read_table(spark, sf001, "dataset_grants"), str(tmp_path / "published"),
        )


def test_keyed_updates_and_owner_only_deletes(spark):
    base = spark.createDataFrame([("1", "a", "o1"), ("2", "b", "o2")], "id string, name string, owner string")
    updates = spark.createDataFrame([("1", None), ("2", "z")], "id string, name string")
    assert sorted(tuple(r) for r in C.update_rows(base, updates, "id", ["name"]).collect()) == [("1", "a", "o1"), ("2", "z", "o2")]
    # Made-up requests: one from the owner, one from someone else.
    requests = spark.createDataFrame([("1", "o1"), ("2", "o1")], "id string, by string")
    left = C.delete_rows(base, requests, "id", owner="owner", requester="by")
    assert [tuple(r) for r in left.collect()] == [("2", "b", "o2")]


def test_pairs_of_users_and_public_datasets_are_not_moved_again(spark):
    many = spark.range(50_000_000)
    key = F.col("id").cast("string")
    users = many.select(key.alias("email"))
    datasets = many.select(key.alias("id"), key.alias("uploaded_by"), (F.col("id") % 3 == 0).alias("is_public"), F.lit(None).cast("timestamp").alias("upload_date"))
    grants = many.select(key.alias("dataset_id"), key.alias("user_email"))
    plan = C.entitlements(users, datasets, grants)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan

    # A dataset's grants stay apart from those of other datasets of the same slot.
    few = [("a", "b", True, None), ("c", "u1", True, None), ("d", "u1", False, None), ("e", "b", False, None)]
    small = spark.createDataFrame(few, "id string, uploaded_by string, is_public boolean, upload_date timestamp")
    people = spark.createDataFrame([("u1",), ("u2",)], "email string")
    given = spark.createDataFrame([("a", "u1"), ("a", "u1"), ("e", "u2"), ("e", "gone"), ("gone", "u1")], "dataset_id string, user_email string")
    got = sorted((r["user_email"], r["dataset_id"], r["via"]) for r in C.entitlements(people, small, given, slots=1).collect())
    assert got == [("u1", "a", "grant"), ("u1", "c", "owner"), ("u1", "d", "owner"), ("u2", "a", "public"), ("u2", "c", "public"), ("u2", "e", "grant")]

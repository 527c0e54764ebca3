"""Effectiveness analyses on small hand-built visit tables with odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablescope.operators import effectiveness as E

SCHEMA = (
    "interaction_id bigint, ingested_at timestamp_ntz, seller_id string, sales_manager_id string, content_type string, "
    "platform string, business_unit string, time_spent_minutes double, deal_cycle_days double, win_probability double, "
    "deal_value_usd double, content_found boolean, seller_accredited boolean, sm_accredited boolean, actual_win bigint, "
    "help_contacted boolean, ticket_created boolean, interaction_date date"
)


def visits(spark, rows):
    import datetime as dt

    full = []
    for i, r in enumerate(rows):
        base = {
            "interaction_id": i, "ingested_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "seller_id": f"S{i % 3}",
            "sales_manager_id": "M1", "content_type": "faq", "platform": "portal", "business_unit": "u1",
            "time_spent_minutes": None, "deal_cycle_days": None, "win_probability": None, "deal_value_usd": None,
            "content_found": None, "seller_accredited": None, "sm_accredited": None, "actual_win": None,
            "help_contacted": False, "ticket_created": False, "interaction_date": dt.date(2024, 1, 1 + i % 28),
        }
        base.update(r)
        full.append(tuple(base[c.split()[0]] for c in SCHEMA.split(", ")))
    return spark.createDataFrame(full, SCHEMA)


def test_combo_labels_treat_null_flags_as_no_and_best_combo_ties_to_first_label(spark):
    df = visits(spark, [
        {"seller_accredited": True, "sm_accredited": True, "deal_cycle_days": 10.004, "win_probability": 0.5},
        {"seller_accredited": None, "sm_accredited": True, "deal_cycle_days": 10.001, "win_probability": 0.25},
        {"seller_accredited": False, "sm_accredited": None, "deal_cycle_days": float("nan")},
    ])
    combos = {r["label"]: r for r in E.combo_performance(df).collect()}
    assert set(combos) == {"Seller: Yes, SM: Yes", "Seller: No, SM: Yes", "Seller: No, SM: No"}
    assert combos["Seller: No, SM: No"]["cycle_mean"] is None
    assert combos["Seller: No, SM: No"]["cycle_count"] == 0
    best = E.best_combo(E.combo_performance(df)).collect()
    assert [(b["label"], b["avg_deal_cycle"]) for b in best] == [("Seller: No, SM: Yes", 10.0)]


def test_median_split_of_complete_and_of_all_visits(spark):
    times = [1.0, 2.0, 2.0, 3.0, None]
    df = visits(spark, [{"time_spent_minutes": t, "deal_cycle_days": 10.0 * (i + 1), "content_found": i % 2 == 0}
                        for i, t in enumerate(times)])
    seg = {r["segment"]: r for r in E.usage_segments(df).collect()}
    assert seg["High Usage"]["cycle_mean"] == 40.0
    assert seg["Low Usage"]["cycle_mean"] == pytest.approx(20.0)
    all_seg = {r["segment"]: r for r in E.usage_segments_all(df).collect()}
    assert all_seg["High Usage"]["cycle_count"] == 1
    assert all_seg["Low Usage"]["cycle_count"] == 4


def test_cohort_significance_skips_null_outcomes_and_needs_both_groups(spark):
    rows = [{"seller_accredited": True, "content_found": f} for f in (True, True, False, None)]
    rows += [{"seller_accredited": False, "content_found": f} for f in (False, False, True)]
    rows += [{"seller_accredited": None, "content_found": True}]
    r = E.cohort_significance(visits(spark, rows)).first()
    assert (r["n_a"], r["n_b"]) == (3, 3)
    assert r["t_statistic"] == pytest.approx((2 / 3 - 1 / 3) / math.sqrt((1 / 3) * (2 / 3)))
    only_a = visits(spark, [{"seller_accredited": True, "content_found": True}])
    assert E.cohort_significance(only_a).count() == 0


def test_gap_percentage_is_null_and_gap_rate_zero_without_gaps(spark):
    df = visits(spark, [
        {"content_type": "faq", "content_found": True}, {"content_type": "faq", "content_found": None},
        {"content_type": "guide", "content_found": False}, {"content_type": "guide", "content_found": True},
        {"content_type": "guide", "content_found": False, "seller_id": None},
        {"content_type": None, "content_found": False},
    ])
    pct = {r["content_type"]: r["gap_percentage"] for r in E.gap_percentage(df).collect()}
    rate = {r["content_type"]: r["gap_rate"] for r in E.gap_rate(df).collect()}
    assert pct == {"faq": None, "guide": 50.0}
    assert rate == {"faq": 0.0, "guide": 1.0}
    report = {r["content_type"]: r for r in E.content_gap_report(df).collect()}
    assert (report["guide"]["total_count"], report["guide"]["gap_count"]) == (2, 1)


def test_difficult_searches_use_the_percentile_of_not_found_visits(spark):
    df = visits(spark, [{"content_found": False, "time_spent_minutes": float(t)} for t in range(1, 9)]
                + [{"content_found": True, "time_spent_minutes": 100.0}, {"content_found": False, "time_spent_minutes": float("nan")}])
    r = E.difficult_searches(df).first()
    assert r["count"] == 2
    assert r["mean_time"] == 7.5


def test_conditional_adjust_caps_and_keeps_nulls(spark):
    df = visits(spark, [
        {"seller_accredited": True, "sm_accredited": True, "deal_cycle_days": 40.0, "win_probability": 0.9},
        {"seller_accredited": True, "sm_accredited": True, "deal_cycle_days": None, "win_probability": 0.5},
        {"seller_accredited": True, "sm_accredited": None, "deal_cycle_days": 40.0, "win_probability": 0.9},
    ])
    out = E.conditional_adjust(df, E.accreditation_rules(), keep=["interaction_id", "deal_cycle_days", "win_probability"])
    got = {r["interaction_id"]: (r["deal_cycle_days"], r["win_probability"]) for r in out.collect()}
    assert got[0] == (30.0, 0.95)
    assert got[1][0] is None and got[1][1] == pytest.approx(0.6)
    assert got[2] == (40.0, 0.9)


def test_effectiveness_findings_are_numbered_without_gaps(spark):
    rows = []
    for i in range(200):
        acc = i % 2 == 0
        rows.append({"seller_accredited": acc, "sm_accredited": i % 3 == 0, "content_found": acc or i % 5 == 0,
                     "time_spent_minutes": float(i), "deal_cycle_days": 300.0 - i, "win_probability": 0.5})
    out = E.effectiveness_findings(visits(spark, rows)).collect()
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    assert [r["code"] for r in out] == ["accreditation_matters", "usage_shorter_cycles", "best_combination"]


def test_value_shares_sum_to_one_per_column(spark):
    df = visits(spark, [{"platform": p} for p in ("portal", "Portal", "wiki", None, "portal")])
    shares = E.value_shares(df, ["platform"]).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    assert {r["value"]: r["share"] for r in shares}["portal"] == 0.5


def test_quantile_flags_are_false_for_missing_operands(spark):
    df = visits(spark, [{"time_spent_minutes": float(t), "content_found": False, "deal_value_usd": float(t),
                         "deal_cycle_days": float(t)} for t in range(10)] + [{"content_found": False}])
    flags = E.quantile_flags(df).where(F.col("interaction_id") == 10).first()
    assert (flags["content_gap"], flags["high_value_deal"], flags["fast_cycle"]) == (False, False, False)
    counts = E.quantile_flags(df).agg(F.count_if("content_gap"), F.count_if("high_value_deal"), F.count_if("fast_cycle")).first()
    assert tuple(counts) == (3, 2, 3)


def test_certification_effect_matches_pandas(spark, sf001):
    import os

    visits = spark.read.parquet(os.path.join(sf001, "content_interactions.parquet"))
    completions = spark.read.parquet(os.path.join(sf001, "course_completions.parquet"))
    got = {r["certified"]: r for r in E.certification_effect(visits, completions).collect()}
    v = visits.toPandas()
    c = completions.toPandas()
    certified = set(c[c.certification_earned.eq(True)].seller_id.dropna())
    v = v[v.seller_id.notna()]
    flag = v.seller_id.isin(certified)
    for key, group in ((True, v[flag]), (False, v[~flag])):
        assert got[key]["visits"] == len(group)
        found = group.content_found.dropna().astype(float)
        assert got[key]["found_rate"] == pytest.approx(found.mean())
        assert got[key]["mean_cycle"] == pytest.approx(group.deal_cycle_days.mean())
    assert got[True]["p_value"] == got[False]["p_value"]

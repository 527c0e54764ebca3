"""Differential tests: random small visit tables (with nulls and NaN) against short pandas expressions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablescope.functions.quantiles import exact_quantiles
from tablescope.operators import effectiveness as E

flags = st.sampled_from([True, False, None])
times = st.one_of(st.none(), st.just(float("nan")), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2)))
rows = st.lists(st.tuples(st.sampled_from(["faq", "guide", "video", None]), flags, flags, flags, times, times,
                          st.sampled_from(["S1", "S2", None]), times), min_size=1, max_size=40)
SCHEMA = ("content_type string, content_found boolean, seller_accredited boolean, sm_accredited boolean, "
          "time_spent_minutes double, deal_cycle_days double, seller_id string, win_probability double")


def _pdf(data):
    pdf = pd.DataFrame(data, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    for c in ("time_spent_minutes", "deal_cycle_days", "win_probability"):
        pdf[c] = pdf[c].astype(float)
    return pdf


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_gap_report_matches_pandas(spark, data):
    pdf = _pdf(data)
    got = {r["content_type"]: r for r in E.content_gap_report(spark.createDataFrame(data, SCHEMA)).collect()}
    typed = pdf[pdf.content_type.notna()]
    assert set(got) == set(typed.content_type.unique())
    for ct, g in typed.groupby("content_type"):
        named = g[g.seller_id.notna()]
        gaps = int((named.content_found == False).sum())
        mean_time = g[g.content_found == False].time_spent_minutes.mean()
        assert got[ct]["total_count"] == len(named) and got[ct]["gap_count"] == gaps
        assert _close(got[ct]["gap_mean_time"], None if pd.isna(mean_time) else float(mean_time))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_combo_counts_and_median_match_pandas(spark, data):
    pdf = _pdf(data)
    df = spark.createDataFrame(data, SCHEMA)
    got = {r["label"]: r for r in E.combo_performance(df).collect()}
    label = ("Seller: " + pdf.seller_accredited.map(lambda v: "Yes" if v is True else "No")
             + ", SM: " + pdf.sm_accredited.map(lambda v: "Yes" if v is True else "No"))
    assert set(got) == set(label)
    for lab, g in pdf.groupby(label):
        assert got[lab]["cycle_count"] == int(g.deal_cycle_days.notna().sum())
        win = g.win_probability.mean()
        assert _close(got[lab]["win_mean"], None if pd.isna(win) else round(float(win), 2)) or abs(got[lab]["win_mean"] - win) <= 0.0051
    med = exact_quantiles(df, "time_spent_minutes", [0.5]).first()["q0"]
    vals = pdf.time_spent_minutes.dropna()
    assert _close(med, float(np.median(vals)) if len(vals) else None)

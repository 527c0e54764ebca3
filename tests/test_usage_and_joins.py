"""Dataset usage, service totals, join checks and outcomes by role, against counts over the same rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tablescope.plans import catalog, lake
from tablescope.sources.tables import read_table


def test_usage_and_totals(spark, sf001):
    sessions = read_table(spark, sf001, "analysis_sessions").collect()
    datasets, users = read_table(spark, sf001, "datasets").collect(), read_table(spark, sf001, "app_users").collect()
    for r in catalog.dataset_usage(spark, sf001).collect():
        by = [s for s in sessions if r["dataset_id"] in (s["datasets_used"] or [])]
        last = max((s["last_accessed"] or s["created_date"] for s in by), default=None)
        assert (r["sessions"], r["users"], r["last_used"]) == (len(by), len({s["user_email"] for s in by}), last)
    t = catalog.service_totals(spark, sf001).first()
    assert (t["total_users"], t["admin_users"]) == (len(users), sum(u["role"] == "admin" for u in users))
    assert (t["total_datasets"], t["total_rows"]) == (len(datasets), sum(d["rows"] for d in datasets))


def test_join_figures(spark, odd):
    columns = {"content_interactions": "seller_id", "course_completions": "seller_id", "support_tickets": "seller_id", "deals": "sales_rep"}
    ids = {t: Counter(r[0] for r in read_table(spark, odd, t).select(c).collect() if r[0] is not None) for t, c in columns.items()}
    rows = lake.join_feasibility(spark, odd).collect()
    assert len(rows) == 6
    for r in rows:
        a, b = ids[r["left_dataset"]], ids[r["right_dataset"]]
        clean = {k.strip(" ").lower() for k in a} & {k.strip(" ").lower() for k in b}
        assert tuple(r)[2:] == (
            len(a), len(b), len(a.keys() & b.keys()), len(clean), sum(n for k, n in a.items() if k in b),
            sum(n for k, n in b.items() if k in a), sum(n * b[k] for k, n in a.items()),
        )


def test_outcomes_use_the_first_column_of_each_role(spark, sf001):
    rows = lake.category_outcomes(spark, sf001).collect()
    visits = read_table(spark, sf001, "content_interactions").toPandas()
    for r in (r for r in rows if r["dataset"] == "content_interactions"):
        part = visits[visits["content_type"] == r["category"]]
        assert r["rows"] == len(part) and r["win_column"] == "win_probability"
        assert r["value_mean"] == pytest.approx(part["deal_value_usd"].mean())
    assert {r["dataset"] for r in rows} == {"content_interactions", "support_tickets", "deals"}

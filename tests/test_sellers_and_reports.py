"""Certification timing, table samples and per-upload reports, against plain computations over the same rows."""

from __future__ import annotations

import pytest

from tablescope.operators import effectiveness
from tablescope.plans import exports, lake, sellers
from tablescope.sources.tables import read_table


@pytest.mark.parametrize("place", ["sf001", "odd"])
def test_visits_before_and_after_certification(spark, place, request):
    folder = request.getfixturevalue(place)
    done = read_table(spark, folder, "course_completions").toPandas()
    visits = read_table(spark, folder, "content_interactions").toPandas()
    first = done[done["certification_earned"].eq(True)].groupby("seller_id")["completion_date"].min()
    visits = visits[visits["seller_id"].isin(first.index)]
    before = visits["interaction_timestamp"] < visits["seller_id"].map(first)
    rows = {r["period"]: r for r in sellers.certification_timing(spark, folder).collect()}
    assert set(rows) == {"before" if b else "after" for b in before}
    for period, part in (("before", visits[before]), ("after", visits[~before])):
        if len(part):
            assert rows[period]["visits"] == len(part)
            assert rows[period]["found_rate"] == pytest.approx(part["content_found"].dropna().astype(float).mean())
            assert rows[period]["cycle_mean"] == pytest.approx(part["deal_cycle_days"].mean())
    assert len({(r["t_statistic"], r["p_value"], r["significant"]) for r in rows.values()}) == 1


def test_samples_have_equal_shares(spark, sf001):
    rows = lake.table_samples(spark, sf001).collect()
    for name, df in lake.collection(spark, sf001).items():
        table, mine = df.toPandas(), [r for r in rows if r["dataset"] == name]
        texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        fits = [c for c in texts if 0.01 < table[c].nunique() / len(table) < 0.3]
        if len(table) <= 1000 or not fits:
            assert [tuple(r)[1:] for r in mine] == [(None, None, len(table), min(len(table), 1000))]
        else:
            sizes = table[fits[0]].value_counts()
            quota = max(1, 1000 // len(sizes))
            assert {tuple(r)[1:] for r in mine} == {(fits[0], v, n, min(n, quota)) for v, n in sizes.items()}


def test_each_upload_is_analysed_by_itself(spark, sf001):
    rows = {r["file_id"]: r for r in exports.upload_effectiveness_report(spark, sf001).collect()}
    data = exports.export_import(spark, sf001).cache()
    assert set(rows) == {r[0] for r in data.select("file_id").distinct().collect()}
    for file_id in sorted(rows)[:4]:
        one, got = data.where(data["file_id"] == file_id), rows[file_id]
        tests = [effectiveness.cohort_significance(one).first(), effectiveness.usage_significance(one).first()]
        r = effectiveness.usage_cycle_correlation(one, fail_when_empty=False).first()["r"]
        want = [*(t and t["p_value"] for t in tests), r]
        assert [got["accreditation_p"], got["usage_p"], got["usage_r"]] == [w if w is None else pytest.approx(w) for w in want]
        assert got["interactions"] == one.count()
    data.unpersist()

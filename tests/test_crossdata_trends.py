"""Cross-dataset matching, positional alignment and daily trends."""

from __future__ import annotations

import datetime as dt
import difflib

import pytest
from pyspark.sql import types as T

from tablescope.operators import crossdata as X
from tablescope.operators import trends


def _lake(spark):
    return {
        "first": spark.createDataFrame([(1, "a", 2.0, None)], "customer_id bigint, Region string, amount double, flag boolean"),
        "second": spark.createDataFrame([(1, "x", 3)], T.StructType([
            T.StructField("cust_id", T.LongType()), T.StructField("region ", T.StringType()), T.StructField("amount", T.IntegerType()),
        ])),
        "third": spark.createDataFrame([("k", dt.date(2024, 1, 1))], "code string, created string"),
    }


def test_common_similar_and_numeric_columns(spark):
    lake = _lake(spark)
    cat = X.column_catalog(spark, lake)
    common = {r["name"]: (r["appearances"], r["count"]) for r in X.common_columns(cat).collect()}
    assert common == {"region": (["first.Region", "second.region "], 2), "amount": (["first.amount", "second.amount"], 2)}
    numeric = {r["name"]: r["numeric_appearances"] for r in X.common_numeric_columns(cat).collect()}
    assert numeric == {"amount": ["first.amount", "second.amount"]}
    similar = {(r["column_a"], r["column_b"]): r["ratio"] for r in X.similar_columns(cat, 0.7).collect()}
    assert similar[("customer_id", "cust_id")] == pytest.approx(14 / 18)
    names = [(d, c.lower(), p) for d, df in lake.items() for p, c in enumerate(df.columns)]
    order = list(lake)
    brute = set()
    for da, a, _ in names:
        for db, b, _ in names:
            if order.index(da) < order.index(db) and a != b and difflib.SequenceMatcher(None, a, b).ratio() >= 0.7:
                brute.add((a, b))
    assert {(a.lower(), b.lower()) for a, b in similar} == brute


def test_positional_alignment_pads_the_shorter_side(spark):
    a = spark.createDataFrame([(3, 30.0), (1, 10.0), (2, float("nan"))], "k int, v double")
    b = spark.createDataFrame([("y", 2.0), ("x", 1.0)], "k string, v double")
    al = X.align_by_position(X.positional_series(a, "v", ["k"], "k"), X.positional_series(b, "v", ["k"], "k"))
    rows = sorted((r["position"], r["a"], r["b"]) for r in al.collect())
    assert rows[0] == (1, 10.0, 1.0) and rows[2] == (3, 30.0, None)
    corr = X.correlate_aligned(al).first()
    assert corr["n"] == 1 and corr["r"] is None and corr["strength"] is None


def test_trend_stats_use_day_numbers_not_calendar_gaps(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, d), float(v)) for d, v in ((1, 1), (2, 2), (30, 3))] + [(None, 9.0)],
                               "ts timestamp_ntz, v double")
    stats = trends.trend_stats(trends.daily_mean(df, "s", "ts", "v")).first()
    assert (stats["days"], stats["slope"], stats["direction"], stats["volatility"]) == (3, 1.0, "Increasing", 1.0)


def test_trend_correlation_over_shared_days(spark):
    def series(values):
        return spark.createDataFrame([(dt.datetime(2024, 1, d), float(v)) for d, v in values], "ts timestamp_ntz, v double")

    daily = trends.daily_means([
        ("a", series([(1, 1), (2, 2), (3, 3), (4, 9)]), "ts", "v"),
        ("b", series([(1, 2), (2, 4), (3, 6)]), "ts", "v"),
        ("c", series([(1, 5), (2, 5), (3, 5), (5, 1)]), "ts", "v"),
    ])
    got = {(r["series_a"], r["series_b"]): (r["n_days"], r["r"]) for r in trends.trend_correlation(daily, ["a", "b", "c"]).collect()}
    aligned = [tuple(r) for r in trends.align_by_day(daily, ["a", "b", "c"]).collect()]
    assert aligned == [(dt.date(2024, 1, d), float(d), 2.0 * d, 5.0) for d in (1, 2, 3)]
    assert got[("a", "b")] == (3, pytest.approx(1.0))
    assert got[("a", "c")] == (3, None)


def test_findings_and_type_distribution(spark):
    lake = _lake(spark)
    kinds = {(r["dataset"], r["kind"]): r["count"] for r in X.type_distribution(spark, lake).collect()}
    assert kinds[("first", "Numeric")] == 2 and kinds[("third", "Date/Time")] == 0 and kinds[("third", "Categorical")] == 2
    temporal = {(r["dataset"], r["column_name"]) for r in X.temporal_columns(spark, lake).collect()}
    assert temporal == {("third", "created")}
    findings = [(r["position"], r["code"], r["subject"]) for r in X.cross_dataset_findings(spark, lake).collect()]
    assert findings[0][1] == "shared_columns" and findings[0][2] == "amount"
    assert [f[0] for f in findings] == list(range(1, len(findings) + 1))


def _daily(start, counts):
    """One row per record: ``counts[i]`` records on the i-th day."""
    return [(start + dt.timedelta(days=i),) for i, n in enumerate(counts) for _ in range(n)]


def test_planted_spikes_and_gaps_are_found_and_a_weekly_rhythm_is_not(spark):
    start, week = dt.date(2024, 1, 1), [30, 60, 20, 25, 5, 0, 1]
    plain, odd = week * 12, week * 12
    odd[30], odd[43] = 200, 0
    days = lambda counts: spark.createDataFrame([*_daily(start, counts), (None,)], "day date")
    got = trends.anomalous_days([("plain", days(plain), "day"), ("odd", days(odd), "day"), ("short", days([3, 0, 4]), "day")]).collect()
    assert {(r["dataset"], (r["day"] - start).days): r["anomaly"] for r in got if r["anomaly"]} == {("odd", 30): "spike", ("odd", 43): "drop"}
    figures = {(r["dataset"], (r["day"] - start).days): r for r in got}
    assert len(figures) == 84 + 84 + 3
    assert figures["odd", 43]["rows"] == 0 and figures["odd", 43]["expected"] == 60.0
    assert figures["odd", 43]["score"] == pytest.approx(-60 / 60**0.5)
    assert figures["short", 1]["rows"] == 0 and figures["short", 1]["expected"] is None

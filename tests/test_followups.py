"""Ticket follow-ups against a plain pairwise check on small data."""

from __future__ import annotations

import datetime as dt
import os
import random

from tablescope.operators import followups


def test_next_event_window_edges(spark):
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    visits = spark.createDataFrame(
        [("s1", t), ("s1", t + dt.timedelta(days=6, hours=23)), ("s2", t), ("s3", None), (None, t)], "seller string, ts timestamp_ntz"
    )
    events = spark.createDataFrame(
        [("s1", t), ("s1", t + dt.timedelta(days=13, hours=22)), ("s2", t - dt.timedelta(seconds=1)),
         ("s2", t + dt.timedelta(days=7, seconds=1))],
        "seller string, at timestamp_ntz",
    )
    got = sorted(((r["seller"] or "", r["ts"] or dt.datetime.min), r["next_event"])
                 for r in followups.next_event_within(visits, events, "seller", "ts", "at", 7 * 86400).collect())
    assert [n for _, n in got] == [None, t, t + dt.timedelta(days=13, hours=22), None, None]


def test_busy_seller_within_minutes(spark):
    rng, start = random.Random(3), dt.datetime(1969, 12, 31, 22)
    visits, events = ([start + dt.timedelta(seconds=rng.randrange(20_000)) for _ in range(n)] for n in (900, 60))
    for seconds in (45, 1500):
        got = followups.next_event_within(
            spark.createDataFrame([("s", t) for t in visits], "seller string, ts timestamp_ntz"),
            spark.createDataFrame([("s", t) for t in events], "seller string, at timestamp_ntz"), "seller", "ts", "at", seconds,
        ).collect()
        limit = dt.timedelta(seconds=seconds)
        expected = [(t, min((e for e in events if t <= e <= t + limit), default=None)) for t in visits]
        assert sorted(map(str, expected)) == sorted(str((r["ts"], r["next_event"])) for r in got)


def test_ticket_followups_match_pairwise_check(spark, sf001):
    visits = spark.read.parquet(os.path.join(sf001, "content_interactions.parquet"))
    tickets = spark.read.parquet(os.path.join(sf001, "support_tickets.parquet"))
    got = {r["content_type"]: r for r in followups.ticket_followups(visits, tickets).collect()}
    by_seller = {}
    for tk in tickets.collect():
        if tk["seller_id"] is not None and tk["submission_date"] is not None:
            by_seller.setdefault(tk["seller_id"], []).append(tk["submission_date"])
    expected = {}
    for v in visits.collect():
        if v["content_found"] is False and v["seller_id"] is not None and v["content_type"] is not None:
            n, f = expected.get(v["content_type"], (0, 0))
            t = v["interaction_timestamp"]
            hit = any(t <= s <= t + dt.timedelta(days=7) for s in by_seller.get(v["seller_id"], []))
            expected[v["content_type"]] = (n + 1, f + int(hit))
    assert {k: (r["not_found_visits"], r["followed_by_ticket"]) for k, r in got.items()} == expected

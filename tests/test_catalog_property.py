"""Random change queues against the one-request-at-a-time replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalog_replay import replay
from tablescope.operators import catalog as C

DATASETS = (
    "id string, name string, filename string, file_size_mb double, rows bigint, columns int, upload_date timestamp_ntz, "
    "uploaded_by string, description string, tags array<string>, is_public boolean, access_level string"
)
CHANGES = (
    "change_id bigint, action string, dataset_id string, requested_by string, requested_at timestamp_ntz, name string, "
    "filename string, file_size_mb double, rows bigint, description string, tags array<string>, is_public boolean, "
    "access_level string"
)
IDS = ["A", "B", "C", "D"]
NAMES = ["n1", "n2", "n3"]
OWNERS = ["o1", "o2"]
T0 = dt.datetime(2024, 1, 1)

request = st.tuples(
    st.sampled_from(["insert", "update", "delete", "archive"]), st.sampled_from(IDS), st.sampled_from(OWNERS),
    st.integers(0, 20), st.one_of(st.none(), st.sampled_from(NAMES)), st.one_of(st.none(), st.booleans()),
)
start = st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(NAMES), st.sampled_from(OWNERS)), max_size=3,
                 unique_by=(lambda r: r[0], lambda r: r[1]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start, st.lists(request, min_size=1, max_size=10))
def test_random_queues_match_the_sequential_replay(spark, base, requests):
    # Made-up catalog rows and requests for the test.
    ds_rows = [(i, n, f"{n}.csv", 1.0, 10, 2, T0, o, None, [], False, "private") for i, n, o in base]
    ch_rows = []
    for k, (action, i, who, minute, name, public) in enumerate(requests):
        at = T0 + dt.timedelta(minutes=minute)
        if action == "insert":
            ch_rows.append((k, action, i, who, at, name or "n1", "f.csv", 2.0, 5, "new", ["t"], bool(public), "team"))
        else:
            ch_rows.append((k, action, i, who, at, name, None, None, None, None, None, public, None))
    ch_rows += ch_rows[:1]  # a repeated delivery
    ds = spark.createDataFrame(ds_rows, DATASETS)
    ch = spark.createDataFrame(ch_rows, CHANGES)
    got = {r["id"]: r.asDict() for r in C.apply_catalog_changes(ds, ch)["catalog"].collect()}
    expected = replay([r.asDict() for r in ds.collect()], [r.asDict() for r in ch.collect()])
    assert got == expected

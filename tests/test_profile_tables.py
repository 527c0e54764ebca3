"""Profiles of the shared tables against pandas computations of the same rules."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tablescope.plans import interactions, lake


@pytest.fixture(scope="module")
def visits_pdf(sf001):
    return pd.read_parquet(os.path.join(sf001, "content_interactions.parquet"))


def test_table_profile_counts_and_statistics(spark, sf001, visits_pdf):
    prof = {r["column_name"]: r for r in interactions.table_profile(spark, sf001).collect()}
    assert [prof[c]["position"] for c in visits_pdf.columns] == list(range(1, len(visits_pdf.columns) + 1))
    ordered = visits_pdf.sort_values(["interaction_id", "ingested_at"], kind="mergesort")
    for c in visits_pdf.columns:
        s = visits_pdf[c]
        assert prof[c]["nulls"] == int(s.isna().sum()), c
        assert prof[c]["distinct_count"] == int(s.dropna().nunique()), c
        assert prof[c]["is_categorical"] == (s.dropna().nunique() / len(s) < 0.5), c
        if prof[c]["is_numeric"]:
            v = s.dropna().astype(float)
            assert prof[c]["mean"] == pytest.approx(v.mean()), c
            assert prof[c]["median"] == pytest.approx(float(np.median(v))), c
            assert prof[c]["std"] == pytest.approx(v.std(ddof=1)), c
            assert (prof[c]["min"], prof[c]["max"]) == (pytest.approx(v.min()), pytest.approx(v.max())), c
        else:
            assert prof[c]["mean"] is None
        first = ordered[c].dropna().head(5)
        assert len(prof[c]["first_values"]) == len(first), c
        if s.dtype == object and isinstance(first.iloc[0], str):
            assert prof[c]["first_values"] == list(first), c


def test_dataset_sizes_and_missing_cells(spark, sf001):
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    inventory = {r["dataset"]: r for r in lake.dataset_inventory(spark, sf001).collect()}
    compare = {r["dataset"]: r for r in lake.compare_datasets(spark, sf001).collect()}
    widths = {pa.int64(): 8, pa.float64(): 8, pa.int32(): 4, pa.date32(): 4, pa.bool_(): 1}
    for name in lake.COLLECTION:
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        size = 0
        missing = 0
        for field, column in zip(table.schema, table.columns):
            present = len(column) - column.null_count
            missing += column.null_count
            if pa.types.is_floating(field.type):
                missing += int(pc.sum(pc.is_nan(column)).as_py() or 0)
            if pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
                size += int(pc.sum(pc.binary_length(column)).as_py() or 0)
            elif pa.types.is_timestamp(field.type):
                size += 8 * present
            else:
                size += widths[field.type] * present
        assert inventory[name]["rows"] == table.num_rows
        assert inventory[name]["size_bytes"] == size, name
        assert compare[name]["null_cells"] == missing, name
    total = sum(r["size_bytes"] for r in compare.values())
    assert sum(r["size_share"] for r in compare.values()) == pytest.approx(1.0)
    assert compare["content_interactions"]["size_bytes"] / total == pytest.approx(compare["content_interactions"]["size_share"])

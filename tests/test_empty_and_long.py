"""Profiles of an empty table, exports with very long fields, and integers beyond 64 bits."""

from __future__ import annotations

import pytest

from tablescope.operators import profile
from tablescope.sources.exports import split_csv
from tablescope.sources.files import read_csv


@pytest.mark.parametrize("operator", [profile.column_roles, profile.semantic_types, profile.dataset_summary, profile.narrow_types])
def test_profiles_of_an_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "id long, name string, price double")).count() > 0


def test_long_csv_fields():
    assert split_csv("a,b\n1," + "x" * 200_000 + "\n")[1][0][1] == "x" * 200_000


def test_long_integers_keep_their_digits(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("a,b,c\n1,12345678901234567890," + "9" * 40 + "\n2,7,1\n")
    df = read_csv(spark, str(tmp_path / "ids.csv"))
    assert [t for _, t in df.dtypes] == ["bigint", "decimal(38,0)", "string"]
    assert [str(v) for v in df.orderBy("a").first()] == ["1", "12345678901234567890", "9" * 40]

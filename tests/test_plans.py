"""Plan checks: Python runs only where it must, and results do not depend on partitioning."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import DataFrame

from tablescope.functions.positions import with_row_position
from tablescope.operators import profile

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs whose Python step is the point: parsing uploaded files, scoring name similarity, drawing whole batches.
PYTHON_ALLOWED = {
    "export_import", "export_validation_findings", "export_file_summary", "probe_structure", "register_uploads",
    "export_rejected_files", "similar_columns", "found_rate_intervals",
}


def test_profile_and_positions_do_not_depend_on_partitioning(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "deals.parquet"))

    def same(v):
        # Sums in another order may differ in the last bits.
        if isinstance(v, float):
            return "NaN" if v != v else float(f"{v:.9g}")
        return v

    def norm(rows):
        return sorted((tuple(same(v) for v in r) for r in rows), key=repr)

    a = norm(profile.column_profile(df, order_by=["sales_rep", "close_date", "deal_value"]).collect())
    b = norm(profile.column_profile(df.repartition(13), order_by=["sales_rep", "close_date", "deal_value"]).collect())
    assert a == b
    keyed = df.select("sales_rep", "deal_value").dropDuplicates().where("deal_value IS NOT NULL")
    p1 = {(r["sales_rep"], r["deal_value"]): r["position"] for r in with_row_position(keyed, ["sales_rep", "deal_value"], "sales_rep").collect()}
    p2 = {(r["sales_rep"], r["deal_value"]): r["position"]
          for r in with_row_position(keyed.repartition(5), ["sales_rep", "deal_value"], "sales_rep", ranges=3).collect()}
    assert p1 == p2 and sorted(p1.values()) == list(range(1, len(p1) + 1))

"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The seller-enablement service's own tables.
SERVICE_TABLES = (
    "content_interactions",
    "export_files",
    "course_completions",
    "support_tickets",
    "deals",
    "datasets",
    "dataset_grants",
    "app_users",
    "login_sessions",
    "analysis_sessions",
    "question_log",
    "catalog_changes",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))

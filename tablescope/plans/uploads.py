"""Jobs that profile an uploaded sales table (the CRM export ``deals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import profile
from tablescope.sources.tables import read_table

DEALS = "deals"


def _deals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DEALS)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, column count and non-null values of each column."""
    return profile.table_counts(_deals(spark, folder))


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric, categorical, date or free-text role of each column."""
    return profile.column_roles(_deals(spark, folder)).drop("position")


def semantic_types(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic type of each column from its name, else its data."""
    return profile.semantic_types(_deals(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, columns per role, missing cells and logical size."""
    return profile.dataset_summary(_deals(spark, folder))


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Full statistics of the deal value column."""
    return profile.numeric_stats(_deals(spark, folder), "deal_value")


def categorical_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and most common values of the region column."""
    return profile.categorical_stats(_deals(spark, folder), "region", top=5)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct count and ten most frequent values of every text column."""
    return profile.category_summary(_deals(spark, folder), top=10)


# --- reference SQL (DuckDB dialect, tables as views under their names) ------------

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, 9 AS columns, count({v})::BIGINT AS non_null FROM deals"
    for c, v in [
        ("sales_rep", "sales_rep"), ("region", "region"), ("product", "product"),
        ("deal_value", "CASE WHEN isnan(deal_value) THEN NULL ELSE deal_value END"), ("deal_stage", "deal_stage"), ("close_date", "close_date"),
        ("customer_size", "customer_size"), ("win_probability", "CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END"),
        ("days_in_pipeline", "CASE WHEN isnan(days_in_pipeline) THEN NULL ELSE days_in_pipeline END"),
    ]
)

NUMERIC_STATS_SQL = """
SELECT count(*)::BIGINT AS total, count(v)::BIGINT AS non_null, (count(*) - count(v))::BIGINT AS nulls,
       count(DISTINCT v)::BIGINT AS "distinct", avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75
FROM (SELECT CASE WHEN isnan(deal_value) THEN NULL ELSE deal_value END AS v FROM deals)
"""

CATEGORICAL_STATS_SQL = """
WITH vc AS (SELECT region AS value, count(*) AS cnt FROM deals WHERE region IS NOT NULL GROUP BY region),
top AS (SELECT value, cnt, row_number() OVER (ORDER BY cnt DESC, value) AS rk FROM vc)
SELECT (SELECT count(*) FROM deals)::BIGINT AS total,
       (SELECT count(region) FROM deals)::BIGINT AS non_null,
       (SELECT count(*) - count(region) FROM deals)::BIGINT AS nulls,
       (SELECT count(*) FROM vc)::BIGINT AS "distinct",
       (SELECT value FROM top WHERE rk = 1) AS most_common,
       (SELECT cnt FROM top WHERE rk = 1)::BIGINT AS most_common_count,
       (SELECT list(value ORDER BY rk) FROM top WHERE rk <= 5) AS top5
"""

CATEGORY_SUMMARY_SQL = """
WITH u AS (
  UNPIVOT (SELECT sales_rep, region, product, deal_stage, customer_size FROM deals)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), c AS (SELECT column_name, value, count(*) AS cnt FROM u GROUP BY column_name, value),
d AS (SELECT column_name, count(*) AS dc FROM c GROUP BY column_name),
r AS (SELECT column_name, value, cnt, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk FROM c)
SELECT r.column_name, rk::INT AS rank, value, cnt::BIGINT AS count, dc::BIGINT AS distinct_count
FROM r JOIN d ON d.column_name = r.column_name WHERE rk <= 10
"""

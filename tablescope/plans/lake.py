"""Jobs that compare several of the service's tables as a collection of datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import crossdata, joinable, sampling, trends
from tablescope.session import shared_dir
from tablescope.sources.tables import SERVICE_TABLES, read_table

COLLECTION = ("content_interactions", "course_completions", "support_tickets", "deals")


def collection(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in COLLECTION}


def dataset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, size and column names by kind of each dataset."""
    return crossdata.dataset_inventory(spark, collection(spark, folder))


def common_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column names shared by two or more datasets."""
    return crossdata.common_columns(crossdata.column_catalog(spark, collection(spark, folder)))


def similar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Differently named columns in different datasets whose names are similar."""
    return crossdata.similar_columns(crossdata.column_catalog(spark, collection(spark, folder)), threshold=0.7)


def join_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Shared names that look like identifiers or codes."""
    return crossdata.join_key_candidates(crossdata.common_columns(crossdata.column_catalog(spark, collection(spark, folder))))


def joinable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns of the service's tables that hold each other's values, whatever they are called."""
    return joinable.joinable_columns({name: read_table(spark, folder, name) for name in SERVICE_TABLES if name != "export_files"})


def common_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Shared names that are numeric in at least two datasets."""
    return crossdata.common_numeric_columns(crossdata.column_catalog(spark, collection(spark, folder)))


def compare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets side by side: shape, size, missing cells, kinds and size share."""
    return crossdata.compare_datasets(spark, collection(spark, folder)).orderBy("dataset_pos").drop("dataset_pos")


def type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per kind of each dataset, for the type chart."""
    return crossdata.type_distribution(spark, collection(spark, folder))


def temporal_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Time columns usable for trends, with the numeric columns to trend."""
    return crossdata.temporal_columns(spark, collection(spark, folder))


def cross_dataset_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered cross-dataset findings."""
    return crossdata.cross_dataset_findings(spark, collection(spark, folder))


def table_samples(spark: SparkSession, folder: str) -> DataFrame:
    """A representative sample of every dataset, written to the shared folder, and what each holds."""
    parts = [
        sampling.exploration_sample(df, shared_dir(spark, f"sample-{name}")).select(F.lit(name).alias("dataset"), "*")
        for name, df in collection(spark, folder).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _interaction_series(spark: SparkSession, folder: str, value: Column | str) -> DataFrame:
    return crossdata.positional_series(
        read_table(spark, folder, "content_interactions"), value, ["interaction_id", "ingested_at"], "interaction_id"
    )


def _ticket_series(spark: SparkSession, folder: str, value: Column | str) -> DataFrame:
    return crossdata.positional_series(read_table(spark, folder, "support_tickets"), value, ["ticket_id"], "ticket_id")


def align_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Visit time spent and ticket resolution time side by side by position."""
    return crossdata.align_by_position(
        _interaction_series(spark, folder, "time_spent_minutes"), _ticket_series(spark, folder, "resolution_time_hours")
    )


# Concepts measured in both visits and tickets: (concept, visit column, ticket column).
CONCEPTS = [("deal_cycle", "deal_cycle_days", "deal_cycle_days"), ("win", "win_probability", "win_rate")]


def cross_dataset_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the same concept in visits and tickets, rows aligned by position."""
    aligned = crossdata.align_by_position(
        _interaction_series(spark, folder, F.struct(*[a for _, a, _ in CONCEPTS])),
        _ticket_series(spark, folder, F.struct(*[b for _, _, b in CONCEPTS])),
    )
    names = F.array(*[
        F.struct(F.lit(concept).alias("concept"), F.lit(f"content_interactions_{a}").alias("series_a"),
                 F.lit(f"support_tickets_{b}").alias("series_b"))
        for concept, a, b in CONCEPTS
    ])
    found = crossdata.correlate_aligned(aligned, [(f"a.{a}", f"b.{b}") for _, a, b in CONCEPTS])
    return found.withColumn("of", F.get(names, "pair")).select("of.*", "n", "r", "strength")


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_means([
        ("content_interactions_time_spent_minutes", read_table(spark, folder, "content_interactions"), "interaction_timestamp", "time_spent_minutes"),
        ("deals_deal_value", read_table(spark, folder, "deals"), "close_date", "deal_value"),
        ("support_tickets_resolution_time_hours", read_table(spark, folder, "support_tickets"), "submission_date", "resolution_time_hours"),
    ])


SERIES = ["content_interactions_time_spent_minutes", "deals_deal_value", "support_tickets_resolution_time_hours"]


def daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of a measure per dataset."""
    return _daily(spark, folder)


def anomalous_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a table received unusually many or few records for that weekday."""
    dates = zip(COLLECTION, ("interaction_timestamp", "completion_date", "submission_date", "close_date"))
    return trends.anomalous_days([(name, read_table(spark, folder, name), date) for name, date in dates])


def trend_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Slope, direction, volatility and mean of each daily series."""
    return trends.trend_stats(_daily(spark, folder))


def trend_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the daily series over the days all of them share."""
    return trends.trend_correlation(_daily(spark, folder), SERIES)


# --- reference SQL (DuckDB dialect, tables as views under their names) ------------

DAILY_MEAN_SQL = """
SELECT 'content_interactions_time_spent_minutes' AS series, CAST(interaction_timestamp AS DATE) AS day,
       avg(CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END) AS mean_value
FROM content_interactions WHERE interaction_timestamp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'deals_deal_value', CAST(close_date AS DATE), avg(CASE WHEN isnan(deal_value) THEN NULL ELSE deal_value END)
FROM deals WHERE close_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'support_tickets_resolution_time_hours', CAST(submission_date AS DATE), avg(CASE WHEN isnan(resolution_time_hours) THEN NULL ELSE resolution_time_hours END)
FROM support_tickets WHERE submission_date IS NOT NULL GROUP BY 2
"""

TREND_STATS_SQL = (
    "WITH d AS (" + DAILY_MEAN_SQL + "), n AS (SELECT series, day, mean_value, "
    "(row_number() OVER (PARTITION BY series ORDER BY day) - 1)::DOUBLE AS i FROM d WHERE mean_value IS NOT NULL) "
    "SELECT series, count(*)::BIGINT AS days, regr_slope(mean_value, i) AS slope, "
    "CASE WHEN regr_slope(mean_value, i) > 1e-12 THEN 'Increasing' WHEN regr_slope(mean_value, i) < -1e-12 THEN 'Decreasing' "
    "ELSE 'Stable' END AS direction, stddev_samp(mean_value) AS volatility, avg(mean_value) AS mean "
    "FROM n GROUP BY series HAVING count(*) >= 2"
)

_POSITIONS = """
a AS (SELECT row_number() OVER (ORDER BY interaction_id, ingested_at) AS position, {a} AS a FROM content_interactions),
b AS (SELECT row_number() OVER (ORDER BY ticket_id) AS position, {b} AS b FROM support_tickets)
"""

ALIGN_BY_POSITION_SQL = (
    "WITH " + _POSITIONS.format(a="time_spent_minutes", b="resolution_time_hours")
    + "SELECT coalesce(a.position, b.position)::BIGINT AS position, a.a, b.b FROM a FULL OUTER JOIN b ON a.position = b.position"
)


def _concept_sql(concept: str, a_col: str, b_col: str) -> str:
    return (
        "WITH " + _POSITIONS.format(a=f"CASE WHEN isnan({a_col}) THEN NULL ELSE {a_col} END",
                                    b=f"CASE WHEN isnan({b_col}) THEN NULL ELSE {b_col} END")
        + ", j AS (SELECT a.a, b.b FROM a JOIN b ON a.position = b.position WHERE a.a IS NOT NULL AND b.b IS NOT NULL), "
        + "c AS (SELECT count(*)::BIGINT AS n, CASE WHEN count(*) >= 2 THEN corr(b, a) END AS r FROM j) "
        + f"SELECT '{concept}' AS concept, 'content_interactions_{a_col}' AS series_a, 'support_tickets_{b_col}' AS series_b, n, "
        + "CASE WHEN isnan(r) THEN NULL ELSE r END AS r, "
        + "CASE WHEN r IS NULL OR isnan(r) THEN NULL WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.3 THEN 'Moderate' ELSE 'Weak' END AS strength FROM c"
    )


CROSS_DATASET_CORRELATION_SQL = " UNION ALL ".join(f"SELECT * FROM ({_concept_sql(c, a, b)})" for c, a, b in CONCEPTS)


def join_feasibility(spark: SparkSession, folder: str) -> DataFrame:
    """How well seller ids match between visits, completions, tickets and deals."""
    columns = {"content_interactions": "seller_id", "course_completions": "seller_id", "support_tickets": "seller_id", "deals": "sales_rep"}
    return crossdata.join_feasibility([(t, read_table(spark, folder, t).select(c)) for t, c in columns.items()])


def category_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Win, deal value and deal cycle per content category of visits, tickets and deals."""
    return crossdata.category_outcomes([(t, read_table(spark, folder, t)) for t in ("content_interactions", "support_tickets", "deals")])

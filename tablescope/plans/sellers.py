"""Jobs that follow sellers through visits, support tickets, courses and deals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double
from tablescope.operators import ranktest, sellers
from tablescope.sources.tables import read_table


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seller with its visits, tickets, courses and deals."""
    names = ("content_interactions", "support_tickets", "course_completions", "deals")
    return sellers.seller_scorecard(*[read_table(spark, folder, name) for name in names])


def certification_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Certified sellers' visits before and after their first certification."""
    return sellers.certification_timing(
        read_table(spark, folder, "content_interactions"), read_table(spark, folder, "course_completions")
    )


SELLER_COLUMNS = {"content_interactions": "seller_id", "support_tickets": "seller_id", "deals": "sales_rep"}
MEASURES = {
    "win": ["win_probability", "win_rate", "win_probability"],
    "value": ["deal_value_usd", "deal_value", "deal_value"],
    "cycle": ["deal_cycle_days", "deal_cycle_days", "days_in_pipeline"],
}


def seller_measure_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Do win rate, deal value and deal cycle agree between visits, tickets and deals, seller by seller?"""
    tables = [(name, read_table(spark, folder, name), seller) for name, seller in SELLER_COLUMNS.items()]
    return sellers.seller_measure_correlation(tables, MEASURES)


def cross_dataset_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Do win rate, deal value or deal cycle run higher in visits, tickets or deals than in the others?"""
    series = {concept: [f"{name}_{c}" for name, c in zip(SELLER_COLUMNS, columns)] for concept, columns in MEASURES.items()}
    values = [
        read_table(spark, folder, name).select(
            F.explode(F.array(*[
                F.struct(F.lit(concept).alias("concept"), F.lit(series[concept][k]).alias("series"), clean_double(columns[k]).alias("value"))
                for concept, columns in MEASURES.items()
            ])).alias("measured")
        ).select("measured.*")
        for k, name in enumerate(SELLER_COLUMNS)
    ]
    return ranktest.compare_ranks(reduce(DataFrame.unionByName, values).where(F.col("value").isNotNull()), series)


# --- reference SQL (DuckDB dialect, tables as views under their names) ------------

SELLER_SCORECARD_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (interaction_id) seller_id, content_found, time_spent_minutes
  FROM content_interactions ORDER BY interaction_id, ingested_at DESC
), ids AS (
  SELECT seller_id FROM latest UNION SELECT seller_id FROM support_tickets
  UNION SELECT seller_id FROM course_completions UNION SELECT sales_rep FROM deals
), v AS (
  SELECT seller_id, count(*) AS visits, avg(content_found::INT) AS found_rate,
         sum(time_spent_minutes) FILTER (NOT isnan(time_spent_minutes)) AS minutes FROM latest GROUP BY 1
), t AS (
  SELECT seller_id, count(*) AS tickets, avg(resolution_time_hours) FILTER (NOT isnan(resolution_time_hours)) AS hours
  FROM support_tickets GROUP BY 1
), c AS (
  SELECT seller_id, count(DISTINCT lower(course_name)) AS courses,
         count(DISTINCT lower(course_name)) FILTER (certification_earned) AS certifications FROM course_completions GROUP BY 1
), d AS (
  SELECT sales_rep AS seller_id, count(*) AS deals, count(*) FILTER (deal_stage = 'closed_won') AS won_deals,
         sum(deal_value) FILTER (deal_stage = 'closed_won' AND NOT isnan(deal_value)) AS won_value FROM deals GROUP BY 1
)
SELECT seller_id, coalesce(visits, 0) AS visits, found_rate, coalesce(minutes, 0.0) AS minutes,
       coalesce(tickets, 0) AS tickets, hours AS resolution_hours, coalesce(courses, 0) AS courses,
       coalesce(certifications, 0) AS certifications, coalesce(deals, 0) AS deals, coalesce(won_deals, 0) AS won_deals,
       coalesce(won_value, 0.0) AS won_value
FROM ids LEFT JOIN v USING (seller_id) LEFT JOIN t USING (seller_id) LEFT JOIN c USING (seller_id) LEFT JOIN d USING (seller_id)
WHERE seller_id IS NOT NULL
"""

SELLER_MEASURE_CORRELATION_SQL = """
WITH v AS (
  SELECT seller_id AS s, avg(win_probability) FILTER (NOT isnan(win_probability)) AS win,
         avg(deal_value_usd) FILTER (NOT isnan(deal_value_usd)) AS value, avg(deal_cycle_days) FILTER (NOT isnan(deal_cycle_days)) AS cycle
  FROM content_interactions WHERE s IS NOT NULL GROUP BY 1
), t AS (
  SELECT seller_id AS s, avg(win_rate) FILTER (NOT isnan(win_rate)) AS win, avg(deal_value) FILTER (NOT isnan(deal_value)) AS value,
         avg(deal_cycle_days) FILTER (NOT isnan(deal_cycle_days)) AS cycle FROM support_tickets WHERE s IS NOT NULL GROUP BY 1
), d AS (
  SELECT sales_rep AS s, avg(win_probability) FILTER (NOT isnan(win_probability)) AS win,
         avg(deal_value) FILTER (NOT isnan(deal_value)) AS value, avg(days_in_pipeline) FILTER (NOT isnan(days_in_pipeline)) AS cycle
  FROM deals WHERE s IS NOT NULL GROUP BY 1
), p AS (
  SELECT 'win' AS concept, 1 AS k, 'content_interactions_win_probability' AS series_a, 'support_tickets_win_rate' AS series_b,
         regr_count(v.win, t.win) AS n, corr(v.win, t.win) AS r FROM v JOIN t USING (s)
  UNION ALL SELECT 'win', 2, 'content_interactions_win_probability', 'deals_win_probability',
         regr_count(v.win, d.win), corr(v.win, d.win) FROM v JOIN d USING (s)
  UNION ALL SELECT 'win', 3, 'support_tickets_win_rate', 'deals_win_probability',
         regr_count(t.win, d.win), corr(t.win, d.win) FROM t JOIN d USING (s)
  UNION ALL SELECT 'value', 1, 'content_interactions_deal_value_usd', 'support_tickets_deal_value',
         regr_count(v.value, t.value), corr(v.value, t.value) FROM v JOIN t USING (s)
  UNION ALL SELECT 'value', 2, 'content_interactions_deal_value_usd', 'deals_deal_value',
         regr_count(v.value, d.value), corr(v.value, d.value) FROM v JOIN d USING (s)
  UNION ALL SELECT 'value', 3, 'support_tickets_deal_value', 'deals_deal_value',
         regr_count(t.value, d.value), corr(t.value, d.value) FROM t JOIN d USING (s)
  UNION ALL SELECT 'cycle', 1, 'content_interactions_deal_cycle_days', 'support_tickets_deal_cycle_days',
         regr_count(v.cycle, t.cycle), corr(v.cycle, t.cycle) FROM v JOIN t USING (s)
  UNION ALL SELECT 'cycle', 2, 'content_interactions_deal_cycle_days', 'deals_days_in_pipeline',
         regr_count(v.cycle, d.cycle), corr(v.cycle, d.cycle) FROM v JOIN d USING (s)
  UNION ALL SELECT 'cycle', 3, 'support_tickets_deal_cycle_days', 'deals_days_in_pipeline',
         regr_count(t.cycle, d.cycle), corr(t.cycle, d.cycle) FROM t JOIN d USING (s)
)
SELECT concept, series_a, series_b, n::BIGINT AS n, r,
       CASE WHEN abs(r) > 0.7 THEN 'Strong' WHEN abs(r) > 0.3 THEN 'Moderate' WHEN r IS NOT NULL THEN 'Weak' END AS strength,
       row_number() OVER (PARTITION BY concept ORDER BY abs(r) DESC NULLS LAST, k) = 1 AND r IS NOT NULL AS strongest
FROM p
"""

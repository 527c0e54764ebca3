"""Jobs over the seller-visit table ``content_interactions``.

Each job takes a session and the folder holding the service's Parquet tables
and returns the result DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import charts, crosstab, effectiveness, followups, profile, ranking, resampling, sampling
from tablescope.sources.tables import read_table

INTERACTIONS = "content_interactions"
ORDER = ("interaction_id", "ingested_at")


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTERACTIONS)


# --- effectiveness -----------------------------------------------------------


def found_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Overall content-found rate and its complement."""
    return effectiveness.found_rate(_visits(spark, folder))


def cohort_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Accredited against non-accredited sellers: found rate, time, visits."""
    return effectiveness.cohort_effectiveness(_visits(spark, folder))


def cohort_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Do accredited sellers find content more often? Pooled t-test."""
    return effectiveness.cohort_significance(_visits(spark, folder))


def usage_cycle_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of time spent with deal cycle over complete visits."""
    return effectiveness.usage_cycle_correlation(_visits(spark, folder))


def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """High against low usage (median split of complete visits)."""
    return effectiveness.usage_segments(_visits(spark, folder))


def usage_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Do high-usage visits have different deal cycles? Pooled t-test."""
    return effectiveness.usage_significance(_visits(spark, folder))


def usage_segments_all(spark: SparkSession, folder: str) -> DataFrame:
    """High against low usage over all visits (missing time is low)."""
    return effectiveness.usage_segments_all(_visits(spark, folder))


def combo_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Deal cycle, found rate, time and win per accreditation combination."""
    return effectiveness.combo_performance(_visits(spark, folder))


def best_combo(spark: SparkSession, folder: str) -> DataFrame:
    """The accreditation combination with the shortest mean deal cycle."""
    return effectiveness.best_combo(effectiveness.combo_performance(_visits(spark, folder)))


def gaps_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Not-found visits per content type, largest gaps first."""
    return effectiveness.gaps_by_category(_visits(spark, folder))


def gap_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of identified visits per content type that found nothing."""
    return effectiveness.gap_percentage(_visits(spark, folder))


def gap_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded not-found share per content type, as charted."""
    return effectiveness.gap_rate(_visits(spark, folder))


def content_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per content type: visits, gaps, mean gap time and gap percentage."""
    return effectiveness.content_gap_report(_visits(spark, folder))


def difficult_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Not-found visits slower than the 75th percentile of not-found visits."""
    return effectiveness.difficult_searches(_visits(spark, folder))


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions, found rate, mean cycle and mean win."""
    return effectiveness.headline_metrics(_visits(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row key figures of the visit table."""
    return effectiveness.kpi_summary(_visits(spark, folder))


def describe_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric measure described per accreditation cohort."""
    return effectiveness.describe_by_cohort(_visits(spark, folder))


def value_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each platform and business unit."""
    return effectiveness.value_shares(_visits(spark, folder))


def quantile_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Content gap, high-value deal and fast cycle flags by whole-table percentiles."""
    return effectiveness.quantile_flags(_visits(spark, folder))


def conditional_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Doubly accredited visits: shorter cycle, higher capped win probability."""
    return effectiveness.conditional_adjust(
        _visits(spark, folder),
        effectiveness.accreditation_rules(),
        keep=["interaction_id", "ingested_at", "deal_cycle_days", "win_probability"],
    )


def certification_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of sellers who earned a certification against other visits, with a t-test on found."""
    return effectiveness.certification_effect(_visits(spark, folder), read_table(spark, folder, "course_completions"))


def ticket_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Not-found visits per content type followed by a ticket from the same seller within 7 days."""
    return followups.ticket_followups(_visits(spark, folder), read_table(spark, folder, "support_tickets"), days=7)


def effectiveness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered findings: accreditation effect, usage against cycle, best combination."""
    return effectiveness.effectiveness_findings(_visits(spark, folder))


# --- profiling -----------------------------------------------------------------


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the visit table profiled."""
    return profile.column_profile(_visits(spark, folder), order_by=list(ORDER))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with missing values, most missing first."""
    return profile.missing_report(_visits(spark, folder))


def scalar_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, maximum and minimum deal value."""
    return profile.scalar_aggregate(_visits(spark, folder), "deal_value_usd")


def moment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows, nulls, and count, mean, population std and range of numbers."""
    return profile.moment_summary(_visits(spark, folder))


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowest storage type per numeric column; low-cardinality text flags."""
    return profile.narrow_types(_visits(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns, pairwise complete."""
    return profile.correlation_matrix(_visits(spark, folder)).select("col_a", "col_b", "n", "r")


def cross_tabulation(spark: SparkSession, folder: str) -> DataFrame:
    """The visit labels and content found against each other, with a test of independence per pair."""
    labels = ["platform", "content_type", "region", "business_unit", "customer_segment", "content_found"]
    return crosstab.cross_tabulation(_visits(spark, folder), labels)


def found_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What goes with finding content when all else is equal."""
    flags, labels = ["seller_accredited", "sm_accredited", "recent_training"], ["platform", "content_type", "region"]
    return crosstab.outcome_drivers(_visits(spark, folder), "content_found", flags, labels)


def found_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of factors that together change the odds of finding content more than each does alone."""
    flags, labels = ["seller_accredited", "sm_accredited", "recent_training"], ["platform", "content_type", "region"]
    return crosstab.joint_effects(_visits(spark, folder), "content_found", flags, labels)


def found_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The found rate of each content type and how sure it is, given that visits of one seller resemble each other.

    A visit without a seller stands for itself.
    """
    seller = F.upper(F.trim("seller_id"))
    drawn = F.struct(seller, F.when(seller.isNull(), F.col("interaction_id")))
    rates = resampling.rate_intervals(_visits(spark, folder), "content_found", "content_type", drawn)
    return rates.withColumnsRenamed({"rows": "visits", "groups": "sellers", "rate": "found_rate"})


def scatter_density(spark: SparkSession, folder: str) -> DataFrame:
    """Time spent against deal cycle as cells with counts, so that any number of visits can be drawn."""
    return charts.scatter_density(scatter_points(spark, folder))


def strongest_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The five most strongly correlated numeric column pairs."""
    return profile.strongest_correlations(profile.correlation_matrix(_visits(spark, folder)), k=5)


def correlation_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Strength and direction label of every numeric column pair."""
    return profile.correlation_labels(profile.correlation_matrix(_visits(spark, folder)))


# --- sampling, charts, ranking ------------------------------------------------


SAMPLE_COLUMNS = ["interaction_id", "ingested_at", "seller_id", "content_type", "time_spent_minutes", "content_found"]


def random_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 1,000 rows drawn without replacement, seed 42."""
    df = _visits(spark, folder).select(*SAMPLE_COLUMNS)
    return sampling.random_sample(df, n=1000, seed=42)


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """About 1,000 rows, equal allocation across content types, seed 42."""
    df = _visits(spark, folder).select("interaction_id", "ingested_at", "content_type")
    return sampling.stratified_sample(df, "content_type", n=1000, seed=42)


def systematic_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every step-th row in id order, the step set by table size."""
    df = _visits(spark, folder).select("interaction_id", "ingested_at")
    return sampling.systematic_sample(df, order_by=list(ORDER), lead_key="interaction_id")


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins of time spent."""
    return charts.histogram(_visits(spark, folder), "time_spent_minutes", bins=20)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of deal cycle per content type."""
    return charts.box_stats(_visits(spark, folder), "deal_cycle_days", "content_type")


def distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram and box-plot figures of the main measures, overall and per region."""
    measures = ["time_spent_minutes", "deal_value_usd", "deal_cycle_days", "win_probability"]
    return charts.distributions(_visits(spark, folder), measures, "region")


def line_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time spent per interaction date."""
    return charts.line_series(_visits(spark, folder), "interaction_date", "time_spent_minutes")


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Complete (time spent, deal cycle) points with the accreditation group."""
    return charts.scatter_points(_visits(spark, folder), "time_spent_minutes", "deal_cycle_days", "seller_accredited")


def extreme_values(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest deal values."""
    return ranking.extreme_values(_visits(spark, folder), "deal_value_usd", n=5, largest=True)


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty sellers with the most visits."""
    return ranking.frequent_values(_visits(spark, folder), "seller_id", n=20)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 visits in id order."""
    df = _visits(spark, folder).select(
        "interaction_id", "ingested_at", "seller_id", "content_type", "time_spent_minutes"
    )
    return ranking.preview(df, order_by=list(ORDER), n=100)


def approx_distinct_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sellers per day.

    A DataSketches HLL sketch (2^12 slots, about 1.6% relative error) per day:
    it counts small sets exactly, merges map-side, and the per-day sketches
    could be kept and unioned for any date range.
    """
    df = _visits(spark, folder).where(F.col("interaction_date").isNotNull())
    return df.groupBy("interaction_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("seller_id", 12)).cast("long").alias("estimate")
    )


def approx_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of time spent per content type."""
    df = _visits(spark, folder).where(F.col("content_type").isNotNull())
    t = F.nanvl(F.col("time_spent_minutes"), F.lit(None).cast("double"))
    q = F.percentile_approx(t, [0.5, 0.9], 10_000)
    return df.groupBy("content_type").agg(q.alias("__q")).where(F.col("__q").isNotNull()).select(
        "content_type", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


# --- reference SQL (DuckDB dialect, tables as views under their names) ------------
# Each constant states the same result as the job above it, for tests.

FOUND_RATE_SQL = """
SELECT count(*)::BIGINT AS visits,
       avg(content_found::INT) AS found_rate,
       1 - avg(content_found::INT) AS not_found_rate
FROM content_interactions
"""

COHORT_EFFECTIVENESS_SQL = """
SELECT seller_accredited,
       round(avg(content_found::INT), 3) AS found_rate,
       round(avg(CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END), 3) AS mean_time,
       count(seller_id)::BIGINT AS visits_with_seller
FROM content_interactions
WHERE seller_accredited IS NOT NULL
GROUP BY seller_accredited
"""

COMBO_PERFORMANCE_SQL = """
SELECT 'Seller: ' || CASE WHEN seller_accredited THEN 'Yes' ELSE 'No' END
       || ', SM: ' || CASE WHEN sm_accredited THEN 'Yes' ELSE 'No' END AS label,
       round(avg(CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END), 2) AS cycle_mean,
       count(CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END)::BIGINT AS cycle_count,
       round(avg(content_found::INT), 2) AS found_rate,
       round(avg(CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END), 2) AS time_mean,
       round(avg(CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END), 2) AS win_mean
FROM content_interactions
GROUP BY 1
"""

BEST_COMBO_SQL = (
    "SELECT label, cycle_mean AS avg_deal_cycle, win_mean AS win_rate FROM ("
    + COMBO_PERFORMANCE_SQL
    + ") WHERE cycle_mean IS NOT NULL ORDER BY cycle_mean, label LIMIT 1"
)

GAPS_BY_CATEGORY_SQL = """
SELECT content_type,
       count(seller_id)::BIGINT AS gap_count,
       avg(CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END) AS mean_time
FROM content_interactions
WHERE content_found = false AND content_type IS NOT NULL
GROUP BY content_type
ORDER BY gap_count DESC, content_type
"""

GAP_PERCENTAGE_SQL = """
SELECT content_type,
       CASE WHEN count_if(seller_id IS NOT NULL AND content_found = false) > 0
            THEN round(100.0 * count_if(seller_id IS NOT NULL AND content_found = false) / count(seller_id), 1)
       END AS gap_percentage
FROM content_interactions
WHERE content_type IS NOT NULL
GROUP BY content_type
"""

GAP_RATE_SQL = """
SELECT content_type,
       CASE WHEN count(seller_id) > 0 THEN count_if(content_found = false)::DOUBLE / count(seller_id) END AS gap_rate
FROM content_interactions
WHERE content_type IS NOT NULL
GROUP BY content_type
"""

CONTENT_GAP_REPORT_SQL = """
SELECT content_type, total_count, gap_count, gap_mean_time,
       CASE WHEN gap_count > 0 AND total_count > 0 THEN round(100.0 * gap_count / total_count, 1) END AS gap_percentage
FROM (
  SELECT content_type,
         count(seller_id)::BIGINT AS total_count,
         count_if(seller_id IS NOT NULL AND content_found = false)::BIGINT AS gap_count,
         avg(CASE WHEN content_found = false THEN CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END END) AS gap_mean_time
  FROM content_interactions
  WHERE content_type IS NOT NULL
  GROUP BY content_type
)
"""

HEADLINE_METRICS_SQL = """
SELECT count(*)::BIGINT AS interactions,
       avg(content_found::INT) AS found_rate,
       avg(CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END) AS mean_cycle,
       avg(CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END) AS mean_win
FROM content_interactions
"""

KPI_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS interactions,
       count(DISTINCT seller_id)::BIGINT AS sellers,
       count(DISTINCT sales_manager_id)::BIGINT AS managers,
       min(interaction_date) AS first_date,
       max(interaction_date) AS last_date,
       avg(CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END) AS mean_time,
       avg(CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END) AS mean_deal_value,
       avg(CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END) AS mean_cycle,
       avg(content_found::INT) AS found_rate,
       avg(actual_win) AS win_rate,
       avg(help_contacted::INT) AS help_rate,
       avg(ticket_created::INT) AS ticket_rate,
       avg(seller_accredited::INT) AS seller_accredited_rate,
       avg(sm_accredited::INT) AS sm_accredited_rate
FROM content_interactions
"""

VALUE_SHARES_SQL = """
WITH v AS (
  SELECT 'platform' AS column_name, platform AS value FROM content_interactions WHERE platform IS NOT NULL
  UNION ALL
  SELECT 'business_unit', business_unit FROM content_interactions WHERE business_unit IS NOT NULL
)
SELECT column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM v GROUP BY column_name, value
"""

USAGE_CYCLE_CORRELATION_SQL = """
SELECT count(*)::BIGINT AS n, CASE WHEN isnan(corr(c, t)) THEN NULL ELSE corr(c, t) END AS r
FROM (SELECT CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END AS t, CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END AS c
      FROM content_interactions)
WHERE t IS NOT NULL AND c IS NOT NULL
"""

USAGE_SEGMENTS_SQL = """
WITH b AS (
  SELECT CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END AS t, CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END AS c,
         CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS w, CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END AS d
  FROM content_interactions
), complete AS (SELECT * FROM b WHERE t IS NOT NULL AND c IS NOT NULL),
m AS (SELECT quantile_cont(t, 0.5) AS med FROM complete)
SELECT CASE WHEN t > med THEN 'High Usage' ELSE 'Low Usage' END AS segment,
       round(avg(c), 2) AS cycle_mean, round(quantile_cont(c, 0.5), 2) AS cycle_median,
       round(stddev_samp(c), 2) AS cycle_std, round(avg(w), 2) AS win_mean, round(avg(d), 2) AS deal_value_mean
FROM complete, m GROUP BY 1
"""

USAGE_SEGMENTS_ALL_SQL = """
WITH b AS (
  SELECT CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END AS t, CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END AS c,
         CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS w, content_found AS f
  FROM content_interactions
), m AS (SELECT quantile_cont(t, 0.5) AS med FROM b)
SELECT CASE WHEN t > med THEN 'High Usage' ELSE 'Low Usage' END AS segment,
       round(avg(c), 2) AS cycle_mean, count(c)::BIGINT AS cycle_count,
       round(avg(w), 2) AS win_mean, round(avg(f::INT), 2) AS found_rate
FROM b, m GROUP BY 1
"""

DIFFICULT_SEARCHES_SQL = """
WITH nf AS (SELECT CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END AS t FROM content_interactions WHERE content_found = false),
p AS (SELECT quantile_cont(t, 0.75) AS p FROM nf)
SELECT count_if(t > p)::BIGINT AS count, avg(CASE WHEN t > p THEN t END) AS mean_time FROM nf, p
"""

SCALAR_AGGREGATE_SQL = """
SELECT avg(v) AS mean, max(v) AS maximum, min(v) AS minimum
FROM (SELECT CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END AS v FROM content_interactions)
"""

EXTREME_VALUES_SQL = """
SELECT rank, value FROM (
  SELECT row_number() OVER (ORDER BY v DESC)::INT AS rank, v AS value
  FROM (SELECT CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END AS v FROM content_interactions) WHERE v IS NOT NULL
) WHERE rank <= 5
"""

FREQUENT_VALUES_SQL = """
SELECT rank, value, count FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, seller_id)::INT AS rank, seller_id AS value, count(*)::BIGINT AS count
  FROM content_interactions WHERE seller_id IS NOT NULL GROUP BY seller_id
) WHERE rank <= 20
"""

PREVIEW_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY interaction_id, ingested_at)::INT AS position,
         interaction_id, ingested_at, seller_id, content_type, time_spent_minutes
  FROM content_interactions
) WHERE position <= 100
"""

LINE_SERIES_SQL = """
SELECT interaction_date, avg(CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END) AS mean_y
FROM content_interactions WHERE interaction_date IS NOT NULL
GROUP BY interaction_date ORDER BY interaction_date
"""

SCATTER_POINTS_SQL = """
SELECT x, y, grp FROM (
  SELECT CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END AS x, CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END AS y, seller_accredited AS grp
  FROM content_interactions
) WHERE x IS NOT NULL AND y IS NOT NULL
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT x FROM (SELECT CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END AS x FROM content_interactions) WHERE x IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 20.0))::BIGINT + 1, 20) END AS bin FROM v, r),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT unnest(CASE WHEN hi = lo THEN [1::BIGINT] ELSE range(1, 21) END) AS bin, lo, hi FROM r WHERE n > 0)
SELECT g.bin::INT AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 20.0) END AS lower,
       CASE WHEN hi = lo OR g.bin = 20 THEN hi ELSE lo + g.bin * ((hi - lo) / 20.0) END AS upper,
       coalesce(cnt, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.bin = g.bin ORDER BY 1
"""

BOX_STATS_SQL = """
WITH d AS (
  SELECT content_type AS g, v FROM (
    SELECT content_type, CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END AS v FROM content_interactions
  ) WHERE content_type IS NOT NULL AND v IS NOT NULL
), q AS (
  SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM d GROUP BY g
)
SELECT q.g AS content_type, n::BIGINT AS n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM d JOIN q ON q.g = d.g
GROUP BY q.g, n, q1, median, q3
"""

CONDITIONAL_ADJUST_SQL = """
SELECT interaction_id, ingested_at,
       CASE WHEN seller_accredited AND sm_accredited THEN deal_cycle_days * 0.75 ELSE deal_cycle_days END AS deal_cycle_days,
       CASE WHEN seller_accredited AND sm_accredited AND win_probability IS NOT NULL
            THEN least(win_probability * 1.2, 0.95) ELSE win_probability END AS win_probability
FROM content_interactions
"""

QUANTILE_FLAGS_SQL = """
WITH p AS (
  SELECT quantile_cont(CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END, 0.7) AS p70,
         quantile_cont(CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END, 0.8) AS p80,
         quantile_cont(CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END, 0.3) AS p30
  FROM content_interactions
)
SELECT interaction_id, ingested_at,
       coalesce(content_found = false AND CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END > p70, false) AS content_gap,
       coalesce(CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END > p80, false) AS high_value_deal,
       coalesce(CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END < p30, false) AS fast_cycle
FROM content_interactions, p
"""

DESCRIBE_BY_COHORT_SQL = """
WITH u AS (
  UNPIVOT (
    SELECT seller_accredited AS cohort,
           interaction_id::DOUBLE AS interaction_id,
           CASE WHEN isnan(time_spent_minutes) THEN NULL ELSE time_spent_minutes END AS time_spent_minutes,
           pages_viewed::DOUBLE AS pages_viewed, downloads::DOUBLE AS downloads,
           CASE WHEN isnan(deal_value_usd) THEN NULL ELSE deal_value_usd END AS deal_value_usd,
           CASE WHEN isnan(deal_cycle_days) THEN NULL ELSE deal_cycle_days END AS deal_cycle_days,
           CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS win_probability,
           actual_win::DOUBLE AS actual_win
    FROM content_interactions WHERE seller_accredited IS NOT NULL
  ) ON COLUMNS(* EXCLUDE (cohort)) INTO NAME column_name VALUE value
)
SELECT cohort, column_name, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM u GROUP BY cohort, column_name
"""

SYSTEMATIC_SAMPLE_SQL = """
WITH n AS (SELECT count(*) AS total FROM content_interactions),
s AS (SELECT greatest(1, total // least(50000, greatest(1000, total // 100))) AS step FROM n),
r AS (SELECT row_number() OVER (ORDER BY interaction_id, ingested_at) AS position, interaction_id, ingested_at
      FROM content_interactions)
SELECT position::BIGINT AS position, interaction_id, ingested_at FROM r, s WHERE position % step = 0
"""

# The visit table's columns and whether each is floating (NaN counts as missing there) or a number.
VISIT_COLUMNS = [
    ("interaction_id", "integer"), ("seller_id", "text"), ("sales_manager_id", "text"),
    ("interaction_timestamp", "time"), ("interaction_date", "time"), ("platform", "text"), ("content_type", "text"),
    ("content_title", "text"), ("time_spent_minutes", "floating"), ("pages_viewed", "integer"), ("downloads", "integer"),
    ("content_found", "flag"), ("content_useful", "flag"), ("seller_accredited", "flag"), ("sm_accredited", "flag"),
    ("recent_training", "flag"), ("deal_value_usd", "floating"), ("deal_cycle_days", "floating"),
    ("win_probability", "floating"), ("actual_win", "integer"), ("ticket_created", "flag"), ("help_contacted", "flag"),
    ("escalation_required", "flag"), ("region", "text"), ("business_unit", "text"), ("customer_segment", "text"),
    ("ingested_at", "time"),
]


def _missing(c: str, kind: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if kind == "floating" else f"{c} IS NULL"


MISSING_REPORT_SQL = (
    "SELECT column_name, missing_count, 100.0 * missing_count / total AS missing_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count_if({_missing(c, k)})::BIGINT AS missing_count, count(*) AS total FROM content_interactions"
        for c, k in VISIT_COLUMNS
    )
    + ") WHERE missing_count > 0 ORDER BY missing_count DESC, column_name"
)


def _moments(c: str, kind: str) -> str:
    if kind in ("integer", "floating"):
        v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        return (
            f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count_if({_missing(c, kind)})::BIGINT AS nulls, "
            f"CASE WHEN count({v}) > 0 THEN count({v}) END::BIGINT AS count, avg({v}) AS mean, stddev_pop({v}) AS std_pop, "
            f"min({v}) AS min, max({v}) AS max FROM content_interactions"
        )
    return (
        f"SELECT '{c}', count(*)::BIGINT, count_if({c} IS NULL)::BIGINT, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, "
        f"NULL::DOUBLE, NULL::DOUBLE FROM content_interactions"
    )


MOMENT_SUMMARY_SQL = " UNION ALL ".join(_moments(c, k) for c, k in VISIT_COLUMNS)

DISTRIBUTION_REPORT_SQL = """
WITH long AS (
  UNPIVOT (SELECT region, time_spent_minutes, deal_value_usd, deal_cycle_days, win_probability FROM content_interactions)
  ON time_spent_minutes, deal_value_usd, deal_cycle_days, win_probability INTO NAME measure VALUE x
), clean AS (SELECT measure, region, x FROM long WHERE NOT isnan(x)),
span AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM clean GROUP BY 1),
parts AS (SELECT measure, NULL AS region, x FROM clean UNION ALL SELECT measure, region, x FROM clean WHERE region IS NOT NULL),
box AS (
  SELECT measure, region, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM parts GROUP BY 1, 2
), placed AS (
  SELECT p.measure, p.region, x, n, q1, median, q3, lo, hi, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
         CASE WHEN lo = hi THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 20)) + 1, 20) END AS bin
  FROM parts p JOIN box b ON p.measure = b.measure AND p.region IS NOT DISTINCT FROM b.region JOIN span s ON s.measure = p.measure
)
SELECT measure, region, any_value(n)::BIGINT AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (x >= low) AS lower_whisker, max(x) FILTER (x <= high) AS upper_whisker,
       count(*) FILTER (x < low OR x > high) AS outliers, any_value(lo) AS lo, any_value(hi) AS hi,
       list_transform(range(1, 21), lambda i: len(list_filter(list(bin), lambda b: b = i))) AS bin_counts
FROM placed GROUP BY 1, 2
"""

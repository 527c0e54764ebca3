"""Jobs over the service's catalog, grants, accounts, sessions and question log."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import catalog, ranking
from tablescope.session import shared_dir
from tablescope.sources.tables import read_table

RETENTION_AS_OF = dt.datetime(2025, 1, 1)
RETENTION_DAYS = 30


def catalog_change_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset catalog after the queue of change requests, written as a new version."""
    return _published(spark, folder)["catalog"]


def _published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tables = [read_table(spark, folder, name) for name in ("datasets", "catalog_changes", "dataset_grants")]
    return publish_catalog_changes(*tables, shared_dir(spark, "catalog"))


def catalog_change_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Change requests that were refused, with the reason."""
    return _published(spark, folder)["refused"]


def publish_catalog_changes(
    datasets: DataFrame, changes: DataFrame, grants: DataFrame, out_path: str, mode: str = "error"
) -> dict[str, DataFrame]:
    """Apply the change queue once and write the new catalog, its grants and the refusals.

    Writes ``catalog``, ``grants`` (folded, without grants of datasets no longer
    in the catalog) and ``refused`` (requests with a reason) under ``out_path``
    and returns them read back. The catalog is written first and the other two
    are derived from the written copy, so the queue is resolved only once. By
    default an existing folder is an error, never replaced.
    """
    spark = datasets.sparkSession
    out = catalog.apply_catalog_changes(datasets, changes)
    base = out_path.rstrip("/")
    out["catalog"].write.mode(mode).parquet(f"{base}/catalog")
    out["refused"].write.mode(mode).parquet(f"{base}/refused")
    written = spark.read.parquet(f"{base}/catalog")
    catalog.grants_after_changes(grants, written).write.mode(mode).parquet(f"{base}/grants")
    return {
        "catalog": written,
        "grants": spark.read.parquet(f"{base}/grants"),
        "refused": spark.read.parquet(f"{base}/refused"),
    }


def grants_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Grants folded per (dataset, user) for datasets left after the change queue."""
    return _published(spark, folder)["grants"]


def entitlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset each user may see, and why."""
    return catalog.entitlements(
        read_table(spark, folder, "app_users"), read_table(spark, folder, "datasets"), read_table(spark, folder, "dataset_grants")
    )


def dataset_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How much, by how many users and when last each dataset was used."""
    return catalog.dataset_usage(read_table(spark, folder, "datasets"), read_table(spark, folder, "analysis_sessions"))


def service_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and stored data of the whole service."""
    return catalog.service_totals(read_table(spark, folder, "app_users"), read_table(spark, folder, "datasets"))


def access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Was each dataset used in an analysis session visible to the session's user?"""
    return catalog.audit_dataset_use(
        read_table(spark, folder, "analysis_sessions"), read_table(spark, folder, "datasets"),
        read_table(spark, folder, "dataset_grants"),
    )


def access_at_use(spark: SparkSession, folder: str) -> DataFrame:
    """Was each dataset use allowed at the moment it happened?"""
    names = ("analysis_sessions", "datasets", "catalog_changes", "dataset_grants")
    return catalog.audit_use_at_its_time(*[read_table(spark, folder, name) for name in names])


def catalog_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the queue of change requests altered in the dataset catalog."""
    return catalog.table_diff(read_table(spark, folder, "datasets"), catalog_change_apply(spark, folder))


def session_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Active sign-in sessions of active users, with name and role."""
    return catalog.active_sessions(read_table(spark, folder, "login_sessions"), read_table(spark, folder, "app_users"))


def session_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis sessions kept by the 30-day retention rule as of 2025-01-01, written as a table of their own."""
    kept, sessions = shared_dir(spark, "kept-sessions"), read_table(spark, folder, "analysis_sessions")
    removed = retain_sessions(sessions, kept, RETENTION_AS_OF)
    logging.getLogger(__name__).info("%d analysis sessions removed, the others are in %s", removed, kept)
    return spark.read.schema(sessions.schema).parquet(kept)


def retain_sessions(
    sessions: DataFrame, out_path: str, as_of: dt.datetime, days: int = RETENTION_DAYS, mode: str = "error"
) -> int:
    """Write the retained sessions to ``out_path`` and return the number removed.

    The removed count comes from an observation on the same write, so the input
    is read once. By default an existing ``out_path`` is an error, never replaced.
    """
    obs = Observation("retention")
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    dropped = F.col("last_accessed").isNotNull() & (F.col("last_accessed") < cutoff)
    marked = sessions.observe(obs, F.count_if(dropped).alias("removed"))
    catalog.apply_retention(marked, "last_accessed", F.lit(as_of).cast("timestamp_ntz"), days).write.mode(mode).parquet(out_path)
    return int(obs.get["removed"])


def account_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: role, activity, datasets owned and datasets shared with it."""
    return catalog.account_stats(
        read_table(spark, folder, "app_users"), read_table(spark, folder, "datasets"), read_table(spark, folder, "dataset_grants")
    )


def recent_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest five questions of every user, newest first."""
    q = read_table(spark, folder, "question_log").select("user_email", "question_id", "asked_at", "question")
    top = ranking.latest_per_key(q, "user_email", [F.col("asked_at").desc(), F.col("question_id").desc()], n=5)
    return top.select("user_email", "rank", "question_id", "asked_at", "question")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Deals stacked on support tickets by column name, absent columns as nulls."""
    return read_table(spark, folder, "deals").unionByName(read_table(spark, folder, "support_tickets"), allowMissingColumns=True)


# --- reference SQL (DuckDB dialect, tables as views under their names) ------------

ENTITLEMENT_REPORT_SQL = """
SELECT u.email AS user_email, d.id AS dataset_id,
       CASE WHEN d.uploaded_by = u.email THEN 'owner'
            WHEN EXISTS (SELECT 1 FROM dataset_grants g WHERE g.dataset_id = d.id AND g.user_email = u.email) THEN 'grant'
            ELSE 'public' END AS via,
       d.upload_date
FROM app_users u CROSS JOIN datasets d
WHERE d.uploaded_by = u.email OR d.is_public
   OR EXISTS (SELECT 1 FROM dataset_grants g WHERE g.dataset_id = d.id AND g.user_email = u.email)
"""

ACCESS_AUDIT_SQL = """
WITH u AS (
  SELECT session_id, user_email, unnest(datasets_used) AS dataset_id, generate_subscripts(datasets_used, 1) AS position
  FROM analysis_sessions
)
SELECT u.session_id, u.position::INT AS position, u.user_email, u.dataset_id,
       coalesce(d.id IS NOT NULL AND (d.is_public OR d.uploaded_by = u.user_email
                OR EXISTS (SELECT 1 FROM dataset_grants g WHERE g.dataset_id = u.dataset_id AND g.user_email = u.user_email)),
                false) AS allowed
FROM u LEFT JOIN datasets d ON d.id = u.dataset_id
"""

SESSION_ENRICHMENT_SQL = """
SELECT s.session_id, s.user_email, s.created_date, s.expires_date, u.full_name, u.role
FROM login_sessions s JOIN app_users u ON u.email = s.user_email
WHERE s.is_active AND u.is_active
"""

SESSION_RETENTION_SQL = """
SELECT * FROM analysis_sessions
WHERE last_accessed IS NULL OR last_accessed >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""

ACCOUNT_STATS_SQL = """
SELECT u.email, u.role, u.is_active,
       (SELECT count(*) FROM datasets d WHERE d.uploaded_by = u.email)::BIGINT AS owned,
       (SELECT count(DISTINCT g.dataset_id) FROM dataset_grants g JOIN datasets d ON d.id = g.dataset_id
        WHERE g.user_email = u.email AND d.uploaded_by <> u.email)::BIGINT AS shared
FROM app_users u
"""

RECENT_BY_KEY_SQL = """
SELECT user_email, rank, question_id, asked_at, question FROM (
  SELECT user_email, question_id, asked_at, question,
         row_number() OVER (PARTITION BY user_email ORDER BY asked_at DESC, question_id DESC)::INT AS rank
  FROM question_log
) WHERE rank <= 5
"""

UNION_ALL_SQL = "SELECT * FROM deals UNION ALL BY NAME SELECT * FROM support_tickets"

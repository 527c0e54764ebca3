"""Jobs over uploaded dashboard exports (``export_files``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.catalog import upsert_rows
from tablescope.operators.effectiveness import effectiveness_by_table
from tablescope.session import ensure_checkpoint_dir, shared_dir
from tablescope.sources import exports
from tablescope.sources.tables import read_table

EXPORT_FILES = "export_files"


def _export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_FILES)


def export_import(spark: SparkSession, folder: str) -> DataFrame:
    """Every export parsed into canonical, typed interaction rows keyed by (file_id, row_number), written as one table."""
    imported = import_exports(_export_files(spark, folder), shared_dir(spark, "imported-exports"))
    return imported["rows"]


def export_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Exports that could not be parsed, with the reason."""
    return exports.rejected_files(exports.parse_exports(_export_files(spark, folder)))


def export_validation_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The import's error and warnings for each export."""
    return exports.validation_findings(exports.parse_exports(_export_files(spark, folder)))


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, date range, distinct sellers and data categories of each export."""
    return exports.export_summary(exports.parse_exports(_export_files(spark, folder)))


def probe_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap per-column probe of each CSV export."""
    files = _export_files(spark, folder)
    return exports.probe_csv_structure(files, exports.parse_exports(files))


def upload_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The narrowest type that fits each column in all exports. The misfits of each file are written as a table first."""
    misfits = exports.column_misfits(exports.parse_exports(_export_files(spark, folder)))
    listed = shared_dir(spark, "column-misfits")
    misfits.write.parquet(listed)
    return exports.column_types(spark.read.schema(misfits.schema).parquet(listed))


def register_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every export stored as a dataset of its own, and the catalog rows they get."""
    return store_uploads(_export_files(spark, folder), shared_dir(spark, "uploaded-datasets"))


def upload_effectiveness_report(spark: SparkSession, folder: str) -> DataFrame:
    """The effectiveness analysis of every export by itself; figures of columns that a file lacks are 0."""
    ensure_checkpoint_dir(spark)
    parsed = exports.parse_exports(_export_files(spark, folder)).select("file_id", "row_number", "canonical").checkpoint()
    report = effectiveness_by_table(exports.canonical_rows(parsed), "file_id")
    needed = {"found_rate": "content_found", "mean_cycle": "deal_cycle_days", "mean_win": "win_probability"}
    has = parsed.where("row_number = 0").select("file_id", *[exports.supplied(c).alias(f"has_{f}") for f, c in needed.items()])
    figures = [F.when(F.col(f"has_{c}"), F.col(c)).otherwise(0.0).alias(c) if c in needed else F.col(c) for c in report.columns]
    return report.join(has, "file_id").select(*figures)


def import_exports(files: DataFrame, out_path: str, mode: str = "error") -> dict[str, DataFrame]:
    """Import pipeline: parse, write the canonical rows as one Parquet table, report.

    The parsed rows are written once and read back, so the findings, the set-aside
    files and the written table all come from the same parse and lineage is cut.
    By default an existing ``out_path`` is an error, never replaced.
    Returns the ``rows``, the ``rejected`` files with their reason and the per-file
    ``findings``, each written to a folder of that name.
    """
    spark = files.sparkSession
    parsed_path = out_path.rstrip("/") + "/_parsed"
    exports.parse_exports(files).write.mode(mode).parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    parts = {
        "rows": exports.canonical_rows(parsed),
        "rejected": exports.rejected_files(parsed),
        "findings": exports.validation_findings(parsed),
    }
    written = {}
    for name, part in parts.items():
        path = f"{out_path.rstrip('/')}/{name}"
        part.write.mode(mode).parquet(path)
        written[name] = spark.read.schema(part.schema).parquet(path)
    return written


def _stored_ids(spark: SparkSession, datasets_path: str) -> DataFrame | None:
    """Ids of the datasets stored under the folder; None where it does not exist yet."""
    try:
        return spark.read.schema("dataset_id string").parquet(datasets_path).select("dataset_id").distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def store_uploads(files: DataFrame, datasets_path: str, catalog: DataFrame | None = None) -> DataFrame:
    """Store each export's canonical rows in its own folder and return the new catalog.

    Rows go to ``datasets_path/dataset_id=<id>/`` (one folder per dataset, written
    by a single partitioned write). An id stands for one upload, so exports already stored are not written again, and
    storing the same files twice changes nothing. The catalog rows are appended to ``catalog`` (if given), replacing
    rows that collide on id or name.
    """
    ensure_checkpoint_dir(files.sparkSession)
    # Parsed once for both the rows and the catalog.
    parsed = exports.parse_exports(files).select("file_id", "row_number", F.when(F.col("row_number") == 0, F.col("fields")).alias("fields"), "canonical")
    parsed = parsed.checkpoint()
    entries = exports.catalog_entries(files, parsed)
    rows = exports.canonical_rows(parsed).join(entries.select("file_id", F.col("id").alias("dataset_id")), "file_id")
    stored = _stored_ids(files.sparkSession, datasets_path)
    if stored is not None:
        rows = rows.join(stored, "dataset_id", "left_anti")
    rows.write.mode("append").partitionBy("dataset_id").parquet(datasets_path)
    new = entries.drop("file_id")
    if catalog is None:
        return new
    return upsert_rows(catalog, new, keys=[["id"], ["name"]])

"""Uploaded dashboard exports: parse, standardise, validate, summarise and register.

An export is one row of a file table: ``file_id``, ``file_name``,
``file_format`` (csv or json), ``uploaded_by``, ``uploaded_at`` and ``content``,
the whole file text. Parsing one file is inherently one task's work (its text
is one cell), so a ``mapInPandas`` step on the executors splits each file into
rows with Python's ``csv`` and ``json`` readers, files spread over all tasks.
Everything after that is Spark expressions: header standardisation, synonym
resolution, typed conversion of text values, validation and summaries.

The parser resolves each file's header once (normalised names, synonyms, the
header that supplies each canonical column) and emits every data row's
canonical values in a fixed order, so Spark's work is a row-local projection
of typed conversions: no join back to a per-file table, and a file with a
third of all rows meets no hot join key.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import (
    DAY_FORMATS,
    FALSE_TOKENS,
    NUMBER_PATTERN,
    TRUE_TOKENS,
    empty_to_null,
    parse_day,
    parse_flag,
    parse_number,
    parse_timestamp,
    spread,
)

# The parser runs in Python workers; ship this module's code with the task so
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_SCHEMA = (
    "file_id bigint, row_number bigint, headers array<string>, fields array<string>, canonical array<string>, error string"
)

# Header synonyms and the canonical column each one becomes (applied after
# lower-casing and turning spaces and hyphens into underscores). The support
# flags use this library's own canonical names.
HEADER_SYNONYMS = {
    "seller": "seller_id",
    "seller_name": "seller_id",
    "sales_rep": "seller_id",
    "rep_id": "seller_id",
    "manager": "sales_manager_id",
    "sales_manager": "sales_manager_id",
    "manager_id": "sales_manager_id",
    "sm_id": "sales_manager_id",
    "date": "interaction_date",
    "timestamp": "interaction_timestamp",
    "visit_date": "interaction_date",
    "access_date": "interaction_date",
    "content": "content_type",
    "material_type": "content_type",
    "document_type": "content_type",
    "source": "platform",
    "system": "platform",
    "time_spent": "time_spent_minutes",
    "duration": "time_spent_minutes",
    "engagement_time": "time_spent_minutes",
    "session_duration": "time_spent_minutes",
    "found": "content_found",
    "success": "content_found",
    "located": "content_found",
    "discovered": "content_found",
    "accredited": "seller_accredited",
    "certified": "seller_accredited",
    "trained": "seller_accredited",
    "deal_value": "deal_value_usd",
    "opportunity_value": "deal_value_usd",
    "deal_size": "deal_value_usd",
    "cycle_time": "deal_cycle_days",
    "sales_cycle": "deal_cycle_days",
    "win_rate": "win_probability",
    "close_rate": "win_probability",
    "support_ticket": "ticket_created",
    "help_contact": "help_contacted",
}

# Canonical interaction columns kept by the import, in output order, with their kind.
CANONICAL_COLUMNS = [
    ("seller_id", "text"),
    ("sales_manager_id", "text"),
    ("interaction_date", "day"),
    ("content_type", "text"),
    ("platform", "text"),
    ("time_spent_minutes", "number"),
    ("content_found", "flag"),
    ("seller_accredited", "flag"),
    ("deal_value_usd", "number"),
    ("deal_cycle_days", "number"),
    ("win_probability", "number"),
    ("ticket_created", "flag"),
    ("help_contacted", "flag"),
    ("region", "text"),
    ("business_unit", "text"),
]

# Data categories an export's standardised column names may cover (substring terms).
DATA_CATEGORIES = [
    ("time", ["date", "timestamp", "time", "created", "modified", "interaction"]),
    ("content", ["content", "type", "category", "material", "document"]),
    ("engagement", ["time_spent", "duration", "engagement", "session", "minutes", "seconds"]),
    ("outcome", ["found", "success", "result", "outcome", "win", "close", "deal"]),
    ("platform", ["platform", "source", "system", "tool", "application"]),
]

SMALL_TABLE_ROWS = 10
LARGE_TABLE_ROWS = 100_000


# --- parsing (runs on executors) -------------------------------------------------


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return str(v)


def split_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Header and data rows of a comma-separated text with '"' quoting; blank lines skipped."""
    csv.field_size_limit(2**31 - 1)
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    if not rows:
        raise ValueError("no header line")
    return rows[0], rows[1:]


def split_json(content: str) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of a JSON export.

    Two layouts: an array of records (columns in order of first appearance), or
    an object from column name to an object from row label to value (rows in
    numeric label order).
    """
    doc = json.loads(content)
    if isinstance(doc, list):
        headers: list[str] = []
        seen = set()
        for rec in doc:
            if not isinstance(rec, dict):
                raise ValueError("array element is not a record")
            for k in rec:
                if k not in seen:
                    seen.add(k)
                    headers.append(k)
        return headers, [[_text(rec.get(h)) for h in headers] for rec in doc]
    if isinstance(doc, dict):
        headers = list(doc.keys())
        labels = set()
        for h in headers:
            col = doc[h]
            if not isinstance(col, dict):
                raise ValueError(f"column {h!r} is not an object of row labels")
            labels.update(col.keys())
        order = sorted(labels, key=lambda s: (int(s) if s.lstrip("-").isdigit() else float("inf"), s))
        return headers, [[_text(doc[h].get(label)) for h in headers] for label in order]
    raise ValueError("document is neither an array of records nor an object of columns")


def normalize_header(name: str) -> str:
    """Lower-case; spaces and hyphens become underscores; no trimming."""
    return name.lower().replace(" ", "_").replace("-", "_")


def resolve_headers(headers: list[str]) -> tuple[list[str], list[int | None]]:
    """Standardised names, and for each canonical column the index of the header that supplies it.

    A header already named canonically wins; otherwise the leftmost synonym.
    """
    normalized = [normalize_header(h) for h in headers]
    standard = [HEADER_SYNONYMS.get(n, n) for n in normalized]
    sources: list[int | None] = []
    for name, _ in CANONICAL_COLUMNS:
        if name in normalized:
            sources.append(normalized.index(name))
        elif name in standard:
            sources.append(standard.index(name))
        else:
            sources.append(None)
    return standard, sources


#: Parsed rows that a task hands over at once.
ROWS_AT_ONCE = 10_000


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"file_id": [], "row_number": [], "headers": [], "fields": [], "canonical": [], "error": []}

        def emit(file_id, row_number, headers=None, fields=None, canonical=None, error=None):
            out["file_id"].append(file_id)
            out["row_number"].append(row_number)
            out["headers"].append(headers)
            out["fields"].append(fields)
            out["canonical"].append(canonical)
            out["error"].append(error)

        for file_id, fmt, content in zip(pdf["file_id"], pdf["file_format"], pdf["content"]):
            fmt_l = (fmt or "").strip().lower()
            try:
                if fmt_l == "csv":
                    headers, rows = split_csv(content)
                elif fmt_l == "json":
                    headers, rows = split_json(content)
                else:
                    raise ValueError(f"unknown file format {fmt!r}")
            except Exception as exc:  # a file that cannot be parsed is set aside with its reason
                emit(file_id, -1, error=f"{type(exc).__name__}: {exc}")
                continue
            standard, sources = resolve_headers(headers)
            emit(file_id, 0, headers=headers, fields=standard,
                 canonical=[headers[i] if i is not None else None for i in sources])
            for n, r in enumerate(rows, start=1):
                picked = [r[i] if i is not None and i < len(r) else None for i in sources]
                emit(file_id, n, fields=list(r), canonical=picked)
                if len(out["file_id"]) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(out)
                    for column in out.values():
                        column.clear()
        yield pd.DataFrame(out)


def parse_exports(files: DataFrame) -> DataFrame:
    """Split every export into rows: ``(file_id, row_number, headers, fields, canonical, error)``.

    Row 0 of each parsed file holds the raw ``headers``, their standardised
    names in ``fields`` and, in ``canonical``, the header that supplies each
    canonical column. Data rows are numbered from 1 in file order (repeated
    lines kept) with their raw ``fields`` and, in ``canonical``, the values of
    the canonical columns in ``CANONICAL_COLUMNS`` order. A file that cannot be
    parsed gives a single row with ``row_number`` -1 and the reason in
    ``error``. Files are spread over all tasks before parsing.
    """
    return spread(files.select("file_id", "file_format", "content")).mapInPandas(_parse_batches, PARSED_SCHEMA)


# --- typed canonical values (Spark expressions) -------------------------------------


def _convert(raw: Column, kind: str) -> Column:
    if kind == "flag":
        return parse_flag(raw)
    if kind == "number":
        return parse_number(raw)
    if kind == "day":
        return parse_day(raw)
    return empty_to_null(raw)


def _position(name: str) -> int:
    return [n for n, _ in CANONICAL_COLUMNS].index(name) + 1


def _field(name: str) -> Column:
    return F.element_at(F.col("canonical"), _position(name))


def supplied(name: str) -> Column:
    """On a file's header row: does any of its headers supply this canonical column?"""
    return _field(name).isNotNull()


def canonical_rows(parsed: DataFrame) -> DataFrame:
    """Typed canonical interaction rows, one per data row of every parsed file (a projection)."""
    cols = [F.col("file_id"), F.col("row_number")]
    for name, kind in CANONICAL_COLUMNS:
        cols.append(_convert(_field(name), kind).alias(name))
    return parsed.where(F.col("row_number") >= 1).select(*cols)


#: Types of text values, narrowest first.
VALUE_TYPES = ("boolean", "bigint", "double", "date", "timestamp", "string")


def column_misfits(parsed: DataFrame) -> DataFrame:
    """Per file, column and type, the values that are not of the type: (column_name, file_id, type, misfit_values).

    Columns have their standardised names, those without a canonical meaning included. If several headers of a file
    give one name, one that has it already wins, else the leftmost. Empty texts are no values. Values are counted by
    file and position first, so a large file is summed in pieces and meets its header as one row per column.
    """
    value = F.col("value")
    fits = {
        "boolean": value.isin(*TRUE_TOKENS, *FALSE_TOKENS),
        "bigint": value.rlike("^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(NUMBER_PATTERN),
        "date": parse_timestamp(value, DAY_FORMATS[:2]).isNotNull(),
        "timestamp": parse_timestamp(value).isNotNull(),
        "string": F.lit(True),
    }
    cells = parsed.where("row_number >= 1").select("file_id", F.posexplode("fields").alias("place", "value")).where("value <> ''")
    counts = cells.groupBy("file_id", "place").agg(*[F.count_if(~fits[t]).alias(t) for t in VALUE_TYPES])

    given = F.transform("headers", lambda h: F.translate(F.lower(h), " -", "__"))
    headers = F.transform("fields", lambda name, i: F.struct(name.alias("column_name"), F.get(given, i).alias("given")))
    named = parsed.where("row_number = 0").select("file_id", F.posexplode(headers).alias("place", "header")).select("file_id", "place", "header.*")
    first = F.min_by("place", F.struct(F.col("given") != F.col("column_name"), "place")).alias("place")
    columns = named.groupBy("file_id", "column_name").agg(first)
    misfits = F.array(*[F.struct(F.lit(t).alias("type"), F.coalesce(t, F.lit(0)).alias("misfit_values")) for t in VALUE_TYPES])
    return columns.join(counts, ["file_id", "place"], "left").select("column_name", "file_id", F.inline(misfits))


def column_types(misfits: DataFrame) -> DataFrame:
    """The narrowest type that fits each column in all files, from :func:`column_misfits`.

    Returns column_name, type, files (that have the column), misfit_files, misfit_values and narrowest: true for the
    first type without misfits.
    """
    place = F.array_position(F.array(*[F.lit(t) for t in VALUE_TYPES]), F.col("type"))
    totals = misfits.groupBy("column_name", "type").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("misfit_values") > 0).alias("misfit_files"), F.sum("misfit_values").alias("misfit_values")
    )
    # Six rows per column.
    first = F.min(F.when(F.col("misfit_values") == 0, place)).over(Window.partitionBy("column_name"))
    return totals.select("*", (place == first).alias("narrowest"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files that could not be parsed, with the reason."""
    return parsed.where(F.col("row_number") == -1).select("file_id", F.col("error").alias("reason"))


def file_facts(parsed: DataFrame) -> DataFrame:
    """Per parsed file: data rows, standardised column names and seller/date findings.

    One aggregation over header and data rows, so that every file is parsed once. It
    combines map-side: a very large file is summed in pieces rather than moved whole.
    """
    header, data = F.col("row_number") == 0, F.col("row_number") >= 1
    seller = F.when(data, empty_to_null(_field("seller_id")))
    day = F.when(data, parse_day(_field("interaction_date")))
    # Only the header row gives a value to the list, so it holds one element per file.
    named = F.struct(F.col("fields").alias("standard_names"), _field("seller_id").isNotNull().alias("has_seller"))
    return parsed.where("row_number >= 0").groupBy("file_id").agg(
        F.get(F.collect_list(F.when(header, named)), F.lit(0)).alias("named"),
        F.count_if(data).alias("total_rows"),
        (F.count_if(data) - F.count(seller)).alias("seller_nulls"),
        F.count_distinct(seller).alias("unique_sellers"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    ).select("file_id", "named.*", "total_rows", "seller_nulls", "unique_sellers", "first_date", "last_date")


def categories_of(names: Column) -> Column:
    """Sorted data categories whose terms occur in any of the names."""
    def mentions_any(terms):
        return lambda n: reduce(lambda a, b: a | b, [n.contains(t) for t in terms])

    labels = [F.when(F.exists(names, mentions_any(terms)), F.lit(label)) for label, terms in DATA_CATEGORIES]
    return F.array_sort(F.array_compact(F.array(*labels)))


def export_summary(parsed: DataFrame) -> DataFrame:
    """Per file: rows, standardised columns, date range, distinct sellers, data categories."""
    facts = file_facts(parsed)
    return facts.select(
        "file_id",
        F.col("total_rows").cast("long"),
        F.size("standard_names").cast("int").alias("total_columns"),
        "first_date",
        "last_date",
        F.col("unique_sellers").cast("long"),
        categories_of(F.col("standard_names")).alias("categories"),
    )


def validation_findings(parsed: DataFrame) -> DataFrame:
    """Per file, the import's error and warnings as ``(file_id, severity, code, value)``.

    An empty file gives only the error ``empty``. Otherwise: identifier nulls
    (more than half: ``identifier_mostly_missing``, else any:
    ``identifier_missing``) when the file has a seller column,
    ``no_identifier`` when it has none, ``small_table`` under 10 rows and
    ``large_table`` over 100,000 rows.
    """
    f = file_facts(parsed)
    n = F.col("total_rows")
    nulls = F.col("seller_nulls")
    def finding(cond, severity, code, value):
        return F.when(cond, F.struct(F.lit(severity).alias("severity"), F.lit(code).alias("code"), value.cast("long").alias("value")))

    cands = F.array(
        finding(n == 0, "error", "empty", F.lit(0)),
        finding((n > 0) & F.col("has_seller") & (nulls > n / 2), "warning", "identifier_mostly_missing", nulls),
        finding((n > 0) & F.col("has_seller") & (nulls >= 1) & (nulls <= n / 2), "warning", "identifier_missing", nulls),
        finding((n > 0) & ~F.col("has_seller"), "warning", "no_identifier", F.lit(0)),
        finding((n > 0) & (n < SMALL_TABLE_ROWS), "warning", "small_table", n),
        finding(n > LARGE_TABLE_ROWS, "warning", "large_table", n),
    )
    return f.select("file_id", F.inline(F.array_compact(cands))).select("file_id", "severity", "code", "value")


def probe_csv_structure(files: DataFrame, parsed: DataFrame, probe_rows: int = 1000, memory_factor: float = 2.0) -> DataFrame:
    """Cheap probe of CSV exports: per header column, nulls and distinct texts in the first rows.

    Also reports the file's data rows, its size in MB (UTF-8 bytes / 2^20) and a
    memory estimate of ``memory_factor`` times that size. A field missing from a
    short row counts as empty.
    """
    csv_files = files.where(F.lower(F.col("file_format")) == "csv").select(
        "file_id", (F.octet_length("content") / F.lit(1048576.0)).alias("file_mb")
    )
    # Position 0 stands for the row itself, the others for its columns.
    row, value = F.col("row_number"), F.col("value")
    texts = F.when(row == 0, F.col("headers")).when(row <= probe_rows, F.col("fields")).otherwise(F.array().cast("array<string>"))
    cells = parsed.where(row >= 0).select(
        "file_id", "row_number", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), texts)).alias("column_position", "value")
    )
    filled = F.when((row >= 1) & (value != ""), value)
    figures = cells.groupBy("file_id", "column_position").agg(
        F.max(F.when(row == 0, value)).alias("header"),
        F.count_if(row >= 1).alias("rows"),
        F.count_if(row.between(1, probe_rows)).alias("probed"),
        F.count(filled).alias("filled"),
        F.count_distinct(filled).alias("probe_distinct"),
    )
    # One row per column of a file.
    whole = Window.partitionBy("file_id")
    of_file = {c: F.max(F.when(F.col("column_position") == 0, F.col(c))).over(whole).alias(c) for c in ("rows", "probed")}
    columns = figures.select("file_id", "column_position", "header", *of_file.values(), "filled", "probe_distinct")
    return columns.where(F.col("header").isNotNull()).join(csv_files, "file_id").select(
        "file_id", "column_position", "header", "rows", "file_mb", (F.col("file_mb") * F.lit(memory_factor)).alias("memory_mb"),
        (F.col("probed") - F.col("filled")).alias("probe_nulls"), "probe_distinct",
    )


def iso_seconds(ts: Column) -> Column:
    """ISO text yyyy-MM-ddTHH:mm:ss, with .ffffff appended when microseconds are not zero."""
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit(""))
    )


def catalog_entries(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """A catalog row per export: MD5 id of name, owner and time; shape, size and defaults."""
    summary = export_summary(parsed).select("file_id", "total_rows", "total_columns")
    name = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    return files.select(
        "file_id", "file_name", "uploaded_by", "uploaded_at", name.alias("name"),
        (F.octet_length("content") / F.lit(1048576.0)).alias("file_size_mb"),
    ).join(summary, "file_id", "left").select(
        F.md5(F.concat_ws("_", F.col("name"), F.col("uploaded_by"), iso_seconds(F.col("uploaded_at")))).alias("id"),
        "name",
        F.col("file_name").alias("filename"),
        "file_size_mb",
        F.col("total_rows").cast("long").alias("rows"),
        F.col("total_columns").cast("int").alias("columns"),
        F.col("uploaded_at").alias("upload_date"),
        "uploaded_by",
        F.lit(None).cast("string").alias("description"),
        F.array().cast("array<string>").alias("tags"),
        F.lit(False).alias("is_public"),
        F.lit("private").alias("access_level"),
        "file_id",
    )

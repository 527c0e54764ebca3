"""Cleaning messy exports: names, aliases, typed values, narrowing, validation, batch maps.

Everything row-local here (P-style projections) triggers no Spark action, so it
also applies to a streaming DataFrame. The typing rules are the same ones the
export import uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import col_ref, parse_day, parse_flag, parse_number, parse_timestamp
from tablescope.sources.exports import DATA_CATEGORIES, HEADER_SYNONYMS, LARGE_TABLE_ROWS, SMALL_TABLE_ROWS

DATE_COLUMNS = ["interaction_date", "interaction_timestamp", "visit_date", "access_date"]
FLAG_COLUMNS = ["content_found", "seller_accredited", "sm_accredited", "ticket_created", "help_contacted"]
NUMBER_COLUMNS = ["time_spent_minutes", "deal_value_usd", "deal_cycle_days", "win_probability"]
IDENTIFIER_COLUMNS = ["seller_id", "seller", "seller_name", "sales_rep", "rep_id", "user_id", "employee_id"]


def normalize_name(name: str) -> str:
    """Lower-case; spaces and hyphens become underscores; nothing is trimmed."""
    return name.lower().replace(" ", "_").replace("-", "_")


def normalize_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_name(c) for c in df.columns])


def apply_aliases(df: DataFrame, synonyms: dict[str, str] = HEADER_SYNONYMS) -> DataFrame:
    """Rename synonyms to canonical names.

    When several columns would take one name, a column already carrying it
    wins, else the leftmost synonym; the others keep their names.
    """
    names = list(df.columns)
    taken = set(names)
    out = list(names)
    for i, n in enumerate(names):
        target = synonyms.get(n)
        if target is None or target == n or target in taken:
            continue
        out[i] = target
        taken.add(target)
    return df.toDF(*out)


def coerce_types(df: DataFrame) -> DataFrame:
    """Typed values in the known columns: dates, flags and numbers; unreadable values become NULL."""
    cols = []
    for f in df.schema.fields:
        c = col_ref(f.name)
        if isinstance(f.dataType, T.StringType):
            if f.name == "interaction_timestamp":
                c = parse_timestamp(c).cast("timestamp_ntz")
            elif f.name in DATE_COLUMNS:
                c = parse_day(c)
            elif f.name in FLAG_COLUMNS:
                c = parse_flag(c)
            elif f.name in NUMBER_COLUMNS:
                c = parse_number(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def standardize(df: DataFrame) -> DataFrame:
    """Names normalised, aliases applied, known columns typed: one projection."""
    return coerce_types(apply_aliases(normalize_names(df)))


def narrow(df: DataFrame, report: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by a ``narrow_types`` report (a row per column)."""
    target = {r["column_name"]: r["to_type"] for r in report.select("column_name", "to_type").collect()}
    return df.select(*[col_ref(c).cast(target.get(c, df.schema[c].dataType.simpleString())).alias(c) for c in df.columns])


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column (NaN counts as missing)."""
    cond = None
    for c in columns:
        dt = df.schema[c].dataType
        ok = col_ref(c).isNotNull()
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            ok = ok & ~F.isnan(col_ref(c))
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def filter_cohort(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value``; NULL is in no cohort."""
    return df.where(col_ref(column) == F.lit(value))


def identifier_column(columns: Sequence[str]) -> str | None:
    """The first standard identifier present, else the first column naming an id or a name."""
    for c in IDENTIFIER_COLUMNS:
        if c in columns:
            return c
    for c in columns:
        if "id" in c.lower() or "name" in c.lower():
            return c
    return None


def distinct_identifiers(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct values of the identifier column (0 when there is none)."""
    col = identifier_column(df.columns)
    if col is None:
        return df.sparkSession.createDataFrame([(None, 0)], "identifier string, distinct_count bigint")
    agg = F.approx_count_distinct(col_ref(col)) if approximate else F.count_distinct(col_ref(col))
    return df.agg(agg.alias("distinct_count")).select(F.lit(col).alias("identifier"), F.col("distinct_count").cast("long"))


def date_range(df: DataFrame) -> DataFrame:
    """Earliest and latest day of the first date column with any readable value."""
    present = [c for c in DATE_COLUMNS if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([(None, None)], "first_date date, last_date date")

    def day(c):
        dt = df.schema[c].dataType
        return F.to_date(col_ref(c)) if not isinstance(dt, T.StringType) else parse_day(col_ref(c))

    parts = df.agg(*[F.min(day(c)).alias(f"lo{i}") for i, c in enumerate(present)],
                   *[F.max(day(c)).alias(f"hi{i}") for i, c in enumerate(present)])
    # The first candidate with any value decides both ends.
    lo = F.coalesce(*[F.col(f"lo{i}") for i in range(len(present))])
    hi = F.coalesce(*[F.when(F.col(f"lo{i}").isNotNull(), F.col(f"hi{i}")) for i in range(len(present))])
    return parts.select(lo.alias("first_date"), hi.alias("last_date"))


def validate_table(df: DataFrame) -> DataFrame:
    """The import checks for one standardised table: ``(severity, code, value)`` rows."""
    ident = "seller_id" if "seller_id" in df.columns else None
    n = F.count(F.lit(1))
    nulls = F.count_if(col_ref(ident).isNull()) if ident else F.lit(0)
    facts = df.agg(n.alias("n"), nulls.alias("nulls"))
    has = F.lit(ident is not None)

    def finding(cond, severity, code, value):
        return F.when(cond, F.struct(F.lit(severity).alias("severity"), F.lit(code).alias("code"), value.cast("long").alias("value")))

    cands = F.array(
        finding(F.col("n") == 0, "error", "empty", F.lit(0)),
        finding((F.col("n") > 0) & has & (F.col("nulls") > F.col("n") / 2), "warning", "identifier_mostly_missing", F.col("nulls")),
        finding((F.col("n") > 0) & has & (F.col("nulls") >= 1) & (F.col("nulls") <= F.col("n") / 2), "warning", "identifier_missing", F.col("nulls")),
        finding((F.col("n") > 0) & ~has, "warning", "no_identifier", F.lit(0)),
        finding((F.col("n") > 0) & (F.col("n") < SMALL_TABLE_ROWS), "warning", "small_table", F.col("n")),
        finding(F.col("n") > LARGE_TABLE_ROWS, "warning", "large_table", F.col("n")),
    )
    return facts.select(F.inline(F.array_compact(cands)))


def data_categories(columns: Sequence[str]) -> list[str]:
    """Sorted data categories whose terms occur in the column names."""
    low = [c.lower() for c in columns]
    return sorted(label for label, terms in DATA_CATEGORIES if any(t in c for c in low for t in terms))


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    combine: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df`` on the executors.

    The per-batch frames are concatenated as a DataFrame. With ``combine="sum"``
    the results of all batches are merged into one row per value of the ``keys``
    (one row in all without keys): numeric columns are added and array columns
    concatenated. Numbers are added within each task first. Arrays are moved
    whole, so results that grow with the table need keys that spread them, or
    are better left as rows. Batch boundaries are Spark's, not fixed row counts.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    out = df.mapInPandas(run, schema)
    if combine is None:
        return out
    if combine != "sum":
        raise ValueError(f"unknown combine {combine!r}")
    aggs = []
    for f in out.schema.fields:
        if f.name in keys:
            continue
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
            aggs.append(F.sum(col_ref(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            aggs.append(F.flatten(F.collect_list(col_ref(f.name))).alias(f.name))
        else:
            aggs.append(F.first(col_ref(f.name), ignorenulls=True).alias(f.name))
    return out.groupBy(*map(col_ref, keys)).agg(*aggs)

"""Shared column expressions.

Every helper returns a ``Column`` built from Spark's own functions, so the work
stays inside whole-stage code generation and accepts streaming DataFrames too.

Null rules used throughout the library: NaN in a floating column counts as
missing; aggregates skip missing values; a rate is the share of true values
among the non-null ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def col_ref(name: str) -> Column:
    """A column by its exact name, safe for names with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING_TYPES)


def is_number(dt: T.DataType) -> bool:
    """Integer or floating type; booleans are not numbers here."""
    return is_integral(dt) or is_floating(dt)


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, TEMPORAL_TYPES)


def clean(c: Column | str, dt: T.DataType | None = None) -> Column:
    """The value with NaN turned into NULL (only floating columns can hold NaN)."""
    c = col_ref(c) if isinstance(c, str) else c
    if dt is not None and not isinstance(dt, (T.FloatType, T.DoubleType)):
        return c
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_double(c: Column | str) -> Column:
    c = col_ref(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def missing(c: Column | str, dt: T.DataType | None = None) -> Column:
    """True when the value is NULL, or NaN in a floating column."""
    c = col_ref(c) if isinstance(c, str) else c
    if dt is not None and not isinstance(dt, (T.FloatType, T.DoubleType)):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def rate(c: Column | str) -> Column:
    """Share of true (or 1) among the non-null values; NULL when there is none."""
    c = col_ref(c) if isinstance(c, str) else c
    return F.avg(c.cast("int"))


def count_true(c: Column | str) -> Column:
    c = col_ref(c) if isinstance(c, str) else c
    return F.count_if(c)


def yes_no(c: Column | str) -> Column:
    """'Yes' for true; 'No' for false or NULL."""
    c = col_ref(c) if isinstance(c, str) else c
    return F.when(c, F.lit("Yes")).otherwise(F.lit("No"))


# Text tokens read as flags, exactly as written (case matters).
TRUE_TOKENS = ("true", "True", "yes", "Yes", "y", "Y", "1")
FALSE_TOKENS = ("false", "False", "no", "No", "n", "N", "0")

# Plain decimal or exponent notation, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date and date-time layouts accepted in exported files (month first for slashes).
DAY_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")
ROLE_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss")


def parse_flag(c: Column) -> Column:
    """Text to boolean by the flag tokens; anything else is NULL."""
    return F.when(c.isin(*TRUE_TOKENS), F.lit(True)).when(c.isin(*FALSE_TOKENS), F.lit(False))


def parse_number(c: Column) -> Column:
    """Plain decimal or exponent text to double; anything else (NaN included) is NULL."""
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


# The shape of each layout; only text of that shape is handed to the parser, so
# the (costly) failed parses are limited to impossible dates of the right shape.
FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "yyyy-MM-dd'T'HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def parse_timestamp(c: Column, formats=DAY_FORMATS) -> Column:
    """Text to timestamp by the first layout that parses it exactly; else NULL."""
    return F.coalesce(*[F.when(c.rlike(FORMAT_SHAPES[f]), F.try_to_timestamp(c, F.lit(f))) for f in formats])


def parse_day(c: Column, formats=DAY_FORMATS) -> Column:
    """Text to the calendar day it names; else NULL."""
    return F.to_date(parse_timestamp(c, formats))


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def logical_bytes(c: Column, dt: T.DataType) -> Column:
    """Logical size of one value: fixed widths for numbers and times, UTF-8 length for text.

    8 bytes per bigint, double or timestamp; 4 per int, float or date; 2 per
    smallint; 1 per tinyint or boolean; arrays add their elements; NULL is 0.
    """
    if isinstance(dt, T.StringType):
        return F.coalesce(F.octet_length(c).cast("long"), F.lit(0).cast("long"))
    if isinstance(dt, T.BinaryType):
        return F.coalesce(F.octet_length(c).cast("long"), F.lit(0).cast("long"))
    if isinstance(dt, T.ArrayType):
        return F.coalesce(
            F.aggregate(c, F.lit(0).cast("long"), lambda acc, x: acc + _element_bytes(x, dt.elementType)),
            F.lit(0).cast("long"),
        )
    width = fixed_width(dt)
    return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(F.lit(width).cast("long"))


def _element_bytes(x: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(x).cast("long"), F.lit(0).cast("long"))
    return F.when(x.isNull(), F.lit(0).cast("long")).otherwise(F.lit(fixed_width(dt)).cast("long"))


def fixed_width(dt: T.DataType) -> int:
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, T.ShortType):
        return 2
    if isinstance(dt, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dt, T.DecimalType):
        return 16
    return 0


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small table stored as one file (or one row group) is read by one task;
    before CPU-heavy per-row work it is worth a round-robin exchange. Inputs
    already split into at least as many partitions are returned unchanged, so
    large tables pay nothing.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the plan as it is
        return df
    if parts >= cores:
        return df
    return df.repartition(cores)


def schema_fields(df: DataFrame) -> list[tuple[int, str, T.DataType]]:
    """(1-based position, name, type) of every column, in schema order."""
    return [(i + 1, f.name, f.dataType) for i, f in enumerate(df.schema.fields)]

"""Profiling: column statistics, roles, semantic types, missing values, correlations.

Per-column figures come from one wide aggregation whose single result row is
reshaped into one row per column. Exact distinct counts, first values and
medians use an unpivoted (column, value) table instead of one job per column:
Spark combines it map-side, so the work is a few passes whatever the width.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    NUMBER_PATTERN,
    ROLE_DATE_FORMATS,
    clean,
    clean_double,
    col_ref,
    is_integral,
    is_number,
    is_temporal,
    logical_bytes,
    missing,
    parse_timestamp,
    schema_fields,
    spread,
)
from tablescope.functions.quantiles import exact_quantiles


def _is_profiled_numeric(dt: T.DataType) -> bool:
    """Integer, floating or boolean (booleans count as 0/1)."""
    return is_number(dt) or isinstance(dt, T.BooleanType)


def _as_text(c: Column, dt: T.DataType) -> Column:
    """Value as text for exact distinct counting; -0.0 and 0.0 are one value, NaN is missing."""
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        v = clean(c)
        return F.when(v == 0, F.lit("0.0")).otherwise(v.cast("string"))
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def _kv(fields, value_of) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(name).alias("k"), value_of(name, dt).alias("v")) for _, name, dt in fields]))


def _reshape(row_df: DataFrame, fields, per_column: dict[str, callable], types: dict[str, str]) -> DataFrame:
    """Turn one wide aggregate row into one row per column.

    ``per_column[out](i, name, dt)`` names the wide column (or returns a Column)
    holding that statistic for column ``name``.
    """
    structs = []
    for pos, name, dt in fields:
        parts = [F.lit(pos).alias("position"), F.lit(name).alias("column_name")]
        for out, fn in per_column.items():
            v = fn(pos, name, dt)
            v = F.col(v) if isinstance(v, str) else v
            parts.append(v.cast(types[out]).alias(out))
        structs.append(F.struct(*parts))
    return row_df.select(F.inline(F.array(*structs)))


def _distinct_value(c: Column, dt: T.DataType) -> tuple[str, Column]:
    """The value in the widest type of its kind, and that type, so that columns of one kind unpivot together.

    Integers, booleans and dates become bigints, floating values (NaN as missing)
    doubles, timestamps keep their type, everything else (text, decimals, nested
    values as JSON) becomes text. NULL stays NULL.
    """
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
        return "bigint", c.cast("bigint")
    if isinstance(dt, T.DateType):
        return "bigint", F.unix_date(c).cast("bigint")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "double", clean(c.cast("double"))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return dt.simpleString(), c
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return "string", F.to_json(c)
    if isinstance(dt, T.BinaryType):
        return "string", F.hex(c)
    return "string", c.cast("string")


def distinct_counts(df: DataFrame, fields=None) -> DataFrame:
    """Exact distinct non-null values per column: ``(column_name, distinct_count)``.

    The columns of each kind are unpivoted into (position, value) pairs (no text
    conversion of numbers or times), deduplicated by a map-side combined
    aggregation and counted per column. A task thus holds the short pairs of one
    kind of column at a time. Every column appears, with 0 when it has no value.
    """
    fields = fields if fields is not None else schema_fields(df)
    kinds: dict[str, list[Column]] = {}
    for p, n, dt in fields:
        kind, value = _distinct_value(col_ref(n), dt)
        kinds.setdefault(kind, []).append(F.struct(F.lit(p).alias("position"), value.alias("value")))
    names = df.sparkSession.createDataFrame([(p, n) for p, n, _ in fields], "position int, column_name string")
    if not kinds:
        return names.select("column_name", F.lit(0).cast("long").alias("distinct_count"))
    counts = reduce(DataFrame.unionByName, [
        df.select(F.inline(F.array(*values))).where(F.col("value").isNotNull()).distinct()
        .groupBy("position").agg(F.count(F.lit(1)).alias("distinct_count"))
        for values in kinds.values()
    ])
    return names.join(counts, "position", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")
    )


def first_values(df: DataFrame, order_by: list[str], k: int = 5, fields=None, head_rows: int = 200) -> DataFrame:
    """The first ``k`` non-null values (as text) of every column in the given row order.

    The first ``head_rows`` rows in that order (a bounded top-n, kept per task)
    settle every column with at least ``k`` values among them. The columns
    sparser than that share one more pass: unpivoted together, with a
    per-column top ``k`` that Spark keeps per task before the shuffle.
    """
    fields = fields if fields is not None else schema_fields(df)
    order = [F.col(c).asc_nulls_first() for c in order_by]

    def top_k(rows: DataFrame, group) -> DataFrame:
        keys = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]
        long = rows.select(*keys, _kv(group, lambda n, dt: _as_text(col_ref(n), dt)).alias("kv")).select(
            *[f"__o{i}" for i in range(len(order_by))], F.col("kv.k").alias("column_name"), F.col("kv.v").alias("value")
        ).where(F.col("value").isNotNull())
        w = Window.partitionBy("column_name").orderBy(*[F.col(f"__o{i}").asc_nulls_first() for i in range(len(order_by))], "value")
        top = long.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") <= k)
        return top.groupBy("column_name").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("__rk", "value"))), lambda s: s["value"]).alias("first_values")
        )

    head = df.orderBy(*order).limit(head_rows)
    # One small row per column: collected once and reused, so the head is not recomputed.
    rows = top_k(head, fields).collect()
    settled = [(r["column_name"], r["first_values"]) for r in rows if len(r["first_values"]) >= k]
    done = {name for name, _ in settled}
    spark = df.sparkSession
    from_head = spark.createDataFrame(settled, "column_name string, first_values array<string>")
    sparse = [f for f in fields if f[1] not in done]
    if not sparse:
        return from_head
    # All sparse columns in one pass: unpivoted, their top k per column kept per task before the shuffle.
    return from_head.unionByName(top_k(df, sparse))


def column_profile(df: DataFrame, order_by: list[str], sample_values: int = 5) -> DataFrame:
    """One row per column: type, nulls, distinct count, first values, roles, statistics.

    Numbers and booleans (as 0/1) get mean, median, sample std, min and max;
    ``is_categorical`` means distinct values are under half of all rows.
    """
    fields = schema_fields(df)
    num = [(p, n, dt) for p, n, dt in fields if _is_profiled_numeric(dt)]
    firsts = first_values(df, order_by, sample_values, fields)
    df = spread(df)

    def numv(n, dt):
        c = col_ref(n)
        return clean(c.cast("double"))

    aggs = [F.count(F.lit(1)).alias("__rows")]
    for p, n, dt in fields:
        aggs.append(F.count_if(missing(col_ref(n), dt)).alias(f"__null{p}"))
    for p, n, dt in num:
        v = numv(n, dt)
        aggs += [F.avg(v).alias(f"__mean{p}"), F.stddev_samp(v).alias(f"__std{p}"), F.min(v).alias(f"__min{p}"), F.max(v).alias(f"__max{p}")]
    # One aggregate row: collected once, it gives the per-column facts and the
    # largest numeric column's value count, which sizes the median computation.
    wide = df.agg(*aggs).first()
    numeric_pos = {p for p, _, _ in num}
    rows = wide["__rows"]

    def stat(prefix, p):
        return float(wide[f"__{prefix}{p}"]) if p in numeric_pos and wide[f"__{prefix}{p}"] is not None else None

    base = df.sparkSession.createDataFrame(
        [
            (p, n, dt.simpleString(), rows, wide[f"__null{p}"], p in numeric_pos, is_temporal(dt),
             stat("mean", p), stat("std", p), stat("min", p), stat("max", p))
            for p, n, dt in fields
        ],
        "position int, column_name string, dtype string, rows bigint, nulls bigint, is_numeric boolean, "
        "is_datetime boolean, mean double, std double, min double, max double",
    )
    distinct = distinct_counts(df, fields)
    medians = None
    if num:
        long = df.select(_kv(num, lambda n, dt: numv(n, dt)).alias("kv")).select(
            F.col("kv.k").alias("column_name"), F.col("kv.v").alias("value")
        )
        medians = exact_quantiles(long, "value", [0.5], by=["column_name"], names=["median"]).select(
            "column_name", "median"
        )
    out = base.join(distinct, "column_name", "left").join(firsts, "column_name", "left")
    if medians is not None:
        out = out.join(medians, "column_name", "left")
    else:
        out = out.withColumn("median", F.lit(None).cast("double"))
    return out.select(
        F.col("position").cast("int"),
        "column_name",
        "dtype",
        "nulls",
        "distinct_count",
        F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"),
        "is_numeric",
        "is_datetime",
        (F.try_divide("distinct_count", "rows") < 0.5).alias("is_categorical"),
        "mean",
        "median",
        "std",
        "min",
        "max",
    ).orderBy("position")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing values (NULL, or NaN when floating): count and percentage."""
    fields = schema_fields(df)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(missing(col_ref(n), dt)).alias(f"__m{p}") for p, n, dt in fields])
    long = _reshape(wide, fields, {"rows": lambda p, n, dt: "__rows", "missing_count": lambda p, n, dt: f"__m{p}"},
                    {"rows": "long", "missing_count": "long"})
    return (
        long.where(F.col("missing_count") > 0)
        .select("column_name", "missing_count", (F.lit(100.0) * F.col("missing_count") / F.col("rows")).alias("missing_pct"))
        .orderBy(F.col("missing_count").desc(), F.col("column_name").asc())
    )


def scalar_aggregate(df: DataFrame, column: str) -> DataFrame:
    """Mean, maximum and minimum of one numeric column (NULL and NaN skipped)."""
    dt = df.schema[column].dataType
    if not is_number(dt):
        raise ValueError(f"column {column!r} is {dt.simpleString()}, not numeric")
    v = clean(col_ref(column).cast("double"))
    return df.agg(F.avg(v).alias("mean"), F.max(v).alias("maximum"), F.min(v).alias("minimum"))


def moment_summary(df: DataFrame) -> DataFrame:
    """Per column: rows and nulls; for numbers: count, mean, population std, min, max."""
    fields = schema_fields(df)
    num = {p for p, n, dt in fields if is_number(dt)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for p, n, dt in fields:
        aggs.append(F.count_if(missing(col_ref(n), dt)).alias(f"__null{p}"))
        if p in num:
            v = clean(col_ref(n).cast("double"))
            aggs += [F.count(v).alias(f"__cnt{p}"), F.avg(v).alias(f"__mean{p}"), F.stddev_pop(v).alias(f"__sd{p}"),
                     F.min(v).alias(f"__min{p}"), F.max(v).alias(f"__max{p}")]
    wide = df.agg(*aggs)

    def stat(prefix):
        return lambda p, n, dt: f"__{prefix}{p}" if p in num else F.lit(None)

    long = _reshape(
        wide, fields,
        {"rows": lambda p, n, dt: "__rows", "nulls": lambda p, n, dt: f"__null{p}", "count": stat("cnt"),
         "mean": stat("mean"), "std_pop": stat("sd"), "min": stat("min"), "max": stat("max")},
        {"rows": "long", "nulls": "long", "count": "long", "mean": "double", "std_pop": "double", "min": "double", "max": "double"},
    )
    has_values = F.coalesce(F.col("count"), F.lit(0)) > 0
    return long.select(
        "column_name", "rows", "nulls",
        *[F.when(has_values, F.col(c)).alias(c) for c in ("count", "mean", "std_pop", "min", "max")],
    )


FLOAT_MAX = 3.4028235e38


def narrow_types(df: DataFrame) -> DataFrame:
    """Narrowest integer or float type that holds every value; low-cardinality text flag."""
    fields = schema_fields(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for p, n, dt in fields:
        c = col_ref(n)
        if is_integral(dt):
            aggs += [F.min(c).cast("long").alias(f"__min{p}"), F.max(c).cast("long").alias(f"__max{p}")]
        elif isinstance(dt, (T.FloatType, T.DoubleType)):
            finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.abs(c))
            aggs.append(F.max(finite).alias(f"__absmax{p}"))
    wide = df.agg(*aggs)
    strings = [(p, n, dt) for p, n, dt in fields if isinstance(dt, T.StringType)]
    distinct = distinct_counts(df, strings) if strings else None

    def to_type(p, n, dt):
        if is_integral(dt):
            lo, hi = F.col(f"__min{p}"), F.col(f"__max{p}")
            return (
                F.when(lo.isNull(), F.lit(dt.simpleString()))
                .when((lo >= -128) & (hi <= 127), F.lit("tinyint"))
                .when((lo >= -32768) & (hi <= 32767), F.lit("smallint"))
                .when((lo >= -2147483648) & (hi <= 2147483647), F.lit("int"))
                .otherwise(F.lit("bigint"))
            )
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            m = F.col(f"__absmax{p}")
            return F.when(m.isNull() | (m <= F.lit(FLOAT_MAX)), F.lit("float")).otherwise(F.lit("double"))
        return F.lit(dt.simpleString())

    long = _reshape(
        wide, fields,
        {"from_type": lambda p, n, dt: F.lit(dt.simpleString()), "to_type": to_type, "rows": lambda p, n, dt: "__rows",
         "is_string": lambda p, n, dt: F.lit(isinstance(dt, T.StringType))},
        {"from_type": "string", "to_type": "string", "rows": "long", "is_string": "boolean"},
    )
    if distinct is not None:
        long = long.join(distinct, "column_name", "left")
    else:
        long = long.withColumn("distinct_count", F.lit(None).cast("long"))
    return long.orderBy("position").select(
        "column_name", "from_type", "to_type",
        F.when(F.col("is_string"), F.try_divide("distinct_count", "rows") < 0.5).alias("low_cardinality"),
    )


# --- correlations -------------------------------------------------------------


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns in schema order (booleans excluded)."""
    return [f.name for f in df.schema.fields if is_number(f.dataType)]


def _pair_sums(centre: list[float]):
    """Sums over the rows where both columns of a pair are present, for all pairs at once by products of whole batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy, wild = np.zeros((5, len(centre), len(centre)))
        for batch in batches:
            values = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1) - np.array(centre)
            present, infinite = (~np.isnan(values)).astype(float), np.isinf(values)
            values = np.where(np.isfinite(values), values, 0.0)
            n += present.T @ present
            x += values.T @ present
            xx += (values**2).T @ present
            xy += values.T @ values
            if infinite.any():
                wild += infinite.T.astype(float) @ present
        i, j = np.triu_indices(len(centre))
        sums = {"n": n[i, j], "x": x[i, j], "y": x[j, i], "xx": xx[i, j], "yy": xx[j, i], "xy": xy[i, j], "wild": wild[i, j] + wild[j, i]}
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), **sums})

    return run


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r and pair count for every ordered pair of numeric columns, diagonal included.

    Each pair is computed over the rows where both values are present (NaN is missing). A task multiplies whole batches
    of columns and hands over one row per pair, so no row of the table is repeated and tables with hundreds of columns
    are fine; it holds a few numbers per pair. Values are taken relative to their column's mean, which keeps sums of
    squares exact enough. r is null for constant columns or fewer than two rows.
    """
    cols = columns if columns is not None else numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n bigint, r double, pos_a int, pos_b int")
    values = df.select(*[clean_double(c).alias(f"v{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(F.when(F.abs(c) < float("inf"), F.col(c))) for c in values.columns]).first()
    sums = values.mapInArrow(
        _pair_sums([m or 0.0 for m in means]), "i int, j int, n double, x double, y double, xx double, yy double, xy double, wild double"
    ).groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy", "wild")])
    spread_x, spread_y = F.expr("xx - x * x / n"), F.expr("yy - y * y / n")
    # What is left of a constant column is rounding, far below its squares.
    varies = (F.col("n") >= 2) & (spread_x > 1e-10 * F.col("xx")) & (spread_y > 1e-10 * F.col("yy"))
    r = F.expr("xy - x * y / n") / F.sqrt(spread_x * spread_y)
    r = F.when(F.col("wild") > 0, F.lit(float("nan"))).when(varies, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    ends = F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")), F.struct(F.col("j").alias("a"), F.col("i").alias("b")))
    both = sums.select(F.explode(F.array_distinct(ends)).alias("ab"), F.col("n").cast("long").alias("n"), r.alias("r"))
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(
        F.get(names, F.col("ab.a")).alias("col_a"), F.get(names, F.col("ab.b")).alias("col_b"), "n", "r",
        (F.col("ab.a") + 1).cast("int").alias("pos_a"), (F.col("ab.b") + 1).cast("int").alias("pos_b"),
    )


def strongest_correlations(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Upper-triangle pairs with a defined r, by |r| descending; the first ``k``."""
    upper = matrix.where((F.col("pos_a") < F.col("pos_b")) & F.col("r").isNotNull())
    w = Window.orderBy(F.abs(F.col("r")).desc(), "pos_a", "pos_b")
    # The matrix holds k(k+1) rows for k numeric columns: a small, bounded table.
    return upper.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "col_a", "col_b", "r"
    )


def strength_label(r: Column) -> Column:
    return F.when(r.isNull(), F.lit(None)).when(F.abs(r) > 0.7, F.lit("Strong")).when(F.abs(r) > 0.3, F.lit("Moderate")).otherwise(F.lit("Weak"))


def direction_label(r: Column) -> Column:
    return F.when(r.isNull(), F.lit(None)).when(r < -0.3, F.lit("negative")).when(r > 0.3, F.lit("positive")).otherwise(F.lit("weak"))


def correlation_labels(matrix: DataFrame) -> DataFrame:
    """Upper-triangle pairs with strength (Strong/Moderate/Weak) and direction labels."""
    upper = matrix.where(F.col("pos_a") < F.col("pos_b"))
    return upper.select("col_a", "col_b", "r", strength_label(F.col("r")).alias("strength"),
                        direction_label(F.col("r")).alias("direction"))


# --- uploaded tables ------------------------------------------------------------


def table_counts(df: DataFrame) -> DataFrame:
    """Per column: table rows, column count and non-null values (NaN is missing)."""
    fields = schema_fields(df)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(~missing(col_ref(n), dt)).alias(f"__nn{p}") for p, n, dt in fields])
    long = _reshape(wide, fields, {"rows": lambda p, n, dt: "__rows", "non_null": lambda p, n, dt: f"__nn{p}"},
                    {"rows": "long", "non_null": "long"})
    return long.orderBy("position").select("column_name", "rows", F.lit(len(fields)).cast("int").alias("columns"), "non_null")


def column_roles(df: DataFrame) -> DataFrame:
    """Numeric, categorical, date and text role of every column.

    Numeric: integer, floating or boolean type, or text whose every value is a
    plain number. Categorical: not numeric and distinct values under half the
    rows. Date: date/time type, or text whose every value parses as a date (a
    column with no value is not a date). Text: none of these.
    """
    fields = schema_fields(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for p, n, dt in fields:
        if isinstance(dt, T.StringType):
            c = col_ref(n)
            aggs += [
                F.coalesce(F.bool_and(F.when(c.isNotNull(), c.rlike(NUMBER_PATTERN))), F.lit(True)).alias(f"__num{p}"),
                F.coalesce(F.bool_and(F.when(c.isNotNull(), parse_timestamp(c, ROLE_DATE_FORMATS).isNotNull())), F.lit(False)).alias(f"__date{p}"),
            ]
    wide = df.agg(*aggs)
    strings = {p for p, n, dt in fields if isinstance(dt, T.StringType)}

    def numeric(p, n, dt):
        if p in strings:
            return f"__num{p}"
        return F.lit(_is_profiled_numeric(dt))

    def date(p, n, dt):
        if p in strings:
            return f"__date{p}"
        return F.lit(is_temporal(dt))

    long = _reshape(wide, fields, {"is_numeric": numeric, "is_date": date, "rows": lambda p, n, dt: "__rows"},
                    {"is_numeric": "boolean", "is_date": "boolean", "rows": "long"})
    long = long.join(distinct_counts(df, fields), "column_name", "left")
    cat = ~F.col("is_numeric") & (F.try_divide("distinct_count", "rows") < 0.5)
    return long.orderBy("position").select(
        "position", "column_name", "is_numeric", F.coalesce(cat, F.lit(False)).alias("is_categorical"), "is_date",
        (~F.col("is_numeric") & ~F.coalesce(cat, F.lit(False)) & ~F.col("is_date")).alias("is_text"),
    )


# Name rules for semantic types, first match wins (substring tests on the
# lower-cased name). The id rule also matches names ending in 'id' or starting
# with 'id_'.
SEMANTIC_NAME_RULES = [
    ("id", ["_id", "identifier", "key"]),
    ("name", ["name", "title", "label", "description"]),
    ("date", ["date", "time", "created", "updated", "modified", "timestamp"]),
    ("amount", ["amount", "value", "price", "cost", "revenue", "sales", "fee", "charge"]),
    ("count", ["count", "quantity", "qty", "number", "num", "total"]),
    ("rate", ["rate", "ratio", "percent", "percentage", "score"]),
    ("status", ["status", "state", "stage", "phase", "type", "category"]),
    ("location", ["location", "address", "city", "state", "country", "region", "zip", "postal"]),
    ("contact", ["email", "phone", "contact", "mobile", "telephone"]),
]


def semantic_type_from_name(name: str) -> str | None:
    low = name.lower()
    for label, terms in SEMANTIC_NAME_RULES:
        if label == "id" and (low.endswith("id") or low.startswith("id_")):
            return label
        if any(t in low for t in terms):
            return label
    return None


def semantic_types(df: DataFrame) -> DataFrame:
    """Semantic type per column: name rules first, then numeric, date, category or text."""
    fields = schema_fields(df)
    rows = df.agg(F.count(F.lit(1)).alias("__rows"))
    distinct = distinct_counts(df, fields)
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(p, n, semantic_type_from_name(n), is_number(dt), is_temporal(dt)) for p, n, dt in fields],
        "position int, column_name string, by_name string, numeric boolean, temporal boolean",
    )
    j = meta.join(distinct, "column_name", "left").crossJoin(F.broadcast(rows))
    sem = (
        F.when(F.col("by_name").isNotNull(), F.col("by_name"))
        .when(F.col("numeric"), F.lit("numeric"))
        .when(F.col("temporal"), F.lit("date"))
        .when(F.try_divide("distinct_count", "__rows") < 0.1, F.lit("category"))
        .otherwise(F.lit("text"))
    )
    return j.orderBy("position").select("column_name", sem.alias("semantic_type"))


def dataset_summary(df: DataFrame) -> DataFrame:
    """Shape, column names per role, missing cells and logical size of a table (one row)."""
    fields = schema_fields(df)
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        sum((F.count_if(missing(col_ref(n), dt)) for p, n, dt in fields), F.lit(0)).cast("long").alias("total_nulls"),
        F.sum(sum((logical_bytes(col_ref(n), dt) for p, n, dt in fields), F.lit(0).cast("long"))).cast("long").alias("size_bytes"),
    )
    roles = column_roles(df)

    def names(cond):
        return F.transform(
            F.sort_array(F.collect_list(F.when(cond, F.struct("position", "column_name")))), lambda s: s["column_name"]
        )

    role_lists = roles.agg(
        names(F.col("is_numeric")).alias("numeric_columns"),
        names(F.col("is_categorical")).alias("categorical_columns"),
        names(F.col("is_date")).alias("date_columns"),
        names(F.col("is_text")).alias("text_columns"),
    )
    return wide.crossJoin(role_lists).select(
        "rows", F.lit(len(fields)).cast("int").alias("columns"), "numeric_columns", "categorical_columns", "date_columns",
        "text_columns", "total_nulls", "size_bytes",
    )


def numeric_stats(df: DataFrame, column: str) -> DataFrame:
    """Counts, mean, median, sample std, extremes and quartiles of one numeric column."""
    v = clean(col_ref(column).cast("double"))
    base = df.agg(
        F.count(F.lit(1)).alias("total"), F.count(v).alias("non_null"), F.count_distinct(v).alias("distinct"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
    )
    qs = exact_quantiles(df, v, [0.25, 0.5, 0.75], names=["q25", "median", "q75"]).drop("n")
    return base.crossJoin(qs).select(
        "total", "non_null", (F.col("total") - F.col("non_null")).alias("nulls"), "distinct", "mean", "median", "std",
        "min", "max", "q25", "q75",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value, count) of the non-null values of one column, exact text."""
    c = col_ref(column)
    return df.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("count"))


def categorical_stats(df: DataFrame, column: str, top: int = 5) -> DataFrame:
    """Counts, most common value and the ``top`` most common values of one column."""
    c = col_ref(column)
    base = df.agg(F.count(F.lit(1)).alias("total"), F.count(c).alias("non_null"), F.count_distinct(c).alias("distinct"))
    vc = value_counts(df, column)
    # TakeOrderedAndProject keeps only ``top`` rows per task.
    leaders = vc.orderBy(F.col("count").desc(), F.col("value").asc()).limit(top)
    agg = leaders.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col("value")))).alias("__s")
    ).select(
        F.col("__s")[0]["value"].alias("most_common"),
        (-F.col("__s")[0]["neg"]).alias("most_common_count"),
        F.transform("__s", lambda s: s["value"]).alias("top5"),
    )
    return base.crossJoin(agg).select(
        "total", "non_null", (F.col("total") - F.col("non_null")).alias("nulls"), "distinct", "most_common",
        F.col("most_common_count").cast("long"), "top5",
    )


def category_summary(df: DataFrame, top: int = 10) -> DataFrame:
    """Per text column: its distinct count and ``top`` most frequent values with counts."""
    fields = [(p, n, dt) for p, n, dt in schema_fields(df) if isinstance(dt, T.StringType)]
    long = df.select(_kv(fields, lambda n, dt: col_ref(n)).alias("kv")).select(
        F.col("kv.k").alias("column_name"), F.col("kv.v").alias("value")
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return ranked.where(F.col("rank") <= top).join(distinct, "column_name").select(
        "column_name", "rank", "value", "count", "distinct_count"
    )

"""Cross-dataset analysis over a collection of named tables.

The collection is an ordered mapping of name to DataFrame. Schemas are
metadata the driver already holds; everything that depends on the data
(rows, sizes, missing cells, parse tests, positional alignment) is computed by
Spark with one aggregation pass per table. The per-column facts form a small
"column catalog" table, and the matching and comparison operators are plain
DataFrame operations on it, so they serve a lake of many tables as well.
"""

from __future__ import annotations

import difflib
import sys
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    clean_double,
    ROLE_DATE_FORMATS,
    col_ref,
    is_number,
    is_temporal,
    logical_bytes,
    missing,
    parse_timestamp,
)
from tablescope.functions.positions import with_row_position
from tablescope.functions.stats import pearson
from tablescope.operators.profile import strength_label

# The name-similarity score runs in Python workers; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Datasets = Mapping[str, DataFrame]

JOIN_KEY_TERMS = ["id", "key", "code", "number"]
TEMPORAL_NAME_TERMS = ["date", "time", "created", "updated"]


def kind_of(dt: T.DataType) -> str:
    """numeric (integer or floating), string, datetime or other (booleans, arrays, ...)."""
    if is_number(dt):
        return "numeric"
    if isinstance(dt, T.StringType):
        return "string"
    if is_temporal(dt):
        return "datetime"
    return "other"


def column_catalog(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """One row per (dataset, column): positions, original name, Spark type and kind."""
    rows = []
    for dpos, (name, df) in enumerate(datasets.items(), start=1):
        for cpos, f in enumerate(df.schema.fields, start=1):
            rows.append((name, dpos, f.name, cpos, f.dataType.simpleString(), kind_of(f.dataType)))
    return spark.createDataFrame(
        rows, "dataset string, dataset_pos int, column string, column_pos int, dtype string, kind string"
    )


def table_facts(name: str, pos: int, df: DataFrame) -> DataFrame:
    """rows, columns, logical size and missing cells of one table, in one aggregation."""
    fields = df.schema.fields
    size = reduce(lambda a, b: a + b, [logical_bytes(col_ref(f.name), f.dataType) for f in fields], F.lit(0).cast("long"))
    nulls = reduce(lambda a, b: a + b, [missing(col_ref(f.name), f.dataType).cast("long") for f in fields], F.lit(0).cast("long"))
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(size).alias("size_bytes"), F.sum(nulls).alias("null_cells")
    ).select(
        F.lit(name).alias("dataset"), F.lit(pos).cast("int").alias("dataset_pos"), F.col("rows").cast("long"),
        F.lit(len(fields)).cast("int").alias("columns"), F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
    )


def dataset_facts(datasets: Datasets) -> DataFrame:
    facts = [table_facts(n, i, df) for i, (n, df) in enumerate(datasets.items(), start=1)]
    return reduce(lambda a, b: a.unionByName(b), facts)


def _names_by_kind(catalog: DataFrame, kind: str) -> F.Column:
    return F.transform(
        F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("column_pos", "column")))),
        lambda s: s["column"],
    )


def dataset_inventory(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """Per dataset: rows, columns, logical size and its numeric, string and datetime column names."""
    cat = column_catalog(spark, datasets)
    names = cat.groupBy("dataset").agg(
        _names_by_kind(cat, "numeric").alias("numeric_columns"),
        _names_by_kind(cat, "string").alias("string_columns"),
        _names_by_kind(cat, "datetime").alias("datetime_columns"),
    )
    return dataset_facts(datasets).join(names, "dataset").select(
        "dataset", "dataset_pos", "rows", "columns", "size_bytes", "numeric_columns", "string_columns", "datetime_columns"
    ).orderBy("dataset_pos")


def common_columns(catalog: DataFrame) -> DataFrame:
    """Names (lower-cased, trimmed) found in two or more datasets, with their appearances."""
    norm = catalog.withColumn("name", F.lower(F.trim(F.col("column"))))
    g = norm.groupBy("name").agg(
        F.count_distinct("dataset").alias("__datasets"),
        F.sort_array(F.collect_list(F.struct("dataset_pos", "column_pos", F.concat_ws(".", "dataset", "column").alias("a")))).alias("__apps"),
    )
    return g.where(F.col("__datasets") > 1).select(
        "name", F.transform("__apps", lambda s: s["a"]).alias("appearances"), F.size("__apps").cast("int").alias("count")
    )


def join_key_candidates(common: DataFrame) -> DataFrame:
    """Common names that look like identifiers or codes."""
    cond = reduce(lambda a, b: a | b, [F.col("name").contains(t) for t in JOIN_KEY_TERMS])
    return common.where(cond)


def common_numeric_columns(catalog: DataFrame) -> DataFrame:
    """Common names that are numeric in at least two appearances."""
    norm = catalog.withColumn("name", F.lower(F.trim(F.col("column"))))
    common = common_columns(catalog).select("name")
    num = norm.where(F.col("kind") == "numeric").join(common, "name", "left_semi")
    g = num.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("dataset_pos", "column_pos", F.concat_ws(".", "dataset", "column").alias("a")))).alias("__apps")
    )
    return g.where(F.size("__apps") >= 2).select("name", F.transform("__apps", lambda s: s["a"]).alias("numeric_appearances"))


@F.pandas_udf(T.DoubleType())
def name_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Matching-blocks ratio 2M / (len a + len b), with the earlier dataset's name first."""
    return pd.Series([difflib.SequenceMatcher(None, x, y, autojunk=False).ratio() for x, y in zip(a, b)], dtype="float64")


def similar_columns(catalog: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Column pairs from different datasets whose lower-cased names differ but are similar.

    Only distinct name pairs are scored, and only pairs whose lengths allow the
    threshold (a ratio can never exceed 2 min(len) / (len a + len b)). That
    bound becomes an equi-join on the second name's length, so no cartesian
    product is formed.
    """
    names = catalog.select("dataset", "dataset_pos", "column", F.lower(F.col("column")).alias("lname")).withColumn(
        "len", F.length("lname")
    )
    left = names.select(F.col("lname").alias("la"), F.col("len").alias("len_a")).distinct()
    # Lengths lb with 2 min(la, lb) / (la + lb) >= threshold.
    lo = F.ceil(F.col("len_a") * F.lit(threshold / (2.0 - threshold)) - F.lit(1e-9))
    hi = F.floor(F.col("len_a") * F.lit((2.0 - threshold) / threshold) + F.lit(1e-9))
    bands = left.select("la", F.explode(F.sequence(F.greatest(lo, F.lit(1)).cast("int"), hi.cast("int"))).alias("len_b"))
    right = names.select(F.col("lname").alias("lb"), F.col("len").alias("len_b")).distinct()
    pairs = bands.join(right, "len_b").where(F.col("la") != F.col("lb")).select("la", "lb")
    scored = pairs.withColumn("ratio", name_similarity(F.col("la"), F.col("lb"))).where(F.col("ratio") >= threshold)
    a = names.select(F.col("dataset").alias("dataset_a"), F.col("dataset_pos").alias("pa"), F.col("column").alias("column_a"), F.col("lname").alias("la"))
    b = names.select(F.col("dataset").alias("dataset_b"), F.col("dataset_pos").alias("pb"), F.col("column").alias("column_b"), F.col("lname").alias("lb"))
    return (
        scored.join(a, "la").join(b, "lb").where(F.col("pa") < F.col("pb"))
        .select("dataset_a", "column_a", "dataset_b", "column_b", "ratio")
    )


def compare_datasets(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """Side-by-side shape, size, missing cells, columns per kind and share of total size."""
    cat = column_catalog(spark, datasets)
    kinds = cat.groupBy("dataset").agg(
        F.count_if(F.col("kind") == "numeric").cast("int").alias("numeric_columns"),
        F.count_if(F.col("kind") == "string").cast("int").alias("string_columns"),
        F.count_if(F.col("kind") == "datetime").cast("int").alias("datetime_columns"),
    )
    facts = dataset_facts(datasets).join(kinds, "dataset")
    # One row per dataset: the totals window spans a handful of rows.
    w = Window.partitionBy()
    return facts.select(
        "dataset", "rows", "columns", "size_bytes", "null_cells", "numeric_columns", "string_columns", "datetime_columns",
        F.try_divide(F.col("size_bytes").cast("double"), F.sum("size_bytes").over(w)).alias("size_share"),
        (F.col("size_bytes") == F.max("size_bytes").over(w)).alias("is_largest"),
        (F.col("size_bytes") == F.min("size_bytes").over(w)).alias("is_smallest"),
        "dataset_pos",
    )


def type_distribution(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """Columns per kind for each dataset (Numeric, Categorical, Date/Time), zeros included."""
    cat = column_catalog(spark, datasets)
    counts = cat.groupBy("dataset", "dataset_pos").agg(
        F.count_if(F.col("kind") == "numeric").alias("n"), F.count_if(F.col("kind") == "string").alias("s"),
        F.count_if(F.col("kind") == "datetime").alias("d"),
    )
    return counts.select(
        "dataset", "dataset_pos",
        F.inline(F.array(
            F.struct(F.lit("Numeric").alias("kind"), F.col("n").cast("int").alias("count")),
            F.struct(F.lit("Categorical").alias("kind"), F.col("s").cast("int").alias("count")),
            F.struct(F.lit("Date/Time").alias("kind"), F.col("d").cast("int").alias("count")),
        )),
    ).orderBy("dataset_pos").drop("dataset_pos")


def temporal_columns(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """Each dataset's time columns usable for trends, with the numeric columns to trend.

    Date and timestamp columns qualify by type. A text column qualifies when
    its name mentions date, time, created or updated and every non-null value
    parses as a date (tested over all values, in one pass per table).
    """
    out = []
    for name, df in datasets.items():
        numeric = [f.name for f in df.schema.fields if is_number(f.dataType)]
        typed = [f.name for f in df.schema.fields if is_temporal(f.dataType)]
        candidates = [
            f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and any(t in f.name.lower() for t in TEMPORAL_NAME_TERMS)
        ]
        if candidates:
            tests = df.agg(*[
                F.coalesce(F.bool_and(F.when(col_ref(c).isNotNull(), parse_timestamp(col_ref(c), ROLE_DATE_FORMATS).isNotNull())), F.lit(False)).alias(f"__t{i}")
                for i, c in enumerate(candidates)
            ])
            parsed = tests.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__t{i}").alias("ok")) for i, c in enumerate(candidates)
            ]))).where("ok").select("column_name")
        else:
            parsed = spark.createDataFrame([], "column_name string")
        cols = spark.createDataFrame([(c,) for c in typed], "column_name string").unionByName(parsed).distinct()
        out.append(cols.select(
            F.lit(name).alias("dataset"), "column_name",
            F.array(*[F.lit(c) for c in numeric]).cast("array<string>").alias("numeric_columns"),
        ))
    return reduce(lambda a, b: a.unionByName(b), out)


def cross_dataset_findings(spark: SparkSession, datasets: Datasets, spread_ratio: float = 10.0) -> DataFrame:
    """Ordered findings on size spread, shared columns, row-count outliers, null load and column mix."""
    comp = compare_datasets(spark, datasets)
    common = common_columns(column_catalog(spark, datasets))
    w = Window.partitionBy()
    spread = comp.agg(F.max("size_bytes").alias("mx"), F.min("size_bytes").alias("mn")).select(
        F.lit(1).alias("rule"), F.lit(0).alias("dpos"), F.lit("size_spread").alias("code"), F.lit(None).cast("string").alias("subject"),
        F.try_divide(F.col("mx").cast("double"), F.col("mn")).alias("value"),
    ).where(F.col("value") > spread_ratio)
    shared = common.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.col("name"), F.struct((-F.col("count")).alias("neg"), F.col("name"))).alias("top"),
    ).where(F.col("n") > 0).select(
        F.lit(2).alias("rule"), F.lit(0).alias("dpos"), F.lit("shared_columns").alias("code"), F.col("top").alias("subject"),
        F.col("n").cast("double").alias("value"),
    )
    share = F.try_divide(F.col("numeric_columns").cast("double"), F.col("columns"))
    mean_rows = F.avg("rows").over(w)

    def finding(rule, cond, code, value):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(code).alias("code"), value.cast("double").alias("value")))

    # The four per-dataset rules in one pass over the (small) comparison table.
    per_dataset = comp.withColumn("__mean_rows", mean_rows).select(
        F.col("dataset_pos").alias("dpos"), F.col("dataset").alias("subject"),
        F.inline(F.array_compact(F.array(
            finding(3, F.abs(F.col("rows") - F.col("__mean_rows")) > F.lit(0.5) * F.col("__mean_rows"), "row_outlier", F.col("rows")),
            finding(4, F.col("null_cells") > F.lit(0.1) * F.col("rows"), "many_nulls", F.col("null_cells")),
            finding(5, share > 0.7, "mostly_numeric", share),
            finding(6, share < 0.3, "mostly_text", share),
        ))),
    ).select("rule", "dpos", "code", "subject", "value")
    found = reduce(lambda a, b: a.unionByName(b), [spread, shared, per_dataset])
    # At most a few rows per dataset: numbering them needs no partitioning.
    return found.select(
        F.row_number().over(Window.orderBy("rule", "subject", "dpos")).cast("int").alias("position"), "code", "subject", "value"
    )


def positional_series(df: DataFrame, value: Column | str, order_by: Sequence[str], lead_key: str) -> DataFrame:
    """``(position, value)`` with 1-based positions in the stated order."""
    v = col_ref(value) if isinstance(value, str) else value
    return with_row_position(df.select(*order_by, v.alias("__value")), list(order_by), lead_key).select(
        "position", "__value"
    )


def align_by_position(a: DataFrame, b: DataFrame) -> DataFrame:
    """Full outer equi-join of two ``(position, __value)`` series on position."""
    return a.withColumnRenamed("__value", "a").join(b.withColumnRenamed("__value", "b"), "position", "full_outer").select(
        "position", "a", "b"
    )


def correlate_aligned(aligned: DataFrame, pairs: Sequence[tuple[str, str]] = (("a", "b"),)) -> DataFrame:
    """n and Pearson r of each pair of columns, over positions where both sides hold a number.

    Series of several values are structs, and a pair may name their fields (``a.cycle``, ``b.cycle``). One row per
    pair, with its index in ``pairs``; one aggregation covers all.
    """
    stats = []
    for i, pair in enumerate(pairs):
        x, y = (F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in pair)
        stats.append(F.struct(
            F.lit(i).alias("pair"), F.regr_count(y, x).cast("long").alias("n"), pearson(y, x).alias("r")
        ))
    rows = aligned.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))
    return rows.withColumn("r", F.when(F.col("n") >= 2, F.col("r"))).withColumn("strength", strength_label(F.col("r")))


def join_feasibility(keys: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """How well the keys of each pair of datasets match, and how many rows their join would give.

    ``keys`` holds each dataset's name and its key column as a one-column table. Rows are counted per key and dataset
    first, so no pair is ever joined. ``common_keys_clean`` compares keys without surrounding spaces and letter case.
    """
    rows = reduce(
        DataFrame.unionByName,
        [df.toDF("key").where(F.col("key").isNotNull()).withColumn("of", F.lit(i)) for i, (_, df) in enumerate(keys)],
    )
    per_key = rows.groupBy("key").agg(*[F.count_if(F.col("of") == i).alias(f"n{i}") for i in range(len(keys))])
    cleaned = per_key.groupBy(F.lower(F.trim("key"))).agg(*[F.max(f"n{i}").alias(f"n{i}") for i in range(len(keys))])
    pairs = [(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))]

    def figures(i: int, j: int) -> Column:
        a, b = F.col(f"n{i}"), F.col(f"n{j}")
        sums = {"left_matched": F.when(b > 0, a), "right_matched": F.when(a > 0, b), "joined_rows": a * b}
        return F.struct(
            F.lit(keys[i][0]).alias("left_dataset"), F.lit(keys[j][0]).alias("right_dataset"),
            F.count_if(a > 0).alias("left_keys"), F.count_if(b > 0).alias("right_keys"),
            F.count_if((a > 0) & (b > 0)).alias("common_keys"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()],
        )

    exact = per_key.agg(F.array(*[figures(i, j) for i, j in pairs]).alias("pairs"))
    clean = cleaned.agg(F.array(*[F.count_if((F.col(f"n{i}") > 0) & (F.col(f"n{j}") > 0)) for i, j in pairs]).alias("clean"))
    return exact.crossJoin(clean).select(F.posexplode("pairs"), "clean").select(
        "col.left_dataset", "col.right_dataset", "col.left_keys", "col.right_keys", "col.common_keys",
        F.get("clean", "pos").alias("common_keys_clean"), "col.left_matched", "col.right_matched", "col.joined_rows",
    )


#: Names of a column's role in differently made tables; the first that a table has is used.
ROLES = {
    "category": ["content_type", "content_accessed", "content_category"],
    "win": ["win_probability", "actual_win", "win_rate"],
    "value": ["deal_value_usd", "deal_value"],
    "cycle": ["deal_cycle_days"],
}


def category_outcomes(tables: Sequence[tuple[str, DataFrame]], roles: Mapping[str, Sequence[str]] = ROLES) -> DataFrame:
    """Mean win, deal value and deal cycle per content category of each table, whatever it calls these columns.

    A role that a table has no column for is NULL; without a category column, all rows form one category.
    """
    parts = []
    for dataset, df in tables:
        used = {role: next((n for n in names if n in df.columns), None) for role, names in roles.items()}
        rows = df if used["category"] is None else df.where(col_ref(used["category"]).isNotNull())
        category = F.lit(None).cast("string") if used["category"] is None else col_ref(used["category"])

        def mean(role: str, used: Mapping[str, str | None] = used) -> Column:
            c = F.lit(None).cast("double") if used[role] is None else F.avg(clean_double(used[role]))
            return c.alias(f"{role}_mean")

        grouped = rows.groupBy(category.alias("category")).agg(
            F.count(F.lit(1)).alias("rows"), mean("win"), mean("value"), mean("cycle")
        )
        parts.append(grouped.select(
            F.lit(dataset).alias("dataset"), "category", "rows", F.lit(used["win"]).cast("string").alias("win_column"),
            "win_mean", F.lit(used["value"]).cast("string").alias("value_column"), "value_mean", "cycle_mean",
        ))
    return reduce(DataFrame.unionByName, parts)

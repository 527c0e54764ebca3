"""Columns of different tables that could join them, found by the values they hold.

Comparing all pairs of columns would read every table again and again. Instead, each
column gives a sample of its distinct values, picked by a hash, so that any two columns
pick the same values where they share them. One join on these hashes then finds, for all
columns at once, which sampled values occur in which other columns. Columns that share no
value never meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tablescope.functions.columns import col_ref

#: Distinct values sampled from each column. Columns with fewer are compared exactly; beyond, the standard error of a
#: share is at most 0.5 / sqrt(SAMPLED), which is 0.4 points, and that of a number of values 1 / sqrt(SAMPLED), 0.8 %.
SAMPLED = 16384


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _hashes(tables: dict[str, DataFrame]) -> DataFrame:
    """(dataset, column, hash) of every non-null text value."""
    parts = []
    for name, df in tables.items():
        cells = [F.struct(F.lit(c).alias("column"), F.when(col_ref(c).isNotNull(), F.xxhash64(col_ref(c))).alias("hash")) for c in _text_columns(df)]
        if cells:
            parts.append(df.select(F.lit(name).alias("dataset"), F.explode(F.array(*cells)).alias("cell")))
    return reduce(DataFrame.unionByName, parts).select("dataset", "cell.column", "cell.hash").filter("hash is not null")


def _share(columns: dict[tuple[str, str], float]) -> Column:
    """The share of distinct values to sample of each column, by dataset and column."""
    entries = [F.lit(x) for (d, c), share in columns.items() for x in (f"{d}\0{c}", share)]
    return F.element_at(F.create_map(*entries), F.concat_ws("\0", "dataset", "column"))


def joinable_columns(tables: dict[str, DataFrame], least: float = 0.5, sampled: int = SAMPLED) -> DataFrame:
    """Pairs of text columns from different tables where one holds many of the other's values.

    Returns left_dataset, left_column, right_dataset, right_column, left_values, right_values (distinct non-null
    values) and containment: values found in both / values of the column that has fewer, if that is at least
    ``least``. The left table is the one that comes first in ``tables``. Text compares exactly, and names play no part.
    """
    spark = next(iter(tables.values())).sparkSession
    order = {name: i for i, name in enumerate(tables)}
    shares: dict[tuple[str, str], float] = {}
    for name, df in tables.items():
        names = _text_columns(df)
        if names:
            about = df.agg(*[F.approx_count_distinct(col_ref(c)) for c in names]).first()
            shares |= {(name, c): min(1.0, sampled / n) for c, n in zip(names, about) if n}
    if not shares:
        return spark.createDataFrame(
            [], "left_dataset string, left_column string, right_dataset string, right_column string, "
            "left_values long, right_values long, containment double")

    values = _hashes(tables).distinct()
    # The upper 63 bits of a hash, as a share of their range.
    place = F.shiftrightunsigned("hash", 1) / F.lit(2.0**63)
    picked = values.filter(place < _share(shares))
    counts = picked.groupBy("dataset", "column").agg(F.count(F.lit(1)).alias("picked"))
    counts = counts.select("dataset", "column", "picked", F.round(F.col("picked") / _share(shares)).cast("long").alias("values"))

    other = values.select(F.col("dataset").alias("other_dataset"), F.col("column").alias("other_column"), "hash")
    met = picked.join(other, "hash").filter("dataset <> other_dataset")
    shared = met.groupBy("dataset", "column", "other_dataset", "other_column").agg(F.count(F.lit(1)).alias("shared"))
    others = counts.select(F.col("dataset").alias("other_dataset"), F.col("column").alias("other_column"), F.col("values").alias("other_values"))
    pairs = shared.join(counts, ["dataset", "column"]).join(others, ["other_dataset", "other_column"])

    rank = F.create_map(*[F.lit(x) for item in order.items() for x in item])
    first = rank[F.col("dataset")] < rank[F.col("other_dataset")]
    # Each pair is seen from both sides; the side with fewer values tells, and of equal ones the left.
    pairs = pairs.filter((F.col("values") < F.col("other_values")) | ((F.col("values") == F.col("other_values")) & first))
    own, far = F.struct("dataset", "column", "values"), F.struct(*[F.col(f"other_{c}").alias(c) for c in ("dataset", "column", "values")])
    return pairs.select(
        F.when(first, own).otherwise(far).alias("l"), F.when(first, far).otherwise(own).alias("r"), (F.col("shared") / F.col("picked")).alias("containment")
    ).filter(F.col("containment") >= least).select(
        F.col("l.dataset").alias("left_dataset"), F.col("l.column").alias("left_column"),
        F.col("r.dataset").alias("right_dataset"), F.col("r.column").alias("right_column"),
        F.col("l.values").alias("left_values"), F.col("r.values").alias("right_values"), "containment",
    )

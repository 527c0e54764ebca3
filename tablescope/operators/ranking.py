"""Sorts, limits and top-k: extreme values, frequent values, previews, latest per key.

Global top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a merge of k rows per task. Top-k per key uses a
``row_number`` filter, which Spark turns into a per-task group limit before the
shuffle, so a hot key never sends more than k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double, col_ref

MAX_EXTREMES = 20


def _number_rows(top: DataFrame, order: list[Column], name: str) -> DataFrame:
    # ``top`` holds at most k rows (k is bounded), so numbering it needs no partitioning.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def extreme_values(df: DataFrame, column: str, n: int = 5, largest: bool = True) -> DataFrame:
    """The ``n`` largest (or smallest) values, duplicates kept; ``n`` is capped at 20."""
    n = max(0, min(int(n), MAX_EXTREMES))
    v = clean_double(column).alias("value")
    order = [F.col("value").desc()] if largest else [F.col("value").asc()]
    top = df.select(v).where(F.col("value").isNotNull()).orderBy(*order).limit(n)
    return _number_rows(top, order, "rank").select("rank", "value")


def frequent_values(df: DataFrame, column: str, n: int = 20, most: bool = True) -> DataFrame:
    """The ``n`` most frequent non-null values (ties by value); ``most=False`` gives the tail."""
    c = col_ref(column)
    counts = df.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    if most:
        order = [F.col("count").desc(), F.col("value").asc()]
        top = counts.orderBy(*order).limit(n)
        return _number_rows(top, order, "rank").select("rank", "value", "count")
    # The tail of the descending list: reverse order, keep n, number from the top.
    rev = [F.col("count").asc(), F.col("value").desc()]
    tail = counts.orderBy(*rev).limit(n)
    return _number_rows(tail, [F.col("count").desc(), F.col("value").asc()], "rank").select("rank", "value", "count")


def preview(df: DataFrame, order_by: list[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in the stated order, with their position."""
    order = [F.col(c).asc() for c in order_by]
    top = df.orderBy(*order).limit(n)
    out = _number_rows(top, order, "position")
    return out.select("position", *df.columns)


def latest_per_key(df: DataFrame, key: str, order: list[Column], n: int = 5, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key in the given order (e.g. newest first)."""
    w = Window.partitionBy(col_ref(key)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)

"""Reproducible samples: simple random, stratified and systematic.

Rows are drawn by a seeded hash of their content, never by row order or a
random generator, so the same seed and data give the same sample however the
table is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablescope.functions.columns import col_ref
from tablescope.functions.positions import with_row_position


def row_hash(df: DataFrame, seed: int) -> Column:
    """A seeded 64-bit hash of every column of the row."""
    return F.xxhash64(F.lit(seed), *[col_ref(c) for c in df.columns])


def random_sample(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement.

    Rows are ranked by their seeded hash (ties broken by the row's values) and
    the first ``n`` are kept; Spark keeps at most ``n`` rows per task.
    """
    order = [row_hash(df, seed)] + [col_ref(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


def stratified_sample(df: DataFrame, stratum: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Equal allocation: max(1, n // strata) rows from each non-null stratum.

    A table of at most ``n`` rows is returned whole. The row and stratum counts
    are one small aggregate; the per-stratum pick is a ``row_number`` filter
    that Spark applies per task before the shuffle, so a hot stratum is never
    moved whole.
    """
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(col_ref(stratum)).alias("strata")).first()
    if stats["rows"] <= n:
        return df
    quota = max(1, n // max(1, stats["strata"]))
    w = Window.partitionBy(col_ref(stratum)).orderBy(row_hash(df, seed), *[col_ref(c).asc_nulls_first() for c in df.columns])
    return (
        df.where(col_ref(stratum).isNotNull())
        .withColumn("__rk", F.row_number().over(w))
        .where(F.col("__rk") <= quota)
        .drop("__rk")
    )


def stratum_column(df: DataFrame, least: float = 0.01, most: float = 0.3) -> str | None:
    """The first text column with few enough, but not too few, distinct values for its rows (a share between the two).

    Distinct counts are estimated for all columns in one pass. Only columns whose estimate is within a factor of two of
    the bounds are counted exactly, in schema order, until one fits.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not texts:
        return None
    about = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(col_ref(c)) for c in texts]).first()
    for name, estimate in zip(texts, about[1:]):
        if least * about[0] / 2 < estimate < most * about[0] * 2:
            share = df.agg(F.count_distinct(col_ref(name))).first()[0] / about[0]
            if least < share < most:
                return name
    return None


def exploration_sample(df: DataFrame, path: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Write a representative sample of ``df`` to the new folder ``path`` and report what it holds.

    Strata are the values of :func:`stratum_column`; without such a column the sample is simple random, and a table of
    at most ``n`` rows is taken whole. Returns ``(stratum_column, stratum, available, sampled)``, one row per stratum,
    or one row with NULL names.
    """
    small = len(df.select(F.lit(1)).head(n + 1)) <= n
    by = None if small else stratum_column(df)
    sample = df if small else random_sample(df, n, seed) if by is None else stratified_sample(df, by, n, seed)
    sample.write.parquet(path)
    drawn = df.sparkSession.read.schema(df.schema).parquet(path)
    stratum = F.lit(None).cast("string") if by is None else col_ref(by)

    def rows(of: DataFrame, name: str) -> DataFrame:
        if by is None:
            return of.agg(F.count(F.lit(1)).alias(name)).select(stratum.alias("stratum"), name)
        return of.where(stratum.isNotNull()).groupBy(stratum.alias("stratum")).agg(F.count(F.lit(1)).alias(name))

    both = rows(df, "available").join(rows(drawn, "sampled").withColumnRenamed("stratum", "__s"), F.col("stratum").eqNullSafe(F.col("__s")))
    return both.select(F.lit(by).cast("string").alias("stratum_column"), "stratum", "available", "sampled")


def systematic_step(rows: Column) -> Column:
    """step = max(1, N // min(50000, max(1000, N // 100)))."""
    target = F.least(F.lit(50000), F.greatest(F.lit(1000), F.floor(rows / 100)))
    return F.greatest(F.lit(1), F.floor(rows / target)).cast("long")


def systematic_sample(df: DataFrame, order_by: list[str], lead_key: str, position_col: str = "position") -> DataFrame:
    """Rows whose 1-based position in the stated order is a multiple of the step."""
    total = df.agg(F.count(F.lit(1)).alias("__rows")).select(systematic_step(F.col("__rows")).alias("__step"))
    numbered = with_row_position(df, order_by, lead_key, position_col)
    return (
        numbered.crossJoin(F.broadcast(total))
        .where(F.col(position_col) % F.col("__step") == 0)
        .select(position_col, *df.columns)
    )

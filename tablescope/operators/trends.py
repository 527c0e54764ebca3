"""Daily series across datasets: daily means, trend statistics, series correlation and unusual days."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double, col_ref
from tablescope.functions.running import median_of
from tablescope.functions.stats import pearson

STABLE_SLOPE = 1e-12


def daily_mean(df: DataFrame, series: str, date: str, value: str) -> DataFrame:
    """``(series, day, mean_value)``: mean of numeric values per calendar day; days without a date dropped."""
    return (
        df.where(col_ref(date).isNotNull())
        .groupBy(F.to_date(col_ref(date)).alias("day"))
        .agg(F.avg(clean_double(value)).alias("mean_value"))
        .select(F.lit(series).alias("series"), "day", "mean_value")
    )


def daily_means(specs: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Union of ``daily_mean`` over ``(series, table, date column, value column)`` specs."""
    return reduce(lambda a, b: a.unionByName(b), [daily_mean(df, s, d, v) for s, df, d, v in specs])


def trend_stats(daily: DataFrame) -> DataFrame:
    """Per series with two or more days: slope over day number, direction, volatility, mean.

    Days are numbered 0..n-1 in date order (gaps ignored). A series has at most
    one row per calendar day, so its numbering window stays small.
    """
    d = daily.where(F.col("mean_value").isNotNull())
    idx = (F.row_number().over(Window.partitionBy("series").orderBy("day")) - 1).cast("double")
    d = d.withColumn("__i", idx)
    g = d.groupBy("series").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("mean_value", "__i").alias("slope"),
        F.stddev_samp("mean_value").alias("volatility"), F.avg("mean_value").alias("mean"),
    ).where(F.col("days") >= 2)
    direction = (
        F.when(F.col("slope") > STABLE_SLOPE, F.lit("Increasing"))
        .when(F.col("slope") < -STABLE_SLOPE, F.lit("Decreasing"))
        .otherwise(F.lit("Stable"))
    )
    return g.select("series", F.col("days").cast("long"), "slope", direction.alias("direction"), "volatility", "mean")


def shared_days(daily: DataFrame, series_order: Sequence[str]) -> DataFrame:
    """Days on which every listed series has a mean (one grouped count, no pairing)."""
    d = daily.where(F.col("mean_value").isNotNull() & F.col("series").isin(list(series_order)))
    return d.groupBy("day").agg(F.count_distinct("series").alias("__k")).where(F.col("__k") == len(series_order)).select("day")


def align_by_day(daily: DataFrame, series_order: Sequence[str]) -> DataFrame:
    """One row per shared day with one column per series (an N-way inner join on day).

    Written as a semi-join to the shared days and a pivot over the known series
    names, so it is a single aggregation keyed by day.
    """
    d = daily.where(F.col("mean_value").isNotNull()).join(shared_days(daily, series_order), "day", "left_semi")
    return d.groupBy("day").pivot("series", list(series_order)).agg(F.first("mean_value")).orderBy("day")


def trend_correlation(daily: DataFrame, series_order: Sequence[str]) -> DataFrame:
    """Pearson r of each pair of series over the days every series has a mean for.

    The shared days are found with one grouped count; the pairs come from a
    self-join on day, so only days (not rows) are paired. No rows when fewer
    than two days are shared.
    """
    d = daily.where(F.col("mean_value").isNotNull())
    s = d.join(shared_days(daily, series_order), "day", "left_semi")
    order = F.array_position(F.array(*[F.lit(x) for x in series_order]), F.col("series"))
    s = s.withColumn("__o", order)
    a = s.select("day", F.col("series").alias("series_a"), F.col("__o").alias("oa"), F.col("mean_value").alias("va"))
    b = s.select("day", F.col("series").alias("series_b"), F.col("__o").alias("ob"), F.col("mean_value").alias("vb"))
    pairs = a.join(b, "day").where(F.col("oa") < F.col("ob"))
    g = pairs.groupBy("series_a", "series_b", "oa", "ob").agg(
        F.count(F.lit(1)).alias("n_days"), pearson(F.col("vb"), F.col("va")).alias("r")
    )
    return g.where(F.col("n_days") >= 2).orderBy("oa", "ob").select("series_a", "series_b", F.col("n_days").cast("long"), "r")


def anomalous_days(tables: Sequence[tuple[str, DataFrame, str]], weeks: int = 8, least: int = 4, limit: float = 4.0) -> DataFrame:
    """Days on which a table got far more or fewer records than on the same weekday in the weeks around it.

    ``tables`` holds (dataset, table, date column). Returns one row per table and calendar day between its first and
    last: dataset, day, rows (0 on days without any), expected (median of the comparison days), score and anomaly
    (spike, drop or null). The score is the difference in units of the greatest of 1, the square root of ``expected``
    and the comparison days' scaled median deviation. With fewer than ``least`` comparison days there is no judgement.
    """
    counts = reduce(DataFrame.unionByName, [
        df.where(col_ref(date).isNotNull()).groupBy(F.to_date(col_ref(date)).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), "day", "rows")
        for name, df, date in tables
    ])
    # From here on, there is one row per calendar day.
    spans = counts.groupBy("dataset").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("dataset", F.explode(F.sequence("first", "last")).alias("day"))
    filled = days.join(counts, ["dataset", "day"], "left").select("dataset", "day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    weekday = Window.partitionBy("dataset", F.dayofweek("day")).orderBy("day")
    around = F.concat(F.collect_list("rows").over(weekday.rowsBetween(-weeks, -1)), F.collect_list("rows").over(weekday.rowsBetween(1, weeks)))
    judged = filled.withColumn("around", F.when(F.size(around) >= least, around)).withColumn("expected", median_of(F.col("around")))
    deviation = median_of(F.transform("around", lambda x: F.abs(x - F.col("expected"))))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), 1.4826 * deviation)
    judged = judged.withColumn("score", (F.col("rows") - F.col("expected")) / spread)
    anomaly = F.when(F.col("score") > limit, "spike").when(F.col("score") < -limit, "drop").alias("anomaly")
    return judged.select("dataset", "day", "rows", "expected", "score", anomaly)

"""Data behind charts: histogram bins, box-plot figures, line series, scatter points.

Spark computes the small table each chart draws, over all rows; the chart
itself is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double, col_ref
from tablescope.functions.quantiles import exact_quantiles


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; empty bins included.

    A value goes to bin floor((x - lo) / width) + 1, the maximum into the last
    bin. A constant column gives one bin holding every value.
    """
    vals = df.select(clean_double(column).alias("__x")).where(F.col("__x").isNotNull())
    rng = vals.agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"), F.count("__x").alias("__n"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    binned = vals.crossJoin(F.broadcast(rng)).select(
        F.when(F.col("__hi") == F.col("__lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("__x") - F.col("__lo")) / width).cast("int") + 1, F.lit(bins)))
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    # One row per bin: at most ``bins`` rows, generated from the one-row range.
    grid = rng.where(F.col("__n") > 0).select(
        "__lo", "__hi",
        F.explode(F.when(F.col("__hi") == F.col("__lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    lower = F.when(F.col("__hi") == F.col("__lo"), F.col("__lo")).otherwise(F.col("__lo") + (F.col("bin") - 1) * width)
    upper = (
        F.when((F.col("__hi") == F.col("__lo")) | (F.col("bin") == bins), F.col("__hi"))
        .otherwise(F.col("__lo") + F.col("bin") * width)
    )
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    ).orderBy("bin")


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per group: n, quartiles, whiskers within 1.5 IQR of the box and the outlier count."""
    data = df.where(col_ref(group).isNotNull()).select(col_ref(group).alias(group), clean_double(value).alias("__v")).where(
        F.col("__v").isNotNull()
    )
    qs = exact_quantiles(data, "__v", [0.25, 0.5, 0.75], by=[group], names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    j = data.join(F.broadcast(qs), group)
    agg = j.groupBy(group).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("__v") >= lo_fence, F.col("__v"))).alias("lower_whisker"),
        F.max(F.when(F.col("__v") <= hi_fence, F.col("__v"))).alias("upper_whisker"),
        F.count_if((F.col("__v") < lo_fence) | (F.col("__v") > hi_fence)).alias("outliers"),
    )
    return agg.select(group, F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long"))


def distributions(df: DataFrame, measures: list[str], group: str, bins: int = 20) -> DataFrame:
    """Box-plot and histogram figures of each measure, over the whole table and per non-null ``group``.

    Rows for the whole table have a NULL group. All histograms of a measure share the whole table's range ``[lo, hi]``,
    so groups can be laid over each other.
    """
    each = F.array(*[F.struct(F.lit(m).alias("measure"), clean_double(m).alias("__v")) for m in measures])
    long = df.select(col_ref(group).alias("__group"), F.inline(each)).where(F.col("__v").isNotNull())
    parts = F.when(F.col("__group").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array(F.lit(None).cast("string"), F.col("__group"))
    )
    data = long.select("measure", F.explode(parts).alias(group), "__v")
    keys = ["measure", group]
    box = ["q1", "median", "q3"]
    qs = exact_quantiles(data, "__v", [0.0, 0.25, 0.5, 0.75, 1.0], by=keys, names=["lo", *box, "hi"])
    whole = Window.partitionBy("measure")
    qs = qs.select(
        F.col("measure").alias("__measure"), F.col(group).alias("__part"), "n", *box,
        *[F.max(F.when(F.col(group).isNull(), F.col(c))).over(whole).alias(c) for c in ("lo", "hi")],
    )
    v, reach = F.col("__v"), F.lit(1.5) * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    at = F.least(F.floor((v - F.col("lo")) / width) + 1, F.lit(bins))
    known = ["n", *box, "lo", "hi"]
    cells = (
        data.join(F.broadcast(qs), (F.col("measure") == F.col("__measure")) & F.col(group).eqNullSafe(F.col("__part")))
        .groupBy(*keys, F.when(width > 0, at).otherwise(F.lit(1)).cast("int").alias("bin"))
        .agg(
            *[F.first(c).alias(c) for c in known], F.count(F.lit(1)).alias("count"),
            F.min(F.when(v >= low, v)).alias("lower_whisker"), F.max(F.when(v <= high, v)).alias("upper_whisker"),
            F.count_if((v < low) | (v > high)).alias("outliers"),
        )
    )
    counts = F.array(*[F.coalesce(F.max(F.when(F.col("bin") == i + 1, F.col("count"))), F.lit(0)) for i in range(bins)])
    return cells.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in known], F.min("lower_whisker").alias("lower_whisker"),
        F.max("upper_whisker").alias("upper_whisker"), F.sum("outliers").alias("outliers"), counts.alias("bin_counts"),
    ).select(*keys, F.col("n").cast("long"), *box, "lower_whisker", "upper_whisker", "outliers", "lo", "hi", "bin_counts")


def line_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Mean of ``y`` per distinct non-null ``x`` (not truncated), ordered by ``x``."""
    return (
        df.where(col_ref(x).isNotNull())
        .groupBy(col_ref(x).alias(x))
        .agg(F.avg(clean_double(y)).alias("mean_y"))
        .orderBy(x)
    )


def scatter_points(df: DataFrame, x: str, y: str, group: str | None = None) -> DataFrame:
    """Every row with both coordinates present, with an optional group column."""
    cols = [clean_double(x).alias("x"), clean_double(y).alias("y")]
    if group is not None:
        cols.append(col_ref(group).alias("grp"))
    return df.select(*cols).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def scatter_density(points: DataFrame, share: int = 100, levels: int = 10) -> DataFrame:
    """A scatter chart as cells with counts, finer where points are dense: (level, ix, iy, points, accredited).

    ``points`` has x, y and the flag grp, counted as ``accredited``. On level L each axis has 2^L equal parts. A cell
    with more than one in ``share`` of all points is split into four, down to the last level. Each point lies in
    exactly one cell of the result, whose size does not grow with the table. Points that are not finite are left out.
    """
    edge = float("inf")
    points = points.where((F.abs("x") < edge) & (F.abs("y") < edge))
    total, *ends = points.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if not total:
        return points.sparkSession.createDataFrame([], "level int, ix int, iy int, points long, accredited long")

    def part(value: str, low: float, high: float) -> Column:
        if low == high:
            return F.lit(0)
        return F.least(F.lit(2**levels - 1), F.floor((F.col(value) - low) * 2.0**levels / (high - low))).cast("int")

    finest = points.groupBy(part("x", *ends[:2]).alias("ix"), part("y", *ends[2:]).alias("iy")).agg(
        F.count(F.lit(1)).alias("points"), F.count_if("grp").alias("accredited")
    )
    # A cell of a coarser level has the leading binary digits of its parts.
    above = finest.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
    scale = F.pow(F.lit(2), F.lit(levels) - F.col("level"))
    cells = above.groupBy("level", F.floor(F.col("ix") / scale).cast("int").alias("ix"), F.floor(F.col("iy") / scale).cast("int").alias("iy")).agg(
        F.sum("points").alias("points"), F.sum("accredited").alias("accredited")
    )
    split = (F.col("points") * share > total) & (F.col("level") < levels)
    # Fewer than ``share`` cells of a level can be split.
    parents = F.broadcast(cells.where(split).select((F.col("level") + 1).alias("level"), F.col("ix").alias("px"), F.col("iy").alias("py")))
    whole = cells.where(~split).withColumn("px", F.floor(F.col("ix") / 2).cast("int")).withColumn("py", F.floor(F.col("iy") / 2).cast("int"))
    inner = whole.join(parents, ["level", "px", "py"], "left_semi")
    return whole.where("level = 0").unionByName(inner).select("level", "ix", "iy", "points", "accredited")

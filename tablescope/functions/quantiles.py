"""Exact quantiles with little memory per task, by one method at every size.

Spark's exact ``percentile`` keeps every distinct value of a group in one task,
which fails on a hot group with billions of distinct values. The helper here
finds the value at each wanted rank (linear interpolation between two of them, as
pandas and DuckDB's ``quantile_cont`` do) by counting twice:

1. Rows are counted per group and cell, cells being evenly spaced by logarithm,
   16,384 to a doubling. However large the table, a group has some hundred thousand
   cells. Running counts tell which cell holds a wanted rank.
2. The distinct values of that cell are counted: of a group that spreads over a few
   doublings, some hundred-thousandth of its rows.

Both passes are ordinary partial/final aggregations, so a group holding a third of
all rows is combined map-side and never moved whole, and a value repeated a billion
times is one row. The cells found, one small row per group, are sent to every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells per doubling of a value.
STEPS = 16384


def _cell(v: Column) -> Column:
    """A number that never falls as the value rises."""
    return (F.signum(v) * F.floor(F.log2(1 + F.abs(v) * 2.0**100) * STEPS)).cast("long")


def _holds_rank() -> Column:
    return (F.col("__rank") >= F.col("__before")) & (F.col("__rank") < F.col("__before") + F.col("__count"))


def rank_cells(values: DataFrame, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """For each group and probability number ``__i``, the cell of the values ``__v`` that holds its rank.

    Columns besides ``by``: ``n`` (values of the group), ``__rank`` (from 0), ``__before`` (values in lower cells),
    ``__count``, the cell's ends ``__low`` and ``__high``, and ``__next``, the value that follows the cell.
    """
    order = Window.partitionBy(*by).orderBy("__low")
    cells = values.groupBy(*by, _cell(F.col("__v"))).agg(F.count(F.lit(1)).alias("__count"), F.min("__v").alias("__low"), F.max("__v").alias("__high"))
    cells = cells.select(
        *by, "__count", "__low", "__high", F.sum("__count").over(Window.partitionBy(*by)).alias("n"),
        (F.sum("__count").over(order) - F.col("__count")).alias("__before"), F.lead("__low").over(order).alias("__next"),
    )
    ranks = F.array(*[F.struct(F.lit(i).alias("__i"), F.floor((F.col("n") - 1) * F.lit(float(p))).alias("__rank")) for i, p in enumerate(probs)])
    return cells.select("*", F.inline(ranks)).where(_holds_rank())


def values_in_cells(values: DataFrame, cells: DataFrame, count: int, by: Sequence[str] = ()) -> DataFrame:
    """The distinct values of each of ``count`` cells per group, with the columns of :func:`rank_cells` for each."""
    known = ("n", "__rank", "__before", "__next", "__low", "__high")
    # One row per group, so that each value is looked at once.
    wide = cells.groupBy(*[F.col(b).alias(f"__by{i}") for i, b in enumerate(by)]).agg(
        *[F.max(F.when(F.col("__i") == i, F.struct(*known))).alias(f"__cell{i}") for i in range(count)]
    )
    held = [F.col("__v").between(F.col(f"__cell{i}.__low"), F.col(f"__cell{i}.__high")) for i in range(count)]
    near = reduce(or_, held)
    for i, b in enumerate(by):
        near = near & F.col(b).eqNullSafe(F.col(f"__by{i}"))
    hits = F.array_compact(F.array(*[F.when(h, F.struct(F.lit(i).alias("__i"), F.col(f"__cell{i}").alias("__of"))) for i, h in enumerate(held)]))
    # Sent to every task: a shuffle by group would put all values of a group in order in one task. The cell's figures are
    # taken one by one, as Spark sorts all rows to aggregate a struct.
    inside = values.join(F.broadcast(wide), near).select(*by, "__v", F.inline(hits)).select(*by, "__i", "__v", "__of.*")
    counted = inside.groupBy(*by, "__i", "__v").agg(
        F.count(F.lit(1)).alias("__count"), *[F.first(c).alias(c) for c in ("n", "__rank", "__before", "__next")]
    )
    order = Window.partitionBy(*by, "__i").orderBy("__v")
    return counted.select(
        *by, "__i", "__v", "__count", "n", "__rank", F.coalesce(F.lead("__v").over(order), "__next").alias("__next"),
        (F.col("__before") + F.sum("__count").over(order) - F.col("__count")).alias("__before"),
    )


def exact_quantiles(
    df: DataFrame, value: Column | str, probs: Sequence[float], by: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """Exact quantiles of ``value`` per group, skipping NULL and NaN.

    Returns one row per group in ``by`` (one row in total when ``by`` is empty)
    with the columns of ``by``, ``n`` (values counted) and one double column per
    probability (``names`` or ``q0, q1, ...``), NULL when a group has no value.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*[F.col(b) for b in by], F.nanvl(v.cast("double"), F.lit(None).cast("double")).alias("__v"))
    values = values.where(F.col("__v").isNotNull())
    found = values_in_cells(values, rank_cells(values, probs, by), len(probs), by).where(_holds_rank())
    # The next rank may belong to the same value, which then occurs again.
    again = F.col("__rank") + 1 < F.col("__before") + F.col("__count")
    above = F.when(again, F.col("__v")).otherwise(F.coalesce("__next", "__v"))
    outs = []
    for i, p in enumerate(probs):
        place = (F.col("n") - 1) * F.lit(float(p))
        share = place - F.floor(place)
        # Infinite values would turn a share of nothing into NaN.
        rise = F.when((share > 0) & (above > F.col("__v")), (above - F.col("__v")) * share).otherwise(0.0)
        outs.append(F.max(F.when(F.col("__i") == i, F.col("__v") + rise)).alias(names[i]))
    return found.groupBy(*by).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *outs)

"""How sure is a rate? Intervals from drawing sellers again and again."""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tablescope.functions.columns import col_ref
from tablescope.operators.cleaning import map_batches

#: Chance that a draw takes something at most 0, 1, 2 ... times.
_AT_MOST = np.cumsum([np.exp(-1) / factorial(k) for k in range(18)])


def times_drawn(drawn: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw (column) takes each thing (row): once in draw 0, in all others a Poisson number of mean 1.

    The number depends only on the draw and on ``drawn``, a 64-bit hash of the thing, so all tasks agree on it.
    """
    mixed = drawn.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the SplitMix64 generator
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
    return np.column_stack([np.ones(len(drawn)), np.searchsorted(_AT_MOST, uniform, side="right")])


def rate_intervals(df: DataFrame, flag: str, by: str, drawn: Column, draws: int = 500, level: float = 0.95) -> DataFrame:
    """Per value of ``by``: rows, the share of true ``flag``, and ``low`` and ``high``, between which it lies with chance ``level``.

    Rows with the same ``drawn`` (such as a seller) resemble each other and are drawn together, so many rows of a few
    sellers give a wide interval. Rows with a null in ``by`` or ``flag`` are left out; null in ``drawn`` is one group.

    Rows are counted per value and group before any draw. Each batch of these counts gives one row per value and draw,
    and those are added up.
    """
    counts = df.where(col_ref(by).isNotNull() & col_ref(flag).isNotNull()).groupBy(
        col_ref(by).alias("label"), F.xxhash64(drawn).alias("drawn")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(col_ref(flag)).alias("hits"))

    def draw(batch: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"label": [], "draw": [], "groups": [], "n": [], "hits": []})]
        for label, rows in batch.groupby("label"):
            times = times_drawn(rows["drawn"].to_numpy(), draws)
            sums = {"groups": times.sum(axis=0), "n": rows["n"].to_numpy() @ times, "hits": rows["hits"].to_numpy() @ times}
            parts.append(pd.DataFrame({"label": label, "draw": np.arange(draws + 1), **sums}))
        return pd.concat(parts[1:] or parts)

    label_type = counts.schema["label"].dataType.simpleString()
    sums = map_batches(counts, draw, f"label {label_type}, draw int, groups double, n double, hits double", "sum", ["label", "draw"])
    rate, whole, tail = F.try_divide("hits", "n"), F.col("draw") == 0, (1 - level) / 2
    return sums.groupBy("label").agg(
        F.max(F.when(whole, F.col("n"))).cast("long").alias("rows"),
        F.max(F.when(whole, F.col("groups"))).cast("long").alias("groups"),
        F.max(F.when(whole, rate)).alias("rate"),
        F.percentile(F.when(~whole, rate), F.array(F.lit(tail), F.lit(1 - tail))).alias("ends"),
    ).select(F.col("label").alias(by), "rows", "groups", "rate", F.get("ends", F.lit(0)).alias("low"), F.get("ends", F.lit(1)).alias("high"))

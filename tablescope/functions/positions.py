"""Row positions (1..N in a stated order) without a single-task window.

A global ``row_number()`` sorts every row in one task. Here the order is split
into ranges by boundary keys taken from a seeded sample of the leading order
key, like a range partitioner does:

1. a sample of about 40 keys per range (one count, then one small collect)
   is sorted on the driver and every range's upper boundary picked from it;
   the boundaries enter the plan as literals, so a recomputed task (after a
   lost executor) assigns its rows to exactly the same ranges;
2. rows are counted per range and the running offsets of that small table
   are broadcast back (it has one row per range);
3. ``row_number()`` within each range, in the full order, plus the offset.

Boundaries are real key values, so keys sharing a long prefix (``TKT-000…``)
still spread evenly. Only one key value can never be split across ranges; the
order must be total up to rows that are identical in the columns that matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 40
SAMPLE_SEED = 17


def range_boundaries(df: DataFrame, key: str, ranges: int) -> list:
    """Sorted distinct boundary keys splitting ``key`` into about ``ranges`` equal ranges."""
    if ranges <= 1:
        return []
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * ranges / total)
    sample = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    if fraction < 1.0:
        sample = sample.where(F.rand(SAMPLE_SEED) < F.lit(fraction))
    keys = sorted(r["k"] for r in sample.collect())
    if not keys:
        return []
    picks = sorted({keys[min(len(keys) - 1, (i * len(keys)) // ranges)] for i in range(1, ranges)})
    return picks


def range_index(key: Column, bounds: list[Column]) -> Column:
    """Number of boundaries not above ``key``, by binary search over one array of them."""
    if not bounds:
        return F.lit(0)
    edges = F.array(*bounds)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]

    def forward(found: Column, step: Column) -> Column:
        # get() is NULL past the end, and so the step is not taken.
        return F.when(F.get(edges, found + step - 1) <= key, found + step).otherwise(found)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), forward)


def with_row_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    lead_key: str,
    position_col: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``position_col`` = 1-based row number in ``order_by`` order.

    ``lead_key`` names the column that ``order_by`` sorts on first (ascending,
    nulls first, as Spark sorts). ``ranges`` defaults to twice the session's
    shuffle partitions.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    key_type = df.schema[lead_key].dataType
    bounds = [F.lit(b).cast(key_type) for b in range_boundaries(df, lead_key, ranges)]
    k = F.col(lead_key)
    rng = F.when(k.isNull(), F.lit(-1)).otherwise(range_index(k, bounds))
    data = df.withColumn("__range", rng)
    counts = data.groupBy("__range").agg(F.count(F.lit(1)).alias("__cnt"))
    # One row per range: the offset table is bounded by ``ranges``.
    offsets = counts.select(
        "__range",
        (F.sum("__cnt").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy("__range").orderBy(*cols)
    return (
        data.join(F.broadcast(offsets), on="__range", how="inner")
        .withColumn(position_col, (F.col("__off") + F.row_number().over(w)).cast("long"))
        .drop("__range", "__off")
    )

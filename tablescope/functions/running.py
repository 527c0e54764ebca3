"""Running totals over many ordered rows, and lookups of the latest earlier row, without one task per group.

A window that orders a whole group puts it into one task. Here, an order is cut into ranges
that are summed on their own, and a large group of lookups is dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablescope.functions.positions import range_index


def with_totals_before(rows: DataFrame, value: str, totals: Sequence[str], by: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """``rows`` with a column ``before_<c>`` for each of ``totals``: its sum over the group's rows of a lower ``value``.

    ``value`` is a number without nulls, distinct within a group. It is cut into ranges of about equally many rows, and
    no task orders more than one range of a group.
    """
    ranges = ranges or 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    bounds = [F.lit(b).cast(rows.schema[value].dataType) for b in sorted(set(cuts or []))]
    rows = rows.withColumn("__range", range_index(F.col(value), bounds))
    # One row per group and range.
    earlier = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*by, "__range").agg(*[F.sum(c).alias(c) for c in totals])
    offsets = sums.select(*by, "__range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__offset_{c}") for c in totals])
    within = Window.partitionBy(*by, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = [
        (F.col(f"__offset_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"before_{c}") for c in totals
    ]
    columns = [c for c in rows.columns if c != "__range"]
    return rows.join(offsets, [*by, "__range"]).select(*columns, *before)


def with_latest(
    rows: DataFrame, events: DataFrame, by: Sequence[str], at: str, event_at: str, event_order: Sequence[str] = (), name: str = "latest", spread: int = 16
) -> DataFrame:
    """``rows`` with a struct ``name``: the latest of ``events`` of the same ``by`` that is not later than the row, or null.

    Rows have the time ``at``, events ``event_at``; of events at one time, the last in ``event_order`` counts. Rows of
    one key are dealt over ``spread`` tasks, each with all events of the key, so there should be far more rows than
    events. No pairs of rows and events are formed.
    """
    columns, part = rows.columns, F.array(*[F.lit(i) for i in range(spread)])
    order = F.struct(F.col(event_at).alias("at"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(event_order)])
    left = rows.select(
        *[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)], F.pmod(F.xxhash64(*columns), F.lit(spread)).cast("int").alias("__part"),
        F.col(at).alias("__at"), F.lit(1).alias("__side"), F.struct(*columns).alias("__row"),
    )
    right = events.select(
        *[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)], F.explode(part).alias("__part"),
        F.col(event_at).alias("__at"), F.lit(0).alias("__side"), order.alias("__order"), F.struct(*events.columns).alias("__event"),
    )
    keys = [f"__by{i}" for i in range(len(by))]
    window = Window.partitionBy(*keys, "__part").orderBy("__at", "__side", "__order").rowsBetween(Window.unboundedPreceding, 0)
    both = left.unionByName(right, allowMissingColumns=True)
    known = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
    found = both.withColumn("__latest", F.when(~known, F.last("__event", ignorenulls=True).over(window)))
    return found.filter("__side = 1").select("__row.*", F.col("__latest").alias(name))


def median_of(values: Column) -> Column:
    """The median of an array without nulls; null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    middle = (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2
    return F.when(size > 0, middle)

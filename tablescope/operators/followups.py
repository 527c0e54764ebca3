"""Follow-up events: did a visit lead to a support ticket from the same seller soon after?

An as-of style question ("is there a ticket in [t, t + window]?") answered
without pairing visits with tickets. Time is cut into slots of ten minutes:

* within a (seller, slot) the visits and tickets form one timeline, and a
  running minimum from its end gives each visit its next ticket;
* the first ticket of each slot is a table of one row per seller and slot, in
  which each slot looks up the first ticket of the later ones.

No task sorts more than a seller's ten minutes of rows or a seller's slots, so a
seller with a third of all rows is spread over as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col_ref


def next_event_within(
    visits: DataFrame,
    events: DataFrame,
    key: str,
    visit_time: str,
    event_time: str,
    window_seconds: int,
) -> DataFrame:
    """``visits`` plus ``next_event``: the first event time in [visit time, visit time + window], else NULL.

    Each visit travels through the timeline with its own columns, so nothing
    is joined back by a generated id. Rows without a key or a time never match.
    Event times equal to the visit time count.
    """
    cols = visits.columns

    def slot(ts: Column) -> Column:
        # From the parts of the local time, so the session's time zone plays no part.
        return F.datediff(ts, F.lit("1970-01-01").cast("date")) * 144 + F.hour(ts) * 6 + F.floor(F.minute(ts) / 10)

    vts, ets = (col_ref(c).cast("timestamp_ntz") for c in (visit_time, event_time))
    matchable = col_ref(key).isNotNull() & vts.isNotNull()
    v = visits.where(matchable).select(
        col_ref(key).alias("__key"), slot(vts).alias("__slot"), vts.alias("__ts"), F.lit(None).cast("timestamp_ntz").alias("__event"),
        F.struct(*[col_ref(c) for c in cols]).alias("__visit"),
    )
    e = events.where(col_ref(key).isNotNull() & ets.isNotNull()).select(
        col_ref(key).alias("__key"), slot(ets).alias("__slot"), ets.alias("__ts"), ets.alias("__event"),
        F.lit(None).cast(v.schema["__visit"].dataType).alias("__visit"),
    )
    # Latest first, events before visits of the same time.
    from_end = Window.partitionBy("__key", "__slot").orderBy(F.desc("__ts"), F.desc_nulls_last("__event"))
    in_slot = v.unionByName(e).withColumn(
        "__next", F.min("__event").over(from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where("__visit is not null")
    slots = v.drop("__visit").unionByName(e.drop("__visit")).groupBy("__key", "__slot").agg(F.min("__event").alias("__first"))
    later = Window.partitionBy("__key").orderBy(F.desc("__slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("__key", "__slot", F.min("__first").over(later).alias("__later"))
    found = F.coalesce("__next", "__later")
    limit = F.col("__ts") + F.make_dt_interval(secs=F.lit(window_seconds))
    matched = in_slot.join(slots, ["__key", "__slot"]).select(
        *[F.col("__visit")[c].alias(c) for c in cols], F.when(found <= limit, found).alias("next_event")
    )
    unmatchable = visits.where(~matchable | matchable.isNull()).select(
        *[col_ref(c) for c in cols], F.lit(None).cast("timestamp_ntz").alias("next_event")
    )
    return matched.unionByName(unmatchable)


def ticket_followups(
    visits: DataFrame,
    tickets: DataFrame,
    days: int = 7,
    category: str = "content_type",
) -> DataFrame:
    """Per category: not-found visits naming a seller, how many a ticket from that seller followed within ``days``."""
    nf = visits.where((col_ref("content_found") == F.lit(False)) & col_ref("seller_id").isNotNull() & col_ref(category).isNotNull())
    nf = nf.select(category, "seller_id", "interaction_timestamp")
    marked = next_event_within(nf, tickets, "seller_id", "interaction_timestamp", "submission_date", days * 86400)
    return marked.groupBy(category).agg(
        F.count(F.lit(1)).alias("not_found_visits"),
        F.count("next_event").alias("followed_by_ticket"),
    ).select(
        category, "not_found_visits", "followed_by_ticket",
        (F.col("followed_by_ticket") / F.col("not_found_visits")).alias("share"),
    )

"""Packing documents into training sequences of fixed capacity."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablescope.llm.workspace import ship

ship(__name__)

#: Pieces that one task packs among themselves, on average.
SHARD = 4096
_BIN = (1 << 32) - 1


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece: the fullest bin it fits in that has no piece of its source or cluster.

    Pieces are taken longest first. Bins are kept in order of their free room, each with a bitmap of its sources and
    one of its clusters; the search starts at the first bin with room enough and goes on until one is compatible.
    A null source or cluster conflicts with nothing.
    """
    source_bit = {x: 1 << k for k, x in enumerate(dict.fromkeys(x for x in sources if x is not None))}
    repeated = (x for x, n in Counter(clusters).items() if n > 1 and x is not None)
    cluster_bit = {x: 1 << k for k, x in enumerate(repeated)}
    order: list[int] = []  # free room << 32 | bin
    source_map: list[int] = []
    cluster_map: list[int] = []
    placed = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, source, cluster = lengths[i], source_bit.get(sources[i], 0), cluster_bit.get(clusters[i], 0)
        at = bisect_left(order, need << 32)
        while at < len(order):
            b = order[at] & _BIN
            if not (source_map[b] & source or cluster_map[b] & cluster):
                free = order.pop(at) >> 32
                break
            at += 1
        else:
            b, free = len(source_map), capacity
            source_map.append(0)
            cluster_map.append(0)
        source_map[b] |= source
        cluster_map[b] |= cluster
        placed[i] = (b, capacity - free)
        if free > need:
            insort(order, (free - need) << 32 | b)
    return placed


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        columns = (table.column(c).to_pylist() for c in ("length", "source", "cluster"))
        placed = best_fit(*columns, capacity)
        shard = table.column("shard")[0].as_py() << 32 if len(table) else 0
        return pa.table({
            "id": table.column("id"), "start": table.column("start"), "length": table.column("length"),
            "bin_id": pa.array([shard | b for b, _ in placed], pa.int64()),
            "bin_offset": pa.array([o for _, o in placed], pa.int64()),
        })

    return run


def pack(
    docs: DataFrame, capacity: int, length: str, source: str, cluster: str, id_col: str = "doc_id", shard: int = SHARD
) -> DataFrame:
    """Pack documents into bins of ``capacity`` so that no bin holds two of one source or of one duplicate cluster.

    ``length``, ``source`` and ``cluster`` are SQL expressions over ``docs``. A document longer than a bin is cut into
    pieces that fill bins of their own and one last piece that is packed with others. Returns one row per piece:
    ``id_col``, ``start`` and ``length`` within the document, ``bin_id``, and ``bin_offset`` within the bin. Null or
    zero lengths take no room but get a bin; rows with a null or repeated id are packed like any other.

    Pieces are dealt to shards by hash, ``shard`` pieces each on average, and each shard is packed on its own: every
    source is spread over all shards, and only one bin per shard or so stays emptier than in one global packing.
    """
    size = F.greatest(F.coalesce(F.expr(length).cast("long"), F.lit(0)), F.lit(0))
    items = docs.select(
        F.col(id_col).cast("long").alias("id"), size.alias("size"), F.expr(source).cast("string").alias("source"),
        F.expr(cluster).cast("string").alias("cluster"),
    )
    pieces = items.select(
        "id", "source", "cluster", "size",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity))).alias("start"),
    ).withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity))).drop("size")
    shards = max(1, -(-items.count() // shard))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "start", "cluster"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(
        _pack(capacity), "id long, start long, length long, bin_id long, bin_offset long"
    ).withColumnRenamed("id", id_col)

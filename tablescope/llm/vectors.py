"""Near-duplicate vectors by nearest-neighbour descent.

Each vector keeps short lists of its nearest neighbours, found at first among
vectors on the same side of random planes. Then every vector brings its own
neighbours and those it is a neighbour of together, and they compare themselves
with each other, until the lists hardly change.

Vectors found to be linked form a group at once, whatever the lists hold. One list
is for neighbours inside the own group and one for those outside, so that a large
group cannot fill the lists of its members and hide their links to others. At the
end, the links within each group are counted by comparing the whole group in tiles.

An audit compares some vectors with all others; as long as it finds links that
join different groups, lists are made longer and the descent goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablescope.llm.components import connected_components
from tablescope.llm.workspace import saved, ship

ship(__name__)

#: Vectors that a task compares with each other at once.
BLOCK = 512
TILE = 2048
#: An audit takes at least ``PROBES`` vectors, and in large tables ten times the square root of their number.
PROBES = 1000
#: The descent ends when a round renews less than this share of the lists.
SETTLED = 0.05
_FOUND = "id long, other long, likeness double, inside boolean"


def unit(vectors: list) -> np.ndarray:
    """Rows of length one, in double precision."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _merged(groups: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest group that each vector reaches by links and common groups."""
    _, number = np.unique(groups, return_inverse=True)
    while True:
        reached = np.where(linked, groups[None, :], groups[:, None]).min(axis=1)
        least = np.full(number.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, number, reached)
        if (least[number] == groups).all():
            return groups
        groups = least[number]


def nearest(ids: np.ndarray, groups: np.ndarray, vectors: np.ndarray, count: int, threshold: float) -> list[tuple]:
    """For each vector, its ``count`` nearest outside and inside its group: columns (id, other, likeness, inside).

    Where links join groups, there are also rows (group, smaller group) with a likeness of NaN.
    """
    likeness = vectors @ vectors.T
    linked = likeness >= threshold
    same = groups[:, None] == groups[None, :]
    parts = []
    if (linked & ~same).any():
        merged = _merged(groups, linked)
        pairs = np.unique(np.c_[groups, merged][groups != merged], axis=0)
        parts.append((pairs[:, 0], pairs[:, 1], np.full(len(pairs), np.nan), np.ones(len(pairs), bool)))
        same = merged[:, None] == merged[None, :]
    count = min(count, len(ids) - 1)
    np.fill_diagonal(likeness, -2)
    for inside in (False, True):
        if inside and same.sum() == len(ids):
            break
        some = np.where(same == inside, likeness, -2)
        best = np.argpartition(-some, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(some, best, axis=1)
        row, place = np.nonzero(value > -2)
        parts.append((ids[row], ids[best[row, place]], value[row, place], np.full(len(row), inside)))
    return parts


def _within_blocks(count: int, threshold: float, most: int | None = None):
    """Compare the vectors of each (block, tile) in sorted rows (block, tile, id, component, v).

    With ``most``, only so many vectors that follow each other are compared at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            block, tile = table.column("block").to_numpy(), table.column("tile").to_numpy()
            cuts = np.r_[0, np.flatnonzero((np.diff(block) != 0) | (np.diff(tile) != 0)) + 1].tolist()
            yield _compared(table, cuts[:-1], cuts[1:], count, threshold, most)
            rest = table.slice(cuts[-1]).combine_chunks()
            if most and len(rest) >= 2 * most:
                whole = len(rest) // most * most - most
                yield _compared(rest, [0], [whole], count, threshold, most)
                rest = rest.slice(whole)
        if rest is not None:
            yield _compared(rest, [0], [len(rest)], count, threshold, most)

    return run


def _compared(table: pa.Table, starts: list[int], ends: list[int], count: int, threshold: float, most: int | None) -> pa.RecordBatch:
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool))]
    if starts:
        ids, groups, vectors = table.column("id").to_numpy(), table.column("component").to_numpy(), table.column("v").combine_chunks()
        for a, b in zip(starts, ends):
            for k in range(a, b, most or b - a):
                end = min(k + (most or b - a), b)
                if end - k > 1:
                    rows = unit(vectors.slice(k, end - k).flatten().to_numpy().reshape(end - k, -1))
                    parts += nearest(ids[k:end], groups[k:end], rows, count, threshold)
    columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "other", "likeness", "inside"])


def _sides(tables: int, dimension: int, batch: np.ndarray) -> np.ndarray:
    """For each table, 62 bits telling on which sides of random planes a vector lies."""
    planes = np.random.default_rng([dimension, tables]).normal(size=(dimension, tables * 62))
    sides = (batch @ planes > 0).reshape(len(batch), tables, 62)
    return sides @ (1 << np.arange(61, -1, -1, dtype=np.int64))


def _coded(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_sides(tables, len(v), unit([v]))[0].tolist() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.list_(pa.int64()))], names=["id", "codes"])

    return run


def _first_compared(points: DataFrame, count: int, tables: int, threshold: float) -> DataFrame:
    codes = saved(points.select("id", "v").mapInArrow(_coded(tables), "id long, codes array<long>"), "sides")
    rows = points.join(codes, "id").select("id", "v", F.posexplode("codes").alias("table", "code"))
    keys = [F.size("v"), "table", "code", "id"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    block = (F.size("v") * tables + F.col("table")).cast("long").alias("block")
    return ordered.select(block, F.lit(0).alias("tile"), "id", F.col("id").alias("component"), "v").mapInArrow(
        _within_blocks(count, threshold, BLOCK), _FOUND
    )


def _met(lists: DataFrame) -> DataFrame:
    """(block, tile, id): the neighbours of each vector, in either direction. Any two of them share a tile."""
    there, back = lists.select(F.col("id").alias("block"), F.col("other").alias("id")), lists.select(F.col("other").alias("block"), "id")
    met = there.unionByName(back).distinct()
    parts = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")
    large = met.groupBy("block").agg(parts).filter("parts > 1")
    met = met.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = met.select("block", "id", "parts", part.alias("part"), other.alias("with"))
    return met.select("block", (F.least("part", "with") * F.col("parts") + F.greatest("part", "with")).alias("tile"), "id")


def _descend(points: DataFrame, groups: DataFrame, lists: DataFrame, count: int, threshold: float) -> DataFrame:
    """One round: the neighbours of each vector, in either direction, are compared with each other."""
    met = _met(lists).join(points.join(groups, "id").select("id", "component", "v"), "id")
    met = met.repartition("block", "tile").sortWithinPartitions("block", "tile")
    return met.select("block", "tile", "id", "component", "v").mapInArrow(_within_blocks(count, threshold), _FOUND)


def _shortest(found: DataFrame, lists: DataFrame | None, count: int) -> DataFrame:
    """The nearest of ``lists`` and ``found``, inside and outside the group, and all rows that join groups."""
    found = found.withColumn("fresh", F.lit(True))
    rows = found if lists is None else found.unionByName(lists.withColumn("fresh", F.lit(False)))
    distinct = rows.groupBy("id", "other", F.isnan("likeness").alias("joins")).agg(
        F.max("likeness").alias("likeness"), F.max("inside").alias("inside"), F.min("fresh").alias("fresh")
    )
    order = Window.partitionBy("id", "inside", "joins").orderBy(F.desc("likeness"), "other")
    return distinct.withColumn("place", F.row_number().over(order)).filter(F.col("joins") | (F.col("place") <= count)).drop("place")


def _joined(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """``groups`` after those in ``pairs`` (a, b) have become one."""
    merged = connected_components(pairs).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return saved(groups.join(merged, "component", "left").select("id", F.coalesce("whole", "component").alias("component")), "vector-groups")


def _settled(points: DataFrame, groups: DataFrame, lists: DataFrame | None, count: int, tables: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Rounds of descent until the lists hardly change and no groups are joined: (groups, lists)."""
    while True:
        if lists is None:
            found = _first_compared(points, count, tables, threshold)
        else:
            found = _descend(points, groups, lists, count, threshold)
        first, rows = lists is None, saved(_shortest(found, lists, count), "neighbours")
        lists = rows.filter("not joins").select("id", "other", "likeness", "inside")
        joins, fresh, total = rows.agg(
            F.count_if("joins"), F.count_if(F.col("fresh") & ~F.col("joins")), F.count_if(~F.col("joins"))
        ).first()
        if joins:
            groups = _joined(groups, rows.filter("joins").select(F.col("id").alias("a"), F.col("other").alias("b")))
            of_other = groups.select(F.col("id").alias("other"), F.col("component").alias("theirs"))
            lists = lists.join(groups, "id").join(of_other, "other").select("id", "other", "likeness", F.expr("component = theirs").alias("inside"))
        elif not first and fresh <= SETTLED * total or not total:
            return groups, lists


def _audit(points: DataFrame, groups: DataFrame, threshold: float, number: int = 0) -> tuple[list, float]:
    """Compare some vectors, others for each ``number``, with all: pairs of groups that their links join, and the recall.

    The recall is the share of these links that lie within a group; it is 1 if there are none.
    """
    joined = points.join(groups, "id").select("id", "component", "v")
    probes = max(PROBES, int(10 * points.count() ** 0.5))
    chosen = joined.orderBy(F.xxhash64(F.lit(number), "id"), "id").limit(probes).select("component", "v").collect()
    by_size: dict[int, list] = {}
    for r in chosen:
        by_size.setdefault(len(r["v"]), []).append(r)
    probes = {n: (unit([r["v"] for r in rows]), np.array([r["component"] for r in rows])) for n, rows in by_size.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            vectors, component = batch.column("v"), batch.column("component").to_numpy()
            sizes = vectors.value_lengths().to_numpy()
            for n, (rows, own) in probes.items():
                these = np.flatnonzero(sizes == n)
                for k in range(0, len(these), 1024):
                    some = these[k : k + 1024]
                    likeness = unit(vectors.take(pa.array(some)).flatten().to_numpy().reshape(len(some), n)) @ rows.T
                    linked, same = likeness >= threshold, component[some][:, None] == own[None, :]
                    a, b = np.nonzero(linked & ~same)
                    missed, count = np.unique(np.c_[component[some][a], own[b]], axis=0, return_counts=True)
                    parts += [(*missed.T, count), ([0], [0], [(linked & same).sum()])]
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "links"])

    pairs = joined.select("component", "v").mapInArrow(run, "a long, b long, links long").groupBy("a", "b").agg(F.sum("links")).collect()
    missed = {(a, b): n for a, b, n in pairs if a != b}
    links = sum(n for _, _, n in pairs) - len(chosen)  # each is also like itself
    return list(missed), 1 - sum(missed.values()) / links if links > 0 else 1.0


def _counted(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        vectors = unit(table.column("v").combine_chunks().flatten().to_numpy().reshape(len(table), -1))
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        linked = vectors[left] @ vectors[right if len(right) else left].T >= threshold
        if len(right):
            found = np.r_[linked @ copies[right], copies[left] @ linked]
        else:
            np.fill_diagonal(linked, False)
            found = linked @ copies[left]
        return pa.table({"id": np.r_[ids[left], ids[right]], "links": found.astype(np.int64)})

    return run


def _all_links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """The number of links of each vector within its group, by comparing the group's tiles pair by pair."""
    sizes = groups.groupBy("component").count().filter("count > 1")
    parts = F.ceil(F.col("count") / TILE).cast("int").alias("parts")
    members = groups.join(sizes.select("component", parts), "component").join(points, "id")
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.struct("component", F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b"))
    tiles = members.select(pair.alias("pair"), (F.col("part") > F.col("with")).cast("int").alias("side"), "id", "copies", "v")
    found = tiles.groupBy("pair").applyInArrow(_counted(threshold), "id long, links long")
    return found.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, neighbours: int = 8, tables: int = 6, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links between vectors with a cosine of ``threshold`` or more, and the groups they form.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable by links), ``kept`` (true for the row with that id) and ``first_recall``: the share of links that
    the descent had found when some vectors were first compared with all. What it had missed is then added, and it goes on
    with longer lists.

    Vectors that are null, empty or zero, or have null or non-finite parts, link with nothing, and neither do vectors of
    different sizes. Equal vectors are compared once and counted as often as they occur. Null ids come after all others.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = finite & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec"), F.when(sound, F.transform(vector_col, lambda x: x.cast("double") + 0.0)).alias("v")
    )
    named = rows.filter("v is not null").groupBy("v").agg(F.min("vec").alias("least"), F.count(F.lit(1)).alias("copies"))
    points = saved(named.select(F.coalesce("least", F.lit(2**63 - 1)).alias("id"), "copies", "v"), "vectors")
    groups, lists, recalls = points.select("id", F.col("id").alias("component")), None, []
    while True:
        groups, lists = _settled(points, groups, lists, neighbours, tables, threshold)
        missed, recall = _audit(points, groups, threshold, len(recalls))
        recalls.append(recall)
        if not missed:
            break
        groups = _joined(groups, points.sparkSession.createDataFrame(missed, "a long, b long"))
        neighbours *= 2
    counted = groups.join(_all_links(points, groups, threshold), "id", "left").join(points, "id").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"
    )
    found = rows.join(counted, "v", "left")
    component = F.coalesce(F.nullif("component", F.lit(2**63 - 1)), "vec")
    return found.select(
        F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec").eqNullSafe(component).alias("kept"), F.lit(recalls[0]).alias("first_recall"),
    )

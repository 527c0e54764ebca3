"""Vectors grouped around centroids, with bounds that spare most distances.

Each round gives every vector to its nearest centroid and then moves the centroids to
the means of their vectors. A vector remembers how far its own centroid is at most, and
how far any other is at least. When centroids move, the first bound grows by the way of
the own centroid. The second would have to shrink by the longest way of any other. But
the vectors of a cluster lie in a sphere around its centroid, and most centroids don't
head for that sphere: plane geometry tells how much closer each can have come. Only
vectors whose bounds then overlap are compared with all centroids.

Components are whole numbers, so all distances are exact and runs give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablescope.llm.integers import matrix, whole_components
from tablescope.llm.workspace import Renewed, ship

ship(__name__)

#: Bounds must differ by this share to count as apart, which is far above their rounding errors.
MARGIN = 1e-6
_STATE = "id long, v array<int>, cluster int, upper double, lower double"


def nearest_two(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (of equal ones the first), the distance to it and to the second nearest."""
    squares = (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    row, nearest = np.arange(len(vectors)), squares.argmin(axis=1)
    least = squares[row, nearest]
    squares[row, nearest] = np.inf
    return nearest, np.sqrt(least), np.sqrt(squares.min(axis=1))


def approach(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much closer any other centroid can have come to a vector of each cluster.

    The vectors of cluster i lie within ``radius[i]`` of ``before[i]``. Let another centroid go from c to c', a way
    of length w with the middle m. A vector x is closer to c' than to c by w * cos(angle of x and c' seen from m)
    at most. In the plane through m, c' and the sphere's centre, the sphere covers a range of angles; its edge
    nearest to c' gives the bound. It is w if m lies in the sphere, and 0 if the whole sphere lies behind m.
    """
    most = np.zeros(len(before))
    for j, way in enumerate(after - before):
        length = np.linalg.norm(way)
        if length == 0:
            continue
        sight = before - (before[j] + after[j]) / 2
        distance = np.maximum(np.linalg.norm(sight, axis=1), 1e-300)
        angle = np.arccos(np.clip(sight @ way / (distance * length), -1, 1))
        edge = np.maximum(angle - np.arcsin(np.minimum(radius / distance, 1)), 0)
        closer = length * np.where(distance <= radius, 1, np.clip(np.cos(edge) + MARGIN, 0, 1))
        closer[j] = 0
        most = np.maximum(most, closer)
    return most


def reassigned(
    vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster and bounds of each vector, after comparing those whose bounds leave a doubt with all centroids."""
    cluster, upper, lower = cluster.copy(), upper.copy(), lower.copy()
    doubtful = np.flatnonzero(upper * (1 + MARGIN) >= lower)
    upper[doubtful] = np.linalg.norm(vectors[doubtful] - centroids[cluster[doubtful]], axis=1)
    doubtful = doubtful[upper[doubtful] * (1 + MARGIN) >= lower[doubtful]]
    cluster[doubtful], upper[doubtful], lower[doubtful] = nearest_two(vectors[doubtful], centroids)
    return cluster, upper, lower


def _first_round(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest_two(matrix(batch.column("v")), centroids)
            yield _state(batch, *found)

    return run


def _next_round(centroids: np.ndarray, way: np.ndarray, closer: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            upper, lower = batch.column("upper").to_numpy() + way[cluster], batch.column("lower").to_numpy() - closer[cluster]
            yield _state(batch, *reassigned(matrix(batch.column("v")), cluster, upper, lower, centroids))

    return run


def _state(batch: pa.RecordBatch, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> pa.RecordBatch:
    columns = [batch.column("id"), batch.column("v"), pa.array(cluster.astype(np.int32)), pa.array(upper), pa.array(lower)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "v", "cluster", "upper", "lower"])


def _measured(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix(batch.column("v")) - centroids[batch.column("cluster").to_numpy()]
            squares = pa.array((away**2).sum(axis=1).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), squares], names=["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimension: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Clusters of the vectors with ``dimension`` components, each component x taken as floor(``scale`` * x).

    Centroids start as the vectors whose text ``seed:id`` has the smallest SHA-256. Every round assigns all vectors
    to the nearest centroid (of equally near ones the first) and moves each centroid to the mean of its vectors,
    rounded down; one without vectors stays. A last assignment follows.

    Returns the members (``id_col``, ``cluster``, ``distance``: squared, to the own centroid) and the clusters
    (``cluster``, ``size``, ``inertia``: distances summed, ``centroid``), one row for each with members.

    Vectors of another size, with null or non-finite components, or with components too large for exact sums are
    left out. Repeated rows count as often as they occur; rows without an id take part, but start no centroid while
    others can. With fewer vectors than clusters, there is one cluster per vector; without any, both results are
    empty. Other columns don't matter. The driver holds the centroids and one sum per cluster and component.
    """
    spark, written = vectors.sparkSession, Renewed(vectors.sparkSession, "clusters")
    members_schema = f"`{id_col}` long, cluster int, distance long"
    points = vectors.select(F.col(id_col).cast("long").alias("id"), whole_components(vector_col, scale).alias("v"))
    points = points.filter(F.size("v") == dimension)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()
    if not first:
        nothing = "cluster int, size long, inertia long, centroid array<long>"
        return spark.createDataFrame([], members_schema), spark.createDataFrame([], nothing)

    centroids = np.array([r["v"] for r in first], np.float64)
    state = points.mapInArrow(_first_round(centroids), _STATE)
    for number in range(rounds + 1):
        state = written.write(state)
        if number == rounds:
            break
        totals = [F.sum(F.get("v", F.lit(i))) for i in range(dimension)]
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, size, reach, *sums in state.groupBy("cluster").agg(F.count(F.lit(1)), F.max("upper"), *totals).collect():
            moved[cluster], radius[cluster] = [total // size for total in sums], reach * (1 + MARGIN)
        way = np.linalg.norm(moved - centroids, axis=1)
        state = state.mapInArrow(_next_round(moved, way, approach(centroids, moved, radius)), _STATE)
        centroids = moved

    members = state.mapInArrow(_measured(centroids), "id long, cluster int, distance long")
    inertia = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia"))
    places = spark.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return members.withColumnRenamed("id", id_col), inertia.join(F.broadcast(places), "cluster")

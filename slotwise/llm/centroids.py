"""Clustering of vectors around centroids (k-means) in whole numbers.

Vectors are turned so that a few leading coordinates (principal components) tell most of their
distances.  What these leave out is kept as one number, the length of the rest.  Squared distance
of the leading coordinates plus squared difference of the rests' lengths never exceeds the true
distance, so most centroids are ruled out without looking at a whole vector.  Distances to those
left are computed exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.frames import written

#: Leading coordinates kept of each vector.
LEADING = 16
#: Components beyond this have squared distances that 64 bits can't hold.
LARGEST = 1 << 27
#: Share of the squared lengths by which the bound allows for rounding of 32-bit coordinates.
ROUNDING = 1e-6


def flat(column: pa.Array, size: int) -> np.ndarray:
    """The lists of a column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def nearest_centroids(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid and the squared distance; ties: the smaller number."""
    near = centroids @ turn
    squares = (centroids.astype(float) ** 2).sum(axis=1)
    far = np.sqrt(np.maximum(squares - (near * near).sum(axis=1), 0))
    leading, rest = leading.astype(float), rest.astype(float)
    own = (leading * leading).sum(axis=1)
    bound = own[:, None] + (near * near).sum(axis=1) - 2 * leading @ near.T + (rest[:, None] - far) ** 2
    bound -= ROUNDING * ((own + rest * rest)[:, None] + squares)

    def exact(rows: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        apart = points[rows] - centroids[number]
        return (apart * apart).sum(axis=1)

    best = bound.argmin(axis=1)
    distance = exact(np.arange(len(points)), best)
    for number in range(len(centroids)):
        rows = np.flatnonzero((bound[:, number] <= distance) & (best != number))
        found = exact(rows, number)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[better]], distance[rows[better]] = number, found[better]
    return best, distance


def _principal_directions(points: DataFrame, size: int) -> np.ndarray:
    """Leading principal components of all points, as columns; any others would do for a table
    of a single point."""
    if len(points.take(2)) < 2:
        return np.eye(size)[:, :LEADING]
    found = PCA(k=min(LEADING, size), inputCol="point", outputCol="turned").fit(
        points.select(array_to_vector(F.col("point").cast("array<double>")).alias("point")))
    return np.linalg.qr(found.pc.toArray())[0]


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``) of each vector
    with exactly ``size`` components.

    Components x count as floor(``scale`` * x).  The first centroids are the k vectors with the
    smallest SHA-256 of "``seed``:id" (ties: the smaller vector), or all, if there are fewer.  In
    each round, every vector goes to the nearest centroid by squared distance (ties: the smaller
    number) and every centroid moves to its vectors' mean, rounded down; one without vectors stays.
    A last assignment follows.  ``distance`` is squared, and inertia its sum over a cluster or over
    all; a sum beyond 64 bits is null.

    Vectors that are null, of another size or hold null or non-finite components, or integers
    beyond ``LARGEST``, take no part.  Null and repeated ids are vectors like any others.

    Only k centroids and sums per centroid ever pass through the driver.  Every round reads the
    stored vectors once and shuffles one row per task and centroid.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    points = vectors.filter((F.size(vector_col) == size) & usable).select(F.col(id_col).alias("id"), scaled.alias("point"))
    turn = _principal_directions(points, size)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = flat(batch.column(1), size).astype(float)
            leading = whole @ turn
            rest = np.sqrt(np.maximum((whole * whole).sum(axis=1) - (leading * leading).sum(axis=1), 0))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * turn.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(
                ends, leading.astype(np.float32).ravel()), pa.array(rest.astype(np.float32))], [*batch.schema.names, "leading", "rest"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    stored = written(points.mapInArrow(project, f"id {id_type}, point array<long>, leading array<float>, rest float"), "vectors")
    first = stored.select("point", F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256).alias("order"))
    centroids = np.array([r.point for r in first.orderBy("order", "point").limit(k).collect()], np.int64).reshape(-1, size)

    def assigning(centroids: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            points = flat(batch.column("point"), size)
            return points, *nearest_centroids(points, flat(batch.column("leading"), turn.shape[1]),
                                              batch.column("rest").to_numpy(), centroids, turn)
        return assign

    for _ in range(rounds if len(centroids) else 0):
        assign = assigning(centroids)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
            for batch in batches:
                points, best, _ = assign(batch)
                counts += np.bincount(best, minlength=k)
                np.add.at(totals, best, points)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
                 pa.array(np.repeat(counts[used], size)), pa.array(totals[used].ravel())], ["cluster", "place", "n", "total"])

        moved = (stored.select("point", "leading", "rest").mapInArrow(sums, "cluster long, place long, n long, total long")
                 .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        centroids = centroids.copy()
        for row in moved.collect():
            centroids[row.cluster, row.place] = int(row.total) // row.n

    assign = assigning(centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assign(batch)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    placed = written(stored.mapInArrow(final, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    clusters = spark.createDataFrame(
        [(number, fits(total), fits(sum(inertia.values())), centroids[number].tolist()) for number, total in inertia.items()],
        "number int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid.
    return placed.join(F.broadcast(clusters), F.col("cluster") == F.col("number")).select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

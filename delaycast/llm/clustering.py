"""K-means of vectors by Orchard's search for the nearest centroid.

Every centroid has a list of the others by distance.  A vector starts at some
centroid and goes through that centroid's list; as soon as it finds a closer
one it goes on with that one's list, without measuring any centroid twice.  By
the triangle inequality it can stop where the list gets further away than twice
the distance it has.  All sums are whole numbers, so the result doesn't depend
on how the rows are spread.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import keep, sum_cells
from .whole_vectors import matrix, squared_distances, whole_vectors

POINTS_AT_ONCE = 4096


@dataclass
class Centroids:
    """Centroids with each one's list of all by distance; ``k ** 2`` numbers, which bounds k to some thousands."""

    points: np.ndarray

    def __post_init__(self):
        apart = squared_distances(self.points, self.points)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, ties to the smaller number, and the squared distance."""
        parts = [self._search(vectors[i:i + POINTS_AT_ONCE]) for i in range(0, len(vectors), POINTS_AT_ONCE)]
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate(arrays) for arrays in zip((none, none), *parts))

    def _distance(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return ((vectors - self.points[centroids]) ** 2).sum(axis=1)

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = self.points.sum(axis=1)
        order = np.argsort(sums, kind="stable")
        best = order[np.minimum(np.searchsorted(sums[order], vectors.sum(axis=1)), len(order) - 1)]
        distance = self._distance(vectors, best)
        place = np.zeros(len(vectors), np.int64)  # in the list of the best centroid so far
        seen = np.zeros((len(vectors), len(self.points)), bool)
        seen[np.arange(len(vectors)), best] = True
        open_ = np.arange(len(vectors))
        while True:
            open_ = open_[place[open_] < len(self.points)]
            open_ = open_[self.apart[best[open_], place[open_]] <= 4 * distance[open_]]
            if not len(open_):
                return best, distance
            other = self.lists[best[open_], place[open_]]
            place[open_] += 1
            new = ~seen[open_, other]
            at, other = open_[new], other[new]
            seen[at, other] = True
            found = self._distance(vectors[at], other)
            closer = (found < distance[at]) | ((found == distance[at]) & (other < best[at]))
            at = at[closer]
            best[at], distance[at], place[at] = other[closer], found[closer], 0


def _first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def _moved(centroids: Centroids, vectors: DataFrame) -> Centroids:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    count, width = centroids.points.shape

    def sums(batch):
        rows = matrix(batch.column("vector"), width)
        own, _ = centroids.nearest(rows)
        total = np.zeros((count, width + 1), np.int64)
        np.add.at(total, own, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        return total.reshape(-1)

    total = sum_cells(vectors.select("vector"), sums, count * (width + 1)).reshape(count, width + 1)
    members = total[:, width:]
    return Centroids(np.where(members > 0, total[:, :width] // np.maximum(members, 1), centroids.points))


def cluster_vectors(table: DataFrame, id_column: str, vector_column: str, width: int, clusters: int = 8,
                    rounds: int = 10, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors; returns ``id, cluster, distance`` of each and the final centroids.

    Components x count as ``floor(scale * x)`` and distances are squared.  The
    first centroids are the vectors with the smallest hashes of ``seed`` and id.
    Vectors that are null, have another length than ``width`` or hold a null or
    non-finite component are left out.  Repeated rows and rows without an id are
    clustered each on its own; the latter come last as first centroids.  Fewer
    vectors than ``clusters`` make fewer centroids; an empty table gives an empty
    result.  Other columns are ignored.
    """
    vectors = keep(whole_vectors(table, id_column, vector_column, scale).where(F.size("vector") == width), "whole-vectors")
    first = _first_centroids(vectors, clusters, seed)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, cluster int, distance long"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema), first
    centroids = Centroids(first)
    for _ in range(rounds):
        centroids = _moved(centroids, vectors)

    def assign(batches):
        for batch in batches:
            own, distance = centroids.nearest(matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    return keep(vectors.mapInArrow(assign, schema), "clustered"), centroids.points

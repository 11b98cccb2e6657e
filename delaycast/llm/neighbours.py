"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in half and each half is quantised with its own codebook, so
that two small codebooks make ``centroids ** 2`` cells.  A query visits cells by
the summed distance of its halves to the two centroids, with a heap, until the
visited cells hold a given share of all vectors.  Their entries are reranked by
exact distance.  The index lies on shelves of bounded size, each with whole
cells or a part of a large one, and queries meet vectors shelf by shelf.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .corpus import keep

SHELF = 2048
QUERY_BLOCK = 512


def fit_codebook(sample: np.ndarray, centroids: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centroids of the rows by k-means; no more than there are different rows."""
    sample = np.unique(sample, axis=0)
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(centroids, len(sample)), replace=False)]
    for _ in range(rounds):
        own = squared_distances(sample, centres).argmin(axis=1)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in sample.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Filled cells by growing ``left[i] + right[j]`` until they hold ``wanted`` vectors.

    A pair enters the heap when both its predecessors have left it, so the heap
    stays small and pairs leave it in order.
    """
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, done, cells = [(left[by_left[0]] + right[by_right[0]], 0, 0)], set(), []
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        done.add((i, j))
        cell = int(by_left[i]) * len(right) + int(by_right[j])
        if sizes[cell]:
            cells.append(cell)
            wanted -= int(sizes[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a == 0 or (a - 1, b) in done) and (b == 0 or (a, b - 1) in done):
                heapq.heappush(heap, (left[by_left[a]] + right[by_right[b]], a, b))
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64) if len(column) else np.zeros((0, 2))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and a finite vector that isn't zero."""
    finite = "not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .where("id is not null and vector is not null").where(f"{finite} and exists(vector, x -> x <> 0)")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, centroids: int = 64, visited: float = 0.5,
                       sample_rows: int = 20_000) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``id`` and ``vector`` as from `usable_vectors`, all of one
    length of at least 2.  Codebooks are fitted on at most about ``sample_rows`` vectors;
    every vector is indexed.  A query visits cells with at least a share
    ``visited`` of the different vectors.  Returns ``query_id``, ``rank`` (from
    1; ties to the smaller id), ``id`` and ``distance``.  A vector with the
    query's own id is no neighbour.  Of equal vectors only the smallest ids can
    be among the nearest, so only those are kept, however many there are.
    Empty tables give an empty result.
    """
    spark, wanted = vectors.sparkSession, neighbours + 1
    copies = Window.partitionBy("vector").orderBy("id")
    entries = keep(vectors.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= wanted), "vectors")
    total = entries.count()
    if not total or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    sample = _matrix(pa.array(entries.where("copy = 1").select("vector").sample(min(1.0, sample_rows / total), 3)
                              .limit(sample_rows).toPandas()["vector"]))
    if not len(sample):
        sample = _matrix(pa.array(entries.select("vector").limit(1).toPandas()["vector"]))
    half = sample.shape[1] // 2
    books = fit_codebook(sample[:, :half], centroids), fit_codebook(sample[:, half:], centroids)
    side = len(books[1])

    @F.arrow_udf("int")
    def cell_of(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        codes = [squared_distances(part, book).argmin(axis=1) for part, book in zip((x[:, :half], x[:, half:]), books)]
        return pa.array((codes[0] * side + codes[1]).astype(np.int32))

    indexed = keep(entries.withColumn("cell", cell_of("vector")), "multi-index")
    sizes = np.zeros(len(books[0]) * side, np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    budget = max(int(np.ceil(visited * total)), wanted)

    ends = np.cumsum(sizes)
    first, last = (ends - sizes) // SHELF, np.maximum(ends - 1, 0) // SHELF

    @F.arrow_udf("array<struct<shelf int, cells array<int>>>")
    def shelves_for(column: pa.Array) -> pa.Array:
        x, out = _matrix(column), []
        left, right = squared_distances(x[:, :half], books[0]), squared_distances(x[:, half:], books[1])
        for a, b in zip(left, right):
            shelves: dict[int, list[int]] = {}
            for cell in nearest_cells(a, b, sizes, budget):
                for shelf in range(first[cell], last[cell] + 1):
                    shelves.setdefault(shelf, []).append(cell)
            out.append([{"shelf": shelf, "cells": cells} for shelf, cells in shelves.items()])
        return pa.array(out, pa.list_(pa.struct([("shelf", pa.int32()), ("cells", pa.list_(pa.int32()))])))

    @F.arrow_udf("int")
    def shelf_of(ids: pa.Array, cells: pa.Array) -> pa.Array:
        cell = cells.to_numpy()
        return pa.array((first[cell] + ids.to_numpy() % (last[cell] - first[cell] + 1)).astype(np.int32))

    query_blocks = -(-queries.count() // QUERY_BLOCK)
    probes = queries.distinct().withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks))) \
        .select("*", F.inline(shelves_for("vector")))
    filed = indexed.withColumn("shelf", shelf_of(F.abs(F.xxhash64("id") % 1_000_003), "cell")) \
        .withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))

    def rerank(key, asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and stored.num_rows:
            ids, cells, x = stored["id"].to_numpy(), stored["cell"].to_numpy(), _matrix(stored["vector"].combine_chunks())
            open_cells = np.zeros(len(sizes), bool)
            for query, own, vector in zip(asked["id"].to_pylist(), asked["cells"], _matrix(asked["vector"].combine_chunks())):
                open_cells[:] = False
                open_cells[own.values.to_numpy()] = True
                seen = np.flatnonzero(open_cells[cells] & (ids != query))
                distance = np.sqrt(((x[seen] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[seen], distance))[:neighbours]
                found += [(query, int(ids[seen[at]]), float(distance[at])) for at in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        ["query_id", "id", "distance"])

    keys = ["shelf", "query_block"]
    near = probes.select(*keys, "id", "vector", "cells").groupBy(*keys) \
        .cogroup(filed.select(*keys, "id", "vector", "cell").groupBy(*keys)) \
        .applyInArrow(rerank, "query_id long, id long, distance double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "distance")

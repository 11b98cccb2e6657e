"""Vectors of whole numbers, so that distances and means are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int, *more: Column) -> DataFrame:
    """``id``, ``vector`` with each component x as ``floor(scale * x)``, and ``more`` columns.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    return table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), *more) \
        .where("vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))") \
        .withColumn("vector", F.expr(f"transform(vector, x -> floor({scale} * x))"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` whole numbers; too large ones for exact distances are an error."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if rows.size and 4 * width * max(-int(rows.min()), int(rows.max())) ** 2 >= 2**62:
        raise OverflowError("vector components are too large for exact squared distances")
    return rows


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centre."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(centres).max(initial=0)))
    kind = np.float64 if 4 * points.shape[1] * largest**2 < 2**53 else np.int64  # doubles hold these numbers exactly, and are faster
    a, b = points.astype(kind), centres.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)

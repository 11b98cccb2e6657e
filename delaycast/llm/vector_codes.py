"""Compress vectors to one byte for each part, with codebooks trained where their members live.

Vectors are cut into parts, and each part position has a codebook of its own.
For training, the parts are spread by position, nearest entry and salt, so that
the members of an entry live together, on several owners where they are many.
In each round the owners add up their members, the sums move the entries, and
only parts that are then nearer to another entry are shuffled, to its owners.
All sums are whole numbers, so the result doesn't depend on how rows are spread.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import keep, sum_cells
from .whole_vectors import matrix, squared_distances, whole_vectors

OWNER_PARTS = 1_000_000  # about as many parts live on one owner at most
_OWNER = ("position", "entry", "salt")
_PART = "position int, entry int, salt int, part array<long>"


@dataclass
class Codebooks:
    """``entries[position, entry]`` is a part of a vector."""

    entries: np.ndarray

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, ties to the smaller number, and the squared distance."""
        distances = squared_distances(parts, self.entries[position])
        own = distances.argmin(axis=1)
        return own, distances[np.arange(len(parts)), own]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers of each vector's parts, and the summed squared distances."""
        count, _, width = self.entries.shape
        found = [self.nearest(i, vectors[:, i * width:(i + 1) * width]) for i in range(count)]
        return np.stack([own for own, _ in found], axis=1).astype(np.uint8), sum(distance for _, distance in found)


def _owned_parts(vectors: DataFrame, codebooks: Codebooks, salts: int) -> DataFrame:
    """Every part on an owner of its nearest entry."""
    count, _, width = codebooks.entries.shape

    def cut(batches):
        for batch in batches:
            rows = matrix(batch.column("vector"), count * width)
            codes, _ = codebooks.encode(rows)
            salt = np.arange(len(rows)) % salts
            for position in range(count):
                yield _part_batch(np.full(len(rows), position), codes[:, position], salt, rows[:, position * width:(position + 1) * width])

    return vectors.select("vector").mapInArrow(cut, _PART).repartition(*_OWNER)


def _part_batch(position, entry, salt, parts, *more) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1], pa.array(np.ascontiguousarray(parts).reshape(-1)))
    columns = [*(pa.array(x, pa.int32()) for x in (position, entry, salt)), lists, *map(pa.array, more)]
    return pa.RecordBatch.from_arrays(columns, [*_OWNER, "part", "moves"][:len(columns)])


def _updated(codebooks: Codebooks, parts: DataFrame) -> Codebooks:
    """Each entry at the floor of its members' mean; those without members stay."""
    count, size, width = codebooks.entries.shape

    def sums(batch):
        members = matrix(batch.column("part"), width)
        own = batch.column("position").to_numpy() * size + batch.column("entry").to_numpy()
        total = np.zeros((count * size, width + 1), np.int64)
        np.add.at(total, own, np.column_stack([members, np.ones(len(members), np.int64)]))
        return total.reshape(-1)

    total = sum_cells(parts.select("position", "entry", "part"), sums, count * size * (width + 1)).reshape(count, size, width + 1)
    members = total[..., width:]
    return Codebooks(np.where(members > 0, total[..., :width] // np.maximum(members, 1), codebooks.entries))


def _resettled(parts: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Parts with their nearest entry now; those that stay are not shuffled."""
    width = codebooks.entries.shape[2]

    def compare(batches):
        for batch in batches:
            position, entry = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            members, now = matrix(batch.column("part"), width), entry.copy()
            for at in np.unique(position):
                here = position == at
                now[here] = codebooks.nearest(at, members[here])[0]
            yield _part_batch(position, now, batch.column("salt").to_numpy(), members, now != entry)

    compared = keep(parts.mapInArrow(compare, f"{_PART}, moves boolean"), "compared-parts")
    moved = keep(compared.where("moves").drop("moves").repartition(*_OWNER), "moved-parts")
    return compared.where("not moves").drop("moves").union(moved)


def compress_vectors(table: DataFrame, id_column: str, vector_column: str, *more: str, parts: int = 16, entries: int = 64,
                     rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks | None]:
    """Code every vector; returns ``id, code, error``, the columns ``more``, and the codebooks.

    Components x count as ``floor(scale * x)``.  Vectors are cut into ``parts``
    equal parts; ``code`` has one byte for each, the number of the nearest entry
    (``entries`` is 256 at most).  ``error`` is the squared distance to the coded
    vector.  Codebooks start as the parts of the vectors with the smallest ids.

    Vectors that are null or hold a null or non-finite component are left out,
    as are those of another length than the vector with the smallest id.
    Repeated rows and rows without an id are coded each on its own; the latter
    come last as first entries.  Fewer vectors than ``entries`` make fewer
    entries; an empty table gives an empty result and no codebooks.
    """
    extra = F.struct(*more) if more else F.struct(F.lit(None).cast("int").alias("none"))
    vectors = keep(whole_vectors(table, id_column, vector_column, scale, extra.alias("more")), "whole-vectors")
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(1).collect()
    width = len(first[0]["vector"]) if first else 0
    if width % parts:
        raise ValueError(f"{width} components can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == width)
    start = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect() if width else []
    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("id", "more")}
    schema = f"id {kinds['id']}, code binary, error long, more {kinds['more']}"
    names = [F.col("more")[name].alias(name) for name in more]
    if not start:
        return vectors.sparkSession.createDataFrame([], schema).select("id", "code", "error", *names), None

    cut = np.array([row["vector"] for row in start], np.int64).reshape(len(start), parts, width // parts)
    codebooks = Codebooks(cut.transpose(1, 0, 2))
    if rounds:
        owned = keep(_owned_parts(vectors, codebooks, 1 + vectors.count() // OWNER_PARTS), "owned-parts")
        codebooks = _updated(codebooks, owned)
    for _ in range(rounds - 1):
        owned = _resettled(owned, codebooks)
        codebooks = _updated(codebooks, owned)

    def encode(batches):
        for batch in batches:
            codes, error = codebooks.encode(matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error),
                                              batch.column("more")], ["id", "code", "error", "more"])

    return keep(vectors.mapInArrow(encode, schema), "coded").select("id", "code", "error", *names), codebooks

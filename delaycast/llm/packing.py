"""Pack tokenised documents into training sequences by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two: as many of
the full length as fit, then the binary digits of the rest.  A piece is a
sequence of its own, so no sequence crosses documents and none is padded.
Pieces of equal length form a bucket from which batches of one shape are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import text_slices
from .tokens import text_encoder

_PARTITION_ROOM = 40  # bits for the number of a sequence within its partition


def binary_lengths(count: int, longest: int) -> list[int]:
    """Lengths that add up to ``count``: ``longest`` repeated, then falling powers of two."""
    rest = count % longest
    return [longest] * (count // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                   longest: int = 2048) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` to each and cut them into sequences.

    ``tokenizer`` is a definition from `tokens.read_tokenizer`; ``longest`` must
    be a power of two.  Returns one row for each piece: the id column,
    ``start`` (ids of its document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence, always 0.  ``length`` is the bucket.

    A null or empty text is the end id alone.  Rows without an id or with a
    repeated one are packed like any other.  Other columns are ignored.
    Sequence ids are unique, not consecutive, and the same on every run over
    the same input splits.  One pass over the input, without a shuffle.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        sequence = TaskContext.get().partitionId() << _PARTITION_ROOM
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text"):
                row, start, length, total, pieces = [], [], [], [], []
                for at, text in enumerate(rows.column("text").to_pylist()):
                    ids, begin = encoder.encode(text) + end, 0
                    for size in binary_lengths(len(ids) // 4, longest):
                        row.append(at)
                        start.append(begin)
                        length.append(size)
                        total.append(len(ids) // 4)
                        pieces.append(ids[4 * begin:4 * (begin + size)])
                        begin += size
                numbers = np.arange(sequence, sequence + len(row))
                sequence += len(row)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(pieces, pa.binary()), pa.array(total, pa.int64()), pa.array(numbers)],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long") \
        .withColumnRenamed("id", id_column).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder for each sequence length."""
    pieces.write.partitionBy("length").parquet(path)

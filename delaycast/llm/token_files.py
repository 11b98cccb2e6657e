"""Token files: a whole corpus as compressed token ids in key order.

A token file is a Parquet file whose rows are chunks.  A chunk holds the ids of
some consecutive documents, coded in blocks (see `block_codec`), with the index
of its block starts and its documents' keys and lengths, so that a reader can
seek to a document or a block without decoding what lies before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .block_codec import decode, encode
from .corpus import list_array, text_slices
from .tokens import as_ids, text_encoder


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and write them in ascending key order.

    ``tokenizer`` is a definition from `tokens.read_tokenizer`.  Null texts are
    empty; rows without a key come first; rows that repeat a key all stay, in
    the order of their texts.  Other columns are ignored.  The corpus is range
    partitioned by key, each partition becomes one or more files, and failed
    tasks are repeated under Spark's commit protocol.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk, before = text_encoder(shared.value), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text"):
                ids = [encoder.encode(text) + end for text in rows.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids])
                index, bits, exceptions = encode(as_ids(b"".join(ids)))
                one = np.array([0, len(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([chunk]), pa.array([before]),
                     pa.ListArray.from_arrays(pa.array(one, pa.int32()), rows.column("id")), list_array(sizes, one),
                     *(pa.array([x], pa.binary()) for x in (index, bits, exceptions))],
                    ["part", "chunk", "start", "keys", "sizes", "block_index", "bits", "exceptions"])
                chunk, before = chunk + 1, before + int(sizes.sum())

    kind = docs.schema[id_column].dataType.simpleString()
    docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text") \
        .mapInArrow(code, f"part long, chunk long, start long, keys array<{kind}>, sizes array<long>,"
                          " block_index binary, bits binary, exceptions binary") \
        .write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Only one number for each written partition is gathered to place the
    partitions after each other.
    """
    chunks = spark.read.parquet(path)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = chunks.select("part", F.expr("start + aggregate(sizes, 0L, (a, b) -> a + b)").alias("stop")) \
        .groupBy("part").agg(F.max("stop").alias("ids")) \
        .select("part", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                keys, sizes = batch.column("keys")[at].values, batch.column("sizes")[at].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = decode(*(batch.column(x)[at].as_py() for x in ("block_index", "bits", "exceptions")), int(ends[-1]))
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64) * 4),
                                                    pa.py_buffer(ids.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(ends - sizes + batch.column("start")[at].as_py()), pa.array(sizes), data.cast(pa.binary())],
                    ["id", "start", "n_tokens", "ids"])

    kind = chunks.schema["keys"].dataType.elementType.simpleString()
    return chunks.join(F.broadcast(placed), "part").withColumn("start", F.col("start") + F.col("before")) \
        .select("start", "keys", "sizes", "block_index", "bits", "exceptions") \
        .mapInArrow(expand, f"id {kind}, start long, n_tokens long, ids binary")

"""Shared helpers: corpus tables, scratch tables and walking Arrow batches by bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

T = TypeVar("T")
SLICE_BYTES = 2 << 20
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that this process has written
_LINE_FEED = pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary())


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str, instead_of: DataFrame | None = None, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The written table cuts the lineage, survives lost executors and is
    compressed and column-pruned when it is read again.  The shuffle files that
    writing it took are removed as soon as it is written, not when the driver
    next collects its garbage.  ``instead_of`` is a table of an earlier call that
    nothing reads any more; its files are removed.  ``batch_rows`` bounds the rows
    that travel to a Python worker at once, for tables with whole texts.
    """
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    settings = {_TIDY: "true"} | ({_BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    kept = df.sparkSession.read.schema(df.schema).parquet(path)
    _paths[kept] = path
    if instead_of is not None:
        old = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_paths.pop(instead_of))
        old.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(old, True)
    return kept


_helper: dict[object, object] = {}


def worker_helper(key: object, make: Callable[[], T]) -> T:
    """The one large helper that a Python worker keeps between tasks.

    A task that needs another one replaces it, so that helpers of earlier
    stages don't add up in a worker's memory.
    """
    if key not in _helper:
        _helper.clear()
        _helper[key] = make()
    return _helper[key]


def small(ids: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow id table for broadcast if it is counted to be small enough; else leave it to Spark."""
    return F.broadcast(ids) if ids.count() <= rows else ids


def sum_cells(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Add up ``cells(batch)``, ``size`` whole numbers, over all batches of a table.

    Each task adds up its own batches first; only sums other than zero are
    shuffled, and no more than ``size`` of them reach the driver.
    """
    def add(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += cells(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "total"])

    total = np.zeros(size, np.int64)
    for row in rows.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        total[row["cell"]] = row["total"]
    return total


def crc_bucket(key: str, buckets: int):
    """Stable fold number of a key: crc32 of its text modulo ``buckets``."""
    return F.crc32(F.col(key).cast("string")) % buckets


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES,
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    Yields the rows, their text as one byte array in which every text is
    followed by a line feed, and the texts' start offsets (one more than rows).
    Null texts count as empty.  A single longer text is a slice of its own.
    """
    if not batch.num_rows:
        return
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        part = pc.binary_join_element_wise(texts.slice(first, last - first), *_LINE_FEED)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        yield batch.slice(first, last - first), data, offsets - offsets[0]
        first = last


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))

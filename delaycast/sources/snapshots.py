"""Parquet tables that are replaced in one step and never deleted.

A snapshot table is a folder of numbered generations plus a small
``_generations`` log.  Appends add files to the current generation.  An
overwrite (or a reset) writes the next generation into a new folder first and
then records it in the log; readers resolve the newest recorded generation, so
they see either the old or the new content, never a half-written one, and a
failed write disturbs neither the current generation nor a later write.  Old generations stay on storage for
a retention job to expire; the library removes nothing it did not create.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("generation", T.LongType(), False),
    T.StructField("recorded_at", T.TimestampType(), False),
    T.StructField("folder", T.StringType(), False),
])


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, fresh: bool = False):
        """``fresh`` marks a path this run has just chosen, so nothing is probed.

        The table assumes a single writer; the resolved generation is cached.
        """
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._generation: int | None = None
        self._folder: str | None = None
        self._resolved = fresh

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_generations"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/{self._folder}"

    def generation(self) -> int | None:
        """Newest recorded generation, or None for a table that does not exist."""
        if not self._resolved:
            try:
                row = (self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
                       .agg(F.max(F.struct("generation", "folder"))).first())
                self._generation, self._folder = row[0] or (None, None)
            except AnalysisException:
                self._generation = None
            self._resolved = True
        return self._generation

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        generation = self.generation()
        if generation is None:
            return self.empty()
        try:
            return self.spark.read.schema(self.schema).parquet(self._data_path)
        except AnalysisException:
            return self.empty()

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def _record(self, generation: int, folder: str) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        (self.spark.createDataFrame([(generation, now, folder)], _LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self._log_path))

    def overwrite(self, df: DataFrame) -> int:
        """Write ``df`` as the next generation and make it current."""
        generation = (self.generation() or 0) + 1
        folder = f"generation={generation:06d}-{uuid.uuid4().hex[:8]}"
        self._conform(df).write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        self._record(generation, folder)
        self._generation, self._folder = generation, folder
        return generation

    def append(self, df: DataFrame) -> None:
        generation = self.generation()
        if generation is None:
            self.overwrite(df)
            return
        self._conform(df).write.mode("append").parquet(self._data_path)

    def create(self) -> None:
        """Create the table with its schema and no rows if it does not exist."""
        if self.generation() is None:
            self.overwrite(self.empty())

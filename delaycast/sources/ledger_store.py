"""The four ledger tables on plain Parquet, merged idempotently by key.

Keys come from the inbound messages (request, decision and outcome ids), so a
replayed batch finds its keys present and adds nothing.  New rows are
materialised by a checkpoint before they are written, because a lazy plan
that reads a table while appending to it would see its own output.
All four are append-only.  A later outcome of a decision adds a newer feedback
row; reading ``model_feedback`` gives the latest row of each decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LEDGER_TABLES
from .snapshots import SnapshotTable

CHILDREN_FIRST = ("model_feedback", "outcomes", "decisions", "shipments")


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = fresh
        self.tables = {name: SnapshotTable(spark, f"{self.root}/{name}", schema, fresh=fresh)
                       for name, schema in LEDGER_TABLES.items()}
        self._staging: dict[str, SnapshotTable] = {}

    def staging(self, name: str, schema: T.StructType) -> SnapshotTable:
        """A side table of the store (for example messages waiting for a parent)."""
        if name not in self._staging:
            self._staging[name] = SnapshotTable(self.spark, f"{self.root}/_{name}", schema,
                                                fresh=self.fresh)
        return self._staging[name]

    def create(self) -> "LedgerStore":
        """Create every absent table with its fixed schema."""
        for table in self.tables.values():
            table.create()
        return self

    def read(self, name: str) -> DataFrame:
        """Rows of a ledger table; of ``model_feedback`` the latest of each decision."""
        rows = self.tables[name].read()
        if name != "model_feedback":
            return rows
        order = ["created_at", "id"]
        rest = [c for c in rows.columns if c not in order]
        latest = rows.groupBy("decision_id").agg(F.max(F.struct(*order, *rest)).alias("_latest"))
        return latest.select(*[F.col("_latest")[c].alias(c) for c in rows.columns])

    def append_new(self, name: str, rows: DataFrame, key: str = "id") -> DataFrame:
        """Append rows whose key is not in the table yet; return what was added.

        Against stored rows the new ones are materialised before the write, so
        the plan never reads the files it is adding.  A table this run knows
        to be absent needs neither the anti-join nor the checkpoint.
        """
        table = self.tables[name]
        if table.generation() is None:
            new = rows.dropDuplicates([key])
        else:
            present = table.read().select(key)
            new = rows.join(present.hint("merge"), key, "left_anti").dropDuplicates([key]).checkpoint(eager=True)
        table.append(new)
        return new

    def counts(self) -> DataFrame:
        parts = [self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count")
                 for name in LEDGER_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def reset(self) -> DataFrame:
        """Empty all four tables, children first, keeping schemas.

        Returns (table_name, rows_before, rows_after).  Every table is counted
        before any is changed.
        """
        before = {r["table_name"]: r["row_count"] for r in self.counts().collect()}
        for name in CHILDREN_FIRST:
            self.tables[name].overwrite(self.tables[name].empty())
        after = {r["table_name"]: r["row_count"] for r in self.counts().collect()}
        rows = [(name, before[name], after[name]) for name in LEDGER_TABLES]
        return self.spark.createDataFrame(
            rows, "table_name string, rows_before bigint, rows_after bigint")

"""Delivery-history jobs: ingest, clean, label and persist the training table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import drift, vendors
from ..operators import prepare as ops
from ..schemas import TRAINING_TABLE
from ..session import lasting_dir
from ..sources import history as src
from ..sources.snapshots import SnapshotTable
from ..sources import tables
from ..sources.tables import table_path

log = logging.getLogger("delaycast")


def raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.ingest_history(spark, table_path(tables_dir, "delivery_history"))


def prepared_history(spark: SparkSession, tables_dir: str, keep_instants: bool = False) -> DataFrame:
    return ops.prepare_history(raw_history(spark, tables_dir), keep_instants=keep_instants)


def ingest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export rows as text, with missing-value tokens turned into nulls."""
    return raw_history(spark, tables_dir)


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of each required column after header repair; fails if any is missing."""
    columns = src.clean_headers(
        spark.read.parquet(table_path(tables_dir, "delivery_history"))).columns
    rows = src.column_presence(columns)
    result = spark.createDataFrame(rows, "position int, column_name string, present boolean")
    missing = [name for _, name, ok in rows if not ok]
    if missing:
        raise src.MissingColumnsError(missing)
    return result


def valid_delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose two dates parse, with the parsed UTC instants.

    Logs how many rows were dropped for an unusable date.
    """
    log.info("history rows dropped for unusable dates: %d", dropped_date_rows(spark, tables_dir))
    return ops.valid_delivery_dates(raw_history(spark, tables_dir)).select(
        "source_id", "scheduled_at", "delivered_at")


def dropped_date_rows(spark: SparkSession, tables_dir: str) -> int:
    """Count of history rows dropped for an unusable date (one scan of the two date columns)."""
    dates = raw_history(spark, tables_dir).select("scheduled_delivery_date", "delivered_date")
    parsed = ops.with_parsed_dates(dates)
    return parsed.filter(F.col("scheduled_at").isNull() | F.col("delivered_at").isNull()).count()


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and quarter of each valid row's scheduled date (UTC)."""
    return ops.valid_delivery_dates(raw_history(spark, tables_dir)).select(
        "source_id", *ops.calendar_columns("scheduled_at"))


def normalize_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve categoricals of every row, stripped, blanks as Unknown."""
    return raw_history(spark, tables_dir).select("source_id", *ops.normalized_categoricals())


def coerce_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures of every row as doubles; anything non-numeric is null."""
    return raw_history(spark, tables_dir).select("source_id", *ops.coerced_measures())


def delay_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed whole-day delay and late flag of every row with valid dates."""
    return ops.valid_delivery_dates(raw_history(spark, tables_dir)).select(
        "source_id", *ops.delay_label_columns())


def training_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> SnapshotTable:
    """The stored training table of a tables folder; every run replaces the same one."""
    return SnapshotTable(spark, store_dir or lasting_dir(spark, "training_table", tables_dir), TRAINING_TABLE)


def prepare_training_table(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Prepare the training table, replace the stored copy and return it.

    Reports the rows dropped for unusable dates and the label distribution
    through the ``delaycast`` logger.
    """
    raw = raw_history(spark, tables_dir)  # explicit schema, required columns checked
    observation = Observation("history_dates")
    prepared = ops.prepare_history(raw, observation)
    store = training_store(spark, tables_dir, store_dir)
    store.overwrite(ops.conform_training_table(prepared))
    metrics = observation.get
    log.info("training table: %s input rows, %s dropped for unusable dates",
             metrics.get("input_rows"), metrics.get("dropped_rows"))
    stored = store.read()
    distribution = {r["delayed"]: r["row_count"] for r in ops.label_distribution(stored).collect()}
    log.info("label distribution: %s", distribution)
    return stored


def training_table_roundtrip(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Overwrite the stored training table and read it back with its schema."""
    store = training_store(spark, tables_dir, store_dir)
    store.overwrite(ops.conform_training_table(prepared_history(spark, tables_dir)))
    return store.read()


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows per delay label."""
    return ops.label_distribution(prepared_history(spark, tables_dir))


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four ratio features of every prepared row."""
    return ops.ratio_features(prepared_history(spark, tables_dir))


def complete_late_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows whose attributes and measures are all present and plausible."""
    kept = ops.complete_late_shipments(prepared_history(spark, tables_dir)).checkpoint()
    log.info("complete late shipments kept: %d", kept.count())
    return kept


def attach_source_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with their export id and raw scheduled date text."""
    raw = raw_history(spark, tables_dir)
    return ops.attach_source_identity(ops.prepare_history(raw), raw)


def top_late_shipments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most delayed complete late shipments with identity and cost."""
    prepared = ops.prepare_history(raw_history(spark, tables_dir),
                                   keep_raw=("scheduled_delivery_date",))
    return ops.top_late_shipments(ops.complete_late_shipments(prepared), k)


def prepare_scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment requests mapped to the 19 model features."""
    return ops.prepare_scoring_input(tables.shipment_requests(spark, tables_dir))


def vendor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, how long and at what order value each vendor's shipments run late."""
    return ops.vendor_scorecard(prepared_history(spark, tables_dir).dropDuplicates(["source_id"]))


def vendor_waiting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each vendor's shipments still outstanding any number of days after schedule."""
    return vendors.waiting_times(raw_history(spark, tables_dir))


def vendor_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's vendor lateness as known on the morning of its scheduled day."""
    return vendors.track_record(raw_history(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far requests have moved away from the history, for each of the 19 model features."""
    return drift.feature_drift(prepared_history(spark, tables_dir), prepare_scoring_input(spark, tables_dir))

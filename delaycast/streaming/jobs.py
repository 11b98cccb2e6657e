"""Structured Streaming versions of the online paths.

* ``stream_prescribe``: forecasts arrive, each distinct forecast is ranked.
* ``stream_feedback``: outcome reports arrive, each accepted outcome becomes
  a feedback row against the (static) executed decisions.
* ``stream_retraining_monitor``: the all-time feedback error summary and the
  retraining trigger, kept current while outcome reports arrive.
* ``delay_shift_alarms``: outcome reports arrive, a vendor whose shipments
  start to run later than forecast raises an alarm.

Replayed messages are dropped by streaming de-duplication on their id (state
kept in the checkpoint; use the RocksDB state store at scale).  Results are
written through checkpointed file sinks, so a restarted query resumes where
it stopped without losing or repeating rows, and nothing depends on where
micro-batch boundaries fall.  The job functions run each stream with an
``availableNow`` trigger and return what the sink holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, Settings
from ..functions.business import shipment_cost
from ..functions.rules import first_failure
from ..functions.text import normalize_category
from ..operators import alarms, kpis
from ..operators import ledger as ledger_ops
from ..operators import prescribe as rank
from ..plans import ledger as ledger_jobs
from ..plans.prescription import FORECAST_KEEP, PRESCRIPTION_COLUMNS
from ..schemas import FORECAST_LOG, OUTCOME_REPORTS
from ..session import work_dir
from ..sources import tables
from ..sources.tables import table_path

FEEDBACK_COLUMNS = ("feedback_id", "decision_id", "predicted_cost", "actual_cost", "cost_error",
                    "predicted_delay_days", "actual_delay_days", "delay_error", "success",
                    "evaluated_at")
BATCH_BYTES = 1 << 30  # of input files; each batch has a fixed cost, whatever it holds


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_trigger: int | None = 1) -> DataFrame:
    """A file stream over ``path`` (a folder or glob) with a fixed schema.

    Without ``files_per_trigger`` a micro-batch takes files up to
    ``BATCH_BYTES``, so a backlog of many small files needs few batches.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def table_stream_path(tables_dir: str, name: str) -> str:
    """Glob matching a table stored as ``<name>.parquet`` (file or folder)."""
    return table_path(tables_dir, name) + "*"


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- prescriptions -------------------------------------------------------------

def ranked_forecasts(forecasts: DataFrame, requests: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Streaming ranked actions (and reject reasons) of distinct forecasts."""
    distinct = forecasts.dropDuplicates(["forecast_id"])
    r = requests.select("request_id", "shipment_id", "available_budget", "minimum_inventory",
                        shipment_cost().alias("shipment_cost"), F.lit(True).alias("_request_found"))
    joined = distinct.select("forecast_id", "request_id", "model_version", "delay_probability",
                             "predicted_delay_days").join(r, "request_id", "left")
    return rank.with_reject_reason(joined, known_col="_request_found")


def prescribe_stream(spark: SparkSession, forecast_path: str, requests: DataFrame, out_dir: str,
                     settings: Settings = DEFAULT, files_per_trigger: int | None = 1) -> DataFrame:
    """Run the prescription stream to the end of its input; return the ranked rows."""
    checked = ranked_forecasts(stream_source(spark, forecast_path, FORECAST_LOG, files_per_trigger),
                               requests, settings)
    ranked = rank.action_rows(checked.filter(F.col("reject_reason").isNull()), FORECAST_KEEP,
                              settings.prescription)
    ranked = rank.with_risk_level(ranked, settings.risk).select(*PRESCRIPTION_COLUMNS)
    run_to_end(ranked.writeStream.format("parquet")
               .option("path", f"{out_dir}/ranked")
               .option("checkpointLocation", f"{out_dir}/_checkpoints/ranked")
               .trigger(availableNow=True).start())
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select(
        "forecast_id", "request_id", "reject_reason")
    run_to_end(rejected.writeStream.format("parquet")
               .option("path", f"{out_dir}/rejected")
               .option("checkpointLocation", f"{out_dir}/_checkpoints/rejected")
               .trigger(availableNow=True).start())
    return spark.read.parquet(f"{out_dir}/ranked")


def stream_prescribe(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Rank actions for forecasts streaming in from the forecast log."""
    requests = tables.shipment_requests(spark, tables_dir)
    return prescribe_stream(spark, table_stream_path(tables_dir, "forecast_log"), requests,
                            out_dir or work_dir(spark, "stream_prescribe"), settings, files_per_trigger=None)


# --- feedback ------------------------------------------------------------------

def feedback_from_outcomes(outcomes: DataFrame, executed: DataFrame,
                           settings: Settings = DEFAULT, extra: Sequence[str] = ()) -> DataFrame:
    """One feedback row per distinct accepted outcome (stream or batch).

    ``extra`` names further columns of either side to keep.
    """
    decisions = executed.select("decision_id", "predicted_cost", "predicted_delay_days",
                                *[c for c in extra if c in executed.columns])
    valid = (outcomes.dropDuplicates(["outcome_id"])
             .filter(first_failure(ledger_ops.outcome_field_rules()).isNull())
             .join(decisions, "decision_id", "inner"))
    return valid.select(
        F.col("outcome_id").alias("feedback_id"), "decision_id", "predicted_cost", "actual_cost",
        (F.col("actual_cost") - F.col("predicted_cost")).alias("cost_error"),
        "predicted_delay_days", "actual_delay_days",
        (F.col("actual_delay_days") - F.col("predicted_delay_days")).alias("delay_error"),
        ledger_ops.outcome_success(settings.outcomes).alias("success"), "evaluated_at", *extra)


def executed_snapshot(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Executed decisions, materialised once as the static side of the stream join."""
    return ledger_jobs.executed_decisions(ledger_jobs.LedgerView(spark, tables_dir, settings)).checkpoint()


def feedback_stream(spark: SparkSession, outcome_path: str, executed: DataFrame, out_dir: str,
                    settings: Settings = DEFAULT, files_per_trigger: int | None = 1) -> DataFrame:
    """Run the feedback stream to the end of its input; return the feedback rows."""
    outcomes = stream_source(spark, outcome_path, OUTCOME_REPORTS, files_per_trigger)
    feedback = feedback_from_outcomes(outcomes, executed, settings)
    run_to_end(feedback.writeStream.format("parquet")
               .option("path", f"{out_dir}/feedback")
               .option("checkpointLocation", f"{out_dir}/_checkpoints/feedback")
               .trigger(availableNow=True).start())
    return spark.read.parquet(f"{out_dir}/feedback").select(*FEEDBACK_COLUMNS)


def stream_feedback(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Feedback rows for outcome reports streaming in."""
    return feedback_stream(spark, table_stream_path(tables_dir, "outcome_reports"),
                           executed_snapshot(spark, tables_dir, settings),
                           out_dir or work_dir(spark, "stream_feedback"), settings, files_per_trigger=None)


# --- retraining monitor --------------------------------------------------------

def monitor_stream(spark: SparkSession, outcome_path: str, executed: DataFrame,
                   versions: DataFrame, out_dir: str, settings: Settings = DEFAULT,
                   files_per_trigger: int | None = 1) -> DataFrame:
    """Keep running totals of absolute forecast errors; return the final status row.

    The totals are a global streaming aggregation (complete mode, one row of
    state); each micro-batch appends its totals with the batch id, and the
    newest batch's row is the current state.  No watermark: late rows count.
    """
    outcomes = stream_source(spark, outcome_path, OUTCOME_REPORTS, files_per_trigger)
    feedback = feedback_from_outcomes(outcomes, executed, settings)
    totals = feedback.agg(F.count(F.lit(1)).alias("feedback_records"),
                          F.sum(F.abs("cost_error")).alias("abs_cost"),
                          F.sum(F.abs("delay_error")).alias("abs_delay"))
    summary_path = f"{out_dir}/summary"

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            summary_path)

    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(record)
               .option("checkpointLocation", f"{out_dir}/_checkpoints/summary")
               .trigger(availableNow=True).start())
    return monitor_status(spark, summary_path, versions, settings)


def monitor_status(spark: SparkSession, summary_path: str, versions: DataFrame,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Retraining status from the newest recorded totals (zeros before any)."""
    schema = "feedback_records long, abs_cost double, abs_delay double, batch_id long"
    try:
        latest = (spark.read.schema(schema).parquet(summary_path)
                  .agg(F.max(F.struct("batch_id", "feedback_records", "abs_cost", "abs_delay"))
                       .alias("s")).first()["s"])
    except AnalysisException:  # no micro-batch has run yet
        latest = None
    n = latest["feedback_records"] if latest else 0
    cost = (latest["abs_cost"] or 0.0) / n if n else 0.0
    delay = (latest["abs_delay"] or 0.0) / n if n else 0.0
    current = versions.agg(F.max(F.struct("trained_at", "model_version")).alias("_current"))
    summary = current.select(F.lit(n).cast("long").alias("feedback_records"),
                             F.lit(float(cost)).alias("mean_cost_error"),
                             F.lit(float(delay)).alias("mean_delay_error"), "_current")
    return summary.select("feedback_records", "mean_cost_error", "mean_delay_error",
                          *kpis.retraining_columns(settings.retraining), *kpis.version_columns())


def stream_retraining_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              settings: Settings = DEFAULT) -> DataFrame:
    """All-time feedback error summary and trigger while outcome reports stream in."""
    return monitor_stream(spark, table_stream_path(tables_dir, "outcome_reports"),
                          executed_snapshot(spark, tables_dir, settings),
                          tables.model_versions(spark, tables_dir),
                          out_dir or work_dir(spark, "stream_retraining_monitor"), settings, files_per_trigger=None)


# --- alarms --------------------------------------------------------------------

ALARM_ROWS = "feedback_id long, vendor string, received_at timestamp, delay_error double"
VENDOR_SCORES = f"alarm boolean, {alarms.STATE}, since long"


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all micro-batches wrote under ``path``; nothing before the first one."""
    schema = f"{schema}, batch long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no micro-batch has run yet
        return spark.createDataFrame([], schema)


def _latest_states(scores: DataFrame) -> DataFrame:
    """Every vendor's state after the newest batch of ``scores``."""
    newest = scores.agg(F.max("batch")).first()[0]
    return scores.where(F.col("batch") == F.lit(newest)).where("not alarm")


def update_scores(spark: SparkSession, out_dir: str, batch_id: int, settings: Settings = DEFAULT) -> None:
    """Carry the vendors' scores over the feedback that batch ``batch_id`` stored.

    Reports count in the order in which they were received.  A vendor that gets
    a report older than its state is scored again from its first report, and
    its alarms of earlier batches no longer hold (``since`` names the first
    batch whose alarms do).
    """
    rows = _batches(spark, f"{out_dir}/rows", ALARM_ROWS)
    new = rows.where(F.col("batch") == batch_id)
    states = _latest_states(_batches(spark, f"{out_dir}/scores", VENDOR_SCORES).where(F.col("batch") < batch_id))
    place = F.struct(F.unix_micros("received_at").alias("at"), "feedback_id")
    touched = new.groupBy("vendor").agg(F.min(place).alias("first")) \
        .join(states.drop("alarm", "batch"), "vendor", "left") \
        .withColumn("late", F.coalesce(F.col("first") < F.struct("at", "feedback_id"), F.lit(False))).checkpoint()
    late = touched.where("late").select("vendor")
    if not late.isEmpty():
        new = new.union(rows.where(F.col("batch") < batch_id).join(late, "vendor", "left_semi").select(*new.columns))
    known = touched.where("not late and at is not null")
    scored = alarms.score_vendors(new, known, settings.retraining)
    since = known.select("vendor", "since")
    scored = scored.join(since, "vendor", "left").withColumn("since", F.coalesce("since", F.lit(batch_id).cast("long")))
    untouched = states.join(touched, "vendor", "left_anti")
    columns = ["alarm", *alarms.STATE_COLUMNS, "since"]
    scored.select(*columns).union(untouched.select(*columns)).write.mode("overwrite").parquet(f"{out_dir}/scores/batch={batch_id}")


def alarm_stream(spark: SparkSession, outcome_path: str, executed: DataFrame, out_dir: str,
                 settings: Settings = DEFAULT, files_per_trigger: int | None = 1) -> DataFrame:
    """Run the alarm stream to the end of its input; return all alarms that hold.

    ``executed`` has the vendor of each decision.  Every batch writes its
    feedback and then all vendors' scores to folders of its own.  A batch that
    is run again after a stop replaces them, so no alarm is lost or repeated.
    """
    outcomes = stream_source(spark, outcome_path, OUTCOME_REPORTS, files_per_trigger)
    feedback = feedback_from_outcomes(outcomes, executed, settings, ("vendor", "received_at")) \
        .select("feedback_id", "vendor", "received_at", "delay_error")

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")
        update_scores(spark, out_dir, batch_id, settings)

    run_to_end(feedback.writeStream.foreachBatch(record)
               .option("checkpointLocation", f"{out_dir}/_checkpoints/alarms")
               .trigger(availableNow=True).start())
    return raised_alarms(spark, out_dir)


def raised_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alarms that hold after the newest batch, each with the run of reports behind it."""
    scores = _batches(spark, f"{out_dir}/scores", VENDOR_SCORES)
    valid = _latest_states(scores).select("vendor", F.col("since").alias("valid_from"))
    return scores.where("alarm").join(valid, "vendor").where("batch >= valid_from").select(
        "feedback_id", "vendor", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("at").alias("alarm_at"),
        "reports", (F.col("error") / F.col("reports")).alias("mean_delay_error"))


def executed_with_vendor(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Executed decisions with the vendor of their registered shipment, materialised once."""
    ledger = ledger_jobs.LedgerView(spark, tables_dir, settings)
    vendors = ledger.read("shipments").select("shipment_id", normalize_category("vendor").alias("vendor"))
    return ledger_jobs.executed_decisions(ledger).join(vendors, "shipment_id") \
        .select("decision_id", "predicted_cost", "predicted_delay_days", "vendor").checkpoint()


def delay_shift_alarms(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Alarms of vendors that start to run later than forecast, while outcome reports stream in."""
    return alarm_stream(spark, table_stream_path(tables_dir, "outcome_reports"),
                        executed_with_vendor(spark, tables_dir, settings),
                        out_dir or work_dir(spark, "delay_shift_alarms"), settings, files_per_trigger=None)

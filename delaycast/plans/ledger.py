"""Ledger jobs: load inbound messages into the ledger and report on it.

``load_batch`` merges one batch of shipment requests, decisions and outcome
reports into a :class:`LedgerStore`.  Rules are checked against what the
ledger already holds, so batches may overlap or replay: a key that is stored
adds nothing.  A decision whose shipment (or an outcome whose decision) has
not arrived yet is parked in a pending table and retried with every later
batch, so the final ledger equals a single run over all messages whatever the
batch boundaries.  Joins by key sort and merge both sides: batches and ledger
grow, and a broadcast would send their rows through the driver in every batch.
Reports only read: they aggregate a :class:`LedgerView`, which states the same
ledger as lazy plans over the inbound records and writes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, Settings
from ..functions.ordering import global_position
from ..operators import kpis
from ..operators import ledger as ops
from ..schemas import DECISION_REQUESTS, OUTCOME_REPORTS
from ..session import work_dir
from ..sources import tables
from ..sources.ledger_store import LedgerStore
from ..sources.snapshots import SnapshotTable

log = logging.getLogger("delaycast")

REJECTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("reject_reason", T.StringType())])
# Key and reason of messages that wait for a parent.
ORPHANS = {"decisions": ("decision_id", "unknown_shipment"), "outcomes": ("outcome_id", "unknown_decision")}


@dataclass
class BatchResult:
    shipments: DataFrame | None = None   # one verdict row per request
    decisions: DataFrame | None = None   # one verdict row per distinct decision
    outcomes: DataFrame | None = None    # one verdict row per distinct outcome
    feedback: DataFrame | None = None    # current evaluation of every decision


def _pending(store: LedgerStore, kind: str) -> SnapshotTable:
    schema = DECISION_REQUESTS if kind == "decisions" else OUTCOME_REPORTS
    return store.staging(f"pending_{kind}", schema)


def _log_rejects(store: LedgerStore, kind: str, rejects: DataFrame) -> None:
    """Log rejected (id, reject_reason) rows once; a replayed message adds no row."""
    table = store.staging(f"rejected_{kind}", REJECTED)
    new = rejects.toDF("id", "reject_reason").dropDuplicates(["id"])
    if table.generation() is not None:
        new = new.join(table.read().select("id").hint("merge"), "id", "left_anti").checkpoint(eager=True)
    table.append(new)


def rejected_records(store: LedgerStore, kind: str) -> DataFrame:
    """Records of ``kind`` that are rejected as of now, with their reason.

    Messages that wait for their parent are listed only while they wait.
    """
    logged = store.staging(f"rejected_{kind}", REJECTED).read()
    if kind == "shipments":
        return logged
    key, reason = ORPHANS[kind]
    waiting = _pending(store, kind).read().select(F.col(key).alias("id"), F.lit(reason).alias("reject_reason"))
    return logged.unionByName(waiting)


def _load_shipments(store: LedgerStore, requests: DataFrame) -> DataFrame:
    stored = store.read("shipments")
    replayed = stored.select(F.col("id").alias("request_id"), F.lit(True).alias("_stored"))
    registered_before = stored.select("shipment_id", F.lit(True).alias("_taken"))
    verdicts = (ops.register_shipments(requests)
                .join(replayed.hint("merge"), "request_id", "left")
                .join(registered_before.hint("merge"), "shipment_id", "left"))
    reason = (F.when(F.col("_stored").isNotNull(), F.lit(None).cast("string"))
               .when(F.col("reject_reason").isNull() & F.col("_taken").isNotNull(),
                     F.lit("duplicate_shipment_id"))
               .otherwise(F.col("reject_reason")))
    verdicts = (verdicts.withColumn("reject_reason", reason)
                        .withColumn("accepted", F.col("reject_reason").isNull())
                        .withColumn("_new", F.col("accepted") & F.col("_stored").isNull())
                        .drop("_stored", "_taken")
                        .checkpoint(eager=True))
    store.append_new("shipments", ops.shipment_ledger_rows(verdicts.filter("_new")))
    _log_rejects(store, "shipments",
                 verdicts.filter(~F.col("accepted")).select("request_id", "reject_reason"))
    return verdicts.drop("_new")


def _load_decisions(store: LedgerStore, decisions: DataFrame, settings: Settings) -> DataFrame:
    pending = _pending(store, "decisions")
    incoming = decisions.select(*DECISION_REQUESTS.fieldNames()).unionByName(pending.read())
    registered = store.read("shipments").select("shipment_id")
    verdicts = ops.record_decisions(incoming, registered).checkpoint(eager=True)
    store.append_new("decisions", ops.decision_ledger_rows(verdicts))
    parked = verdicts.filter(F.col("reject_reason") == "unknown_shipment")
    pending.overwrite(parked.select(*DECISION_REQUESTS.fieldNames()))
    _log_rejects(store, "decisions", verdicts.filter(F.col("reject_reason") != "unknown_shipment")
                 .select("decision_id", "reject_reason"))
    return verdicts


def executed_decisions(store: LedgerStore | LedgerView) -> DataFrame:
    return store.read("decisions").withColumnRenamed("id", "decision_id")


def accepted_outcomes(store: LedgerStore | LedgerView) -> DataFrame:
    return store.read("outcomes").withColumnRenamed("id", "outcome_id")


def _load_outcomes(store: LedgerStore, outcomes: DataFrame,
                   settings: Settings) -> tuple[DataFrame, DataFrame]:
    pending = _pending(store, "outcomes")
    incoming = outcomes.select(*OUTCOME_REPORTS.fieldNames()).unionByName(pending.read())
    verdicts = ops.record_outcomes(incoming, executed_decisions(store),
                                   settings.outcomes).checkpoint(eager=True)
    added = store.append_new("outcomes", ops.outcome_ledger_rows(verdicts))
    parked = verdicts.filter(F.col("reject_reason") == "unknown_decision")
    pending.overwrite(parked.select(*OUTCOME_REPORTS.fieldNames()))
    _log_rejects(store, "outcomes", verdicts.filter(F.col("reject_reason") != "unknown_decision")
                 .select("outcome_id", "reject_reason"))
    return verdicts, added


def current_feedback(store: LedgerStore | LedgerView) -> DataFrame:
    """Evaluation of every executed decision against its latest stored outcome."""
    return ops.evaluate_decisions(accepted_outcomes(store), executed_decisions(store))


def new_feedback(store: LedgerStore, added_outcomes: DataFrame) -> DataFrame:
    """Feedback rows of the decisions that received outcomes in this batch.

    They are appended; where a decision has several, the store reads the latest.
    """
    touched = added_outcomes.select("decision_id").distinct().hint("merge")
    return ops.feedback_ledger_rows(ops.evaluate_decisions(
        accepted_outcomes(store).join(touched, "decision_id", "left_semi"),
        executed_decisions(store).join(touched, "decision_id", "left_semi")))


def load_batch(store: LedgerStore, requests: DataFrame | None = None,
               decisions: DataFrame | None = None, outcomes: DataFrame | None = None,
               settings: Settings = DEFAULT, evaluate: bool = True) -> BatchResult:
    """Merge one batch of inbound messages into the ledger, parents first.

    Tables that do not exist yet are created by their first write; any still
    absent after the batch are created empty with their schema.
    """
    result = BatchResult()
    if requests is not None:
        result.shipments = _load_shipments(store, requests)
    if decisions is not None:
        result.decisions = _load_decisions(store, decisions, settings)
    if outcomes is not None:
        result.outcomes, added = _load_outcomes(store, outcomes, settings)
        if evaluate:
            store.append_new("model_feedback", new_feedback(store, added))
            result.feedback = feedback_with_success(store)
    store.create()
    return result


def feedback_with_success(store: LedgerStore) -> DataFrame:
    """Stored feedback with its outcome's success flag, as evaluate_decisions reports it."""
    outcomes = accepted_outcomes(store).select(F.col("outcome_id").alias("feedback_id"), "success")
    return (store.read("model_feedback").withColumnRenamed("id", "feedback_id")
            .join(outcomes.hint("merge"), "feedback_id", "left")
            .select("feedback_id", "decision_id", "predicted_cost", "actual_cost", "cost_error",
                    "predicted_delay_days", "actual_delay_days", "delay_error", "success",
                    F.col("created_at")))


def new_store(spark: SparkSession, name: str = "ledger") -> LedgerStore:
    return LedgerStore(spark, work_dir(spark, name), fresh=True)


def load_all(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
             stages: str = "sdo", evaluate: bool = True) -> tuple[LedgerStore, BatchResult]:
    """A new ledger loaded with every inbound record in one batch."""
    store = new_store(spark)
    result = load_batch(
        store,
        tables.shipment_requests(spark, tables_dir) if "s" in stages else None,
        tables.decision_requests(spark, tables_dir) if "d" in stages else None,
        tables.outcome_reports(spark, tables_dir) if "o" in stages else None,
        settings, evaluate)
    return store, result


class LedgerView:
    """The ledger after every inbound record is loaded, as lazy plans; nothing is written.

    ``read`` takes the names of the ledger tables, so reports work on a view
    and on a stored ledger alike.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT):
        shipments = ops.shipment_ledger_rows(ops.register_shipments(tables.shipment_requests(spark, tables_dir)))
        self._tables = {"shipments": shipments, "decisions": ops.decision_ledger_rows(
            ops.record_decisions(tables.decision_requests(spark, tables_dir), shipments))}
        self._tables["outcomes"] = ops.outcome_ledger_rows(ops.record_outcomes(
            tables.outcome_reports(spark, tables_dir), executed_decisions(self), settings.outcomes))
        self._tables["model_feedback"] = ops.feedback_ledger_rows(current_feedback(self))

    def read(self, name: str) -> DataFrame:
        return self._tables[name]


# --- queries -----------------------------------------------------------------

def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound records that break a field rule, with the first rule broken."""
    return ops.validate_records(tables.shipment_requests(spark, tables_dir),
                                tables.decision_requests(spark, tables_dir),
                                tables.outcome_reports(spark, tables_dir))


def register_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register each shipment once; every request with its verdict."""
    _, result = load_all(spark, tables_dir, stages="s")
    return result.shipments.select("request_id", "shipment_id", "accepted", "reject_reason")


def record_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record decisions against registered shipments; every decision with its status."""
    _, result = load_all(spark, tables_dir, stages="sd")
    return result.decisions.select("decision_id", "shipment_id", "selected_option",
                                   "decision_status", "reject_reason", "executed_at")


def record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record outcomes of executed decisions; every outcome with verdict and success."""
    _, result = load_all(spark, tables_dir, stages="sdo", evaluate=False)
    return result.outcomes.select("outcome_id", "decision_id", "accepted", "reject_reason",
                                  "success", "evaluated_at")


def evaluate_decisions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Feedback of each executed decision from its latest accepted outcome.

    Logs the retraining trigger state after the feedback is stored.
    """
    store, result = load_all(spark, tables_dir, settings)
    status = kpis.retraining_status(store.read("model_feedback"),
                                    tables.model_versions(spark, tables_dir),
                                    settings.retraining).first()
    log.info("retraining required: %s (%s)", status["retraining_required"], status["reason"])
    return result.feedback.select(
        "feedback_id", "decision_id", "predicted_cost", "actual_cost", "cost_error",
        "predicted_delay_days", "actual_delay_days", "delay_error", "success", "created_at")


def latest_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest reported outcome of every decision id, without validation."""
    return ops.latest_per_decision(tables.outcome_reports(spark, tables_dir),
                                   ["actual_cost", "actual_delay_days"]).select(
        "decision_id", "outcome_id", "actual_cost", "actual_delay_days", "evaluated_at")


def decision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All executed decisions, newest first, with a 1-based position."""
    store = LedgerView(spark, tables_dir)
    executed = executed_decisions(store)
    ordered = global_position(executed, [F.desc("executed_at"), F.desc("decision_id")])
    return ordered.select(
        "position", "decision_id", "shipment_id", "selected_option", "option_title",
        "predicted_delay_probability", "predicted_delay_days", "predicted_cost",
        "available_budget", "decision_status", "executed_at")


def success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LedgerView(spark, tables_dir)
    return kpis.success_rate(executed_decisions(store), accepted_outcomes(store))


def ledger_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LedgerView(spark, tables_dir)
    return kpis.ledger_averages(executed_decisions(store), accepted_outcomes(store),
                                store.read("model_feedback"))


def feedback_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LedgerView(spark, tables_dir)
    return kpis.feedback_error_summary(store.read("model_feedback"))


def retraining_status(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    store = LedgerView(spark, tables_dir, settings)
    return kpis.retraining_status(store.read("model_feedback"),
                                  tables.model_versions(spark, tables_dir), settings.retraining)


def kpi_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    store = LedgerView(spark, tables_dir, settings)
    return kpis.kpi_summary(executed_decisions(store), accepted_outcomes(store),
                            store.read("model_feedback"), tables.model_versions(spark, tables_dir),
                            settings.retraining)


def ledger_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, _ = load_all(spark, tables_dir)
    return store.counts()


def reset_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ledger, then empty it; row counts before and after per table."""
    store, _ = load_all(spark, tables_dir)
    return store.reset()

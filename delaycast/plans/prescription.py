"""Prescription jobs over the forecast log and the shipment requests.

Each job takes the folder holding the inbound tables.  The ranking itself is
a narrow projection; the only shuffles are the forecast-to-request join and
the removal of retried forecast writes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.business import risk_level as risk_band
from ..functions.business import shipment_cost as cost_expr
from ..functions.dates import utc_date
from ..operators import budget
from ..operators import prescribe as ops
from ..session import work_dir
from ..sources import tables
from .ledger import LedgerView

log = logging.getLogger("delaycast")

FORECAST_KEEP = ("forecast_id", "request_id", "shipment_id", "model_version",
                 "delay_probability", "predicted_delay_days", "available_budget",
                 "minimum_inventory", "shipment_cost")


def checked_forecasts(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct forecasts with their request inputs and reject reason."""
    inputs = ops.forecast_inputs(tables.forecast_log(spark, tables_dir),
                                 tables.shipment_requests(spark, tables_dir), extra)
    return ops.with_reject_reason(inputs, known_col="_request_found")


def valid_forecasts(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    return checked_forecasts(spark, tables_dir, extra).filter(F.col("reject_reason").isNull())


def shipment_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every requested shipment: line value plus positive freight."""
    return tables.shipment_requests(spark, tables_dir).select(
        "request_id", cost_expr().alias("shipment_cost"))


def risk_level(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Risk band of every distinct logged forecast."""
    return (tables.forecast_log(spark, tables_dir)
            .select("forecast_id", "delay_probability")
            .dropDuplicates(["forecast_id"])
            .withColumn("risk_level", risk_band("delay_probability", settings.risk)))


def validate_prescription_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing input check of every distinct forecast (null when valid)."""
    return checked_forecasts(spark, tables_dir).select("forecast_id", "reject_reason")


def _actions(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    return ops.action_rows(valid_forecasts(spark, tables_dir), FORECAST_KEEP,
                           settings.prescription)


def expand_actions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The three candidate actions of every valid forecast."""
    return _actions(spark, tables_dir, settings).select(
        "forecast_id", "option", "title", "cost", "raw_delay_days", "action_risk_level")


def score_actions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Objective score of every candidate action; lower is better."""
    return _actions(spark, tables_dir, settings).select(
        "forecast_id", "option", "expected_delay_days", "objective_score")


def budget_feasibility(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whether each action fits the shipment's budget, and the shortfall if not."""
    return _actions(spark, tables_dir, settings).select(
        "forecast_id", "option", "cost", "available_budget", "feasible", "shortfall")


def explain_actions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Reason and trade-off of every candidate action in words."""
    return ops.explained(_actions(spark, tables_dir, settings), settings.prescription).select(
        "forecast_id", "option", "feasible", "reason", "tradeoff")


def best_action(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The affordable action with the lowest score for every valid forecast."""
    return ops.best_action(valid_forecasts(spark, tables_dir), ["forecast_id"],
                           settings.prescription)


def rank_actions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Three ranked actions per valid forecast, affordable first."""
    return _actions(spark, tables_dir, settings).select("forecast_id", *ops.RANK_COLUMNS)


def audit_prescriptions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                        strict: bool = False) -> DataFrame:
    """Broken constraints of the ranked prescriptions; empty when all hold."""
    return ops.audit_prescriptions(_actions(spark, tables_dir, settings), "forecast_id", strict)


PRESCRIPTION_COLUMNS = ("forecast_id", "request_id", "shipment_id", "model_version",
                        "delay_probability", "predicted_delay_days", "risk_level",
                        *ops.RANK_COLUMNS)


def prescribe_logged_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               settings: Settings = DEFAULT) -> DataFrame:
    """Rank actions for every logged forecast; write ranked rows and rejects.

    Writes ``ranked/`` and ``rejected/`` under ``out_dir`` (a new folder under
    the checkpoint folder by default), audits the written ranking strictly and
    returns it read back, so later steps never recompute the ranking.
    """
    out = out_dir or work_dir(spark, "prescribe_logged_forecasts")
    checked = checked_forecasts(spark, tables_dir).checkpoint(eager=True)

    (checked.filter(F.col("reject_reason").isNotNull())
            .select("forecast_id", "request_id", "reject_reason")
            .write.mode("errorifexists").parquet(f"{out}/rejected"))

    ranked = ops.action_rows(checked.filter(F.col("reject_reason").isNull()), FORECAST_KEEP,
                             settings.prescription)
    ranked = ops.with_risk_level(ranked, settings.risk)
    ranked.select(*PRESCRIPTION_COLUMNS, "available_budget").write.mode("errorifexists").parquet(
        f"{out}/ranked")

    written = spark.read.parquet(f"{out}/ranked")
    ops.audit_prescriptions(written, "forecast_id", strict=True)
    log.info("prescriptions written to %s", out)
    return written.select(*PRESCRIPTION_COLUMNS)


def allocate_shared_budget(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One action for every registered shipment, so that each year's shared budget does the most good.

    The latest valid forecast of a shipment counts.  Logs each year's pool, the
    money spent and the total score.
    """
    latest = valid_forecasts(spark, tables_dir, ["scored_at"]).withColumn(
        "_latest", F.struct("scored_at", "forecast_id", "delay_probability", "predicted_delay_days")) \
        .groupBy("request_id").agg(F.max("_latest").alias("_latest"), *[F.first(name).alias(name) for name in (
            "shipment_cost", "available_budget", "minimum_inventory")]).select("*", "_latest.*")
    registered = LedgerView(spark, tables_dir, settings).read("shipments").select(F.col("id").alias("request_id"))
    received = tables.shipment_requests(spark, tables_dir).select("request_id", F.year(utc_date("received_at")).alias("pool"))
    shipments = ops.with_options(latest.join(registered, "request_id").join(received, "request_id"),
                                 ["request_id", "forecast_id", "pool", "available_budget"], settings.prescription) \
        .withColumnRenamed("request_id", "id").checkpoint()
    share = F.lit(settings.prescription.shared_budget_share)
    pools = shipments.groupBy("pool").agg((F.sum("available_budget") * share).alias("money"))
    chosen = budget.allocate(shipments.select("id", "pool", "options"), pools, len(settings.prescription.actions))
    return chosen.join(shipments.select("id", "forecast_id"), "id").select(
        F.col("id").alias("request_id"), "forecast_id", F.col("pool").alias("budget_year"), "option", "cost", "objective_score")

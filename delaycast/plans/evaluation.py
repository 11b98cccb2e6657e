"""Evaluation jobs: scored holdout rows, published versions, and forecasts against real outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..operators import calibration, effects, kpis, prescribe
from ..operators import metrics as ops
from ..sources import tables
from .ledger import LedgerView, accepted_outcomes, executed_decisions
from .prescription import valid_forecasts


def classification_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates of every scored classifier run."""
    return ops.classification_metrics(tables.scored_holdout(spark, tables_dir), threshold)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of every scored classifier run."""
    return ops.roc_auc(tables.scored_holdout(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise average precision of every scored classifier run."""
    return ops.average_precision(tables.scored_holdout(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared of every scored regressor run."""
    return ops.regression_metrics(tables.scored_holdout(spark, tables_dir))


def choose_threshold(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Best-F1 grid threshold with recall at the floor, per classifier run."""
    return ops.choose_threshold(tables.scored_holdout(spark, tables_dir), settings=settings.study)


def select_classifier_trial(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The winning classifier setting on validation rows."""
    return ops.select_classifier_trial(tables.scored_holdout(spark, tables_dir), settings.study)


def select_regressor_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning regressor setting on validation rows."""
    return ops.select_regressor_trial(tables.scored_holdout(spark, tables_dir))


def calibrate_risk(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The late share that each run's scores really stand for, and its risk band."""
    return calibration.calibrate_risk(tables.scored_holdout(spark, tables_dir), settings.risk)


def candidate_threshold(scored: DataFrame, settings: Settings = DEFAULT) -> float:
    """Threshold of the winning classifier trial (a one-row result)."""
    return ops.select_classifier_trial(scored, settings.study).first()["threshold"]


def metric_improvement(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Percent gain of the candidate models over production on the test rows."""
    scored = tables.scored_holdout(spark, tables_dir)
    return ops.metric_improvement(scored, candidate_threshold(scored, settings),
                                  settings=settings.study)


def promotion_gates(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Promotion verdicts for the candidate classifier and regressor."""
    return ops.promotion_gates(metric_improvement(spark, tables_dir, settings), settings.study)


def finite_metrics_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every metric of each published version is a finite number."""
    return kpis.finite_metrics_gate(tables.model_versions(spark, tables_dir))


def current_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current published model version with flattened metrics."""
    return kpis.current_model_version(tables.model_versions(spark, tables_dir))


def prescription_outcome_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per recommended option: the share of decisions that followed it, and their success."""
    ledger = LedgerView(spark, tables_dir, settings)
    executed = executed_decisions(ledger)
    best = prescribe.best_action(valid_forecasts(spark, tables_dir, ["scored_at"]),
                                 ["shipment_id", "scored_at", "forecast_id"], settings.prescription)
    advised = prescribe.forecast_of_decisions(executed, best).select(
        "decision_id", F.col("forecast.option").alias("recommended_option"))
    succeeded = accepted_outcomes(ledger).where("success").select("decision_id", F.lit(True).alias("succeeded")).distinct()
    return prescribe.followed_recommendations(
        executed.select("decision_id", "selected_option").join(advised, "decision_id")
        .join(succeeded, "decision_id", "left").fillna(False, ["succeeded"]))


def live_forecast_accuracy(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each model version's logged forecasts against real outcomes and its holdout quality."""
    ledger = LedgerView(spark, tables_dir, settings)
    forecasts = valid_forecasts(spark, tables_dir, ["scored_at"]).select(
        "shipment_id", "scored_at", "forecast_id", "model_version", "delay_probability", "predicted_delay_days")
    used = prescribe.forecast_of_decisions(executed_decisions(ledger), forecasts)
    scored = ledger.read("model_feedback").select("decision_id", "actual_delay_days").join(used, "decision_id").select(
        "forecast.model_version", "forecast.delay_probability",
        F.when(F.col("actual_delay_days") > 0, 1).otherwise(0).alias("delayed"),
        (F.col("actual_delay_days") - F.col("forecast.predicted_delay_days")).alias("error")).checkpoint()
    live = scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("evaluated"), F.avg(F.abs("error")).alias("live_mae"), F.avg("error").alias("live_bias"))
    auc = ops.roc_auc(scored, ["model_version"]).withColumnRenamed("roc_auc", "live_roc_auc")
    holdout = tables.model_versions(spark, tables_dir).select(
        "model_version", F.col("regressor_metrics.mae").alias("holdout_mae"),
        F.col("classifier_metrics.roc_auc").alias("holdout_roc_auc"))
    change = F.when(F.col("holdout_mae") != 0, 100 * (F.col("live_mae") - F.col("holdout_mae")) / F.col("holdout_mae"))
    return live.join(auc, "model_version", "left").join(holdout, "model_version", "left").select(
        "model_version", "evaluated", "live_mae", "live_bias", "live_roc_auc", "holdout_mae", "holdout_roc_auc",
        change.alias("mae_change_pct"))


def action_effects(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """What each mitigation action really changed, against alike shipments left alone."""
    ledger = LedgerView(spark, tables_dir, settings)
    chosen = executed_decisions(ledger).select("decision_id", "selected_option", "predicted_delay_probability")
    return effects.action_effects(ledger.read("model_feedback").join(chosen, "decision_id"), settings)

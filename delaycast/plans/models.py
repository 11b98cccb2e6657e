"""Model jobs: fit and publish the baseline set, score requests, prescribe.

Training jobs fit on the history as it is when they run.  Scoring jobs load the
current version from the registry of their tables folder and fit nothing; only
where no version has been published yet, they publish the first one.  Scoring
carries the request columns through the model's ``transform``, so each row is
scored once for both forecasts and never joined back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, NUMERIC_FEATURES, Settings
from ..functions.business import shipment_cost
from ..operators import features as feat
from ..operators import models as ops
from ..operators import prepare as prep
from ..operators import prescribe as rank
from ..operators import split as split_ops
from ..session import lasting_dir, work_dir
from ..sources import tables
from ..sources.model_store import IncompleteModelSetError, ModelStore
from . import history

log = logging.getLogger("delaycast")

SPLIT_COLUMNS = ("source_id", "delayed")
METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc", "mae", "rmse", "r2")


@dataclass
class ModelSet:
    version: str
    model: PipelineModel
    features: list[str]
    metrics: dict
    train_rows: int
    test_rows: int


def split_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                  columns: Sequence[str] = ("*",)) -> DataFrame:
    """Prepared history with its 80/20 stratified split, materialised once; only ``columns`` are written."""
    prepared = history.prepared_history(spark, tables_dir).select(*columns).checkpoint(eager=True)
    return split_ops.stratified_split(prepared, settings=settings.split).checkpoint(eager=True)


def _check_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return ops.score(model, rows, ["_key"])


def fit_and_publish(store: ModelStore, split: DataFrame, settings: Settings,
                    feedback_rows: int = 0, key: str = "source_id") -> dict:
    """Fit on the train part, evaluate on the test part, publish if finite.

    Returns the holdout metrics, row counts and, when published, the new
    version row under ``published``.
    """
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    fitted = ops.fit_models(train, settings.trees, settings.regressor_trees)
    keep = [c for c in ("source_id", "feedback_id", "delayed", "delay_days") if c in split.columns]
    scored = ops.score(fitted.model, test, keep)
    metrics = ops.holdout_metrics(scored).first().asDict()
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    result = {"metrics": metrics, "train_rows": counts.get("train", 0),
              "test_rows": counts.get("test", 0), "model": fitted, "published": None}
    finite = all(v is not None and abs(v) < float("inf") for v in metrics.values())
    if not finite:
        log.warning("holdout metrics are not all finite; nothing is published")
        return result
    check = test.withColumn("_key", F.col(key)).dropDuplicates(["_key"])
    result["published"] = store.publish(
        fitted.model, fitted.feature_names, metrics,
        training_rows=counts.get("train", 0) + counts.get("test", 0),
        feedback_rows=feedback_rows, check_rows=check, score=_check_scores)
    return result


def fit_part(spark: SparkSession, tables_dir: str, part: str,
             settings: Settings = DEFAULT) -> tuple[PipelineModel, DataFrame]:
    """Fit one model on the train part of the history as it is now; also returns the split."""
    split = split_history(spark, tables_dir, settings)
    train = split.filter(F.col("split") == "train")
    return ops.fit_models(train, settings.trees, settings.regressor_trees, parts=[part]).model, split


def registry(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> ModelStore:
    """The lasting model registry of a tables folder and its model settings."""
    return ModelStore(spark, lasting_dir(spark, "registry", tables_dir, settings))


def current_models(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> tuple[str, PipelineModel, list[str]]:
    """Version, model set and feature list that score now; the first use publishes a version."""
    store = registry(spark, tables_dir, settings)
    current = store.current()
    version = current["model_version"] if current else baseline(spark, tables_dir, settings).version
    return version, *store.load_version(version)


def baseline(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> ModelSet:
    """Fit both models on the history as it is now and publish them as a new version."""
    store = registry(spark, tables_dir, settings)
    result = fit_and_publish(store, split_history(spark, tables_dir, settings), settings)
    if result["published"] is None:
        raise RuntimeError("baseline metrics are not finite; no model set was published")
    fitted = result["model"]
    return ModelSet(result["published"]["model_version"], fitted.model, fitted.feature_names,
                    result["metrics"], result["train_rows"], result["test_rows"])


# --- queries -----------------------------------------------------------------

def train_baseline_models(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Fit and publish the baseline set; one row of split sizes and holdout metrics."""
    models = baseline(spark, tables_dir, settings)
    row = (models.train_rows, models.test_rows, *(float(models.metrics[name]) for name in METRIC_NAMES))
    return spark.createDataFrame([row], "train_rows long, test_rows long, "
                                 + ", ".join(f"{name} double" for name in METRIC_NAMES))


def train_delay_classifier(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Delay probability of every holdout row from the class-weighted classifier."""
    model, split = fit_part(spark, tables_dir, "classifier", settings)
    return ops.score(model, split.filter(F.col("split") == "test"), ["source_id", "delayed"])


def train_delay_regressor(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Signed delay forecast of every holdout row from the regressor."""
    model, split = fit_part(spark, tables_dir, "regressor", settings)
    return ops.score(model, split.filter(F.col("split") == "test"), ["source_id", "delay_days"])


def scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests as model features, carrying what ranking needs."""
    requests = tables.shipment_requests(spark, tables_dir)
    return prep.prepare_scoring_input(
        requests, extra=["shipment_id", "available_budget", "minimum_inventory",
                         shipment_cost().alias("shipment_cost")])


def predict_delay_probability(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Probability that each requested shipment is delivered late."""
    _, model, _ = current_models(spark, tables_dir, settings)
    features = prep.prepare_scoring_input(tables.shipment_requests(spark, tables_dir))
    return ops.score(model, features, ["request_id"]).select("request_id", "delay_probability")


def predict_delay_days(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Expected signed delay in days of each requested shipment."""
    _, model, _ = current_models(spark, tables_dir, settings)
    features = prep.prepare_scoring_input(tables.shipment_requests(spark, tables_dir))
    return ops.score(model, features, ["request_id"]).select("request_id", "predicted_delay_days")


def model_roundtrip(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Scores of every request before saving the model set and after loading it."""
    _, model, names = current_models(spark, tables_dir, settings)
    store, path = registry(spark, tables_dir, settings), work_dir(spark, "model_roundtrip")
    store.save(model, names, path)
    loaded, features = store.load(path)
    if features != names:
        raise IncompleteModelSetError("feature list changed in the round trip")
    rows = prep.prepare_scoring_input(tables.shipment_requests(spark, tables_dir)).checkpoint()
    before = ops.score(model, rows, ["request_id"]).select(
        "request_id", F.col("delay_probability").alias("probability_before"),
        F.col("predicted_delay_days").alias("days_before"))
    after = ops.score(loaded, rows, ["request_id"]).select(
        "request_id", F.col("delay_probability").alias("probability_after"),
        F.col("predicted_delay_days").alias("days_after"))
    return before.join(after, "request_id").select(
        "request_id", "probability_before", "probability_after", "days_before", "days_after")


def prescribe_shipments(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Forecast every request with the current models, then rank its three actions.

    One model version serves the whole run; each request is scored once and
    the scored rows are materialised before valid and rejected rows part.
    Rejected requests are written with their reason under ``out_dir``.
    """
    version, model, _ = current_models(spark, tables_dir, settings)
    out = out_dir or work_dir(spark, "prescribe_shipments")
    keep = ["request_id", "shipment_id", "available_budget", "minimum_inventory", "shipment_cost"]
    scored = ops.score(model, scoring_rows(spark, tables_dir), keep)
    checked = rank.with_reject_reason(scored).checkpoint(eager=True)
    (checked.filter(F.col("reject_reason").isNotNull())
            .select("request_id", "shipment_id", "reject_reason")
            .write.mode("errorifexists").parquet(f"{out}/rejected"))
    ranked = rank.action_rows(checked.filter(F.col("reject_reason").isNull()),
                              ["request_id", "shipment_id", "delay_probability",
                               "predicted_delay_days", "available_budget"],
                              settings.prescription)
    ranked = rank.with_risk_level(ranked, settings.risk)
    columns = ["request_id", "shipment_id", "delay_probability", "predicted_delay_days",
               "risk_level", "option", "cost", "action_risk_level", "expected_delay_days",
               "objective_score", "feasible", "rank", "recommendation_label"]
    ranked.select(*columns).write.mode("errorifexists").parquet(f"{out}/ranked")
    log.info("model %s prescriptions written to %s", version, out)
    return spark.read.parquet(f"{out}/ranked")


def publish_model(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Fit the baseline set and publish it into a registry holding the given versions."""
    store = ModelStore(spark, work_dir(spark, "registry"), fresh=True)
    store.seed(tables.model_versions(spark, tables_dir))
    fit_and_publish(store, split_history(spark, tables_dir, settings), settings)
    return store.table()


# --- splits and features -----------------------------------------------------

def stratified_split(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact, seeded 80/20 split of the prepared history, stratified on the label."""
    return split_history(spark, tables_dir, settings, SPLIT_COLUMNS)


def validation_split(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The train part split again into inner-train and validation: 64/16/20."""
    split = split_history(spark, tables_dir, settings, SPLIT_COLUMNS)
    return split_ops.validation_split(split, settings=settings.split).select("source_id", "delayed", "split")


def class_weight(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Positive-class weight from the train part's label counts."""
    train = split_history(spark, tables_dir, settings, SPLIT_COLUMNS).filter(F.col("split") == "train")
    return split_ops.class_weight(train, multiplier=settings.trees.class_weight_multiplier)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median fill value of each numeric feature over the prepared rows."""
    return feat.impute_median(history.prepared_history(spark, tables_dir).select(*NUMERIC_FEATURES).checkpoint(eager=True))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature over the prepared rows."""
    return feat.impute_mode(history.prepared_history(spark, tables_dir))


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows as one-hot categoricals followed by the unscaled numerics."""
    prepared = history.prepared_history(spark, tables_dir).checkpoint(eager=True)
    return feat.encode(feat.fit_encoder(prepared), prepared, ["source_id"])

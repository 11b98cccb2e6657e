"""Candidate study: tune new model settings without touching production.

The prepared history is split 64/16/20 (inner-train, validation, test).  Each
of the five classifier and five regressor settings is fitted on inner-train
with the four ratio features added; all ten read the same encoded rows and are
fitted side by side.  Validation scores choose the classifier (best F1 at its
own threshold with recall at the floor, then ROC-AUC) and the regressor (lowest
MAE).  The winners are refitted on the whole train part and scored, with the
production set, on the same test rows.  The candidate set is saved under the
study's own folder and never becomes the current version.
"""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CLASSIFIER_TRIALS, DEFAULT, NUMERIC_FEATURES, RATIO_FEATURES, REGRESSOR_TRIALS, Settings, TreeSettings
from ..operators import features as feat
from ..operators import metrics
from ..operators import models as ops
from ..operators import prepare as prep
from ..operators import split as split_ops
from ..session import work_dir
from ..sources.model_store import ModelStore
from . import history
from .models import current_models

log = logging.getLogger("delaycast")

CANDIDATE_NUMERICS = NUMERIC_FEATURES + RATIO_FEATURES
KEPT = ("source_id", "delayed", "delay_days")
RATES = ("accuracy", "precision", "recall", "f1")


class StudyError(RuntimeError):
    pass


@dataclass
class Study:
    """``runs``: one row per run; ``folder`` holds the candidate set, its settings and the report."""

    runs: DataFrame
    improvement: DataFrame
    gates: DataFrame
    folder: str


def _scored(scores: DataFrame, run_name: str, split: str) -> DataFrame:
    """Scores in the layout of ``scored_holdout``; a forecast that the run lacks is null."""
    def forecast(name: str) -> Column:
        return (F.col(name) if name in scores.columns else F.lit(None).cast("double")).alias(name)

    return scores.select(F.lit(run_name).alias("run_name"), F.lit(split).alias("split"), "source_id", F.col("delayed").cast("int").alias("delayed"),
                         F.col("delay_days").cast("double").alias("delay_days"), forecast("delay_probability"),
                         forecast("predicted_delay_days"))


def _score_trials(inner: DataFrame, validation: DataFrame, classifiers: tuple[TreeSettings, ...],
                  regressors: tuple[TreeSettings, ...], path: str) -> DataFrame:
    """Fit all trial settings on the inner-train rows and score the validation rows."""
    encoder, weight = feat.fit_encoder(inner, numeric=CANDIDATE_NUMERICS), ops.late_weight(inner)
    jobs = [(ops.classifier(trial), weight * trial.class_weight_multiplier) for trial in classifiers]
    jobs += [(ops.regressor(trial), 1.0) for trial in regressors]
    names = [f"classifier_trial_{i + 1}" for i in range(len(classifiers))] + [f"regressor_trial_{i + 1}" for i in range(len(regressors))]
    rows = ops.encoded_rows(encoder, validation, ["source_id"])
    for name, model in zip(names, ops.fit_side_by_side(ops.binned_rows(encoder, inner), jobs)):
        _scored(ops.score(PipelineModel([model]), rows, list(KEPT)), name, "validation").write.mode("append").parquet(path)
    return inner.sparkSession.read.parquet(path)


def summarise_runs(scored: DataFrame, threshold: float, winners: tuple[str, str], settings: Settings = DEFAULT) -> DataFrame:
    """One row of metrics per run: trials at their own threshold, the candidate at ``threshold``."""
    test = scored.where("split = 'test'")
    fixed = {"candidate": threshold, "production": settings.study.production_threshold}
    rates = metrics.choose_threshold(scored.where("split = 'validation'"), settings=settings.study).select("run_name", "threshold", *RATES)
    for name, at in fixed.items():
        rates = rates.union(metrics.classification_metrics(test.where(F.col("run_name") == name), at).select("run_name", "threshold", *RATES))
    runs = scored.groupBy("run_name", "split").agg(F.count(F.lit(1)).alias("rows"))
    probable = scored.where("delay_probability is not null")
    for part in (rates, metrics.roc_auc(probable), metrics.average_precision(probable), metrics.regression_metrics(scored).drop("rows")):
        runs = runs.join(part, "run_name", "left")
    return runs.select("run_name", "split", "rows", "threshold", *RATES, "roc_auc", "pr_auc", "mae", "rmse", "r2",
                       F.col("run_name").isin(*winners).alias("selected"))


def study_candidates(spark: SparkSession, prepared: DataFrame, production: PipelineModel, settings: Settings = DEFAULT,
                     classifier_trials: tuple[TreeSettings, ...] = CLASSIFIER_TRIALS,
                     regressor_trials: tuple[TreeSettings, ...] = REGRESSOR_TRIALS, out_dir: str | None = None) -> Study:
    """Run the study on prepared history; fails before saving when a candidate metric is not finite."""
    out = out_dir or work_dir(spark, "candidate_study")
    rows = prep.with_ratio_features(prepared).checkpoint(eager=True)
    parts = split_ops.validation_split(split_ops.stratified_split(rows, settings=settings.split), settings=settings.split).checkpoint(eager=True)
    part = lambda condition: parts.where(condition).drop("split")
    trials = _score_trials(part("split = 'train_inner'"), part("split = 'validation'"), classifier_trials, regressor_trials, f"{out}/scored")

    best = metrics.select_classifier_trial(trials, settings.study).first()
    winners = best["run_name"], metrics.select_regressor_trial(trials).first()["run_name"]
    chosen = [options[int(name.rsplit("_", 1)[1]) - 1] for name, options in zip(winners, (classifier_trials, regressor_trials))]
    candidate = ops.fit_models(part("split <> 'test'"), *chosen, numeric=CANDIDATE_NUMERICS)
    for name, model in (("candidate", candidate.model), ("production", production)):
        _scored(ops.score(model, part("split = 'test'"), list(KEPT)), name, "test").write.mode("append").parquet(f"{out}/scored")

    scored = spark.read.parquet(f"{out}/scored")
    runs = summarise_runs(scored, best["threshold"], winners, settings).checkpoint()
    measured = runs.where("run_name = 'candidate'").drop("run_name", "split", "selected").first().asDict()
    wrong = [name for name, value in measured.items() if value is None or not math.isfinite(value)]
    if wrong:
        raise StudyError(f"the candidate's metrics are not finite: {', '.join(wrong)}")
    ModelStore(spark, f"{out}/candidate", fresh=True).save(candidate.model, candidate.feature_names, f"{out}/candidate/set")
    spark.createDataFrame([(best["threshold"], *map(str, map(asdict, chosen)))], "threshold double, classifier string, regressor string") \
        .write.json(f"{out}/candidate/settings")

    improvement = metrics.metric_improvement(scored, best["threshold"], settings=settings.study).checkpoint()
    gates = metrics.promotion_gates(improvement, settings.study)
    improvement.write.json(f"{out}/report/gains")
    gates.write.json(f"{out}/report/gates")
    log.info("candidate study written to %s", out)
    return Study(runs, improvement, gates, out)


def candidate_study(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ten trial runs, the candidate made of the winners, and production, with their metrics."""
    _, production, _ = current_models(spark, tables_dir, settings)
    return study_candidates(spark, history.prepared_history(spark, tables_dir), production, settings).runs

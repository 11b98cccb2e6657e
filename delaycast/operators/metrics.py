"""Model metrics over tables of labels and scores, grouped by run.

Every metric is exact.  Confusion counts are one aggregation; the curve
metrics first collapse rows to one row per (run, distinct score) with partial
aggregation, then take running sums with :func:`running_totals`, so no
single task ever sees a whole run.  The threshold sweep bins each score once
against the grid instead of replicating rows per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import StudySettings
from ..functions.ordering import running_totals

GROUP = ("run_name",)
LABEL, SCORE = "delayed", "delay_probability"
TRUTH, FORECAST = "delay_days", "predicted_delay_days"


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def rate_columns() -> list[Column]:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return [
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(scored: DataFrame, threshold: float = 0.5,
                           group: Sequence[str] = GROUP) -> DataFrame:
    """Confusion counts and rates per group at ``score >= threshold``."""
    y = F.col(LABEL) == 1
    pred = F.col(SCORE) >= F.lit(float(threshold))
    counts = scored.filter(F.col(SCORE).isNotNull()).groupBy(*group).agg(
        F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"))
    return counts.select(*group, F.lit(float(threshold)).alias("threshold"),
                         "tn", "fp", "fn", "tp", *rate_columns())


def score_histogram(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    pos = F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long")
    return (scored.filter(F.col(SCORE).isNotNull())
            .groupBy(*group, F.col(SCORE).alias("score"))
            .agg(pos.alias("pos"), F.count(F.lit(1)).alias("rows"))
            .withColumn("neg", F.col("rows") - F.col("pos")))


def _descending_sums(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Histogram with inclusive running sums from the highest score down."""
    hist = score_histogram(scored, group)
    return running_totals(hist, [F.desc("score")], ["pos", "neg", "rows"], groups=group)


def roc_auc(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Exact ROC-AUC: ties between a positive and a negative count one half.

    With running sums from the top, negatives strictly below a score are
    N - cum_neg, so the sum over scores of pos * (N - cum_neg + neg / 2)
    becomes P*N - sum(pos * cum_neg) + sum(pos * neg) / 2: one aggregation.
    """
    sums = _descending_sums(scored, group)
    agg = sums.groupBy(*group).agg(
        F.sum(F.col("pos").cast("double") * F.col("cum_neg")).alias("s1"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("s2"),
        F.sum("pos").cast("double").alias("p"), F.sum("neg").cast("double").alias("n"))
    pn = F.col("p") * F.col("n")
    auc = F.when(pn > 0, (pn - F.col("s1") + F.col("s2") / F.lit(2.0)) / pn)
    return agg.select(*group, auc.alias("roc_auc"))


def average_precision(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Step-wise average precision: sum over scores of recall step x precision."""
    sums = _descending_sums(scored, group)
    term = F.col("pos") * (F.col("cum_pos") / F.col("cum_rows"))
    agg = sums.groupBy(*group).agg(F.sum(term).alias("t"), F.sum("pos").alias("p"))
    return agg.select(*group, F.when(F.col("p") > 0, F.col("t") / F.col("p")).alias("pr_auc"))


def regression_metrics(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """MAE, RMSE and R-squared per group; R-squared of a constant label is 1 or 0."""
    err = F.col(TRUTH) - F.col(FORECAST)
    agg = scored.filter(F.col(FORECAST).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"), F.var_pop(F.col(TRUTH)).alias("var"))
    r2 = (F.when(F.col("var") == 0, F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
           .otherwise(F.lit(1.0) - F.col("mse") / F.col("var")))
    return agg.select(*group, "rows", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def _grid_bin(score: Column, start: int, end: int) -> Column:
    """Largest i in [start - 1, end] with i / 100 <= score, exact in doubles; NaN is above all."""
    k0 = F.floor(score * 100).cast("int")
    k = (F.when((k0 + 1) / F.lit(100.0) <= score, k0 + 1)
          .when(k0 / F.lit(100.0) > score, k0 - 1)
          .otherwise(k0))
    return F.when(F.isnan(score), F.lit(end)).otherwise(F.greatest(F.least(k, F.lit(end)), F.lit(start - 1)))


def threshold_sweep(scored: DataFrame, group: Sequence[str] = GROUP,
                    settings: StudySettings = StudySettings()) -> DataFrame:
    """Metrics at every grid threshold i / 100, i in [grid_start, grid_end]."""
    lo, hi = settings.grid_start, settings.grid_end
    y = F.when(F.col(LABEL) == 1, 1).otherwise(0)
    hist = (scored.filter(F.col(SCORE).isNotNull())
            .groupBy(*group, _grid_bin(F.col(SCORE), lo, hi).alias("bin"))
            .agg(F.sum(y).cast("long").alias("pos"), F.count(F.lit(1)).alias("rows")))
    # Every run gets every bin, so thresholds with no score exactly there still appear.
    grid = (hist.select(*group).distinct()
            .select(*group, F.explode(F.sequence(F.lit(lo - 1), F.lit(hi))).alias("bin"),
                    F.lit(0).cast("long").alias("pos"), F.lit(0).cast("long").alias("rows")))
    full = (hist.unionByName(grid).groupBy(*group, "bin")
            .agg(F.sum("pos").alias("pos"), F.sum("rows").alias("rows")))
    above = Window.partitionBy(*group).orderBy(F.desc("bin")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(*group)
    neg = F.col("rows") - F.col("pos")
    swept = full.select(
        *group, "bin",
        F.sum("pos").over(above).alias("tp"),
        F.sum(neg).over(above).alias("fp"),
        F.sum("pos").over(every).alias("_p"),
        F.sum(neg).over(every).alias("_n"))
    counts = swept.filter(F.col("bin") >= lo).select(
        *group, (F.col("bin") / F.lit(100.0)).alias("threshold"),
        (F.col("_n") - F.col("fp")).alias("tn"), "fp",
        (F.col("_p") - F.col("tp")).alias("fn"), "tp")
    return counts.select("*", *rate_columns())


def choose_threshold(scored: DataFrame, group: Sequence[str] = GROUP,
                     settings: StudySettings = StudySettings()) -> DataFrame:
    """Per group, the grid threshold with recall >= the floor and the best F1.

    Ties: larger precision, then the lower threshold.  Groups where no
    threshold reaches the recall floor give no row.
    """
    sweep = threshold_sweep(scored, group, settings).filter(
        F.col("recall") >= F.lit(settings.recall_floor))
    best = F.max(F.struct("f1", "precision", (-F.col("threshold")).alias("neg_t"),
                          "threshold", "accuracy", "recall")).alias("_b")
    return sweep.groupBy(*group).agg(best).select(
        *group, "_b.threshold", "_b.accuracy", "_b.precision", "_b.recall", "_b.f1")


def _trials(scored: DataFrame, prefix: str) -> DataFrame:
    return (scored.filter((F.col("split") == "validation")
                          & F.col("run_name").rlike(f"^{prefix}[0-9]+$"))
            .withColumn("_trial", F.regexp_extract("run_name", r"([0-9]+)$", 1).cast("int")))


def select_classifier_trial(scored: DataFrame, settings: StudySettings = StudySettings(),
                            prefix: str = "classifier_trial_") -> DataFrame:
    """Winning classifier setting: best F1 at its threshold, then best ROC-AUC.

    A full tie goes to the lowest trial number.  Fails when no trial reaches
    the recall floor.
    """
    trials = _trials(scored, prefix)
    chosen = choose_threshold(trials, ("run_name", "_trial"), settings)
    auc = roc_auc(trials, ("run_name", "_trial"))
    both = chosen.join(auc, ["run_name", "_trial"])
    best = F.max(F.struct("f1", "roc_auc", (-F.col("_trial")).alias("neg_trial"),
                          "run_name", "threshold")).alias("_w")
    won = both.agg(best)
    fail = F.raise_error(F.lit("no classifier trial reaches the recall floor"))
    return won.select(
        F.when(F.col("_w").isNull(), fail).otherwise(F.col("_w.run_name")).alias("run_name"),
        F.col("_w.threshold").alias("threshold"), F.col("_w.f1").alias("f1"),
        F.col("_w.roc_auc").alias("roc_auc"))


def select_regressor_trial(scored: DataFrame, prefix: str = "regressor_trial_") -> DataFrame:
    """Winning regressor setting: lowest validation MAE, ties to the lowest trial."""
    metrics = regression_metrics(_trials(scored, prefix), ("run_name", "_trial"))
    best = F.min(F.struct("mae", "_trial", "run_name", "rmse", "r2")).alias("_w")
    return metrics.agg(best).select("_w.run_name", "_w.mae", "_w.rmse", "_w.r2")


LOWER_IS_BETTER = ("mae", "rmse")
IMPROVEMENT_METRICS = ("f1", "roc_auc", "recall", "mae", "rmse", "r2")


def metric_improvement(scored: DataFrame, candidate_threshold: float,
                       baseline_run: str = "production", candidate_run: str = "candidate",
                       settings: StudySettings = StudySettings()) -> DataFrame:
    """Percent gain of the candidate over the baseline on the test rows.

    Positive always means better: the sign flips for MAE and RMSE.  Null when
    the baseline value is 0.
    """
    test = scored.filter(F.col("split") == "test")
    base = test.filter(F.col("run_name") == baseline_run)
    cand = test.filter(F.col("run_name") == candidate_run)
    cls = (classification_metrics(base, settings.production_threshold)
           .unionByName(classification_metrics(cand, candidate_threshold)))
    wide = (cls.select("run_name", "f1", "recall")
            .join(roc_auc(test.filter(F.col("run_name").isin(baseline_run, candidate_run))),
                  "run_name", "full")
            .join(regression_metrics(test.filter(F.col("run_name").isin(baseline_run, candidate_run)))
                  .drop("rows"), "run_name", "full"))
    long = wide.select("run_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in IMPROVEMENT_METRICS])).alias("m")).select("run_name", "m.metric", "m.value")
    paired = long.groupBy("metric").agg(
        F.max(F.when(F.col("run_name") == baseline_run, F.col("value"))).alias("baseline"),
        F.max(F.when(F.col("run_name") == candidate_run, F.col("value"))).alias("candidate"))
    diff = (F.when(F.col("metric").isin(*LOWER_IS_BETTER), F.col("baseline") - F.col("candidate"))
             .otherwise(F.col("candidate") - F.col("baseline")))
    gain = F.when(F.col("baseline") != 0, F.lit(100.0) * diff / F.abs(F.col("baseline")))
    return paired.select("metric", "baseline", "candidate", gain.alias("gain_pct"))


def promotion_gates(improvement: DataFrame, settings: StudySettings = StudySettings()) -> DataFrame:
    """Separate promotion verdicts for the classifier and the regressor."""
    def pick(metric: str, side: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(side)))

    wide = improvement.agg(*[pick(m, s).alias(f"{s}_{m}") for m in IMPROVEMENT_METRICS
                             for s in ("baseline", "candidate")])
    c, b = (lambda m: F.col(f"candidate_{m}")), (lambda m: F.col(f"baseline_{m}"))
    classifier = ((c("roc_auc") >= b("roc_auc")) & (c("f1") > b("f1"))
                  & (c("recall") >= F.lit(settings.recall_floor)))
    regressor = (c("mae") < b("mae")) & (c("rmse") < b("rmse")) & (c("r2") > b("r2"))
    return wide.select(F.coalesce(classifier, F.lit(False)).alias("classifier_promotable"),
                       F.coalesce(regressor, F.lit(False)).alias("regressor_promotable"),
                       F.lit(False).alias("replaced"))

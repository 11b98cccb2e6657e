"""Metric arithmetic on hand-made scores and on published confusion counts."""

from __future__ import annotations

import pytest
from delaycast.operators import metrics as M

SCHEMA = "run_name string, split string, delayed int, delay_probability double, delay_days double, predicted_delay_days double"


def scored(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_auc_and_average_precision_of_the_small_case(spark):
    df = scored(spark, [("r", "test", y, s, 0.0, None) for y, s in [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]])
    assert M.roc_auc(df).first().roc_auc == pytest.approx(0.75)
    assert M.average_precision(df).first().pr_auc == pytest.approx(0.833333, abs=1e-6)


def test_auc_counts_ties_as_half_and_matches_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    rows = [("r", "test", rnd.randint(0, 1), round(rnd.random(), 1), 0.0, None) for _ in range(200)]
    pos = [s for _, _, y, s, _, _ in rows if y == 1]
    neg = [s for _, _, y, s, _, _ in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert M.roc_auc(scored(spark, rows)).first().roc_auc == pytest.approx(brute / (len(pos) * len(neg)))


def test_published_confusion_counts(spark):
    rows = ([("p", "test", 0, 0.1, 0.0, None)] * 1467 + [("p", "test", 0, 0.9, 0.0, None)] * 361
            + [("p", "test", 1, 0.1, 0.0, None)] * 47 + [("p", "test", 1, 0.9, 0.0, None)] * 190)
    r = M.classification_metrics(scored(spark, rows)).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (1467, 361, 47, 190)
    assert (round(r.accuracy, 6), round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == (
        0.802421, 0.344828, 0.801688, 0.482234)


def test_regression_metrics_and_constant_labels(spark):
    rows = [("r", "test", 0, None, y, f) for y, f in [(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)]]
    r = M.regression_metrics(scored(spark, rows)).first()
    assert r.mae == pytest.approx(1.0) and r.rmse == pytest.approx((5 / 3) ** 0.5)
    assert r.r2 == pytest.approx(1 - (5 / 3) / (2 / 3))
    const = [("c", "test", 0, None, 4.0, 4.0), ("c", "test", 0, None, 4.0, 4.0),
             ("d", "test", 0, None, 4.0, 5.0)]
    got = {r.run_name: r.r2 for r in M.regression_metrics(scored(spark, const)).collect()}
    assert got == {"c": 1.0, "d": 0.0}


def test_threshold_sweep_matches_direct_counts(spark):
    import random

    rnd = random.Random(3)
    rows = [("r", "validation", rnd.randint(0, 1), round(rnd.random(), 3), 0.0, None) for _ in range(500)]
    df = scored(spark, rows)
    sweep = {round(r.threshold, 2): (r.tp, r.fp) for r in M.threshold_sweep(df).collect()}
    assert len(sweep) == 66
    for t in (0.15, 0.29, 0.5, 0.8):
        direct = M.classification_metrics(df, t).first()
        assert sweep[t] == (direct.tp, direct.fp)


def test_choose_threshold_needs_the_recall_floor(spark):
    rows = [("weak", "validation", 1, 0.01, 0.0, None)] * 5 + [("weak", "validation", 0, 0.9, 0.0, None)] * 5
    assert M.choose_threshold(scored(spark, rows)).count() == 0


def test_trial_selection_and_gates(spark):
    rows = []
    # share of positives each made-up trial scores too low: trial 2 misses none
    misses = {1: 0.3, 2: 0.0, 3: 0.2}
    for trial, miss in misses.items():
        for i in range(100):
            y = i % 2
            low = y == 1 and (i // 2) < miss * 50
            p = 0.1 if (y == 0 or low) else 0.7
            rows.append((f"classifier_trial_{trial}", "validation", y, p, 0.0, None))
            rows.append((f"regressor_trial_{trial}", "validation", y, None, float(i), float(i) + trial))
    won = M.select_classifier_trial(scored(spark, rows)).first()
    assert won.run_name == "classifier_trial_2" and won.f1 == 1.0
    assert M.select_regressor_trial(scored(spark, rows)).first().run_name == "regressor_trial_1"
    tied = [r for r in rows if r[0] == "classifier_trial_2"]
    tied += [("classifier_trial_4",) + r[1:] for r in tied]
    assert M.select_classifier_trial(scored(spark, tied)).first().run_name == "classifier_trial_2"
    improvement = spark.createDataFrame(
        [("f1", 0.4822, 0.5023, None), ("roc_auc", 0.8831, 0.8787, None), ("recall", 0.8017, 0.7046, None),
         ("mae", 9.8415, 9.8006, None), ("rmse", 19.4626, 19.3445, None), ("r2", 0.4282, 0.4351, None)],
        "metric string, baseline double, candidate double, gain_pct double")
    gates = M.promotion_gates(improvement).first()
    assert (gates.classifier_promotable, gates.regressor_promotable, gates.replaced) == (False, True, False)


def test_percent_gain_sign_follows_direction(spark):
    rows = ([("production", "test", y, p, d, d + 2.0) for y, p, d in [(1, 0.9, 1.0), (0, 0.2, 2.0), (1, 0.4, 3.0)]]
            + [("candidate", "test", y, p, d, d + 1.0) for y, p, d in [(1, 0.9, 1.0), (0, 0.2, 2.0), (1, 0.6, 3.0)]])
    got = {r.metric: r for r in M.metric_improvement(scored(spark, rows), 0.5).collect()}
    assert got["mae"].gain_pct == pytest.approx(50.0)
    assert got["recall"].gain_pct == pytest.approx(100.0)
    assert set(got) == {"f1", "roc_auc", "recall", "mae", "rmse", "r2"}


def test_roc_auc_of_more_pairs_than_a_long_can_count(spark, monkeypatch):
    # Running sums as they would come from four billion rows of each label.
    sums = spark.createDataFrame([("r", 0.9, 3_000_000_000, 1_000_000_000, 1_000_000_000),
                                  ("r", 0.1, 1_000_000_000, 3_000_000_000, 4_000_000_000)],
                                 "run_name string, score double, pos long, neg long, cum_neg long")
    monkeypatch.setattr(M, "_descending_sums", lambda scored, group: sums)
    assert abs(M.roc_auc(None).first().roc_auc - 0.75) < 1e-12

"""Calibrated risk and feature drift against plain versions on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from delaycast.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from delaycast.operators.calibration import calibrate_risk
from delaycast.operators.drift import feature_drift
from delaycast.operators.metrics import choose_threshold, classification_metrics

SCORED = "run_name string, delay_probability double, delayed int"


def best_rising_fit(cells):
    """The rising least-squares fit of (late, rows) cells, from all averages over runs of cells."""
    mean = lambda a, b: sum(late for late, _ in cells[a:b + 1]) / sum(rows for _, rows in cells[a:b + 1])
    return [max(min(mean(a, b) for b in range(i, len(cells))) for a in range(i + 1)) for i in range(len(cells))]


def test_calibration_of_a_small_case(spark):
    rows = [("r", 0.1, 0), ("r", 0.2, 1), ("r", 0.3, 0), ("r", 0.4, 1), ("r", None, 1), ("r", float("nan"), 1)]
    found = calibrate_risk(spark.createDataFrame(rows, SCORED)).orderBy("delay_probability").collect()
    assert [row.calibrated_probability for row in found] == [0, 0.5, 0.5, 1]
    assert [row.risk_level for row in found] == ["LOW", "LOW", "LOW", "MEDIUM"]
    assert [row.calibrated_risk_level for row in found] == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_calibration_equals_brute_force_over_many_ranges(spark):
    rng, rows = random.Random(4), []
    for run, count in (("a", 400), ("b", 60), ("only", 1)):
        for _ in range(count):
            score = round(rng.random(), 2)
            rows.append((run, score, int(rng.random() < score ** 2)))
    found = calibrate_risk(spark.createDataFrame(rows, SCORED)).collect()
    for run in ("a", "b", "only"):
        scores = sorted({score for name, score, _ in rows if name == run})
        labels = [[late for name, other, late in rows if (name, other) == (run, score)] for score in scores]
        own = {row.delay_probability: row for row in found if row.run_name == run}
        assert sorted(own) == scores
        assert [own[score].calibrated_probability for score in scores] == pytest.approx(best_rising_fit([(sum(x), len(x)) for x in labels]))
        assert [(own[score].late_rows, own[score].row_count) for score in scores] == [(sum(x), len(x)) for x in labels]


def test_nan_scores_count_as_late_in_the_sweep_too(spark):
    rows = spark.createDataFrame([("r", float("nan"), 1), ("r", 0.9, 1), ("r", 0.1, 0), ("r", float("nan"), 0)], SCORED)
    best = choose_threshold(rows).first()
    direct = classification_metrics(rows, best.threshold).first()
    assert (best.precision, best.recall, best.f1) == (direct.precision, direct.recall, direct.f1) == (2 / 3, 1.0, 0.8)


def features(spark, rows):
    """Model features where only country and weight vary."""
    table = spark.createDataFrame(rows, "country string, weight double")
    return table.select("*", *[F.lit("x").alias(name) for name in CATEGORICAL_FEATURES if name != "country"],
                        *[F.lit(None).cast("double").alias(name) for name in NUMERIC_FEATURES if name != "weight"])


def test_feature_drift_of_a_small_case(spark):
    past = features(spark, [("Unknown", 1.0), ("a", 2.0), ("a", 2.0), ("b", None)])
    new = features(spark, [("a", 2.0), ("A", 3.0), ("c", 0.0), ("c", 2.0)])
    found = {row.feature: tuple(row)[1:] for row in feature_drift(past, new).collect()}
    assert len(found) == 19
    assert found["country"] == (4, 4, 0.75, 0.75)
    # cumulative shares at 0, 1, 2, 3: 0, 1/3, 1, 1 against 1/4, 1/4, 3/4, 1
    assert found["weight"] == (3, 4, 0.25, 0.5)
    assert found["vendor"] == (4, 4, 0, 0)
    assert found["scheduled_year"] == (0, 0, None, None)
    swapped = {row.feature: row.drift for row in feature_drift(new, past).collect()}
    assert swapped == {name: values[2] for name, values in found.items()}

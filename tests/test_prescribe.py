"""Ranking rules on hand-made forecasts, including boundary and tie cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaycast.functions.business import risk_level, shipment_cost
from delaycast.operators import prescribe as ops

SCHEMA = ("k int, predicted_delay_days double, delay_probability double, shipment_cost double, "
          "available_budget double, minimum_inventory double")

# (delay, probability, shipment cost, budget, buffer) -> order with scores; brackets = infeasible
CASES = [
    (1, 14.0, 0.87, 15000.0, 20000.0, 0.0, [("A", 0.380513, True), ("B", 0.633750, True), ("C", 0.667500, True)]),
    (2, 14.0, 0.87, 15000.0, 10000.0, 0.0, [("C", 0.667500, True), ("A", 0.380513, False), ("B", 0.633750, False)]),
    (3, 14.0, 0.87, 1000.0, 20000.0, 0.0, [("B", 0.355750, True), ("A", 0.407786, True), ("C", 0.667500, True)]),
    (4, 14.0, 0.87, 15000.0, 20000.0, 14.0, [("C", 0.217500, True), ("A", 0.316227, True), ("B", 0.408750, True)]),
    (5, -3.0, 0.10, 15000.0, 20000.0, 0.0, [("C", 0.025000, True), ("A", 0.406299, True), ("B", 0.762500, True)]),
    (6, 14.0, 0.87, 15000.0, 15000.0, 0.0, [("A", 0.380513, True), ("C", 0.667500, True), ("B", 0.633750, False)]),
    (7, 5.0, 0.0, 0.0, 0.0, 7.0, [("B", 0.0, True), ("C", 0.0, True), ("A", 0.3, False)]),
    # 1.10 x 100 is above 110 in binary floating point, so B is not affordable.
    (8, 14.0, 0.87, 100.0, 110.0, 0.0, [("C", 0.667500, True), ("B", 0.335950, False), ("A", 0.407786, False)]),
]


@pytest.fixture(scope="module")
def ranked(spark):
    df = spark.createDataFrame([c[:6] for c in CASES], SCHEMA)
    rows = ops.action_rows(df, ["k"]).collect()
    out: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.k, r.rank)):
        out.setdefault(r.k, []).append(r)
    return out


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_order_scores_and_feasibility(ranked, case):
    got = [(r.option, round(r.objective_score, 6), r.feasible) for r in ranked[case[0]]]
    assert got == case[6]


def test_labels_and_costs(ranked):
    first = ranked[1]
    assert [r.recommendation_label for r in first] == ["RECOMMENDED", "SECOND-BEST", "THIRD-BEST"]
    assert {r.option: r.cost for r in first} == {"A": 15000.0, "B": 16500.0, "C": 0.0}
    assert all(r.rank == i + 1 for i, r in enumerate(first))


def test_rank_one_is_feasible_and_is_the_best_action(spark, ranked):
    df = spark.createDataFrame([c[:6] for c in CASES], SCHEMA)
    best = {r.k: r.option for r in ops.best_action(df, ["k"]).collect()}
    for k, rows in ranked.items():
        assert rows[0].feasible
        assert best[k] == rows[0].option


def test_larger_budget_never_worsens_the_best_score(spark):
    rows = [(i, 14.0, 0.87, 15000.0, float(b), 0.0) for i, b in enumerate(range(0, 40000, 2500))]
    best = ops.best_action(spark.createDataFrame(rows, SCHEMA), ["k"]).orderBy("k").collect()
    scores = [r.objective_score for r in best]
    assert all(later <= earlier + 1e-12 for earlier, later in zip(scores, scores[1:]))


def test_audit_finds_nothing_on_a_correct_ranking_and_flags_a_broken_one(spark):
    df = spark.createDataFrame([c[:6] for c in CASES], SCHEMA)
    ranked = ops.action_rows(df, ["k", "available_budget"])
    assert ops.audit_prescriptions(ranked, "k").count() == 0
    broken = ranked.withColumn("feasible", F.lit(True)).withColumn(
        "rank", F.when(F.col("option") == "B", 1).otherwise(F.col("rank")))
    found = {(r.k, r.violation) for r in ops.audit_prescriptions(broken, "k").collect()}
    assert (2, "feasible_over_budget") in found
    with pytest.raises(AssertionError):
        ops.audit_prescriptions(broken, "k", strict=True)


def test_reject_reasons_in_order(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 14.0, 0.5, 100.0, 200.0, None, True, None),
        (2, 14.0, 0.5, 100.0, 200.0, None, False, "unknown_request"),
        (3, nan, nan, 100.0, 200.0, None, True, "predicted_delay_days"),
        (4, 1.0, None, 100.0, 200.0, None, True, "delay_probability"),
        (5, 1.0, 0.5, inf, 200.0, None, True, "shipment_cost"),
        (6, 1.0, 0.5, 100.0, -inf, None, True, "available_budget"),
        (7, 1.0, 0.5, 100.0, 200.0, nan, True, "minimum_inventory"),
        (8, 1.0, 1.02, 100.0, 200.0, None, True, "probability_range"),
        (9, 1.0, 0.5, 100.0, -1.0, None, True, "negative_input"),
        (10, 1.0, 0.5, 100.0, 200.0, -2.0, True, "negative_input"),
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", found boolean, expected string")
    got = ops.with_reject_reason(df, known_col="found").select("reject_reason", "expected").collect()
    assert all(r.reject_reason == r.expected for r in got)


def test_shipment_cost_and_risk_bands(spark):
    nan = float("nan")
    rows = [(100.0, 20.0, 120.0), (100.0, None, 100.0), (100.0, -5.0, 100.0), (100.0, nan, 100.0),
            (None, 20.0, None), (nan, 20.0, None)]
    df = spark.createDataFrame(rows, "line_item_value double, freight_cost double, want double")
    got = df.select(shipment_cost().alias("c"), "want").collect()
    assert all(r.c == r.want for r in got)
    bands = spark.createDataFrame([(0.3999,), (0.40,), (0.70,), (1.02,), (None,), (nan,)], "delay_probability double")
    assert [r.b for r in bands.select(risk_level().alias("b")).collect()] == [
        "LOW", "MEDIUM", "HIGH", "HIGH", None, None]

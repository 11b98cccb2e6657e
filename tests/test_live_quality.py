"""Recommendations, explanations and vendor records on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from delaycast.operators import prepare, prescribe
from delaycast.plans import evaluation
from delaycast.schemas import DECISION_REQUESTS, FORECAST_LOG, MODEL_VERSIONS, OUTCOME_REPORTS, SHIPMENT_REQUESTS

from .test_ledger import T0, decision, outcome, shipment


def forecast(forecast_id, request_id, minutes, version="v1", p=0.9, days=10.0):
    return dict(forecast_id=forecast_id, request_id=request_id, model_version=version, delay_probability=p,
                predicted_delay_days=days, scored_at=T0 + dt.timedelta(minutes=minutes))


@pytest.fixture()
def closed_loop(spark, tmp_path):
    ships = [shipment(1, "S-1"), shipment(2, "S-2", minutes=1), shipment(3, "S-3", minutes=2)]
    forecasts = [forecast(1, 1, -3000), forecast(2, 1, 10, "v2"), forecast(3, 1, 11, "late"),
                 forecast(4, 2, -1500), forecast(5, 2, 5, p=float("nan")), forecast(4, 2, -1500), forecast(6, 3, 60)]
    decisions = [decision(10, "S-1"), decision(20, "S-2", option="C"), decision(30, "S-3")]
    outcomes = [outcome(100, 10, 15000.0, 4.0), outcome(101, 10, 99000.0, 13.0, day=2), outcome(200, 20, 1.0, -1.0)]
    for name, rows, schema in (("shipment_requests", ships, SHIPMENT_REQUESTS), ("forecast_log", forecasts, FORECAST_LOG),
                               ("decision_requests", decisions, DECISION_REQUESTS),
                               ("outcome_reports", outcomes, OUTCOME_REPORTS), ("model_versions", [], MODEL_VERSIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_decisions_that_follow_the_recommendation(spark, closed_loop):
    # decision 30 was taken before its shipment had a forecast
    rows = [tuple(r) for r in evaluation.prescription_outcome_summary(spark, closed_loop).collect()]
    assert rows == [("A", 2, 1, 0.5, 1, 1.0)]


def test_live_accuracy_uses_the_forecast_known_at_the_decision(spark, closed_loop):
    rows = {r.model_version: r for r in evaluation.live_forecast_accuracy(spark, closed_loop).collect()}
    assert set(rows) == {"v1", "v2"}
    assert (rows["v2"].evaluated, rows["v2"].live_mae, rows["v2"].live_bias) == (1, 3.0, 3.0)
    assert (rows["v1"].live_mae, rows["v1"].live_bias, rows["v1"].live_roc_auc) == (11.0, -11.0, None)
    assert rows["v1"].holdout_mae is None and rows["v1"].mae_change_pct is None


def test_an_unaffordable_action_names_its_shortfall_first(spark):
    actions = spark.createDataFrame([("A", False, 1234.125), ("C", True, 0.0)],
                                    "option string, feasible boolean, shortfall double")
    a, c = prescribe.explained(actions).orderBy("option").collect()
    assert a.reason == ("Infeasible: cost exceeds the available budget by $1,234.12. "
                        "Air freight sharply reduces transit time and delay risk.")
    assert c.reason == "Accept the model-predicted delay without mitigation spending."
    assert c.tradeoff == "No added cost, but the full predicted delay and risk remain."


def test_vendor_record_has_exact_quantiles(spark):
    rows = spark.createDataFrame([("X", 0, 0, 5.0), ("X", 10, 1, None), ("Y", 3, 1, 2.5)],
                                 "vendor string, delay_days int, delayed int, line_item_value double")
    x, y = [tuple(r) for r in prepare.vendor_scorecard(rows).orderBy("vendor").collect()]
    assert x == ("X", 2, 1, 0.5, 5.0, 5.0, 9.0, 0.0)
    assert y == ("Y", 1, 1, 1.0, 3.0, 3.0, 3.0, 2.5)

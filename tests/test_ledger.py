"""Ledger rules and KPIs on hand-made messages: the closed loop, triggers, replays."""

from __future__ import annotations

import datetime as dt

import pytest
from delaycast.operators import ledger as ops
from delaycast.plans import ledger
from delaycast.schemas import DECISION_REQUESTS, MODEL_VERSIONS, OUTCOME_REPORTS, SHIPMENT_REQUESTS
from delaycast.sources.ledger_store import LedgerStore

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def shipment(request_id, shipment_id, minutes=0, **over):
    # made-up shipment request for the tests
    row = dict(request_id=request_id, shipment_id=shipment_id, country="Nigeria", managed_by="PMO - US",
               fulfill_via="Direct Drop", vendor_inco_term="EXW", shipment_mode="Air", product_group="ARV",
               sub_classification="Pediatric", vendor="Test Vendor", brand="Generic",
               dosage_form="Oral solution", manufacturing_site="Site", first_line_designation="Yes",
               line_item_quantity=1000.0, line_item_value=15000.0, weight=500.0, freight_cost=1200.0,
               scheduled_delivery_date="2026-09-01", available_budget=20000.0, minimum_inventory=None,
               received_at=T0 + dt.timedelta(minutes=minutes))
    row.update(over)
    return row


def decision(decision_id, shipment_id, option="A", cost=15000.0, budget=20000.0, p=0.87, days=14.0, minutes=10):
    return dict(decision_id=decision_id, shipment_id=shipment_id, selected_option=option,
                option_title="Air Freight", predicted_delay_probability=p, predicted_delay_days=days,
                predicted_cost=cost, available_budget=budget,
                submitted_at=T0 + dt.timedelta(minutes=minutes))


def outcome(outcome_id, decision_id, cost, days, day=1):
    return dict(outcome_id=outcome_id, decision_id=decision_id, actual_cost=cost, actual_delay_days=days,
                evaluated_at=T0 + dt.timedelta(days=day), received_at=T0 + dt.timedelta(days=day, hours=1))


def frames(spark, ships, decs, outs):
    return (spark.createDataFrame(ships, SHIPMENT_REQUESTS), spark.createDataFrame(decs, DECISION_REQUESTS),
            spark.createDataFrame(outs, OUTCOME_REPORTS))


def test_duplicates_and_option_rules(spark, scratch):
    ships = [shipment(1, "S-1", minutes=5), shipment(2, "S-1", minutes=1), shipment(3, "", minutes=0),
             shipment(4, "S-2", line_item_quantity=float("nan"))]
    decs = [decision(10, "S-1", option="a"), decision(11, "S-1", option="D", cost=99999.0),
            decision(12, "s-1"), decision(10, "S-1", option="a")]
    s, d, o = frames(spark, ships, decs, [])
    store = LedgerStore(spark, scratch, fresh=True)
    result = ledger.load_batch(store, s, d, o)
    ship = {r.request_id: r.reject_reason for r in result.shipments.collect()}
    assert ship == {1: "duplicate_shipment_id", 2: None, 3: "shipment_id", 4: "line_item_quantity"}
    dec = {r.decision_id: (r.selected_option, r.reject_reason) for r in result.decisions.collect()}
    assert dec == {10: ("A", None), 11: ("D", "option"), 12: ("A", "unknown_shipment")}


def test_replayed_batch_adds_nothing_and_orphans_wait_for_parents(spark, scratch):
    store = LedgerStore(spark, scratch, fresh=True)
    # the decision and its outcome arrive one batch before their shipment
    ledger.load_batch(store, *frames(spark, [], [decision(10, "S-1")], [outcome(100, 10, 1.0, 1.0)]))
    assert store.read("decisions").count() == 0
    batch = frames(spark, [shipment(1, "S-1")], [], [])
    ledger.load_batch(store, *batch)
    ledger.load_batch(store, *batch)
    counts = {r.table_name: r.row_count for r in store.counts().collect()}
    assert counts == {"shipments": 1, "decisions": 1, "outcomes": 1, "model_feedback": 1}


def test_reset_empties_children_first_and_keeps_schemas(spark, scratch):
    store = LedgerStore(spark, scratch, fresh=True)
    ledger.load_batch(store, *frames(spark, [shipment(1, "S-1")], [decision(10, "S-1")],
                                     [outcome(100, 10, 1.0, 1.0)]))
    report = {r.table_name: (r.rows_before, r.rows_after) for r in store.reset().collect()}
    assert report == {"shipments": (1, 0), "decisions": (1, 0), "outcomes": (1, 0), "model_feedback": (1, 0)}
    assert store.read("outcomes").columns == ["id", "decision_id", "actual_cost", "actual_delay_days",
                                              "success", "evaluated_at"]
    reopened = LedgerStore(spark, scratch)
    assert reopened.read("shipments").count() == 0


def test_a_later_batch_supersedes_feedback_of_its_decision_only(spark, scratch):
    store = LedgerStore(spark, scratch, fresh=True)
    ships = [shipment(1, "S-1"), shipment(2, "S-2", minutes=1)]
    decs = [decision(10, "S-1"), decision(20, "S-2")]
    ledger.load_batch(store, *frames(spark, ships, decs, [outcome(100, 10, 1.0, 1.0, day=1),
                                                          outcome(200, 20, 1.0, 1.0, day=1)]))
    # the second batch brings a newer outcome for decision 10 and replays the first one
    ledger.load_batch(store, *frames(spark, [], [], [outcome(101, 10, 5.0, 9.0, day=3),
                                                     outcome(100, 10, 1.0, 1.0, day=1)]))
    fb = {r.decision_id: r.id for r in store.read("model_feedback").collect()}
    assert fb == {10: 101, 20: 200}
    full = {r.decision_id: r.feedback_id for r in ledger.current_feedback(store).collect()}
    assert full == fb


def test_reject_log_keeps_one_row_for_each_rejected_record(spark, scratch):
    store = LedgerStore(spark, scratch, fresh=True)
    batch = frames(spark, [shipment(1, "")], [decision(10, "S-1"), decision(11, "S-1", option="D")],
                   [outcome(100, 10, 1.0, 1.0), outcome(101, 10, -1.0, 1.0)])

    def rejected(kind):
        return sorted((r.id, r.reject_reason) for r in ledger.rejected_records(store, kind).collect())

    for _ in range(2):  # the second load is a replay
        ledger.load_batch(store, *batch)
        assert rejected("shipments") == [(1, "shipment_id")]
        assert rejected("decisions") == [(10, "unknown_shipment"), (11, "option")]
        assert rejected("outcomes") == [(100, "unknown_decision"), (101, "cost")]
    ledger.load_batch(store, *frames(spark, [shipment(2, "S-1")], [], []))
    assert rejected("decisions") == [(11, "option")]
    assert rejected("outcomes") == [(101, "cost")]


def test_feedback_is_appended_and_an_older_outcome_changes_nothing(spark, scratch):
    store = LedgerStore(spark, scratch, fresh=True)
    ledger.load_batch(store, *frames(spark, [shipment(1, "S-1")], [decision(10, "S-1")], [outcome(101, 10, 5.0, 9.0, day=3)]))
    generation = store.tables["model_feedback"].generation()
    ledger.load_batch(store, *frames(spark, [], [], [outcome(100, 10, 1.0, 1.0, day=1)]))
    ledger.load_batch(store, *frames(spark, [], [], [outcome(102, 10, 2.0, 2.0, day=4)]))
    assert [r.id for r in store.read("model_feedback").collect()] == [102]
    assert store.tables["model_feedback"].read().count() == 2
    assert store.tables["model_feedback"].generation() == generation


def test_reports_write_no_ledger(spark, tmp_path, monkeypatch):
    for name, rows, schema in (("shipment_requests", [shipment(1, "S-1")], SHIPMENT_REQUESTS),
                               ("decision_requests", [decision(10, "S-1")], DECISION_REQUESTS),
                               ("outcome_reports", [outcome(100, 10, 15500.0, 12.0)], OUTCOME_REPORTS),
                               ("model_versions", [], MODEL_VERSIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(ledger, "new_store", lambda *_: pytest.fail("a report opened a ledger store"))
    assert ledger.kpi_summary(spark, str(tmp_path)).first().successful_decisions == 1
    assert ledger.success_rate(spark, str(tmp_path)).first().success_rate == 1.0
    assert ledger.ledger_averages(spark, str(tmp_path)).count() == 1
    assert ledger.decision_history(spark, str(tmp_path)).first().decision_id == 10


def test_ledger_joins_send_no_keys_through_the_driver(spark, capsys):
    # The limits tell Spark that the tables are small enough for a broadcast.
    shipments = spark.createDataFrame([shipment(1, "S1")], SHIPMENT_REQUESTS).limit(1)
    decisions = spark.createDataFrame([decision(1, "S1")], DECISION_REQUESTS).limit(1)
    outcomes = spark.createDataFrame([outcome(1, 1, 100.0, 2.0)], OUTCOME_REPORTS).limit(1)
    registered = ops.register_shipments(shipments)
    recorded = ops.record_decisions(decisions, registered.filter("accepted"))
    checked = ops.record_outcomes(outcomes, recorded)
    ops.evaluate_decisions(checked, recorded).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Hot keys keep exact results; snapshot tables switch generations without deleting."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from delaycast.operators import ledger as ops
from delaycast.schemas import OUTCOME_REPORTS, SHIPMENT_REQUESTS
from delaycast.sources.snapshots import SnapshotTable

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_hot_shipment_id_keeps_only_the_earliest(spark):
    # made-up requests: one shipment id carries a third of all rows
    rows = []
    for i in range(300):
        sid = "HOT" if i % 3 == 0 else f"S-{i}"
        rows.append(dict(request_id=1000 - i, shipment_id=sid, country="X", managed_by="X", fulfill_via="X",
                         vendor_inco_term="X", shipment_mode="Air", product_group="X", sub_classification="X",
                         vendor="V", brand="X", dosage_form="X", manufacturing_site="X",
                         first_line_designation="Yes", line_item_quantity=1.0, line_item_value=1.0,
                         weight=None, freight_cost=None, scheduled_delivery_date="2026-05-01",
                         available_budget=10.0, minimum_inventory=None,
                         received_at=T0 + dt.timedelta(minutes=i % 7)))
    verdicts = ops.register_shipments(spark.createDataFrame(rows, SHIPMENT_REQUESTS).repartition(5))
    hot = verdicts.filter(F.col("shipment_id") == "HOT")
    accepted = hot.filter("accepted").collect()
    hot_rows = [r for r in rows if r["shipment_id"] == "HOT"]
    earliest = min(hot_rows, key=lambda r: (r["received_at"], r["request_id"]))
    assert [r.request_id for r in accepted] == [earliest["request_id"]]
    assert hot.filter(~F.col("accepted")).count() == len(hot_rows) - 1
    assert verdicts.filter("accepted").count() == 200 + 1


def test_hot_decision_latest_outcome(spark):
    rows = [dict(outcome_id=i, decision_id=7 if i % 3 == 0 else i, actual_cost=float(i),
                 actual_delay_days=1.0, evaluated_at=T0 + dt.timedelta(hours=i % 11),
                 received_at=T0) for i in range(1, 601)]
    latest = ops.latest_per_decision(spark.createDataFrame(rows, OUTCOME_REPORTS), ["actual_cost"])
    hot = latest.filter(F.col("decision_id") == 7).first()
    candidates = [r for r in rows if r["decision_id"] == 7]
    want = max(candidates, key=lambda r: (r["evaluated_at"], r["outcome_id"]))
    assert hot.outcome_id == want["outcome_id"]
    assert latest.count() == len({r["decision_id"] for r in rows})


def test_snapshot_overwrite_adds_a_generation_and_keeps_old_files(spark, scratch):
    table = SnapshotTable(spark, scratch + "/t", spark.range(1).schema, fresh=True)
    assert table.read().count() == 0
    table.overwrite(spark.range(3))
    table.append(spark.range(10, 12))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 10, 11]
    table.overwrite(spark.range(100, 101))
    reopened = SnapshotTable(spark, scratch + "/t", spark.range(1).schema)
    assert [r.id for r in reopened.read().collect()] == [100]
    assert reopened.generation() == 2
    assert len(glob.glob(scratch + "/t/generation=000001-*")) == 1


def test_a_write_that_failed_earlier_does_not_block_the_next(spark, scratch):
    table = SnapshotTable(spark, scratch + "/t", spark.range(1).schema)
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
            F.raise_error(F.lit("made-up failure")).cast("long")).alias("id")))
    reopened = SnapshotTable(spark, scratch + "/t", spark.range(1).schema)
    assert reopened.read().count() == 3
    reopened.overwrite(spark.range(7))
    assert reopened.read().count() == 7

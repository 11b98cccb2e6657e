"""Delay alarms against a plain loop, and action effects against hand-worked values."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from delaycast.operators.alarms import STATE, score_vendors
from delaycast.operators.effects import action_effects
from delaycast.streaming import jobs

START = dt.datetime(2024, 1, 1)
OUTCOMES = "outcome_id long, decision_id long, actual_cost double, actual_delay_days double, evaluated_at timestamp, received_at timestamp"


def plain_alarms(rows):
    """(feedback_id, vendor, first received_at, alarm received_at, reports, mean error) by a loop over all rows."""
    found, scores, runs = [], {}, {}
    for feedback_id, vendor, received, error in sorted(rows, key=lambda row: (row[2], row[0])):
        runs.setdefault(vendor, []).append((received, error))
        scores[vendor] = max(0, (scores.get(vendor, 0) + error) - 3)
        if scores[vendor] > 15:
            run = runs[vendor]
            found.append((feedback_id, vendor, run[0][0], received, len(run), pytest.approx(sum(e for _, e in run) / len(run))))
            scores[vendor] = 0
        if scores[vendor] == 0:
            runs[vendor] = []
    return sorted(found, key=lambda row: row[0])


def made_up_feedback(count, seed):
    """Most rows belong to one vendor, whose score stays above zero for long; times tie."""
    rng = random.Random(seed)
    return [(i, rng.choice(["big", "big", "big", "Big", "Unknown"]), START + dt.timedelta(hours=rng.randrange(count)),
             rng.choice([2.9, 3.1, 3.3, 8.0, -0.5, 4.1])) for i in range(count)]


def test_scores_of_a_vendor_that_spans_partitions(spark):
    rows = made_up_feedback(3000, 5)
    feedback = spark.createDataFrame(rows, "feedback_id long, vendor string, received_at timestamp, delay_error double")
    scored = score_vendors(feedback, spark.createDataFrame([], STATE))
    expected = plain_alarms(rows)
    assert sorted(row.feedback_id for row in scored.where("alarm").collect()) == [row[0] for row in expected]
    assert len(expected) > 5 and scored.where("not alarm").count() == 3


@pytest.mark.parametrize("in_order", [True, False])
def test_alarms_do_not_depend_on_batches_or_a_restart(spark, scratch, in_order):
    rows = made_up_feedback(400, 11)
    vendors = sorted({row[1] for row in rows})
    executed = spark.createDataFrame([(i, 10.0, 1.0, vendor) for i, vendor in enumerate(vendors)],
                                     "decision_id long, predicted_cost double, predicted_delay_days double, vendor string")
    reports = [(i, vendors.index(vendor), 10.0, error + 1.0, received, received) for i, vendor, received, error in rows]
    if in_order:
        reports.sort(key=lambda row: (row[5], row[0]))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")

    def arrive(name, part):
        spark.createDataFrame(part, OUTCOMES).coalesce(1).write.parquet(os.path.join(inbox, name))

    arrive("1", reports[:150])
    arrive("2", reports[150:290])
    first = jobs.alarm_stream(spark, inbox + "/*", executed, out).count()
    arrive("3", reports[290:] + reports[:20])  # some reports come twice
    found = [tuple(row) for row in jobs.alarm_stream(spark, inbox + "/*", executed, out).orderBy("feedback_id").collect()]
    expected = plain_alarms([(i, vendor, received, (error + 1.0) - 1.0) for i, vendor, received, error in rows])
    assert found == expected and 0 < first < len(found)
    jobs.update_scores(spark, out, 2)  # the last batch is run again after a stop
    assert [tuple(row) for row in jobs.raised_alarms(spark, out).orderBy("feedback_id").collect()] == expected


DECISIONS = "selected_option string, predicted_delay_probability double, predicted_delay_days double, actual_delay_days double, actual_cost double"


def test_effects_compare_with_alike_decisions(spark):
    rows = [("C", 0.75, 5.2, 10.0, 0.0), ("C", 0.99, 5.9, 6.0, 100.0), ("C", 0.1, -0.5, 1.0, 7.0),
            ("A", 0.7, 5.0, 3.0, 1050.0),   # against the first two: -5 days, +1000
            ("A", 0.2, -1.0, 0.0, 10.0),    # against the third: -1 day, +3
            ("A", 0.5, 5.0, 90.0, 10.0)]    # another band, nobody alike
    found = {row.option: tuple(row)[1:] for row in action_effects(spark.createDataFrame(rows, DECISIONS)).collect()}
    assert found == {"A": (3, 2, -3.0, pytest.approx(501.5), pytest.approx(-0.5)), "B": (0, 0, None, None, None)}
    none = action_effects(spark.createDataFrame([], DECISIONS)).collect()
    assert sorted(map(tuple, none)) == [("A", 0, 0, None, None, None), ("B", 0, 0, None, None, None)]

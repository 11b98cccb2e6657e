"""Vendors' waiting times and track records against hand-worked and plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from delaycast.operators.vendors import track_record, waiting_times

HISTORY = "source_id long, vendor string, scheduled_delivery_date string, delivered_date string"


def test_waiting_times_of_a_small_case(spark):
    rows = [(1, "v", "2024-01-01", "2024-01-01"), (2, " v ", "2024-01-01", "2024-01-06"), (2, " v ", "2024-01-01", "2024-01-06"),
            (3, "v", "2024-01-03", "pending"),  # three days old at the latest delivery
            (4, "v", "2024-01-03", "31/02/2024"), (5, "v", "soon", "2024-01-02"),
            (6, None, "2024-01-04", " n/a "), (7, "", "2024-01-05", "2024-01-04")]
    found = {(row.vendor, row.delay_days): tuple(row)[2:] for row in waiting_times(spark.createDataFrame(rows, HISTORY)).collect()}
    assert found == {("v", 0): (1, 3, pytest.approx(2 / 3)), ("v", 5): (1, 1, 0.0), ("Unknown", -1): (1, 2, pytest.approx(0.5))}


def test_track_record_equals_a_self_join(spark):
    rng, start = random.Random(9), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(150):
        scheduled = start + dt.timedelta(days=rng.randrange(20), hours=rng.choice([0, 0, 0, 13]))
        rows.append((i, rng.choice("ab"), scheduled, scheduled + dt.timedelta(days=rng.randrange(-4, 9), hours=rng.choice([0, 0, 5]))))
    texts = [(i, vendor, str(scheduled), str(delivered)) for i, vendor, scheduled, delivered in rows]
    found = {row.source_id: tuple(row)[1:] for row in track_record(spark.createDataFrame(texts + texts[:9], HISTORY)).collect()}
    for i, vendor, scheduled, _ in rows:
        morning = scheduled.replace(hour=0)
        due = [(a, b) for _, other, a, b in rows if other == vendor and a <= morning - dt.timedelta(days=1)]
        late = sum((b - a).days > 0 for a, b in due)
        assert found[i] == (vendor, len(due), late, late / len(due) if due else None, sum(b >= morning for _, b in due)), i
    assert len(found) == len(rows)

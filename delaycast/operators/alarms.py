"""Alarms when a vendor's shipments start to run later than forecast.

Each vendor has a score that grows by the days by which a delivery misses its
forecast, less an allowance, and never falls below zero.  A score above the
limit raises an alarm and starts again from zero.

A score depends on the one before it, but a vendor with a large share of all
rows still spreads over many tasks: rows are range-partitioned by vendor and
time, and every partition is walked from a score of zero.  Only partitions
that turn out to continue a positive score are walked again, from that score,
until nothing changes.  Scores return to zero often, so few walks are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RetrainingPolicy
from ..session import ensure_checkpoint_dir, shuffle_partitions

# Where a vendor's score stands after one of its rows; ``at`` and ``started`` are microseconds.
STATE = "vendor string, at long, feedback_id long, score double, started long, reports long, error double"
STATE_COLUMNS = [field.split()[0] for field in STATE.split(", ")]
_ARROW = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64()]


def _walk(batches: Iterator[pa.RecordBatch], state: tuple | None, policy: RetrainingPolicy) -> Iterator[list[tuple]]:
    """For each batch of ordered rows its alarms and the last state of every vendor that ends there."""
    allowance, limit = policy.delay_error_limit, policy.delay_error_limit * policy.min_records
    for batch in batches:
        found = []
        for delay, *saved in zip(*(column.to_pylist() for column in batch.columns)):
            vendor, at, feedback_id = saved[:3]
            if state is not None and state[0] != vendor:
                found.append((False, *state))
                state = None
            if delay is None:  # a state saved earlier
                state = tuple(saved)
                continue
            score, started, reports, error = state[3:] if state else (0.0, None, 0, 0.0)
            score = max(0.0, (score + delay) - allowance)
            run = (started if reports else at, reports + 1, error + delay)
            if score > limit:
                found.append((True, vendor, at, feedback_id, score, *run))
                score = 0.0
            state = (vendor, at, feedback_id, score, *(run if score else (None, 0, 0.0)))
        yield found
    if state is not None:
        yield [(False, *state)]


def _continued_scores(ordered: DataFrame, policy: RetrainingPolicy) -> dict[int, tuple]:
    """The positive score with which a partition starts, for those that continue a vendor.

    One row for each partition reaches the driver.
    """
    starts: dict[int, tuple] = {}
    ends: dict[int, tuple] = {}
    again: set[int] | None = None
    while again is None or again:
        def last_state(batches, starts=starts, again=again):
            part = TaskContext.get().partitionId()
            if again is not None and part not in again:
                return
            first, state = None, None

            def noting_first():
                nonlocal first
                for batch in batches:
                    if first is None and batch.num_rows:
                        first = batch.column("vendor")[0].as_py()
                    yield batch

            for found in _walk(noting_first(), starts.get(part), policy):
                state = found[-1] if found else state
            if first is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([first]), *[pa.array([v], t) for v, t in zip(state[1:], _ARROW)]],
                    ["part", "first_vendor", *STATE_COLUMNS])

        for part, *rest in ordered.mapInArrow(last_state, f"part int, first_vendor string, {STATE}").collect():
            ends[part] = tuple(rest)
        parts = sorted(ends)
        found = {part: ends[before][1:] for before, part in zip(parts, parts[1:])
                 if ends[before][1] == ends[part][0] and ends[before][4] > 0}
        again = {part for part in starts.keys() | found.keys() if starts.get(part) != found.get(part)}
        starts = found
    return starts


def score_vendors(feedback: DataFrame, states: DataFrame, policy: RetrainingPolicy = RetrainingPolicy()) -> DataFrame:
    """Alarms (``alarm`` true) and the last state of every vendor (``alarm`` false).

    ``feedback`` has feedback_id, vendor, received_at and a finite delay_error,
    one row for each feedback_id.  ``states`` holds at most one earlier state
    for each vendor; it must come before all of that vendor's feedback.  Rows
    count in the order of received_at, then feedback_id.
    """
    spark = feedback.sparkSession
    ensure_checkpoint_dir(spark)
    rows = feedback.select("delay_error", "vendor", F.unix_micros("received_at").alias("at"), "feedback_id",
                           *[F.lit(None).cast(kind).alias(name) for name, kind in
                             (("score", "double"), ("started", "long"), ("reports", "long"), ("error", "double"))])
    saved = states.select(F.lit(None).cast("double").alias("delay_error"), *STATE_COLUMNS)
    order = ["vendor", "at", "feedback_id"]
    # The checkpoint pins which rows share a partition, in their order.
    ordered = rows.union(saved).repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order).checkpoint()
    starts = _continued_scores(ordered, policy)

    def results(batches):
        for found in _walk(batches, starts.get(TaskContext.get().partitionId()), policy):
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), [pa.bool_(), *_ARROW])],
                                                 ["alarm", *STATE_COLUMNS])

    scored = ordered.mapInArrow(results, f"alarm boolean, {STATE}")
    # A vendor that spans partitions has a state at the end of each; the latest is its own.
    rest = [name for name in STATE_COLUMNS if name not in order]
    latest = scored.where("not alarm").groupBy("vendor").agg(F.max(F.struct("at", "feedback_id", *rest)).alias("last"))
    return scored.where("alarm").union(latest.select(F.lit(False), *["vendor" if name == "vendor" else f"last.{name}" for name in STATE_COLUMNS]))

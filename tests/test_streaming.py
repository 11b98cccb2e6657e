"""Streams over several files equal the batch result, also across a restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from delaycast.sources import tables
from delaycast.streaming import jobs

from .compare import normalized


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in arrival order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_feedback_stream_equals_batch_and_survives_restart(spark, sf001, scratch):
    outcomes = tables.outcome_reports(spark, sf001)
    executed = jobs.executed_snapshot(spark, sf001)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    staged = split_into_files(outcomes, os.path.join(scratch, "staged"), 3, "received_at")
    out = os.path.join(scratch, "out")
    # first run sees two files; the restart sees the third as well
    for p in staged[:2]:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))
    first = jobs.feedback_stream(spark, inbox + "/*", executed, out).count()
    os.rename(staged[2], os.path.join(inbox, os.path.basename(staged[2])))
    streamed = jobs.feedback_stream(spark, inbox + "/*", executed, out)
    batch = jobs.feedback_from_outcomes(outcomes, executed)
    assert 0 < first < streamed.count()
    assert normalized(streamed.collect()) == normalized(batch.select(*streamed.columns).collect())


def test_monitor_totals_do_not_depend_on_batches(spark, sf001, scratch):
    outcomes = tables.outcome_reports(spark, sf001)
    executed = jobs.executed_snapshot(spark, sf001)
    versions = tables.model_versions(spark, sf001)
    folder = os.path.join(scratch, "inbox")
    split_into_files(outcomes, folder, 4, "received_at")
    status = jobs.monitor_stream(spark, folder + "/*", executed, versions, os.path.join(scratch, "m")).first()
    batch = jobs.feedback_from_outcomes(outcomes, executed).agg(
        F.count("*").alias("n"), F.avg(F.abs("cost_error")).alias("c"), F.avg(F.abs("delay_error")).alias("d")).first()
    assert status.feedback_records == batch.n
    assert abs(status.mean_cost_error - batch.c) < 1e-6 and abs(status.mean_delay_error - batch.d) < 1e-9


def test_prescribe_stream_ignores_replayed_forecasts(spark, sf001, scratch):
    forecasts = tables.forecast_log(spark, sf001)
    folder = os.path.join(scratch, "inbox")
    split_into_files(forecasts, folder, 3, "scored_at")
    # a replay of the first part arrives again later
    forecasts.limit(50).coalesce(1).write.parquet(os.path.join(folder, "part-999"))
    out = jobs.prescribe_stream(spark, folder + "/*", tables.shipment_requests(spark, sf001),
                                os.path.join(scratch, "out"))
    assert out.count() == out.select("forecast_id", "option").distinct().count()


def test_monitor_restart_continues_the_same_totals(spark, sf001, scratch):
    outcomes = tables.outcome_reports(spark, sf001)
    executed = jobs.executed_snapshot(spark, sf001)
    versions = tables.model_versions(spark, sf001)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    staged = split_into_files(outcomes, os.path.join(scratch, "staged"), 2, "received_at")
    out = os.path.join(scratch, "m")
    os.rename(staged[0], os.path.join(inbox, "part-001"))
    first = jobs.monitor_stream(spark, inbox + "/*", executed, versions, out).first()
    os.rename(staged[1], os.path.join(inbox, "part-002"))
    second = jobs.monitor_stream(spark, inbox + "/*", executed, versions, out).first()
    batch = jobs.feedback_from_outcomes(outcomes, executed).count()
    assert 0 < first.feedback_records < second.feedback_records == batch


def test_a_backlog_of_small_files_takes_one_batch(spark, sf0001, scratch):
    for name, files in (("outcome_reports", 6), ("shipment_requests", 1), ("decision_requests", 1)):
        tables.read_table(spark, sf0001, name).repartition(files).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    out = os.path.join(scratch, "out")
    streamed = jobs.stream_feedback(spark, scratch, out)
    assert streamed.count() == jobs.stream_feedback(spark, sf0001).count() > 0
    assert [name for name in os.listdir(f"{out}/_checkpoints/feedback/commits") if name.isdigit()] == ["0"]

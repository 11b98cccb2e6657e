"""Retraining: the trigger's gate, a completed run, and a run whose metrics are not finite."""

from __future__ import annotations

import dataclasses

import pytest

from delaycast.config import DEFAULT, TreeSettings
from delaycast.plans import history
from delaycast.plans import models as model_jobs
from delaycast.schemas import TRAINING_TABLE


FAST = dataclasses.replace(DEFAULT, trees=TreeSettings(n_trees=2, max_depth=2))


def rows_of_history(spark):
    """Two equal prepared rows."""
    values = {"source_id": 7, "delay_days": 4, "delayed": 1}
    return spark.createDataFrame([tuple(values.get(name) for name in TRAINING_TABLE.fieldNames())] * 2, TRAINING_TABLE)


@pytest.fixture()
def published(spark, sf0001):
    """A published version, after which nothing may be fitted."""
    return model_jobs.baseline(spark, sf0001, FAST).version


def test_scoring_jobs_use_the_published_version(spark, sf0001, published, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a scoring job fitted a model")

    monkeypatch.setattr(model_jobs.ops, "fit_models", refuse)
    probability = {row.request_id: row.delay_probability for row in model_jobs.predict_delay_probability(spark, sf0001, FAST).collect()}
    days = {row.request_id: row.predicted_delay_days for row in model_jobs.predict_delay_days(spark, sf0001, FAST).collect()}
    ranked = model_jobs.prescribe_shipments(spark, sf0001, settings=FAST).collect()
    assert ranked and all((row.delay_probability, row.predicted_delay_days) == (probability[row.request_id], days[row.request_id]) for row in ranked)
    assert {row.rank for row in ranked} == {1, 2, 3} and all(row.feasible for row in ranked if row["rank"] == 1)
    same = model_jobs.model_roundtrip(spark, sf0001, FAST).where("probability_before = probability_after and days_before = days_after")
    assert same.count() == len(days)
    assert model_jobs.current_models(spark, sf0001, FAST)[0] == published


def test_the_training_table_is_replaced_not_added_to(spark, sf0001):
    first = history.training_table_roundtrip(spark, sf0001).count()
    assert history.training_table_roundtrip(spark, sf0001).count() == first
    assert history.prepare_training_table(spark, sf0001).count() == first
    assert history.training_store(spark, sf0001).read().count() == first

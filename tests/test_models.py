"""Boosted-tree models on the sf0.01 history with a small tree count."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from delaycast.config import DEFAULT, TreeSettings
from delaycast.operators.metrics import regression_metrics
from delaycast.plans import models as jobs

FAST = dataclasses.replace(DEFAULT, trees=TreeSettings(n_trees=15))


def test_regressor_explains_some_of_the_delay(spark, sf001):
    """With all its trees and the shipped leaf size, on rows that it has not seen."""
    scored = jobs.train_delay_regressor(spark, sf001).withColumn("run_name", F.lit("holdout"))
    assert regression_metrics(scored).first().r2 > 0

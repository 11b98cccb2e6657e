"""Shared budgets: never exceeded, within one step of the best split, and used up."""

from __future__ import annotations

import itertools
import random

import pytest

from delaycast.operators.budget import allocate
from delaycast.plans import prescription

OPTIONS = "id long, pool int, options array<struct<cost:double,objective_score:double,option:string>>"


def allocated(spark, shipments, money):
    rows = spark.createDataFrame([(i, pool, options) for i, pool, options in shipments], OPTIONS)
    pools = spark.createDataFrame(list(money.items()), "pool int, money double")
    return {row.id: row for row in allocate(rows, pools, 3).collect()}


def test_allocation_against_all_combinations(spark):
    rng, shipments = random.Random(2), []
    money = {pool: rng.uniform(0, 30) for pool in range(12)}
    for i in range(72):
        options = [(0.0, round(rng.uniform(0.3, 0.9), 1), "C"), *[(float(rng.randrange(12)), round(rng.random(), 1), name) for name in "AB"]]
        shipments.append((i, i % 12, options))
    found = allocated(spark, shipments, money)
    for pool, limit in money.items():
        own = [(i, options) for i, other, options in shipments if other == pool]
        spent = sum(found[i].cost for i, _ in own)
        score = sum(found[i].objective_score for i, _ in own)
        assert spent <= limit
        best = min(sum(option[1] for option in choice) for choice in itertools.product(*[options for _, options in own])
                   if sum(option[0] for option in choice) <= limit)
        assert best - 1e-9 <= score <= best + 1
        for i, options in own:
            assert (found[i].cost, found[i].objective_score, found[i].option) in options
            assert not any(other < found[i].objective_score and spent - found[i].cost + cost <= limit for cost, other, _ in options)


def test_pools_without_money_and_free_steps(spark):
    options = [(5.0, 0.9, "A"), (5.0, 0.2, "B"), (9.0, 0.1, "C")]
    found = allocated(spark, [(1, 1, options), (2, 2, options), (3, 3, options[:1])], {1: 0.0, 2: 9.5, 3: 100.0})
    assert {i: row.option for i, row in found.items()} == {1: "B", 2: "C", 3: "A"}
    assert allocated(spark, [], {1: 5.0}) == {}


def test_every_registered_shipment_gets_one_action(spark, sf0001):
    chosen = prescription.allocate_shared_budget(spark, sf0001).toPandas()
    scores = prescription.score_actions(spark, sf0001).toPandas().merge(chosen, on=["forecast_id", "option"])
    assert chosen.request_id.is_unique and len(scores) == len(chosen) > 0
    assert scores.objective_score_x.to_numpy() == pytest.approx(scores.objective_score_y.to_numpy())

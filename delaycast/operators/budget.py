"""One action for every shipment under budgets that many shipments share.

Every shipment starts with its cheapest option and may step to better ones.
Steps are taken in the order of what they gain for each dollar until the next
one would exceed the pool.  That is the best that splitting shipments could
reach, but for one step.  What is left is spent on the cheapest steps that
still fit, until no shipment can improve any more.  Pools are filled with
running totals over ranges, never in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import running_totals

log = logging.getLogger("delaycast")

ROUNDING = 1e-12  # of a pool, kept back so that sums in any order stay below it


def _better(now: Column, order) -> Column:
    """The first option by ``order`` among those that score lower than ``now``; null if none does."""
    lower = F.filter("options", lambda option: option["objective_score"] < now["objective_score"])
    return F.array_min(F.transform(lower, lambda option: F.struct(
        order(option).alias("order"), option["cost"].alias("cost"), option["objective_score"].alias("objective_score"),
        option["option"].alias("option"))))


def _steps(shipments: DataFrame, longest: int) -> DataFrame:
    """The steps of each shipment, each gaining no more for a dollar than the one before."""
    steps = shipments.withColumn("now", F.array_min("options"))
    now, price, found = F.col("now"), F.lit(float("inf")), []
    for number in range(1, longest):
        gain = lambda option, now=now: -(now["objective_score"] - option["objective_score"]) / (option["cost"] - now["cost"])
        steps = steps.withColumn(f"to{number}", _better(now, gain))
        to = F.col(f"to{number}")
        price = F.least(price, -to["order"])
        found.append(F.when(to.isNotNull(), F.struct(
            F.lit(number).alias("step"), price.alias("price"), (to["cost"] - now["cost"]).alias("extra"),
            to["cost"].alias("cost"), to["objective_score"].alias("objective_score"), to["option"].alias("option"))))
        now = to
    return steps.select("id", "pool", F.inline(F.array_compact(F.array(*found))))


def _within(steps: DataFrame, order: list, room: DataFrame) -> DataFrame:
    """The first steps of each pool by ``order`` that together fit into its ``room``."""
    summed = running_totals(steps, order, ["extra"], groups=["pool"])
    return summed.join(F.broadcast(room), "pool").where(F.col("cum_extra") <= F.col("room"))


def allocate(shipments: DataFrame, pools: DataFrame, longest: int) -> DataFrame:
    """Choose one option for each shipment; returns ``id, pool, option, cost, objective_score``.

    ``shipments`` has a unique ``id``, its ``pool`` and ``options``, an array of
    at most ``longest`` structs of cost, objective_score (lower is better) and
    option.  ``pools`` has one ``pool`` and ``money`` for each pool; there are few.
    Cheapest options are taken even where they exceed the pool.
    """
    shipments = shipments.checkpoint()
    options = ["cost", "objective_score", "option"]
    chosen = shipments.select("id", "pool", "options", F.inline(F.array(F.array_min("options"))))

    def room(chosen: DataFrame) -> DataFrame:
        spent = chosen.groupBy("pool").agg(F.sum("cost").alias("spent"))
        return pools.join(spent, "pool").select("pool", (F.col("money") * (1 - ROUNDING) - F.col("spent")).alias("room"))

    def moved(chosen: DataFrame, steps: DataFrame) -> DataFrame:
        last = steps.groupBy("id").agg(F.max(F.struct("step", *options)).alias("to"))
        return chosen.join(last, "id", "left").select(
            "id", "pool", "options", *[F.coalesce(F.col("to")[name], F.col(name)).alias(name) for name in options]).checkpoint()

    taken = _within(_steps(shipments, longest), [F.desc("price"), "id", "step"], room(chosen))
    chosen = moved(chosen, taken)
    while True:
        now = F.struct(*options)
        cheapest = chosen.select("id", "pool", F.col("cost").alias("paid"), _better(now, lambda option: option["cost"]).alias("to"))
        steps = cheapest.where("to is not null").select(
            "id", "pool", F.lit(1).alias("step"), (F.col("to.cost") - F.col("paid")).alias("extra"), "to.cost", "to.objective_score", "to.option")
        left = room(chosen).checkpoint()
        steps = steps.join(F.broadcast(left), "pool").where("extra <= room").drop("room").checkpoint()
        if steps.isEmpty():
            break
        saving = steps.where("extra <= 0")
        chosen = moved(chosen, saving if not saving.isEmpty() else _within(steps, ["extra", "id"], left))
    for row in chosen.groupBy("pool").agg(F.sum("cost").alias("spent"), F.sum("objective_score").alias("score")).join(pools, "pool").collect():
        log.info("pool %s: %.2f of %.2f spent, total score %.4f", row["pool"], row["spent"], row["money"], row["score"])
    return chosen.drop("options")

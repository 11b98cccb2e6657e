"""Prescriptive ranking of the three mitigation actions for every shipment.

A per-shipment linear programme with one sum-to-one constraint and 0/1 bounds
picks the affordable action with the lowest score, so the whole job is a
narrow projection: no solver, no shuffle.  Each input row carries its five
inputs; the three actions are built as structs, sorted in the row and
exploded with their position as rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import PrescriptionSettings, RiskBands
from ..functions.business import risk_level, shipment_cost
from ..functions.rules import first_failure
from ..functions.text import is_finite

INPUT_COLUMNS = ("predicted_delay_days", "delay_probability", "shipment_cost",
                 "available_budget", "minimum_inventory")


def forecast_inputs(forecasts: DataFrame, requests: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct logged forecasts with the ranking inputs of their request.

    Copies of a forecast share its request, so de-duplicating on
    (request_id, forecast_id) after the join reuses the join's partitioning.
    ``extra`` forecast columns are carried.
    """
    f = forecasts.select("forecast_id", "request_id", "model_version",
                         "delay_probability", "predicted_delay_days", *extra)
    r = requests.select(
        "request_id", "shipment_id", "available_budget", "minimum_inventory",
        shipment_cost().alias("shipment_cost"), F.lit(True).alias("_request_found"))
    return (f.join(r, "request_id", "left")
             .dropDuplicates(["request_id", "forecast_id"]))


def reject_reason(known: Column | None = None) -> Column:
    """First failing input check, or null when the five inputs are usable."""
    inv = F.coalesce(F.col("minimum_inventory"), F.lit(0.0))
    p = F.col("delay_probability")
    rules: list[tuple[Column, str]] = []
    if known is not None:
        rules.append((~known, "unknown_request"))
    for name in INPUT_COLUMNS:
        value = inv if name == "minimum_inventory" else F.col(name)
        rules.append((~is_finite(value), name))
    rules.append(((p < 0) | (p > 1), "probability_range"))
    rules.append(((F.col("shipment_cost") < 0) | (F.col("available_budget") < 0) | (inv < 0),
                  "negative_input"))
    return first_failure(rules)


def with_reject_reason(inputs: DataFrame, known_col: str | None = None) -> DataFrame:
    known = F.coalesce(F.col(known_col), F.lit(False)) if known_col else None
    return inputs.withColumn("reject_reason", reject_reason(known))


def _actions(settings: PrescriptionSettings) -> Column:
    """Array of the three action structs for the current row."""
    s = settings
    p = F.col("delay_probability")
    d = F.greatest(F.col("predicted_delay_days"), F.lit(0.0))
    inv = F.coalesce(F.col("minimum_inventory"), F.lit(0.0))
    budget = F.col("available_budget")

    costs = []
    for a in s.actions:
        if a.fixed_cost is not None:
            costs.append(F.lit(float(a.fixed_cost)))
        else:
            costs.append(F.lit(float(a.cost_multiplier)) * F.col("shipment_cost"))
    top = F.greatest(*costs)
    cost_scale = F.when(top == 0, F.lit(1.0)).otherwise(top)
    delay_scale = F.greatest(d, F.lit(float(s.min_delay_scale)))

    structs = []
    for order, (a, cost) in enumerate(zip(s.actions, costs)):
        raw = d if a.raw_delay_days is None else F.lit(float(a.raw_delay_days))
        expected = F.greatest(raw - inv, F.lit(0.0))
        score = (F.lit(s.cost_weight) * (cost / cost_scale)
                 + F.lit(s.delay_weight) * (expected / delay_scale)
                 + F.lit(s.risk_weight) * (p * F.lit(a.risk_factor)))
        feasible = cost <= budget
        # Field order is the sort order: feasible first, then score, then option.
        structs.append(F.struct(
            (~feasible).alias("infeasible"),
            score.alias("objective_score"),
            F.lit(order).alias("option_order"),
            F.lit(a.option).alias("option"),
            F.lit(a.title).alias("title"),
            cost.alias("cost"),
            raw.alias("raw_delay_days"),
            F.lit(a.risk_level).alias("action_risk_level"),
            expected.alias("expected_delay_days"),
            feasible.alias("feasible"),
            F.when(feasible, F.lit(0.0)).otherwise(cost - budget).alias("shortfall"),
        ))
    return F.array(*structs)


def action_rows(valid: DataFrame, keep: Sequence[str],
                settings: PrescriptionSettings = PrescriptionSettings()) -> DataFrame:
    """One row per input row and action, ranked; ``keep`` columns are carried.

    ``valid`` must hold only rows whose reject reason is null.
    """
    ranked = F.array_sort(_actions(settings))
    labels = F.array(*[F.lit(x) for x in settings.labels])
    return (valid.select(*keep, F.posexplode(ranked).alias("_pos", "_a"))
                 .select(*keep, "_a.*", (F.col("_pos") + 1).cast("int").alias("rank"))
                 .withColumn("recommendation_label", F.element_at(labels, F.col("rank")))
                 .drop("infeasible", "option_order"))


def with_options(valid: DataFrame, keep: Sequence[str],
                 settings: PrescriptionSettings = PrescriptionSettings()) -> DataFrame:
    """One row per input row with its actions as ``options`` of cost, objective_score and option."""
    options = F.transform(_actions(settings), lambda a: F.struct(*[a[name].alias(name) for name in ("cost", "objective_score", "option")]))
    return valid.select(*keep, options.alias("options"))


def best_action(valid: DataFrame, keep: Sequence[str],
                settings: PrescriptionSettings = PrescriptionSettings()) -> DataFrame:
    """The affordable action with the lowest score (ties: A, B, C order)."""
    return (valid.select(*keep, F.array_min(_actions(settings)).alias("_a"))
                 .select(*keep, "_a.option", "_a.cost", "_a.objective_score"))


def explained(actions: DataFrame, settings: PrescriptionSettings = PrescriptionSettings()) -> DataFrame:
    """Add ``reason`` and ``tradeoff`` to action rows; a shortfall leads the reason."""
    def text(field: str) -> Column:
        return F.coalesce(*[F.when(F.col("option") == a.option, F.lit(getattr(a, field))) for a in settings.actions])

    lead = F.concat(F.lit("Infeasible: cost exceeds the available budget by $"),
                    F.format_number("shortfall", 2), F.lit(". "))
    return actions.withColumns({
        "reason": F.concat(F.when(F.col("feasible"), F.lit("")).otherwise(lead), text("reason")),
        "tradeoff": text("tradeoff")})


def forecast_of_decisions(executed: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each decision's latest forecast at its time of execution, as struct ``forecast``.

    ``forecasts`` holds ``shipment_id``, ``scored_at``, ``forecast_id`` and any
    other columns.  Decisions without an earlier forecast are left out.  Both
    sides are ordered within one day of a shipment at a time, and only each
    day's latest forecast is carried on, so a busy shipment is spread over its
    days instead of being sorted in one task.
    """
    order = ["scored_at", "forecast_id"]
    found = F.struct(*order, *[c for c in forecasts.columns if c not in order])
    wanted = forecasts.join(executed.select("shipment_id").distinct(), "shipment_id", "left_semi")
    events = wanted.select("shipment_id", F.col("scored_at").alias("_at"), found.alias("_forecast")).unionByName(
        executed.select("shipment_id", F.col("executed_at").alias("_at"), "decision_id"),
        allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    earlier = Window.partitionBy("shipment_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("shipment_id", "_day").agg(F.max("_forecast").alias("_last")) \
        .select("shipment_id", "_day", F.max("_last").over(earlier).alias("_before"))
    same_day = F.max("_forecast").over(Window.partitionBy("shipment_id", "_day").orderBy("_at"))
    return events.withColumn("_today", same_day).where("decision_id is not null") \
        .join(days, ["shipment_id", "_day"]) \
        .select("decision_id", F.coalesce("_today", "_before").alias("forecast")).where("forecast is not null")


def followed_recommendations(decisions: DataFrame) -> DataFrame:
    """Per recommended option: how many decisions followed it, and how many of those succeeded.

    ``decisions`` has one row per decision: recommended_option, selected_option, succeeded.
    """
    followed = F.col("selected_option") == F.col("recommended_option")
    counts = decisions.groupBy("recommended_option").agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if(followed).alias("followed"),
        F.count_if(followed & F.col("succeeded")).alias("successful"))
    return counts.select(
        "recommended_option", "decisions", "followed", (F.col("followed") / F.col("decisions")).alias("followed_share"),
        "successful", F.when(F.col("followed") > 0, F.col("successful") / F.col("followed")).otherwise(F.lit(0.0))
        .alias("success_rate"))


RANK_COLUMNS = ("option", "title", "cost", "action_risk_level", "expected_delay_days",
                "objective_score", "feasible", "rank", "recommendation_label")


def audit_prescriptions(ranked: DataFrame, key: str = "forecast_id", strict: bool = False) -> DataFrame:
    """(key, violation) for every broken rule; a correct ranking yields no rows."""
    rules = F.array_compact(F.array(
        F.when(F.col("available_budget") < 0, F.lit("negative_budget")),
        F.when(F.col("expected_delay_days") < 0, F.lit("negative_delay")),
        F.when(F.col("feasible") & (F.col("cost") > F.col("available_budget")),
               F.lit("feasible_over_budget")),
        F.when((F.col("rank") == 1) & ~F.col("feasible"), F.lit("infeasible_first")),
    ))
    found = (ranked.select(key, F.explode(rules).alias("violation"))
                   .dropDuplicates([key, "violation"]))
    if strict and not found.isEmpty():
        raise AssertionError("prescription audit found broken constraints")
    return found


def with_risk_level(df: DataFrame, bands: RiskBands = RiskBands()) -> DataFrame:
    return df.withColumn("risk_level", risk_level("delay_probability", bands))

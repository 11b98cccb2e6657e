"""What mitigation actions change, measured against alike shipments left alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.business import risk_level


def action_effects(decisions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Mean change of delay and cost for each action that does something.

    ``decisions`` has one evaluated decision in each row: selected_option, its
    forecasts (predicted_delay_probability, predicted_delay_days) and what
    happened (actual_delay_days, actual_cost).  Decisions are alike when their
    risk band and their whole days of forecast delay are equal.  Each is
    compared with the mean of the alike ones that accepted the delay; those
    without any don't count as matched.  Negative effects mean fewer days or
    less money.  An action without matched decisions has null effects.

    Effects are differences of group means, so one aggregation by group
    suffices and no decision is joined with others.
    """
    actions = settings.prescription.actions
    alone = next(action.option for action in actions if action.raw_delay_days is None)
    acting = [action for action in actions if action.raw_delay_days is not None]

    def of(option, value):
        return F.when(F.col("selected_option") == option, value)

    measures = {"days": F.col("actual_delay_days"), "cost": F.col("actual_cost"),
                "forecast": F.greatest("predicted_delay_days", F.lit(0.0))}
    groups = decisions.groupBy(risk_level("predicted_delay_probability", settings.risk).alias("band"),
                               F.floor("predicted_delay_days").alias("whole_days")).agg(*[
        column for action in actions for column in (
            F.count(of(action.option, F.lit(1))).alias(f"n_{action.option}"),
            *[F.avg(of(action.option, value)).alias(f"{name}_{action.option}") for name, value in measures.items()])])

    matched = F.col(f"n_{alone}") > 0
    totals = []
    for action in acting:
        option, n = action.option, F.col(f"n_{action.option}")
        sums = {
            "decisions": F.sum(n),
            "matched": F.sum(F.when(matched, n)),
            "days": F.sum(F.when(matched, n * (F.col(f"days_{option}") - F.col(f"days_{alone}")))),
            "cost": F.sum(F.when(matched, n * (F.col(f"cost_{option}") - F.col(f"cost_{alone}")))),
            "assumed": F.sum(F.when(matched, n * (F.lit(action.raw_delay_days) - F.col(f"forecast_{option}")))),
        }
        totals.append(F.struct(F.lit(option).alias("option"), *[total.alias(name) for name, total in sums.items()]))
    found = groups.agg(F.array(*totals).alias("rows")).select(F.inline("rows"))  # one row for each action
    count = F.coalesce("matched", F.lit(0))
    mean = lambda name: F.when(count > 0, F.col(name) / count)
    return found.select(
        "option", F.coalesce("decisions", F.lit(0)).cast("long").alias("decisions"), count.cast("long").alias("matched"),
        mean("days").alias("delay_effect_days"), mean("cost").alias("cost_effect"), mean("assumed").alias("assumed_effect_days"))

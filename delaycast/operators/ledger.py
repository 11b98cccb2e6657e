"""Ledger rules: register shipments, record decisions and outcomes, derive feedback.

Set-based versions of one-record-at-a-time inserts.  Hot keys are expected (a
shipment id or decision id may carry a large share of the rows), so "first per
key" and "latest per key" are computed with ``min``/``max`` over structs,
which Spark aggregates partially on the map side, and the winners are joined
back on the unique message id rather than on the skewed business key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import OutcomePolicy
from ..functions.dates import parse_iso_date
from ..functions.rules import first_failure
from ..functions.text import is_finite

OPTIONS = ("A", "B", "C")


def _non_negative(c: str) -> Column:
    return is_finite(c) & (F.col(c) >= 0)


def _null_or_non_negative(c: str) -> Column:
    return F.col(c).isNull() | _non_negative(c)


# --- shipments ---------------------------------------------------------------

def shipment_rules() -> list[tuple[Column, str]]:
    """Field rules of a shipment request, in the order they are reported."""
    sid_len = F.length("shipment_id")
    rules: list[tuple[Column, str]] = [
        (F.col("shipment_id").isNull() | (sid_len < 1) | (sid_len > 100), "shipment_id")]
    rules += [(F.col(c).isNull(), c) for c in ("country", "vendor", "product_group", "shipment_mode")]
    rules += [(~_non_negative(c), c) for c in ("line_item_quantity", "line_item_value")]
    rules += [(~_null_or_non_negative(c), c) for c in ("weight", "freight_cost")]
    rules.append((parse_iso_date("scheduled_delivery_date", trim=False).isNull(),
                  "scheduled_delivery_date"))
    rules.append((~_non_negative("available_budget"), "available_budget"))
    return rules


def register_shipments(requests: DataFrame) -> DataFrame:
    """Every request with ``accepted`` and the first failing rule.

    Among valid requests sharing a shipment_id only the earliest (received_at,
    then request_id) is accepted; the others are ``duplicate_shipment_id``.
    """
    checked = requests.withColumn("_field_reason", first_failure(shipment_rules()))
    first = (checked.filter(F.col("_field_reason").isNull())
             .groupBy("shipment_id")
             .agg(F.min(F.struct("received_at", "request_id")).getField("request_id")
                  .alias("request_id"))
             .withColumn("_first", F.lit(True))
             .select("request_id", "_first"))
    reason = F.coalesce(
        F.col("_field_reason"),
        F.when(F.col("_first").isNull(), F.lit("duplicate_shipment_id")))
    return (checked.join(first.hint("merge"), "request_id", "left")
                   .withColumn("reject_reason", reason)
                   .withColumn("accepted", F.col("reject_reason").isNull())
                   .drop("_field_reason", "_first"))


def shipment_ledger_rows(registered: DataFrame) -> DataFrame:
    """Accepted requests in the shipments-ledger layout, keyed by request_id."""
    return registered.filter("accepted").select(
        F.col("request_id").alias("id"), "shipment_id", "country", "vendor", "product_group",
        "shipment_mode", "line_item_quantity", "line_item_value", "weight", "freight_cost",
        parse_iso_date("scheduled_delivery_date", trim=False).alias("scheduled_delivery_date"),
        "available_budget", F.col("received_at").alias("created_at"))


# --- decisions ---------------------------------------------------------------

def decision_field_rules() -> list[tuple[Column, str]]:
    p = F.col("predicted_delay_probability")
    return [
        (~is_finite(p) | (p < 0) | (p > 1), "probability"),
        (~is_finite("predicted_delay_days"), "delay"),
        (~_non_negative("predicted_cost"), "cost"),
        (~_non_negative("available_budget"), "budget"),
        (~F.col("selected_option").isin(*OPTIONS), "option"),
    ]


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Replayed messages share decision_id and content, so one per id is kept."""
    return (decisions.dropDuplicates(["decision_id"])
                     .withColumn("selected_option", F.upper("selected_option")))


def record_decisions(decisions: DataFrame, registered_ids: DataFrame) -> DataFrame:
    """One row per distinct decision with its status and first failing rule.

    ``registered_ids`` holds the accepted shipment ids (distinct).
    """
    known = registered_ids.select("shipment_id").withColumn("_known", F.lit(True))
    rules = decision_field_rules() + [
        (F.col("predicted_cost") > F.col("available_budget"), "over_budget"),
        (F.col("_known").isNull(), "unknown_shipment"),
    ]
    return (distinct_decisions(decisions)
            .join(known.hint("merge"), "shipment_id", "left")
            .withColumn("reject_reason", first_failure(rules))
            .withColumn("decision_status",
                        F.when(F.col("reject_reason").isNull(), F.lit("EXECUTED"))
                         .otherwise(F.lit("REJECTED")))
            .withColumn("executed_at", F.col("submitted_at"))
            .drop("_known"))


def decision_ledger_rows(recorded: DataFrame) -> DataFrame:
    return recorded.filter(F.col("decision_status") == "EXECUTED").select(
        F.col("decision_id").alias("id"), "shipment_id", "selected_option", "option_title",
        "predicted_delay_probability", "predicted_delay_days", "predicted_cost",
        "available_budget", "decision_status", "executed_at")


# --- outcomes ----------------------------------------------------------------

def outcome_field_rules() -> list[tuple[Column, str]]:
    return [
        (~_non_negative("actual_cost"), "cost"),
        (~is_finite("actual_delay_days"), "delay"),
    ]


def outcome_success(policy: OutcomePolicy = OutcomePolicy()) -> Column:
    return ((F.col("actual_delay_days") <= F.col("predicted_delay_days"))
            & (F.col("actual_cost") <= F.col("predicted_cost") * F.lit(policy.cost_tolerance)))


def record_outcomes(outcomes: DataFrame, executed: DataFrame,
                    policy: OutcomePolicy = OutcomePolicy()) -> DataFrame:
    """One row per distinct outcome: accepted, first failing rule, success.

    ``executed`` holds one row per executed decision with its forecasts.
    """
    decisions = executed.select("decision_id", "predicted_delay_days", "predicted_cost",
                                F.lit(True).alias("_executed"))
    rules = outcome_field_rules() + [(F.col("_executed").isNull(), "unknown_decision")]
    checked = (outcomes.dropDuplicates(["outcome_id"])
               .join(decisions.hint("merge"), "decision_id", "left")
               .withColumn("reject_reason", first_failure(rules))
               .withColumn("accepted", F.col("reject_reason").isNull()))
    return (checked.withColumn("success", F.when(F.col("accepted"), outcome_success(policy)))
                   .drop("_executed"))


def outcome_ledger_rows(recorded: DataFrame) -> DataFrame:
    return recorded.filter("accepted").select(
        F.col("outcome_id").alias("id"), "decision_id", "actual_cost", "actual_delay_days",
        "success", "evaluated_at")


# --- latest outcome and feedback ---------------------------------------------

def latest_per_decision(outcomes: DataFrame, fields: list[str]) -> DataFrame:
    """The newest outcome of each decision: largest evaluated_at, then outcome_id.

    A ``max`` over structs is aggregated partially before the shuffle, so a
    decision with very many outcomes costs one row per map task.  Replayed
    copies do not change a maximum, so no de-duplication is needed.
    """
    latest = F.max(F.struct("evaluated_at", "outcome_id", *fields)).alias("_latest")
    return (outcomes.groupBy("decision_id").agg(latest)
                    .select("decision_id", "_latest.evaluated_at", "_latest.outcome_id",
                            *[f"_latest.{f}" for f in fields]))


def evaluate_decisions(accepted_outcomes: DataFrame, executed: DataFrame) -> DataFrame:
    """One feedback row per executed decision from its latest accepted outcome."""
    latest = latest_per_decision(accepted_outcomes, ["actual_cost", "actual_delay_days", "success"])
    decisions = executed.select("decision_id", "shipment_id", "predicted_cost",
                                "predicted_delay_days")
    return latest.join(decisions.hint("merge"), "decision_id", "inner").select(
        F.col("outcome_id").alias("feedback_id"),
        "decision_id",
        "shipment_id",
        "predicted_cost",
        "actual_cost",
        (F.col("actual_cost") - F.col("predicted_cost")).alias("cost_error"),
        "predicted_delay_days",
        "actual_delay_days",
        (F.col("actual_delay_days") - F.col("predicted_delay_days")).alias("delay_error"),
        "success",
        F.col("evaluated_at").alias("created_at"),
    )


def feedback_ledger_rows(feedback: DataFrame) -> DataFrame:
    return feedback.select(
        F.col("feedback_id").alias("id"), "decision_id", "predicted_cost", "actual_cost",
        "cost_error", "predicted_delay_days", "actual_delay_days", "delay_error", "created_at")


def validate_records(shipments: DataFrame, decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every inbound record that breaks a field rule, with the first rule broken.

    Replays are exact copies, so only failing rows are de-duplicated: the
    shuffle carries the rejects, not the whole inbound volume.
    """
    s = shipments.select(F.lit("shipment").alias("record_kind"),
                         F.col("request_id").alias("record_id"),
                         first_failure(shipment_rules()).alias("field"))
    d = (decisions.withColumn("selected_option", F.upper("selected_option"))
         .select(F.lit("decision").alias("record_kind"), F.col("decision_id").alias("record_id"),
                 first_failure(decision_field_rules()).alias("field"))
         .filter(F.col("field").isNotNull())
         .dropDuplicates(["record_id"]))
    o = (outcomes.select(F.lit("outcome").alias("record_kind"),
                         F.col("outcome_id").alias("record_id"),
                         first_failure(outcome_field_rules()).alias("field"))
         .filter(F.col("field").isNotNull())
         .dropDuplicates(["record_id"]))
    return s.filter(F.col("field").isNotNull()).unionByName(d).unionByName(o)

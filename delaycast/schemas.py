"""Explicit schemas for every table the package reads or writes.

Nothing is ever read with schema inference: raw exports are all text, inbound
messages and ledger tables have fixed types.
"""

from __future__ import annotations

from pyspark.sql import types as T

from .config import CALENDAR_FEATURES, CATEGORICAL_FEATURES, MEASURES

S, D, L, I, B, TS, DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_HISTORY = struct(
    ("source_id", L),
    *[(c, S) for c in CATEGORICAL_FEATURES],
    *[(c, S) for c in MEASURES],
    ("scheduled_delivery_date", S),
    ("delivered_date", S),
)

TRAINING_TABLE = struct(
    ("source_id", L),
    *[(c, S) for c in CATEGORICAL_FEATURES],
    *[(c, D) for c in MEASURES],
    *[(c, I) for c in CALENDAR_FEATURES],
    ("delay_days", I),
    ("delayed", I),
)

SHIPMENT_REQUESTS = struct(
    ("request_id", L),
    ("shipment_id", S),
    *[(c, S) for c in CATEGORICAL_FEATURES],
    *[(c, D) for c in MEASURES],
    ("scheduled_delivery_date", S),
    ("available_budget", D),
    ("minimum_inventory", D),
    ("received_at", TS),
)

FORECAST_LOG = struct(
    ("forecast_id", L),
    ("request_id", L),
    ("model_version", S),
    ("delay_probability", D),
    ("predicted_delay_days", D),
    ("scored_at", TS),
)

DECISION_REQUESTS = struct(
    ("decision_id", L),
    ("shipment_id", S),
    ("selected_option", S),
    ("option_title", S),
    ("predicted_delay_probability", D),
    ("predicted_delay_days", D),
    ("predicted_cost", D),
    ("available_budget", D),
    ("submitted_at", TS),
)

OUTCOME_REPORTS = struct(
    ("outcome_id", L),
    ("decision_id", L),
    ("actual_cost", D),
    ("actual_delay_days", D),
    ("evaluated_at", TS),
    ("received_at", TS),
)

CLASSIFIER_METRICS = struct(
    ("accuracy", D), ("precision", D), ("recall", D), ("f1", D), ("roc_auc", D)
)
REGRESSOR_METRICS = struct(("mae", D), ("rmse", D), ("r2", D))

MODEL_VERSIONS = struct(
    ("model_version", S),
    ("trained_at", TS),
    ("training_rows", L),
    ("feedback_rows", L),
    ("classifier_metrics", CLASSIFIER_METRICS),
    ("regressor_metrics", REGRESSOR_METRICS),
)

SCORED_HOLDOUT = struct(
    ("score_id", L),
    ("run_name", S),
    ("split", S),
    ("source_id", L),
    ("delayed", I),
    ("delay_days", D),
    ("delay_probability", D),
    ("predicted_delay_days", D),
)

# Ledger tables.  Keys come from the inbound messages, never from a generator.
LEDGER_SHIPMENTS = struct(
    ("id", L),
    ("shipment_id", S),
    ("country", S),
    ("vendor", S),
    ("product_group", S),
    ("shipment_mode", S),
    *[(c, D) for c in MEASURES],
    ("scheduled_delivery_date", DT),
    ("available_budget", D),
    ("created_at", TS),
)

LEDGER_DECISIONS = struct(
    ("id", L),
    ("shipment_id", S),
    ("selected_option", S),
    ("option_title", S),
    ("predicted_delay_probability", D),
    ("predicted_delay_days", D),
    ("predicted_cost", D),
    ("available_budget", D),
    ("decision_status", S),
    ("executed_at", TS),
)

LEDGER_OUTCOMES = struct(
    ("id", L),
    ("decision_id", L),
    ("actual_cost", D),
    ("actual_delay_days", D),
    ("success", B),
    ("evaluated_at", TS),
)

LEDGER_FEEDBACK = struct(
    ("id", L),
    ("decision_id", L),
    ("predicted_cost", D),
    ("actual_cost", D),
    ("cost_error", D),
    ("predicted_delay_days", D),
    ("actual_delay_days", D),
    ("delay_error", D),
    ("created_at", TS),
)

# Parent tables first; a reset empties them in the reverse order.
LEDGER_TABLES: dict[str, T.StructType] = {
    "shipments": LEDGER_SHIPMENTS,
    "decisions": LEDGER_DECISIONS,
    "outcomes": LEDGER_OUTCOMES,
    "model_feedback": LEDGER_FEEDBACK,
}

INBOUND_TABLES: dict[str, T.StructType] = {
    "delivery_history": RAW_HISTORY,
    "shipment_requests": SHIPMENT_REQUESTS,
    "forecast_log": FORECAST_LOG,
    "decision_requests": DECISION_REQUESTS,
    "outcome_reports": OUTCOME_REPORTS,
    "model_versions": MODEL_VERSIONS,
    "scored_holdout": SCORED_HOLDOUT,
}

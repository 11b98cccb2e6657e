"""Business constants and model settings.

Values here define results: feature order, action catalogue, scoring weights,
risk bands, retraining limits and boosted-tree settings.  They are plain
frozen dataclasses so a caller can pass a modified copy to any operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The twelve categorical model features, in feature order.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "country",
    "managed_by",
    "fulfill_via",
    "vendor_inco_term",
    "shipment_mode",
    "product_group",
    "sub_classification",
    "vendor",
    "brand",
    "dosage_form",
    "manufacturing_site",
    "first_line_designation",
)

# The four shipment measures, then the three calendar parts: seven numeric features.
MEASURES: tuple[str, ...] = ("line_item_quantity", "line_item_value", "weight", "freight_cost")
CALENDAR_FEATURES: tuple[str, ...] = ("scheduled_year", "scheduled_month", "scheduled_quarter")
NUMERIC_FEATURES: tuple[str, ...] = MEASURES + CALENDAR_FEATURES

# Ratio features used by the candidate models.
RATIO_FEATURES: tuple[str, ...] = (
    "value_per_unit",
    "weight_per_unit",
    "freight_per_kg",
    "freight_value_ratio",
)

LABELS: tuple[str, ...] = ("delay_days", "delayed")

# Columns a raw delivery-history export must carry, in this order.
REQUIRED_HISTORY_COLUMNS: tuple[str, ...] = (
    CATEGORICAL_FEATURES + MEASURES + ("scheduled_delivery_date", "delivered_date")
)

# Text values that file exports use for a missing value; matched exactly.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

UNKNOWN = "Unknown"
UNVERSIONED = "unversioned-phase-1"


@dataclass(frozen=True)
class Action:
    option: str
    title: str
    raw_delay_days: float | None  # None: the forecast delay itself
    risk_level: str
    risk_factor: float
    fixed_cost: float | None = None  # None: priced from the shipment cost
    cost_multiplier: float = 0.0
    reason: str = ""
    tradeoff: str = ""


@dataclass(frozen=True)
class PrescriptionSettings:
    """Mitigation catalogue and the weights of the objective score."""

    actions: tuple[Action, ...] = (
        Action("A", "Air Freight", 2.0, "LOW", 0.20, fixed_cost=15000.0,
               reason="Air freight sharply reduces transit time and delay risk.",
               tradeoff="Higher fixed cost but much faster delivery."),
        Action("B", "Secondary Supplier", 7.0, "MEDIUM", 0.50, cost_multiplier=1.10,
               reason="A backup supplier reduces dependency on the delayed shipment.",
               tradeoff="Moderate premium and delay with partial risk reduction."),
        Action("C", "Delay Final Product Launch", None, "HIGH", 1.00, fixed_cost=0.0,
               reason="Accept the model-predicted delay without mitigation spending.",
               tradeoff="No added cost, but the full predicted delay and risk remain."),
    )
    cost_weight: float = 0.30
    delay_weight: float = 0.45
    risk_weight: float = 0.25
    min_delay_scale: float = 7.0
    shared_budget_share: float = 0.05  # of the shipments' own budgets, when they share one
    labels: tuple[str, ...] = ("RECOMMENDED", "SECOND-BEST", "THIRD-BEST")


@dataclass(frozen=True)
class RiskBands:
    high: float = 0.70
    medium: float = 0.40


@dataclass(frozen=True)
class RetrainingPolicy:
    min_records: int = 5
    cost_error_limit: float = 2000.0
    delay_error_limit: float = 3.0


@dataclass(frozen=True)
class OutcomePolicy:
    cost_tolerance: float = 1.10


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings; names follow the common gradient-boosting vocabulary."""

    max_depth: int = 5
    learning_rate: float = 0.05
    n_trees: int = 300
    row_sample: float = 0.8
    column_sample: float = 0.8
    min_child_rows: int = 1
    class_weight_multiplier: float = 1.0
    seed: int = 42


PRODUCTION_TREES = TreeSettings()

# Candidate settings tried by the model study: five classifiers, five regressors.
CLASSIFIER_TRIALS: tuple[TreeSettings, ...] = (
    TreeSettings(3, 0.04, 450, 0.85, 0.85, 3, 0.75),
    TreeSettings(4, 0.04, 450, 0.85, 0.85, 3, 1.0),
    TreeSettings(5, 0.03, 550, 0.85, 0.8, 5, 0.75),
    TreeSettings(4, 0.06, 350, 0.9, 0.9, 5, 0.5),
    TreeSettings(6, 0.03, 500, 0.8, 0.8, 8, 0.75),
)
REGRESSOR_TRIALS: tuple[TreeSettings, ...] = (
    TreeSettings(3, 0.03, 550, 0.85, 0.85, 3),
    TreeSettings(4, 0.03, 550, 0.85, 0.85, 5),
    TreeSettings(5, 0.025, 650, 0.85, 0.8, 8),
    TreeSettings(4, 0.05, 400, 0.9, 0.9, 10),
    TreeSettings(6, 0.02, 700, 0.8, 0.8, 10),
)


@dataclass(frozen=True)
class StudySettings:
    recall_floor: float = 0.65
    grid_start: int = 15  # thresholds are i / 100 for i in [grid_start, grid_end]
    grid_end: int = 80
    production_threshold: float = 0.5


@dataclass(frozen=True)
class SplitSettings:
    test_fraction_num: int = 1  # test share as a fraction num / den: 1/5 = 20 %
    test_fraction_den: int = 5
    seed: int = 42
    buckets: int = 256


@dataclass(frozen=True)
class Settings:
    prescription: PrescriptionSettings = field(default_factory=PrescriptionSettings)
    risk: RiskBands = field(default_factory=RiskBands)
    retraining: RetrainingPolicy = field(default_factory=RetrainingPolicy)
    outcomes: OutcomePolicy = field(default_factory=OutcomePolicy)
    trees: TreeSettings = PRODUCTION_TREES
    # Chosen on validation rows: small leaves follow single very late deliveries.
    regressor_leaf_rows: int = 400
    study: StudySettings = field(default_factory=StudySettings)
    split: SplitSettings = field(default_factory=SplitSettings)

    @property
    def regressor_trees(self) -> TreeSettings:
        return replace(self.trees, min_child_rows=self.regressor_leaf_rows)


DEFAULT = Settings()

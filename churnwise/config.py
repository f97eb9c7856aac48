"""Parameters shared by feature building, training, scoring and monitoring."""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten numeric model inputs, in model order.
NUMERIC_FEATURES = (
    "Recency",
    "Frequency",
    "Monetary",
    "avg_order_value",
    "total_items_purchased",
    "num_unique_products",
    "avg_freight_value",
    "time_since_first_purchase_days",
    "order_velocity_per_month",
    "avg_review_score",
)

# The three categorical model inputs, in model order.
CATEGORICAL_FEATURES = (
    "customer_state",
    "most_frequent_product_category",
    "payment_type_mode",
)

MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Placeholder for a categorical feature with no observed value.
UNKNOWN_CATEGORY = "unknown"

KEY = "customer_unique_id"
LABEL = "is_churn"


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings of the churn classifier.

    MLlib grows trees depth-wise, so the leaf limit of a leaf-wise booster is
    kept by ``max_depth`` (depth 4 allows at most 16 of the 31 leaves).
    """

    rounds: int = 300
    learning_rate: float = 0.05
    max_depth: int = 4
    min_rows_per_leaf: int = 20
    feature_fraction: float = 0.8
    row_fraction: float = 1.0
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class ChurnConfig:
    """Windows, thresholds and model settings.

    ``snapshot_offset_days``: the snapshot is the latest purchase minus this.
    ``observation_days``: history used for features, ending just before the
    as-of time.  ``prediction_days``: horizon in which a purchase means the
    customer stayed.
    """

    snapshot_offset_days: int = 90
    observation_days: int = 180
    prediction_days: int = 90
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    categorical_features: tuple[str, ...] = CATEGORICAL_FEATURES
    test_size: float = 0.2
    seed: int = 42
    model_name: str = "customer_churn_classifier"
    model_version: str = "1.0.0"
    boosting: BoostingParams = field(default_factory=BoostingParams)
    # Interface risk bands: High above the first, Medium above the second.
    ui_risk_thresholds: tuple[float, float] = (0.7, 0.4)
    # Monitoring log risk bands: high above the first, medium above the second.
    log_risk_thresholds: tuple[float, float] = (0.8, 0.5)
    drift_threshold: float = 0.25
    moderate_drift_threshold: float = 0.1
    psi_bins: int = 10
    performance_drop_threshold: float = 0.05

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric_features + self.categorical_features


DEFAULT_CONFIG = ChurnConfig()

# Published hold-out figures of the served model, used as monitoring baselines.
PERFORMANCE_BASELINE = {
    "accuracy": 0.873,
    "precision": 0.845,
    "recall": 0.792,
    "f1": 0.817,
}

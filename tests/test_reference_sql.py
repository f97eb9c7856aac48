"""Every job with reference SQL returns exactly what the SQL states, at two sizes."""

from __future__ import annotations

import pytest

from churnwise.plans import jobs
from churnwise.plans.sql import available, reference_sql
from tests.conftest import assert_same_rows, duck_views

# Key columns used to align rows before comparing (None: whole-row order).
KEYS = {
    "build_training_table": ["customer_unique_id"],
    "customer_features_as_of": ["customer_unique_id"],
    "customer_features_order_grain": ["customer_unique_id"],
    "lifetime_rfm": ["customer_unique_id"],
    "baseline_training_table": ["customer_unique_id"],
    "parse_order_times": ["order_id"],
    "repeat_customer_span": ["customer_unique_id"],
    "value_histogram": ["column_name", "bin"],
    "describe_numeric": ["column_name"],
    "monthly_orders": ["year_month"],
    "error_analysis": ["customer_state"],
    "pr_curve": ["threshold"],
    "roc_curve": ["point"],
    "confusion_matrix": ["actual", "predicted"],
    "churn_class_balance": ["is_churn"],
    "cohort_retention": ["cohort", "months_since"],
    "risk_levels": ["prediction_id"],
    "segment_risk": ["customer_state"],
    "daily_prediction_stats": ["day"],
    "monitor_model_performance": ["metric"],
    "performance_alerts": ["week"],
    "purchase_gaps": ["customer_unique_id"],
    "trailing_order_counts": ["customer_unique_id"],
    "product_features": ["customer_unique_id"],
    "geo_payment_features": ["customer_unique_id"],
    "impute_features": ["customer_unique_id"],
    "impute_with_indicators": ["customer_unique_id"],
    "label_encode": ["feature", "category"],
    "target_encode": ["feature", "category"],
    "outlier_profile": ["feature"],
    "correlation_matrix": ["feature_a", "feature_b"],
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, name, size):
    data_dir = f"{data_root}/{size}"
    got = getattr(jobs, name)(spark, data_dir)
    want = duck_views(data_dir).execute(reference_sql(name)).fetchdf()
    assert_same_rows(got, want, key=KEYS.get(name))

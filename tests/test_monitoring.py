"""Drift, metrics and risk bands on small hand-worked inputs."""

from __future__ import annotations

import pytest

from churnwise.config import DEFAULT_CONFIG
from churnwise.operators import evaluation as ev
from churnwise.operators import monitoring as mon

CFG2 = DEFAULT_CONFIG.__class__(psi_bins=2)


def test_numeric_psi_with_two_bins(spark):
    ref = spark.createDataFrame([(float(v),) for v in range(1, 11)], "x double")
    new = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (11.0,)], "x double")
    row = mon.detect_drift(ref, new, ["x"], cfg=CFG2).first()
    assert row.psi == pytest.approx(0.293119, abs=1e-6)
    assert row.drift_detected and row.status == "drift"


def test_constant_feature_has_no_psi(spark):
    ref = spark.createDataFrame([(0.0,)] * 5, "x double")
    new = spark.createDataFrame([(1.0,)] * 3, "x double")
    row = mon.detect_drift(ref, new, ["x"]).first()
    assert row.psi is None and row.drift_detected is False and row.status == "stable"


def test_categorical_psi_and_category_changes(spark):
    ref = spark.createDataFrame([("a",), ("a",), ("b",), ("b",)], "c string")
    new = spark.createDataFrame([("a",), ("a",), ("c",), ("c",)], "c string")
    row = mon.detect_drift(ref, new, [], ["c"]).first()
    assert row.psi == pytest.approx(8.515490, abs=1e-6)
    assert row.new_categories == ["c"] and row.missing_categories == ["b"]


def test_psi_of_a_table_against_itself_is_zero(spark):
    ref = spark.createDataFrame([(float(v % 7), str(v % 3)) for v in range(50)], "x double, c string")
    rows = mon.detect_drift(ref, ref, ["x"], ["c"]).collect()
    assert all(abs(r.psi) < 1e-12 for r in rows)


@pytest.fixture
def scored(spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.4), (0, 0.8), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, p double")
    from pyspark.sql import functions as F

    return ev.scored_view(df, "label", "p", (F.col("p") > 0.5).cast("int"))


def test_metrics_and_auc(scored):
    m = ev.classification_metrics(scored).first()
    assert (m.tp, m.fn, m.fp, m.tn) == (2, 1, 1, 1)
    assert m.accuracy == pytest.approx(0.6)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3)
    assert m.f1 == pytest.approx(2 / 3)
    assert ev.roc_auc(scored).first().roc_auc == pytest.approx(0.75)


def test_single_class_auc_is_null(spark):
    from pyspark.sql import functions as F

    df = ev.scored_view(spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, p double"),
                        "label", "p", F.lit(1))
    assert ev.roc_auc(df).first().roc_auc is None


def test_risk_band_presets(spark):
    rows = [(0.9, 1), (0.8, 1), (0.4, 0), (0.8, 0), (0.1, 0)]
    df = spark.createDataFrame(rows, "churn_probability double, prediction int")
    ui = [r.risk_level for r in mon.risk_levels(df).collect()]
    assert (ui.count("High"), ui.count("Medium"), ui.count("Low")) == (3, 0, 2)
    s = mon.prediction_summary(df, time_col=None).first()
    assert (s.high_risk_customers, s.medium_risk_customers, s.low_risk_customers) == (1, 2, 2)
    assert s.predicted_churners == 2


def test_realised_labels_at_the_horizon_edges(spark):
    import datetime as dt

    # Made-up predictions and orders around a 90-day horizon.
    log = spark.createDataFrame([
        ("p1", "u1", dt.datetime(2023, 1, 1, 10, 0, 0)),
        ("p2", "u2", dt.datetime(2023, 1, 1, 10, 0, 0)),
        ("p3", "u3", dt.datetime(2023, 1, 1, 10, 0, 0)),
        ("p4", "u4", dt.datetime(2023, 1, 1, 10, 0, 0)),
        ("p5", "u5", dt.datetime(2023, 1, 1, 10, 0, 0)),
    ], "prediction_id string, customer_unique_id string, logged_at timestamp_ntz")
    orders = spark.createDataFrame([
        ("u1", dt.datetime(2023, 1, 1, 9, 59, 59)),    # before the prediction
        ("u2", dt.datetime(2023, 4, 1, 10, 0, 0)),     # exactly 90 days later
        ("u3", dt.datetime(2023, 4, 1, 10, 0, 1)),     # one second too late
        ("u4", dt.datetime(2023, 1, 1, 10, 0, 0)),     # at the prediction time
        ("u4", dt.datetime(2022, 12, 1, 0, 0, 0)),
        ("u5", None),
    ], "customer_unique_id string, t timestamp_ntz")
    got = {r.prediction_id: r.actual for r in mon.realised_labels(log, orders, 90).collect()}
    assert got == {"p1": 1, "p2": 0, "p3": 1, "p4": 0, "p5": 1}


def test_realised_labels_match_all_pairs(spark):
    import datetime as dt
    import random

    # Made-up people and times over two years.
    rng = random.Random(9)
    time = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 730))
    log = [(f"p{i}", f"u{i % 40}", time()) for i in range(300)]
    orders = [(f"u{rng.randrange(40)}", time()) for _ in range(150)]
    got = mon.realised_labels(
        spark.createDataFrame(log, "prediction_id string, customer_unique_id string, logged_at timestamp_ntz"),
        spark.createDataFrame(orders, "customer_unique_id string, t timestamp_ntz"), 30).collect()
    want = {p: int(not any(u == v and at <= t <= at + dt.timedelta(days=30) for v, t in orders)) for p, u, at in log}
    assert {r.prediction_id: r.actual for r in got} == want and set(want.values()) == {0, 1}


def test_retraining_decision_table(spark):
    import datetime as dt

    drift = spark.createDataFrame([("a", False), ("b", True)], "feature string, drift_detected boolean")
    perf = spark.createDataFrame([("f1", 0.04), ("accuracy", 0.2)], "metric string, value_drop double")
    rows = {r.trigger_name: r.fired for r in mon.retraining_triggers(
        drift, perf, dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 31)).collect()}
    assert rows == {"data_drift": True, "performance": False, "schedule": False, "retrain": True}
    rows = {r.trigger_name: r.fired for r in mon.retraining_triggers(
        drift.filter("NOT drift_detected"), perf, dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1)).collect()}
    assert rows == {"data_drift": False, "performance": False, "schedule": True, "retrain": True}

"""The churn panel, and jobs that train, test, score and log at several dates."""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG
from churnwise.functions.times import as_timestamp, parse_time
from churnwise.models import training
from churnwise.operators import features as feat
from churnwise.plans import jobs
from churnwise.session import new_output_dir
from churnwise.sources.tables import read_order_tables

# Few rounds keep the tests quick; what they check does not depend on the count.
CFG = replace(DEFAULT_CONFIG, boosting=replace(DEFAULT_CONFIG.boosting, rounds=3))


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_a_panel_month_equals_its_own_features_and_labels(spark, sf001):
    panel = jobs.build_churn_panel(spark, sf001).persist()
    assert panel.count() == panel.select("snapshot", "customer_unique_id").distinct().count()
    month = dt.datetime(2022, 11, 1)
    rows = panel.where(F.col("snapshot") == as_timestamp(month)).drop("snapshot")
    assert _rows(rows.drop("is_churn")) == _rows(jobs.customer_features_as_of(spark, sf001, month))
    alone = feat.training_table(read_order_tables(spark, sf001), snapshot=month)
    assert _rows(rows) == _rows(alone.select(rows.columns))
    panel.unpersist()


def test_later_orders_change_neither_features_nor_labels(spark, sf001):
    tables, month = read_order_tables(spark, sf001), dt.datetime(2022, 6, 1)
    horizon = as_timestamp(month + dt.timedelta(days=90))
    known = replace(tables, orders=tables.orders.where(parse_time("order_purchase_timestamp") <= horizon))
    assert _rows(feat.churn_panel(tables, [month])) == _rows(feat.churn_panel(known, [month]))
    assert feat.churn_panel(tables, []).columns == feat.churn_panel(tables, [month]).columns
    assert feat.churn_panel(tables, []).count() == 0


def test_backtest_learns_from_the_people_tested_a_quarter_before(spark, sf0001):
    rows = jobs.backtest_churn_model(spark, sf0001, CFG, tests=2).collect()
    assert [r.metric for r in rows] == [*jobs.METRICS] * 2
    later, earlier = rows[0], rows[5]
    assert later.test_date - earlier.test_date == dt.timedelta(days=90)
    assert later.train_rows == earlier.test_rows
    assert all(r.value is None or 0 <= r.value <= 1 for r in rows)


def test_scoring_a_month_again_replaces_its_record(spark, sf0001):
    log, months = new_output_dir(spark, "log"), (dt.datetime(2023, 3, 1), dt.datetime(1999, 1, 1))
    jobs.monthly_scoring_log(spark, sf0001, months, CFG, log)
    first = _rows(jobs.monthly_scoring_log(spark, sf0001, (*months, dt.datetime(2023, 4, 1)), CFG, log))
    assert first == _rows(jobs.monthly_scoring_log(spark, sf0001, months[:1], CFG, log))
    assert len(first) == 3
    by_month = {r[0]: r[1:] for r in first}
    assert by_month[months[1]] == (0, 0, None, None, 0, 0, 0)
    total, churners, rate, _, high, medium, low = by_month[months[0]]
    assert total == jobs.customer_features_as_of(spark, sf0001, months[0]).count() == high + medium + low
    assert churners == high + medium == pytest.approx(rate * total)


def test_evaluation_points_agree_with_the_training_report(spark, sf001):
    report = {r.metric: r.value for r in jobs.train_churn_model(spark, sf001, CFG).collect()}
    points = jobs.evaluate_churn_model(spark, sf001, CFG).orderBy("point").collect()
    assert [p.point for p in points] == list(range(1, len(points) + 1))
    assert len({p.tp + p.fp + p.fn + p.tn for p in points}) == 1
    assert (points[-1].fn, points[-1].tn) == (0, 0)
    line = [(0.0, 0.0), *[(p.fpr, p.tpr) for p in points]]
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(line, line[1:]))
    assert area == pytest.approx(report["roc_auc"])
    churners = [p for p in points if p.threshold > 0.5][-1]
    assert (churners.precision, churners.tpr) == pytest.approx((report["precision"], report["recall"]))


def test_retraining_saves_a_second_version_and_keeps_the_first(spark, sf0001):
    before = _rows(jobs.score_customers_batch(spark, sf0001, cfg=CFG))
    current, new = jobs.retrain_churn_model(spark, sf0001, CFG).collect()
    table = jobs.build_training_table(spark, sf0001, CFG)
    assert (current.role, new.role, current.model_version) == ("current", "retrained", "1.0.0")
    assert new.model_version != current.model_version
    assert (new.training_rows, new.training_churners) == (table.count(), table.where("is_churn = 1").count())
    assert current.training_rows == new.training_rows - -(-new.training_rows // 5)
    assert _rows(jobs.score_customers_batch(spark, sf0001, cfg=CFG)) == before


def test_a_missing_current_model_is_trained_beside_the_new_one(spark, sf0001, monkeypatch):
    both, train = threading.Barrier(2), training.train

    def train_in_company(*args):
        both.wait(timeout=60)
        return train(*args)

    monkeypatch.setattr(training, "train", train_in_company)
    fresh = replace(CFG, boosting=replace(CFG.boosting, rounds=2))
    assert [r.role for r in jobs.retrain_churn_model(spark, sf0001, fresh).collect()] == ["current", "retrained"]

"""The explanation jobs on a small model."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, BoostingParams
from churnwise.plans import jobs
from churnwise.session import materialize


@pytest.fixture
def folder(spark, data_root, monkeypatch) -> str:
    path = f"{data_root}/sf0.001"
    # Few rounds keep the test quick.
    cfg = dataclasses.replace(DEFAULT_CONFIG, boosting=BoostingParams(rounds=4, min_rows_per_leaf=5))
    run, _ = jobs.train_churn_model_run(spark, path, cfg)
    monkeypatch.setattr(jobs, "trained_model", lambda *_: run)
    return path


def test_explanations_agree_with_all_attributions(spark, folder):
    every = materialize(jobs.test_part_shap(spark, folder), "attributions-test")
    one = jobs.explain_customer(spark, folder).orderBy("contribution_rank").collect()
    assert len(one) == len(DEFAULT_CONFIG.features) and len({r.customer_unique_id for r in one}) == 1
    assert one[0].log_odds == pytest.approx(every.agg(F.max("log_odds")).first()[0])
    assert sum(r.shap_value for r in one) + one[0].base_value == pytest.approx(one[0].log_odds)
    sizes = [abs(r.shap_value) for r in one]
    assert sizes == sorted(sizes, reverse=True)

    recency = every.where("feature = 'Recency'")
    bins = jobs.shap_interaction_profile(spark, folder).collect()
    assert sum(b.customers for b in bins) == recency.count()
    assert sum(b.customers * b.mean_shap for b in bins) == pytest.approx(recency.agg(F.sum("shap_value")).first()[0])
    assert jobs.shap_dependence(spark, folder).count() == recency.count()

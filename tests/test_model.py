"""Training, persistence, scoring and explanation on a small table with a planted signal."""

from __future__ import annotations

import dataclasses
import math
import random

import pytest
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, BoostingParams
from churnwise.models import training
from churnwise.session import new_output_dir

# Few rounds keep the test quick; the mechanics do not depend on the count.
CFG = dataclasses.replace(DEFAULT_CONFIG, boosting=BoostingParams(rounds=8, min_rows_per_leaf=5))


@pytest.fixture(scope="module")
def table(spark):
    # Made-up customers: churn is planted in high recency.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        recency = rng.randint(0, 180)
        churn = 1 if (recency > 90) != (rng.random() < 0.05) else 0
        rows.append((f"u{i:04d}", recency, rng.randint(1, 5), rng.uniform(10, 500),
                     rng.choice([None, rng.uniform(10, 100)]), rng.randint(1, 9), rng.randint(1, 5),
                     rng.uniform(1, 30), rng.randint(0, 180), rng.choice([None, rng.uniform(0, 3)]), 0,
                     rng.choice(["SP", "RJ", "MG", None]), rng.choice(["toys", "books"]),
                     rng.choice(["credit_card", "voucher"]), churn))
    schema = ("customer_unique_id string, Recency long, Frequency long, Monetary double, "
              "avg_order_value double, total_items_purchased long, num_unique_products long, "
              "avg_freight_value double, time_since_first_purchase_days long, "
              "order_velocity_per_month double, avg_review_score int, customer_state string, "
              "most_frequent_product_category string, payment_type_mode string, is_churn int")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def fitted(spark, table):
    model = training.train(table, CFG)
    path = training.save_model(model, new_output_dir(spark, "test-model"), CFG)
    return model, path


def test_planted_signal_is_learned(fitted, table):
    model, _ = fitted
    auc = {r.metric: r.value for r in training.evaluate(model, table).collect()}["roc_auc"]
    assert auc > 0.9


def test_training_rows_are_spread_evenly(spark, table):
    # People of unequal parts, as joins leave them.
    many = table.crossJoin(spark.range(50)).drop("id")
    uneven = many.withColumn("_part", F.when(F.col("Recency") < 150, 0).otherwise(F.col("Recency"))).repartition(8, "_part")
    _, rows = training.prepare_rows(uneven.drop("_part"), CFG)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 2 * 20_000 / spark.sparkContext.defaultParallelism


def test_saved_model_scores_identically(spark, fitted, table):
    model, path = fitted
    loaded, info = training.load_model(spark, path)
    assert info.name == CFG.model_name and info.version == "1.0.0"
    assert info.numeric_features == list(CFG.numeric_features)
    assert set(info.fill_values) == set(CFG.numeric_features)
    a = {r.customer_unique_id: r.churn_probability for r in training.class_one_probability(model, table).collect()}
    b = {r.customer_unique_id: r.churn_probability
         for r in training.class_one_probability(loaded, table.repartition(5)).collect()}
    assert a == b and all(0.0 <= p <= 1.0 for p in a.values())


def test_unseen_categories_and_missing_values_score(spark, fitted, table):
    model, _ = fitted
    odd = table.limit(3).withColumn("customer_state", F.lit("ZZ")).withColumn("Monetary", F.lit(None).cast("double"))
    rows = training.class_one_probability(model, odd).collect()
    assert len(rows) == 3 and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    empty = training.class_one_probability(model, table.limit(0)).collect()
    assert empty == []


def test_reloaded_model_reproduces_hold_out_metrics(spark, fitted, table):
    model, path = fitted
    loaded, _ = training.load_model(spark, path)
    a = {r.metric: r.value for r in training.evaluate(model, table).collect()}
    b = {r.metric: r.value for r in training.evaluate(loaded, table).collect()}
    assert a == b and set(a) == {"accuracy", "precision", "recall", "f1", "roc_auc"}


def test_absent_inputs_are_filled_before_scoring(spark, fitted, table):
    from churnwise.operators.prepare import select_model_columns

    model, _ = fitted
    partial = table.drop("avg_review_score", "payment_type_mode").limit(5)
    inputs = select_model_columns(partial, CFG.numeric_features, CFG.categorical_features)
    assert inputs.columns == ["customer_unique_id", *CFG.features]
    assert all(r.payment_type_mode == "unknown" and r.avg_review_score == 0.0 for r in inputs.collect())
    assert training.class_one_probability(model, inputs).count() == 5

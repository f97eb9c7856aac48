"""Stratified split and folds: quotas, completeness and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnwise.models.split import class_quotas, stratified_folds, stratified_split


def test_quotas_share_the_test_rows_by_largest_remainder():
    assert class_quotas({0: 50, 1: 50}, 0.2) == {0: 10, 1: 10}
    q = class_quotas({0: 3, 1: 8}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 11)
    assert q == {0: 1, 1: 2}
    assert class_quotas({1: 7}, 0.2) == {1: 2}
    assert class_quotas({}, 0.2) == {}


def _table(spark, n0, n1):
    rows = [(f"k{i:05d}", 0) for i in range(n0)] + [(f"j{i:05d}", 1) for i in range(n1)]
    return spark.createDataFrame(rows, "customer_unique_id string, is_churn int")


def test_split_is_disjoint_complete_and_stratified(spark):
    df = _table(spark, 123, 457)
    parted = stratified_split(df, test_size=0.2, seed=42)
    rows = parted.collect()
    assert len(rows) == 580 and len({r.customer_unique_id for r in rows}) == 580
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * 580)
    per_class = {c: sum(1 for r in test if r.is_churn == c) for c in (0, 1)}
    assert abs(per_class[0] - 0.2 * 123) <= 1 and abs(per_class[1] - 0.2 * 457) <= 1


def test_split_does_not_depend_on_partitioning(spark):
    df = _table(spark, 200, 300)
    a = {r.customer_unique_id: r.split for r in stratified_split(df.repartition(1)).collect()}
    b = {r.customer_unique_id: r.split for r in stratified_split(df.repartition(7, "is_churn")).collect()}
    assert a == b


def test_folds_cover_each_row_once_and_balance_classes(spark):
    df = _table(spark, 51, 49)
    folded = stratified_folds(df, folds=5).collect()
    assert len(folded) == 100
    for c in (0, 1):
        sizes = [sum(1 for r in folded if r.is_churn == c and r.fold == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert stratified_folds(df, 5).agg(F.countDistinct("customer_unique_id")).first()[0] == 100

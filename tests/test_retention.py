"""Churn rates per trait, the contact list and the campaign comparison."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG
from churnwise.functions.ordered import global_rank
from churnwise.operators.retention import churn_patterns
from churnwise.plans import jobs

# Few rounds keep the tests quick; what they check does not depend on the count.
CFG = replace(DEFAULT_CONFIG, boosting=replace(DEFAULT_CONFIG.boosting, rounds=3))


def _buckets(values: list) -> list[int]:
    """The bucket of each value by the definition: ten equal shares of the sorted values, equal values together."""
    known = sorted(v for v in values if v is not None)
    starts = sorted({known[k * len(known) // 10] for k in range(10)}) if known else []
    return [0 if v is None else sum(s <= v for s in starts) for v in values]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_patterns_match_a_plain_count(spark, data_root, size):
    table = jobs.labelled_table(spark, f"{data_root}/{size}")
    people = table.collect()
    want = defaultdict(lambda: [0, 0])
    for f in DEFAULT_CONFIG.features:
        values = [p[f] for p in people]
        if f in DEFAULT_CONFIG.numeric_features:
            places = _buckets([None if v is None else round(v, 6) for v in values])
        else:
            order = sorted({v for v in values if v is not None}, key=str.encode)
            places = [0 if v is None else order.index(v) + 1 for v in values]
        for p, bucket in zip(people, places):
            want[f, bucket][0] += 1
            want[f, bucket][1] += p.is_churn
    got = churn_patterns(table, DEFAULT_CONFIG.numeric_features, DEFAULT_CONFIG.categorical_features).collect()
    assert {(r.feature, r.bucket): [r.customers, r.churners] for r in got} == want
    overall = sum(p.is_churn for p in people) / len(people)
    for r in got:
        assert r.churn_rate == pytest.approx(r.churners / r.customers)
        assert r.lift == (pytest.approx(r.churn_rate / overall) if overall else None)


def test_patterns_of_missing_values_and_no_rows(spark):
    table = spark.createDataFrame([(None, None, 0), (1.0, "a", 0), (1.0, None, 0)], "x double, c string, is_churn int")
    rows = churn_patterns(table, ["x"], ["c"]).orderBy("feature", "bucket").collect()
    assert [(r.feature, r.bucket, r.lowest, r.category, r.customers, r.lift) for r in rows] == [
        ("c", 0, None, None, 2, None), ("c", 1, None, "a", 1, None), ("x", 0, None, None, 1, None), ("x", 1, 1.0, None, 2, None)]
    assert churn_patterns(table.limit(0), ["x"], ["c"]).collect() == []


def test_ranks_span_all_tasks_and_ties(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"), (F.col("id") * 7919 % 5000 % 3).alias("score"))
    got = {r.id: r.place for r in global_rank(rows.repartition(16), [F.desc("score"), F.asc("id")], "place").collect()}
    assert got == {i: n for n, i in enumerate(sorted(range(5000), key=lambda i: (-(i % 3), i)), 1)}


def test_contact_list_holds_every_predicted_churner_with_a_reason(spark, sf0001):
    scores = {r.customer_unique_id: r for r in jobs.score_customers_batch(spark, sf0001, cfg=CFG).collect()}
    rows = jobs.retention_contact_list(spark, sf0001, cfg=CFG).orderBy("contact_rank").collect()
    flagged = sorted((-r.churn_probability, r.customer_unique_id) for r in scores.values() if r.is_churn)
    assert [(-r.churn_probability, r.customer_unique_id) for r in rows] == flagged
    assert [r.contact_rank for r in rows] == list(range(1, len(flagged) + 1))
    for r in rows:
        assert (r.main_reason is None) == (r.contribution is None)
        assert r.main_reason is None or (r.contribution > 0 and r.main_reason != "avg_review_score")


def test_campaigns_are_compared_on_the_same_people(spark, sf0001):
    rows = {r.model: r for r in jobs.compare_campaign_profit(spark, sf0001, CFG).collect()}
    report = {r.metric: r.value for r in jobs.train_churn_model(spark, sf0001, CFG).collect()}
    people = jobs.build_training_table(spark, sf0001, CFG).count()
    assert set(rows) == {"final", "baseline"}
    for r in rows.values():
        assert r.customers == math.ceil(people * 0.2)
        assert r.contacted == r.churners_found + r.wasted_contacts
        assert r.profit == pytest.approx(r.churners_found * 60 - r.contacted * 10)
        assert r.gain == pytest.approx(r.profit - rows["baseline"].profit)
    final = rows["final"]
    assert not final.contacted or final.churners_found / final.contacted == pytest.approx(report["precision"])

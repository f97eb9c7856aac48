"""Edge cases of profiles, splits, percentiles and triggers, on small values made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.functions.ordered import global_running
from churnwise.functions.quantiles import exact_percentiles
from churnwise.functions.times import parse_time
from churnwise.models.split import class_quotas
from churnwise.operators import monitoring, profiling
from churnwise.plans import jobs
from churnwise.sources.requests import INTEGER_TEXT, NUMBER_TEXT
from churnwise.streaming.jobs import file_stream


def test_text_with_a_trailing_line_break_is_no_time_or_number(spark):
    row = spark.createDataFrame([("2023-01-02 03:04:05\n", "59.90\n", "1\n")], "t string, x string, n string").select(
        parse_time("t"), F.col("x").rlike(NUMBER_TEXT), F.col("n").rlike(INTEGER_TEXT)).first()
    assert tuple(row) == (None, False, False)


def test_left_over_test_rows_go_to_the_largest_remainder():
    assert class_quotas({0: 1, 1: 5}, 0.2) == {0: 1, 1: 1}


def test_histogram_of_one_value_fills_the_first_bin(spark):
    values = spark.createDataFrame([("price", 7.0)] * 3, "column_name string, value double")
    counts = {r.bin: r["count"] for r in profiling.value_histogram(values).collect()}
    assert len(counts) == 50 and counts[0] == 3 and sum(counts.values()) == 3


def test_percentiles_over_many_buckets_equal_numpy(spark):
    rng = np.random.default_rng(3)
    values = {"a": np.round(rng.lognormal(3, 1, 3000), 2), "b": rng.integers(0, 5, 500).astype(float), "c": np.array([4.5])}
    rows = spark.createDataFrame([(k, float(v)) for k, x in values.items() for v in x] + [("a", None)], "k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.k: r.percentiles for r in exact_percentiles(rows, ["k"], "v", probs).collect()}
    for k, x in values.items():
        assert got[k] == pytest.approx(np.percentile(x, [100 * p for p in probs]), rel=1e-12)


def test_running_totals_over_many_ranges(spark):
    rows = spark.range(500).select((F.col("id") * 3).alias("x"), F.lit(2).cast("long").alias("n"))
    got = global_running(rows, "x", ["n"], ["n"]).orderBy("x").collect()
    assert [r.cum_n for r in got] == [2 * i + 2 for i in range(500)]
    assert [r.row_index for r in got] == [*range(500)] and got[-1].next_n is None


def test_a_month_since_training_counts_the_time_of_day(spark):
    drift = spark.createDataFrame([(False,)], "drift_detected boolean")
    performance = spark.createDataFrame([("f1", 0.0)], "metric string, value_drop double")
    fired = lambda hour: dict(monitoring.retraining_triggers(
        drift, performance, dt.datetime(2023, 3, 1, 15), dt.datetime(2023, 4, 1, hour)).collect())["schedule"]
    assert not fired(10) and fired(15)


def test_profiles_follow_the_stored_columns(spark, sf0001, tmp_path):
    for name in ("buyers", "shop_orders", "order_lines", "order_payments", "product_catalog"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "buyers":
            table = table.drop("customer_city").withColumn("segment", F.lit("x"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    text = str(jobs.table_shapes(spark, str(tmp_path)).collect())
    assert "segment" in text and "customer_city" not in text


def test_streams_read_tables_of_several_part_files(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/prediction_log.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/in/prediction_log.parquet")
    query = file_stream(spark, f"{tmp_path}/in", "prediction_log").writeStream.format("parquet").option(
        "checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out")
    query.awaitTermination(120)
    assert spark.read.parquet(f"{tmp_path}/out").count() == table.count()


def test_drift_lines_are_numbered_and_end_with_a_recommendation(spark):
    drift = spark.createDataFrame(
        [("state", "categorical", None, False, "stable", None, None, None, None, ["XX"], []),
         ("Recency", "numerical", 0.31, True, "drift", 1.0, 2.0, 0.5, None, None, None)],
        "feature string, feature_type string, psi double, drift_detected boolean, status string, ref_mean double, new_mean double,"
        "ref_std double, new_std double, new_categories array<string>, missing_categories array<string>")
    lines = monitoring.drift_report(drift, ["Recency", "state"]).collect()
    assert [(r.line_no, r.feature, r.status) for r in lines] == [(1, "Recency", "drift"), (2, "state", "stable"), (3, None, "drift")]
    assert "0.3100" in lines[0].line and "undefined" in lines[1].line and "XX" in lines[1].line and "retraining" in lines[2].line


def test_summary_of_an_upload_nobody_can_be_scored_in(spark):
    empty = spark.createDataFrame([], "is_churn int, churn_probability double")
    assert tuple(monitoring.upload_summary(empty).first()) == (0, 0, None)

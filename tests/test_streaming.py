"""Streams equal their batch counterparts, and a restart adds no duplicate output."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import random

import pytest

from churnwise.config import DEFAULT_CONFIG, BoostingParams
from churnwise.models import training
from churnwise.operators import monitoring as mon
from churnwise.session import new_output_dir
from churnwise.sources import schemas
from churnwise.sources.tables import read_clean
from churnwise.streaming import jobs as streams

CFG = dataclasses.replace(DEFAULT_CONFIG, boosting=BoostingParams(rounds=4, min_rows_per_leaf=2))


def _land(spark, rows, schema, path):
    """Write rows as one Parquet file, the way files land in the source folder."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    path = path.removeprefix("file:")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pdf = spark.createDataFrame(rows, schema).toPandas()
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")


def _request(i, rng, as_of="2023-06-01T00:00:00"):
    # A made-up scoring request with two customers.
    txs = []
    for person in (f"p{i}a", f"p{i}b"):
        for k in range(rng.randint(1, 3)):
            txs.append({"order_id": f"o{i}{person}{k}", "order_purchase_timestamp": f"2023-0{rng.randint(1, 5)}-1{k} 10:00:00",
                        "customer_id": f"c{person}{k}", "customer_unique_id": person, "customer_state": rng.choice(["SP", "RJ"]),
                        "product_id": "p1", "product_category_name": rng.choice(["toys", "books"]), "order_item_id": 1,
                        "price": rng.uniform(5, 50), "freight_value": 3.0, "payment_type": "credit_card",
                        "payment_value": rng.uniform(5, 60)})
    return (f"req-{i}", dt.datetime(2023, 6, 1, 0, i), "api", json.dumps({"current_date": as_of, "transactions": txs}))


@pytest.fixture(scope="module")
def model_path(spark):
    rows = [(f"u{i}", i % 180, 1 + i % 4, 10.0 * i, 5.0, 1, 1, 2.0, 100, 0.5, 0, "SP", "toys", "voucher", int(i % 180 > 90))
            for i in range(60)]
    cols = ("customer_unique_id string, Recency long, Frequency long, Monetary double, avg_order_value double, "
            "total_items_purchased long, num_unique_products long, avg_freight_value double, "
            "time_since_first_purchase_days long, order_velocity_per_month double, avg_review_score int, "
            "customer_state string, most_frequent_product_category string, payment_type_mode string, is_churn int")
    model = training.train(spark.createDataFrame(rows, cols), CFG)
    return training.save_model(model, new_output_dir(spark, "stream-model"), CFG)


def test_request_stream_equals_batch_and_survives_restart(spark, model_path):
    rng = random.Random(3)
    first = [_request(i, rng) for i in range(6)]
    first.append(first[2])  # delivered twice
    first.append(("req-bad", dt.datetime(2023, 6, 1), "api", '{"current_date": "2023-06-01'))
    source = new_output_dir(spark, "requests-in")
    out, ckpt = new_output_dir(spark, "requests-out"), new_output_dir(spark, "requests-ckpt")
    _land(spark, first, schemas.SCORE_REQUESTS, f"{source}/score_requests-1.parquet")
    streams.start_request_scoring(spark, source, model_path, out, ckpt, CFG).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_stream_predictions(spark, out).collect())

    model, _ = training.load_model(spark, model_path)
    batch = spark.createDataFrame(first, schemas.SCORE_REQUESTS).distinct()
    want, rejected = streams.score_request_batch(batch, model, CFG)
    assert got == sorted(tuple(r) for r in want.collect())
    assert len(got) == 12 and rejected.count() == 1

    second = [_request(9, rng), first[0]]
    _land(spark, second, schemas.SCORE_REQUESTS, f"{source}/score_requests-2.parquet")
    streams.start_request_scoring(spark, source, model_path, out, ckpt, CFG).awaitTermination()
    again = streams.read_stream_predictions(spark, out).collect()
    assert len(again) == 14
    assert len({(r.request_id, r.customer_unique_id) for r in again}) == 14


def test_log_summary_stream_equals_batch(spark, sf0001):
    log = read_clean(spark, sf0001, "prediction_log")
    source = new_output_dir(spark, "log-in")
    import os
    import shutil

    local = source.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    shutil.copy(f"{sf0001}/prediction_log.parquet", f"{local}/prediction_log-1.parquet")
    log_dir, ckpt = new_output_dir(spark, "log-out"), new_output_dir(spark, "log-ckpt")
    streams.start_log_summaries(spark, source, log_dir, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_summary_log(spark, log_dir).collect())
    want = sorted(tuple(r) for r in mon.prediction_summary(mon.ok_predictions(log), ["batch_id"]).collect())
    _same_summaries(got, want)
    streams.start_log_summaries(spark, source, log_dir, ckpt).awaitTermination()
    _same_summaries(sorted(tuple(r) for r in streams.read_summary_log(spark, log_dir).collect()), want)


def _same_summaries(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and g[6:] == w[6:]
        assert g[5] == pytest.approx(w[5], rel=1e-12)


def test_ids_seen_are_kept_on_disk(spark, sf0001):
    """The query uses the disk store, and the session keeps its own setting."""
    setting, work = "spark.sql.streaming.stateStore.providerClass", new_output_dir(spark, "stream-state")
    before = spark.conf.get(setting)
    query = streams.start_log_summaries(spark, sf0001, f"{work}/log", f"{work}/checkpoint")
    query.awaitTermination()
    assert any("rocksdb" in name.lower() for state in query.lastProgress["stateOperators"] for name in state["customMetrics"])
    assert spark.conf.get(setting) == before

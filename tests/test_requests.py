"""Validation of scoring requests: accepted rows are typed, rejected ones carry a reason."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from churnwise.sources.requests import validate_requests


def _tx(**over):
    # A made-up transaction for the test.
    tx = {"order_id": "o1", "order_purchase_timestamp": "2023-05-01T10:00:00", "customer_id": "c1",
          "customer_unique_id": "u1", "customer_state": "PR", "product_id": "p1",
          "product_category_name": "garden", "order_item_id": 1, "price": 81.25, "freight_value": 4.5,
          "payment_type": "voucher", "payment_value": 85.75}
    tx.update(over)
    return tx


def _requests(spark, bodies):
    rows = [(f"r{i}", dt.datetime(2023, 6, 1), "api", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp_ntz, source string, body string")


def test_valid_and_invalid_requests(spark):
    bodies = [
        json.dumps({"current_date": "2023-06-01 00:00:00", "transactions": [_tx(), _tx(order_item_id="2", price="59.90", coupon="x")]}),
        json.dumps({"current_date": "2023-06-01T00:00:00.123456", "transactions": [_tx(price=None)]}),
        '{"current_date": "2023-06-01T00:00:00", "transactions": [{"order_id": "o1"',
        json.dumps({"current_date": "2023-06-01T00:00:00", "transactions": []}),
        json.dumps({"transactions": [_tx()]}),
        json.dumps({"current_date": "01/06/2023 00:00", "transactions": [_tx()]}),
        json.dumps({"current_date": "2023-06-01T00:00:00", "transactions": [_tx(customer_state=None)]}),
        json.dumps({"current_date": "2023-06-01T00:00:00", "transactions": [_tx(price="59,90")]}),
        json.dumps({"current_date": "2023-06-01T00:00:00", "transactions": [_tx(order_item_id="1.5")]}),
        json.dumps([1, 2]),
    ]
    out = {(r.request_id, r.tx_index): r for r in validate_requests(_requests(spark, bodies)).collect()}
    r0 = out[("r0", 1)]
    assert r0.order_item_id == 2 and r0.price == 59.9 and r0.reject_reason is None
    assert r0.as_of == dt.datetime(2023, 6, 1) and r0.order_purchase_timestamp == dt.datetime(2023, 5, 1, 10)
    assert out[("r1", 0)].price is None and out[("r1", 0)].reject_reason is None
    for i in range(2, 10):
        row = out[(f"r{i}", None)]
        assert row.reject_reason and row.order_id is None, i
    assert len(out) == 2 + 1 + 8


def test_each_body_is_parsed_once(spark, tmp_path, capsys):
    _requests(spark, [json.dumps({"current_date": "2023-06-01T00:00:00", "transactions": [_tx()]})]).write.parquet(f"{tmp_path}/requests")
    validate_requests(spark.read.parquet(f"{tmp_path}/requests")).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_rejections_per_reason(spark, sf001):
    from churnwise.plans import jobs

    rows = jobs.request_rejections(spark, sf001).collect()
    validated = jobs.validate_score_requests(spark, sf001)
    rejected = validated.filter("reject_reason IS NOT NULL").count()
    assert sum(r.requests for r in rows) == rejected
    assert all(r.reject_reason for r in rows)


def _python_validation(body):
    """The validation rules restated in plain Python: (as_of, rows) or None when invalid."""
    import re

    time_re = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
    number_re = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def as_time(v):
        if not isinstance(v, str) or not time_re.fullmatch(v):
            return None
        try:
            return dt.datetime.fromisoformat(v.replace("T", " "))
        except ValueError:
            return None

    try:
        j = json.loads(body)
    except ValueError:
        return None
    if not isinstance(j, dict) or as_time(j.get("current_date")) is None:
        return None
    txs = j.get("transactions")
    if not isinstance(txs, list) or not txs:
        return None
    rows = []
    for t in txs:
        if not isinstance(t, dict):
            return None
        if any(t.get(f) is None for f in ("order_id", "order_purchase_timestamp", "customer_id",
                                          "customer_unique_id", "customer_state")):
            return None
        row = {}
        for f, v in t.items():
            if v is None:
                continue
            if f == "order_purchase_timestamp":
                row[f] = as_time(v)
            elif f == "order_item_id":
                ok = (isinstance(v, int) and not isinstance(v, bool)) or (
                    isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v))
                row[f] = int(v) if ok else None
            elif f in ("price", "freight_value", "payment_value"):
                ok = (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
                    isinstance(v, str) and number_re.fullmatch(v))
                row[f] = float(v) if ok else None
            else:
                continue
            if row[f] is None:
                return None
        rows.append(row)
    return as_time(j["current_date"]), rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_validation_matches_plain_python(spark, data_root, size):
    import pyarrow.parquet as pq

    from churnwise.plans import jobs

    raw = pq.read_table(f"{data_root}/{size}/score_requests.parquet").to_pandas().drop_duplicates()
    want = {r.request_id: _python_validation(r.body) for r in raw.itertuples()}
    got_rows = jobs.validate_score_requests(spark, f"{data_root}/{size}").collect()
    accepted = {r.request_id for r in got_rows if r.reject_reason is None}
    assert accepted == {k for k, v in want.items() if v is not None}
    assert {r.request_id for r in got_rows} == set(want)
    for r in got_rows:
        if r.reject_reason is not None:
            continue
        as_of, rows = want[r.request_id]
        assert r.as_of == as_of
        expected = rows[r.tx_index]
        for f, v in expected.items():
            assert getattr(r, f) == pytest.approx(v) if isinstance(v, float) else getattr(r, f) == v, (f, v)

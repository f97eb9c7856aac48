"""The labelled training table against its reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.operators import features as feat
from churnwise.sources.tables import OrderTables


def _tables(spark, orders, buyers, lines, payments, products):
    from churnwise.sources import schemas

    return OrderTables(
        orders=spark.createDataFrame(orders, schemas.SHOP_ORDERS),
        buyers=spark.createDataFrame(buyers, schemas.BUYERS),
        lines=spark.createDataFrame(lines, schemas.ORDER_LINES),
        products=spark.createDataFrame(products, schemas.PRODUCT_CATALOG),
        payments=spark.createDataFrame(payments, schemas.ORDER_PAYMENTS),
    )


@pytest.fixture(scope="module")
def edge_tables(spark):
    # Four made-up customers around the as-of time 2018-06-01 00:00:00.
    orders = [
        ("o1", "c1", "delivered", "2018-05-02 00:00:00", None, None, None),
        ("o1b", "c1b", "delivered", "2018-08-30T00:00:00", None, None, None),
        ("o2", "c2", "created", "2018-05-31 23:00:00", None, None, None),
        ("o3", "c3", "delivered", "2017-12-03 00:00:00", None, None, None),
        ("o3b", "c3b", "delivered", "2018-06-01 00:00:00", None, None, None),
        ("o4", "c4", "delivered", "2017-12-02 23:59:59", None, None, None),
        ("o5", "c5", "delivered", "n/a", None, None, None),
    ]
    buyers = [
        ("c1", "u1", "01000", "city", "SP"), ("c1b", "u1", "01000", "city", "SP"),
        ("c2", "u2", "01000", "city", None), ("c3", "u3", "01000", "city", "RJ"),
        ("c3b", "u3", "01000", "city", "RJ"), ("c4", "u4", "01000", "city", "MG"),
        ("c5", "u5", "01000", "city", "MG"),
    ]
    lines = [
        ("o1", 1, "pb", "s", None, 10.0, 10.0),
        ("o1", 2, "pa", "s", None, 20.0, 20.0),
        ("o3", 1, "pa", "s", None, 40.0, 5.0),
    ]
    payments = [("o1", 1, "voucher", 1, 30.0), ("o1", 2, "boleto", 1, 70.0), ("o3", 1, "boleto", 1, 40.0)]
    products = [("pa", "a", None, None, None, None), ("pb", "b", None, None, None, None)]
    return _tables(spark, orders, buyers, lines, payments, products)


def test_edge_features_and_labels(spark, edge_tables):
    as_of = dt.datetime(2018, 6, 1)
    feats = feat.customer_features(edge_tables, as_of, keep_activity=True)
    labelled = feat.churn_labels(
        feat.order_view(edge_tables), feats, as_of)
    rows = {r.customer_unique_id: r for r in labelled.collect()}
    assert set(rows) == {"u1", "u2", "u3"}
    u1 = rows["u1"]
    assert (u1.Recency, u1.Frequency, u1.total_items_purchased, u1.Monetary) == (30, 1, 4, 200.0)
    assert (u1.avg_order_value, u1.num_unique_products, u1.avg_freight_value) == (50.0, 2, 15.0)
    assert (u1.most_frequent_product_category, u1.payment_type_mode, u1.is_churn) == ("a", "boleto", 0)
    u2 = rows["u2"]
    assert (u2.Recency, u2.total_items_purchased, u2.Monetary) == (0, 0, 0.0)
    assert u2.avg_order_value is None and u2.avg_freight_value is None
    assert u2.order_velocity_per_month is None
    assert (u2.customer_state, u2.most_frequent_product_category, u2.payment_type_mode) == (
        "unknown", "unknown", "unknown")
    assert u2.is_churn == 1
    u3 = rows["u3"]
    assert (u3.Recency, u3.Frequency, u3.Monetary, u3.is_churn) == (180, 1, 40.0, 0)
    assert u3.order_velocity_per_month == pytest.approx(1 / 6)


def test_rows_at_or_after_as_of_never_change_features(spark, edge_tables):
    as_of = dt.datetime(2018, 6, 1)
    before = feat.customer_features(edge_tables, as_of).collect()
    extra = spark.createDataFrame(
        [("o9", "c1", "delivered", "2018-06-01 00:00:00", None, None, None)],
        edge_tables.orders.schema)
    grown = OrderTables(edge_tables.orders.unionByName(extra), edge_tables.buyers,
                        edge_tables.lines, edge_tables.products, edge_tables.payments)
    after = feat.customer_features(grown, as_of).collect()
    assert sorted(before) == sorted(after)


def test_features_at_several_times_equal_separate_runs(spark, sf0001):
    from churnwise.sources.tables import read_order_tables

    tables = read_order_tables(spark, sf0001)
    times = [dt.datetime(2022, 7, 1), dt.datetime(2023, 3, 1), dt.datetime(2023, 5, 1)]
    both = feat.features_at_times(tables, times).collect()
    for t in times:
        want = sorted(tuple(r) for r in feat.customer_features(tables, t).collect())
        got = sorted(tuple(r)[1:] for r in both if r.as_of == t)
        assert got == want

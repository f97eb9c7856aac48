"""The audit of raw tables: faulty rows are written aside under the check they fail."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise.operators.audit import count_faults, write_faults
from churnwise.session import new_output_dir


def test_rows_are_set_aside_by_check(spark):
    """Made-up exports: one order sent three times with an impossible month, one line of a missing order and product."""
    tables = {
        "shop_orders": spark.createDataFrame([("o1", "c1", "2023-13-01 00:00:00")] * 3 + [("o2", "c2", None)],
                                             "order_id string, customer_id string, order_purchase_timestamp string"),
        "buyers": spark.createDataFrame([("c1",), ("c3",)], "customer_id string"),
        "order_lines": spark.createDataFrame([("o1", None), ("o1", "p1"), ("O1", "p2")], "order_id string, product_id string"),
        "order_payments": spark.createDataFrame([], "order_id string"),
        "product_catalog": spark.createDataFrame([("p1",)], "product_id string"),
    }
    faults = write_faults(tables, new_output_dir(spark, "faults"))
    got = {(r.table_name, r.check_name): r.faulty_rows for r in count_faults(faults).collect()}
    assert len(got) == 11
    assert {k: n for k, n in got.items() if n} == {
        ("shop_orders", "repeated"): 2, ("shop_orders", "unreadable_time"): 1, ("shop_orders", "no_buyer"): 1, ("shop_orders", "no_lines"): 1,
        ("shop_orders", "no_payments"): 2, ("buyers", "no_order"): 1, ("order_lines", "no_order"): 1, ("order_lines", "unknown_product"): 1}
    assert [r.order_id for r in faults["order_lines"].where(F.col("check_name") == "unknown_product").collect()] == ["O1"]

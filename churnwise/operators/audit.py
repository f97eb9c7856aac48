"""Audit of the raw order tables: repeated rows, broken references and unreadable times.

Each table is reduced to its different rows once.  References are checked
against the distinct ids of the other table, and every faulty row is written
aside under the name of each check it fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.times import parse_time

#: (table, check, id column, table that must hold the id)
REFERENCES = (
    ("shop_orders", "no_buyer", "customer_id", "buyers"),
    ("shop_orders", "no_lines", "order_id", "order_lines"),
    ("shop_orders", "no_payments", "order_id", "order_payments"),
    ("buyers", "no_order", "customer_id", "shop_orders"),
    ("order_lines", "no_order", "order_id", "shop_orders"),
    ("order_payments", "no_order", "order_id", "shop_orders"),
    ("order_lines", "unknown_product", "product_id", "product_catalog"),
)

#: Exports in which a row may be sent twice.
REPEATING = ("shop_orders", "order_lines", "order_payments")


def faulty_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The different rows of table ``name`` that fail a check, once per check: ``check_name`` and ``faulty_rows``.

    ``faulty_rows`` is 1, or for the check ``repeated`` the number of rows
    beyond the first.  A null id refers to nothing and fails no check.
    """
    columns = tables[name].columns
    rows, failed = tables[name].groupBy(*columns).agg(F.count("*").alias("_rows")), {}
    for i, (_, check, key, other) in enumerate(r for r in REFERENCES if r[0] == name):
        known = tables[other].select(F.col(key).alias(f"_id{i}")).distinct()
        rows = rows.join(known, F.col(key) == F.col(f"_id{i}"), "left")
        failed[check] = F.col(key).isNotNull() & F.col(f"_id{i}").isNull()
    if name == "shop_orders":
        text = F.col("order_purchase_timestamp")
        failed["unreadable_time"] = text.isNotNull() & parse_time(text).isNull()
    if name in REPEATING:
        failed["repeated"] = F.col("_rows") > 1
    found: list[Column] = [F.when(condition, check) for check, condition in failed.items()]
    return rows.select(*columns, "_rows", F.explode(F.array_compact(F.array(*found))).alias("check_name")).select(
        *columns, "check_name", F.when(F.col("check_name") == "repeated", F.col("_rows") - 1).otherwise(1).cast("long").alias("faulty_rows"))


def write_faults(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write each table's faulty rows to ``path/<table>/check_name=<check>`` and return them read back."""
    written = {}
    for name in dict.fromkeys(r[0] for r in REFERENCES):
        rows = faulty_rows(tables, name)
        rows.write.partitionBy("check_name").parquet(f"{path}/{name}")
        written[name] = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}")
    return written


def count_faults(faults: dict[str, DataFrame]) -> DataFrame:
    """Faulty rows per table and check, zeros included."""
    spark = next(iter(faults.values())).sparkSession
    checks = [r[:2] for r in REFERENCES] + [("shop_orders", "unreadable_time")] + [(name, "repeated") for name in REPEATING]
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(name).alias("table_name"), "check_name").agg(F.sum("faulty_rows").alias("faulty_rows")) for name, rows in faults.items()])
    return spark.createDataFrame(checks, "table_name string, check_name string").join(
        counts, ["table_name", "check_name"], "left").fillna(0, ["faulty_rows"])

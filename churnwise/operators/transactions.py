"""The transaction view and the order-level views derived from raw exports.

The transaction view has one row per order x line x payment: every order is
left-joined to its buyer, to its lines (with the product category) and to its
payments, so an order with m lines and n payments yields m x n rows and orders
lacking lines or payments survive with nulls.  Feature semantics are defined
over this grain.

Join plan: orders meet buyers on ``customer_id`` while still one row per order,
then lines and payments on ``order_id``.  The catalog is joined to lines on
``product_id``; adaptive execution broadcasts it when its measured size is
small and otherwise splits the hot product's partition (skew join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.times import parse_time
from churnwise.sources.schemas import TRANSACTION_FIELDS
from churnwise.sources.tables import OrderTables

T_COL = "t"
# Flag of exactly one transaction row per order (its first line and first payment).
ORDER_FIRST = "_order_first"


def timed_orders(orders: DataFrame) -> DataFrame:
    """Orders with their purchase time parsed into ``t`` (null when unparseable)."""
    return orders.withColumn(T_COL, parse_time(F.col("order_purchase_timestamp")))


def orders_with_time(tables: OrderTables) -> DataFrame:
    """Deduplicated orders (order_id, customer_id, t), partitioned by customer_id."""
    o = tables.order_rows(("customer_id", "order_purchase_timestamp"))
    return o.select("order_id", "customer_id", parse_time(F.col("order_purchase_timestamp")).alias(T_COL))


def order_view(tables: OrderTables) -> DataFrame:
    """One row per order with its buyer: order_id, customer_id, t, person, city, state."""
    return orders_with_time(tables).join(tables.buyer_rows(), "customer_id", "left")


def item_view(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product category."""
    p = products.select("product_id", "product_category_name")
    return lines.join(p, "product_id", "left")


def build_transactions(tables: OrderTables, order_filter: Column | None = None) -> DataFrame:
    """The joined transaction view with ``t`` and the twelve flat fields.

    ``order_filter`` (over the purchase time ``t``) is applied to the orders
    before any join, and lines and payments of other orders are dropped before
    they are deduplicated, sorted or joined.
    """
    orders, needed = order_view(tables), None
    if order_filter is not None:
        orders = orders.filter(order_filter)
        needed = timed_orders(tables.orders).filter(order_filter)
    # Lines and payments arrive partitioned by order_id, so these windows add no shuffle.
    first_line = F.row_number().over(Window.partitionBy("order_id").orderBy("order_item_id")) == 1
    first_pay = F.row_number().over(Window.partitionBy("order_id").orderBy("payment_sequential")) == 1
    items = item_view(tables.line_rows(("product_id", "price", "freight_value"), needed)
                      .withColumn("_first_line", first_line), tables.product_rows())
    pays = tables.payment_rows(("payment_type", "payment_value"), needed).withColumn("_first_pay", first_pay)
    return (
        orders.join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .select(
            "order_id",
            F.col(T_COL).alias("order_purchase_timestamp"),
            "customer_id",
            "customer_unique_id",
            "customer_state",
            "product_id",
            "product_category_name",
            "order_item_id",
            "price",
            "freight_value",
            "payment_type",
            "payment_value",
            F.col(T_COL),
            "payment_sequential",
            (F.coalesce("_first_line", F.lit(True)) & F.coalesce("_first_pay", F.lit(True))).alias(ORDER_FIRST),
        )
    )


def flat_transactions(tx: DataFrame) -> DataFrame:
    """Project the twelve flat transaction fields, in record order."""
    return tx.select(*TRANSACTION_FIELDS)


def latest_purchase(orders: DataFrame):
    """The latest parsed purchase time over all orders (a driver-side scalar).

    Repeated rows cannot change a maximum, so the raw table is read as stored.
    """
    row = orders.agg(F.max(parse_time(F.col("order_purchase_timestamp"))).alias("m")).first()
    return row["m"] if row else None


def customer_history(tx: DataFrame, people: DataFrame) -> DataFrame:
    """All transaction rows of the given people (a semi-join on the key)."""
    return tx.join(people.select("customer_unique_id").distinct(), "customer_unique_id", "left_semi")


def sample_transaction_people(tx: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """People of ``n`` transaction rows drawn uniformly without replacement.

    A transaction row is identified by (order, line item, payment sequence).
    Each row gets a pseudo-random priority from a seeded hash of that identity,
    so the draw depends on the seed and the data only, never on partitioning,
    and the n smallest priorities are a uniform draw.  Rows of heavy buyers are
    more numerous and therefore likelier to be drawn.  The top-n is a bounded
    per-partition heap followed by one merge, not a global sort.
    """
    ident = [F.col("order_id"), F.col("order_item_id"), F.col("payment_sequential")]
    picked = (
        tx.filter(F.col("customer_unique_id").isNotNull())
        .withColumn("_priority", F.xxhash64(F.lit(seed), *ident))
        .orderBy("_priority", *ident)
        .limit(n)
    )
    return picked.select("customer_unique_id").distinct()

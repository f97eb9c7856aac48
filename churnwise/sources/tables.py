"""Readers of the raw churn tables.

Every table is read with its explicit schema.  Order exports may repeat rows
exactly; ``read_order_tables`` removes such copies once, at the source, so no
operator downstream counts a repeated row twice.  The buyers and catalog
exports carry a unique key and are read as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources import schemas

# Key of each order export; rows equal in it are exact copies of each other.
COPY_KEYS = {
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "score_requests": ("request_id",),
    "prediction_log": ("prediction_id",),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its fixed schema (Parquet, or headered CSV)."""
    schema = schemas.RAW_SCHEMAS[name]
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(
            f"{data_dir.rstrip('/')}/{name}.csv")
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Keep one row of each group of identical rows.

    A full-row distinct is a hash aggregation on all columns, partially
    combined before the shuffle; deduplicating on the copy key alone would
    need ``first()`` over text columns, which plans as a slower sort
    aggregation.
    """
    return df.distinct()


def read_clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with repeated rows counted once."""
    df = read_table(spark, data_dir, name)
    if name in COPY_KEYS:
        return drop_copies(df, name)
    return df


def clean_projection(df: DataFrame, name: str, cols: list[str], partition_by: list[str] | None = None,
                     orders: DataFrame | None = None) -> DataFrame:
    """The needed columns of a raw table with repeated rows counted once.

    Rows equal in the table's copy key are exact copies, so the distinct rows
    of any projection that includes the key are the deduplicated rows: only
    the needed columns are read.  Repartitioning by the next join key first
    lets one shuffle serve both the deduplication and that join.  With
    ``orders``, only rows of those orders are kept, before anything is
    deduplicated.
    """
    keys = list(COPY_KEYS.get(name, ()))
    wanted = keys + [c for c in cols if c not in keys]
    proj = df.select(*wanted)
    if orders is not None:
        proj = proj.join(orders.select("order_id"), "order_id", "left_semi")
    if not keys:
        return proj
    if partition_by:
        proj = proj.repartition(*partition_by)
    return proj.distinct()


@dataclass(frozen=True)
class OrderTables:
    """The five order tables behind every customer feature, as stored.

    The accessors return deduplicated projections partitioned for their
    first join: orders by ``customer_id`` (they meet buyers first), lines and
    payments by ``order_id``.
    """

    orders: DataFrame
    buyers: DataFrame
    lines: DataFrame
    products: DataFrame
    payments: DataFrame

    def order_rows(self, cols=("customer_id", "order_purchase_timestamp")) -> DataFrame:
        return clean_projection(self.orders, "shop_orders", list(cols), ["customer_id"])

    def line_rows(self, cols=("product_id", "price", "freight_value"), orders: DataFrame | None = None) -> DataFrame:
        return clean_projection(self.lines, "order_lines", list(cols), ["order_id"], orders)

    def payment_rows(self, cols=("payment_type", "payment_value"), orders: DataFrame | None = None) -> DataFrame:
        return clean_projection(self.payments, "order_payments", list(cols), ["order_id"], orders)

    def buyer_rows(self, cols=("customer_unique_id", "customer_city", "customer_state")) -> DataFrame:
        return self.buyers.select("customer_id", *[c for c in cols if c != "customer_id"])

    def product_rows(self, cols=("product_category_name",)) -> DataFrame:
        return self.products.select("product_id", *[c for c in cols if c != "product_id"])


def read_order_tables(spark: SparkSession, data_dir: str) -> OrderTables:
    """The five order tables as stored (deduplicated by the accessors)."""
    return OrderTables(
        orders=read_table(spark, data_dir, "shop_orders"),
        buyers=read_table(spark, data_dir, "buyers"),
        lines=read_table(spark, data_dir, "order_lines"),
        products=read_table(spark, data_dir, "product_catalog"),
        payments=read_table(spark, data_dir, "order_payments"),
    )


def read_transaction_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded flat transaction file (headered text, twelve fields).

    The schema is fixed; time text is parsed with the accepted layouts and
    unparseable values become null.  Quoted fields may hold line breaks.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from churnwise.functions.times import parse_time

    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "order_purchase_timestamp" else f.dataType)
        for f in schemas.TRANSACTION.fields
    ])
    raw = spark.read.schema(text_schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return raw.withColumn("order_purchase_timestamp", parse_time(F.col("order_purchase_timestamp")))

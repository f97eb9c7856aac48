"""Explicit schemas of the raw order exports, requests, transactions and logs.

Times in the order exports arrive as text in more than one layout, so they are
read as strings and parsed by ``churnwise.functions.times``.
"""

from __future__ import annotations

from pyspark.sql import types as T

BUYERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.StringType()),
    T.StructField("order_delivered_customer_date", T.StringType()),
    T.StructField("order_estimated_delivery_date", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
])

ORDER_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", T.DoubleType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_length", T.IntegerType()),
    T.StructField("product_description_length", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

SERVED_FEATURES = T.StructType([
    T.StructField("recency", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("total_items_purchased", T.LongType()),
    T.StructField("num_unique_products", T.LongType()),
    T.StructField("avg_freight_value", T.DoubleType()),
    T.StructField("time_since_first_purchase_days", T.LongType()),
    T.StructField("order_velocity_per_month", T.DoubleType()),
    T.StructField("avg_review_score", T.LongType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("most_frequent_product_category", T.StringType()),
    T.StructField("payment_type_mode", T.StringType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("prediction_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("inference_time_ms", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("features", SERVED_FEATURES),
])

RAW_SCHEMAS = {
    "buyers": BUYERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "product_catalog": PRODUCT_CATALOG,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
}

# The five order tables that feed features, in the order they are profiled.
ORDER_TABLES = ("buyers", "shop_orders", "order_lines", "product_catalog", "order_payments")

# The flat transaction record: the five required fields first, then the optional ones.
TRANSACTION_REQUIRED = (
    "order_id", "order_purchase_timestamp", "customer_id", "customer_unique_id", "customer_state",
)
TRANSACTION_OPTIONAL = (
    "product_id", "product_category_name", "order_item_id", "price", "freight_value",
    "payment_type", "payment_value",
)
TRANSACTION_FIELDS = TRANSACTION_REQUIRED + TRANSACTION_OPTIONAL

TRANSACTION = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_value", T.DoubleType()),
])

PREDICTIONS = T.StructType([
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("is_churn", T.IntegerType()),
])

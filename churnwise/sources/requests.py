"""Parsing and validation of scoring requests.

A request body is a JSON object ``{"current_date": TEXT, "transactions": [...]}``.
Valid requests become one typed transaction row each, carrying the request's
as-of time (``current_date`` is renamed ``as_of`` as soon as it is parsed);
invalid requests are kept as a single row with a rejection reason, so nothing
is dropped silently.  Parsing is ``from_json`` with every transaction field
read as text, then checked and cast with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.times import parse_time
from churnwise.sources.schemas import TRANSACTION, TRANSACTION_FIELDS, TRANSACTION_REQUIRED

# Numbers as JSON numbers or text with an optional sign, a dot for decimals and an exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integers as JSON integers or integer text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

BODY_SCHEMA = T.StructType([
    T.StructField("current_date", T.StringType()),
    T.StructField("transactions", T.ArrayType(T.StructType([
        T.StructField(f, T.StringType()) for f in TRANSACTION_FIELDS
    ]))),
])

REQUEST_ROWS = T.StructType(
    [T.StructField("request_id", T.StringType()), T.StructField("tx_index", T.IntegerType()),
     T.StructField("as_of", T.TimestampNTZType())]
    + list(TRANSACTION.fields)
    + [T.StructField("reject_reason", T.StringType())]
)


def _typed(field: str, text: Column) -> tuple[Column, Column]:
    """(typed value, is-invalid flag) of one transaction field given as text."""
    dtype = TRANSACTION[field].dataType
    if isinstance(dtype, T.TimestampNTZType):
        value = parse_time(text)
    elif isinstance(dtype, T.IntegerType):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    else:
        value = text
    return value, text.isNotNull() & value.isNull()


def _transaction_checks(tx: Column) -> tuple[Column, Column]:
    """(missing-required flag, bad-value flag) of one transaction struct."""
    missing = tx.isNull()
    for f in TRANSACTION_REQUIRED:
        missing = missing | tx[f].isNull()
    bad = F.lit(False)
    for f in TRANSACTION_FIELDS:
        bad = bad | _typed(f, tx[f])[1]
    return missing, bad


def validate_requests(requests: DataFrame) -> DataFrame:
    """Typed transaction rows of valid requests and one rejected row per invalid request.

    Columns: request_id, tx_index, as_of, the twelve transaction fields and
    reject_reason (null for accepted rows).
    """
    parsed = requests.select(
        "request_id",
        F.json_object_keys("body").isNotNull().alias("_is_object"),
        F.from_json("body", BODY_SCHEMA).alias("_j"),
    ).select(
        "request_id", "_is_object",
        parse_time(F.col("_j.current_date")).alias("as_of"),
        F.col("_j.current_date").alias("_date_text"),
        F.col("_j.transactions").alias("_txs"),
    )
    missing_any = F.exists("_txs", lambda t: _transaction_checks(t)[0])
    bad_any = F.exists("_txs", lambda t: _transaction_checks(t)[1])
    reason = (
        F.when(~F.col("_is_object"), "body is not a JSON object")
        .when(F.col("_date_text").isNull(), "current_date is missing")
        .when(F.col("as_of").isNull(), "current_date is not a valid time")
        .when(F.col("_txs").isNull(), "transactions is missing or not a list")
        .when(F.size("_txs") == 0, "transactions is empty")
        .when(missing_any, "a transaction lacks a required field")
        .when(bad_any, "a transaction field has an invalid value")
    )
    checked = parsed.withColumn("reject_reason", reason)
    # A rejected request yields one row without a transaction, so each body is parsed once.
    rows = checked.select("request_id", "as_of", "reject_reason", F.posexplode_outer(
        F.when(F.col("reject_reason").isNull(), F.col("_txs"))).alias("tx_index", "_tx"))
    return rows.select("request_id", "tx_index", "as_of",
                       *[_typed(f, F.col("_tx")[f])[0].alias(f) for f in TRANSACTION_FIELDS], "reject_reason")


def accepted_transactions(validated: DataFrame) -> DataFrame:
    """The transaction rows of valid requests, with ``t`` set to the purchase time."""
    return validated.filter(F.col("reject_reason").isNull()).withColumn(
        "t", F.col("order_purchase_timestamp"))

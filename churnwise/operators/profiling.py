"""Profiles of the raw tables: shapes, missing values, distributions and rankings.

Each profile is one aggregation job.  Per-column statistics are computed by
unpivoting columns into (column, value) rows first, so one shuffle serves
every column instead of one job per column.  Rankings break ties by value
ascending and use a bounded top-k, never a global sort of row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import KEY
from churnwise.functions.quantiles import exact_percentiles
from churnwise.functions.stats import safe_div
from churnwise.functions.times import whole_days
from churnwise.operators.transactions import T_COL

PERCENT = 100.0


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count and column names of each table (all stored rows)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(df: DataFrame, name: str, exprs: dict[str, Column]) -> DataFrame:
    """One aggregation row per table, unpivoted to (table, column, value)."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[e.alias(c) for c, e in exprs.items()])
    stacked = agg.select(
        F.lit(name).alias("table_name"),
        F.col("_rows"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value"))
            for c in exprs
        ])).alias("_kv"),
    )
    return stacked.select("table_name", "_kv.column_name", "_kv.value", "_rows")


def missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percentage per column with any nulls, largest first per table."""
    parts = []
    for name, df in tables.items():
        counts = _unpivot_counts(df, name, {c: F.count_if(F.col(c).isNull()) for c in df.columns})
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.filter(F.col("value") > 0)
        .select(
            "table_name", "column_name", F.col("value").alias("null_count"),
            (F.lit(PERCENT) * F.col("value") / F.col("_rows")).alias("null_pct"),
        )
        .orderBy("table_name", F.desc("null_count"), "column_name")
    )


def cardinality_profile(tables: dict[str, DataFrame], approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-null values per column and the stored row count.

    Every column of a table is unpivoted to (column, value) rows, so one
    shuffle serves all of its columns.  Exact counts deduplicate the pairs;
    with ``approx_rsd`` each column gets a HyperLogLog++ sketch instead, whose
    memory is fixed however many values there are (and which repeated rows
    cannot change).
    """
    parts = []
    for name, df in tables.items():
        spark = df.sparkSession
        rows = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
            for c in df.columns
        ])).alias("_kv")).select("_kv.column_name", "_kv.v").filter(F.col("v").isNotNull())
        if approx_rsd is None:
            counted = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
            out_name = "distinct_values"
        else:
            counted = pairs.groupBy("column_name").agg(F.approx_count_distinct("v", approx_rsd).alias("_n"))
            out_name = "distinct_estimate"
        cols = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
        per_col = cols.join(counted, "column_name", "left").select(
            "column_name", F.coalesce("_n", F.lit(0)).cast("long").alias(out_name))
        parts.append(per_col.crossJoin(F.broadcast(rows)).select("table_name", "column_name", out_name, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_time_range(orders_t: DataFrame) -> DataFrame:
    """First and last purchase and whole days between, over orders with a time."""
    agg = orders_t.agg(F.min(T_COL).alias("first_purchase"), F.max(T_COL).alias("last_purchase"))
    return agg.withColumn("total_days", whole_days(F.col("first_purchase"), F.col("last_purchase")))


def monthly_orders(orders_t: DataFrame) -> DataFrame:
    """Orders per calendar month of purchase; months without orders are absent."""
    return (
        orders_t.filter(F.col(T_COL).isNotNull())
        .groupBy(F.date_format(T_COL, "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("year_month")
    )


def customer_order_summary(order_view: DataFrame) -> DataFrame:
    """Total orders, distinct people and mean orders per person."""
    return order_view.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct(KEY).alias("unique_customers"),
    ).withColumn("avg_orders_per_customer", safe_div(F.col("total_orders"), F.col("unique_customers")))


def orders_per_person(order_view: DataFrame) -> DataFrame:
    return order_view.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))


def order_frequency(order_view: DataFrame, k: int = 10) -> DataFrame:
    """People per order count, for the k smallest counts."""
    return (
        orders_per_person(order_view)
        .groupBy(F.col("n").alias("order_count"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("order_count")
        .limit(k)
    )


def repeat_share(order_view: DataFrame) -> DataFrame:
    """Count and percentage of one-order and repeat people (both rows always present)."""
    agg = orders_per_person(order_view).agg(
        F.count_if(F.col("n") == 1).alias("one_order"),
        F.count_if(F.col("n") >= 2).alias("repeat"),
    )
    total = F.col("one_order") + F.col("repeat")
    return agg.select(F.explode(F.array(
        F.struct(F.lit("one_order").alias("segment"), F.col("one_order").alias("customers"),
                 safe_div(F.lit(PERCENT) * F.col("one_order"), total).alias("pct")),
        F.struct(F.lit("repeat").alias("segment"), F.col("repeat").alias("customers"),
                 safe_div(F.lit(PERCENT) * F.col("repeat"), total).alias("pct")),
    )).alias("r")).select("r.*")


def _ranked(counts: DataFrame, value_col: str, count_col: str, k: int, rank_col: str) -> DataFrame:
    top = counts.orderBy(F.desc(count_col), F.asc(value_col)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(value_col))
    # The window sorts at most k rows, after the bounded top-k.
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_states(order_view: DataFrame, k: int = 10) -> DataFrame:
    """States ranked by orders, with the number of distinct states on every row."""
    counts = (
        order_view.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"))
    )
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct_states"))
    return _ranked(counts, "customer_state", "orders", k, "state_rank").crossJoin(
        F.broadcast(distinct)).select("state_rank", "customer_state", "orders", "distinct_states")


def top_categories(item_view: DataFrame, k: int = 15) -> DataFrame:
    """Categories ranked by order lines, plus distinct and missing category counts."""
    counts = (
        item_view.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("lines"))
    )
    named = counts.filter(F.col("product_category_name").isNotNull())
    totals = counts.agg(
        F.count_if(F.col("product_category_name").isNotNull()).alias("distinct_categories"),
        F.coalesce(F.sum(F.when(F.col("product_category_name").isNull(), F.col("lines"))), F.lit(0))
        .alias("missing_lines"),
        F.sum("lines").alias("_all"),
    ).withColumn("missing_pct", safe_div(F.lit(PERCENT) * F.col("missing_lines"), F.col("_all")))
    return _ranked(named, "product_category_name", "lines", k, "category_rank").crossJoin(
        F.broadcast(totals)).select(
        "category_rank", "product_category_name", "lines", "distinct_categories",
        F.col("missing_lines").cast("long"), "missing_pct")


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payments and share per non-null payment type, as stored."""
    counts = payments.filter(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"))
    total = counts.agg(F.sum("payments").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select("payment_type", "payments", (F.col("payments") / F.col("_all")).alias("share"))
            .orderBy("payment_type"))


def repeat_customer_span(order_view: DataFrame) -> DataFrame:
    """For people with more than one timed order, whole days from first to last purchase."""
    return (
        order_view.filter(F.col(KEY).isNotNull() & F.col(T_COL).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("orders"), F.min(T_COL).alias("first_purchase"),
             F.max(T_COL).alias("last_purchase"))
        .filter(F.col("orders") > 1)
        .withColumn("days_between", whole_days(F.col("first_purchase"), F.col("last_purchase")))
    )


def most_dormant_customers(tx: DataFrame, k: int = 1) -> DataFrame:
    """The k people whose latest purchase is the oldest, ties by key."""
    last = (
        tx.filter(F.col(T_COL).isNotNull() & F.col(KEY).isNotNull())
        .groupBy(KEY).agg(F.max(T_COL).alias("last_purchase"))
    )
    return last.orderBy("last_purchase", KEY).limit(k)


def describe_values(values: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per ``column_name``.

    ``values`` has rows (column_name, value).  Exact quartiles interpolate
    linearly at position p x (n - 1); with ``approx_accuracy`` they come from a
    bounded-memory quantile sketch and are values present in the data.
    """
    v = F.col("value")
    aggs = [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_std"),
            F.min(v).alias("min"), F.max(v).alias("max")]
    if approx_accuracy is not None:
        aggs.append(F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), approx_accuracy)
                    .cast("array<double>").alias("_q"))
    agg = values.filter(v.isNotNull()).groupBy("column_name").agg(*aggs)
    if approx_accuracy is None:
        q = exact_percentiles(values, ["column_name"], "value", [0.25, 0.5, 0.75]).select(
            "column_name", F.col("percentiles").alias("_q"))
        agg = agg.join(q, "column_name")
    return agg.select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("_std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (column_name, value) rows as doubles."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns
    ])).alias("_kv")).select("_kv.column_name", "_kv.value")


def value_histogram(values: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max] per column, all bins present.

    Bin i covers [min + i w, min + (i + 1) w), the last bin includes max; when
    min equals max every value falls in bin 0.  Ranges are a small per-column
    table broadcast to the binning pass; empty bins are filled from a
    generated sequence.
    """
    v = F.col("value")
    nn = values.filter(v.isNotNull())
    ranges = nn.groupBy("column_name").agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    guess = F.least(F.floor(F.try_divide(v - F.col("lo"), width)).cast("int"), F.lit(bins - 1))
    # Align the arithmetic guess with the printed bounds: lower <= v < upper.
    g = F.col("_guess")
    fixed = (F.when((g > 0) & (v < F.col("lo") + g * width), g - 1)
             .when((g < bins - 1) & (v >= F.col("lo") + (g + 1) * width), g + 1)
             .otherwise(g))
    binned = (
        nn.join(F.broadcast(ranges), "column_name")
        .withColumn("_guess", guess)
        .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(fixed))
        .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select(
        "column_name", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
    )
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
        F.col("lo") + (F.col("bin") + 1) * width)
    return (
        grid.join(binned, ["column_name", "bin"], "left")
        .select("column_name", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 10) -> DataFrame:
    """The first n rows in a total order, numbered 1..n."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    # The window numbers at most n rows, after the bounded top-n.
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *df.columns)

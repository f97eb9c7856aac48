"""Who comes back, and which traits go along with leaving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import KEY, LABEL
from churnwise.functions.quantiles import exact_percentiles
from churnwise.functions.stats import safe_div
from churnwise.operators.transactions import T_COL
from churnwise.session import materialize


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: the cohort's people, and how many of them ordered.

    ``orders`` has the person and purchase time of each order; rows lacking
    either are ignored.  A person is reduced to the set of months with an
    order, so the shuffle carries no single orders.  Months in which nobody
    came back are present with 0, up to the month of the latest order.
    """
    month = F.year(T_COL) * 12 + F.month(T_COL) - 1
    people = orders.where(F.col(KEY).isNotNull() & F.col(T_COL).isNotNull()).groupBy(KEY).agg(
        F.collect_set(month).alias("months")).withColumn("first", F.array_min("months"))
    active = materialize(people.select("first", F.explode("months").alias("month")).groupBy(
        "first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("active")), "cohorts")
    # Everybody orders in the month of joining, so that month's count is the cohort's size.
    sizes = active.where("months_since = 0").select("first", F.col("active").alias("customers"))
    latest = active.agg(F.max(F.col("first") + F.col("months_since")).alias("latest"))
    grid = sizes.crossJoin(F.broadcast(latest)).select(
        "first", "customers", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("first"))).alias("months_since"))
    back = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["first", "months_since"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        "months_since", "customers", back.alias("active_customers"), (back / F.col("customers")).alias("retention"))


def _long(table: DataFrame, columns: Sequence[str], value: Column | None, name: str) -> DataFrame:
    """One row per person and column: its name, its value and the label."""
    cells = [F.struct(F.lit(c).alias("feature"), (value(F.col(c)) if value else F.col(c)).alias(name)) for c in columns]
    return table.select(F.explode(F.array(*cells)).alias("_c"), LABEL).select("_c.*", LABEL)


def churn_patterns(table: DataFrame, numeric: Sequence[str], categorical: Sequence[str], buckets: int = 10) -> DataFrame:
    """The churn rate in each value range or category of every feature of a labelled table.

    A numeric feature is cut at the values that start each of ``buckets`` equal
    shares of its sorted values, so equal values share a range.  Missing values
    form bucket 0.  ``lift`` compares a bucket's churn rate with that of all rows.
    """
    counts = [F.count("*").alias("customers"), F.count_if(F.col(LABEL) == 1).alias("churners")]
    none = F.lit(None)

    values = _long(table, numeric, lambda c: F.round(c.cast("double"), 6), "value")
    starts = exact_percentiles(values, ["feature"], "value", range(buckets),
                               position=lambda k, n: F.floor(F.lit(k) * n / buckets))
    # One row per feature.
    starts = F.broadcast(starts.select("feature", F.array_distinct("percentiles").alias("starts")))
    bucket = F.when(F.col("value").isNull(), 0).otherwise(F.size(F.filter("starts", lambda s: s <= F.col("value"))))
    ranges = values.join(starts, "feature", "left").groupBy("feature", bucket.alias("bucket")).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest"), none.cast("string").alias("category"), *counts)

    texts = _long(table, categorical, None, "category").groupBy("feature", "category").agg(*counts)
    # One row per category by now; nulls sort first and are not counted.
    order = Window.partitionBy("feature").orderBy("category").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    texts = texts.select("feature", F.count("category").over(order).cast("int").alias("bucket"), none.cast("double").alias("lowest"),
                         none.cast("double").alias("highest"), "category", "customers", "churners")

    overall = table.agg(F.avg((F.col(LABEL) == 1).cast("int")).alias("_all"))
    rate = F.col("churners") / F.col("customers")
    return ranges.unionByName(texts).crossJoin(F.broadcast(overall)).select(
        "feature", "bucket", "lowest", "highest", "category", "customers", "churners", rate.alias("churn_rate"),
        safe_div(rate, F.col("_all")).alias("lift"))

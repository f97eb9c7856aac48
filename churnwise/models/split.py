"""Exact, reproducible stratified splits and folds.

Every row gets a seeded hash of its key.  Within each class, rows are ranked
by that hash; the test part takes the lowest ranks up to the class quota, and
folds cycle through the ranks.  Ranks are exact without a global sort: the
hash's top bits cut each class into ordered buckets, bucket sizes (a small
table) give offsets, and rows are numbered only inside their bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def key_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def class_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size x n) in all, shared by largest remainder.

    Each class gets the floor of ``test_size`` times its rows; the rows left
    over go to the classes with the largest remainders (ties to the smaller
    class value).
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    n_test = math.ceil(Fraction(str(test_size)) * n)
    exact = {c: Fraction(str(test_size)) * k for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def class_ranks(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row in its class by seeded hash."""
    h = key_hash(F.col(key), seed)
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    sizes = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (class, bucket): at most 2^BUCKET_BITS rows per class.
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    return (hashed.join(F.broadcast(offsets), [label, "_bucket"])
            .withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1)
            .select(*df.columns, "_rank"))


def stratified_split(df: DataFrame, label: str = "is_churn", key: str = "customer_unique_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping class shares; test holds ceil(share x n) rows."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = class_quotas(counts, test_size)
    ranked = class_ranks(df, label, key, seed)
    limit = F.lit(0)
    for c, q in quota.items():
        limit = F.when(F.col(label) == c, F.lit(q)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("_rank") < limit, "test").otherwise("train")).drop("_rank")


def stratified_folds(df: DataFrame, folds: int = 5, label: str = "is_churn",
                     key: str = "customer_unique_id", seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..folds-1, each class spread evenly over the folds."""
    ranked = class_ranks(df, label, key, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(folds)).cast("int")).drop("_rank")

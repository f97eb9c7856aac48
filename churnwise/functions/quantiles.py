"""Exact percentiles per group without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here values are first reduced to (group, value, count),
cut into buckets at approximate quantile bounds, and counted per bucket; the
bucket offsets locate every wanted rank, and only the few buckets holding a
wanted rank are sorted, each inside its own window partition.

Percentile p is the value at 0-based position p x (n - 1) of the sorted
values, interpolated linearly between the two neighbouring order statistics.
Percentile levels are best given as exact fractions (i / bins), since a
level such as 0.6000000000000001 moves the position off a whole rank.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

# Buckets per group; each holds about 1/BUCKETS of a group's distinct values.
BUCKETS = 256


def _interpolated_position(prob: float, n: Column) -> Column:
    return F.lit(prob) * (n - 1)


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], buckets: int = BUCKETS,
                      position: Callable[[float, Column], Column] = _interpolated_position) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and ``percentiles`` (one per prob).

    ``position`` gives the 0-based place of a prob among n sorted values.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    # The value counts feed several passes below; written once, they are not recomputed.
    counts = materialize(df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
                         .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    return _bucketed(counts, keys, probs, buckets, position)


def _bucketed(counts: DataFrame, keys: list[str], probs: Sequence[float], buckets: int,
              position: Callable[[float, Column], Column]) -> DataFrame:
    """Exact percentiles of arbitrarily wide groups through bucket offsets."""
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx("_v", cuts, 4 * buckets)).alias("_b"),
        F.sum("_c").alias("n"))
    bucketed = counts.join(F.broadcast(bounds.select(*keys, "_b")), keys).withColumn(
        "_bk", F.size(F.filter("_b", lambda b: b < F.col("_v")))).drop("_b")
    sizes = bucketed.groupBy(*keys, "_bk").agg(F.sum("_c").alias("_bc"))
    # One row per (group, bucket): at most ``buckets`` rows per group.
    w_off = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bc").over(w_off), F.lit(0)))

    # Wanted 0-based ranks: the two order statistics around each position.
    pos = [F.struct(F.lit(i).alias("_i"), position(p, F.col("n")).alias("_pos")) for i, p in enumerate(probs)]
    wanted = bounds.select(*keys, "n", F.explode(F.array(*pos)).alias("_w")).select(
        *keys, "n", "_w._i", "_w._pos").withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    ranks = wanted.select(*keys, F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    located = ranks.join(offsets, keys).filter(
        (F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bc"))).select(
        *keys, "_bk", "_off", "_r")

    needed = located.select(*keys, "_bk").distinct()
    w = Window.partitionBy(*keys, "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (bucketed.join(needed, keys + ["_bk"], "left_semi")
              .withColumn("_upto", F.sum("_c").over(w)))
    values = ranked.join(located, keys + ["_bk"]).filter(
        (F.col("_r") >= F.col("_off") + F.col("_upto") - F.col("_c"))
        & (F.col("_r") < F.col("_off") + F.col("_upto"))).select(*keys, "_r", "_v")

    lo = values.select(*keys, F.col("_r").alias("_lo"), F.col("_v").alias("_lo_v"))
    hi = values.select(*keys, F.col("_r").alias("_hi"), F.col("_v").alias("_hi_v"))
    frac = F.col("_pos") - F.col("_lo")
    gap = F.col("_hi_v") - F.col("_lo_v")
    # Interpolate from the nearer neighbour, as numpy does, so results agree to the last bit.
    interp = (F.when(F.col("_hi") == F.col("_lo"), F.col("_lo_v"))
              .when(frac >= 0.5, F.col("_hi_v") - gap * (F.lit(1.0) - frac))
              .otherwise(F.col("_lo_v") + gap * frac))
    per_prob = wanted.join(lo, keys + ["_lo"]).join(hi, keys + ["_hi"]).select(
        *keys, "n", F.struct("_i", interp.alias("_x")).alias("_p"))
    return per_prob.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list("_p")), lambda s: s["_x"]).alias("percentiles"))

"""Running totals, next-row values and row numbers in a global order, at scale.

A window ordered over a whole table runs in one task.  Instead, the ordering
column is cut into ranges whose bounds are approximate quantiles (a small array
brought to the Spark driver), per-range totals give each range its offset,
and the windows run only inside a range.  The rows must already be
aggregated to one row per ordering value (for example per distinct score).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize


def _range_index(value: Column, bounds: list, descending: bool) -> Column:
    """Index of the range holding ``value`` given sorted ascending bounds."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    below = F.size(F.filter(arr, lambda b: b < value))
    return (F.lit(len(bounds)) - below) if descending else below


def global_running(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                   lead_cols: Sequence[str] = (), descending: bool = False,
                   ranges: int | None = None) -> DataFrame:
    """Add, in the order of ``order_col`` (unique per row, never null):

    * ``cum_<c>``: inclusive running sum of each of ``sum_cols``;
    * ``next_<c>``: the next row's value of each of ``lead_cols`` (null at the end);
    * ``row_index``: the 0-based position.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n for i in range(1, n)]
    bounds = []
    if probs:
        row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000).alias("q")).first()
        if row and row["q"] is not None:
            bounds = sorted(set(float(b) for b in row["q"]))
    ranged = df.withColumn("_range", _range_index(F.col(order_col).cast("double"), bounds, descending))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()

    firsts = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols],
        *[(F.max_by if descending else F.min_by)(F.col(c), F.col(order_col)).alias(f"_first_{c}")
          for c in lead_cols],
    )
    # The per-range table has at most ``n`` rows, so these windows are small.
    wr = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    wn = Window.orderBy("_range")
    offsets = firsts.select(
        "_range",
        F.coalesce(F.sum("_rows").over(wr), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(wr), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.lead(f"_first_{c}").over(wn).alias(f"_nextfirst_{c}") for c in lead_cols],
    )
    w = Window.partitionBy("_range").orderBy(order)
    wc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "_range")
    cols = [F.col(c) for c in df.columns]
    cols += [(F.col(f"_off_{c}") + F.sum(c).over(wc)).alias(f"cum_{c}") for c in sum_cols]
    cols += [F.coalesce(F.lead(c).over(w), F.col(f"_nextfirst_{c}")).alias(f"next_{c}") for c in lead_cols]
    cols += [(F.col("_off_rows") + F.row_number().over(w) - 1).alias("row_index")]
    return out.select(*cols)


def global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... in the given order, which may span several columns and hold ties in the first.

    The rows are sorted over all tasks and written with their place in their
    own part; the sizes of the parts before it give each part its offset.
    """
    placed = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    # The upper bits of the place name the part, the lower 33 count its rows.
    part = F.shiftright("_at", 33).alias("_part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    ranked = placed.select("*", part).join(F.broadcast(offsets), "_part")
    return ranked.select((F.col("_offset") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias(name), *df.columns)

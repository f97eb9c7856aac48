"""Feature preparation operators over the labelled table.

Statistics are learned with one aggregation over all columns (a one-row
result reaches the Spark driver) and applied with column expressions.
Category tables (one row per feature and distinct value) are small and
bounded by the catalog of values, not by the number of customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import KEY, UNKNOWN_CATEGORY
from churnwise.functions.quantiles import exact_percentiles
from churnwise.models.stages import (
    MedianImputer,
    MedianImputerModel,
    column_medians,
    column_moments,
    finite_or_null,
    scaled,
)
from churnwise.operators.monitoring import long_categorical, long_numeric


def impute_features(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                    medians: dict[str, float] | None = None) -> DataFrame:
    """Numeric nulls and infinities to the column median, categorical nulls to 'unknown'.

    ``medians`` fills with given values (for example those stored in a model);
    without it the medians of ``df`` itself are used.
    """
    imputer = MedianImputer(numericCols=list(numeric), categoricalCols=list(categorical))
    if medians is None:
        return imputer.fit(df).transform(df)
    model = MedianImputerModel(numericCols=list(numeric), categoricalCols=list(categorical),
                               fillValues=[medians[c] for c in numeric])
    return model.transform(df)


def impute_with_indicators(df: DataFrame, cols: Sequence[str], strategy: str = "mean",
                           key: str = KEY) -> DataFrame:
    """Fill nulls with the column mean, median or mode and flag where the input was null."""
    cols = list(cols)
    if strategy == "median":
        fills = column_medians(df, cols)
    elif strategy == "mean":
        row = df.agg(*[F.avg(finite_or_null(F.col(c))).alias(c) for c in cols]).first()
        fills = {c: float(row[c]) if row[c] is not None else 0.0 for c in cols}
    elif strategy == "mode":
        row = df.agg(*[F.mode(finite_or_null(F.col(c)), True).alias(c) for c in cols]).first()
        fills = {c: float(row[c]) if row[c] is not None else 0.0 for c in cols}
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use mean, median or mode")
    return df.select(
        key,
        *[F.coalesce(finite_or_null(F.col(c)), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c)
          for c in cols],
        *[finite_or_null(F.col(c)).isNull().alias(f"{c}_missing") for c in cols],
    )


def standard_scale(df: DataFrame, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """(x - mean) / population std per column; a constant column becomes 0."""
    stats = column_moments(df, list(cols))
    return df.select(key, *[scaled(F.col(c), *stats[c]).alias(c) for c in cols])


def min_max_scale(df: DataFrame, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column becomes 0."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    out = []
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out.append(F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(key, *out)


def category_table(df: DataFrame, cols: Sequence[str], label: str | None = None) -> DataFrame:
    """Per feature and distinct value: rows, label mean, 0-based sorted position and width."""
    long = long_categorical(df, cols, [label] if label else [])
    aggs = [F.count(F.lit(1)).alias("rows")]
    if label:
        aggs.append(F.avg(F.col(label).cast("double")).alias("churn_rate"))
    per = long.filter(F.col("category").isNotNull()).groupBy("feature", "category").agg(*aggs)
    # Partitions hold one feature's distinct values: bounded by the category catalog.
    w = Window.partitionBy("feature").orderBy("category")
    wf = Window.partitionBy("feature")
    return per.withColumn("label", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "width", F.count(F.lit(1)).over(wf).cast("int"))


def label_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct value's 0-based position among the feature's sorted values."""
    return category_table(df, cols).select("feature", "category", "label").orderBy("feature", "label")


def target_encode(df: DataFrame, cols: Sequence[str], label: str = "is_churn") -> DataFrame:
    """Each distinct value's row count and mean label, without smoothing."""
    return category_table(df, cols, label).select("feature", "category", "rows", "churn_rate") \
        .orderBy("feature", "category")


def one_hot_encode(df: DataFrame, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """Per row and feature: the value, its indicator slot and the number of slots."""
    table = category_table(df, cols).select("feature", "category", F.col("label").alias("slot"), "width")
    long = long_categorical(df, cols, [key])
    return long.join(table, ["feature", "category"], "left").select(key, "feature", "category", "slot", "width")


def interaction_features(df: DataFrame, pairs: Sequence[tuple[str, str]], key: str = KEY) -> DataFrame:
    """Products of feature pairs as doubles, named ``<a>_x_<b>`` in lower case."""
    return df.select(key, *[
        (F.col(a).cast("double") * F.col(b).cast("double")).alias(f"{a.lower()}_x_{b.lower()}")
        for a, b in pairs
    ])


def outlier_profile(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, IQR fences and counts beyond them per numeric column."""
    long = long_numeric(df, cols).filter(F.col("value").isNotNull())
    q = exact_percentiles(long, ["feature"], "value", [0.25, 0.5, 0.75]).select(
        "feature", F.col("percentiles").alias("_q"))
    fences = q.select(
        "feature", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lower_fence", F.col("q1") - F.lit(k) * F.col("iqr")).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * F.col("iqr"))
    counts = long.join(F.broadcast(fences), "feature").groupBy("feature").agg(
        F.count_if(F.col("value") < F.col("lower_fence")).alias("outliers_below"),
        F.count_if(F.col("value") > F.col("upper_fence")).alias("outliers_above"))
    return fences.join(counts, "feature").select(
        "feature", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        "outliers_below", "outliers_above")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    Null for fewer than two such rows or when either column is constant on
    them.  One aggregation computes the pairwise sums for all pairs.
    """
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xs, ys = F.when(both, x), F.when(both, y)
            tag = f"{i}_{cols.index(b)}"
            aggs += [
                F.count_if(both).alias(f"n_{tag}"),
                F.stddev_pop(xs).alias(f"sx_{tag}"), F.stddev_pop(ys).alias(f"sy_{tag}"),
                F.covar_pop(xs, ys).alias(f"c_{tag}"),
            ]
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            tag = f"{min(i, j)}_{max(i, j)}"
            n, sx, sy, c = (F.col(f"{p}_{tag}") for p in ("n", "sx", "sy", "c"))
            valid = (n >= 2) & (sx > 0) & (sy > 0)
            corr = F.when(valid, F.when(F.lit(i == j), F.lit(1.0)).otherwise(c / (sx * sy)))
            entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                    corr.alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def select_model_columns(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                         keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Project the model inputs in model order; an absent numeric input is 0, an absent
    categorical one 'unknown' (inputs that are present keep their values, nulls included)."""
    cols = [F.col(c) for c in keep if c in df.columns]
    cols += [F.col(c) if c in df.columns else F.lit(0.0).alias(c) for c in numeric]
    cols += [F.col(c) if c in df.columns else F.lit(UNKNOWN_CATEGORY).alias(c) for c in categorical]
    return df.select(*cols)

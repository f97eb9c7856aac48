"""Classification metrics, curves and error breakdowns of a scored table.

Inputs have a 0/1 label, a numeric score and a 0/1 predicted class.  Counts
come from one aggregation; curves aggregate to one row per distinct score
before any ordering, and then use range-partitioned running totals, so no
step sorts the row-level data in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.ordered import global_running
from churnwise.functions.stats import safe_div, zero_div
from churnwise.session import materialize

LABEL, SCORE, PRED = "label", "score", "predicted"


def scored_view(df: DataFrame, label: str | Column, score: str | Column, predicted: str | Column) -> DataFrame:
    """Normalise a scored table to (label, score, predicted) plus its other columns."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    # withColumns evaluates all three against the input before replacing any.
    return df.withColumns({LABEL: col(label).cast("int"), SCORE: col(score).cast("double"),
                           PRED: col(predicted).cast("int")})


def confusion_counts(scored: DataFrame) -> DataFrame:
    y, p = F.col(LABEL), F.col(PRED)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _metric_columns() -> list[Column]:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = zero_div(tp, tp + fp)
    recall = zero_div(tp, tp + fn)
    return [
        zero_div(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        zero_div(2 * precision * recall, precision + recall).alias("f1"),
    ]


def classification_metrics(scored: DataFrame) -> DataFrame:
    """tp, fp, tn, fn, accuracy and class-1 precision, recall and F1 (0 for 0/0)."""
    return confusion_counts(scored).select("tp", "fp", "tn", "fn", *_metric_columns())


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows per (actual, predicted) class pair, all four pairs present."""
    c = confusion_counts(scored)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (0, 0, "tn"), (1, 0, "fn")]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"),
                 F.col(name).alias("rows"))
        for a, p, name in cells
    ])).alias("r")).select("r.*").orderBy("actual", "predicted")


def score_counts(scored: DataFrame) -> DataFrame:
    """Positives and negatives per distinct non-null score."""
    return (
        scored.filter(F.col(SCORE).isNotNull() & F.col(LABEL).isNotNull())
        .groupBy(SCORE)
        .agg(F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))
    )


def _descending_totals(scored: DataFrame, lead: bool = False) -> DataFrame:
    # The per-score table is read by several passes (bounds, totals, running sums).
    counts = materialize(score_counts(scored), "score-counts")
    return global_running(counts, SCORE, ["pos", "neg"], ["pos", "neg"] if lead else [], descending=True)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve, ties counting half; null when a class is absent.

    Equals the share of (positive, negative) pairs ordered correctly by score.
    Per distinct score s: positives there beat every negative scored below s
    and tie with the negatives at s.
    """
    run = _descending_totals(scored)
    # In descending order, negatives scored below s are all negatives minus those at or above s.
    agg = run.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg"))).alias("_above"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_tied"),
    )
    n_below = F.col("P").cast("double") * F.col("N") - F.col("_above") - F.col("_tied")
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 (n_below + F.lit(0.5) * F.col("_tied")) / (F.col("P").cast("double") * F.col("N")))
    return agg.select(auc.alias("roc_auc"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall when every row scoring at least s is called positive."""
    run = _descending_totals(scored)
    totals = run.agg(F.sum("pos").alias("_P"))
    return run.crossJoin(F.broadcast(totals)).select(
        F.col(SCORE).alias("threshold"),
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        safe_div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        safe_div(F.col("cum_pos"), F.col("_P")).alias("recall"),
    ).orderBy(F.desc("threshold"))


def threshold_counts(scored: DataFrame) -> DataFrame:
    """Confusion counts and rates when rows scoring at least each distinct score are called positive, highest first."""
    run = _descending_totals(scored)
    totals = run.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return run.crossJoin(F.broadcast(totals)).select(
        (F.col("row_index") + 1).cast("long").alias("point"), F.col(SCORE).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        (F.col("_P") - tp).alias("fn"), (F.col("_N") - fp).alias("tn"),
        safe_div(fp, F.col("_N")).alias("fpr"), safe_div(tp, F.col("_P")).alias("tpr"), safe_div(tp, tp + fp).alias("precision"))


def roc_curve(scored: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """(fpr, tpr) from (0, 0) through each distinct score, descending.

    A threshold point is dropped when its step from the previous point equals
    the step to the next in both counts (it lies on a straight segment); the
    first and last threshold points are always kept.
    """
    run = _descending_totals(scored, lead=True)
    totals = run.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.count(F.lit(1)).alias("_K"))
    pts = run.crossJoin(F.broadcast(totals)).filter((F.col("_P") > 0) & (F.col("_N") > 0))
    collinear = (
        (F.col("row_index") > 0) & F.col("next_pos").isNotNull()
        & (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    )
    if drop_intermediate:
        pts = pts.filter(~collinear)
    kept = pts.select(
        F.col(SCORE).alias("threshold"),
        (F.col("cum_neg") / F.col("_N")).alias("fpr"),
        (F.col("cum_pos") / F.col("_P")).alias("tpr"),
    )
    numbered = global_running(kept, "threshold", [], [], descending=True)
    start = totals.filter((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    rest = numbered.select((F.col("row_index") + 1).cast("int").alias("point"), "threshold", "fpr", "tpr")
    return start.unionByName(rest).orderBy("point")


def error_analysis(scored: DataFrame, by: str) -> DataFrame:
    """False positives, false negatives and error rate per segment."""
    y, p = F.col(LABEL), F.col(PRED)
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p == 1) & (y == 0)).alias("false_positives"),
        F.count_if((p == 0) & (y == 1)).alias("false_negatives"),
    ).withColumn("error_rate", (F.col("false_positives") + F.col("false_negatives")) / F.col("rows"))


def campaign_roi(scored: DataFrame, cost: float = 10.0, value: float = 200.0,
                 success: float = 0.3) -> DataFrame:
    """Profit of contacting every predicted churner: saved value minus contact cost."""
    c = confusion_counts(scored)
    contacted = F.col("tp") + F.col("fp")
    return c.select(
        contacted.alias("contacted"), "tp", "fp",
        (F.col("tp") * F.lit(success) * F.lit(value) - contacted * F.lit(cost)).alias("profit"),
    )


def compare_campaigns(scored: dict[str, DataFrame], baseline: str, **terms: float) -> DataFrame:
    """One row per model: whom its campaign contacts, what that earns, and the gain over the ``baseline`` model.

    Every model has scored the same people; ``terms`` are those of ``campaign_roi``.
    """
    rows = []
    for name, table in scored.items():
        people = table.agg(F.count("*").alias("customers"))
        rows.append(campaign_roi(table, **terms).crossJoin(people).select(
            F.lit(name).alias("model"), "customers", "contacted", F.col("tp").alias("churners_found"),
            F.col("fp").alias("wasted_contacts"), "profit",
            safe_div(F.col("profit") * 10_000, F.col("customers")).alias("profit_per_10000")))
    table = materialize(reduce(DataFrame.unionByName, rows), "campaigns")
    base = table.where(F.col("model") == baseline).select(F.col("profit").alias("_base"))
    return table.crossJoin(F.broadcast(base)).withColumn("gain", F.col("profit") - F.col("_base")).drop("_base")


def class_balance(df: DataFrame, label: str = "is_churn") -> DataFrame:
    """Rows and share per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    total = counts.agg(F.sum("customers").alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select(
        label, "customers", (F.col("customers") / F.col("_all")).alias("share")).orderBy(label)

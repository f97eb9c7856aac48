"""Monitoring of served predictions: drift, live performance, risk bands and logs.

Drift uses the population stability index (PSI).  All features are unpivoted
to (feature, value) rows so one pass handles every feature; bin edges are a
small per-feature table broadcast to the binning pass.  Live labels come
from later orders through a range join over blocks of time, which never pairs every
log row with every order of a person.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, KEY, PERFORMANCE_BASELINE, ChurnConfig
from churnwise.functions.quantiles import exact_percentiles
from churnwise.functions.stats import safe_div, zero_div
from churnwise.functions.times import as_timestamp, days_after, micros_between
from churnwise.operators import evaluation as ev

# Smallest share used in PSI in place of an empty bin or category.
MIN_SHARE = 0.0001

# Band labels of served probabilities, 20% wide, lowest first.
PROBABILITY_BANDS = ("0-20%", "20-40%", "40-60%", "60-80%", "80-100%")


# ---------------------------------------------------------------------------
# Population stability index
# ---------------------------------------------------------------------------


def long_numeric(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric features to (keys..., feature, value double)."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("_kv")).select(*keys, "_kv.feature", "_kv.value")


def long_categorical(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot categorical features to (keys..., feature, category string)."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features
    ])).alias("_kv")).select(*keys, "_kv.feature", "_kv.category")


def _psi_term(new_share: Column, ref_share: Column) -> Column:
    a = F.when(new_share == 0, F.lit(MIN_SHARE)).otherwise(new_share)
    e = F.when(ref_share == 0, F.lit(MIN_SHARE)).otherwise(ref_share)
    return (a - e) * F.log(a / e)


def numeric_edges(ref_long: DataFrame, bins: int = 10) -> DataFrame:
    """Per feature: distinct interpolated percentiles 0, 1/bins, ..., 1 of reference values."""
    q = exact_percentiles(ref_long, ["feature"], "value", [i / bins for i in range(bins + 1)])
    return q.select("feature", F.col("n").alias("ref_n"),
                    F.array_sort(F.array_distinct(F.col("percentiles"))).alias("edges"))


def _bin_index(value: Column, edges: Column) -> Column:
    """Left-closed bins over sorted edges, the last bin closed; null outside the edges."""
    nb = F.size(edges) - 1
    below = F.size(F.filter(edges, lambda e: e <= value)) - 1
    idx = F.when(value == F.element_at(edges, -1), nb - 1).otherwise(below)
    return F.when(value.isNotNull() & (idx >= 0) & (idx < nb), idx)


def numeric_psi(ref_long: DataFrame, new_long: DataFrame, bins: int = 10,
                group_keys: Sequence[str] = ()) -> DataFrame:
    """PSI per (group keys..., feature) of numeric values.

    ``ref_long``: (feature, value); ``new_long``: (group keys..., feature, value).
    Reference nulls are dropped; new nulls and values outside the edges stay in
    the new side's row count only.  Null when a side is empty or there are
    fewer than two distinct edges.
    """
    keys = list(group_keys)
    edges = numeric_edges(ref_long, bins)
    ref_bins = (
        ref_long.filter(F.col("value").isNotNull())
        .join(F.broadcast(edges), "feature")
        .withColumn("bin", _bin_index(F.col("value"), F.col("edges")))
        .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("ref_count"))
    )
    new_rows = new_long.groupBy(*keys, "feature").agg(F.count(F.lit(1)).alias("new_n"))
    new_bins = (
        new_long.join(F.broadcast(edges), "feature")
        .withColumn("bin", _bin_index(F.col("value"), F.col("edges")))
        .filter(F.col("bin").isNotNull())
        .groupBy(*keys, "feature", "bin").agg(F.count(F.lit(1)).alias("new_count"))
    )
    grid = new_rows.join(F.broadcast(edges), "feature").select(
        *keys, "feature", "new_n", "ref_n", F.size("edges").alias("n_edges"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))).alias("bin"))
    terms = (
        grid.join(new_bins, [*keys, "feature", "bin"], "left")
        .join(F.broadcast(ref_bins), ["feature", "bin"], "left")
        .withColumn("term", _psi_term(
            F.coalesce("new_count", F.lit(0)) / F.col("new_n"),
            F.coalesce("ref_count", F.lit(0)) / F.col("ref_n")))
    )
    psi = terms.groupBy(*keys, "feature").agg(
        F.sum("term").alias("_psi"), F.first("n_edges").alias("n_edges"),
        F.first("ref_n").alias("ref_n"), F.first("new_n").alias("new_n"))
    valid = (F.col("n_edges") >= 2) & (F.col("ref_n") > 0) & (F.col("new_n") > 0)
    return psi.select(*keys, "feature", F.when(valid, F.col("_psi")).alias("psi"))


def categorical_psi(ref_long: DataFrame, new_long: DataFrame) -> DataFrame:
    """PSI per feature over the union of categories, with new and missing categories.

    Shares are over non-null values; an absent category gets the minimum share.
    """
    def shares(df, name):
        nn = df.filter(F.col("category").isNotNull())
        counts = nn.groupBy("feature", "category").agg(F.count(F.lit(1)).alias(f"{name}_count"))
        return counts

    ref_c, new_c = shares(ref_long, "ref"), shares(new_long, "new")
    both = ref_c.join(new_c, ["feature", "category"], "full_outer")
    totals = both.groupBy("feature").agg(
        F.sum("ref_count").alias("ref_n"), F.sum("new_count").alias("new_n"))
    rows = both.join(totals, "feature").withColumn("term", _psi_term(
        F.coalesce("new_count", F.lit(0)) / F.col("new_n"),
        F.coalesce("ref_count", F.lit(0)) / F.col("ref_n")))
    agg = rows.groupBy("feature").agg(
        F.sum("term").alias("_psi"),
        F.first("ref_n").alias("ref_n"), F.first("new_n").alias("new_n"),
        F.array_sort(F.collect_list(F.when(F.col("ref_count").isNull(), F.col("category"))))
        .alias("new_categories"),
        F.array_sort(F.collect_list(F.when(F.col("new_count").isNull(), F.col("category"))))
        .alias("missing_categories"),
    )
    valid = F.coalesce(F.col("ref_n"), F.lit(0)) > 0
    valid = valid & (F.coalesce(F.col("new_n"), F.lit(0)) > 0)
    return agg.select("feature", F.when(valid, F.col("_psi")).alias("psi"),
                      "new_categories", "missing_categories")


def _status(psi: Column, cfg: ChurnConfig) -> tuple[Column, Column]:
    drift = F.coalesce(psi >= F.lit(cfg.drift_threshold), F.lit(False))
    status = (F.when(drift, "drift")
              .when(F.coalesce(psi >= F.lit(cfg.moderate_drift_threshold), F.lit(False)), "moderate")
              .otherwise("stable"))
    return drift, status


def detect_drift(ref: DataFrame, new: DataFrame, numeric: Sequence[str],
                 categorical: Sequence[str] = (), cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per feature: type, PSI, drift flag, status, means and stds or category changes.

    Features missing from either side are skipped.
    """
    numeric = [f for f in numeric if f in ref.columns and f in new.columns]
    categorical = [f for f in categorical if f in ref.columns and f in new.columns]
    parts = []
    if numeric:
        ref_l, new_l = long_numeric(ref, numeric), long_numeric(new, numeric)
        psi = numeric_psi(ref_l, new_l, cfg.psi_bins)

        def moments(df, side):
            return df.filter(F.col("value").isNotNull()).groupBy("feature").agg(
                F.avg("value").alias(f"{side}_mean"), F.stddev_samp("value").alias(f"{side}_std"))

        names = ref.sparkSession.createDataFrame([(f,) for f in numeric], "feature string")
        num = (
            names.join(psi, "feature", "left")
            .join(moments(ref_l, "ref"), "feature", "left")
            .join(moments(new_l, "new"), "feature", "left")
            .select("feature", F.lit("numerical").alias("feature_type"), "psi",
                    "ref_mean", "new_mean", "ref_std", "new_std",
                    F.lit(None).cast("array<string>").alias("new_categories"),
                    F.lit(None).cast("array<string>").alias("missing_categories"))
        )
        parts.append(num)
    if categorical:
        cat = categorical_psi(long_categorical(ref, categorical), long_categorical(new, categorical))
        names = ref.sparkSession.createDataFrame([(f,) for f in categorical], "feature string")
        parts.append(
            names.join(cat, "feature", "left").select(
                "feature", F.lit("categorical").alias("feature_type"), "psi",
                *[F.lit(None).cast("double").alias(c) for c in ("ref_mean", "new_mean", "ref_std", "new_std")],
                "new_categories", "missing_categories")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    drift, status = _status(F.col("psi"), cfg)
    return out.select("feature", "feature_type", "psi", drift.alias("drift_detected"),
                      status.alias("status"), "ref_mean", "new_mean", "ref_std", "new_std",
                      "new_categories", "missing_categories")


def drift_report(drift: DataFrame, order: Sequence[str]) -> DataFrame:
    """Readable lines: one per feature in the given order, then an overall recommendation.

    Columns: line_no, feature (null in the last line), status, line.  The
    recommendation is to retrain when any feature drifts.
    """
    number = lambda c: F.coalesce(F.format_string("%.2f", F.col(c)), F.lit("n/a"))
    names = lambda label, c: F.when(F.size(c) > 0, F.concat(F.lit(f"; {label}: "), F.array_join(c, ", "))).otherwise("")
    numeric = F.concat(F.lit(", mean "), number("ref_mean"), F.lit(" to "), number("new_mean"),
                       F.lit(", deviation "), number("ref_std"), F.lit(" to "), number("new_std"))
    psi = F.when(F.col("psi").isNull(), "undefined").otherwise(F.format_string("%.4f", F.col("psi")))
    lines = drift.select(
        F.array_position(F.array(*map(F.lit, order)), F.col("feature")).cast("int").alias("line_no"), "feature", "status",
        F.concat(F.col("feature"), F.lit(": "), F.col("status"), F.lit(", PSI "), psi,
                 F.when(F.col("feature_type") == "numerical", numeric).otherwise(F.concat(
                     names("new", "new_categories"), names("missing", "missing_categories")))).alias("line"))
    drifted = F.count_if("drift_detected")
    overall = drift.agg(drifted.alias("_n")).select(
        F.lit(len(order) + 1).alias("line_no"), F.lit(None).cast("string").alias("feature"),
        F.when(F.col("_n") > 0, "drift").otherwise("stable").alias("status"),
        F.when(F.col("_n") > 0, F.format_string("%d features drifted: retraining is recommended", F.col("_n")))
        .otherwise("No feature drifted: the model is stable").alias("line"))
    return lines.unionByName(overall).orderBy("line_no")


def upload_summary(predictions: DataFrame) -> DataFrame:
    """One row for scored people: customers, predicted churners and mean churn probability."""
    return predictions.agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("is_churn"), F.lit(0)).cast("long").alias("predicted_churners"),
        F.avg("churn_probability").alias("avg_churn_probability"))


def scoring_records(scored: DataFrame, batches: DataFrame, thresholds: tuple[float, float]) -> DataFrame:
    """One monitoring record per scored batch (``as_of``), also for a batch without people."""
    counts = prediction_summary(scored, ["as_of"], "is_churn", None, thresholds)
    return batches.join(counts, "as_of", "left").fillna(0, [c for c, kind in counts.dtypes if kind == "bigint"])


# ---------------------------------------------------------------------------
# Served predictions
# ---------------------------------------------------------------------------

# Served feature names as logged, mapped to model input names.
SERVED_NAMES = {
    "recency": "Recency",
    "frequency": "Frequency",
    "monetary": "Monetary",
}


def served_features(log_ok: DataFrame) -> DataFrame:
    """The logged model inputs as top-level columns with model input names."""
    fields = log_ok.schema["features"].dataType.fieldNames()
    return log_ok.select(
        "prediction_id", "logged_at", KEY,
        *[F.col(f"features.{f}").alias(SERVED_NAMES.get(f, f)) for f in fields])


def ok_predictions(log: DataFrame) -> DataFrame:
    return log.filter(F.col("status") == "ok")


def risk_levels(pred: DataFrame, class_col: str = "prediction",
                thresholds: tuple[float, float] = DEFAULT_CONFIG.ui_risk_thresholds) -> DataFrame:
    """Interface risk band, verdict and recommended action per prediction."""
    high, medium = thresholds
    p = F.col("churn_probability")
    churn = F.col(class_col) == 1
    return pred.withColumns({
        "risk_level": F.when(p > high, "High").when(p > medium, "Medium").otherwise("Low"),
        "prediction_label": F.when(churn, "Will Churn").otherwise("Will Stay"),
        "action": F.when(churn, "retention").otherwise("loyalty"),
    })


def probability_distribution(pred: DataFrame) -> DataFrame:
    """Predictions per 20% probability band, every band present."""
    p = F.col("churn_probability")
    band = (F.when(p >= 0.8, 4).when(p >= 0.6, 3).when(p >= 0.4, 2).when(p >= 0.2, 1)
            .when(p >= 0.0, 0))
    counts = pred.filter(p.isNotNull()).groupBy(band.alias("_b")).agg(F.count(F.lit(1)).alias("predictions"))
    grid = pred.sparkSession.createDataFrame(
        [(i, name) for i, name in enumerate(PROBABILITY_BANDS)], "_b int, band string")
    return (grid.join(counts, "_b", "left")
            .select("band", F.coalesce("predictions", F.lit(0)).cast("long").alias("predictions"))
            .orderBy("band"))


def segment_risk(pred: DataFrame, segment: Column, name: str, high: float = 0.7) -> DataFrame:
    """Predictions, mean probability, predicted churn rate and high-risk count per segment."""
    p = F.col("churn_probability")
    return pred.groupBy(segment.alias(name)).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(p).alias("avg_churn_probability"),
        F.avg(F.col("prediction").cast("double")).alias("predicted_churn_rate"),
        F.count_if(p > high).alias("high_risk"),
    )


def prediction_summary(pred: DataFrame, group_keys: Sequence[str] = (),
                       class_col: str = "prediction", time_col: str | None = "logged_at",
                       thresholds: tuple[float, float] = DEFAULT_CONFIG.log_risk_thresholds) -> DataFrame:
    """Totals, churners, churn rate, mean probability and risk-band counts."""
    high, medium = thresholds
    p = F.col("churn_probability")
    aggs = [
        F.count(F.lit(1)).alias("total_predictions"),
        F.coalesce(F.sum(F.col(class_col)), F.lit(0)).cast("long").alias("predicted_churners"),
        F.avg(p).alias("avg_churn_probability"),
        F.count_if(p > high).alias("high_risk_customers"),
        F.count_if((p > medium) & ~(p > high)).alias("medium_risk_customers"),
        F.count_if(~(p > medium) | p.isNull()).alias("low_risk_customers"),
    ]
    if time_col:
        aggs.insert(0, F.max(time_col).alias(time_col))
    out = pred.groupBy(*group_keys).agg(*aggs)
    cols = list(group_keys) + ([time_col] if time_col else []) + [
        "total_predictions", "predicted_churners",
        F.try_divide("predicted_churners", "total_predictions").alias("churn_rate"),
        "avg_churn_probability", "high_risk_customers", "medium_risk_customers", "low_risk_customers"]
    return out.select(*cols)


def daily_prediction_stats(log: DataFrame) -> DataFrame:
    """Per day of logging: volume, ok rows, mean probability, latency percentiles, error rate."""
    dated = log.withColumn("day", F.to_date("logged_at"))
    agg = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("status") == "ok").alias("ok_predictions"),
        F.avg("churn_probability").alias("avg_churn_probability"),
        F.count_if(F.col("status") != "ok").alias("_errors"),
    )
    q = exact_percentiles(dated, ["day"], "inference_time_ms", [0.5, 0.95, 0.99]).select(
        "day", F.col("percentiles").alias("_q"))
    return agg.join(q, "day", "left").select(
        "day", "predictions", "ok_predictions", "avg_churn_probability",
        F.col("_q")[0].alias("latency_p50"), F.col("_q")[1].alias("latency_p95"),
        F.col("_q")[2].alias("latency_p99"),
        (F.col("_errors") / F.col("predictions")).alias("error_rate"),
    ).orderBy("day")


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily latency p50/p95/p99 from a bounded-memory sketch (values present in the data)."""
    lat = F.col("inference_time_ms")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    agg = log.filter(lat.isNotNull()).groupBy(F.to_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("day", "n", F.col("_q")[0].cast("long").alias("latency_p50"),
                      F.col("_q")[1].cast("long").alias("latency_p95"),
                      F.col("_q")[2].cast("long").alias("latency_p99")).orderBy("day")


# ---------------------------------------------------------------------------
# Live performance from later orders
# ---------------------------------------------------------------------------


def realised_labels(log_rows: DataFrame, person_orders: DataFrame, horizon_days: int = 90,
                    time_col: str = "logged_at", id_col: str = "prediction_id") -> DataFrame:
    """Add ``actual``: 0 if the person orders within [time, time + horizon], else 1.

    Time is cut into blocks as long as the horizon (at least a day), and orders
    are reduced to one row per person and block with its first and last
    purchase.  A horizon starts in one block and ends in the next, so each log
    row looks up two blocks and never meets all orders of a busy person: in
    the first an order must be at or after the log time, in the second at or
    before the horizon's end.
    """
    width = F.lit(horizon_days * 86_400_000_000)

    def block(time: Column) -> Column:
        elapsed = micros_between(as_timestamp("1970-01-01 00:00:00"), time)
        return elapsed - F.pmod(elapsed, width)

    blocks = (
        person_orders.filter(F.col(KEY).isNotNull() & F.col("t").isNotNull())
        .groupBy(KEY, block(F.col("t")).alias("_block"))
        .agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    )
    start = F.col(time_col)
    end = days_after(start, horizon_days)
    probe = log_rows.select(
        F.col(id_col).alias("_row"), KEY, start.alias("_start"), end.alias("_end"),
        F.explode(F.array(block(start), block(start) + width)).alias("_block"))
    hit = (
        probe.join(blocks, [KEY, "_block"], "inner")
        .filter((F.col("_last") >= F.col("_start")) & (F.col("_first") <= F.col("_end")))
        .groupBy("_row").agg(F.lit(True).alias("_hit"))
    )
    return (log_rows.join(hit, F.col(id_col) == F.col("_row"), "left")
            .withColumn("actual", F.when(F.col("_hit"), 0).otherwise(1).cast("int"))
            .drop("_row", "_hit"))


def live_scored(log: DataFrame, person_orders: DataFrame, latest_purchase: dt.datetime,
                horizon_days: int = 90) -> DataFrame:
    """Ok predictions whose horizon has fully passed, with realised labels."""
    cutoff = as_timestamp(latest_purchase - dt.timedelta(days=horizon_days))
    rows = ok_predictions(log).filter(F.col("logged_at") <= cutoff)
    labelled = realised_labels(rows, person_orders, horizon_days)
    return ev.scored_view(labelled, "actual", "churn_probability", "prediction")


def monitor_performance(scored: DataFrame, baseline: dict[str, float] | None = None,
                        threshold: float = DEFAULT_CONFIG.performance_drop_threshold) -> DataFrame:
    """Live metrics against their baselines, with alerts and severity."""
    base = PERFORMANCE_BASELINE if baseline is None else baseline
    metrics = ev.classification_metrics(scored).crossJoin(ev.roc_auc(scored))
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    long = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("current_value"),
                 F.lit(base.get(n)).cast("double").alias("baseline_value"))
        for n in names
    ])).alias("m")).select("m.*")
    drop = F.col("baseline_value") - F.col("current_value")
    alert = F.coalesce(drop > F.lit(threshold), F.lit(False))
    return long.select(
        "metric", "current_value", "baseline_value", drop.alias("value_drop"), alert.alias("alert"),
        F.when(alert & (drop > F.lit(0.1)), "high").when(alert, "medium").alias("severity"))


def performance_ok(report: DataFrame) -> DataFrame:
    """One row: true when no metric alerts."""
    return report.agg(F.coalesce(~F.bool_or("alert"), F.lit(True)).alias("performance_ok"))


def weekly_performance(scored: DataFrame, precision_floor: float = 0.75, recall_floor: float = 0.70,
                       change_limit: float = 0.10) -> DataFrame:
    """Weekly precision, recall and predicted churn rate with alert flags.

    ``change`` compares with the previous calendar week (a join on the week
    minus seven days over the small weekly table).
    """
    y, p = F.col(ev.LABEL), F.col(ev.PRED)
    weekly = scored.groupBy(F.to_date(F.date_trunc("week", "logged_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"),
        F.avg(p.cast("double")).alias("churn_rate"),
    )
    prev = weekly.select(F.date_add("week", 7).alias("week"), F.col("churn_rate").alias("_prev"))
    out = weekly.join(prev, "week", "left").select(
        "week", "rows",
        zero_div(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        zero_div(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
        "churn_rate",
        (safe_div(F.col("churn_rate"), F.col("_prev")) - 1).alias("change"),
    )
    return out.select(
        "*",
        (F.col("precision") < precision_floor).alias("precision_alert"),
        (F.col("recall") < recall_floor).alias("recall_alert"),
        F.coalesce(F.abs(F.col("change")) > change_limit, F.lit(False)).alias("churn_rate_alert"),
    ).orderBy("week")


def weekly_feature_monitor(train: DataFrame, served: DataFrame, features: Sequence[str],
                           bins: int = 10, sigmas: float = 2.0) -> DataFrame:
    """Weekly served mean, median, std and PSI per feature against training values."""
    ref_l = long_numeric(train, features)
    new_l = long_numeric(served.withColumn("week", F.to_date(F.date_trunc("week", "logged_at"))),
                         features, ["week"])
    stats = new_l.groupBy("week", "feature").agg(
        F.count("value").alias("values"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_std"))
    medians = exact_percentiles(new_l, ["week", "feature"], "value", [0.5]).select(
        "week", "feature", F.col("percentiles")[0].alias("median"))
    stats = stats.join(medians, ["week", "feature"], "left")
    ref_stats = ref_l.groupBy("feature").agg(F.avg("value").alias("_ref_mean"),
                                              F.stddev_samp("value").alias("_ref_std"))
    psi = numeric_psi(ref_l, new_l, bins, ["week"])
    return (
        stats.join(psi, ["week", "feature"], "left")
        .join(F.broadcast(ref_stats), "feature", "left")
        .select(
            "week", "feature", "values", "mean", "median",
            F.when(F.col("values") >= 2, F.col("_std")).alias("std"), "psi",
            F.coalesce(F.abs(F.col("mean") - F.col("_ref_mean")) > F.lit(sigmas) * F.col("_ref_std"),
                       F.lit(False)).alias("alert"))
        .orderBy("week", "feature")
    )


def retraining_triggers(drift: DataFrame, performance: DataFrame, trained_at: dt.datetime,
                        now: dt.datetime, f1_drop: float = 0.05) -> DataFrame:
    """Decision table: data drift, an F1 drop, a month since training, and retrain."""
    drifted = drift.agg(F.coalesce(F.bool_or("drift_detected"), F.lit(False)).alias("data_drift"))
    perf = performance.filter(F.col("metric") == "f1").agg(
        F.coalesce(F.bool_or(F.col("value_drop") > F.lit(f1_drop)), F.lit(False)).alias("performance"))
    schedule = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") >= F.lit(
        trained_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") + F.make_ym_interval(F.lit(0), F.lit(1))
    row = drifted.crossJoin(perf).select("data_drift", "performance", schedule.alias("schedule"))
    row = row.withColumn("retrain", F.col("data_drift") | F.col("performance") | F.col("schedule"))
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("trigger_name"), F.col(n).alias("fired"))
        for n in ("data_drift", "performance", "schedule", "retrain")
    ])).alias("r")).select("r.*")

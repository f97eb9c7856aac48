"""The named churn jobs.

Each job takes a session and the folder holding the raw tables
(``shop_orders``, ``buyers``, ``order_lines``, ``product_catalog``,
``order_payments``, ``score_requests`` and ``prediction_log`` as Parquet) and
returns a DataFrame.  Jobs that must persist something (the labelled table, a
model, predictions, a log) write below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import DEFAULT_CONFIG, KEY, ChurnConfig
from churnwise.functions.ordered import global_rank
from churnwise.functions.times import as_timestamp
from churnwise.operators import audit
from churnwise.operators import evaluation as ev
from churnwise.models import explain, selection, split, training
from churnwise.operators import features as feat
from churnwise.operators import monitoring as mon
from churnwise.operators import prepare as prep
from churnwise.operators import profiling as prof
from churnwise.operators import retention as ret
from churnwise.operators import transactions as txn
from churnwise.session import materialize, new_output_dir
from churnwise.sources import requests, sinks
from churnwise.streaming import jobs as streams
from churnwise.sources.schemas import ORDER_TABLES, PREDICTIONS
from churnwise.sources.tables import clean_projection, read_clean, read_order_tables, read_table, read_transaction_file, table_path

# As-of time of the point-in-time feature jobs.
FEATURES_AS_OF = dt.datetime(2023, 7, 1, 0, 0, 0)

TRAINING_SCHEMA = T.StructType([
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("last_purchase", T.TimestampNTZType()),
    T.StructField("first_purchase", T.TimestampNTZType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_monetary", T.DoubleType()),
    T.StructField("Recency", T.LongType()),
    T.StructField("Frequency", T.LongType()),
    T.StructField("Monetary", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("total_items_purchased", T.LongType()),
    T.StructField("num_unique_products", T.LongType()),
    T.StructField("avg_freight_value", T.DoubleType()),
    T.StructField("time_since_first_purchase_days", T.LongType()),
    T.StructField("order_velocity_per_month", T.DoubleType()),
    T.StructField("avg_review_score", T.IntegerType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("most_frequent_product_category", T.StringType()),
    T.StructField("payment_type_mode", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
])


SCORED_UPLOAD = T.StructType([
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("is_churn", T.IntegerType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("prediction_label", T.StringType()),
    T.StructField("action", T.StringType()),
])


def labelled_table(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The labelled training table, materialised once for the several passes over it."""
    return materialize(feat.training_table(read_order_tables(spark, data_dir), cfg), "labelled-table")


def build_training_table(spark: SparkSession, data_dir: str,
                         cfg: ChurnConfig = DEFAULT_CONFIG, out: str | None = None) -> DataFrame:
    """Build the labelled churn table as of the snapshot and write it as headered text.

    Returns the table read back from the written folder, so later stages read
    the materialised result instead of recomputing the joins.
    """
    path = out or new_output_dir(spark, "training-table")
    sinks.write_csv(labelled_table(spark, data_dir, cfg), path)
    return sinks.read_csv(spark, path, TRAINING_SCHEMA)


def customer_features_as_of(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = FEATURES_AS_OF,
                            cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The thirteen model features per person from the 180 days before ``as_of``."""
    return feat.customer_features(read_order_tables(spark, data_dir), as_of, cfg)


def customer_features_order_grain(spark: SparkSession, data_dir: str,
                                  as_of: dt.datetime = FEATURES_AS_OF,
                                  cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The model features with each order, line and payment counted once."""
    return feat.order_grain_features(read_order_tables(spark, data_dir), as_of, cfg)


def lifetime_rfm(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recency, frequency and money over all history up to the snapshot."""
    tables = read_order_tables(spark, data_dir)
    return feat.lifetime_rfm(tables, feat.snapshot_time(tables, cfg))


def baseline_training_table(spark: SparkSession, data_dir: str,
                            cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The simple baseline churn table."""
    return feat.baseline_table(read_order_tables(spark, data_dir), cfg)


# ---------------------------------------------------------------------------
# Profiles of the raw tables
# ---------------------------------------------------------------------------



def _stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw order tables with the columns that are stored, declared or not."""
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in ORDER_TABLES}


def _order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn.order_view(read_order_tables(spark, data_dir))


def _timed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn.orders_with_time(read_order_tables(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and column names of each raw order table."""
    return prof.table_shapes(_stored_tables(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every raw-table column that has nulls."""
    return prof.missing_profile(_stored_tables(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every raw-table column."""
    return prof.cardinality_profile(_stored_tables(spark, data_dir))


def approx_cardinality_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sketch-estimated distinct values of every raw-table column (bounded memory)."""
    return prof.cardinality_profile(_stored_tables(spark, data_dir), approx_rsd=rsd)


def order_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase over all orders and the whole days between."""
    return prof.order_time_range(_timed_orders(spark, data_dir))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar month of purchase."""
    return prof.monthly_orders(_timed_orders(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total orders, distinct people and mean orders per person."""
    return prof.customer_order_summary(_order_view(spark, data_dir))


def order_frequency(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """People per order count, for the ten smallest counts."""
    return prof.order_frequency(_order_view(spark, data_dir), k)


def repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of one-time and repeat customers."""
    return prof.repeat_share(_order_view(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The states with the most orders and the number of distinct states."""
    return prof.top_states(_order_view(spark, data_dir), k)


def top_categories(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The categories with the most order lines, plus distinct and missing counts."""
    tables = read_order_tables(spark, data_dir)
    items = txn.item_view(tables.line_rows(("product_id",)), tables.product_rows())
    return prof.top_categories(items, k)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of payments per payment type."""
    return prof.payment_mix(read_order_tables(spark, data_dir).payment_rows(("payment_type",)))


def repeat_customer_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from first to last purchase of people with more than one timed order."""
    return prof.repeat_customer_span(_order_view(spark, data_dir))


def _money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_order_tables(spark, data_dir)
    pays = prof.long_values(tables.payment_rows(("payment_value",)), ["payment_value"])
    lines = prof.long_values(tables.line_rows(("price", "freight_value")), ["price", "freight_value"])
    return pays.unionByName(lines)


def _describe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    span = prof.long_values(prof.repeat_customer_span(_order_view(spark, data_dir)), ["days_between"])
    return _money_values(spark, data_dir).unionByName(span)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of payment, price, freight and span."""
    return prof.describe_values(_describe_inputs(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As ``describe_numeric`` with quartiles from a bounded-memory quantile sketch."""
    return prof.describe_values(_describe_inputs(spark, data_dir), approx_accuracy=accuracy)


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins over payment value, price and freight."""
    return prof.value_histogram(_money_values(spark, data_dir), bins)


def _all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn.build_transactions(read_order_tables(spark, data_dir))


def most_dormant_customers(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The person whose latest purchase is the oldest."""
    return prof.most_dormant_customers(_all_transactions(spark, data_dir), k)


def customer_history(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """All transaction rows of the most dormant customer, as the scorer receives them."""
    tx = _all_transactions(spark, data_dir)
    people = prof.most_dormant_customers(tx, k)
    return txn.flat_transactions(txn.customer_history(tx, people))


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten transaction rows in a fixed total order."""
    tx = txn.flat_transactions(_all_transactions(spark, data_dir))
    first = ["order_purchase_timestamp", "order_id", "order_item_id", "payment_type"]
    rest = [c for c in tx.columns if c not in first]
    order = [F.col(c).asc_nulls_last() for c in first + rest]
    return prof.preview(tx, order, n)


def sample_customers(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """People of a seeded uniform draw of five transaction rows."""
    return txn.sample_transaction_people(_all_transactions(spark, data_dir), n, seed)


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase-time text and its parsed timestamp (null when unparseable)."""
    orders = read_order_tables(spark, data_dir).order_rows(("order_purchase_timestamp",))
    return txn.timed_orders(orders).select(
        "order_id", F.col("order_purchase_timestamp").alias("purchase_text"),
        F.col(txn.T_COL).alias("purchase_time"))


# ---------------------------------------------------------------------------
# Evaluation of a fixed churn score on the labelled table
# ---------------------------------------------------------------------------


def fixed_score_table(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The labelled table scored by recency: score = Recency / 180, churn when Recency > 90.

    A transparent rule that needs no model, used to check the evaluation jobs.
    """
    table = labelled_table(spark, data_dir, cfg)
    return ev.scored_view(table, "is_churn", F.col("Recency") / F.lit(180.0),
                          (F.col("Recency") > 90).cast("int"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of the recency score."""
    return ev.classification_metrics(fixed_score_table(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per actual and predicted class of the recency score."""
    return ev.confusion_matrix(fixed_score_table(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the recency score."""
    return ev.roc_auc(fixed_score_table(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the recency score, collinear points dropped."""
    return ev.roc_curve(fixed_score_table(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the recency score at each distinct threshold."""
    return ev.pr_curve(fixed_score_table(spark, data_dir))


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positives and negatives of the recency score per customer state."""
    return ev.error_analysis(fixed_score_table(spark, data_dir), "customer_state")


def campaign_roi(spark: SparkSession, data_dir: str, cost: float = 10.0, value: float = 200.0,
                 success: float = 0.3) -> DataFrame:
    """Profit of a retention campaign contacting the customers the recency score flags."""
    return ev.campaign_roi(fixed_score_table(spark, data_dir), cost, value, success)


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of churners and non-churners in the labelled table."""
    return ev.class_balance(labelled_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Monitoring of served predictions
# ---------------------------------------------------------------------------

# Training and evaluation times of the retraining decision.
TRAINED_AT = dt.datetime(2023, 3, 1, 0, 0, 0)
DECISION_TIME = dt.datetime(2023, 12, 31, 0, 0, 0)


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The prediction log with repeated rows counted once; only the named columns and the status are read."""
    return clean_projection(read_table(spark, data_dir, "prediction_log"), "prediction_log", ["status", *cols])


def _ok_log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return mon.ok_predictions(_log(spark, data_dir, *cols))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interface risk band, verdict and action of each served prediction."""
    banded = mon.risk_levels(_ok_log(spark, data_dir, "customer_unique_id", "churn_probability", "prediction"))
    return banded.select("prediction_id", "customer_unique_id", "churn_probability",
                         "risk_level", "prediction_label", "action")


def probability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions per 20% probability band."""
    return mon.probability_distribution(_ok_log(spark, data_dir, "churn_probability"))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of served predictions per customer state."""
    served = _ok_log(spark, data_dir, "churn_probability", "prediction", "features.customer_state")
    return mon.segment_risk(served, F.col("customer_state"), "customer_state")


def daily_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, mean probability, latency percentiles and error rate of the scorer."""
    return mon.daily_prediction_stats(_log(spark, data_dir, "logged_at", "churn_probability", "inference_time_ms"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily latency percentiles from a bounded-memory sketch."""
    return mon.approx_latency_percentiles(_log(spark, data_dir, "logged_at", "inference_time_ms"))


def batch_prediction_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monitoring summary per scoring batch of the prediction log (batch form)."""
    return mon.prediction_summary(_ok_log(spark, data_dir, "batch_id", "logged_at", "churn_probability", "prediction"), ["batch_id"])


def _yearly_pair(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG):
    tables = read_order_tables(spark, data_dir)
    s = feat.snapshot_time(tables, cfg)
    before = s - dt.timedelta(days=365)
    both = materialize(feat.features_at_times(tables, [before, s], cfg), "features-a-year-apart")
    at = both.schema["as_of"].dataType.simpleString()
    ref = both.filter(F.col("as_of") == F.lit(before.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(at)).drop("as_of")
    new = both.filter(F.col("as_of") == F.lit(s.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(at)).drop("as_of")
    return ref, new


def detect_yearly_feature_drift(spark: SparkSession, data_dir: str,
                                cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """PSI drift of every model feature between the snapshot and a year earlier."""
    ref, new = _yearly_pair(spark, data_dir, cfg)
    return mon.detect_drift(ref, new, cfg.numeric_features, cfg.categorical_features, cfg)


def served_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features the scorer served (ok rows), with model input names."""
    return mon.served_features(_ok_log(spark, data_dir, "logged_at", "customer_unique_id", "features"))


def detect_served_feature_drift(spark: SparkSession, data_dir: str,
                                cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """PSI drift of the served features against the training features."""
    ref = labelled_table(spark, data_dir, cfg)
    new = served_feature_table(spark, data_dir)
    return mon.detect_drift(ref, new, cfg.numeric_features, cfg.categorical_features, cfg)


def weekly_feature_monitor(spark: SparkSession, data_dir: str,
                           features: tuple[str, ...] = ("Recency", "Frequency", "Monetary")) -> DataFrame:
    """Weekly served statistics and PSI of key features against training."""
    return mon.weekly_feature_monitor(labelled_table(spark, data_dir),
                                      served_feature_table(spark, data_dir), features)


def live_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions whose 90-day horizon has passed, labelled by later orders."""
    tables = read_order_tables(spark, data_dir)
    latest = txn.latest_purchase(tables.orders)
    person_orders = txn.order_view(tables)
    log = _log(spark, data_dir, "logged_at", "customer_unique_id", "churn_probability", "prediction")
    return mon.live_scored(log, person_orders, latest)


def monitor_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accuracy, precision, recall, F1 and AUC against the published baseline."""
    return mon.monitor_performance(live_scored_predictions(spark, data_dir))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly precision, recall and churn rate of the served model with alert flags."""
    return mon.weekly_performance(live_scored_predictions(spark, data_dir))


def retraining_triggers(spark: SparkSession, data_dir: str, trained_at: dt.datetime = TRAINED_AT,
                        now: dt.datetime = DECISION_TIME) -> DataFrame:
    """Whether to retrain: served-feature drift, an F1 drop, or a month since training."""
    drift = detect_served_feature_drift(spark, data_dir)
    perf = monitor_model_performance(spark, data_dir)
    return mon.retraining_triggers(drift, perf, trained_at, now)


# ---------------------------------------------------------------------------
# Preparation of the labelled table
# ---------------------------------------------------------------------------

# Feature pairs multiplied by the interaction job.
INTERACTION_PAIRS = (("Recency", "Monetary"), ("Frequency", "Monetary"), ("Recency", "Frequency"))

# Nullable numeric features filled by the indicator job.
NULLABLE_FEATURES = ("avg_order_value", "avg_freight_value", "order_velocity_per_month")


def _imputed(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    table = labelled_table(spark, data_dir, cfg)
    filled = prep.impute_features(table, cfg.numeric_features, cfg.categorical_features)
    return filled.select(*feat.FEATURE_COLUMNS, "is_churn")


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features filled with column medians, categorical ones with 'unknown'."""
    return _imputed(spark, data_dir)


def impute_with_indicators(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Nullable numeric features filled by a statistic, with a missing-value flag each."""
    return prep.impute_with_indicators(labelled_table(spark, data_dir), NULLABLE_FEATURES, strategy)


def standard_scale(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ten numeric features standardised with the population standard deviation."""
    return prep.standard_scale(_imputed(spark, data_dir, cfg), cfg.numeric_features)


def min_max_scale(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ten numeric features rescaled to [0, 1]."""
    return prep.min_max_scale(_imputed(spark, data_dir, cfg), cfg.numeric_features)


def one_hot_encode(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Indicator slot of each person's value of each categorical feature."""
    return prep.one_hot_encode(_imputed(spark, data_dir, cfg), cfg.categorical_features)


def label_encode(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Integer index of each category in sorted order."""
    return prep.label_encode(_imputed(spark, data_dir, cfg), cfg.categorical_features)


def target_encode(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churn rate of the rows holding each category."""
    return prep.target_encode(_imputed(spark, data_dir, cfg), cfg.categorical_features)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of feature pairs such as recency times monetary value."""
    return prep.interaction_features(_imputed(spark, data_dir), INTERACTION_PAIRS)


def outlier_profile(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quartiles and 1.5 IQR outlier counts of the numeric features."""
    return prep.outlier_profile(labelled_table(spark, data_dir, cfg), cfg.numeric_features)


def correlation_matrix(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson correlation of every pair of numeric features."""
    return prep.correlation_matrix(labelled_table(spark, data_dir, cfg), cfg.numeric_features)


def stratified_split(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """80/20 split of the labelled table keeping churn class shares."""
    table = labelled_table(spark, data_dir, cfg).select("customer_unique_id", "is_churn")
    parted = split.stratified_split(table, "is_churn", "customer_unique_id", cfg.test_size, cfg.seed)
    return parted.select("customer_unique_id", "is_churn", "split")


# ---------------------------------------------------------------------------
# Training, scoring and explanation
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class TrainedModel:
    """Where a training run left its outputs."""

    model_path: str
    table_path: str
    data_dir: str


# Models trained by this process, so scoring and explanation jobs load the
# saved model instead of training again.
_TRAINED: dict[tuple[str, ChurnConfig], TrainedModel] = {}


def split_training_table(spark: SparkSession, table: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG):
    """Train and test parts of the labelled table (disjoint and complete)."""
    parted = split.stratified_split(table, "is_churn", "customer_unique_id", cfg.test_size, cfg.seed)
    return parted.filter(F.col("split") == "train").drop("split"), parted.filter(
        F.col("split") == "test").drop("split")


def train_churn_model_run(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG,
                          table: DataFrame | None = None, out: str | None = None) -> tuple[TrainedModel, DataFrame]:
    """Train end to end, save the model, and return where it is with reloaded hold-out metrics.

    ``table`` is the labelled table if it is written below ``out`` already.
    """
    if table is None:
        out = new_output_dir(spark, "churn-training")
        table = build_training_table(spark, data_dir, cfg, out=f"{out}/labelled-table")
    train_part, test_part = split_training_table(spark, table, cfg)
    model = training.train(train_part, cfg)
    model_path = training.save_model(model, f"{out}/model", cfg)
    reloaded, _ = training.load_model(spark, model_path)
    metrics = training.evaluate(reloaded, test_part)
    run = TrainedModel(model_path, f"{out}/labelled-table", data_dir)
    _TRAINED[(data_dir, cfg)] = run
    return run, metrics


def trained_model(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> TrainedModel:
    """The model trained on ``data_dir`` by this process, training it if needed."""
    run = _TRAINED.get((data_dir, cfg))
    if run is None:
        run, _ = train_churn_model_run(spark, data_dir, cfg)
    return run


def train_churn_model(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Train the churn classifier, save it, and report hold-out metrics of the reloaded model."""
    _, metrics = train_churn_model_run(spark, data_dir, cfg)
    return metrics


def score_features(spark: SparkSession, model_path: str, feature_table: DataFrame) -> DataFrame:
    """Score a feature table with a saved model (loaded once), using its stored input lists."""
    model, info = training.load_model(spark, model_path)
    inputs = prep.select_model_columns(feature_table, info.numeric_features, info.categorical_features)
    return training.class_one_probability(model, inputs)


def score_customers_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime = FEATURES_AS_OF,
                          cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score everyone active in the 180 days before ``as_of`` and write the predictions."""
    run = trained_model(spark, data_dir, cfg)
    feats = feat.customer_features(read_order_tables(spark, data_dir), as_of, cfg)
    pred = score_features(spark, run.model_path, feats)
    path = sinks.write_csv(pred, new_output_dir(spark, "churn-predictions"))
    return sinks.read_csv(spark, path, PREDICTIONS)


def score_transaction_file(spark: SparkSession, file_path: str, model_path: str,
                           as_of: dt.datetime, out: str | None = None,
                           cfg: ChurnConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Score an uploaded flat transaction file as of ``as_of``.

    Returns (predictions with risk band, verdict and action; one-row summary)
    and exports the predictions as headered text.
    """
    tx = read_transaction_file(spark, file_path).withColumn(txn.T_COL, F.col("order_purchase_timestamp"))
    feats = feat.features_from_transactions(tx, as_of, cfg)
    pred = score_features(spark, model_path, feats)
    banded = mon.risk_levels(pred, class_col="is_churn", thresholds=cfg.ui_risk_thresholds).select(
        "customer_unique_id", "churn_probability", "is_churn", "risk_level", "prediction_label", "action")
    path = sinks.write_csv(banded, out or new_output_dir(spark, "scored-upload"))
    exported = sinks.read_csv(spark, path, SCORED_UPLOAD)
    summary = exported.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("is_churn"), F.lit(0)).cast("long").alias("predicted_churners"),
        F.avg("churn_probability").alias("avg_churn_probability"))
    return exported, summary


def feature_importance(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model inputs ranked by how often the saved model's trees split on them."""
    run = trained_model(spark, data_dir, cfg)
    model, _ = training.load_model(spark, run.model_path)
    return explain.feature_importance(spark, run.model_path, model, cfg)


def test_part_shap(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG,
                   likeliest: int | None = None) -> DataFrame:
    """Tree attributions of the test-part customers (long form): all, or the ``likeliest`` to churn."""
    run = trained_model(spark, data_dir, cfg)
    model, _ = training.load_model(spark, run.model_path)
    table = sinks.read_csv(spark, run.table_path, TRAINING_SCHEMA)
    _, test_part = split_training_table(spark, table, cfg)
    if likeliest is not None:
        top = training.class_one_probability(model, test_part).orderBy(F.desc("churn_probability"), KEY).limit(likeliest)
        test_part = test_part.join(F.broadcast(top.select(KEY)), KEY, "left_semi")
    return explain.shap_values(spark, run.model_path, model, test_part, cfg)


def explain_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs ranked by mean absolute attribution over the test customers."""
    return explain.shap_summary(test_part_shap(spark, data_dir))


def explain_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base value and ranked input contributions of the test customer most likely to churn."""
    return explain.rank_contributions(test_part_shap(spark, data_dir, likeliest=1))


def shap_dependence(spark: SparkSession, data_dir: str, feature: str = "Recency") -> DataFrame:
    """Each test customer's Recency paired with its attribution."""
    return explain.shap_dependence(test_part_shap(spark, data_dir), feature)


def shap_interaction_profile(spark: SparkSession, data_dir: str, feature: str = "Recency",
                             by: str = "Frequency") -> DataFrame:
    """Mean Recency attribution per bin of Frequency."""
    return explain.shap_interaction_profile(materialize(test_part_shap(spark, data_dir), "attributions"), feature, by)


# ---------------------------------------------------------------------------
# Further per-person features at the snapshot
# ---------------------------------------------------------------------------


def _at_snapshot(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG):
    tables = read_order_tables(spark, data_dir)
    return tables, feat.snapshot_time(tables, cfg)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between a person's successive orders before the snapshot."""
    tables, s = _at_snapshot(spark, data_dir)
    return feat.purchase_gaps(tables, s)


def trailing_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per person in the last 7, 30 and 90 days before the snapshot."""
    tables, s = _at_snapshot(spark, data_dir)
    return feat.trailing_order_counts(tables, s)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories, mean price and expensive-to-cheap ratio in the window."""
    tables, s = _at_snapshot(spark, data_dir)
    return feat.product_features(tables, s)


def geo_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities and states and mean payment installments in the window."""
    tables, s = _at_snapshot(spark, data_dir)
    return feat.geo_payment_features(tables, s)


# ---------------------------------------------------------------------------
# Scoring requests
# ---------------------------------------------------------------------------


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions of valid scoring requests and quarantined invalid ones."""
    return requests.validate_requests(read_clean(spark, data_dir, "score_requests"))


def compare_models(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hold-out metrics of logistic regression, a tree, a forest and boosted trees on one split."""
    run = trained_model(spark, data_dir, cfg)
    table = sinks.read_csv(spark, run.table_path, TRAINING_SCHEMA)
    train_part, test_part = split_training_table(spark, table, cfg)
    boosted, _ = training.load_model(spark, run.model_path)
    return selection.compare_models(train_part, test_part, cfg, fitted={"gradient_boosting": boosted})


def tune_model(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG,
               rounds_grid: tuple[int, ...] = (100, 300),
               rate_grid: tuple[float, ...] = (0.03, 0.05), folds: int = 5) -> DataFrame:
    """Cross-validated AUC of boosted-tree settings; the best is refitted and saved."""
    train_part, _ = split_training_table(spark, labelled_table(spark, data_dir, cfg), cfg)
    grid, best, model = selection.tune_boosting(train_part, rounds_grid, rate_grid, folds, cfg)
    save_version(spark, model, replace(cfg, boosting=best), next_version(cfg.model_version))
    return spark.createDataFrame(grid, TUNING_SCHEMA)


def search_model_settings(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG, candidates: int = 10,
                          folds: int = 5, **ranges: tuple[float, float]) -> DataFrame:
    """Randomly drawn boosted-tree settings, the weak ones dropped early; the best is refitted and saved."""
    train_part, _ = split_training_table(spark, labelled_table(spark, data_dir, cfg), cfg)
    settings = selection.draw_settings(candidates, cfg.seed, **ranges)
    table, best, model = selection.search_boosting(train_part, settings, folds, cfg=cfg)
    save_version(spark, model, replace(cfg, boosting=best), next_version(cfg.model_version))
    return spark.createDataFrame(table, SEARCH_SCHEMA)


def save_version(spark: SparkSession, model: PipelineModel, cfg: ChurnConfig, version: str) -> str:
    """Save a model under its version in a new folder, so versions saved before stay loadable."""
    return training.save_model(model, f"{new_output_dir(spark, 'churn-model')}/{version}", cfg, version=version)


def next_version(version: str) -> str:
    """The next minor version: 1.0.0 becomes 1.1.0."""
    major, minor, *_ = (version.split(".") + ["0", "0"])[:3]
    return f"{major}.{int(minor) + 1}.0"


TUNING_SCHEMA = T.StructType([
    T.StructField("rounds", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("mean_auc", T.DoubleType()),
    T.StructField("std_auc", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


SEARCH_SCHEMA = T.StructType([
    *[T.StructField(c, T.IntegerType()) for c in ("candidate", "rounds")],
    T.StructField("learning_rate", T.DoubleType()),
    *[T.StructField(c, T.IntegerType()) for c in ("max_leaves", "min_leaf_rows")],
    T.StructField("feature_share", T.DoubleType()),
    T.StructField("scored_rounds", T.IntegerType()),
    T.StructField("mean_auc", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


def train_baseline_model(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Default boosted trees on the simple churn table, with hold-out metrics."""
    tables = read_order_tables(spark, data_dir)
    s = feat.snapshot_time(tables, cfg)
    return training.train_baseline(feat.baseline_table(tables, cfg, s), s, cfg.test_size, cfg.seed)


# ---------------------------------------------------------------------------
# The model over time
# ---------------------------------------------------------------------------

# Month starts scored by the monitoring log.
SCORING_TIMES = tuple(dt.datetime(2023, month, 1) for month in range(1, 13))

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

BACKTEST_SCHEMA = T.StructType([
    T.StructField("test_date", T.TimestampNTZType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
])

SCORING_LOG = T.StructType([
    T.StructField("as_of", T.TimestampNTZType()),
    *[T.StructField(c, T.LongType()) for c in ("total_predictions", "predicted_churners")],
    *[T.StructField(c, T.DoubleType()) for c in ("churn_rate", "avg_churn_probability")],
    *[T.StructField(f"{level}_risk_customers", T.LongType()) for level in ("high", "medium", "low")],
])


def build_churn_panel(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The labelled features of every active person at each month start of the history."""
    tables = read_order_tables(spark, data_dir)
    return feat.churn_panel(tables, feat.month_starts(tables, cfg), cfg)


def backtest_churn_model(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG, tests: int = 4) -> DataFrame:
    """Metrics of models trained only on what was known at each of the last quarters' dates.

    A model for one date learns from the people active a prediction window
    earlier, whose return or loss is known by then.
    """
    tables = read_order_tables(spark, data_dir)
    dates = [feat.snapshot_time(tables, cfg) - dt.timedelta(days=i * cfg.prediction_days) for i in range(tests + 1)]
    panel = materialize(feat.churn_panel(tables, dates, cfg), "backtest-panel")
    sizes = dict(panel.groupBy("snapshot").count().collect())
    at = lambda date: panel.where(F.col("snapshot") == as_timestamp(date)).drop("snapshot")

    def judge(i: int) -> list[tuple]:
        test, train = dates[i], dates[i + 1]
        counts = sizes.get(train, 0), sizes.get(test, 0)
        found = {}
        if all(counts):
            found = dict(training.evaluate(training.train(at(train), cfg), at(test)).collect())
        return [(test, metric, found.get(metric), *counts) for metric in METRICS]

    with ThreadPoolExecutor(max_workers=tests) as pool:
        return spark.createDataFrame([row for rows in pool.map(judge, range(tests)) for row in rows], BACKTEST_SCHEMA)


def monthly_scoring_log(spark: SparkSession, data_dir: str, as_ofs: tuple[dt.datetime, ...] = SCORING_TIMES,
                        cfg: ChurnConfig = DEFAULT_CONFIG, log: str | None = None) -> DataFrame:
    """Score everyone active at each as-of time and log one monitoring record per batch.

    Each batch has its own place in the log folder, so scoring it again
    replaces its record.
    """
    run = trained_model(spark, data_dir, cfg)
    model, _ = training.load_model(spark, run.model_path)
    feats = feat.features_at_times(read_order_tables(spark, data_dir), as_ofs, cfg)
    scored = training.class_one_probability(model, feats, keep=["as_of", KEY])
    batches = spark.createDataFrame([(a,) for a in as_ofs], "as_of timestamp_ntz")
    records = mon.scoring_records(scored, batches, cfg.log_risk_thresholds)
    path = sinks.replace_json(records, log or new_output_dir(spark, "scoring-log"), "as_of")
    return sinks.read_json(spark, path, SCORING_LOG)


def evaluate_churn_model(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Confusion counts, ROC and precision-recall values of the saved model at every score of its held-out people."""
    run = trained_model(spark, data_dir, cfg)
    model, _ = training.load_model(spark, run.model_path)
    _, test_part = split_training_table(spark, sinks.read_csv(spark, run.table_path, TRAINING_SCHEMA), cfg)
    pred = training.class_one_probability(model, test_part.withColumnRenamed("is_churn", "_y"), keep=["_y"])
    return ev.threshold_counts(ev.scored_view(pred, "_y", "churn_probability", "is_churn"))


def retrain_churn_model(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The current model and, if a retraining trigger fires, a new version trained on all labelled people.

    A current model that is still to be trained is fitted beside the new one,
    so that the short jobs of either fill the cores the other leaves idle.
    """
    run, out = _TRAINED.get((data_dir, cfg)), new_output_dir(spark, "churn-training")
    table = sinks.read_csv(spark, run.table_path, TRAINING_SCHEMA) if run else build_training_table(
        spark, data_dir, cfg, out=f"{out}/labelled-table")
    fired = retraining_triggers(spark, data_dir).where("trigger_name = 'retrain' and fired").count()
    with ThreadPoolExecutor(max_workers=1) as pool:
        new = pool.submit(training.train, table, cfg) if fired else None
        if run is None:
            train_churn_model_run(spark, data_dir, cfg, table, out)
    train_part, _ = split_training_table(spark, table, cfg)
    size = lambda rows: rows.agg(F.count("*"), F.coalesce(F.sum("is_churn"), F.lit(0))).first()
    models = [("current", cfg.model_version, *size(train_part))]
    if new:
        version = next_version(cfg.model_version)
        save_version(spark, new.result(), cfg, version)
        models.append(("retrained", version, *size(table)))
    return spark.createDataFrame(models, "role string, model_version string, training_rows long, training_churners long")


# ---------------------------------------------------------------------------
# Keeping customers
# ---------------------------------------------------------------------------


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people come back in each month after their first purchase, by the month they joined."""
    return ret.cohort_retention(_order_view(spark, data_dir))


def churn_patterns(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The churn rate in each value range or category of every model feature."""
    return ret.churn_patterns(labelled_table(spark, data_dir, cfg), cfg.numeric_features, cfg.categorical_features)


def retention_contact_list(spark: SparkSession, data_dir: str, as_of: dt.datetime = FEATURES_AS_OF,
                           cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The predicted churners, likeliest first, each with the feature that raises their score most.

    Only the people on the list get tree attributions, the costly part.
    """
    run = trained_model(spark, data_dir, cfg)
    model, _ = training.load_model(spark, run.model_path)
    feats = materialize(feat.customer_features(read_order_tables(spark, data_dir), as_of, cfg), "features-to-explain")
    churners = materialize(training.class_one_probability(model, feats).where("is_churn = 1").drop("is_churn"), "churners")
    reasons = explain.main_reasons(explain.shap_values(
        spark, run.model_path, model, feats.join(churners, KEY, "left_semi"), cfg))
    return global_rank(churners.join(reasons, KEY), [F.desc("churn_probability"), F.asc(KEY)], "contact_rank")


# Inputs of the simple model that a campaign with the churn model is compared with.
SIMPLE_FEATURES = ("Recency", "Frequency", "Monetary")


def compare_campaign_profit(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG, cost: float = 10.0,
                            value: float = 200.0, success: float = 0.3) -> DataFrame:
    """What contacting the predicted churners earns with the saved model and with a simple one, on the same held-out people."""
    run = trained_model(spark, data_dir, cfg)
    train_part, test_part = split_training_table(spark, sinks.read_csv(spark, run.table_path, TRAINING_SCHEMA), cfg)
    simple = replace(cfg, numeric_features=SIMPLE_FEATURES, categorical_features=())
    models = {"final": training.load_model(spark, run.model_path)[0],
              "baseline": training.train(train_part, simple, selection.default_classifier("logistic_regression", simple))}
    people = test_part.withColumnRenamed("is_churn", "_y")
    scored = {name: ev.scored_view(training.class_one_probability(model, people, keep=["_y"]), "_y", "churn_probability", "is_churn")
              for name, model in models.items()}
    return ev.compare_campaigns(scored, "baseline", cost=cost, value=value, success=success)


def audit_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty rows of each raw table per check; the rows themselves are written aside by check."""
    return audit.count_faults(audit.write_faults(_stored_tables(spark, data_dir), new_output_dir(spark, "faulty-rows")))


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def score_requests_stream(spark: SparkSession, data_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score the request files of ``data_dir`` as a stream and return what it wrote."""
    run = trained_model(spark, data_dir, cfg)
    work = new_output_dir(spark, "request-stream")
    query = streams.start_request_scoring(spark, data_dir, run.model_path, f"{work}/out",
                                          f"{work}/checkpoint", cfg)
    query.awaitTermination()
    return streams.read_stream_predictions(spark, f"{work}/out")


def log_prediction_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the prediction log per scoring batch as a stream; return the latest records."""
    work = new_output_dir(spark, "summary-stream")
    query = streams.start_log_summaries(spark, data_dir, f"{work}/log", f"{work}/checkpoint")
    query.awaitTermination()
    return streams.read_summary_log(spark, f"{work}/log")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of the yearly drift check, ending with the retrain recommendation."""
    return mon.drift_report(detect_yearly_feature_drift(spark, data_dir), DEFAULT_CONFIG.features)


def served_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of the drift of served features, ending with the retrain recommendation."""
    return mon.drift_report(detect_served_feature_drift(spark, data_dir), DEFAULT_CONFIG.features)


def performance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: true when no live model metric alerts against its baseline."""
    return mon.performance_ok(monitor_model_performance(spark, data_dir))


def request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined scoring requests per rejection reason, to watch client errors."""
    validated = requests.validate_requests(read_clean(spark, data_dir, "score_requests"))
    return (validated.filter(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.desc("requests"), "reject_reason"))

"""Continuous scoring of requests and continuous monitoring summaries.

Both streams read Parquet files as they land in a folder.  Exactly-once
output comes from two pieces: the checkpoint records which files and which
micro-batches are done, and every micro-batch writes its own output
partition (``batch_id=N``) in overwrite mode, so a micro-batch replayed after
a failure replaces its earlier output instead of adding to it.

Duplicate deliveries (rows repeating a request or prediction id) are dropped
by a streaming deduplication whose state lives in the checkpoint.  Without a
watermark that state keeps every id seen; when lateness is bounded, pass a
watermark delay to bound it instead.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnwise.config import DEFAULT_CONFIG, KEY, ChurnConfig
from churnwise.models import training
from churnwise.operators import features as feat
from churnwise.operators import monitoring as mon
from churnwise.sources import requests, schemas

# Times in the JSON log keep their microseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

STREAM_PREDICTIONS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("is_churn", T.IntegerType()),
])

SUMMARY_RECORD = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("total_predictions", T.LongType()),
    T.StructField("predicted_churners", T.LongType()),
    T.StructField("churn_rate", T.DoubleType()),
    T.StructField("avg_churn_probability", T.DoubleType()),
    T.StructField("high_risk_customers", T.LongType()),
    T.StructField("medium_risk_customers", T.LongType()),
    T.StructField("low_risk_customers", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``: ``<table>*.parquet``, single files or folders of parts."""
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _dedupe(stream: DataFrame, key: str, time_col: str, watermark: str | None) -> DataFrame:
    if watermark is None:
        return stream.dropDuplicates([key])
    # Watermarks need a time-zone aware timestamp.
    timed = stream.withColumn("_event_time", F.col(time_col).cast("timestamp"))
    return timed.withWatermark("_event_time", watermark).dropDuplicatesWithinWatermark([key]).drop("_event_time")


def score_request_batch(batch: DataFrame, model: PipelineModel, cfg: ChurnConfig = DEFAULT_CONFIG):
    """Validate and score one set of requests; returns (predictions, rejected rows).

    Each request is scored from its own transactions only, at its own as-of
    time, for every person with a purchase in the window before it.
    """
    return score_validated(requests.validate_requests(batch), model, cfg)


def score_validated(validated: DataFrame, model: PipelineModel, cfg: ChurnConfig = DEFAULT_CONFIG):
    """The predictions and the rejected rows of validated requests."""
    tx = requests.accepted_transactions(validated)
    feats = feat.features_from_transactions(tx, F.col("as_of"), cfg, group_keys=("request_id", "as_of", KEY))
    pred = training.class_one_probability(model, feats, keep=["request_id", KEY])
    rejected = validated.filter(F.col("reject_reason").isNotNull()).select("request_id", "reject_reason")
    return pred, rejected


def start_request_scoring(spark: SparkSession, source_dir: str, model_path: str, out_dir: str,
                          checkpoint_dir: str, cfg: ChurnConfig = DEFAULT_CONFIG,
                          available_now: bool = True, dedup_watermark: str | None = None,
                          max_files: int | None = None) -> StreamingQuery:
    """Start the request-scoring stream (the model is loaded once, here).

    Predictions go to ``<out_dir>/predictions/batch_id=N`` and quarantined
    requests with their reason to ``<out_dir>/rejected/batch_id=N``.
    """
    model, _ = training.load_model(spark, model_path)
    stream = _dedupe(file_stream(spark, source_dir, "score_requests", max_files), "request_id",
                     "received_at", dedup_watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = requests.validate_requests(batch).persist()  # read and parsed once for both outputs
        pred, rejected = score_validated(validated, model, cfg)
        pred.write.mode("overwrite").parquet(f"{out_dir}/predictions/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id={batch_id}")
        validated.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start(spark, writer, available_now)


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Process what is available and stop, or keep polling for new files.

    The ids seen so far, which only grow, lie in a store on disk rather than
    in executor memory.  A query takes the session's settings when it starts,
    so the session's own choice is put back afterwards; a restarted query
    keeps the store of its checkpoint.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    chosen = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _DISK_STORE)
    try:
        return writer.start()
    finally:
        if chosen is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, chosen)


def read_stream_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All predictions the request stream has written."""
    return spark.read.schema(STREAM_PREDICTIONS).parquet(f"{out_dir}/predictions").select(
        *STREAM_PREDICTIONS.fieldNames())


def start_log_summaries(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                        available_now: bool = True, dedup_watermark: str | None = None,
                        cfg: ChurnConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start the stream that keeps one monitoring summary per scoring batch.

    Summaries are aggregated in update mode: each micro-batch appends, as JSON
    lines under ``<log_dir>/epoch=N``, the current summary of every scoring
    batch it touched, so rows of a batch arriving late update its record.
    """
    rows = _dedupe(file_stream(spark, source_dir, "prediction_log"), "prediction_id", "logged_at",
                   dedup_watermark)
    summaries = mon.prediction_summary(mon.ok_predictions(rows), ["batch_id"],
                                       thresholds=cfg.log_risk_thresholds)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").option("timestampNTZFormat", JSON_TIME_FORMAT).json(
            f"{log_dir}/epoch={epoch}")

    writer = (summaries.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return _start(spark, writer, available_now)


def read_summary_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest summary record of each scoring batch in the log folder."""
    records = spark.read.schema(SUMMARY_RECORD).option("timestampNTZFormat", JSON_TIME_FORMAT).json(log_dir)
    latest = records.groupBy("batch_id").agg(F.max_by(F.struct(*[
        c for c in SUMMARY_RECORD.fieldNames() if c not in ("batch_id", "epoch")]), F.col("epoch")).alias("r"))
    return latest.select("batch_id", "r.*")

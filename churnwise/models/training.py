"""Training, persistence and scoring of the churn classifier.

The fitted model is one ``PipelineModel``: fill values, scaling, category
indexing, one-hot indicators, feature assembly and boosted trees.  Training
and scoring therefore share every preparation step, and a saved model scores
identically wherever it is loaded.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import DEFAULT_CONFIG, KEY, LABEL, BoostingParams, ChurnConfig
from churnwise.functions.times import as_timestamp, whole_days
from churnwise.models.split import stratified_split
from churnwise.models.stages import MedianImputer, PopulationScaler
from churnwise.operators import evaluation as ev
from churnwise.session import materialize

FEATURES_COL = "features"

# From here on, a training round's time follows its largest part of the rows.
LARGE_TABLE_ROWS = 10_000


def scaled_name(c: str) -> str:
    return f"{c}__scaled"


def index_name(c: str) -> str:
    return f"{c}__index"


def onehot_name(c: str) -> str:
    return f"{c}__onehot"


def boosted_trees(params: BoostingParams = DEFAULT_CONFIG.boosting, label: str = LABEL) -> GBTClassifier:
    """MLlib boosted trees with the churn settings.

    The per-row boosting state is checkpointed every 10 rounds, so a long fit
    has a short lineage and survives lost executors.  Node ids are not cached:
    for such shallow trees re-walking a tree is cheaper than maintaining them.
    """
    return GBTClassifier(
        featuresCol=FEATURES_COL, labelCol=label, maxIter=params.rounds, stepSize=params.learning_rate,
        maxDepth=params.max_depth, minInstancesPerNode=params.min_rows_per_leaf,
        featureSubsetStrategy=str(params.feature_fraction), subsamplingRate=params.row_fraction,
        maxBins=params.max_bins, seed=params.seed, checkpointInterval=10, cacheNodeIds=False,
    )


def preparation_stages(cfg: ChurnConfig = DEFAULT_CONFIG) -> list:
    """Fill, scale, index, encode and assemble the thirteen model inputs."""
    num, cat = list(cfg.numeric_features), list(cfg.categorical_features)
    return [
        MedianImputer(numericCols=num, categoricalCols=cat),
        PopulationScaler(inputCols=num, outputCols=[scaled_name(c) for c in num]),
        *[StringIndexer(inputCol=c, outputCol=index_name(c), stringOrderType="alphabetAsc",
                        handleInvalid="keep") for c in cat],
        # Unseen categories take the indexer's extra last slot, which dropLast removes,
        # so they encode as all zeros while every training category keeps its slot.
        *([OneHotEncoder(inputCols=[index_name(c) for c in cat], outputCols=[onehot_name(c) for c in cat],
                         dropLast=True)] if cat else []),
        VectorAssembler(inputCols=[scaled_name(c) for c in num] + [onehot_name(c) for c in cat],
                        outputCol=FEATURES_COL, handleInvalid="keep"),
    ]


def prepare_rows(train_df: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG, partitions: int | None = None) -> tuple[PipelineModel, DataFrame]:
    """The fitted preparation, and the label and features of the training rows.

    The rows are written before a classifier reads them, because each of its
    many short jobs would otherwise carry the whole plan behind them.  Rows of
    large tables are spread evenly over the cores, as each of those jobs waits
    for its largest part.  ``partitions`` merges them, which suits small tables.
    """
    data = train_df.select(KEY, *cfg.features, F.col(LABEL).cast("double").alias(LABEL)).persist()
    try:
        preparation = Pipeline(stages=preparation_stages(cfg)).fit(data)
        rows = preparation.transform(data).select(LABEL, FEATURES_COL)
        if data.count() >= LARGE_TABLE_ROWS:
            rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        rows = materialize(rows, "prepared-rows")
    finally:
        data.unpersist()
    return preparation, rows.coalesce(partitions) if partitions else rows


def train(train_df: DataFrame, cfg: ChurnConfig = DEFAULT_CONFIG, classifier=None, partitions: int | None = None) -> PipelineModel:
    """Fit preparation and classifier on the training part, as one pipeline."""
    preparation, rows = prepare_rows(train_df, cfg, partitions)
    rows = rows.persist()
    try:
        return PipelineModel(stages=[*preparation.stages, (classifier or boosted_trees(cfg.boosting)).fit(rows)])
    finally:
        rows.unpersist()


def class_one_probability(model: PipelineModel, features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows: ``churn_probability`` (class 1) and ``is_churn`` (probability > 0.5)."""
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*(keep or [KEY]), p.alias("churn_probability"),
                         (p > 0.5).cast("int").alias("is_churn"))


def evaluate(model: PipelineModel, test_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Hold-out accuracy, precision, recall, F1 and ROC AUC as (metric, value) rows."""
    pred = class_one_probability(model, test_df.withColumnRenamed(label, "_y"), keep=["_y"])
    scored = ev.scored_view(pred, "_y", "churn_probability", "is_churn")
    return metric_rows(scored)


def metric_rows(scored: DataFrame) -> DataFrame:
    m = ev.classification_metrics(scored).crossJoin(ev.roc_auc(scored))
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    return m.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
    ])).alias("m")).select("m.*")


@dataclass(frozen=True)
class ModelInfo:
    name: str
    version: str
    numeric_features: list[str]
    categorical_features: list[str]
    fill_values: dict[str, float]

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)


INFO_SCHEMA = T.StructType([T.StructField("info", T.StringType())])


def save_model(model: PipelineModel, path: str, cfg: ChurnConfig = DEFAULT_CONFIG,
               version: str | None = None) -> str:
    """Save the pipeline with its name, version, feature lists and fill values."""
    model.write().overwrite().save(f"{path}/pipeline")
    info = ModelInfo(cfg.model_name, version or cfg.model_version, list(cfg.numeric_features),
                     list(cfg.categorical_features), model.stages[0].fill_values())
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(info.to_json(),)], INFO_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{path}/info")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, ModelInfo]:
    """Load a saved pipeline and its description."""
    model = PipelineModel.load(f"{path}/pipeline")
    raw = spark.read.schema(INFO_SCHEMA).json(f"{path}/info").first()["info"]
    return model, ModelInfo(**json.loads(raw))


def feature_slots(model: PipelineModel, cfg: ChurnConfig = DEFAULT_CONFIG) -> list[str]:
    """The source feature of each slot of the assembled vector, in slot order."""
    slots = list(cfg.numeric_features)
    indexers = {m.getOutputCol(): m for m in model.stages if isinstance(m, StringIndexerModel)}
    for c in cfg.categorical_features:
        slots += [c] * len(indexers[index_name(c)].labels)
    return slots


def gbt_stage(model: PipelineModel):
    return model.stages[-1]


BASELINE_FEATURES = ("Recency", "total_orders", "monetary")


def train_baseline(table: DataFrame, snapshot, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Default boosted trees on recency, order count and spend; hold-out metrics.

    ``future_orders`` decides the label, so it is never a feature.
    """
    rows = table.withColumn("Recency", whole_days(F.col("last_purchase"), as_timestamp(snapshot)))
    parted = stratified_split(rows, LABEL, KEY, test_size, seed)
    train_part = parted.filter(F.col("split") == "train")
    test_part = parted.filter(F.col("split") == "test")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(BASELINE_FEATURES), outputCol=FEATURES_COL, handleInvalid="keep"),
        GBTClassifier(featuresCol=FEATURES_COL, labelCol=LABEL, seed=seed),
    ])
    data = train_part.select(*BASELINE_FEATURES, F.col(LABEL).cast("double").alias(LABEL)).persist()
    try:
        model = pipe.fit(data)
    finally:
        data.unpersist()
    pred = model.transform(test_part.select(*BASELINE_FEATURES, F.col(LABEL).alias("_y")))
    p = vector_to_array(F.col("probability"))[1]
    scored = ev.scored_view(pred.select("_y", p.alias("p")), "_y", "p", (F.col("p") > 0.5).cast("int"))
    return metric_rows(scored)

"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, documents, data folder) and returns a DataFrame that
is written before the next stage reads it, so a run can resume after any stage
and survives lost executors.  All stages but the last return the columns of
the documents.  Rows are told apart by id and text, so null and repeated ids
are handled like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.columns import keyed_texts, row_key
from churnwise.llm.decontaminate import remove_contaminated
from churnwise.llm.mixing import mix_to_targets
from churnwise.llm.queries import DOMAIN_WEIGHTS, domain_labels
from churnwise.llm.simhash import keep_one_of_each
from churnwise.llm.suffix_dedup import cut_passages
from churnwise.llm.toxicity import remove_toxic
from churnwise.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the toxicity chain rejects."""
    return remove_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With passages of over 50 words, or of 400 bytes, that occur elsewhere cut out of the texts.

    ``n_chars`` follows the text; documents of which nothing is left are dropped.
    """
    cut = cut_passages(keyed_texts(docs, "doc_id", "text"), id_col="row")
    cut = materialize(cut.select(F.col("row").alias("_row"), F.col("kept_text").alias("_kept")).dropDuplicates(["_row"]), "cut-texts")
    joined = docs.join(cut, row_key(docs, "doc_id", "text") == cut["_row"], "left").where("_kept is null or _kept != ''")
    changed = {"text": F.coalesce("_kept", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("_kept")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(changed).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold passages of benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With ``rate``, how often training should see each document to reach the domains' target shares.

    Documents whose rate is zero are dropped.
    """
    rates = mix_to_targets(docs, domain_labels(spark.read.parquet(f"{data_dir}/labels.parquet")), DOMAIN_WEIGHTS)
    rates = rates.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.max("rate").alias("_rate"))
    joined = docs.drop("rate").join(rates, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    return joined.withColumnRenamed("_rate", "rate").drop("_id", "_hash").where("rate > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    data_dir = data_dir.rstrip("/")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs

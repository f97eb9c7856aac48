"""Corpus jobs: each applies one operator, with its production settings, to a whole table.

Every function takes (spark, data folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontaminate import find_contamination
from churnwise.llm.filter_audit import audit_filters, mark_repeats, measure_texts
from churnwise.llm.imatch import compare_fingerprints
from churnwise.llm.language_id import identify_languages, train_languages
from churnwise.llm.licenses import scan_documents
from churnwise.llm.mixing import mix_to_targets
from churnwise.llm.simhash import link_near_duplicates
from churnwise.llm.suffix_dedup import remove_repeats
from churnwise.llm.token_counts import count_tokens
from churnwise.llm.toxicity import predict_categories, train_chain
from churnwise.llm.url_filter import filter_urls
from churnwise.llm.warc import read_archives, write_archives
from churnwise.session import materialize, new_output_dir

#: Hosts and path prefixes of the crawl: commercial sites are allowed, some language editions are not.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Shares of training tokens each domain should have.
DOMAIN_WEIGHTS = {"clean": 0.93, "low_quality": 0.06, "toxic": 0.01}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left once passages of 400 bytes that occur elsewhere are removed."""
    return remove_repeats(_table(spark, data_dir, "documents"), with_text=False).drop("kept_text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence its entire text is and the licences its lines state."""
    return scan_documents(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its I-Match fingerprint and how much of it an edit and the next document share."""
    return compare_fingerprints(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether the crawl's URL rules allow it, and by which rule."""
    return filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie inside passages of benchmark items."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its tokens under the vocabulary word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(_table(spark, data_dir, "documents"), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near-duplicates it belongs to."""
    return link_near_duplicates(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives that store each payload once, and list the records read back."""
    path = new_output_dir(spark, "warc")
    write_archives(_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).drop("payload")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probabilities of the labelled categories and whether it is rejected as toxic."""
    docs = _table(spark, data_dir, "documents")
    return predict_categories(docs, train_chain(docs, _table(spark, data_dir, "labels")))


def domain_labels(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: clean prose, low quality, or toxic."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean").alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how often to use it so that the domains' tokens reach their target shares."""
    return mix_to_targets(_table(spark, data_dir, "documents"), domain_labels(_table(spark, data_dir, "labels")), DOMAIN_WEIGHTS)


#: Quality filters by letter, each with the condition that a document fails it: too short, repetitive, shouting,
#: holding markup symbols, or a copy of an earlier document.
QUALITY_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_repeat",
}


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, what each quality filter removes at each step of every order of the filters."""
    rows = mark_repeats(materialize(measure_texts(_table(spark, data_dir, "documents"), "lang"), "measured-texts"))
    labels = _table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(labels, F.col("doc_id") == F.col("_id"), "left")
    return audit_filters(rows, {name: F.expr(failed) for name, failed in QUALITY_FILTERS.items()},
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language by a model that learns from two thirds of the documents; the others are marked ``held_out``."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_languages(docs.where(~held_out).select("lang", "text"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")

"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other.  Each logistic regression
sees the text's features and the probabilities of the categories before it.
For training, those earlier probabilities come from models that did not see
the text (out of fold), so later links learn from honest inputs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.columns import keyed_texts, map_rows, utf8, without_rows
from churnwise.llm.linear_text import FEATURES, count_words, fit_classifiers, labelled_sample, linear_scorer, unpack_features
from churnwise.session import materialize


def _predict_unseen(judges: dict[int, np.ndarray], spark: SparkSession) -> Column:
    """The probability of each row by the model of its fold, which has not seen it."""
    shared = spark.sparkContext.broadcast({fold: w[1] - w[0] for fold, w in judges.items()})

    def probability(fold, features, earlier):
        weights, (places, values) = shared.value[fold], unpack_features(features, earlier)
        return float(1 / (1 + np.exp(-np.clip(weights[places] @ values + weights[-1], -500, 500))))

    return F.udf(probability, "double")("_fold", "features", "earlier")


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), folds: int = 2,
                max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[float, list[float]]]:
    """One (intercept, weights) for each category; weights of earlier categories follow those of the features.

    ``labels`` holds each category as 0 or 1.  Models are fitted on at most
    ``max_rows`` labelled documents.  A category without examples of both
    values is predicted as its share.
    """
    rows = labelled_sample(docs, labels, categories, max_rows, id_col, text_col)
    rows = rows.withColumn("_fold", F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(folds)).cast("int"))
    chain, earlier = [], []
    for category in categories:
        share = rows.agg(F.avg(F.col(category).cast("double"))).first()[0] or 0.0
        if not 0 < share < 1:
            chain.append((50.0 if share else -50.0, [0.0] * (FEATURES + len(earlier))))
            rows = rows.withColumn(f"_p_{category}", F.lit(float(share)))
        else:
            # Model -1 learns from all rows; those of the folds, needed by later categories, from all but their own.
            inputs = rows.withColumn("earlier", F.array(*earlier).cast("array<double>"))
            others = F.filter(F.sequence(F.lit(-1), F.lit(folds - 1 if category != categories[-1] else -1)), lambda k: k != F.col("_fold"))
            judges = fit_classifiers(inputs.select("_id", F.explode(others).alias("model"), F.col(category).cast("int").alias("target"),
                                                   "features", "earlier"), 2, FEATURES + len(earlier))
            weights = np.diff(judges.pop(-1), axis=0)[0]
            chain.append((float(weights[-1]), weights[:-1].tolist()))
            if judges:
                rows = materialize(inputs.select(*rows.columns, _predict_unseen(judges, docs.sparkSession).alias(f"_p_{category}")), "chain-inputs")
        earlier.append(f"_p_{category}")
    return chain


def predict_categories(docs: DataFrame, chain: Sequence[tuple[float, list[float]]], categories: Sequence[str] = ("quality", "toxic"),
                       threshold: float = 0.2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``<category>_probability`` for each, and ``rejected``.

    A document is rejected if the last category's probability exceeds
    ``threshold``.  Null and empty texts are never rejected.  Whole texts are
    judged; other columns are not read.
    """
    weights = np.array([link[1][:FEATURES] for link in chain])
    model = docs.sparkSession.sparkContext.broadcast((weights, [(b, w[FEATURES:]) for b, w in chain]))
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        weights, links = model.value
        score = linear_scorer(weights)

        def row(key, text):
            known: list[float] = []
            for total, (intercept, later) in zip(score(*count_words(text)).tolist(), links):
                total += intercept + sum(w * p for w, p in zip(later, known))
                known.append(1 / (1 + math.exp(-max(-500.0, min(500.0, total)))))
            return key, *known, bool(text) and known[-1] > threshold

        return row

    columns = ", ".join(f"{c}_probability double" for c in categories)
    return map_rows(docs.select(F.col(id_col), utf8(F.col(text_col))), f"{id_col} {kind}, {columns}, rejected boolean", make)


def remove_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that the chain does not reject, unchanged.  Each row is judged by its own text, whatever its id."""
    chain = train_chain(docs, labels, id_col=id_col, text_col=text_col, **options)
    bad = predict_categories(keyed_texts(docs, id_col, text_col), chain, id_col="row").where("rejected")
    return without_rows(docs, materialize(bad.select("row"), "toxic-rows"), id_col, text_col)

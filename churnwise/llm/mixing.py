"""Mixing a corpus to target weights when its documents belong to domains only in part.

A classifier trained on a labelled table gives each document a probability for
every domain.  Projected gradient descent then fits a rate for each document,
never negative, such that the expected tokens of each domain, summed over
documents times their rates, match the target.  Rates start at 1 and move
only as far as the targets ask.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columns import map_rows, utf8
from churnwise.llm.linear_text import FEATURES, count_words, labelled_sample, linear_scorer, unpack_features
from churnwise.session import materialize


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], domain_col: str = "domain", max_rows: int = 10_000,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``text_hash``, ``tokens``, ``posterior``) of each document; the posterior has one share for each of ``domains``.

    The classifier is fitted on at most ``max_rows`` rows of ``labels`` whose
    domain is listed.  With no such row, all domains are equally likely; a
    domain without rows has a probability of exactly zero.
    """
    index = F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1
    labels = labels.where(F.col(domain_col).isin(domains)).select(id_col, index.cast("int").alias("_domain"))
    rows = labelled_sample(docs, labels, ["_domain"], max_rows, id_col, text_col)
    weights, intercepts = np.zeros((len(domains), FEATURES)), np.zeros(len(domains))
    seen = [r[0] for r in rows.select("_domain").distinct().collect()]
    if seen:
        intercepts[:] = -np.inf
        intercepts[seen] = 0.0
    if len(seen) > 1:
        vector = F.udf(lambda packed: SparseVector(FEATURES, dict(zip(*(x.tolist() for x in unpack_features(packed))))), VectorUDT())
        model = LogisticRegression(labelCol="_domain", family="multinomial", regParam=0.001, elasticNetParam=1.0, maxIter=15).fit(
            rows.select("_domain", vector("features").alias("features")))
        found = model.coefficientMatrix.toArray()
        weights[seen], intercepts[seen] = found[seen], model.interceptVector.toArray()[seen]
    shared = docs.sparkSession.sparkContext.broadcast((weights, intercepts))
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        weights, intercepts = shared.value
        score = linear_scorer(weights)

        def row(key, text_hash, text):
            counted = count_words(text)
            raw = score(*counted) + intercepts
            odds = np.exp(raw - raw.max())
            return key, text_hash, counted[0].total(), (odds / odds.sum()).tolist()

        return row

    return map_rows(docs.select(F.col(id_col), F.xxhash64(text_col), utf8(F.col(text_col))),
                    f"{id_col} {kind}, text_hash long, tokens long, posterior array<double>", make)


def _rate(posterior: Column, steps: list[list[float]]) -> Column:
    """The rate after the given gradient steps, each cut off at zero."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    along = lambda step: sum((F.get(posterior, F.lit(d)) * F.get(step, F.lit(d)) for d in range(1, len(steps[0]))),
                             F.get(posterior, F.lit(0)) * F.get(step, F.lit(0)))
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - along(step)))


def fit_rates(members: DataFrame, weights: Mapping[str, float], tolerance: float = 1e-3, max_steps: int = 60) -> DataFrame:
    """``members`` (id, tokens, posterior) with ``rate``.

    Minimises the squared errors of the domains' expected tokens by projected
    gradient descent, until each domain is within ``tolerance`` of its own
    target.  A step is one distributed sum over all documents, which also
    gives how the domains overlap in the documents still used; scaled by
    that, a step goes straight to the targets unless it meets rates of zero,
    and it is halved where it would lead away from them.
    Only these few numbers reach the driver.  The mix keeps the corpus's
    number of tokens.  Domains that no document belongs to are left out of
    the fit, and the others share their weight in proportion.  A warning says
    so if the steps run out before the targets are met.
    """
    wanted = np.array(list(weights.values()), dtype=float)
    domains, steps = range(len(wanted)), []

    def measure(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and the tokens that each two domains share in documents still used."""
        share = [F.get("posterior", F.lit(d)) for d in domains]
        rated = members.withColumn("_rate", rate)
        used = F.when(F.col("_rate") > 0, F.col("tokens")).otherwise(0)
        found = rated.agg(*[F.sum(F.col("_rate") * F.col("tokens") * p) for p in share],
                          *[F.sum(used * p * q) for p in share for q in share]).first()
        found = np.array([x or 0.0 for x in found])
        return found[:len(wanted)], found[len(wanted):].reshape(len(wanted), -1)

    now, overlap = measure(F.lit(1.0))
    wanted = np.where(now > 0, wanted, 0.0)
    target = wanted / (wanted.sum() or 1.0) * now.sum()
    off = lambda: (np.abs(now - target) > tolerance * target).any()
    error = lambda found: (np.divide(found - target, target, out=np.zeros_like(target), where=target > 0) ** 2).sum()
    size, tried = 1.0, 0
    while off() and tried < max_steps:
        step = (size * np.linalg.lstsq(overlap, now - target, rcond=None)[0]).tolist()
        ahead, tried = measure(_rate(F.col("posterior"), [*steps, step])), tried + 1
        if error(ahead[0]) < error(now):
            steps.append(step)
            (now, overlap), size = ahead, min(1.0, 2 * size)
        else:
            size /= 2
    if off():
        reached = {d: round(x, 4) for d, x in zip(weights, (now / (now.sum() or 1.0)).tolist())}
        warnings.warn(f"the mix does not reach its target weights; it has {reached}", stacklevel=2)
    return members.withColumn("rate", _rate(F.col("posterior"), steps))


def mix_to_targets(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float], domain_col: str = "domain",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``text_hash``, ``tokens`` (words), ``posterior`` (in the order of ``weights``) and ``rate``.

    The rate is how often training should see the document.  The hash of the
    text tells apart rows that share an id.  Null and empty
    texts have no tokens and sway nothing.  Other columns are not read.
    """
    members = domain_posteriors(docs, labels, list(weights), domain_col, id_col=id_col, text_col=text_col)
    return fit_rates(materialize(members, "domain-members"), weights)

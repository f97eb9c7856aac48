"""Language identification by the nearest of several centroids for each language.

A text is the vector of its letter sequences of one to three bytes, weighted
by how few documents hold each (TF-IDF) and scaled to length one.  Each
language's example texts are clustered, since one language is written in many
ways, and a text takes the language of the centroid with the largest cosine.
A text that is further from it than the cluster's own examples is marked as
rejected, and a text without letters has no direction and so no language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columns import map_rows
from churnwise.session import materialize

#: Hashed letter sequences, and their longest length in bytes.
FEATURES, LONGEST = 1 << 12, 3
#: The language of texts without letters.
UNDETERMINED = "und"
#: More languages than this point to a wrong label column; it bounds the model, which every task holds.
MAX_LANGUAGES = 500
_LETTER_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Languages of the centroids, one unit vector and one smallest accepted cosine for each, and the feature weights."""

    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray
    weights: np.ndarray


def count_sequences(text: str | None) -> np.ndarray:
    """How often each hashed letter sequence occurs; spaces mark where words begin and end."""
    counts = np.zeros(FEATURES, dtype=np.float32)
    if not text or not any(map(str.isalpha, text)):
        return counts
    letters = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTER_BYTES).split()) + b" ", dtype=np.uint8)
    codes = letters.astype(np.uint32)
    for n in range(LONGEST):
        if n:
            codes = codes[:-1] * np.uint32(0x01000193) + letters[n:]
        counts += np.bincount((codes * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _document_counts(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and of those that hold each letter sequence.  Each task sends one count for each feature."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(FEATURES + 1, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for text in batch.column(0):
                held[:-1] += count_sequences(text.as_py()) > 0
        held[-1] = texts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(held)], ["feature", "texts"])

    counts = np.zeros(FEATURES + 1)
    for feature, texts_ in texts.mapInArrow(run, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect():
        counts[feature] = texts_
    return int(counts[-1]), counts[:-1]


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and for each the cosine that all but one in a hundred of its vectors exceed.

    The first centroid is the vector nearest to the mean; each next one is the vector
    furthest from those chosen, so copies of one text never take two.
    """
    centres = vectors[[np.argmax(vectors @ vectors.sum(axis=0))]]
    while len(centres) < clusters:
        nearest = (vectors @ centres.T).max(axis=1)
        if nearest.min() > 1 - 1e-6:
            break
        centres = np.vstack([centres, vectors[nearest.argmin()]])
    owner = None
    for _ in range(rounds):
        closest = (vectors @ centres.T).argmax(axis=1)
        if owner is not None and (closest == owner).all():
            break
        owner = closest
        centres = _unit(np.array([vectors[owner == c].sum(axis=0) if (owner == c).any() else centres[c] for c in range(len(centres))]))
    cosines = vectors @ centres.T
    owner = cosines.argmax(axis=1)
    return centres, np.array([np.quantile(cosines[owner == c, c], 0.01) if (owner == c).any() else 1.0 for c in range(len(centres))])


def train_languages(examples: DataFrame, clusters: int = 4, max_rows: int = 1_000, lang_col: str = "lang",
                    text_col: str = "text") -> LanguageModel:
    """The model of the languages in ``examples``; rows without a language are left out.

    Feature weights come from all examples.  The centroids of a language are
    fitted on about ``max_rows`` of its texts, chosen by a hash of the text,
    or on all if it has fewer.  A centroid around which another language has
    more texts is dropped, so a few wrong labels do no harm.
    """
    examples = examples.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sizes = dict(examples.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang_col}")
    texts, held = _document_counts(examples.select("text"))
    weights = np.log((1 + texts) / (1 + held)).astype(np.float32) + np.float32(0.01)
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros(0), weights)

    def sparse() -> Callable[..., tuple]:
        def row(lang, text):
            counts = count_sequences(text)
            places = np.flatnonzero(counts)
            return lang, places, counts[places]

        return row

    def unit_vectors(rows: pd.DataFrame) -> np.ndarray:
        vectors = np.zeros((len(rows), FEATURES), dtype=np.float32)
        for vector, places, counts in zip(vectors, rows["places"], rows["counts"]):
            vector[places] = counts
        return _unit(vectors * weights)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        centres, limits = _cluster(unit_vectors(rows), clusters)
        return pd.DataFrame({"lang": key[0], "texts": len(rows), "centroid": [c.astype(np.float32).tobytes() for c in centres], "limit": limits})

    # The share of each language's texts to take, as a limit on a hash of the text.  Copies count once.
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_rows / n))])
    chosen = examples.withColumn("_hash", F.xxhash64("text")).where(
        F.pmod("_hash", F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)).groupBy("lang", "_hash").agg(F.first("text").alias("text"))
    vectors = map_rows(chosen.select("lang", "text"), "lang string, places array<int>, counts array<float>", sparse)
    vectors = materialize(vectors.where("size(places) > 0"), "language-examples")
    fitted = vectors.groupBy("lang").applyInPandas(fit, "lang string, texts long, centroid binary, limit double").collect()
    order = {lang: i for i, lang in enumerate(sizes)}
    fitted.sort(key=lambda r: (order[r.lang], bytes(r.centroid)))
    centroids = np.frombuffer(b"".join(bytes(r.centroid) for r in fitted), np.float32).reshape(-1, FEATURES)

    def nearest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"lang": rows["lang"], "centroid": (unit_vectors(rows) @ centroids.T).argmax(axis=1)})

    # Wrongly labelled texts form clusters of their own.  A centroid stays if most texts around it have its language.
    votes = np.zeros((len(fitted), len(sizes)))
    texts_of = {r.lang: r.texts for r in fitted}
    for lang, centroid, n in vectors.mapInPandas(nearest, "lang string, centroid int").groupBy("lang", "centroid").count().collect():
        votes[centroid, order[lang]] = n * sizes[lang] / texts_of[lang]
    kept = [i for i, r in enumerate(fitted) if votes[i, order[r.lang]] >= votes[i].max()]
    return LanguageModel([fitted[i].lang for i in kept], centroids[kept], np.array([fitted[i].limit for i in kept]), weights)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    The language is that of the nearest centroid.  ``rejected`` marks texts
    further from it than nearly all of its own examples: too short, mixed, or
    in a language the model has not learned.  Null texts, texts without letters, and all
    texts if no language was learned, are rejected as ``und`` with score 0.  Only the texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def make() -> Callable[..., tuple]:
        known = shared.value

        def row(key, text):
            vector = count_sequences(text)
            if not known.languages or not vector.any():
                return key, UNDETERMINED, 0.0, True
            cosines = known.centroids @ _unit(vector * known.weights)
            best = int(cosines.argmax())
            score = float(min(1.0, cosines[best]))
            return key, known.languages[best], score, score < known.limits[best]

        return row

    return map_rows(docs.select(id_col, text_col), f"{id_col} {kind}, lang_pred string, score double, rejected boolean", make)

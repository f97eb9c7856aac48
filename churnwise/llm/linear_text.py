"""Hashed text features and fast scoring with linear models trained on them."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columns import utf8
from churnwise.llm.decontaminate import split_words
from churnwise.session import materialize

#: Hashed features; the last few positions hold measures of the whole text.
FEATURES, MEASURES = 1 << 17, 4
#: Bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (5, 7)
_CACHED_WORDS = 300_000
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_CAPITALS = bytes(range(65, 91))


def word_features(word: bytes) -> list[int]:
    """Positions of a word and its beginnings."""
    found = [zlib.crc32(word) % (FEATURES - MEASURES)]
    for n in BEGINNINGS:
        if len(word) >= n:
            found.append(zlib.crc32(word[:n] + b"*") % (FEATURES - MEASURES))
    return found


def count_words(text: bytes) -> tuple[Counter, float, list[float]]:
    """Word counts, their Euclidean norm, and the measures: symbols, capitals, repetition, any text at all."""
    counts = Counter(split_words(text))
    size, total = len(text) or 1, counts.total() or 1
    norm = math.sqrt(sum(n * n for n in counts.values())) or 1.0
    return counts, norm, [1 - len(text.translate(None, _SYMBOLS)) / size, 1 - len(text.translate(None, _CAPITALS)) / size,
                          norm / total, float(bool(counts))]


def text_features(text: bytes) -> tuple[list[int], list[float]]:
    """Positions and values of the features of one text, for training."""
    counts, norm, measures = count_words(text)
    found: Counter = Counter()
    for word, n in counts.items():
        for i in word_features(word):
            found[i] += n / norm
    found.update({FEATURES - MEASURES + i: x for i, x in enumerate(measures) if x})
    return list(found), list(found.values())


def pack_features(places: Sequence[int], values: Sequence[float]) -> bytes:
    """The features of one text in about a third of their size."""
    return zlib.compress(np.array(values, np.float64).tobytes() + np.array(places, np.int32).tobytes(), 1)


def unpack_features(packed: bytes, earlier: Sequence[float] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of packed features, followed by those of further inputs."""
    data = zlib.decompress(packed)
    n = len(data) // 12
    return (np.r_[np.frombuffer(data, np.int32, offset=8 * n), np.arange(FEATURES, FEATURES + len(earlier), dtype=np.int32)],
            np.r_[np.frombuffer(data, np.float64, n), np.array(earlier, np.float64)])


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: Sequence[str], max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``columns`` and the packed ``features`` of at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Rows with a null label are left out.  The chosen labels are few enough to
    be broadcast, so the documents are scanned but not moved.
    """
    chosen = labels.dropna(subset=[id_col, *columns]).select(F.col(id_col).alias("_id"), *columns)
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    found = F.udf(lambda text: pack_features(*text_features(bytes(text))), "binary")
    rows = docs.select(F.col(id_col).alias("_doc"), utf8(F.col(text_col)).alias("_text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id"))
    return materialize(rows.select("_id", *columns, found("_text").alias("features")), "labelled-sample")


def _unpack_rows(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of a few rows with ``places`` and ``values`` in place of ``features`` and ``earlier``."""
    for part in (batch.slice(begin, rows) for batch in batches for begin in range(0, len(batch), rows)):
        found = [unpack_features(*x) for x in zip(part.column("features").to_pylist(), part.column("earlier").to_pylist())]
        ends = pa.array(np.cumsum([0, *(len(places) for places, _ in found)]), pa.int32())
        places, values = (pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in zip(*found))
        yield pa.RecordBatch.from_pydict({"_id": part.column("_id"), "target": part.column("target"), "places": places, "values": values})


def _gather_rows(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The features of all rows end to end (places, values), and by ascending id each row's begin, length and target.

    Features are copied once, batch by batch, so they are never held twice.
    """
    place, value, ids, sizes, target = bytearray(), bytearray(), [], [], []
    for batch in batches:
        place += batch.column("places").flatten().to_numpy().data
        value += batch.column("values").flatten().to_numpy().data
        ids.append(batch.column("_id").to_numpy(zero_copy_only=False))
        sizes.append(batch.column("places").value_lengths().to_numpy().astype(np.int64))
        target.append(batch.column("target").to_numpy().copy())
    size, order = np.concatenate(sizes), np.argsort(np.concatenate(ids), kind="stable")
    begin = np.cumsum(size) - size
    return np.frombuffer(place, np.int32), np.frombuffer(value), begin[order], size[order], np.concatenate(target)[order]


def _fit_softmax(place: np.ndarray, value: np.ndarray, begin: np.ndarray, size: np.ndarray, target: np.ndarray, classes: int, inputs: int,
                 steps: int = 1600, max_passes: int = 20, rate: float = 0.5, penalty: float = 0.05, batch: int = 128) -> np.ndarray:
    """Weights (class, input), the intercept last, by gradient steps that shrink per input (AdaGrad).

    About ``steps`` batches are seen, in at most ``max_passes`` over the rows.
    The L1 penalty weighs less the more rows there are.
    """
    weights, slopes = np.zeros((inputs + 1, classes)), np.full((inputs + 1, classes), 1e-8)
    rng, sparsity, batches = np.random.default_rng(0), penalty / len(target), -(-len(target) // batch)
    passes = min(max_passes, -(-steps // batches))
    for rows in (r for _ in range(passes) for r in np.array_split(rng.permutation(len(target)), batches)):
        at = np.concatenate([np.arange(begin[r], begin[r] + size[r]) for r in rows])
        owner = np.repeat(np.arange(len(rows)), size[rows])
        used, column = np.unique(place[at], return_inverse=True)
        raw = np.stack([np.bincount(owner, value[at] * w[column], minlength=len(rows)) for w in weights[used].T], axis=1) + weights[-1]
        odds = np.exp(raw - raw.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), target[rows]] -= 1
        error /= len(rows)
        slope = np.stack([np.bincount(column, value[at] * e[owner], minlength=len(used)) for e in error.T], axis=1)
        slopes[used] += slope ** 2
        step = rate / np.sqrt(slopes[used])
        moved = weights[used] - step * slope
        weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        slopes[-1] += error.sum(axis=0) ** 2
        weights[-1] -= rate / np.sqrt(slopes[-1]) * error.sum(axis=0)
    return weights.T


def fit_classifiers(rows: DataFrame, classes: int, inputs: int = FEATURES) -> dict[int, np.ndarray]:
    """Logistic regressions, one for each ``model`` among ``rows`` (model, target, features, earlier).

    ``earlier`` holds inputs that follow the packed features.
    Each gives weights by class and input, with the intercept last.  The
    models are fitted side by side, each in one task, since their rows are a
    labelled sample of bounded size; one Spark job replaces one for each
    gradient step.
    """
    def fit(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _fit_softmax(*_gather_rows(_unpack_rows(batches)), classes, inputs)
        yield pa.RecordBatch.from_pydict({"model": pa.array([key[0].as_py()], pa.int32()), "weights": [weights.tobytes()]})

    fitted = rows.select("_id", "model", "target", "features", "earlier").groupBy("model").applyInArrow(fit, "model int, weights binary")
    return {model: np.frombuffer(bytes(weights)).reshape(classes, -1) for model, weights in fitted.collect()}


def linear_scorer(weights: np.ndarray) -> Callable[[Counter, float, list[float]], np.ndarray]:
    """A function from what ``count_words`` finds to the weighted sums of the features, one for each row of ``weights``.

    The sums of words seen before are kept in a table of bounded size, which
    only a single text with more distinct words can exceed.
    """
    by_feature, tail = np.ascontiguousarray(weights[:, :FEATURES].T), weights[:, FEATURES - MEASURES:FEATURES]
    places: dict[bytes, int] = {}
    sums = np.empty((_CACHED_WORDS, len(weights)))

    def add_words(words: list[bytes]) -> None:
        found = [word_features(w) for w in words]
        ends = np.cumsum([len(f) for f in found])
        begin, flat = len(places), np.fromiter(chain.from_iterable(found), dtype=np.int64, count=ends[-1])
        sums[begin:begin + len(words)] = np.add.reduceat(by_feature[flat], np.r_[0, ends[:-1]])
        places.update(zip(words, range(begin, begin + len(words))))

    def score(counts: Counter, norm: float, measures: list[float]) -> np.ndarray:
        nonlocal sums
        fresh = [w for w in counts if w not in places]
        if len(places) + len(fresh) > len(sums):
            places.clear()
            fresh, sums = list(counts), np.empty((max(_CACHED_WORDS, len(counts)), len(weights)))
        if fresh:
            add_words(fresh)
        rows = np.fromiter(map(places.__getitem__, counts), dtype=np.int64, count=len(counts))
        times = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
        return tail @ np.array(measures) + times @ sums[rows] / norm

    return score

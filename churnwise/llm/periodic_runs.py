"""Periodic runs of words: loops of generated text, repeated menus and tables.

A run is a stretch of words that repeats with some period, for at least
``min_copies`` periods, and cannot be made longer.  Runs are found by seeds:
in a run of period q, a word sequence no longer than (min_copies - 1) * q
occurs again q words later.  Sequences of that guaranteed length are indexed
for each range of periods from q to 2q - 1, pairs of successive occurrences
give a position and a lag, and each pair is extended both ways along its lag.
A table of how far each lag is covered spares the other seeds of that run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwise.llm.columns import to_batch, utf8

#: Words of several documents that are searched together; a longer document is searched alone.
_BLOCK_WORDS = 500_000


def _append(sequence: np.ndarray, tail: np.ndarray, at: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengthen the sequence at each position of ``at`` by what ``tail`` has ``gap`` words later.

    Both number the equal sequences of all positions, with -1 where one occurs
    once.  Returns the new numbers, the positions whose longer sequence occurs
    more than once, and after how many words each occurs next (0 if not again).
    """
    at = at[at + gap < len(tail)]
    at = at[tail[at + gap] >= 0]
    pair = sequence[at] * (len(tail) + 1) + tail[at + gap]
    order = np.argsort(pair, kind="stable")
    same = np.diff(pair[order]) == 0
    lags, shared = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=bool)
    lags[order[:-1][same]] = np.diff(at[order])[same]
    shared[order[:-1][same]] = shared[order[1:][same]] = True
    longer = np.full(len(tail), -1, dtype=np.int64)
    longer[at[order]] = np.r_[0, np.cumsum(~same)][:len(at)]
    longer[at[~shared]] = -1
    return longer, at[shared], lags[shared]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements are equal, compared in blocks of growing length."""
    done, block, size = 0, 32, min(len(a), len(b))
    while done < size:
        end = min(size, done + block)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, block = end, 2 * block
    return done


def runs_of(words: np.ndarray, min_length: int = 6, min_copies: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of words, each given as a number below the sequence's length.

    ``min_copies`` is 3 or more.  Then an indexed sequence is at least as long
    as the period it stands for, so its next occurrence lies one smallest
    period further, and successive occurrences are all the pairs needed.
    """
    if min_copies < 3:
        raise ValueError("min_copies must be 3 or more")
    sequence, at, lags = words, np.arange(len(words)), words[:0]
    for length in range(1, min_copies - 1):
        sequence, at, lags = _append(sequence, words, at, length)
    runs, period, length = [], 1, min_copies - 1
    while len(at):
        covered: dict[int, int] = {}
        near = (lags >= period) & (lags < 2 * period)
        for seed, lag in zip(at[near].tolist(), lags[near].tolist()):
            if seed >= covered.get(lag, 0):
                end = seed + length + _agreement(words[seed + length:], words[seed + length + lag:])
                start = seed - _agreement(words[:seed][::-1], words[lag:seed + lag][::-1])
                covered[lag] = end
                if end + lag - start >= max(min_length, min_copies * lag):
                    runs.append((start, end + lag - start, lag))
        sequence, at, lags = _append(sequence, sequence, at, length)
        period, length = 2 * period, 2 * length
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _search(texts: list[list[bytes]], min_length: int, min_copies: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text, and its words without the later copies."""
    numbers: list[int] = []
    starts = [0]
    for words in texts:
        # Every text has its own numbers, so nothing is found across texts.
        known = dict(zip(dict.fromkeys(words), count(len(numbers))))
        numbers.extend(map(known.__getitem__, words))
        starts.append(len(numbers))
    runs = runs_of(np.array(numbers, dtype=np.int64), min_length, min_copies)
    keep = np.ones(len(numbers), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    owner = np.searchsorted(starts, [r[0] for r in runs], side="right") - 1
    found: list[list[dict]] = [[] for _ in texts]
    for i, (start, length, period) in zip(owner.tolist(), runs):
        found[i].append({"start": start - starts[i], "length": length, "period": period})
    for words, begin, mine in zip(texts, starts, found):
        yield mine, b" ".join(compress(words, keep[begin:begin + len(words)].tolist()) if mine else words)


def find_runs(docs: DataFrame, min_length: int = 6, min_copies: int = 4, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space.  ``runs`` lists (start, length,
    period), counted in words, of every stretch that has ``min_length`` words
    and ``min_copies`` times its smallest period, ordered by start and period.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces.  Null and empty texts have no words.  Other
    columns are not read.  A task holds one block of texts, or one long text.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, size = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().split()
                if texts and size + len(words) > _BLOCK_WORDS:
                    yield answer(keys, texts)
                    keys, texts, size = [], [], 0
                keys.append(key)
                texts.append(words)
                size += len(words)
            if texts:
                yield answer(keys, texts)

    def answer(keys: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        return to_batch([(key, len(words), runs, text.decode()) for key, words, (runs, text) in
                         zip(keys, texts, _search(texts, min_length, min_copies))], arrow)

    return docs.select(F.col(id_col), utf8(F.col(text_col))).mapInArrow(run, schema)


def summarize_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``find_runs``: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period.
    Without runs, ``start``, ``length``, ``period`` and ``exponent_milli``
    (thousandths of the number of periods) are null.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    length, start, period = F.col("_longest.length"), -F.col("_longest.before"), -F.col("_longest.finer")
    return found.withColumn("_longest", F.array_max(ranked)).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * _longest.length div -_longest.finer").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")

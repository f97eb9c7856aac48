"""What each of several document filters removes, in every order of applying them.

A set of filters already applied is a state of a lattice, and applying one
more is an edge.  One distributed count of documents by the filters they fail
gives, for each edge, the documents that only then go.  How many orders reach
a state from the start, and how many lead on from it to the end, is counted
forward and backward along the edges.  Their product weighs each edge's
removals for the filter's Shapley value, and a single order reads its steps
from the same edges, so no order ever scans the documents again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columns import map_rows, utf8

#: All orders are listed, so their number bounds the filters: 8 filters have 40,320 orders.
MAX_FILTERS = 8
_CAPITALS, _SYMBOLS = bytes(range(65, 91)), b"#$%&*|"


def measure_texts(docs: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``part``, ``digest`` of the text, and what common filters look at.

    ``n_chars`` counts code points, ``n_words`` and ``n_distinct`` words
    between ASCII white space, ``n_capitals`` the letters A to Z, and
    ``n_symbols`` the characters ``#$%&*|``.  A null text is empty, and a null
    part is the empty string.
    """
    def make() -> Callable[..., tuple]:
        def row(key, part, digest, chars, text):
            words = text.split()
            return (key, part, digest, chars, len(words), len(set(words)), len(text) - len(text.translate(None, _CAPITALS)),
                    len(text) - len(text.translate(None, _SYMBOLS)))

        return row

    text = utf8(F.col(text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.coalesce(F.col(part_col).cast("string"), F.lit("")), F.md5(text),
                       F.coalesce(F.length(text_col), F.lit(0)).cast("long"), text)
    return map_rows(rows, f"{id_col} {kind}, part string, digest string, n_chars long, n_words long, n_distinct long, "
                          "n_capitals long, n_symbols long", make)


def mark_repeats(rows: DataFrame, id_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """``rows`` with ``is_repeat``: whether a row of smaller id has the same digest.

    Rows without an id repeat nothing.  The join is on digest and id together,
    so a text with very many copies is spread over all tasks.
    """
    firsts = rows.groupBy(F.col(digest_col).alias("_digest")).agg(F.min(id_col).alias("_first"))
    joined = rows.join(firsts, (F.col(digest_col) == F.col("_digest")) & (F.col(id_col) == F.col("_first")), "left")
    return joined.select(*rows.columns, (F.col(id_col).isNotNull() & F.col("_first").isNull()).alias("is_repeat"))


def _count_paths(filters: int) -> tuple[list[int], list[int]]:
    """How many orders reach each state of applied filters, and how many lead on from it to the last state."""
    states = range(1 << filters)
    reaching, leaving = [0] * len(states), [0] * len(states)
    reaching[0] = leaving[-1] = 1
    for state in states:
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(states):
        leaving[state] += sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return reaching, leaving


def _survivors(failing: np.ndarray) -> np.ndarray:
    """For each state, the documents that fail none of its filters, from counts by the exact set of filters failed."""
    inside = failing.copy()
    for f in range(len(failing).bit_length() - 1):
        halves = inside.reshape(-1, 2, 1 << f, failing.shape[1])
        halves[:, 1] += halves[:, 0]
    return inside[::-1]


def _audit_part(part: str, failing: np.ndarray, names: Sequence[str], columns: Sequence[str]) -> pd.DataFrame:
    """The rows of one part; ``failing`` has a row for each set of filters and columns of document counts."""
    left = _survivors(failing)
    reaching, leaving = _count_paths(len(names))
    removed = lambda state, f: left[state] - left[state | 1 << f]
    shapley = [sum(reaching[s] * leaving[s | 1 << f] * int(removed(s, f)[0]) for s in range(len(left)) if not s >> f & 1)
               for f in range(len(names))]
    rows = []
    for order in permutations(range(len(names))):
        state, label = 0, "".join(names[f] for f in order)
        for step, f in enumerate(order, 1):
            gone = removed(state, f)
            rows.append((part, label, step, left[state | 1 << f][0], gone[0], removed(0, f)[0] - gone[0], failing[1 << f][0],
                         *gone[1:], shapley[f]))
            state |= 1 << f
    return pd.DataFrame(rows, columns=columns)


def audit_filters(rows: DataFrame, failures: Mapping[str, Column], losses: Mapping[str, Column], part_col: str = "part") -> DataFrame:
    """One row per part, order of the filters and step; see the module for the method.

    ``failures`` names each filter by one letter, with the condition that a
    document fails it; ``losses`` names further counts of the removed
    documents, with their conditions.  A null condition is false.  ``kept`` documents are
    left after the step and ``removed`` went at it; ``redundant`` ones fail its
    filter but went before, and ``unique_fails`` fail no other.  ``shapley`` is
    what the filter removes, summed over all orders.  An empty table has no
    parts and so no rows.
    """
    names, lost_names = list(failures), list(losses)
    if len(names) > MAX_FILTERS or any(len(n) != 1 for n in names):
        raise ValueError(f"name at most {MAX_FILTERS} filters by one letter each")
    bits = [F.when(failed, 1 << f).otherwise(0) for f, failed in enumerate(failures.values())]
    counts = rows.select(F.col(part_col).alias("part"), reduce(Column.__add__, bits).alias("failing"),
                         *[F.coalesce(lost, F.lit(False)).alias(f"_{name}") for name, lost in losses.items()])
    counts = counts.groupBy("part", "failing").agg(F.count("*").alias("documents"), *[F.count_if(f"_{n}").alias(n) for n in lost_names])
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost_names, "shapley"]

    def audit(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        failing = np.zeros((1 << len(names), 1 + len(lost_names)), dtype=np.int64)
        failing[found["failing"]] = found[["documents", *lost_names]]
        return _audit_part(key[0], failing, names, columns)

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[3:])
    return counts.groupBy("part").applyInPandas(audit, schema)

"""Benchmark decontamination: find passages of test items inside training documents.

Every run of ``size`` consecutive item words is a window; an item with fewer
words is one window.  The windows are broadcast as hashes.  Documents are
scanned with a rolling hash, hits are verified word by word, and every
document word inside an occurrence of a window counts as hit.

A benchmark of any size works: items are taken in blocks whose windows stay
under a fixed number.  The documents pass each block's scan in turn, and what
it found is written before the next one starts, so a worker holds the windows
of one block only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columns import keyed_texts, map_rows, utf8, without_rows
from churnwise.session import materialize

#: Windows broadcast at once.
BLOCK_WINDOWS = 500_000

#: Maps A-Z to a-z and every other ASCII byte that is no letter or digit to a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items as (id, words), in blocks of bounded size, so the driver never holds them all."""
    block, size = [], 0
    for key, text in items.select(F.col(id_col).cast("string"), utf8(F.col(text_col))).toLocalIterator():
        words = split_words(bytes(text))
        if block and size + len(words) > BLOCK_WINDOWS:
            yield block
            block, size = [], 0
        block.append((str(key), words))
        size += len(words)
    yield block


class WindowIndex:
    """The windows of a block of items, found in a document by hash and then verified."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int) -> None:
        self.codes: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for key, words in items:
            coded = [self.codes.setdefault(w, len(self.codes) + 1) for w in words]
            n = min(size, len(coded))
            for i in range(len(coded) - n + 1 if n else 0):
                self.windows[n][tuple(coded[i:i + n])].add(key)
        self.hashes = {n: np.unique(self._hash(np.array(list(found), dtype=np.uint64).ravel(), n, step=n))
                       for n, found in self.windows.items()}

    @staticmethod
    def _hash(codes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
        """A hash of each run of ``n`` codes, at every ``step``-th start."""
        starts = len(codes) - n + 1
        total = np.zeros(len(range(0, starts, step)), dtype=np.uint64)
        for i in range(n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + starts:step]
            total ^= total >> np.uint64(29)
        return total

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurrence of a window, and the items whose windows occur."""
        edges, items, get = np.zeros(len(words) + 1, dtype=np.int64), set(), self.codes.get
        codes = np.array([get(w, 0) for w in words], dtype=np.uint64)
        for n, found in self.windows.items():
            if len(words) < n:
                continue
            hashes, known = self._hash(codes, n), self.hashes[n]
            near = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)]
            for start in np.flatnonzero(near == hashes).tolist():
                if keys := found.get(tuple(codes[start:start + n].tolist())):
                    edges[start] += 1
                    edges[start + n] -= 1
                    items |= keys
        return np.cumsum(edges[:-1]) > 0, items


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 13, min_share: float = 0.05,
                       id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """One row per document: how many of its words lie inside benchmark passages, and of which items.

    Columns: id, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    item ids, sorted as text and joined by commas), ``contaminated`` (some hit,
    and hits make up at least ``min_share`` of the words), ``items`` and
    ``hit_spans`` (first word and end of each run of hit words, flattened).

    Null and empty texts have no words and are clean.  Items without words are
    ignored; items that share an id count once (a null id is called "None").
    Other columns are not read; repeated documents give repeated results.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, text binary, spans array<int>, items array<string>"
    found = docs.select(F.col(id_col), utf8(F.col(text_col)).alias("text"),
                        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    context, blocks = docs.sparkSession.sparkContext, _blocks(items, item_id_col, item_text_col)
    block = next(blocks)
    while block is not None:
        following, index = next(blocks, None), context.broadcast((block, size))
        if following is None:
            schema = schema.replace("text binary", "n_words long")
        found = map_rows(found, schema, _scanner(index, last=following is None))
        if following is not None:
            found = materialize(found, "scanned-documents")
            index.unpersist()
        block = following
    n_hit = F.aggregate(
        F.sequence(F.lit(0), F.size("spans") - 1), F.lit(0).cast("long"),
        lambda total, i: total + F.when(i % 2 == 0, -F.get("spans", i)).otherwise(F.get("spans", i)))
    n_hit = F.when(F.size("spans") > 0, n_hit).otherwise(F.lit(0).cast("long"))
    return found.select(
        id_col, "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(min_share))).alias("contaminated"),
        "items", F.col("spans").alias("hit_spans"))


@lru_cache(maxsize=1)
def _block_index(block: Broadcast) -> WindowIndex:
    """The index of a block, built once per worker."""
    return WindowIndex(*block.value)


def _scanner(index: Broadcast, last: bool):
    """Per-row scan of one block, adding its hits to those of earlier blocks."""
    def make():
        windows = _block_index(index)

        def row(key, text, spans, items):
            words = split_words(text)
            hit, found = windows.scan(words)
            for start, end in zip(spans[::2], spans[1::2]):
                hit[start:end] = True
            if hit.any():
                spans = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
            return key, len(words) if last else text, spans, sorted(found.union(items))

        return row

    return make


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **options) -> DataFrame:
    """The documents that are not contaminated, unchanged.  Each row is judged by its own text, whatever its id."""
    found = find_contamination(keyed_texts(docs, id_col, text_col), items, id_col="row", **options)
    return without_rows(docs, materialize(found.where("contaminated").select("row"), "contaminated-rows"), id_col, text_col)

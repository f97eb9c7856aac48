"""Token counts of a byte-pair vocabulary, without producing token ids.

Each word is a linked list of symbols.  A heap holds the adjacent pairs that
may merge; the pair of lowest rank (leftmost on ties) is merged until none is
left.  The word's count is its number of symbols minus the merges made.
Counts of words seen before are kept in a bounded cache per task.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columns import map_rows, utf8

#: Distinct words whose counts a task remembers before it starts afresh.
CACHED_WORDS = 400_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Merge ranks, word pattern and special strings of a byte-level BPE vocabulary with word ends (JSON)."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    return {
        "ranks": {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])},
        "end": spec["model"]["end_of_word_suffix"] or "",
        "pattern": split.replace(r"\s", r"\p{White_Space}"),
        "special": [t["content"] for t in spec["added_tokens"]],
    }


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    left, last = len(symbols), len(symbols)
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    symbols = [*symbols]
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= last or (symbols[i], symbols[j]) != pair:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        if after[i] < last:
            before[after[i]] = i
        left -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < last and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                heapq.heappush(heap, (rank, a, (symbols[a], symbols[b])))
    return left


def token_counter(vocabulary: dict) -> Callable[[str], int]:
    """A function from a text to its number of tokens.

    Texts are composed (NFC), lower-cased character by character and split by
    the vocabulary's pattern.  A special string inside a text is one token.
    """
    ranks, end, glyphs = vocabulary["ranks"], vocabulary["end"], _byte_symbols()

    class Counts(dict):
        def __missing__(self, word: str) -> int:
            if len(self) >= CACHED_WORDS:
                self.clear()
            symbols = [glyphs[b] for b in word.encode()]
            symbols[-1] += end
            self[word] = n = merged_length(symbols, ranks)
            return n

    counts, words = Counts(), regex.compile(vocabulary["pattern"])
    special = regex.compile("|".join(map(regex.escape, vocabulary["special"])) or r"(?!)")

    def plain(text: str) -> int:
        if not text.isascii():
            # A capital sigma has one lower-case form here, whatever its place in the word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(counts.__getitem__, words.findall(text.lower())))

    def count(text: str) -> int:
        pieces = special.split(text)
        return len(pieces) - 1 + sum(map(plain, pieces))

    return count


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Null and empty texts have no bytes and no tokens.  Whole texts are
    counted.  Other columns are not read; repeated rows give repeated results.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def make():
        count = token_counter(vocabulary.value)
        return lambda key, text, size: (key, size, n := count(text or ""), n > limit)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col, F.length(utf8(F.col(text_col))).cast("long"))
    return map_rows(rows, f"{id_col} {kind}, n_bytes long, n_tokens long, over_limit boolean", make)

"""URL filters: allow and block rules on hosts and path prefixes.

Rules live in one trie over reversed host labels, then over path segments.
The trie is broadcast and each URL walks it once, so the cost of a URL does
not depend on the number of rules.  The longest matching rule decides: the
rule on the deepest host first, and on that host the one with the longest
path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columns import lower_ascii

#: The trie is held by every executor; longer lists are refused rather than broadcast.
MAX_RULES = 2_000_000

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """A trie of (action, host, path prefix) rules; of equal rules, ``block`` wins over ``allow``."""
    root: dict = {"hosts": {}}
    for n, (action, host, path) in enumerate(rules, 1):
        if n > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules do not fit the broadcast trie")
        node = root
        for label in reversed(host.split(".")):
            node = node["hosts"].setdefault(label, {"hosts": {}})
        *segments, tail = path.split("/")
        place = node.setdefault("paths", {"next": {}, "tails": {}})
        for segment in segments:
            place = place["next"].setdefault(segment, {"next": {}, "tails": {}})
        if place["tails"].get(tail, ("", "allow"))[1] == "allow":
            place["tails"][tail] = (host + path, action)
    return root


def _longest_path(place: dict, path: str) -> tuple[str, str] | None:
    """The rule with the longest path that ``path`` starts with."""
    best = None
    for piece in path.split("/"):
        fitting = [tail for tail in place["tails"] if piece.startswith(tail)]
        if fitting:
            best = place["tails"][max(fitting, key=len)]
        if (place := place["next"].get(piece)) is None:
            break
    return best


def match_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule, action) of the longest rule that fits, or None."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        if (node := node["hosts"].get(label)) is None:
            break
        if "paths" in node:
            best = _longest_path(node["paths"], path) or best
    return best


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], id_col: str = "page_id",
                url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per input row: id, ``host``, ``path``, matched ``rule`` (or null) and ``verdict``.

    URLs that no rule fits, null URLs and text without ``://`` get the default
    verdict.  Other columns of the input are not read, so their names do not
    matter; repeated rows give repeated results.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [match_rule(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    return parts.withColumn("_judged", judge("host", "path")).select(
        id_col, "host", "path", "_judged.rule", "_judged.verdict")

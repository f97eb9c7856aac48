"""Periodic runs against a search of every period, on word sequences made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from churnwise.llm.periodic_runs import find_runs, summarize_runs

DOCS = "doc_id long, text string, runs string, n_words string"


def _has_period(words: list, period: int) -> bool:
    return all(a == b for a, b in zip(words, words[period:]))


def _all_runs(words: list, min_length: int, min_copies: int) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying each period at each place."""
    found = []
    for period in range(1, len(words) // min_copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            if end > start and len(stretch) >= max(min_length, min_copies * period) and not any(
                    _has_period(stretch, p) for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapse(words: list, runs: list) -> list:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


@pytest.mark.parametrize(("min_length", "min_copies"), [(6, 4), (1, 3), (12, 5)])
def test_runs_match_a_search_of_every_period(spark, min_length, min_copies):
    rng = random.Random(min_copies)
    texts = []
    for _ in range(400):
        words = rng.choices(["a", "é", "b", "A", "c,"][:rng.randint(1, 5)], k=rng.randint(0, 80))
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 11)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(w), "clash", "clash") for i, w in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in find_runs(docs, min_length, min_copies).collect()}
    assert len(found) == len(texts)
    assert sum(len(r.runs) for r in found.values()) > 100
    for i, words in enumerate(texts):
        runs = _all_runs(words, min_length, min_copies)
        assert [tuple(r) for r in found[i].runs] == runs
        assert (found[i].n_words, found[i].collapsed) == (len(words), " ".join(_collapse(words, runs)))


def test_runs_stay_inside_a_document_and_odd_rows_have_none(spark):
    """Copies of a text side by side are no run; white space other than ASCII belongs to words."""
    rows = [(1, "a b c", None, None)] * 8 + [(2, None, None, None), (3, "", None, None), (None, "x " * 9, None, None), (4, "a " * 9, None, None)]
    found = find_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found if r.runs] == [(None, [(0, 9, 1)], "x")]


def test_a_very_long_loop_is_one_run(spark):
    """A loop of 70,000 words whose period is itself 10,000 words long."""
    rng = random.Random(5)
    once = [str(rng.randrange(3000)) for _ in range(10_000)]
    row = find_runs(spark.createDataFrame([(1, "\n".join(["start", *once * 7]), None, None)], DOCS)).first()
    assert [tuple(r) for r in row.runs] == [(1, 70_000, 10_000)]
    assert row.collapsed == " ".join(["start", *once])


def test_summary_ranks_runs_and_digests_them(spark):
    """Of two runs of eight words, the first counts."""
    text = "x x x x x x x x y a b a b a b a b"
    rows = {r.doc_id: r for r in summarize_runs(find_runs(spark.createDataFrame([(1, text, None, None), (2, None, None, None)], DOCS))).collect()}
    lines, left = b"0,8,1\n9,8,2\n", b"x y a b"
    assert tuple(rows[1])[1:8] == (2, 0, 8, 1, 8000, hashlib.sha256(lines).hexdigest(), hashlib.sha256(left).hexdigest())
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[2])[1:8] == (0, None, None, None, None, nothing, nothing)
    assert summarize_runs(find_runs(spark.createDataFrame([], DOCS))).count() == 0

"""The filter audit against applying the filters one after another, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from churnwise.llm.filter_audit import audit_filters, mark_repeats, measure_texts

DOCS = "doc_id long, text string, lang string, digest string, part string, is_repeat string"


def _apply_in_order(rows: list[tuple[set, bool]], names: str) -> dict[tuple, tuple]:
    """(order, step) to (kept, removed, redundant, unique fails, lost, Shapley sum); rows are (filters failed, lost)."""
    steps, total = {}, Counter()
    for order in permutations(names):
        left = rows
        for step, name in enumerate(order, 1):
            gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
            total[name] += len(gone)
            steps["".join(order), step] = (name, len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                                           sum(r[0] == {name} for r in rows), sum(r[1] for r in gone))
    return {key: (*counts, total[name]) for key, (name, *counts) in steps.items()}


def test_every_order_matches_filtering_step_by_step(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["x", "y", None]), set(rng.sample("PQRS", rng.randint(0, 4))), rng.random() < 0.5) for _ in range(300)]
    table = spark.createDataFrame([(p, *[f in failed for f in "PQRS"], lost or None) for p, failed, lost in rows],
                                  "part string, P boolean, Q boolean, R boolean, S boolean, lost boolean")
    got = audit_filters(table, {f: F.col(f) for f in "PQRS"}, {"good_lost": F.col("lost")}).collect()
    for part in ("x", "y", None):
        want = _apply_in_order([(failed, lost) for p, failed, lost in rows if p == part], "PQRS")
        assert {(r.filter_order, r.step): tuple(r)[3:] for r in got if r.part == part} == want
    assert len(got) == 3 * 24 * 4


def test_empty_tables_and_too_many_filters(spark):
    empty = spark.createDataFrame([], "part string, P boolean")
    assert audit_filters(empty, {"P": F.col("P")}, {}).count() == 0
    with pytest.raises(ValueError, match="at most 8"):
        audit_filters(empty, dict.fromkeys("abcdefghi", F.col("P")), {})


def test_measures_count_bytes_words_and_code_points(spark):
    long_text = "Ab é é $|\n" * 50_000
    rows = [(1, long_text, "en"), (2, None, None), (3, "", "de"), (4, " \t", "de")]
    docs = spark.createDataFrame([(*r, "clash", "clash", None) for r in rows], DOCS)
    got = {r.doc_id: r for r in measure_texts(docs, "lang").collect()}
    for key, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert tuple(got[key])[3:] == (len(text), len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)))
        assert got[key].part == (lang or "")
    assert got[2].digest == got[3].digest != got[4].digest


def test_only_rows_of_smaller_id_make_a_repeat(spark):
    """Two rows of one id and text are no repeats of each other; nor is a row without an id."""
    rows = spark.createDataFrame([(5, "a"), (3, "a"), (3, "a"), (None, "a"), (4, "b"), (9, "a")], "doc_id long, digest string")
    got = sorted((r.doc_id or 0, r.digest, r.is_repeat) for r in mark_repeats(rows).collect())
    assert got == [(0, "a", False), (3, "a", False), (3, "a", False), (4, "b", False), (5, "a", True), (9, "a", True)]

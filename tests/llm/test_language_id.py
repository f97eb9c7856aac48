"""Language identification on texts made up for these tests: words of each language use their own letters and endings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnwise.llm.language_id import count_sequences, identify_languages, train_languages

DOCS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ba", "ren", "ti", "lo"], "bb": ["ßu", "ren", "kö", "sch"], "cc": ["жи", "то", "ren", "ва"]}


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, lang, rng.randint(3, 60)), lang, "clash") for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    # A third of the rows is one text over and over; some have no language or nothing to learn from.
    rows += [(500 + i, "Same lobaren text.", "aa", None) for i in range(90)]
    rows += [(900, "ren", None, None), (901, None, "bb", None), (902, "12 %", "cc", None), (903, None, "dd", None)]
    return spark.createDataFrame(rows, DOCS)


def test_unseen_texts_are_recognised(spark, examples):
    rng = random.Random(8)
    unseen = [(i, _text(rng, lang, 20), lang, None) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(unseen, DOCS), train_languages(examples)).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in unseen]) > 0.95
    assert all(0 < r.score <= 1 for r in got.values())


def test_cosines_match_a_plain_computation(spark, examples):
    model = train_languages(examples)
    for row in identify_languages(examples, model).where("doc_id % 10 = 0").join(examples.select("doc_id", "text"), "doc_id").collect():
        vector = count_sequences(row.text) * model.weights
        cosines = [float(np.dot(c, vector) / np.linalg.norm(c) / np.linalg.norm(vector)) if vector.any() else 0.0 for c in model.centroids]
        assert row.score == pytest.approx(max(cosines), abs=1e-5)
        assert row.lang_pred == (model.languages[int(np.argmax(cosines))] if row.score else "und")


def test_a_bounded_sample_still_learns_every_language(spark, examples):
    model = train_languages(examples, clusters=2, max_rows=20)
    assert set(model.languages) == {"aa", "bb", "cc"}
    assert len(model.centroids) <= 6


def test_texts_without_letters_have_no_language(spark, examples):
    """Foreign letters still get the nearest language, but are rejected; so is everything if nothing was learned."""
    rows = [(1, None, None, None), (2, "", None, None), (3, "12 ²!", None, None), (4, "漢字", None, None), (4, "baren " * 200_000, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = train_languages(examples)
    got = sorted(identify_languages(docs, model).collect())
    assert [tuple(r)[1:] for r in got[:3]] == [("und", 0.0, True)] * 3
    assert all(r.lang_pred in model.languages for r in got[3:])
    assert any(r.rejected for r in got[3:])
    nothing = train_languages(examples.where("doc_id < 0"))
    assert {tuple(r)[1:] for r in identify_languages(docs, nothing).collect()} == {("und", 0.0, True)}
    assert identify_languages(examples.where("doc_id < 0"), model).count() == 0


def test_wrong_labels_do_not_take_a_language_over(spark):
    """One text in ten of the language bb says aa, which by itself would make a cluster."""
    rng = random.Random(6)
    rows = [(i, _text(rng, lang, 30), "aa" if i % 10 == 1 else lang, None) for i, lang in enumerate(["aa", "bb"] * 150)]
    unseen = spark.createDataFrame([(i, _text(rng, "bb", 30), None, None) for i in range(40)], DOCS)
    got = identify_languages(unseen, train_languages(spark.createDataFrame(rows, DOCS))).groupBy("lang_pred").count().collect()
    assert [tuple(r) for r in got] == [("bb", 40)]

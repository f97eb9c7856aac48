"""Every stage of the corpus pipeline on odd rows, all made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, row string, kept_text string"
PASSAGE = " ".join(f"shared{i}" for i in range(70))
QUESTION = "which of these made up rivers flows past the oldest mill in the valley today"


def _docs() -> list[tuple]:
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    toxic = lambda: " ".join(w for _ in range(20) for w in (f"w{rng.randrange(4000)}", "grumble", "snarl"))
    texts = {i: toxic() if i % 5 == 0 else prose(60) for i in range(100)}
    texts |= {101: texts[1], 102: prose(40) + " " + PASSAGE, 103: PASSAGE + " " + prose(40), 104: QUESTION, 105: prose(30_000)}
    rows = [(i, t) for i, t in texts.items()]
    # Id 2 also stands for a toxic text, and one row occurs twice; some ids and texts are missing.
    rows += [(2, toxic()), rows[3], (None, prose(50)), (None, toxic()), (200, None), (201, "")]
    return [(i, t, len(t or ""), "clash", None) for i, t in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = _docs()
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100) if i != 2], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_and_take_effect(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", "), "rate"]
    rows = out.collect()
    texts = {(r.doc_id, r.text) for r in rows}
    assert len(texts) == len(rows)
    assert not any("snarl" in (t or "") for _, t in texts)
    given = {(i, t) for i, t, *_ in _docs() if t and "snarl" not in t and i not in (101, 102, 103, 104)}
    assert given <= texts
    assert {i for i, _ in texts} >= {102, 103} and not {i for i, _ in texts} & {101, 104, 201}
    assert not any("shared30" in (t or "") for _, t in texts)
    assert all(r.rate > 0 and r.n_chars == len(r.text or "") for r in rows)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_a_stage_takes_an_empty_table(spark, folder, stage):
    docs = spark.createDataFrame([], SCHEMA)
    found = stage(spark, docs, folder)
    assert found.count() == 0 and found.columns[:5] == docs.columns


def test_repeats_of_51_short_words_are_cut(spark, folder):
    rng = random.Random(11)
    prose = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30))
    passage, shorter = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("p", 51), ("s", 40)))
    docs = spark.createDataFrame([(i, f"{prose()}\n{passage} {prose()} {shorter} {prose()}", 0, None, None) for i in range(2)], SCHEMA)
    texts = [r.text for r in corpus_pipeline.cut_repeats(spark, docs, folder).collect()]
    assert len(texts) == 2
    assert all("p25" not in t and shorter in t and "\0" not in t for t in texts)

"""Deduplication operators against brute force on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import xxhash

from churnwise.llm import suffix_dedup
from churnwise.llm.components import connected_components
from churnwise.llm.simhash import keep_one_of_each, link_near_duplicates, near_fingerprints
from churnwise.llm.suffix_dedup import cut_passages, remove_repeats
from churnwise.session import materialize

SCHEMA = "doc_id long, text string, kept_text string, first string"


def _texts() -> list[tuple]:
    rng = random.Random(5)
    words = ["alpha", "böse", "gamma", "delta", "eps", "zeta", "eta", "日本"]
    passage = " ".join(rng.choices(words, k=12))
    texts = [None, "", "   ", "a" * 90, passage, passage, "x" + passage[3:] + "y"]
    for i in range(14):
        own = " ".join(rng.choices(words, k=rng.randint(1, 40)))
        texts.append(own + (passage[i:i + 45] if i % 2 else "") + str(i))
    texts.append(texts[-1])
    return [(i, t, "clash", None) for i, t in enumerate(texts)] + [(None, passage, None, None), (None, None, None, None)]


def _brute_repeats(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[p:p + length] for b in data for p in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize(("length", "bucket"), [(20, 500_000), (33, 40)])
def test_repeats_match_brute_force(spark, monkeypatch, length, bucket):
    """Small buckets put equal suffixes on both sides of splitters."""
    monkeypatch.setattr(suffix_dedup, "BUCKET_SUFFIXES", bucket)
    monkeypatch.setattr(suffix_dedup, "_CHUNK", 100 if bucket < 100 else 1 << 19)
    rows = _texts()
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()
    want = _brute_repeats([r[1] for r in rows], length)
    assert sorted(((r[0] is None, r[0] or 0, *r[1:5]) for r in got)) == sorted(
        (r[0] is None, r[0] or 0, *w) for r, w in zip(rows, want))
    assert any(w[1] for w in want)


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_are_cut_with_one_python_step_at_a_time(spark, monkeypatch, capsys):
    """Each further step of a stage keeps another Python process per core in an executor's memory."""
    steps = {}

    def watch(df, name):
        df.explain()
        steps[name] = capsys.readouterr().out.count("MapInArrow")
        return materialize(df, name)

    monkeypatch.setattr(suffix_dedup, "materialize", watch)
    passage = " ".join(f"w{i} é" for i in range(26))
    texts = [f"first {passage} end", f"second {passage}", "short", None]
    got = cut_passages(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_text for r in got} == {0: "first end", 1: "second"}
    assert steps["stretches"] == steps["marked-texts"] == 1


def _brute_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_match_brute_force(spark):
    rng = random.Random(7)
    base = [f"word{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", "one two", "One  TWO", " ".join(base)]
    for i in range(40):
        edited = [*base]
        for _ in range(i % 5 + 1):
            edited[rng.randrange(400)] = f"new{i}"
        texts += [" ".join(edited), " ".join(rng.choices(base, k=30))]
    rows = [(100 - i, t, "clash", None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in link_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: _brute_print(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    while True:
        lower = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if lower == group:
            break
        group = lower
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(prints) - 10
    # A lone text without an id, a copy without an id, a repeated row, and an id given to two texts.
    more = [(None, "quite another text", None, None), (None, "one two", None, None), rows[0], (min(group.values()), "an id used twice", None, None)]
    kept = keep_one_of_each(spark.createDataFrame([*rows, *more], SCHEMA))
    assert kept.columns == ["doc_id", "text", "kept_text", "first"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(group.values()), None, min(group.values())])


def test_crowded_keys_lose_no_link(spark):
    """Hundreds of fingerprints that differ from one another in few bits, so most of them share keys."""
    rng = random.Random(9)
    base = rng.getrandbits(64)
    prints = {base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(4, 9))}) for _ in range(400)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), crowd=48)
    got = dict(connected_components(links).collect())
    near = {p: [q for q in signed if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4] for p in signed}
    seen = {}
    for p in signed:  # in order, so each component is named by its smallest
        todo = [p] if p not in seen else []
        while todo:
            q = todo.pop()
            if q not in seen:
                seen[q] = p
                todo += near[q]
    assert {p: got.get(p, p) for p in signed} == seen
    assert len(set(seen.values())) < len(signed)
    with pytest.raises(ValueError):
        near_fingerprints(links.select("a"), crowd=31)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, j) for j in range(101, 130)] + [(7, 7), (7, 8)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{j: 100 for j in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []

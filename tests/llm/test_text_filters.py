"""Filters, counts, fingerprints and archives against plain Python, on texts made up for these tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import textwrap
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.llm import decontaminate
from churnwise.llm.columns import map_rows
from churnwise.llm.decontaminate import find_contamination, remove_contaminated
from churnwise.llm.imatch import compare_fingerprints
from churnwise.llm.licenses import LICENSES, license_texts, scan_documents
from churnwise.llm.linear_text import FEATURES, _gather_rows, _unpack_rows, pack_features, text_features
from churnwise.llm.mixing import fit_rates, mix_to_targets
from churnwise.llm.queries import URL_RULES
from churnwise.llm.toxicity import predict_categories, train_chain
from churnwise.llm.token_counts import count_tokens
from churnwise.llm.url_filter import filter_urls
from churnwise.llm.warc import read_archives, write_archives
from churnwise.session import new_output_dir

DOCS = "doc_id long, text string, n_words string"


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("https://WWW.Example.com/en/a?x#y", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://a.net/fr/x", "a.net", "/fr/x", "net/fr/", "block"),
    ("http://notexample.com?://b.net/fr/", "notexample.com", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_longest_url_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, rule string")
    assert tuple(filter_urls(pages, URL_RULES).first()) == (1, host, path, rule, verdict)


def _windows(words: list[str], size: int) -> set[tuple]:
    n = min(size, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


@pytest.mark.parametrize("block", [500_000, 10])
def test_contamination_matches_brute_force(spark, monkeypatch, block):
    """A small block size sends the documents through several scans."""
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices("abcdé", k=rng.randint(1, 9)))) for i in range(2, 12)] + [(50, "?!"), (51, None)]
    docs = [(i, " ".join(rng.choices("ABCDÉxyz", k=rng.randint(0, 60))), "9") for i in range(40)] + [(98, None, None), (None, "a b", None)]
    low = str.maketrans("ABCD", "abcd")
    got = {r.doc_id: r for r in find_contamination(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), size=4).collect()}
    assert len(got) == len(docs)
    for key, text, _ in docs:
        words, hit, found = (text or "").translate(low).split(), set(), set()
        for item, passage in items:
            for window in _windows((passage or "").replace("?!", "").split(), 4):
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= {*range(i, i + len(window))}
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[key])[1:6] == (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_contaminated_documents_are_removed_and_others_unchanged(spark):
    docs = spark.createDataFrame([(1, "what is the capital", "x"), (2, "clean text", "y"), (None, None, None)], DOCS)
    items = spark.createDataFrame([(1, "What is the capital?")], "item_id long, text string")
    assert sorted(map(tuple, remove_contaminated(docs, items).collect()), key=str) == [(2, "clean text", "y"), (None, None, None)]
    assert remove_contaminated(docs, items.limit(0)).count() == 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public tokenizer files")
def test_token_counts_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "Hello world's END", "ΟΔΟΣ Σ İstanbul Ǆ é", "a<|endoftext|>b <|startoftext|>", "x" * 3000, "1234 ½ ²", " \x1c\x85 !?…",
             "日本語 テキスト", "🙂👩‍👩‍👧 ok", "it's we'll I'm 'd", "\n\n\t"]
    rng = random.Random(1)
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2000)])) for _ in range(80)) for _ in range(60)]
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, None])], DOCS)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(rows, path, limit=100).collect()}
    assert got == {i: (len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip([*texts, None], [*want, 0]))}


@pytest.mark.parametrize("ids", [[5, 3, 9, 1, 7, 12], [4], []])
def test_fingerprints_and_edits(spark, ids):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices([f"w{k}" for k in range(60)], k=30)) + "é" for i in ids}
    if len(ids) > 3:
        texts[9], texts[1] = texts[7], None
    got = {r.doc_id: r for r in compare_fingerprints(spark.createDataFrame([(i, t, None) for i, t in texts.items()], DOCS)).collect()}
    order = sorted(ids, reverse=True)
    assert sorted(got) == sorted(ids)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].near_next == 1) == (got[i].fingerprint == got[following].fingerprint)
        assert 0 <= got[i].near_edited <= 1
    if len(ids) > 3:
        assert got[9].fingerprint == got[7].fingerprint and got[9].near_next == 1


def test_licenses_match_whole_texts_and_lines(spark):
    mit = "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody Made-Up\n\n" + LICENSES[0][1].upper().replace("SUBLICENSE", "sublicence").replace(", ", " ,\t")
    rows = [(1, mit, None), (2, "Some prose.\nreleased under the mit LICENCE\n", None), (3, None, None), (4, "", None), (5, "MIT", None)]
    got = {r.doc_id: (r.license, r.notices) for r in scan_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_licenses_match_at_any_line_width(spark):
    """Every width puts other words, "copyright" among them, at the start of a line; the holder is made up."""
    wrap = lambda text, width: "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n"))
    rows = [(f"{name} {width}", f"{name} License\n\nCopyright (c) 2020 Somebody Made-Up\n\n{wrap(text, width)}\n")
            for name, text in LICENSES for width in (*range(60, 90), 10_000)]
    got = scan_documents(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows)
    assert [r.doc_id for r in got if r.license != r.doc_id.split()[0]] == []


def test_common_licenses_are_known_in_full(spark):
    """Each stored text joined into lines of another width, and the BSD terms with a made-up holder."""
    join = lambda text, width: "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n"))
    texts = license_texts()
    rows = [(f"{name} {width}", join(text, width)) for name, text in texts for width in (66, 78, 100, 10_000)]
    bsd = dict(texts[::-1])["BSD-3-Clause"].replace("of the University", "of Made-Up Works").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
    rows += [("BSD-3-Clause holder", "BSD 3-Clause License\n\n" + bsd.replace("(c) The Regents", "(c) 2020, Made-Up Works"))]
    got = scan_documents(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.license for r in got} >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0",
                                        "CC0-1.0", "CC-BY-SA-4.0"}
    assert [r.doc_id for r in got if r.license != r.doc_id.split()[0]] == []


def test_archives_store_each_payload_once(spark):
    pages = [(i, f"http://a/{i} \r\nX: y", html) for i, html in enumerate(["<p>é\r\n\r\nWARC/1.1\r\n</p>", "same", None, "same", "", "same"])] + [(None, None, "same")]
    path = new_output_dir(spark, "archive-test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    revisits = {1: 5, 3: 5, 2: 4}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert got[page].refers_to == revisits.get(page)
        assert bytes(got[page].payload) == (b"" if page in revisits else data)


def test_archives_are_gzip_and_read_in_splits(spark):
    """Made-up pages, one of them large; the text formats' own split size cuts the archives inside records."""
    rng = random.Random(6)
    pages = [(i, "http://a/", rng.randbytes(rng.randrange(3000)).hex()) for i in range(300)] + [(300, "http://a/", "x y\r\n" * 2_000_000)]
    frame = spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string").coalesce(2)
    path = new_output_dir(spark, "archive-test")
    write_archives(frame, path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records = read_archives(spark, path)
        assert records.select(F.spark_partition_id()).distinct().count() > 10
        got = [(r.page_id, bytes(r.payload).decode()) for r in records.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(got) == sorted([(p, html) for p, _, html in [*pages, pages[0]]])
    files = spark.read.format("binaryFile").load(path).collect()
    whole = b"".join(gzip.decompress(bytes(f.content)) for f in files)
    assert whole.count(b"WARC/1.1\r\nWARC-Type: ") == 302 and whole.endswith(b"\r\n\r\n")
    empty = new_output_dir(spark, "archive-test")
    write_archives(frame.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def test_chain_finds_held_out_toxic_texts(spark):
    """Invented texts: a few marker words make a text toxic."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = [f"w{rng.randrange(50)}" for _ in range(40)] + ["grumble", "snarl"] * (2 * toxic)
        rng.shuffle(words)
        rows.append((i, " ".join(words), None))
        labels.append((i, int(i % 3 > 0), int(toxic)))
    docs = spark.createDataFrame([*rows, (999, None, None), (1000, "", None)], DOCS)
    known = spark.createDataFrame([x for x in labels if x[0] < 200] + [(201, None, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.rejected for r in predict_categories(docs, train_chain(docs, known)).collect()}
    assert sum(got[i] == bool(t) for i, _, t in labels[200:]) >= 196
    assert not got[999] and not got[1000]
    assert not any(r.rejected for r in predict_categories(docs, train_chain(docs, known.limit(0))).collect())


def test_training_features_are_held_once():
    def batches():
        for ids in ([5, 3], [4, 1]):
            rows = [{"_id": i, "target": i % 2, "places": np.full(100_000 * i, i, np.int32), "values": np.full(100_000 * i, i / 2)} for i in ids]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                {"_id": pa.int64(), "target": pa.int32(), "places": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}))

    tracemalloc.start()
    place, value, begin, size, target = _gather_rows(batches())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert place[begin].tolist() == [1, 3, 4, 5] and value[begin + size - 1].tolist() == [0.5, 1.5, 2.0, 2.5]
    assert size.tolist() == [100_000, 300_000, 400_000, 500_000] and target.tolist() == [1, 1, 0, 1]
    assert peak < 1.7 * (place.nbytes + value.nbytes)


def test_features_travel_packed_and_arrive_unchanged():
    """Invented texts of numbered words."""
    texts = [" ".join(f"word{j * (i + 1)}" for j in range(300)).encode() for i in range(3)]
    plain = [text_features(text) for text in texts]
    packed = [pack_features(*found) for found in plain]
    assert sum(map(len, packed)) < 0.5 * sum(12 * len(places) for places, _ in plain)
    batch = pa.RecordBatch.from_pydict({"_id": [1, 2, 3], "target": pa.array([0, 1, 0], pa.int32()), "features": packed, "earlier": [[0.25, i / 3] for i in range(3)]})
    parts = list(_unpack_rows([batch], rows=2))
    assert [len(part) for part in parts] == [2, 1]
    got = [row for part in parts for row in part.to_pylist()]
    assert [row["places"] for row in got] == [[*places, FEATURES, FEATURES + 1] for places, _ in plain]
    assert [row["values"] for row in got] == [[*values, 0.25, i / 3] for i, (_, values) in enumerate(plain)]


def test_few_rows_of_a_batch_are_python_objects_at_once():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 5000 + str(i) for i in range(8000)]})
    whole_batches = SimpleNamespace(mapInArrow=lambda run, schema: run)
    run = map_rows(whole_batches, "size int", lambda: lambda text: (len(text),))
    tracemalloc.start()
    sizes = [n for part in run([batch]) for n in part.column(0).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [5000 + len(str(i)) for i in range(8000)]
    assert peak < 0.4 * batch.nbytes


def test_rates_reach_the_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(100), [p := rng.random() ** 3, 1 - p]) for i in range(300)] + [(300, 0, [0.5, 0.5])]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    got = fit_rates(members, {"a": 0.6, "b": 0.4}).collect()
    total = sum(r.tokens for r in got)
    assert all(r.rate >= 0 for r in got)
    assert abs(sum(r.rate * r.tokens * r.posterior[0] for r in got) / total - 0.6) < 0.002
    assert abs(sum(r.rate * r.tokens * r.posterior[1] for r in got) / total - 0.4) < 0.002
    assert fit_rates(members.limit(0), {"a": 1.0, "b": 1.0}).collect() == []


def test_a_domain_without_examples_leaves_the_other_rates_alone(spark):
    """Invented texts whose domains already have their target shares; no label names the third domain."""
    rng = random.Random(9)
    rows = [(i, " ".join(f"{'ab'[i % 4 == 0]}{rng.randrange(40)}" for _ in range(50)), None) for i in range(200)]
    labels = spark.createDataFrame([(i, "b" if i % 4 == 0 else "a") for i in range(200)], "doc_id long, domain string")
    got = mix_to_targets(spark.createDataFrame(rows, DOCS), labels, {"a": 0.72, "b": 0.24, "c": 0.04}).collect()
    assert all(r.posterior[2] == 0 for r in got)
    assert all(abs(r.rate - 1) < 0.1 for r in got)


def test_a_small_target_is_reached_within_its_own_size(spark):
    """A domain of 1% ends within 1% of that share, although it lies mixed into the others."""
    rng = random.Random(10)
    members = spark.createDataFrame(
        [(i, rng.randint(1, 500), [0.9 - p, 0.1, p]) for i, p in enumerate(rng.choices([0.001, 0.05, 0.6], k=400))],
        "doc_id long, tokens long, posterior array<double>")
    got = fit_rates(members, {"a": 0.89, "b": 0.1, "c": 0.01}).collect()
    share = sum(r.rate * r.tokens * r.posterior[2] for r in got) / sum(r.tokens for r in got)
    assert abs(share - 0.01) < 0.0001
    assert all(r.rate >= 0 for r in got)


def test_an_unreachable_target_is_reported(spark):
    """Every document is half of each domain, so no rates give one of them more."""
    members = spark.createDataFrame([(1, 10, [0.5, 0.5]), (2, 30, [0.5, 0.5])], "doc_id long, tokens long, posterior array<double>")
    with pytest.warns(UserWarning, match="does not reach"):
        fit_rates(members, {"a": 0.9, "b": 0.1}, max_steps=5)

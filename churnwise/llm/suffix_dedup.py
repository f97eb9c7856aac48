"""Exact substring deduplication: remove every passage that also starts somewhere else.

A byte goes if it lies in a string of ``length`` bytes that starts at two or
more places of the corpus.  Sorting every suffix would move the corpus many
times over, so suffixes are sorted only where the order is not known yet:

1. Each string of ``length`` bytes has an anchor, the part of it with the
   lowest hash.  Neighbouring strings share anchors and form a stretch.
   Equal strings have equal anchors at equal places, so anchors seen once
   settle their stretch: nothing in it repeats.
2. Stretches equal as a whole repeat as a whole.
3. The rest share an anchor but differ around it.  Both tests are repeated on
   blocks of a few neighbouring strings, with the part that a block's strings
   have in common as anchor, which leaves only places where a match ends.
4. The suffixes there are range-partitioned by leading tokens at sampled
   splitters, each bucket is sorted by multikey quicksort, and ties are
   compared across bucket ends.

All steps see whole texts; none of them gathers a group of copies in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwise.llm.columns import map_rows, row_parts, utf8
from churnwise.session import materialize

#: Bytes hashed at once, and suffixes sorted in one bucket.
_CHUNK, BUCKET_SUFFIXES = 1 << 17, 500_000
#: Neighbouring strings in a block.
_BLOCK = 16
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def gram_size(length: int) -> int:
    """Bytes of an anchor: the largest of 8, 16, 32, ... that is at most a quarter of ``length``."""
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    size = 8
    while size * 8 <= length:
        size *= 2
    return size


def _join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * _ODD + b
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at each position."""
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64)
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    out, width = _join_hashes(np.uint64(0), eight), 8
    while width < size:
        out, width = _join_hashes(out[:-width], out[width:]), 2 * width
    return out


def _lowest(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each position, where among the next ``span`` hashes the lowest is; the first on ties."""
    bits = np.uint64(len(hashes).bit_length())
    packed = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    packed[:len(hashes)] = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    table = packed.reshape(-1, span)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(hashes) - span + 1
    return (np.minimum(behind[:starts], ahead[span - 1:span - 1 + starts]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per chunk of the joined texts: text number, first and last start, anchor, its hash and the content's hash of each stretch."""
    size, view = gram_size(length), memoryview(data)
    for begin in range(0, max(0, len(data) - length + 1), _CHUNK):
        part = data[begin:begin + _CHUNK + length - 1]
        hashes = gram_hashes(part, size)
        lowest = _lowest(hashes, length - size + 1)
        valid = np.ones(len(lowest), dtype=bool)
        for end in offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, begin + len(part), "left")].tolist():
            valid[max(0, end - begin - length + 1):end - begin] = False  # these strings would run into the next text
        starts = np.flatnonzero(valid)
        if not len(starts):
            continue
        anchors = lowest[starts]
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        first, last = starts[np.r_[0, cuts]], starts[np.r_[cuts - 1, len(starts) - 1]]
        content = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip((first + begin).tolist(), (last + begin + length).tolist())]
        text = np.searchsorted(offsets, first + begin, "right") - 1
        at = anchors[np.r_[0, cuts]]
        yield (text, first + begin - offsets[text], last + begin - offsets[text], at + begin - offsets[text],
               hashes[at].view(np.int64), np.array(content, dtype=np.uint64).view(np.int64))


def suffix_tokens(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The leading ``length`` bytes of each suffix as a row of tokens, two anchors' width each."""
    size = gram_size(length)
    hashes, end = gram_hashes(data, size), length - size
    return np.stack([_join_hashes(hashes[starts + min(i, end)], hashes[starts + min(i + size, end)])
                     for i in range(0, length, 2 * size)], axis=1)


def sort_ties(tokens: np.ndarray) -> np.ndarray:
    """Multikey quicksort: the rows that equal another row, in order.

    Rows are sorted by one token at a time; only those still tied go on to the next.
    """
    rows, group = np.arange(len(tokens)), np.zeros(len(tokens), dtype=np.int64)
    for token in tokens.T:
        keys = token[rows]
        order = np.lexsort((keys, group))
        rows, group, keys = rows[order], group[order], keys[order]
        fresh = np.ones(len(rows), dtype=bool)
        fresh[1:] = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
        group = np.cumsum(fresh)
        tied = np.bincount(group)[group] > 1
        rows, group = rows[tied], group[tied]
    return rows


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True) if size else b"", dtype=np.uint8)


def _pack(prepare: Callable[[bytes], bytes] | None):
    """Per-row packing of the prepared text."""
    def row(doc, text):
        text = prepare(text) if prepare else text
        return doc, len(text), hashlib.sha256(text).hexdigest(), pa.compress(text, "zstd", asbytes=True)

    return lambda: row


def _find_stretches(docs: DataFrame, length: int, prepare: Callable[[bytes], bytes] | None) -> DataFrame:
    """All stretches of all texts: doc, first and last start, place and hash of the anchor, hash of the content."""
    doc = docs.schema["doc"].dataType.simpleString()
    schema = f"doc {doc}, first int, last int, at int, anchor long, content long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            text = batch.column(1)
            if prepare:
                text = pa.array([prepare(t) for t in text.to_pylist()], type=pa.binary())
            _, ends, data = text.buffers()
            if data is None:
                continue
            offsets = np.frombuffer(ends, dtype=np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
            data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
            for of, *numbers in stretches(data, offsets - offsets[0], length):
                columns = [batch.column(0).take(pa.array(of)), *map(pa.array, numbers)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select("doc", "bytes").mapInArrow(run, schema)


def _settle(found: DataFrame) -> DataFrame:
    """What equal anchors and contents say: the rows whose anchor occurs again, with two marks.

    ``repeats``: the whole content occurs again.  ``compare``: other contents
    share the anchor, and this row is the one copy of its own to compare.
    Counts are combined before they are shuffled and written before they are
    joined, so an anchor of very many rows is split over tasks.
    """
    shared = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    found = materialize(found.join(shared, "anchor"), "repeated-anchors")
    copies = materialize(found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first")).alias("lowest")), "copies")
    kinds = materialize(copies.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")
    copies = materialize(copies.join(kinds, "anchor", "left"), "copies")
    return found.join(copies, ["anchor", "content"]).select(
        *[c for c in found.columns if c not in ("anchor", "content")], (F.col("copies") > 1).alias("repeats"),
        (F.col("kinds").isNotNull() & (F.struct("doc", "first") == F.col("lowest"))).alias("compare"))


def _texts_with(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Packed texts with the list of their marks, for texts that have any."""
    columns = [c for c in marks.columns if c != "doc"]
    return texts.select("doc", "n_bytes", "packed").join(
        marks.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("marks")), "doc")


def _find_blocks(texts: DataFrame, length: int) -> DataFrame:
    """The marked stretches cut into blocks, in the columns of stretches."""
    def make():
        digest = xxhash.xxh3_64_intdigest
        signed = lambda x: x - (1 << 64) if x >> 63 else x

        def row(doc, size, packed, marks):
            text, blocks = memoryview(_unpack(packed, size)), []
            for m in marks:
                at, last = m["at"], m["last"]
                while last >= m["first"]:
                    # Blocks are counted from the anchor, so equal strings are in equal blocks.
                    end = at - (at - last) // _BLOCK * _BLOCK
                    first = max(m["first"], end - _BLOCK + 1)
                    blocks.append((first, last, signed(digest(text[end:end - _BLOCK + 1 + length])),
                                   signed(digest(text[first:last + length]))))
                    last = first - 1
            return doc, [dict(zip(("first", "last", "anchor", "content"), b)) for b in blocks]

        return row

    doc = texts.schema["doc"].dataType.simpleString()
    found = map_rows(texts, f"doc {doc}, blocks array<struct<first:int,last:int,anchor:long,content:long>>", make)
    return found.select("doc", F.inline("blocks"))


def _compare_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """(doc, first, last) of the marked strings that start elsewhere too, one by one.

    Suffixes are spread over buckets of bounded size.  Equal suffixes may fall
    on both sides of a splitter, so the first and last suffix of each bucket
    are compared afterwards.
    """
    doc, width = texts.schema["doc"].dataType.simpleString(), len(range(0, length, 2 * gram_size(length)))
    names = [f"t{i}" for i in range(width)]
    schema = f"doc {doc}, start int, {', '.join(f'{n} long' for n in names)}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (size, packed, marks) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                data, starts, tokens = _unpack(packed, size), [], []
                for m in marks:
                    here = np.arange(m["last"] - m["first"] + 1)
                    starts.append(here + m["first"])
                    tokens.append(suffix_tokens(data[m["first"]:m["last"] + length], here, length))
                starts = np.concatenate(starts).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.full(len(starts), i))), pa.array(starts),
                    *map(pa.array, np.concatenate(tokens).view(np.int64).T)], schema=arrow)

    rows = materialize(texts.mapInArrow(suffixes, schema), "suffixes")
    buckets = rows.count() // BUCKET_SUFFIXES + 1

    ties_schema = f"doc {doc}, start int, edge binary"
    ties_arrow = to_arrow_schema(StructType.fromDDL(ties_schema))

    def sort_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=arrow).combine_chunks()
        if not len(table):
            return
        tokens = np.stack([table[n].to_numpy() for n in names], axis=1)
        ends = np.lexsort(tokens.T[::-1])[[0, -1]]
        if (tokens[ends[0]] == tokens[ends[1]]).all():
            ends = ends[:1]
        tied = sort_ties(tokens)
        for rows, edge in ((tied, [None] * len(tied)), (ends, [tokens[i].tobytes() for i in ends])):
            columns = [table[n].take(pa.array(rows)).combine_chunks() for n in ("doc", "start")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(edge, type=pa.binary())], schema=ties_arrow)

    found = materialize(rows.repartitionByRange(buckets, *names, "doc", "start").mapInArrow(sort_bucket, ties_schema), "ties")
    edges = found.where("edge is not null")
    shared = edges.groupBy("edge").count().where("count > 1").select("edge")
    ties = found.where("edge is null").select("doc", "start").unionByName(edges.join(shared, "edge").select("doc", "start"))
    return ties.select("doc", F.col("start").alias("first"), F.col("start").alias("last"))


def _cut(length: int, with_text: bool):
    """Per-row removal of the marked strings."""
    def make():
        def row(doc, size, packed, marks):
            data, edges = _unpack(packed, size), np.zeros(size + 1, dtype=np.int64)
            np.add.at(edges, [m["first"] for m in marks], 1)
            np.add.at(edges, [m["last"] + length for m in marks], -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            return (doc, size - len(kept), runs, hashlib.sha256(kept).hexdigest(),
                    kept.decode("utf-8", "ignore") if with_text else None)

        return row

    return make


def remove_repeats(docs: DataFrame, length: int = 400, with_text: bool = True, id_col: str = "doc_id",
                   text_col: str = "text", prepare: Callable[[bytes], bytes] | None = None) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept_text``.

    Every copy of a repeated passage is removed, the first one too.  Strings
    are judged on the input, never on what is left, and never run from one
    text into the next.  ``kept_text`` leaves out characters cut in half; the
    digest is of the bytes.  It is null where nothing is removed or
    ``with_text`` is off.  A null text counts as empty.  A row that occurs
    twice repeats itself.  Other columns are not read; ids may be null.
    ``prepare`` rewrites each text before it is searched, in the same Python
    step; the result then describes the rewritten text.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.hash(text_col).alias("hash")).alias("doc"),
                       utf8(F.col(text_col)).alias("bytes"))
    doc = rows.schema["doc"].dataType.simpleString()
    marks = materialize(_settle(materialize(_find_stretches(rows, length, prepare), "stretches")), "marks")
    packed = map_rows(rows, f"doc {doc}, n_bytes long, sha256 string, packed binary", _pack(prepare))
    found = marks.groupBy("doc").agg(F.collect_list(F.when(F.col("compare"), F.struct("first", "last", "at"))).alias("marks"))
    texts = materialize(packed.join(found, "doc", "left").select(
        "doc", "n_bytes", "sha256", F.when(F.col("marks").isNotNull(), F.col("packed")).alias("packed"), "marks"), "marked-texts")
    open_texts = texts.where(F.size("marks") > 0).select("doc", "n_bytes", "packed", "marks")
    blocks = materialize(_settle(materialize(_find_blocks(open_texts, length), "blocks")), "marks")
    ties = _compare_suffixes(_texts_with(texts, blocks.where("compare").select("doc", "first", "last")), length)
    spans = ties.unionByName(marks.where("repeats").select("doc", "first", "last")).unionByName(
        blocks.where("repeats").select("doc", "first", "last"))
    cut = map_rows(_texts_with(texts, spans).dropDuplicates(["doc"]),
                   f"doc {doc}, n_removed long, n_spans long, kept_sha256 string, kept_text string", _cut(length, with_text))
    none = F.lit(0).cast("long")
    return texts.select("doc", "n_bytes", "sha256").join(cut, "doc", "left").select(
        F.col("doc.id").alias(id_col), "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept_text")


def cut_passages(docs: DataFrame, words: int = 51, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``kept_text``) of the texts that lose a repeated passage of ``words`` words or of ``length`` bytes.

    Short words are filled up with null characters until any ``words`` words
    are at least ``length`` bytes long, so one search finds both kinds.  So
    passages of a few words less are cut too if many of their words are long.
    The texts that are cut lose null characters of their own.
    """
    width = -(-(length + 1) // words) - 1
    short = re.compile(rf"(?<!\S)\S{{1,{max(1, width - 1)}}}(?!\S)")

    def fill(text: bytes) -> bytes:
        return short.sub(lambda word: word[0].ljust(width, "\0"), text.decode()).encode()

    cut = remove_repeats(docs, length, id_col=id_col, text_col=text_col, prepare=fill).where("n_removed > 0")
    return cut.select(id_col, F.replace("kept_text", F.lit("\0"), F.lit("")).alias("kept_text"))

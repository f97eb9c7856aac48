"""SimHash near-duplicates: link texts whose 64-bit fingerprints differ in few bits.

Candidates follow the pigeonring principle.  The 64 bits form a ring of eight
segments.  If two fingerprints differ in at most ``max_bits`` bits, then from
some segment on, the differences summed over the first 1, 2, 3, ... segments
stay within that many eighths of ``max_bits``.  Within such a chain of five
segments enough segments must be equal to join on; joined candidates are
pruned by the whole chain before their full distance is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwise.llm.columns import keyed_texts, map_rows, row_key, to_batch, utf8, without_rows
from churnwise.llm.components import connected_components
from churnwise.session import materialize

SEGMENTS, WIDTH, CHAIN = 8, 8, 5
#: Fingerprints of equal key that one task compares with each other.
CROWD = 4096
_LINKS = "a long, b long, family int"
#: Shingle hashes whose bits are summed at once.
_CHUNK = 1 << 15


def simhash(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts, stops = [0, *ends[:n - 1].tolist()], (ends[-n:] - 1).tolist()
    votes, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, _CHUNK):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[i:i + _CHUNK], stops[i:i + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def chain_keys(max_bits: int) -> list[tuple[int, ...]]:
    """Offsets of the segments that a chain's rule can leave equal, the start included.

    Over the first n segments of a chain at most n * max_bits / 8 bits differ,
    so at least n minus that many segments are equal.
    """
    need = [n - n * max_bits // SEGMENTS for n in range(1, CHAIN + 1)]
    if need[-1] < 1 or need[0] < 1:
        raise ValueError("max_bits must be under the number of segments")
    return [c for c in combinations(range(CHAIN), need[-1])
            if all(sum(x < n for x in c) >= need[n - 1] for n in range(1, CHAIN + 1))]


def _within_chain(differing: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the differences from segment ``start`` on stay within the chain's budgets, then in all."""
    shift = (start * WIDTH).astype(np.uint64)
    ring = np.where(shift > 0, (differing << shift) | (differing >> (np.uint64(64) - np.maximum(shift, np.uint64(1)))), differing)
    fits = np.ones(len(ring), dtype=bool)
    for n in range(1, CHAIN + 1):
        fits &= np.bitwise_count(ring >> np.uint64(64 - n * WIDTH)) <= n * max_bits // SEGMENTS
    return fits & (np.bitwise_count(differing) <= max_bits)


def _links_of_run(keys: np.ndarray, prints: np.ndarray, starts: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is near within each run of equal keys; a forest, not all pairs."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    links, signed = [], prints.view(np.int64)
    here = np.arange(len(keys))
    for gap in range(1, len(keys)):
        here = here[here + gap < len(keys)]
        here = here[keys[here] == keys[here + gap]]
        if not len(here):
            break
        near = here[_within_chain(prints[here] ^ prints[here + gap], starts[here], max_bits)]
        for a, b in zip(signed[near].tolist(), signed[near + gap].tolist()):
            if (x := root(a)) != (y := root(b)):
                parent[x] = y
                links.append((a, b))
    return links


def _narrower(mask: int, parts: int) -> list[int]:
    """The mask with each of ``parts`` equal shares of its free bits added."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    return [mask | sum(free[i::parts]) for i in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(prints: DataFrame, max_bits: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits, directly or by way of others.

    ``prints`` has one column of distinct fingerprints.  They are shuffled by
    the values of a chain's equal segments, and those of equal key compared.
    If more than ``crowd`` share a key, their other bits are cut into
    ``max_bits`` + 1 parts, of which near fingerprints share one; the part
    joins the key and they are shuffled again.  So no task compares more than
    ``crowd`` fingerprints with each other, and no link is lost.
    """
    if crowd < 2 << max_bits:
        raise ValueError(f"crowd must be at least {2 << max_bits} for {max_bits} bits")
    spark, name = prints.sparkSession, prints.columns[0]
    # Each family of keys: the segment its chain starts from, and the bits that are equal.
    segment = lambda i: (2 ** WIDTH - 1) << (64 - WIDTH * (i % SEGMENTS + 1))
    families = [(start, sum(segment(start + offset) for offset in combo))
                for start in range(SEGMENTS) for combo in chain_keys(max_bits)]
    keys = [F.struct(F.lit(i).alias("family"), F.col(name).bitwiseAND(F.lit(_signed(mask))).alias("value"))
            for i, (_, mask) in enumerate(families)]
    rows = prints.select(F.explode(F.array(*keys)).alias("key"), F.col(name).alias("print")).select("key.*", "print")
    links = []
    while True:
        found = materialize(rows.repartition("family", "value").sortWithinPartitions("family", "value").mapInArrow(
            _comparer([start for start, _ in families], max_bits, crowd), _LINKS), "near-fingerprints")
        links.append(found.where("family is null").select("a", "b"))
        # At most one row per family, whose number depends on the settings alone.
        crowded = sorted(f for f, in found.where("family is not null").select("family").distinct().collect())
        if not crowded:
            return reduce(DataFrame.unionByName, links).distinct()
        split = [(f, families[f][0], mask) for f in crowded for mask in _narrower(families[f][1], max_bits + 1)]
        families = [(start, mask) for _, start, mask in split]
        masks = spark.createDataFrame([(f, i, _signed(mask)) for i, (f, _, mask) in enumerate(split)], "family int, next int, mask long")
        rows = found.join(F.broadcast(masks), "family").select(
            F.col("next").alias("family"), F.col("a").bitwiseAND(F.col("mask")).alias("value"), F.col("a").alias("print"))


def _comparer(starts: list[int], max_bits: int, crowd: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over rows sorted by key: links within each run of equal keys, or its fingerprints with their family if it is crowded."""
    arrow = to_arrow_schema(StructType.fromDDL(_LINKS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, passed = np.array(starts), None
        held = np.empty((3, 0), dtype=np.int64)
        for batch in _ended(batches):
            if batch is not None:
                held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            if not held.shape[1]:
                continue
            new = np.append(True, (held[:2, 1:] != held[:2, :-1]).any(axis=0))
            begins, runs = np.flatnonzero(new), np.cumsum(new) - 1
            crowded = np.diff(begins, append=len(new)) > crowd
            crowded[0] |= passed == held[:2, 0].tolist()
            # The last run may go on in the next batch; a crowded one need not wait for the rest.
            end = len(new) if batch is None or crowded[-1] else begins[-1]
            passed = held[:2, -1].tolist() if crowded[-1] else None
            apart = crowded[runs[:end]]
            family, _, prints = held[:, :end]
            yield to_batch([(p, None, f) for p, f in zip(prints[apart].tolist(), family[apart].tolist())], arrow)
            near = _links_of_run(runs[:end][~apart], prints[~apart].view(np.uint64), first[family[~apart]], max_bits)
            yield to_batch([(x, y, None) for x, y in near], arrow)
            held = held[:, end:]

    return run


def _ended(batches: Iterable) -> Iterator:
    """The batches, then None."""
    yield from batches
    yield None


def link_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, seed: int = 42,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is the smallest id reachable over links.  Texts
    without words share fingerprint zero.  Texts of equal fingerprint are
    compared once, however many there are.  A null id never names a component
    unless its members all have null ids.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), utf8(F.col(text_col)))
    marked = materialize(map_rows(rows, f"{id_col} {kind}, print long", lambda: lambda key, text: (
        key, simhash(text, shingle, seed))), "simhash")
    distinct = materialize(marked.groupBy("print").agg(F.min(id_col).alias("lowest")), "simhash-distinct")
    roots = connected_components(near_fingerprints(distinct.select("print"), max_bits))
    joined = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "lowest", F.coalesce("root", "print").alias("root"))
    lowest = materialize(joined.groupBy("root").agg(F.min("lowest").alias("component_id")), "simhash-lowest")
    named = materialize(joined.join(lowest, "root").select("print", "component_id"), "simhash-components")
    return marked.join(named, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, unchanged: the one of smallest id, null ids last.

    Rows that share an id are told apart by their texts; of a row that occurs
    several times, one is kept.
    """
    found = materialize(link_near_duplicates(keyed_texts(docs, id_col, text_col), id_col="row", **options), "simhash-groups")
    chosen = found.where("row = component_id").groupBy("row").count()
    repeated = materialize(chosen.where("count > 1").select("row"), "simhash-repeated-rows")
    others = found.where("row != component_id").select("row").unionByName(repeated)
    key = row_key(docs, id_col, text_col)
    once = docs.withColumn("_row_key", key).join(repeated, F.col("_row_key") == repeated["row"], "left_semi")
    return without_rows(docs, others, id_col, text_col).unionByName(once.dropDuplicates(["_row_key"]).drop("_row_key"))

"""I-Match fingerprints: hashes of a text's mid-frequency terms under several randomised lexicons.

Terms whose inverse document frequency lies in a chosen band carry a text's
identity: common words are everywhere, rare ones are often typing errors.  The
lexicon of such terms is cut at random into subsets.  For each subset, a
text's distinct terms in it are put in order and hashed together, so an edit
changes only the hashes of the subsets it touches.

Everything runs in DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


#: The hash of an empty array, which marks a subset that a text has no term of.
EMPTY = 42


@dataclass(frozen=True)
class Lexicon:
    """Sorted codes of the terms in a band of inverse document frequency, and the number of random subsets."""

    codes: tuple[int, ...]
    subsets: int = 32


def term_codes(text: Column) -> Column:
    """A 64-bit hash of each lower-cased word, without punctuation at its ends; repeats included."""
    plain = F.lower(text)
    for space in "\n\t\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    words = F.transform(F.split(plain, " "), lambda w: F.xxhash64(F.btrim(w, F.lit(_PUNCTUATION))))
    return F.array_remove(words, F.xxhash64(F.lit("")))


def build_lexicon(docs: DataFrame, min_idf: float = 3.0, max_idf: float = 4.1, subsets: int = 32,
                  text_col: str = "text") -> Lexicon:
    """Terms with ln(texts / texts holding the term) in the band, counted over all texts.

    The upper end of the band bounds the lexicon whatever the corpus size: at
    most exp(max_idf) times the mean number of distinct terms of a text.
    """
    total = docs.count()
    counts = docs.select(F.explode(F.array_distinct(term_codes(F.col(text_col)))).alias("code")).groupBy("code").count()
    band = counts.where(F.col("count").between(total * math.exp(-max_idf), total * math.exp(-min_idf)))
    return Lexicon(tuple(sorted(row["code"] for row in band.select("code").collect())), subsets)


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    """One hash for each lexicon subset; ``EMPTY`` where the text has no term of it.

    A text without any lexicon term is judged by all its terms, so that short
    texts differ from each other; a text without terms has only empty subsets.
    """
    codes = F.split(F.lit(" ".join(map(str, lexicon.codes))), " ").cast("array<bigint>") if lexicon.codes else F.array().cast("array<bigint>")
    # The order of the first array is kept, so the distinct terms come out sorted.
    known = F.array_intersect(codes, term_codes(text))

    def subset_hashes(terms: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(lexicon.subsets - 1)), lambda k: F.hash(
            F.filter(terms, lambda code: F.pmod(code, F.lit(lexicon.subsets)) == k)))

    # A one-element array binds the terms, so that they are found once, not once for each subset.
    return F.transform(F.array(known), lambda terms: F.when(F.size(terms) > 0, subset_hashes(terms)).otherwise(
        subset_hashes(F.array_sort(F.array_distinct(term_codes(text))))))[0]


def fingerprint_text(prints: Column) -> Column:
    """The hashes as one string, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(prints, lambda h: F.lpad(F.right(F.hex(h.cast("long")), F.lit(8)), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets that either text has terms of in which both hashes agree; 1 if neither has any."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    same = F.filter(pairs, lambda p: p["a"] == p["b"])
    return F.when(F.size(pairs) == 0, 1.0).otherwise(F.size(same) / F.size(pairs))


def with_next(docs: DataFrame, order_col: str, lead_cols: list[str], ranges: int) -> DataFrame:
    """Add ``next_<col>``: the values of the row with the next smaller ``order_col``; after the smallest, the largest.

    Rows are dealt into ranges of the ordering column.  The first row of each
    range is also sent to the range that needs it as its follower, so each row
    moves once and no task orders the whole table.  A null counts as smallest;
    among equal values the order is that of the rows' hashes.
    """
    order = F.col(order_col)
    cuts = docs.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    index = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < order)) if cuts else F.lit(0)
    dealt = docs.withColumn("_range", F.when(order.isNull(), 0).otherwise(index))
    tops = [tuple(r) for r in dealt.groupBy("_range").agg(F.max(order)).orderBy("_range").collect()]
    # Each range's largest value follows the smallest one of the range above it.
    above = [tops[(i + 1) % len(tops)][0] for i in range(len(tops))]
    follows = F.coalesce(*[F.when((F.col("_range") == here) & order.eqNullSafe(F.lit(top)), up)
                           for (here, top), up in zip(tops, above)], F.lit(None).cast("int"))
    sent = F.array_compact(F.array(
        F.struct(F.col("_range").alias("to"), F.lit(0).alias("guest")), F.when(follows.isNotNull(), F.struct(follows.alias("to"), F.lit(1).alias("guest")))))
    window = Window.partitionBy("_to.to").orderBy("_to.guest", order.desc_nulls_last(), F.xxhash64(*lead_cols))
    return dealt.withColumn("_to", F.explode(sent)).withColumns(
        {f"next_{c}": F.lead(c).over(window) for c in lead_cols}).where("_to.guest = 0").drop("_to", "_range")


def edit_half(text: Column, following: Column) -> Column:
    """The text with its last half replaced by as much of the start of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(following, half))


def compare_fingerprints(docs: DataFrame, lexicon: Lexicon | None = None, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts, and how they react to an edit and to another text.

    One row per input row: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  The edited text
    ends in the start of the next document, by descending id; both likenesses
    run from 0 to 1.  Null texts are empty.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if not docs.take(1):
        lexicon = Lexicon(())
    lexicon = lexicon or build_lexicon(docs, text_col="text")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = docs.withColumn("print", fingerprint(F.col("text"), lexicon))
    pairs = with_next(marked, id_col, ["text", "print"], ranges) if docs.take(1) else marked.withColumns(
        {"next_text": F.col("text"), "next_print": F.col("print")})
    pairs = pairs.withColumn("edited", edit_half(F.col("text"), F.col("next_text")))
    pairs = pairs.withColumn("edited_print", fingerprint(F.col("edited"), lexicon))
    return pairs.select(
        id_col, F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("print")).alias("fingerprint"),
        fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))

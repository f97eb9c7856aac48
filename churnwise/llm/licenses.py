"""Licence scans: recognise known licence texts whatever their case, punctuation, spelling and copyright lines.

A text is brought to a canonical form and digested; equal digests are found
by a hash join with the digests of known licence texts.  Only entire texts
match, so a document that merely mentions a licence is not mistaken for one.
Notices inside documents are found by treating each line as a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in licence texts, and the form they are brought to.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "favour": "favor", "fulfilment": "fulfillment", "merchantable": "merchantability",
    "non commercial": "noncommercial", "per cent": "percent", "whilst": "while", "organisation": "organization",
    "v2": "version 2", "v3": "version 3", "https": "http",
}

#: Short notices by which works state their licence, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
]

#: Short whole licence texts, by SPDX identifier; the folder ``license_texts`` holds the longer ones.
LICENSES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
]


#: How the terms that follow a copyright notice begin.
_TERMS = r"(?=everyone\s+is\s+permitted|permission\s+is\s+(?:hereby|granted)|permission\s+to\s+use|redistribution\s+and\s+use)"
#: A copyright notice names a sign or a year; it ends where the terms begin, or else with its line.
#: Notices to be filled in may stand anywhere and end with the placeholder of the name.
_NOTICE = (r"(?im)(?:^\W*)?copyright\s*\(c\)\s*<?(?:year|19yy|19xx)>?\s+<?(?:name\s+of\s+author|your\s+name)\b>?|"
           r"^\W*(?:copyright\s*(?:\(c\)|©|[\[<{]?(?:\d{4}|yyyy|year)\b)|\(c\)\s*(?:copyright\b|\d{4}\b)|©)"
           rf"(?:[\s\S]{{0,300}}?{_TERMS}|.*$)")
_TITLE = rf"(?i)\A\s*(?:[\w-]+\s+){{1,5}}licen[cs]e(?:\s+\([\w -]+\))?\s*{_TERMS}"
#: Names of holders inside the terms, between words that never change.
_HOLDER = r" (neither the names? of|provided by|in no event shall|as is and) .{1,150}? (nor the names of|as is|be liable|disclaims) "


def license_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all known whole licences, in each form in which they are handed out.

    Those with instructions after the terms are also known without them, and
    numbered conditions are also known without numbers.
    """
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("churnwise.llm").joinpath("license_texts").iterdir()
              if f.name.endswith(".txt")]
    found = [*LICENSES, *stored]
    found += [(name, text[:end.end()]) for name, text in found if (end := re.search("END OF TERMS AND CONDITIONS", text))]
    return found + [(name, re.sub(r"(?m)^\s*\d+\. ", "", text)) for name, text in found if name.startswith("BSD")]


def _plain_words(text: Column) -> Column:
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[\s\p{Punct}“”‘’–—]+", " "), F.lit(" "))
    for found, same in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {found} "), F.lit(f" {same} "))
    return text


def canonical_text(text: Column) -> Column:
    """Lower-cased words with single spaces: no punctuation, copyright notices or licence names used as titles.

    Licences with notices, titles or holders' names to remove all speak of
    copyright, so other texts skip the search for these.
    """
    text = F.coalesce(text, F.lit(""))
    legal = reduce(or_, [text.contains(sign) for sign in ("copyright", "Copyright", "COPYRIGHT", "(c)", "(C)", "©")])
    terms = F.regexp_replace(F.regexp_replace(text, _NOTICE, " "), _TITLE, " ")
    return F.trim(F.when(legal, F.regexp_replace(_plain_words(terms), _HOLDER, " $1 holder $2 ")).otherwise(_plain_words(text)))


def known_digests(texts: DataFrame) -> DataFrame:
    """(digest, license) of each distinct canonical form in ``texts`` (license, text); the first name wins."""
    form = canonical_text(F.col("text"))
    return texts.where(form != "").groupBy(F.sha2(form, 256).alias("digest")).agg(F.min("license").alias("license"))


def match_licenses(texts: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with ``license``: the licence that an entire text is, or null.

    Null and empty texts match nothing.  Spark broadcasts the digests if they
    are few and shuffles both sides if they are many.
    """
    form = F.sha2(canonical_text(F.col(text_col)), 256)
    known = known.select(F.col("digest").alias("_digest"), F.col("license"))
    return texts.drop("license").withColumn("_form", form).join(
        known, F.col("_form") == F.col("_digest"), "left").drop("_form", "_digest")


def scan_documents(docs: DataFrame, licenses: Iterable[tuple[str, str]] | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, ``license`` (of the entire text) and ``notices`` (sorted licences that a line states).

    Documents need distinct ids; rows that share one get the notices of all of
    them.  Null texts have neither.  Other columns are not read.  ``licenses``
    (identifier, text) replaces the known texts and notices.
    """
    licenses = license_texts() + NOTICES if licenses is None else list(licenses)
    known = known_digests(docs.sparkSession.createDataFrame(licenses, "license string, text string"))
    docs = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    lines = docs.select(id_col, F.explode(F.split("text", r"\r?\n")).alias("text")).where(F.length("text") > 0)
    notices = match_licenses(lines, known).where("license is not null").groupBy(F.col(id_col).alias("_id")).agg(
        F.sort_array(F.collect_set("license")).alias("notices"))
    whole = match_licenses(docs, known).select(id_col, "license")
    return whole.join(notices, F.col(id_col).eqNullSafe(F.col("_id")), "left").select(
        id_col, "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))

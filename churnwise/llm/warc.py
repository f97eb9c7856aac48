"""WARC archives in which repeated payloads are stored once.

Payload digests are compared on headers alone: of records with equal
payloads, the one with the largest id keeps its payload as a ``response``;
the others become ``revisit`` records that refer to it.  Each record is
compressed on its own, so it can be read alone from its place in the archive;
the blank lines that end it are a fixed gzip member.  The files are gzip
streams whatever their suffix.  Spark writes and reads them as text whose
lines end with that member, so they can lie in any store Spark can reach, and
a large archive is read by several tasks, record by record.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwise.llm.columns import to_batch, utf8
from churnwise.session import materialize

_BREAK = "\r\n"
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member that holds the two line breaks after a record, stored uncompressed.
_END = (b"\x1f\x8b\x08\0\0\0\0\0\0\xff" + b"\x01\x04\0\xfb\xff\r\n\r\n"
        + zlib.crc32(b"\r\n\r\n").to_bytes(4, "little") + (4).to_bytes(4, "little"))
_TEXT = {"lineSep": _END.decode("iso-8859-1"), "encoding": "ISO-8859-1"}
#: Bytes of records handed on at once.
_BATCH_BYTES = 16 << 20
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: five hexadecimal digits make four base32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The pages whose payload of at least ``min_bytes`` another page stores, with ``refers_to``, that page's id.

    ``pages`` has page_id, payload_bytes and payload_digest.  Rows with a null
    id, or equal in id to the page that stores the payload, store their own.
    """
    stored = (pages.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest", "payload_bytes")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"))
    # Written first, so that the join can split a payload shared by many pages over tasks.
    stored = materialize(stored.drop("copies"), "warc-originals")
    return pages.join(stored, ["payload_digest", "payload_bytes"]).where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", records_per_file: int = 10_000) -> None:
    """Write one WARC record per row below ``path``, a new folder.

    Null payloads are empty.  White space and control characters in URLs are
    percent-encoded; a null URL is left empty.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        utf8(F.col(payload_col)).alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))})
    revisits = materialize(resolve_revisits(rows.drop("payload", "url"), min_bytes), "warc-revisits")
    rows = rows.join(revisits, ["page_id", "payload_digest", "payload_bytes"], "left")

    revisit, text = F.col("refers_to").isNotNull(), lambda *parts: F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])
    http = text("HTTP/1.1 200 OK", _BREAK, "Content-Type: text/html; charset=utf-8", _BREAK, "Content-Length: ",
                F.col("payload_bytes").cast("string"), _BREAK, _BREAK)
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    kept = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    header = text(
        "WARC/1.1", _BREAK, "WARC-Type: ", F.when(revisit, "revisit").otherwise("response"), _BREAK,
        "WARC-Record-ID: <", _ID, page, ">", _BREAK,
        "WARC-Date: ", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                      "yyyy-MM-dd'T'HH:mm:ss'Z'"), _BREAK,
        "WARC-Target-URI: ", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), _BREAK,
        "WARC-Payload-Digest: sha1:", F.col("payload_digest"), _BREAK,
        F.when(revisit, text("WARC-Profile: ", _PROFILE, _BREAK, "WARC-Refers-To: <", _ID,
                             F.col("refers_to").cast("string"), ">", _BREAK)).otherwise(""),
        "Content-Type: application/http; msgtype=response", _BREAK,
        "Content-Length: ", (F.length(http) + F.length(kept)).cast("string"), _BREAK, _BREAK, http)
    packed = _map_records(rows.select(F.concat(header.cast("binary"), kept).alias("record")), "record binary",
                          lambda record: (gzip.compress(record, mtime=0),))
    packed.select(F.col("record").cast("string")).write.options(**_TEXT, maxRecordsPerFile=records_per_file).text(path)


def _map_records(records: DataFrame, schema: str, convert: Callable[[bytes], tuple]) -> DataFrame:
    """Convert the only column's values to rows whose last value is the large one, in batches of bounded size."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for value in batch.column(0):
                rows.append(convert(value.as_py()))
                size += len(rows[-1][-1] or b"")
                if size >= _BATCH_BYTES or len(rows) >= 10_000:
                    yield to_batch(rows, arrow)
                    rows, size = [], 0
        yield to_batch(rows, arrow)

    return records.mapInArrow(run, schema)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(": ")
        found[name.lower()] = value
    return found


def parse_record(packed: bytes, payloads: bool = True) -> tuple:
    """The values of ``RECORDS`` of one compressed record; without ``payloads`` the last one is null."""
    number = lambda urn: int(urn) if (urn := urn.strip("<>").removeprefix(_ID)) else None
    with gzip.open(io.BytesIO(packed)) as record:
        record.readline()  # the version line
        head, http = _fields(record), _fields(record)
        return (number(head["warc-record-id"]), int(http["content-length"]),
                head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"],
                number(head.get("warc-refers-to", "")), record.read() if payloads else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives below ``path``; a revisit's payload is empty, its size and digest are the full one's."""
    packed = spark.read.options(**_TEXT).text(path).select(F.col("value").cast("binary"))
    return _map_records(packed, RECORDS, lambda record: parse_record(record, payloads))

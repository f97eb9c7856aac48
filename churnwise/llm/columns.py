"""Column expressions and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows turned into Python objects at once.
_ROWS = 1000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, _UPPER, _UPPER.lower())


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a text; a null text has none."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A row's id and a hash of its text, so that rows which share an id are told apart.  Null ids sort last."""
    key = docs[id_col]
    return F.struct(key.isNull().alias("missing"), key.alias("id"), F.xxhash64(docs[text_col]).alias("hash"))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as (row, text), with the row key in place of the id."""
    return docs.select(row_key(docs, id_col, text_col).alias("row"), docs[text_col].alias("text"))


def without_rows(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without those whose key is in the column ``row`` of ``rows``."""
    return docs.join(rows, row_key(docs, id_col, text_col) == rows["row"], "left_anti")


def to_batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of row tuples."""
    columns = list(zip(*rows)) if rows else [()] * len(arrow)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow)


def row_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that little of them is held in other forms at once."""
    return (batch.slice(begin, _ROWS) for batch in batches for begin in range(0, len(batch), _ROWS))


def map_rows(df: DataFrame, schema: str, make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Apply a per-row function to Arrow batches.

    ``make`` is called once per task and returns the function from a row's
    values to the output tuple, so lookups and caches last for the task.
    Batches are taken in parts, so few texts are held as Python objects.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for part in row_parts(batches):
            yield to_batch([row(*values) for values in zip(*(c.to_pylist() for c in part.columns))], arrow)

    return df.mapInArrow(run, schema)

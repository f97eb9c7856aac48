"""Text exports come back as they were written."""

from __future__ import annotations

from churnwise.session import new_output_dir
from churnwise.sources import sinks


def test_odd_texts_survive_the_export(spark):
    # Made-up texts: empty, missing, and with line breaks, quotes and backslashes.
    texts = ["", None, "two\nlines", 'a "quoted", word', "ends with \\", '\\"', " spaced "]
    rows = [(i, t, None if i % 2 else i / 2) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, name string, amount double")
    path = sinks.write_csv(table, new_output_dir(spark, "export-test"))
    assert sorted(map(tuple, sinks.read_csv(spark, path, table.schema).collect())) == rows

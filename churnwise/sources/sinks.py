"""Writers: headered text tables and the JSON log of scored batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layout of timestamps without a time zone in written text files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# A null is an empty field and an empty text a quoted one; any other mark keeps the reader from merging them.
NULL_MARK = "\\N"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a folder of headered text files and return the path."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its fixed schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("nullValue", NULL_MARK)
            .option("timestampNTZFormat", TIME_FORMAT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def replace_json(df: DataFrame, path: str, batch_col: str) -> str:
    """Add a JSON record for each batch to a log folder; a batch written before gets its record replaced."""
    (df.withColumn("batch", F.date_format(batch_col, "yyyy-MM-dd'T'HH-mm-ss.SSSSSS")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", False).partitionBy("batch").json(path))
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a log folder written by ``replace_json`` with its fixed schema."""
    return spark.read.schema(schema).json(path).select(*schema.names)

"""CSV and newline-delimited text files, written and read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.operators import batching

# Options under which every string survives a CSV round trip: quotes are
# doubled (RFC 4180), blanks are never trimmed, NULL is an empty unquoted
# field and the empty string a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""', "encoding": "UTF-8",
}
# On reading, the CSV parser hands an unquoted empty field over as ``nullValue``
# and a quoted empty field as ``emptyValue``; a NUL character as ``nullValue``
# keeps the two apart, so only the unquoted empty field becomes NULL.
CSV_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": "", "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files (one per partition)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema and records spanning lines."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_text_lines(df: DataFrame, text_col: str, order_col: str, path: str) -> None:
    """Write ``text_col`` as newline-terminated text, in ``order_col`` order across part files.

    Rows are range partitioned on the order column, so part file names follow
    the order and each part is sorted; no task holds more than its range.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.select(order_col, text_col).repartitionByRange(n, order_col).sortWithinPartitions(order_col)
       .select(text_col).write.mode("errorifexists").text(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_no, line)``, numbering lines from 1 in file order.

    A line ends at LF, CRLF or a lone CR.  File order is (file name, split
    start, position within the split), taken from the scan's file metadata.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"))
    ordered = raw.withColumn("_seq", F.monotonically_increasing_id()).withColumn(
        "_order", F.struct("_file", "_block", "_seq"))
    numbered = batching.sequence_numbers(ordered, [], "_order", ordinal_col="_n")
    return numbered.select((F.col("_n") + 1).alias("line_no"), "line")

"""Named input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIL_CORPUS = "mail_corpus"
MAIL_STREAM = "mail_stream"
SENTIMENT_POSTS = "sentiment_posts"
POST_LINES = "post_lines"
IMAGE_VECTORS = "image_vectors"
IMAGE_TENSORS = "image_tensors"
RUNS = "runs"
RUN_PREDICTIONS = "run_predictions"
BATCH_LOG = "batch_log"
CLUSTER_POINTS = "cluster_points"

# Declared schema of the socket-line tables (mail_stream, post_lines); streams never infer.
STREAM_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RUN_PREDICTION_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
])


#: Files of a table that one micro-batch reads, so that a long backlog is committed in steps.
FILES_PER_TRIGGER = 200


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read one named table of a folder as a file stream with a declared schema.

    ``root`` may hold one ``<name>.parquet`` file or a ``<name>.parquet`` folder
    of part files that grows over time; either way only that table is read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}[.]parquet")  # a pattern may match a file or a folder


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file of a folder as a file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _as_stream_lines(raw: DataFrame, source: str) -> DataFrame:
    """Wrap raw text lines as socket-line rows.

    Raw lines carry no producer batch number, so a line's batch key is a
    64-bit hash of its content: a resent identical line is recognised as a
    replay.  ``received_at`` is the processing time of the micro-batch.
    """
    from pyspark.sql import functions as F

    stamped = raw.select(F.col("value"), F.current_timestamp().alias("received_at"))
    return stamped.select(
        F.xxhash64("value", "received_at").alias("line_id"), F.lit(source).alias("source"),
        F.xxhash64("value").alias("batch_seq"), "received_at", "value")


def text_line_stream(spark: SparkSession, folder: str, source: str = "train",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New newline-delimited files of a folder as a stream of envelope lines (one line per batch)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_stream_lines(reader.load(folder), source)


def socket_line_stream(spark: SparkSession, host: str, port: int, source: str = "train") -> DataFrame:
    """Envelope lines read from a TCP socket (for local experiments; not fault tolerant)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return _as_stream_lines(raw, source)

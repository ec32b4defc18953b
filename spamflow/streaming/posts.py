"""Streaming jobs over the post line-envelope stream; a batch is named by ``batch_seq``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.sources import envelopes
from spamflow.streaming.ledger import commit, new_batches, read_committed, run_available

POST_KEY = ["batch_seq"]
# One trailing line terminator (CRLF or LF) at the very end of a line.
TRAILING_TERMINATOR = r"(\r\n|\n)\z"


@contextmanager
def _new_line_batches(spark: SparkSession, lines: DataFrame, state: str, epoch_id: int) -> Iterator[DataFrame]:
    firsts = new_batches(spark, lines.select("line_id", "batch_seq", "received_at", "value"),
                         f"{state}/ledger", POST_KEY, epoch_id)
    parsed = envelopes.parse_line_envelopes(firsts, ["line_id", "batch_seq", "received_at"])
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    commit(parsed.where(F.col("_lines").isNull()).select("line_id", "batch_seq", "value"),
           f"{state}/quarantine", epoch_id)
    commit(parsed.select("batch_seq", "line_id", "received_at", F.col("_lines").isNull().alias("malformed")),
           f"{state}/ledger", epoch_id)
    try:
        yield parsed.where(F.col("_lines").isNotNull())
    finally:
        parsed.unpersist()


def decode_posts(stream: DataFrame, state: str, **trigger) -> None:
    """Write one row per text line of each new batch to ``lines``; malformed lines go to quarantine."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with _new_line_batches(spark, batch, state, epoch_id) as parsed:
            rows = parsed.select("batch_seq", F.posexplode("_lines").alias("position", "line"))
            commit(rows.withColumn("position", F.col("position").cast("int")), f"{state}/lines", epoch_id)

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def decoded_lines(spark: SparkSession, state: str) -> DataFrame:
    rows = read_committed(spark, f"{state}/lines", "batch_seq long, position int, line string")
    return rows.select("batch_seq", "position", "line")


def profile_lines(stream: DataFrame, state: str, **trigger) -> None:
    """Append per-batch line counts, empty-line counts and character counts to a batch log."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        with _new_line_batches(spark, batch, state, epoch_id) as parsed:
            arr = F.col("_lines")
            empty = F.filter(arr, lambda x: F.regexp_replace(x, TRAILING_TERMINATOR, "") == "")
            chars = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.length(x))
            log = parsed.select("batch_seq", F.size(arr).cast("long").alias("n_lines"),
                                F.size(empty).cast("long").alias("n_empty"), chars.alias("n_chars"))
            commit(log, f"{state}/batch_log", epoch_id)

    run_available(stream, process, f"{state}/checkpoint", **trigger)


def line_profiles(spark: SparkSession, state: str) -> DataFrame:
    rows = read_committed(spark, f"{state}/batch_log", "batch_seq long, n_lines long, n_empty long, n_chars long")
    return rows.select("batch_seq", "n_lines", "n_empty", "n_chars")

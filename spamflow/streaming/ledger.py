"""Epoch-scoped commits, replay skipping and stream driving shared by the streaming jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.session import path_exists

EPOCH = "epoch_id"


def commit(df: DataFrame, table: str, epoch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write ``df`` as epoch ``epoch_id`` of ``table``, replacing what that epoch wrote before."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{table}/{EPOCH}={epoch_id}")


def read_committed(spark: SparkSession, table: str, schema: str | None = None,
                   before_epoch: int | None = None) -> DataFrame | None:
    """All committed epochs of ``table`` (optionally only those before ``before_epoch``), or None."""
    if not path_exists(spark, table):
        if schema is None:
            return None
        return spark.createDataFrame([], f"{schema}, {EPOCH} long")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {EPOCH} long")
    df = reader.option("basePath", table).parquet(table)
    if before_epoch is not None:
        df = df.where(F.col(EPOCH) < before_epoch)
    return df


def first_arrivals(lines: DataFrame, key_cols: list[str]) -> DataFrame:
    """The first arrival of each batch key: earliest ``received_at``, then lowest ``line_id``.

    One aggregation keyed by the batch key (each key has only its few copies).
    """
    others = [c for c in lines.columns if c not in key_cols and c not in ("received_at", "line_id")]
    first = F.min(F.struct("received_at", "line_id", *others)).alias("_f")
    return lines.groupBy(*key_cols).agg(first).select(
        *key_cols, "_f.received_at", "_f.line_id", *[F.col(f"_f.{c}").alias(c) for c in others])


# Every this many epochs the ledger's keys are folded into one snapshot table, so a micro-batch reads
# one snapshot plus fewer than this many epoch folders instead of the whole history.
SNAPSHOT_EVERY = 100


#: What orders the copies of a batch; the earliest one counts.
ARRIVAL = ["received_at", "line_id"]


def _epoch_keys(spark: SparkSession, ledger: str, key_cols: list[str], first: int, stop: int) -> DataFrame | None:
    paths = [f"{ledger}/{EPOCH}={e}" for e in range(first, stop) if path_exists(spark, f"{ledger}/{EPOCH}={e}")]
    if not paths:
        return None
    return spark.read.option("basePath", ledger).parquet(*paths).select(*key_cols)


def _snapshot(spark: SparkSession, ledger: str, key_cols: list[str], upto: int) -> DataFrame | None:
    """Rows of ``key_cols`` committed by epochs below ``upto`` (a multiple of SNAPSHOT_EVERY), written once and reused."""
    if upto <= 0:
        return None
    path = f"{ledger}_snapshot/{'-'.join(key_cols)}/upto={upto}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        parts = [p for p in (_snapshot(spark, ledger, key_cols, upto - SNAPSHOT_EVERY),
                             _epoch_keys(spark, ledger, key_cols, upto - SNAPSHOT_EVERY, upto)) if p is not None]
        if not parts:
            return None
        keys = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        keys.distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def seen_keys(spark: SparkSession, ledger: str, key_cols: list[str], epoch_id: int) -> DataFrame | None:
    """Batch keys committed by epochs before ``epoch_id``: the latest snapshot plus the epochs after it."""
    if not path_exists(spark, ledger):
        return None
    upto = (epoch_id // SNAPSHOT_EVERY) * SNAPSHOT_EVERY
    parts = [p for p in (_snapshot(spark, ledger, key_cols, upto), _epoch_keys(spark, ledger, key_cols, upto, epoch_id))
             if p is not None]
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def new_batches(spark: SparkSession, lines: DataFrame, ledger: str, key_cols: list[str], epoch_id: int) -> DataFrame:
    """First arrivals of this micro-batch whose key no earlier epoch has committed."""
    firsts = first_arrivals(lines, key_cols)
    seen = seen_keys(spark, ledger, key_cols, epoch_id)
    if seen is None:
        return firsts
    return firsts.join(seen.distinct(), key_cols, "left_anti")


def new_or_earlier_batches(spark: SparkSession, lines: DataFrame, ledger: str, key_cols: list[str], epoch_id: int) -> DataFrame:
    """As :func:`new_batches`, but also batches of which an earlier copy arrives only now.

    Both copies are then committed, and :func:`first_copies` reads the earlier one, so the result does not depend on how
    a stream is cut into micro-batches.
    """
    firsts = first_arrivals(lines, key_cols)
    seen = seen_keys(spark, ledger, [*key_cols, *ARRIVAL], epoch_id)
    if seen is None:
        return firsts
    known = seen.groupBy(*key_cols).agg(F.min(F.struct(*ARRIVAL)).alias("_known"))
    return firsts.join(known, key_cols, "left").where(F.col("_known").isNull() | (F.struct(*ARRIVAL) < F.col("_known"))).drop("_known")


def first_copies(rows: DataFrame, ledger: DataFrame, key_cols: list[str]) -> DataFrame:
    """Those committed ``rows`` that stem from the earliest copy of their batch; both tables have ``epoch_id``."""
    counted = ledger.groupBy(*key_cols).agg(F.min_by(EPOCH, F.struct(*ARRIVAL)).alias(EPOCH))
    return rows.join(counted, [*key_cols, EPOCH], "left_semi")


def run_available(stream: DataFrame, process, checkpoint: str, idle_timeout_s: float | None = None,
                  processing_time: str | None = None) -> None:
    """Run ``process(batch_df, epoch_id)`` over the stream.

    By default processes everything available and stops.  With
    ``processing_time`` the query runs on that trigger and, when
    ``idle_timeout_s`` is set, is stopped from this thread after that many
    seconds without new input.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return
    query = writer.trigger(processingTime=processing_time).start()
    last_input = time.monotonic()
    seen_batches = -1
    while query.isActive:
        time.sleep(0.5)
        progress = query.lastProgress
        if progress and progress.get("batchId", -1) != seen_batches:
            seen_batches = progress.get("batchId", -1)
            if progress.get("numInputRows", 0) > 0:
                last_input = time.monotonic()
        if idle_timeout_s is not None and time.monotonic() - last_input > idle_timeout_s:
            query.stop()
    query.awaitTermination()

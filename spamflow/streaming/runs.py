"""Running confusion counts over a stream of scored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamflow.functions import metrics
from spamflow.streaming.ledger import commit, read_committed, run_available


def running_confusion(stream: DataFrame, state: str, **trigger) -> None:
    """Count each (run, message) prediction once, however often and in whichever micro-batch it arrives.

    Copies are dropped by the streaming deduplication operator, whose keyed
    state lives in the query's checkpoint; each epoch commits its per-batch
    confusion cells.
    """
    deduped = stream.dropDuplicates(["run_id", "msg_id"])

    def process(batch: DataFrame, epoch_id: int) -> None:
        cells = batch.where(F.col("label").isNotNull()).groupBy("run_id", "batch_seq").agg(
            *metrics.confusion_cells("label", "prediction"))
        commit(cells, f"{state}/cells", epoch_id)

    run_available(deduped, process, f"{state}/checkpoint", **trigger)


def cumulative_confusion(spark: SparkSession, state: str) -> DataFrame:
    """One row per (run, batch): cells summed over the run's batches up to and including this one.

    The window runs over per-batch totals (one row per batch), not over predictions.
    """
    cells = read_committed(spark, f"{state}/cells", "run_id long, batch_seq long, tp long, fn long, fp long, tn long")
    per_batch = cells.groupBy("run_id", "batch_seq").agg(*[F.sum(c).alias(c) for c in ("tp", "fn", "fp", "tn")])
    upto = Window.partitionBy("run_id").orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select("run_id", "batch_seq",
                            *[F.sum(c).over(upto).cast("long").alias(c) for c in ("tp", "fn", "fp", "tn")])

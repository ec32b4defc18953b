"""Ordinals and fixed-size batches over ordered rows, without a single-task window.

``row_number`` over a window partitioned only by a group key would put a whole
group (one split can hold most of a table) into one task.  Here rows are range
partitioned on ``(group, order)``, numbered inside each range partition, and
shifted by the row counts of the earlier partitions of the same group.  The
per-partition count table has at most ``partitions + groups`` rows; it is
counted, and broadcast when it is small, so the rows are shuffled only once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamflow.operators.features import maybe_broadcast


def sequence_numbers(df: DataFrame, group_cols: list[str], order_col: str,
                     ordinal_col: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add ``ordinal``: the 0-based rank of each row by ``order_col`` within its group.

    ``order_col`` must be unique within a group (ties would be numbered in an
    arbitrary but fixed order).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, order_col]
    ranged = (df.repartitionByRange(n, *[F.col(k) for k in keys])
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .persist(StorageLevel.MEMORY_AND_DISK))
    blocks = ranged.groupBy("_pid", *group_cols).agg(F.min("_pos").alias("_first"),
                                                      F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    blocks = blocks.select("_pid", *group_cols, "_offset", "_first").persist(StorageLevel.MEMORY_AND_DISK)
    return (ranged.join(maybe_broadcast(blocks, blocks.count()), ["_pid", *group_cols])
                  .withColumn(ordinal_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
                  .drop("_pid", "_pos", "_offset", "_first"))


def assign_batches(df: DataFrame, group_cols: list[str], order_col: str, batch_size: int,
                   min_tail: int = 1) -> DataFrame:
    """Cut each group's rows, in ``order_col`` order, into batches of ``batch_size``.

    Adds ``batch_id`` (from 0) and ``position`` (0-based within the batch).  The
    last batch of a group keeps its tail; with ``min_tail`` above 1 a tail
    shorter than that is dropped, as a producer that only sends full-enough
    batches would.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    numbered = sequence_numbers(df, group_cols, order_col)
    out = (numbered.withColumn("batch_id", F.floor(F.col("ordinal") / batch_size).cast("long"))
                   .withColumn("position", F.pmod(F.col("ordinal"), F.lit(batch_size)).cast("int")))
    if min_tail > 1:
        sizes = out.groupBy(*group_cols, "batch_id").agg(F.count(F.lit(1)).alias("_size"))
        out = out.join(sizes.where(F.col("_size") >= min_tail).select(*group_cols, "batch_id"),
                       [*group_cols, "batch_id"], "left_semi")
    return out.drop("ordinal")

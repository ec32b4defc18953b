"""Intermediate tables in the shared folder, so that lost executors never cost a stage its input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamflow.session import ensure_workers_can_import, fresh_dir


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below the shared checkpoint folder and read it back.

    The table it returns has no lineage, and its rows stay the same however often they are read.
    """
    spark = df.sparkSession
    ensure_workers_can_import(spark)
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: A key is common when it has more than one in so many rows, so there are never more common ones than this.
COMMON = 1000


def join_any_share(rows: DataFrame, table: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """Join every row to the one row of ``table`` with its key, where one key may have a large share of the rows.

    ``table`` is stored and has each key of ``rows`` once, with the number of its rows in ``copies``, which is
    left out of the result.  Common keys are few and broadcast, so their rows stay where they are; the rest is
    shuffled by key.  Null keys have no match.
    """
    often = F.col(copies) > rows.count() / COMMON
    common = F.broadcast(table.where(often).drop(copies))
    rare = rows.join(common.select(key), key, "left_anti").join(table.where(~often).drop(copies), key)
    return rows.join(common, key).unionByName(rare)


def stored_row() -> Column:
    """What tells a row of a stored Parquet table from all others: its file and its place there.

    Unlike numbers given while reading, it stays the same however the files are split among tasks.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))


def parts_for(units: int | None, per_part: int) -> int:
    """How many groups of about ``per_part`` units hold ``units`` of them."""
    return max(1, -(-int(units or 0) // per_part))

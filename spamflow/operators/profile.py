"""Batch profiles: class counts and shares, body length statistics, sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamflow.functions import metrics, text


def length_profile(rows: DataFrame, group_cols: list[str], label_col: str = "label_text",
                   length_col: str = "length") -> DataFrame:
    """Per group and non-NULL label text: n, mean and sample variance of length.

    Every distinct label text is its own group (case and blanks count).  One
    aggregation computes all three statistics with map-side partial sums.
    """
    return (rows.where(F.col(label_col).isNotNull())
                .groupBy(*group_cols, label_col)
                .agg(F.count(F.lit(1)).alias("n"), F.avg(length_col).alias("mean_length"),
                     F.var_samp(length_col).alias("var_length")))


def with_label_share(profile: DataFrame, group_cols: list[str], label_col: str = "label_text") -> DataFrame:
    """Add ``share``: n over the group's count of exactly 'ham' or 'spam' records, for those two labels."""
    exact = F.col(label_col).isin(text.HAM, text.SPAM)
    totals = profile.where(exact).groupBy(*group_cols).agg(F.sum("n").alias("_labelled"))
    joined = profile.join(totals, group_cols, "left")
    return joined.withColumn("share", F.when(exact, metrics.ratio("n", "_labelled"))).drop("_labelled")


def unit_hash(seed: int, key: Column | str) -> Column:
    """A uniform number in [0, 1) from the first 32 bits of md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def bernoulli_sample(df: DataFrame, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by seed and key only.

    The decision does not depend on partitioning or row order, and a larger
    fraction with the same seed keeps a superset.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction >= 1.0:
        return df
    return df.where(unit_hash(seed, key_col) < F.lit(fraction))

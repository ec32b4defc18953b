"""Sparse vectors without a vector type.

A vector is either spread over ``(id, index, value)`` rows, which ``groupBy`` sums and joins aggregate, or kept in one row
as the arrays ``indices`` and ``values``, which need no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_entries(df: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    """Explode an MLlib vector column into ``keep + [index, value]`` rows of its non-zeros.

    The vector's own arrays are read in place.  Dense vectors are handled too.
    """
    unpacked = df.select(*keep, F.unwrap_udt(vector_col).alias("_v"))
    dense = F.col("_v.type") == 1
    indices = F.when(dense, F.sequence(F.lit(0), F.col("_v.size") - 1)).otherwise(F.col("_v.indices"))
    entries = F.arrays_zip(indices.alias("index"), F.col("_v.values").alias("value"))
    return (unpacked.select(*keep, F.explode(entries).alias("_e"))
            .select(*keep, F.col("_e.index").alias("index"), F.col("_e.value").alias("value"))
            .where(F.col("value") != 0.0))


def number_list(numbers: Iterable[float]) -> Column:
    """Numbers of a fixed count, such as one for each bucket, as a single array literal."""
    return F.from_json(F.lit(json.dumps([float(n) for n in numbers])), "array<double>")


def dot_product(weights: Iterable[float], start: Column | float = 0.0) -> Column:
    """``start`` plus the product of ``weights`` and a row's ``indices, values``, added in the order of the arrays."""
    weight = number_list(weights)
    terms = F.zip_with("indices", "values", lambda i, v: v * F.get(weight, i))
    return F.aggregate(terms, F.lit(start), lambda total, term: total + term)


def hashed_counts(df: DataFrame, id_cols: list[str], tokens_col: str, num_features: int) -> DataFrame:
    """Term counts of each row's tokens in ``num_features`` buckets.

    Buckets are MLlib's ``HashingTF`` ones: 32-bit MurmurHash3 (x86, seed 42) of
    the token's UTF-8 bytes, non-negative modulo ``num_features``.  Returns
    ``id_cols + [bucket, count]`` with one row per non-empty bucket.
    """
    tf = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features)
    hashed = tf.transform(df.select(*id_cols, tokens_col))
    return (vector_entries(hashed, "_tf", id_cols)
            .withColumnRenamed("index", "bucket").withColumnRenamed("value", "count"))

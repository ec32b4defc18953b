"""Dimensionality reduction: centred PCA per group, and a frozen uncentred truncated SVD basis.

PCA needs only ``dim x dim`` second moments per group, gathered in two
aggregation passes (means, then centred moments) so outliers do not cost
precision.  The truncated SVD of a wide sparse matrix is MLlib's: each pass
multiplies the rows with one vector, and only ``d x k`` numbers reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.session import ensure_workers_can_import


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest magnitude is positive (lowest index on ties)."""
    out = vectors.copy()
    for i in range(out.shape[1]):
        j = int(np.argmax(np.abs(out[:, i])))
        if out[j, i] < 0:
            out[:, i] = -out[:, i]
    return out


# --------------------------------------------------------------------------- per-group PCA
def group_pca(points: DataFrame, group_cols: list[str], dim: int, components: int = 3,
              coords: str = "coords") -> DataFrame:
    """``group_cols + [mean, components]``: top principal axes of each group's centred coordinates."""
    spark = points.sparkSession
    means = points.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                            *[F.avg(F.col(coords)[i]).alias(f"_m{i}") for i in range(dim)])
    means = means.select(*group_cols, "_n", F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("mean"))
    centred = points.join(F.broadcast(means.select(*group_cols, "mean")), group_cols).select(
        *group_cols, F.zip_with(F.col(coords), F.col("mean"), lambda a, b: a - b).alias("_c"))
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    moments = centred.groupBy(*group_cols).agg(
        *[F.sum(F.col("_c")[i] * F.col("_c")[j]).alias(f"_p{i}_{j}") for i, j in pairs])
    rows = moments.join(means, group_cols).collect()
    out = []
    for r in rows:
        n = r["_n"]
        cov = np.zeros((dim, dim))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = (r[f"_p{i}_{j}"] or 0.0) / max(n, 1)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1][:components]
        comps = sign_fixed(vecs[:, order])
        out.append((*[r[c] for c in group_cols], [float(x) for x in r["mean"]],
                    [[float(x) for x in comps[:, k]] for k in range(comps.shape[1])]))
    fields = [points.schema[c] for c in group_cols] + [
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType())))]
    return spark.createDataFrame(out, T.StructType(fields))


def project_centred(points: DataFrame, pca: DataFrame, group_cols: list[str], coords: str = "coords") -> DataFrame:
    """Add ``pc``: the centred coordinates projected on each group's components, in order."""
    joined = points.join(F.broadcast(pca), group_cols)
    centred = F.zip_with(F.col(coords), F.col("mean"), lambda a, b: a - b)
    pc = F.transform("components", lambda comp: F.aggregate(
        F.zip_with(centred, comp, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))
    return joined.withColumn("pc", pc).drop("mean", "components")


# --------------------------------------------------------------------------- truncated SVD of sparse rows
def _sparse_vectors(rows: DataFrame, width: int) -> DataFrame:
    """Rows ``(indices, values)`` as one column of sparse vectors."""

    @F.udf(VectorUDT())
    def vector(indices, values):
        return Vectors.sparse(width, indices, values)

    return rows.select(vector("indices", "values").alias("vector"))


def truncated_svd(rows: DataFrame, width: int, k: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Top-``k`` right singular vectors (``width x k``, sign-fixed) and singular values of X.

    Directions beyond the rank of X are zero.  MLlib raises an error when its iteration does not converge.
    """
    vectors = _sparse_vectors(rows, width).persist()
    basis, values = np.zeros((width, k)), np.zeros(k)
    if not vectors.isEmpty():
        svd = RowMatrix(vectors, numCols=width).computeSVD(min(k, width))
        found = svd.s.toArray()
        basis[:, :len(found)] = sign_fixed(svd.V.toArray())
        values[:len(found)] = found
    vectors.unpersist()
    return basis, values


def _project_partition(basis: np.ndarray, keep: list[str]):
    def run(batches):
        for pdf in batches:
            coords = [(np.asarray(v, dtype=float) @ basis[np.asarray(i, dtype=np.int64)]).tolist()
                      if len(i) else [0.0] * basis.shape[1] for i, v in zip(pdf["indices"], pdf["values"])]
            out = pdf[keep].copy()
            out["coords"] = coords
            yield out

    return run


def project_rows(rows: DataFrame, basis: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep + [coords]`` with ``coords = x . V`` for sparse rows ``(indices, values)``."""
    ensure_workers_can_import(rows.sparkSession)
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField("coords", T.ArrayType(T.DoubleType()))])
    return rows.select(*keep, "indices", "values").mapInPandas(_project_partition(basis, keep), schema)

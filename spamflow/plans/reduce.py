"""Reduced coordinates: the frozen ten-dimensional SVD basis of the training features, and per-run PCA."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.operators import reduce
from spamflow.operators.features import IdfModel
from spamflow.plans.clusters import DIM
from spamflow.plans.spam_filter import labelled_mail
from spamflow.sources.tables import CLUSTER_POINTS, read_table

SVD_RANK = 10


def pca_projection(spark: SparkSession, root: str, components: int = 3) -> DataFrame:
    """Each clustering test run's points on its three centred principal components, with cluster and label."""
    pts = read_table(spark, root, CLUSTER_POINTS).select("run_id", "point_id", "coords", "cluster", "label")
    pca = reduce.group_pca(pts, ["run_id"], DIM, components)
    return reduce.project_centred(pts, pca, ["run_id"]).select("run_id", "point_id", "pc", "cluster", "label")


class TextBasis:
    """Labelled messages as sparse TF-IDF rows and the SVD basis of their train split."""

    def __init__(self, messages: DataFrame, rank: int = SVD_RANK):
        self.idf = IdfModel.fit(messages.where(F.col("split") == "train"))
        rows = self.idf.weigh_rows(messages).select("msg_id", "split", "indices", "values")
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.rows.where(F.col("split") == "train")
        self.width = self.idf.num_features
        self.basis, self.singular_values = reduce.truncated_svd(self.train, self.width, rank)


def svd_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled message projected on the ten leading uncentred singular directions of the train features."""
    tb = TextBasis(labelled_mail(spark, root))
    return reduce.project_rows(tb.rows, tb.basis, ["msg_id"])


def explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share of the train features' total population variance kept by the ten-dimensional projection."""
    tb = TextBasis(labelled_mail(spark, root))
    n = tb.train.count()
    coords = reduce.project_rows(tb.train, tb.basis, ["msg_id"])
    k = tb.basis.shape[1]
    proj = coords.agg(*[F.sum(F.col("coords")[i]).alias(f"s{i}") for i in range(k)],
                      *[F.sum(F.col("coords")[i] * F.col("coords")[i]).alias(f"q{i}") for i in range(k)]).first()
    kept = sum(proj[f"q{i}"] / n - (proj[f"s{i}"] / n) ** 2 for i in range(k))
    entries = tb.train.select(F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        F.col("e.indices").alias("index"), F.col("e.values").alias("value"))
    col_sums = entries.groupBy("index").agg(F.sum("value").alias("s"))
    total_sq = entries.agg(F.sum(F.col("value") * F.col("value"))).first()[0] or 0.0
    mean_sq = col_sums.agg(F.sum((F.col("s") / n) * (F.col("s") / n))).first()[0] or 0.0
    total = total_sq / n - mean_sq
    ratio = float(kept / total) if total > 0 else None
    return spark.createDataFrame([(int(n), ratio)], "n_rows long, explained_ratio double")


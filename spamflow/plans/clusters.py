"""Clustering jobs over the reduced points of clustering test runs.

Points are ten-dimensional ``coords`` per ``(run_id, point_id)``; the fixed
two-centroid queries use c0 = (-1, ..., -1) and c1 = (+1, ..., +1).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.operators import kmeans
from spamflow.sources.tables import CLUSTER_POINTS, read_table

DIM = 10
START_CENTROIDS = np.array([[-1.0] * DIM, [1.0] * DIM])
INIT_SEED = 7


def _points(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, CLUSTER_POINTS).select(*cols)


_DISTANCES = """
WITH d AS (SELECT run_id, point_id, batch_seq, coords,
                  list_sum(list_transform(coords, lambda x: (x + 1.0) * (x + 1.0))) AS d0,
                  list_sum(list_transform(coords, lambda x: (x - 1.0) * (x - 1.0))) AS d1
           FROM cluster_points)
"""

KMEANS_ASSIGN_SQL = _DISTANCES + """
SELECT run_id, point_id, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster, least(d0, d1) AS distance FROM d
"""


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Nearest of the two fixed centroids for every point, with its squared distance."""
    pts = _points(spark, root, "run_id", "point_id", "coords")
    return kmeans.assign(pts, START_CENTROIDS).select("run_id", "point_id", "cluster", "distance")


KMEANS_INERTIA_SQL = _DISTANCES + """
SELECT run_id, count(*)::BIGINT AS n, sum(least(d0, d1)) AS inertia FROM d GROUP BY run_id
"""


def kmeans_inertia(spark: SparkSession, root: str) -> DataFrame:
    """Per run: points and summed squared distance to the nearer fixed centroid."""
    pts = _points(spark, root, "run_id", "coords")
    return kmeans.inertia_fixed(pts, ["run_id"], START_CENTROIDS)


KMEANS_UPDATE_SQL = _DISTANCES + """
, a AS (SELECT run_id, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster, coords FROM d),
  s AS (SELECT run_id, cluster, count(*)::BIGINT AS n,
               [avg(coords[1]), avg(coords[2]), avg(coords[3]), avg(coords[4]), avg(coords[5]),
                avg(coords[6]), avg(coords[7]), avg(coords[8]), avg(coords[9]), avg(coords[10])] AS centroid
        FROM a GROUP BY run_id, cluster),
  slots AS (SELECT DISTINCT run_id, c.cluster FROM cluster_points, (VALUES (0), (1)) AS c(cluster))
SELECT slots.run_id, slots.cluster::INTEGER AS cluster, coalesce(s.n, 0)::BIGINT AS n,
       coalesce(s.centroid, CASE WHEN slots.cluster = 0 THEN list_transform(range(10), lambda i: -1.0)
                                 ELSE list_transform(range(10), lambda i: 1.0) END) AS centroid
FROM slots LEFT JOIN s ON slots.run_id = s.run_id AND slots.cluster = s.cluster
"""


def kmeans_update(spark: SparkSession, root: str) -> DataFrame:
    """One Lloyd update of the two fixed centroids per run; an empty cluster stays put."""
    pts = _points(spark, root, "run_id", "coords")
    return kmeans.update_fixed(pts, ["run_id"], START_CENTROIDS)


def kmeans_init(spark: SparkSession, root: str, k: int = 2, seed: int = INIT_SEED) -> DataFrame:
    """k distinct starting points per run, chosen by a seeded hash."""
    pts = _points(spark, root, "run_id", "point_id", "coords")
    picks = kmeans.init_centroids(pts, ["run_id"], k, seed, "point_id")
    return picks.select("run_id", F.col("slot").cast("int"), "point_id", "centroid")


def kmeans_warm_fit(spark: SparkSession, root: str) -> DataFrame:
    """Custom k-means per run, batch by batch, warm-started from the previous batch's centroids."""
    pts = _points(spark, root, "run_id", "batch_seq", "coords")
    return kmeans.warm_kmeans(pts, ["run_id"], "batch_seq", START_CENTROIDS)


def minibatch_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Count-weighted running centroids per run, updated once per batch."""
    pts = _points(spark, root, "run_id", "batch_seq", "coords")
    return kmeans.minibatch_kmeans(pts, ["run_id"], "batch_seq", START_CENTROIDS)


def birch_clusters(spark: SparkSession, root: str) -> DataFrame:
    """BIRCH per run over its batches: a tree of subclusters, Ward into two clusters, every point labelled."""
    from spamflow.operators import birch

    pts = _points(spark, root, "run_id", "point_id", "batch_seq", "coords", "label")
    labelled, _ = birch.birch(pts, ["run_id"], "batch_seq")
    return labelled.select("run_id", "point_id", "batch_seq", "cluster", "label")

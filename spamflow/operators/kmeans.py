"""k-means building blocks over array columns of coordinates.

Assignment, update and inertia are single aggregations keyed by group (for
example a run) and cluster; only centroids (groups x k x dim numbers) ever
reach the driver.  The batch-by-batch learners run all batches of all groups in
one job, side by side by group.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(coords, centroid) -> Column:
    """Squared Euclidean distance between two array columns of equal length."""
    diffs = F.zip_with(_col(coords), _col(centroid), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def literal_centroids(centroids) -> Column:
    """An ``array<array<double>>`` literal from a small k x dim matrix."""
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in np.asarray(centroids, dtype=float)])


def nearest(coords, centroids) -> Column:
    """``struct(distance, cluster)`` of the nearest centroid; ties go to the lowest index."""
    dists = F.transform(_col(centroids), lambda c: squared_distance(coords, c))
    pairs = F.zip_with(dists, F.sequence(F.lit(0), F.size(_col(centroids)) - 1),
                       lambda d, i: F.struct(d.alias("distance"), i.alias("cluster")))
    return F.array_min(pairs)


def assign(points: DataFrame, centroids, coords: str = "coords") -> DataFrame:
    """Add ``cluster`` and ``distance`` for fixed centroids (a small matrix or an array column)."""
    cents = literal_centroids(centroids) if not isinstance(centroids, (Column, str)) else _col(centroids)
    best = nearest(coords, cents)
    return points.withColumn("_best", best).withColumn("cluster", F.col("_best.cluster").cast("int")) \
                 .withColumn("distance", F.col("_best.distance")).drop("_best")


def cluster_sums(assigned: DataFrame, group_cols: list[str], dim: int, coords: str = "coords") -> DataFrame:
    """Per group and cluster: ``n`` and ``sums`` (component-wise sum of coords), in one aggregation."""
    sums = [F.sum(F.col(coords)[i]).alias(f"_s{i}") for i in range(dim)]
    agg = assigned.groupBy(*group_cols, "cluster").agg(F.count(F.lit(1)).alias("n"), *sums)
    return agg.select(*group_cols, "cluster", "n", F.array(*[F.col(f"_s{i}") for i in range(dim)]).alias("sums"))


def update_fixed(points: DataFrame, group_cols: list[str], centroids, coords: str = "coords") -> DataFrame:
    """One Lloyd update from fixed starting centroids, per group.

    Returns one row per group and cluster index: ``n`` assigned points and the
    new centroid (their mean), or the starting centroid when ``n`` is 0.
    """
    start = np.asarray(centroids, dtype=float)
    k, dim = start.shape
    sums = cluster_sums(assign(points, start, coords), group_cols, dim, coords)
    groups = points.select(*group_cols).distinct()
    slots = groups.select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster"))
    joined = slots.join(sums, [*group_cols, "cluster"], "left")
    start_col = literal_centroids(start)
    mean = F.transform(F.col("sums"), lambda s: s / F.col("n"))
    return joined.select(*group_cols, F.col("cluster").cast("int"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                         F.when(F.col("n") > 0, mean).otherwise(F.element_at(start_col, F.col("cluster") + 1))
                         .alias("centroid"))


def inertia_fixed(points: DataFrame, group_cols: list[str], centroids, coords: str = "coords") -> DataFrame:
    """Per group: ``n`` points and the summed squared distance to the nearest centroid."""
    assigned = assign(points, centroids, coords)
    return assigned.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia"))


def init_centroids(points: DataFrame, group_cols: list[str], k: int, seed: int, id_col: str,
                   coords: str = "coords") -> DataFrame:
    """Pick ``k`` distinct rows per group as starting centroids, the same for a seed whatever the partitioning.

    Rows are ranked by ``md5(seed:row)`` over the row's key, id and
    coordinates; the k smallest are found in k aggregation passes, each taking
    the minimum above the previous pick, so no group is ever sorted in one
    task.  Raises when a group has fewer than ``k`` distinct rows.
    """
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in group_cols], F.col(id_col).cast("string"),
                      F.to_json(F.col(coords)))
    ranked = (points.select(*group_cols, id_col, coords).dropDuplicates([*group_cols, id_col, coords])
              .withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), key))))
    ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    too_small = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < k)
    bad = too_small.limit(5).collect()
    if bad:
        raise ValueError(f"fewer than k={k} rows in groups: {[tuple(r) for r in bad]}")
    picks = None
    for slot in range(k):
        rest = ranked if picks is None else ranked.join(
            picks.groupBy(*group_cols).agg(F.max("_h").alias("_last")), group_cols).where(
            F.col("_h") > F.col("_last")).drop("_last")
        best = rest.groupBy(*group_cols).agg(F.min(F.struct("_h", id_col, coords)).alias("_m")).select(
            *group_cols, F.lit(slot).alias("slot"), F.col("_m._h").alias("_h"),
            F.col(f"_m.{id_col}").alias(id_col), F.col(f"_m.{coords}").alias("centroid"))
        best = best.persist(StorageLevel.MEMORY_AND_DISK)
        best.count()
        picks = best if picks is None else picks.unionByName(best)
    return picks.drop("_h")


# --------------------------------------------------------------------------- batch-by-batch learners
def _batch_log(points: DataFrame, group_cols: list[str], batch_col: str, coords: str, start, entry: str) -> DataFrame:
    """One row per group and batch with the log ``entry`` of the model that ``start`` makes for a group."""
    from spamflow.operators.incremental import learn_in_order

    rows = points.select(*group_cols, batch_col, F.col(coords).alias("coords"))
    learned = learn_in_order(rows, group_cols, batch_col, [batch_col, "coords"], start, with_parts=False)
    return learned.select(*group_cols, batch_col, F.from_json("log", entry).alias("_log")).select(*group_cols, batch_col, "_log.*")


def warm_kmeans(points: DataFrame, group_cols: list[str], batch_col: str, start, coords: str = "coords") -> DataFrame:
    """Custom k-means run batch by batch, each batch warm-started from the previous result.

    Output per (group, batch): rounds, shift, inertia (to the result centroids) and centroids, as
    :class:`spamflow.operators.clusterers.WarmKMeans` defines them.
    """
    from spamflow.operators.clusterers import WarmKMeans

    return _batch_log(points, group_cols, batch_col, coords, lambda key: WarmKMeans(start),
                      "rounds int, shift double, inertia double, centroids array<array<double>>")


def minibatch_kmeans(points: DataFrame, group_cols: list[str], batch_col: str, start, coords: str = "coords") -> DataFrame:
    """Count-weighted running centroids updated once per batch (no reseeding).

    Each row goes to the nearest current centroid; a cluster with ``m`` rows
    summing to ``s`` moves to ``(n c + s) / (n + m)`` and its count becomes
    ``n + m``.  Output per (group, batch): counts and centroids after it.
    """
    from spamflow.operators.clusterers import RunningKMeans

    return _batch_log(points, group_cols, batch_col, coords, lambda key: RunningKMeans(start),
                      "counts array<long>, centroids array<array<double>>")

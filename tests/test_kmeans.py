import numpy as np
import pytest

from spamflow.operators import kmeans

START = [[0.0, 0.0], [10.0, 0.0]]
BATCHES = {1: [(0, 0), (0, 2), (10, 0), (10, 2)], 2: [(0, 0), (0, 2), (10, 0), (10, 2)], 3: [(0, 4), (0, 6)]}


def points(spark, batches):
    rows = [(1, b, i, [float(x), float(y)]) for b, pts in batches.items() for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "run_id long, batch_seq long, point_id long, coords array<double>")


def test_warm_fit_worked_example(spark):
    out = {r.batch_seq: r for r in kmeans.warm_kmeans(points(spark, BATCHES), ["run_id"], "batch_seq", START).collect()}
    assert np.allclose(out[1].centroids, [[0, 1], [10, 1]]) and out[1].shift == pytest.approx(2) and out[1].inertia == pytest.approx(4)
    assert out[2].shift == pytest.approx(0) and out[2].inertia == pytest.approx(4)
    assert np.allclose(out[3].centroids, [[0, 5], [10, 1]]) and out[3].shift == pytest.approx(4)
    assert out[3].inertia == pytest.approx(2)


def test_warm_fit_single_row_batch_changes_nothing(spark):
    out = kmeans.warm_kmeans(points(spark, {1: [(3, 3)]}), ["run_id"], "batch_seq", START).first()
    assert out.rounds == 0 and out.shift is None and np.allclose(out.centroids, START)


def test_minibatch_worked_example(spark):
    pts = points(spark, {1: BATCHES[1], 3: BATCHES[3]})
    out = {r.batch_seq: r for r in kmeans.minibatch_kmeans(pts, ["run_id"], "batch_seq", START).collect()}
    assert np.allclose(out[3].centroids, [[0, 3], [10, 1]]) and list(out[3].counts) == [4, 2]


def test_tie_goes_to_lower_index(spark):
    df = spark.createDataFrame([(1, [5.0, 1.0])], "id long, coords array<double>")
    assert kmeans.assign(df, [[0.0, 1.0], [10.0, 1.0]]).first().cluster == 0


def test_init_picks_distinct_rows_whatever_the_partitioning(spark):
    df = points(spark, BATCHES).drop("batch_seq").dropDuplicates(["point_id"])
    a = kmeans.init_centroids(df, ["run_id"], 2, 7, "point_id").collect()
    b = kmeans.init_centroids(df.repartition(5), ["run_id"], 2, 7, "point_id").collect()
    assert sorted((r.slot, r.point_id) for r in a) == sorted((r.slot, r.point_id) for r in b)
    assert len({r.point_id for r in a}) == 2
    with pytest.raises(ValueError):
        kmeans.init_centroids(df, ["run_id"], 10, 7, "point_id")


def test_birch_labels_every_point_and_separates_blobs(spark):
    from spamflow.operators import birch

    rng = np.random.default_rng(0)
    a = rng.normal(0, 0.3, (60, 2))
    b = rng.normal(8, 0.3, (60, 2))
    rows = [(1, i // 20, i, [float(x), float(y)]) for i, (x, y) in enumerate(np.vstack([a, b]))]
    df = spark.createDataFrame(rows, "run_id long, batch_seq long, point_id long, coords array<double>")
    labelled, subs = birch.birch(df, ["run_id"], "batch_seq")
    got = {r.point_id: r.cluster for r in labelled.collect()}
    assert len(got) == 120
    assert len({got[i] for i in range(60)}) == 1 and len({got[i] for i in range(60, 120)}) == 1
    assert got[0] != got[60]
    assert sum(r.n for r in subs.collect()) == pytest.approx(120)
    assert subs.count() < 60


def test_clustering_tree_keeps_all_points_and_its_shape():
    from spamflow.operators.birch import BRANCHING, ClusteringTree

    rng = np.random.default_rng(3)
    points = rng.normal(0, 20, (3000, 3))
    tree = ClusteringTree()
    for i, p in enumerate(points):
        tree.insert(1.0, p, float(p @ p))
        if i == 1500:
            again = ClusteringTree()
            again.restore(tree.parts())
        elif i > 1500:
            again.insert(1.0, p, float(p @ p))
    for counts, sums in (tree.subclusters(), tree.subclusters(10_000)):
        assert counts.sum() == 3000 and np.allclose(sums.sum(axis=0), points.sum(axis=0))
    assert len(tree.subclusters()[0]) <= 2000 < len(tree.subclusters(10_000)[0])
    assert tree.parts()["nodes"][:, 0].max() <= BRANCHING
    assert all(np.allclose(a, b) for a, b in zip(tree.parts().values(), again.parts().values())), "a saved tree grows on alike"


def test_ward_merges_nearest_groups():
    from spamflow.operators.birch import ward_labels

    labels = ward_labels(np.ones(4), np.array([[0.0], [0.1], [5.0], [5.2]]), 2)
    assert labels[0] == labels[1] and labels[2] == labels[3] and labels[0] != labels[2]

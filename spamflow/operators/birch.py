"""BIRCH clustering (Zhang et al. 1996): a tree of clustering features, grouped by Ward linkage.

A clustering feature (CF) summarises points by ``(n, linear sum, squared norm sum)``; two CFs merge by adding them.
A point follows the nearest centroids down the tree and joins the nearest CF of a leaf when the merged radius stays
within the threshold; otherwise it becomes a CF of its own, and a node with too many is split in two.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.operators.features import maybe_broadcast
from spamflow.operators.kmeans import nearest

THRESHOLD = 0.5
#: CFs of a node at most.
BRANCHING = 50
#: Subclusters that Ward linkage compares at most, as it needs all their distances.
MOST_SUBCLUSTERS = 2000


class _Node:
    """Up to ``BRANCHING`` CFs, each with a child node unless the node is a leaf."""

    def __init__(self, dim: int, leaf: bool) -> None:
        self.size, self.leaf, self.children = 0, leaf, []
        self.n, self.ls, self.ss = np.zeros(BRANCHING + 1), np.zeros((BRANCHING + 1, dim)), np.zeros(BRANCHING + 1)

    def put(self, at: int, n: float, ls: np.ndarray, ss: float) -> None:
        self.n[at], self.ls[at], self.ss[at] = n, ls, ss
        self.size = max(self.size, at + 1)

    def total(self) -> tuple[float, np.ndarray, float]:
        return self.n[:self.size].sum(), self.ls[:self.size].sum(axis=0), self.ss[:self.size].sum()

    def centroids(self) -> np.ndarray:
        return self.ls[:self.size] / self.n[:self.size, None]

    def split(self) -> _Node:
        """Keep the CFs nearer to one of the two farthest centroids and return a node with the others."""
        centroids = self.centroids()
        apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        one, two = np.unravel_index(apart.argmax(), apart.shape)
        moved = apart[two] < apart[one]
        moved[[one, two]] = False, True
        held = self.n[:self.size].copy(), self.ls[:self.size].copy(), self.ss[:self.size].copy(), self.children
        other = _Node(self.ls.shape[1], self.leaf)
        self.size, self.children = 0, []
        for i, moves in enumerate(moved):
            node = other if moves else self
            node.put(node.size, held[0][i], held[1][i], held[2][i])
            if not self.leaf:
                node.children.append(held[3][i])
        return other


class ClusteringTree:
    """A CF tree; it is as large as the data have subclusters."""

    def __init__(self, threshold: float = THRESHOLD) -> None:
        self.threshold, self.root = threshold, None

    def insert(self, n: float, ls: np.ndarray, ss: float) -> None:
        """Add a point or a whole CF."""
        self.root = self.root or _Node(len(ls), True)
        other = self._insert(self.root, n, ls, ss)
        if other:
            halves, self.root = (self.root, other), _Node(len(ls), False)
            for at, half in enumerate(halves):
                self.root.put(at, *half.total())
                self.root.children.append(half)

    def _insert(self, node: _Node, n: float, ls: np.ndarray, ss: float) -> _Node | None:
        at = int(((node.centroids() - ls / n) ** 2).sum(axis=1).argmin()) if node.size else 0
        merged = (node.n[at] + n, node.ls[at] + ls, node.ss[at] + ss)
        if not node.leaf:
            other = self._insert(node.children[at], n, ls, ss)
            if other is None:
                node.put(at, *merged)
                return None
            node.put(at, *node.children[at].total())
            node.put(node.size, *other.total())
            node.children.append(other)
        elif node.size and merged[2] / merged[0] - float(merged[1] @ merged[1]) / merged[0] ** 2 <= self.threshold ** 2 + 1e-12:
            node.put(at, *merged)
        else:
            node.put(node.size, n, ls, ss)
        return node.split() if node.size > BRANCHING else None

    def subclusters(self, most: int = MOST_SUBCLUSTERS) -> tuple[np.ndarray, np.ndarray]:
        """(counts, linear sums) of the CFs on the lowest level of the tree that has at most ``most`` of them."""
        level = [self.root] if self.root else []
        while level and not level[0].leaf:
            below = [child for node in level for child in node.children]
            if sum(node.size for node in below) > most:
                break
            level = below
        return (np.concatenate([node.n[:node.size] for node in level] or [np.zeros(0)]),
                np.concatenate([node.ls[:node.size] for node in level] or [np.zeros((0, 0))]))

    def parts(self) -> dict[str, np.ndarray]:
        """The tree as arrays: its nodes, each before its children."""
        nodes, open_ = [], [self.root] if self.root else []
        while open_:
            nodes.append(open_.pop())
            open_ += reversed(nodes[-1].children)
        rows = [np.column_stack([x.n[:x.size], x.ss[:x.size], x.ls[:x.size]]) for x in nodes]
        return {"nodes": np.array([(x.size, x.leaf) for x in nodes], float).reshape(-1, 2),
                "features": np.vstack(rows) if rows else np.zeros((0, 2))}

    def restore(self, parts: dict[str, np.ndarray]) -> None:
        sizes, features, at = iter(parts["nodes"]), parts["features"], 0

        def read() -> _Node:
            nonlocal at
            size, leaf = next(sizes)
            node = _Node(features.shape[1] - 2, bool(leaf))
            for n, ss, *ls in features[at:at + int(size)]:
                node.put(node.size, n, np.array(ls), ss)
            at += int(size)
            if not node.leaf:
                node.children = [read() for _ in range(node.size)]
            return node

        self.root = read() if len(parts["nodes"]) else None


def ward_labels(n: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Ward agglomeration of weighted centroids into ``k`` clusters (labels by first appearance)."""
    m = len(n)
    if m <= k:
        return np.arange(m)
    members = [[i] for i in range(m)]
    w = n.astype(float).copy()
    c = centroids.astype(float).copy()
    alive = np.ones(m, dtype=bool)
    d2 = ((c[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    cost = (w[:, None] * w[None, :]) / (w[:, None] + w[None, :]) * d2
    np.fill_diagonal(cost, np.inf)
    for _ in range(m - k):
        i, j = np.unravel_index(np.argmin(cost), cost.shape)
        i, j = min(i, j), max(i, j)
        c[i] = (w[i] * c[i] + w[j] * c[j]) / (w[i] + w[j])
        w[i] += w[j]
        members[i] += members[j]
        alive[j] = False
        cost[j, :] = np.inf
        cost[:, j] = np.inf
        dd = ((c[alive] - c[i]) ** 2).sum(-1)
        row = (w[alive] * w[i]) / (w[alive] + w[i]) * dd
        cost[i, alive] = row
        cost[alive, i] = row
        cost[i, i] = np.inf
    labels = np.zeros(m, dtype=int)
    roots = sorted((min(members[r]), r) for r in np.nonzero(alive)[0])
    for label, (_, r) in enumerate(roots):
        labels[members[r]] = label
    return labels


def birch(points: DataFrame, group_cols: list[str], batch_col: str, n_clusters: int = 2,
          coords: str = "coords") -> tuple[DataFrame, DataFrame]:
    """Returns ``(labelled points, subclusters)``; points of a batch are taken in the order of their coordinates.

    Each group has a tree of its own, to which its batches are added in order.  ``labelled points`` adds ``cluster``, that of
    the nearest subcluster; ``subclusters`` has per group the centroid, count ``n`` and cluster of at most
    ``MOST_SUBCLUSTERS``.
    """
    from spamflow.operators.clusterers import Birch
    from spamflow.operators.incremental import learn_in_order

    class Reported(Birch):
        """Logs nothing but its subclusters, as its final arrays."""

        def parts(self) -> dict[str, np.ndarray]:
            counts, centroids, labels = self.subclusters()
            return {json.dumps([i, int(label)]): np.append(n, centroid)
                    for i, (n, centroid, label) in enumerate(zip(counts, centroids, labels))}

    rows = points.select(*group_cols, batch_col, F.col(coords).alias("coords"))
    learned = learn_in_order(rows, group_cols, batch_col, [batch_col, "coords"], lambda key: Reported(n_clusters))
    name = F.from_json("part", T.ArrayType(T.IntegerType()))
    subclusters = learned.select(*group_cols, name[0].alias("subcluster"), F.get("values", F.lit(0)).alias("n"),
                                 F.slice("values", 2, F.size("values")).alias("centroid"), name[1].alias("cluster")).persist()
    table = subclusters.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("subcluster", "centroid", "cluster"))).alias("_subs"))
    joined = points.join(maybe_broadcast(table, subclusters.count()), group_cols)
    best = nearest(coords, F.transform("_subs", lambda s: s["centroid"]))
    labelled = joined.withColumn("_best", best).withColumn(
        "cluster", F.element_at("_subs", F.col("_best.cluster") + 1)["cluster"]).drop("_best", "_subs")
    return labelled, subclusters

"""Clusterers that learn from one batch of coordinates after another."""

from __future__ import annotations

import numpy as np
import pandas as pd

from spamflow.operators.birch import ClusteringTree, ward_labels

STOP_SHIFT, MAX_ROUNDS = 0.001, 10


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.array(rows["coords"].tolist(), dtype=float)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids."""
    return ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)


class _KMeans:
    """Centroids, given or drawn with a fixed seed once ``k`` different points have arrived; until then points wait."""

    def __init__(self, centroids: np.ndarray | None = None, k: int = 2, seed: int = 7) -> None:
        self.k = k if centroids is None else len(centroids)
        self.seed, self.waiting = seed, None
        self.centroids = np.zeros((0, 0)) if centroids is None else np.array(centroids, dtype=float)
        self.counts = np.zeros(self.k)

    def learn(self, rows: pd.DataFrame) -> dict | None:
        points = _matrix(rows)
        if not len(self.centroids):
            self.waiting = points if self.waiting is None else np.vstack([self.waiting, points])
            different = np.unique(self.waiting, axis=0)
            if len(different) < self.k:
                return None
            self.centroids = different[np.random.default_rng(self.seed).choice(len(different), self.k, replace=False)]
            points, self.waiting = self.waiting, None
        return self.update(points)

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        """The nearest centroid, the lower one on ties; 0 before there are any."""
        return distances(_matrix(rows), self.centroids).argmin(axis=1) if len(self.centroids) else np.zeros(len(rows), int)

    def parts(self) -> dict[str, np.ndarray]:
        waiting = {} if self.waiting is None else {"waiting": self.waiting}
        return {"centroids": self.centroids, "counts": self.counts, **waiting}

    def restore(self, parts: dict[str, np.ndarray]) -> None:
        self.centroids, self.counts, self.waiting = parts["centroids"], parts["counts"], parts.get("waiting")


class RunningKMeans(_KMeans):
    """Every point seen keeps its weight: a centroid is the mean of its start's successors and all its points."""

    def update(self, points: np.ndarray) -> dict:
        nearest = distances(points, self.centroids).argmin(axis=1)
        for c in range(self.k):
            own = points[nearest == c]
            if len(own):
                self.centroids[c] = (self.counts[c] * self.centroids[c] + own.sum(axis=0)) / (self.counts[c] + len(own))
                self.counts[c] += len(own)
        return {"counts": self.counts.astype(int).tolist(), "centroids": self.centroids.tolist()}


class WarmKMeans(_KMeans):
    """Up to ten rounds of k-means on each batch alone, started from the last batch's centroids.

    The shift is the L1 distance from the centroids at the start of the batch; rounds end when it is below 0.001.  A
    cluster without points keeps its centroid, and a batch of one point changes nothing.
    """

    def update(self, points: np.ndarray) -> dict:
        before, rounds, shift = self.centroids.copy(), 0, None
        while len(points) > 1 and rounds < MAX_ROUNDS and (shift is None or shift >= STOP_SHIFT):
            nearest = distances(points, self.centroids).argmin(axis=1)
            for c in np.unique(nearest):
                self.centroids[c] = points[nearest == c].mean(axis=0)
            rounds, shift = rounds + 1, float(np.abs(self.centroids - before).sum())
        return {"rounds": rounds, "shift": shift, "inertia": float(distances(points, self.centroids).min(axis=1).sum()),
                "centroids": self.centroids.tolist()}


class Birch:
    """A tree of clustering features whose subclusters are grouped into ``k`` clusters when they are needed."""

    def __init__(self, k: int = 2) -> None:
        self.k, self.tree, self.labels = k, ClusteringTree(), None

    def learn(self, rows: pd.DataFrame) -> None:
        self.labels = None
        for point in _matrix(rows):
            self.tree.insert(1.0, point, float(point @ point))

    def subclusters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(points, centroids, cluster) of the subclusters."""
        counts, sums = self.tree.subclusters()
        centroids = sums / counts[:, None] if len(counts) else sums
        return counts, centroids, ward_labels(counts, centroids, self.k)

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        """The cluster of the nearest subcluster."""
        if self.labels is None:
            self.labels = self.subclusters()
        _, centroids, labels = self.labels
        if not len(labels):
            return np.zeros(len(rows), int)
        points = _matrix(rows)
        return np.concatenate([labels[distances(points[at:at + 256], centroids).argmin(axis=1)] for at in range(0, len(points), 256)])

    def parts(self) -> dict[str, np.ndarray]:
        return self.tree.parts()

    def restore(self, parts: dict[str, np.ndarray]) -> None:
        self.labels = None
        self.tree.restore(parts)


CLUSTERERS = {"KMeans": RunningKMeans, "CustomKMeans": WarmKMeans, "Birch": Birch}

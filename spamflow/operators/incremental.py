"""Models that learn from one batch after another, and the Spark jobs that run them.

A model here is a small NumPy object.  ``learn`` takes the rows of one batch and may return a log entry,
``predict`` labels rows, and ``parts`` names the arrays from which ``restore`` makes the same model again.

The batches of one model depend on each other, so they pass through one task in their order, streamed from a sorted
shuffle; a task holds the model and one batch.  Different models, or the runs of a table, learn side by side in a
single Spark job.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamflow.operators import mlp, sgd
from spamflow.session import ensure_workers_can_import

#: Numbers of an array that are stored in one row.
BLOCK = 4096
PART_COLUMNS = "part string, shape array<int>, block int, values array<double>"
#: What learning returns: log entries have ``log`` and no ``part``, the final model the reverse.
LEARNED_COLUMNS = f"log string, {PART_COLUMNS}"

CLASSIFIERS = {
    "SVM": sgd.LinearConfig(loss="hinge", alpha=1e-4, eta0=0.5),
    "LR": sgd.LinearConfig(loss="log", alpha=1e-4, t0=1000.0),
    "PA": sgd.LinearConfig(loss="pa", c=0.5, pa_loss="hinge"),
    "MLP": mlp.MlpConfig(),
}


def _sparse(rows: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return ([np.asarray(i, dtype=np.int64) for i in rows["indices"]], [np.asarray(v, dtype=float) for v in rows["values"]])


class LinearClassifier:
    """SVM, logistic regression or passive-aggressive by the rules of :mod:`spamflow.operators.sgd`."""

    def __init__(self, cfg: sgd.LinearConfig, width: int) -> None:
        self.cfg = cfg
        self.state = {"v": np.zeros(width), "scale": 1.0, "b": 0.0, "t": 0.0}

    def learn(self, rows: pd.DataFrame) -> None:
        for idx, val, label in zip(*_sparse(rows), rows["label"]):
            sgd._step(self.cfg, self.state, idx, val, 1.0 if label == 1 else -1.0)

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        weights = self.state["v"] * self.state["scale"]
        return np.array([float(weights[i] @ v) + self.state["b"] > 0 for i, v in zip(*_sparse(rows))], dtype=int)

    def parts(self) -> dict[str, np.ndarray]:
        return {"weights": self.state["v"] * self.state["scale"], "bias_and_seen": np.array([self.state["b"], self.state["t"]])}

    def restore(self, parts: dict[str, np.ndarray]) -> None:
        bias, seen = parts["bias_and_seen"]
        self.state = {"v": parts["weights"], "scale": 1.0, "b": float(bias), "t": float(seen)}


class NetworkClassifier:
    """The one-hidden-layer network of :mod:`spamflow.operators.mlp`; a batch is one optimiser step."""

    def __init__(self, cfg: mlp.MlpConfig, width: int) -> None:
        self.net = mlp.MlpState(width, cfg)

    def learn(self, rows: pd.DataFrame) -> dict:
        self.net.step(*_sparse(rows), rows["label"].to_numpy(float))
        return {"n": len(rows)}

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return (self.net.predict_proba(*_sparse(rows)) > 0.5).astype(int)

    def parts(self) -> dict[str, np.ndarray]:
        return {"weights_and_moments": self.net.flat, "steps": np.array([self.net.steps], float)}

    def restore(self, parts: dict[str, np.ndarray]) -> None:
        self.net.flat, self.net.steps = parts["weights_and_moments"], float(parts["steps"][0])


def classifier(name: str, width: int):
    """A new classifier by its name."""
    cfg = CLASSIFIERS[name]
    return NetworkClassifier(cfg, width) if name == "MLP" else LinearClassifier(cfg, width)


# --------------------------------------------------------------------------- batches in order
def whole_groups(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """(values, rows) of each run of rows that agree in ``columns``, also across frames."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        keys = held[columns]
        starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
        for start, stop in zip(starts, starts[1:]):
            yield tuple(keys.iloc[start]), held.iloc[start:stop]
        held = held.iloc[starts[-1]:].reset_index(drop=True)
    if held is not None:
        yield tuple(held[columns].iloc[0]), held


def part_rows(parts: dict[str, np.ndarray]) -> list[tuple]:
    """A model's arrays as rows of ``PART_COLUMNS``."""
    rows = []
    for name, array in parts.items():
        flat = np.asarray(array, dtype=float).ravel()
        rows += [(name, list(np.shape(array)), at // BLOCK, flat[at:at + BLOCK].tolist()) for at in range(0, max(1, len(flat)), BLOCK)]
    return rows


def parts_from(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """The arrays that were stored as ``rows``."""
    return {name: np.concatenate([np.asarray(v, dtype=float) for v in own.sort_values("block")["values"]]).reshape(
        [int(n) for n in own["shape"].iloc[0]]) for name, own in rows.groupby("part")}


def learn_in_order(rows: DataFrame, chains: list[str], batch: str, order: list[str], start: Callable[[tuple], object],
                   with_parts: bool = True) -> DataFrame:
    """Let one model for each value of ``chains`` learn its batches one by one.

    ``order`` sorts the rows of a chain and must keep each ``batch`` together.  ``start`` makes the model that a chain
    begins with.  Returns the chain, ``batch`` and ``LEARNED_COLUMNS``: a row for every log entry and, with ``with_parts``,
    the final model's arrays.
    """
    ensure_workers_can_import(rows.sparkSession)
    schema = T.StructType([*(rows.schema[c] for c in chains), T.StructField(batch, rows.schema[batch].dataType),
                           *T._parse_datatype_string(LEARNED_COLUMNS).fields])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, model = None, None

        def final() -> Iterator[pd.DataFrame]:
            if model is not None and with_parts:
                yield pd.DataFrame([(*key, None, None, *row) for row in part_rows(model.parts())], columns=schema.names)

        for (*now, number), own in whole_groups(frames, [*chains, batch]):
            if key != tuple(now):
                yield from final()
                key, model = tuple(now), start(tuple(now))
            log = model.learn(own)
            if log is not None:
                yield pd.DataFrame([(*key, number, json.dumps(log), None, None, None, None)], columns=schema.names)
        yield from final()

    tasks = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *chains).sortWithinPartitions(*chains, *order).mapInPandas(run, schema)

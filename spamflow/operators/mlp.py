"""A one-hidden-layer network (d -> h -> 1) trained batch by batch on sparse rows.

Hidden units use a logistic or ReLU activation, the output a logistic unit;
the loss is log loss with an L2 penalty ``alpha``.  Each batch is one step of
Adam (Kingma and Ba 2015) or of plain SGD at a constant rate; weights and
optimiser moments are carried from batch to batch.  As for the linear
learners, batches are dealt to shards that each step through their own
batches from the same start inside one ``mapInPandas`` task, and the shards'
weights and moments are then averaged by example count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spamflow.operators import parameters
from spamflow.operators.sgd import ordered_for_training

#: A network needs many optimiser steps in a row, so its shards are longer than those of the linear learners.
SHARD_BATCHES = 100
#: Rows that are worked on at once as a dense block, and numbers of the optimiser's arrays, which then stay in the cache.
BLOCK_ROWS, BLOCK_NUMBERS = 128, 16_384
from spamflow.session import ensure_workers_can_import


@dataclass(frozen=True)
class MlpConfig:
    hidden: int = 100
    activation: str = "logistic"   # logistic | relu
    solver: str = "adam"           # adam | sgd
    rate: float = 1e-3
    alpha: float = 1e-4
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    seed: int = 12


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def _dense_blocks(idx_list, val_list):
    """(rows, columns, values) of a few sparse rows at a time, dense over the columns that they use."""
    for at in range(0, len(idx_list), BLOCK_ROWS):
        own = idx_list[at:at + BLOCK_ROWS]
        columns, place = np.unique(np.concatenate(own).astype(np.int64), return_inverse=True)
        values = np.zeros((len(own), len(columns)))
        np.add.at(values, (np.repeat(np.arange(len(own)), [len(i) for i in own]), place),
                  np.concatenate(val_list[at:at + BLOCK_ROWS]).astype(float))
        yield slice(at, at + len(own)), columns, values


class MlpState:
    """Parameters ``W1 (d x h), b1 (h), w2 (h), b2 (1)`` and, for Adam, two moments of each."""

    def __init__(self, width: int, cfg: MlpConfig, flat: np.ndarray | None = None, steps: float = 0.0):
        self.width, self.cfg = width, cfg
        h = cfg.hidden
        self.sizes = [width * h, h, h, 1]
        if flat is None:
            rng = np.random.RandomState(cfg.seed)
            factor = 2.0 if cfg.activation == "logistic" else 6.0
            b_in = np.sqrt(factor / (width + h))
            b_out = np.sqrt(factor / (h + 1))
            params = [rng.uniform(-b_in, b_in, (width, h)).ravel(), rng.uniform(-b_in, b_in, h),
                      rng.uniform(-b_out, b_out, h), rng.uniform(-b_out, b_out, 1)]
            flat = np.concatenate(params + [np.zeros(sum(self.sizes))] * 2)
        self.flat = np.asarray(flat, dtype=float)
        self.steps = steps
        self.grads = None   # room for a step's gradients

    def views(self, part: int):
        """(W1, b1, w2, b2) views into parameters (0), first moments (1) or second moments (2)."""
        base = part * sum(self.sizes)
        out, pos = [], base
        for size in self.sizes:
            out.append(self.flat[pos:pos + size])
            pos += size
        w1 = out[0].reshape(self.width, self.cfg.hidden)
        return w1, out[1], out[2], out[3]

    def hidden(self, z):
        return _sigmoid(z) if self.cfg.activation == "logistic" else np.maximum(z, 0.0)

    def forward(self, idx_list, val_list):
        w1, b1, w2, b2 = self.views(0)
        z1 = np.zeros((len(idx_list), self.cfg.hidden))
        for rows, columns, values in _dense_blocks(idx_list, val_list):
            z1[rows] = values @ w1[columns]
        z1 += b1
        h1 = self.hidden(z1)
        return z1, h1, _sigmoid(h1 @ w2 + b2[0])

    def step(self, idx_list, val_list, y: np.ndarray) -> None:
        cfg, m, size = self.cfg, len(y), sum(self.sizes)
        z1, h1, out = self.forward(idx_list, val_list)
        w1, _, w2, _ = self.views(0)
        d2 = out - y
        deriv = h1 * (1.0 - h1) if cfg.activation == "logistic" else (z1 > 0).astype(float)
        d1 = np.outer(d2, w2) * deriv
        grads = self.grads = np.empty(size) if self.grads is None else self.grads
        g_w1 = grads[:w1.size].reshape(w1.shape)
        np.multiply(w1, cfg.alpha / m, out=g_w1)
        for rows, columns, values in _dense_blocks(idx_list, val_list):
            g_w1[columns] += values.T @ (d1[rows] / m)
        grads[w1.size:] = np.concatenate([d1.mean(axis=0), (h1.T @ d2 + cfg.alpha * w2) / m, [d2.mean()]])
        self.steps += 1
        rate = cfg.rate
        if cfg.solver == "adam":
            rate *= np.sqrt(1 - cfg.beta2 ** self.steps) / (1 - cfg.beta1 ** self.steps)
        room = np.empty(BLOCK_NUMBERS)
        for at in range(0, size, BLOCK_NUMBERS):
            end = min(at + BLOCK_NUMBERS, size)
            change, term = grads[at:end], room[:end - at]
            if cfg.solver == "adam":
                a, b = self.flat[size + at:size + end], self.flat[2 * size + at:2 * size + end]
                a *= cfg.beta1
                a += np.multiply(change, 1 - cfg.beta1, out=term)
                b *= cfg.beta2
                np.multiply(change, 1 - cfg.beta2, out=term)
                b += np.multiply(term, change, out=term)
                np.sqrt(b, out=term)
                term += cfg.eps
                np.divide(a, term, out=change)
            change *= rate
            self.flat[at:end] -= change

    def predict_proba(self, idx_list, val_list) -> np.ndarray:
        return self.forward(idx_list, val_list)[-1]


def _train_partition(width: int, cfg: MlpConfig, start_bc):
    """Train the shards of a task one by one; their average, weighted by examples, is all that leaves the task."""
    def run(batches):
        state = None
        shard = None
        n = seen = 0
        total = None        # of the shards so far: parameters times examples
        pending = None      # (batch id, idx list, val list, labels)

        def flush():
            nonlocal pending
            if pending is not None and pending[1]:
                state.step(pending[1], pending[2], np.asarray(pending[3], dtype=float))
            pending = None

        def add():
            nonlocal seen, total
            vec = np.append(state.flat, state.steps - start_bc.value[1])
            vec *= n
            total = vec if total is None else np.add(total, vec, out=total)
            seen += n

        for pdf in batches:
            for sh, batch, label, idx, val in zip(pdf["shard"], pdf["batch_id"], pdf["label"], pdf["indices"],
                                                  pdf["values"]):
                if sh != shard:
                    if state is not None:
                        flush()
                        add()
                    shard, n = sh, 0
                    state = MlpState(width, cfg, start_bc.value[0].copy(), start_bc.value[1])
                if pending is None or pending[0] != batch:
                    flush()
                    pending = (batch, [], [], [])
                pending[1].append(np.asarray(idx, dtype=np.int64))
                pending[2].append(np.asarray(val, dtype=float))
                pending[3].append(float(label))
                n += 1
        if state is not None:
            flush()
            add()
            total /= seen
            yield parameters.blocks_frame(shard, seen, total)

    return run


def fit_mlp(rows: DataFrame, width: int, cfg: MlpConfig, shard_batches: int = SHARD_BATCHES, seed: int = 0,
            start: MlpState | None = None) -> MlpState:
    """Train on ``rows`` (``msg_id, batch_id, label, indices, values``), one step per batch per shard."""
    spark = rows.sparkSession
    ensure_workers_can_import(spark)
    init = start or MlpState(width, cfg)
    start_bc = spark.sparkContext.broadcast((init.flat, init.steps))
    ordered = ordered_for_training(rows.select("msg_id", "batch_id", "label", "indices", "values"),
                                   shard_batches, seed)
    out = ordered.select("shard", "batch_id", "label", "indices", "values").mapInPandas(
        _train_partition(width, cfg, start_bc), parameters.BLOCK_SCHEMA)
    averaged, _ = parameters.weighted_average(out, len(init.flat) + 1)
    start_bc.unpersist()
    return MlpState(width, cfg, averaged[:-1], init.steps + averaged[-1])


def predict_mlp(state: MlpState, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep + [probability, prediction]``: prediction is 1.0 when the output exceeds 0.5."""
    spark = rows.sparkSession
    ensure_workers_can_import(spark)
    bc = spark.sparkContext.broadcast((state.width, state.cfg, state.flat, state.steps))

    def run(batches):
        width, cfg, flat, steps = bc.value
        model = MlpState(width, cfg, flat, steps)
        for pdf in batches:
            idx = [np.asarray(i, dtype=np.int64) for i in pdf["indices"]]
            val = [np.asarray(v, dtype=float) for v in pdf["values"]]
            prob = model.predict_proba(idx, val) if len(idx) else np.zeros(0)
            out = pdf[keep].copy()
            out["probability"] = prob
            out["prediction"] = (prob > 0.5).astype(float)
            yield out

    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField("probability", T.DoubleType()),
                                                             T.StructField("prediction", T.DoubleType())])
    return rows.select(*keep, "indices", "values").mapInPandas(run, schema)


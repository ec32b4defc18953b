"""Incremental learners on small made-up separable data."""

import hashlib
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spamflow.operators import mlp

WIDTH = 64


def separable_rows(spark, n=600):
    """Made-up examples: class-1 rows use features 0-19, class-0 rows 20-39, all share 40-63."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        label = float(i % 2)
        own = rng.choice(20, 4, replace=False) + (0 if label == 1.0 else 20)
        shared = rng.choice(24, 4, replace=False) + 40
        idx = sorted(int(x) for x in np.concatenate([own, shared]))
        vals = [float(1.0 / np.sqrt(8))] * 8
        rows.append((i, i // 50, label, "test" if i % 5 == 0 else "train", idx, vals))
    return spark.createDataFrame(rows, "msg_id long, batch_id long, label double, split string, "
                                       "indices array<int>, values array<double>")


def accuracy(model, df):
    test = df.where(F.col("split") == "test")
    pred = model.predict(test).collect()
    return sum(p.label == p.prediction for p in pred) / len(pred)


def test_network_learns_separable_rows(spark):
    df = separable_rows(spark, 2000)
    train = df.where(F.col("split") == "train")
    state = mlp.fit_mlp(train, WIDTH, mlp.MlpConfig(hidden=16, rate=0.05), seed=3)
    test = df.where(F.col("split") == "test")
    pred = mlp.predict_mlp(state, test, ["msg_id", "label"]).collect()
    assert sum(p.label == p.prediction for p in pred) / len(pred) >= 0.95
    assert state.steps == train.select("batch_id").distinct().count()


def test_network_gradient_matches_finite_differences():
    cfg = mlp.MlpConfig(hidden=3, solver="sgd", rate=1.0, alpha=0.0)
    idx = [np.array([0, 2]), np.array([1])]
    val = [np.array([0.5, -1.0]), np.array([2.0])]
    y = np.array([1.0, 0.0])
    base = mlp.MlpState(4, cfg)

    def loss(state):
        p = state.predict_proba(idx, val)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    stepped = mlp.MlpState(4, cfg, base.flat.copy())
    stepped.step(idx, val, y)
    grad = base.flat[:sum(base.sizes)] - stepped.flat[:sum(base.sizes)]
    for j in (0, 5, 13, len(grad) - 1):
        bumped = mlp.MlpState(4, cfg, base.flat.copy())
        bumped.flat[j] += 1e-6
        numeric = (loss(bumped) - loss(base)) / 1e-6
        assert grad[j] == pytest.approx(numeric, rel=1e-3, abs=1e-6)


def test_network_needs_little_room_for_many_features():
    """Scratch memory must not hold the hidden units once for each feature of each row."""
    rng, width, n = np.random.default_rng(3), 300, 1000
    idx, val = [np.arange(width)] * n, list(rng.random((n, width)))
    state = mlp.MlpState(width, mlp.MlpConfig())
    tracemalloc.start()
    try:
        state.step(idx, val, rng.integers(0, 2, n).astype(float))
        state.predict_proba(idx, val)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 << 20, "one number for each feature, row and hidden unit would take 240 MB"


def test_a_task_returns_one_network_for_all_its_shards():
    cfg, rng = mlp.MlpConfig(hidden=3), np.random.default_rng(4)
    start = mlp.MlpState(5, cfg)
    held = SimpleNamespace(value=(start.flat, 0.0))
    rows = pd.DataFrame({"shard": [0] * 4 + [1] * 2, "batch_id": [0, 0, 1, 1, 2, 2], "label": [0.0, 1.0] * 3,
                         "indices": [np.arange(5)] * 6, "values": list(rng.normal(size=(6, 5)))})
    run = mlp._train_partition(5, cfg, held)
    both = pd.concat(run(iter([rows])))
    alone = [pd.concat(run(iter([own]))) for _, own in rows.groupby("shard")]
    assert len(both) == len(alone[0]) and set(both["n"]) == {6}
    first, second = (np.concatenate(own["values"].to_list()) for own in alone)
    assert np.allclose(np.concatenate(both["values"].to_list()), (4 * first + 2 * second) / 6)

import numpy as np
import pytest

from spamflow.operators import reduce
from spamflow.plans import reduce as plans
from tests.conftest import data_root


def fixed(v):
    v = v.copy()
    for i in range(v.shape[1]):
        j = np.argmax(np.abs(v[:, i]))
        v[:, i] *= np.sign(v[j, i])
    return v


def test_pca_matches_numpy(spark):
    root = data_root("sf0.01")
    got = {(r.run_id, r.point_id): r.pc for r in plans.pca_projection(spark, root).collect()}
    pts = spark.read.parquet(f"{root}/cluster_points.parquet").collect()
    runs = {}
    for p in pts:
        runs.setdefault(p.run_id, []).append(p)
    for run, ps in runs.items():
        x = np.array([p.coords for p in ps])
        xc = x - x.mean(0)
        vals, vecs = np.linalg.eigh(xc.T @ xc / len(x))
        v = fixed(vecs[:, np.argsort(vals)[::-1][:3]])
        for p, pc in zip(ps, xc @ v):
            assert np.allclose(got[(run, p.point_id)], pc, rtol=1e-6, atol=1e-9)


def test_truncated_svd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    width, n = 50, 40
    dense = rng.random((n, width)) * (rng.random((n, width)) < 0.2)
    dense[:, 0] += 3.0
    rows = [(i, [int(j) for j in np.nonzero(r)[0]], [float(x) for x in r[np.nonzero(r)[0]]])
            for i, r in enumerate(dense)]
    df = spark.createDataFrame(rows, "msg_id long, indices array<int>, values array<double>")
    basis, sv = reduce.truncated_svd(df, width, k=5)
    _, s, vt = np.linalg.svd(dense, full_matrices=False)
    assert np.allclose(sv, s[:5], rtol=1e-8)
    assert np.allclose(basis, fixed(vt[:5].T), atol=1e-7)
    coords = {r.msg_id: r.coords for r in reduce.project_rows(df, basis, ["msg_id"]).collect()}
    for i in range(n):
        assert np.allclose(coords[i], dense[i] @ basis, atol=1e-9)


def test_explained_ratio_between_zero_and_one(spark):
    row = plans.explained_variance(spark, data_root("sf0.001")).first()
    assert row.n_rows > 0 and 0.0 < row.explained_ratio <= 1.0 + 1e-12


def test_sign_rule_prefers_lowest_index_on_ties():
    v = np.array([[-1.0], [1.0]])
    assert reduce.sign_fixed(v)[0, 0] == pytest.approx(1.0)

"""Tiled search and threshold pairs against brute force on small invented vectors."""

import numpy as np
import pytest
from catalink.operators.knn import nearest, similar_pairs

RNG = np.random.default_rng(3)


def brute_top_k(q, x, qids, iids, k, exclude_self=False):
    out = {}
    for a, qv in zip(qids, q):
        rows = []
        for b, xv in zip(iids, x):
            if exclude_self and a == b:
                continue
            den = np.linalg.norm(qv) * np.linalg.norm(xv)
            s = float(qv @ xv / den) if den > 0 else 0.0
            rows.append((-np.floor(s * 1e6 + 0.5), b, s))
        rows.sort()
        out[a] = [(b, s) for _, b, s in rows[:k]]
    return out


def frame(spark, ids, mat, id_col):
    rows = [(i, float(np.linalg.norm(v.astype(np.float64))), [float(t) for t in v]) for i, v in zip(ids, mat)]
    return spark.createDataFrame(rows, f"{id_col} string, norm double, vec array<float>")


@pytest.mark.parametrize("k", [1, 3, 40])
def test_dense_exact_matches_brute_force(spark, k):
    x = RNG.integers(0, 3, size=(30, 16)).astype(np.float32)
    x[4] = 0  # a zero vector scores 0 against everything
    x[7] = x[8]  # exact ties are broken by id
    q = RNG.integers(0, 3, size=(6, 16)).astype(np.float32)
    q[0] = 0
    iids = [f"i{j:02d}" for j in range(len(x))]
    qids = [f"q{j}" for j in range(len(q))]
    got = nearest(frame(spark, qids, q, "qid"), frame(spark, iids, x, "iid"), k, kind="dense", width=16).collect()
    want = brute_top_k(q.astype(np.float64), x.astype(np.float64), qids, iids, k)
    per = {}
    for r in got:
        per.setdefault(r.qid, []).append((r.rank, r.iid, r.score))
    for a in qids:
        rows = sorted(per[a])
        assert [b for _, b, _ in rows] == [b for b, _ in want[a]]
        assert [rank for rank, _, _ in rows] == list(range(1, min(k, len(x)) + 1))
        for (_, _, s), (_, ws) in zip(rows, want[a]):
            assert abs(s - ws) < 1e-12


def test_self_exclusion(spark):
    x = RNG.normal(size=(12, 8)).astype(np.float32)
    ids = [f"v{j:02d}" for j in range(len(x))]
    got = nearest(frame(spark, ids, x, "qid"), frame(spark, ids, x, "iid"), 5, kind="dense", width=8,
                  exclude_self=True).collect()
    want = brute_top_k(x.astype(np.float64), x.astype(np.float64), ids, ids, 5, exclude_self=True)
    per = {}
    for r in got:
        per.setdefault(r.qid, []).append((r.rank, r.iid))
    for a in ids:
        assert [b for _, b in sorted(per[a])] == [b for b, _ in want[a]]


def test_similar_pairs_matches_brute_force(spark):
    x = RNG.integers(0, 2, size=(25, 10)).astype(np.float64)
    x[3] = x[5]
    x[9] = 0
    x[10] = 0
    ids = [f"p{j:02d}" for j in range(len(x))]
    grp = [j % 2 for j in range(len(x))]
    rows = [(i, g, float(np.linalg.norm(v)), [float(t) for t in v]) for i, g, v in zip(ids, grp, x)]
    df = spark.createDataFrame(rows, "iid string, grp int, norm double, vec array<float>")
    got = {(r.qid, r.iid) for r in similar_pairs(df, 0.7, kind="dense", width=10, tile_rows=4).collect()}
    want = set()
    for a in range(len(x)):
        for b in range(len(x)):
            den = np.linalg.norm(x[a]) * np.linalg.norm(x[b])
            if ids[a] < ids[b] and grp[a] == grp[b] and den > 0 and x[a] @ x[b] / den >= 0.7:
                want.add((ids[a], ids[b]))
    assert got == want

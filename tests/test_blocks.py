"""Block-wise exact search against brute force, on invented counts wide enough for the bound."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalink.operators import blocks
from catalink.operators.groups import Counts
from catalink.operators.knn import nearest, similar_pairs

WIDTH = 2 * blocks.DIRECTIONS


def counts(n, seed):
    """Count vectors around a few common patterns, with copies, zeros and some that share nothing with the rest."""
    rng = np.random.default_rng(seed)
    patterns = rng.integers(0, 3, size=(12, WIDTH)) * (rng.random((12, WIDTH)) < 0.1)
    x = patterns[rng.integers(0, 12, n)] + (rng.random((n, WIDTH)) < 0.02)
    x[:, -3:] = 0
    x[3], x[5] = x[4], 0
    x[6], x[6, -1] = 0, 1
    return x.astype(np.float64)


def frame(spark, ids, x, name):
    rows = [(i, float(np.linalg.norm(v)), np.flatnonzero(v).tolist(), v[v > 0].tolist()) for i, v in zip(ids, x)]
    return spark.createDataFrame(rows, f"{name} string, norm double, idx array<int>, val array<double>").repartition(2)


def cosine(a, b):
    lengths = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)[None, :]
    return np.divide(a @ b.T, lengths, out=np.zeros(lengths.shape), where=lengths > 0)


@pytest.mark.parametrize("exclude_self", [False, True])
def test_best_matches_over_many_blocks(spark, monkeypatch, exclude_self):
    monkeypatch.setattr(blocks, "QUERY_ROWS", 40)
    monkeypatch.setattr(blocks, "ITEM_ROWS", 50)
    x, ids = counts(300, 1), [f"i{j:03d}" for j in range(300)]
    q, asked = (x, ids) if exclude_self else (counts(90, 2), [f"q{j:02d}" for j in range(90)])
    found = nearest(frame(spark, asked, q, "qid"), frame(spark, ids, x, "iid"), 5, width=WIDTH, exclude_self=exclude_self)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r.rank):
        got.setdefault(r.qid, []).append(r.iid)
    keys = np.floor(cosine(q, x) * 1e6 + 0.5)
    for row, name in enumerate(asked):
        ranked = sorted((-keys[row, j], i) for j, i in enumerate(ids) if not (exclude_self and i == name))
        assert got[name] == [i for _, i in ranked[:5]]


def test_only_matches_are_shuffled(spark):
    x = counts(60, 3)
    plan = nearest(frame(spark, [f"q{j}" for j in range(60)], x, "qid"), frame(spark, [f"i{j}" for j in range(60)], x, "iid"), 2, width=WIDTH)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1 and "CartesianProduct" in text


def test_pairs_within_groups_over_many_blocks(spark):
    x, ids = counts(200, 4), [f"i{j:03d}" for j in range(200)]
    rows = frame(spark, ids, x, "iid").selectExpr("*", "cast(substring(iid, 4) as int) % 3 AS grp")
    got = {(r.qid, r.iid) for r in similar_pairs(rows, 0.8, width=WIDTH, tile_rows=20).collect()}
    close = cosine(x, x) >= 0.8
    group = np.arange(200) % 10 % 3
    assert got == {(ids[a], ids[b]) for a in range(200) for b in range(a + 1, 200) if close[a, b] and group[a] == group[b]}


def test_best_items_leave_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ITEM_ROWS", 10)
    monkeypatch.setattr(blocks, "default_parallelism", lambda _: 1)
    monkeypatch.setattr(blocks, "TASKS_PER_CORE", 1)
    x = counts(320, 6)
    queries, items = (frame(spark, [f"{n}{j}" for j in range(len(v))], v, name).withColumn("grp", F.lit("")) for n, v, name in (("q", x[:40], "qid"), ("i", x, "iid")))
    found = blocks.best_matches(queries.coalesce(1), items.repartition(16), 3, WIDTH)
    assert found.count() == 40 * 3


@pytest.mark.parametrize("exclude_self", [False, True])
def test_first_bounds_and_long_texts_lose_no_match(spark, monkeypatch, exclude_self):
    monkeypatch.setattr(blocks, "QUERY_ROWS", 40)
    monkeypatch.setattr(blocks, "ITEM_ROWS", 50)
    monkeypatch.setattr(blocks, "GROUPED_ROWS", 60)
    x, ids = counts(300, 3), [f"i{j:03d}" for j in range(300)]
    x[[20, 130], 7] = 300, 2_000  # counts that don't fit one byte
    q, asked = (x, ids) if exclude_self else (np.vstack([counts(90, 4), x[130]]), [f"q{j:02d}" for j in range(91)])
    queries = frame(spark, asked, q, "qid").withColumn("grp", F.lit("a"))
    tiles = blocks.packed(frame(spark, ids, x, "iid").withColumn("grp", F.lit("a")), 50, "items")
    bounded = blocks.with_first_bounds(blocks.packed(queries, 40, "queries"), tiles, 300, 5, WIDTH, exclude_self)
    keys = np.floor(cosine(q, x) * 1e6 + 0.5)
    if exclude_self:
        np.fill_diagonal(keys, -1)
    sampled = [name for tile in tiles.collect() for name in pa.ipc.open_stream(tile.data).read_all()["iid"].to_pylist()[::5]]
    columns = [int(name[1:]) for name in sampled if name not in ("i020", "i130")]
    fifth = dict(zip(asked, np.sort(keys[:, columns], axis=1)[:, -5] / 1e6))
    bounds = {}
    for block in bounded.collect():
        names = sorted(pa.ipc.open_stream(block.data).read_all()["qid"].to_pylist())
        bounds |= dict(zip(names, blocks.first_bounds(block.data)))
    assert bounds.keys() == fifth.keys()
    assert all(abs(bounds[name] - fifth[name]) < 2e-6 for name in asked)
    got = {}
    for r in sorted(nearest(queries.drop("grp"), frame(spark, ids, x, "iid"), 5, width=WIDTH, exclude_self=exclude_self).collect(), key=lambda r: r.rank):
        got.setdefault(r.qid, []).append(r.iid)
    for row, name in enumerate(asked):
        assert got[name] == [ids[j] for j in np.argsort(-keys[row], kind="stable")[:5]], name


def test_one_long_text_leaves_the_others_of_its_block_in_groups():
    table = pa.table({"iid": ["a", "b", "c"], "norm": [1.0, 300.0, 2.0], "idx": pa.array([[1], [2], [3]], pa.list_(pa.int32())),
                      "val": [[1.0], [300.0], [2.0]]})
    data = blocks.as_bytes(table)
    groups, others = blocks.in_groups([data], WIDTH)
    assert [g.ids.to_pylist() for g in groups] == [["a", "c"]]
    assert [pa.ipc.open_stream(other).read_all()["iid"].to_pylist() for other in others] == [["b"]]
    assert Counts.read(blocks.as_bytes(table.rename_columns({"iid": "qid"})), "qid").val.tolist() == [1, 300, 2]

"""Laws of the stored vector table: newest wins, ties conflict, batches and replays change nothing."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from catalink.sources import vector_store as vs
from catalink.sources.tables import VECTOR_UPDATES

W = 4


def rows(*items):
    def floats(vec):
        return None if vec is None else [float(x) for x in vec]

    return [(ns, i, floats(vec), (i, f"desc {i}", "c", "co", "b", None), seq) for ns, i, vec, seq in items]


UPDATES = rows(
    ("desc", "a", [1.0, 0, 0, 0], 1),
    ("desc", "a", [0, 1.0, 0, 0], 2),          # newer seq wins
    ("desc", "b", [1.0, 1.0, 0, 0], 5),
    ("desc", "b", [1.0, 1.0, 0, 0], 5),          # an exact repeat counts once
    ("desc", "c", [1.0, 0, 0, 0], 3),
    ("desc", "c", [0, 0, 1.0, 0], 3),            # differing tie: c is left out
    ("desc", "c", [0, 0, 0, 1.0], 1),            # an older row cannot bring c back
    ("full", "a", [0, 0, 0, 0], 1),              # all zero is valid
    ("desc", "d", None, 9),                      # invalid: null
    ("desc", "d", [1.0, 2.0], 9),                # invalid: width
    ("desc", "d", [float("nan"), 0, 0, 0], 9),   # invalid: NaN
    ("desc", "d", [1.0, 0, 0, 1.0], 4),
)


def schema_w():
    return VECTOR_UPDATES


def table():
    return tempfile.mkdtemp(prefix="vt-") + "/t"


def current(spark, path):
    return sorted((r.namespace, r.id, tuple(r.embedding), r.seq) for r in vs.read_records(spark, path).collect())


def test_newest_valid_record_wins(spark):
    path = table()
    vs.upsert(spark, path, spark.createDataFrame(UPDATES, schema_w()), width=W, metric="cosine", encoder="t")
    assert current(spark, path) == [
        ("desc", "a", (0.0, 1.0, 0.0, 0.0), 2),
        ("desc", "b", (1.0, 1.0, 0.0, 0.0), 5),
        ("desc", "d", (1.0, 0.0, 0.0, 1.0), 4),
        ("full", "a", (0.0, 0.0, 0.0, 0.0), 1),
    ]
    conflicts = vs.read_conflicts(spark, path).collect()
    assert [(r.namespace, r.id, r.seq) for r in conflicts] == [("desc", "c", 3)]
    reasons = sorted(r.reason for r in vs.read_quarantine(spark, path, 1).collect())
    assert reasons == ["nan", "null", "width"]


def test_batches_and_replays_give_the_same_table(spark):
    whole = table()
    vs.upsert(spark, whole, spark.createDataFrame(UPDATES, schema_w()), width=W, metric="cosine", encoder="t")
    split = table()
    for part in (UPDATES[5:], UPDATES[:3], UPDATES[3:5], UPDATES[:3]):
        vs.upsert(spark, split, spark.createDataFrame(part, schema_w()), width=W, metric="cosine", encoder="t")
    assert current(spark, split) == current(spark, whole)


def test_an_upsert_writes_only_its_own_ids(spark):
    path = table()
    big = spark.range(2000).select(
        F.lit("desc").alias("namespace"), F.col("id").cast("string").alias("id"), F.array(*[F.lit(1.0).cast("float")] * W).alias("embedding"),
        F.lit(None).cast(VECTOR_UPDATES["metadata"].dataType).alias("metadata"), F.lit(1).cast("long").alias("seq"))
    vs.upsert(spark, path, big, width=W, metric="cosine", encoder="t")
    change = spark.createDataFrame(rows(("desc", "7", [0, 0, 0, 1], 2)), schema_w())
    vs.upsert(spark, path, change, width=W, metric="cosine", encoder="t")
    assert spark.read.parquet(f"{path}/v=00000002/records").count() == 1
    assert vs.read_records(spark, path).count() == 2000
    assert vs.read_records(spark, path).where("id = '7'").first().seq == 2
    assert vs.read_records(spark, path, version=1).where("id = '7'").first().seq == 1


def test_a_batch_without_valid_rows_changes_nothing(spark):
    path = table()
    for part in (UPDATES[8:11], UPDATES[:2], UPDATES[8:11]):
        vs.upsert(spark, path, spark.createDataFrame(part, schema_w()), width=W, metric="cosine", encoder="t")
    assert current(spark, path) == [("desc", "a", (0.0, 1.0, 0.0, 0.0), 2)]


def test_whole_versions_bound_what_readers_merge(spark, monkeypatch):
    monkeypatch.setattr(vs, "MAX_CHANGES", 2)
    whole, split = table(), table()
    vs.upsert(spark, whole, spark.createDataFrame(UPDATES, schema_w()), width=W, metric="cosine", encoder="t")
    for i in range(0, len(UPDATES), 2):
        vs.upsert(spark, split, spark.createDataFrame(UPDATES[i:i + 2], schema_w()), width=W, metric="cosine", encoder="t")
        assert len(vs._to_merge(spark, split)) <= 2
    assert current(spark, split) == current(spark, whole)
    assert vs.read_conflicts(spark, split).collect() == vs.read_conflicts(spark, whole).collect()


def test_width_or_encoder_mismatch_fails(spark):
    path = table()
    df = spark.createDataFrame(UPDATES[:1], schema_w())
    vs.upsert(spark, path, df, width=W, metric="cosine", encoder="t")
    with pytest.raises(vs.TableMismatch):
        vs.upsert(spark, path, df, width=W + 1, metric="cosine", encoder="t")
    with pytest.raises(vs.TableMismatch):
        vs.upsert(spark, path, df, width=W, metric="cosine", encoder="other")


def test_namespace_read_prunes_partitions(spark):
    path = table()
    vs.upsert(spark, path, spark.createDataFrame(UPDATES, schema_w()), width=W, metric="cosine", encoder="t")
    df = vs.read_records(spark, path, "full")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "namespace" in plan
    assert [r.id for r in df.collect()] == ["a"]
    assert vs.read_records(spark, path, "Desc").count() == 0


def test_vector_problem_matches_plain_rule(spark):
    def rule(v, width):
        if v is None:
            return "null"
        if len(v) != width:
            return "width"
        if any(x is not None and (math.isnan(x) or math.isinf(x)) for x in v):
            return "nan"
        return None

    # Invented vectors: each kind of bad value alone and mixed with nulls, and valid ones.
    inf = float("inf")
    vectors = [[1.0, 2.0, 3.0], [1.0, inf, 0.0], [-inf, 0.0, 1.0], [float("nan"), 0.0, 1.0],
               [None, 1.0, 2.0], [None, -inf, 2.0], [None, None, None], [0.0, 0.0], None,
               [1e308, -1e308, 0.0], [-inf, inf, float("nan")]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, embedding array<double>")
    got = {r.i: r.reason for r in df.select("i", vs.vector_problem(F.col("embedding"), 3).alias("reason")).collect()}
    assert got == {i: rule(v, 3) for i, v in enumerate(vectors)}


def scanned_rows(df) -> int:
    """Rows that the file scans of an executed query handed on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    nodes, total = [plan], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "FileSourceScanExec":
            total += node.metrics().apply("numOutputRows").value()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_fetch_reads_only_files_that_can_hold_the_ids(spark, tmp_path):
    table = str(tmp_path / "t")
    shape = "namespace string, id string, embedding array<float>, metadata struct<a:string>, seq long"
    row = lambda i, seq: ("n", f"id{i}", [float(i), 1.0], (str(seq),), seq)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # one file for each of 8 partitions
    vs.upsert(spark, table, spark.createDataFrame([row(i, 1) for i in range(4000)], shape), width=2, metric="cosine", encoder="e")
    vs.upsert(spark, table, spark.createDataFrame([row(i, 2) for i in range(7, 4000, 2)], shape), width=2, metric="cosine", encoder="e")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    got = vs.fetch_records(spark, table, "n", ["id4", "id7", "id4001"])
    assert {r.id: r.seq for r in got.collect()} == {"id4": 1, "id7": 2}
    every = scanned_rows(vs.read_records(spark, table, "n"))
    assert every >= 4000 + 1997
    assert 0 < scanned_rows(got) < every / 2
    assert scanned_rows(vs.fetch_records(spark, table, "n", ["id4001"])) < every / 4

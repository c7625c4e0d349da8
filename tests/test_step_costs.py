"""Steps that must run once, or move no more than they need. All rows are made up for the test."""

from datetime import datetime
from catalink.plans.catalog import near_duplicates
from catalink.plans.lots import stock_lots
from catalink.session import dealt
from catalink.sources import tables
from catalink.sources import vector_store as vs

THEN = datetime(2024, 1, 1)


def rows(spark, schema, values):
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def master(spark):
    sizes = ["1L", " 1l", None, None, ""]
    return rows(spark, tables.MASTER_ITEMS, [dict(itemcode=f"m{j}", itemdesc="ACME COLA 1L", pack_size=s) for j, s in enumerate(sizes)])


def test_near_duplicates_are_not_shuffled(spark):
    pairs = near_duplicates(master(spark))
    assert "Exchange" not in plan(pairs)
    found = {(r.code_a, r.code_b): r.same_size for r in pairs.collect()}
    assert len(found) == 10 and [pair for pair, same in found.items() if same] == [("m0", "m1")]


def test_lots_do_not_repeat_earlier_steps(spark):
    moves = [(j, "s", "c", THEN, 5 if j % 2 else -3) for j in range(6)]
    lots = stock_lots(spark.createDataFrame(moves, "movement_id long, source string, source_code string, ts timestamp, quantity long"))
    assert "ExistingRDD" not in plan(lots)
    assert sum(r.quantity for r in lots.collect()) == 15


def test_vectors_are_merged_after_they_met(spark):
    values = [("desc", f"i{j % 4}", [float(j)], None, j, False) for j in range(8)]
    merged = vs.newest_records(spark.createDataFrame(values, "namespace string, id string, embedding array<float>, metadata string, seq long, conflict boolean"))
    assert "Aggregate" not in plan(merged).split("Exchange")[-1]
    assert {(r.id, r.seq) for r in merged.collect()} == {(f"i{j}", j + 4) for j in range(4)}


def test_large_tables_go_to_more_tasks(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = spark.range(100)
    assert dealt(ids, 10 * parts + 11, ["id"], 10).rdd.getNumPartitions() == parts + 2
    assert dealt(ids, 10 * parts, ["id"], 10) is ids

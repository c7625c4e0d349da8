"""Jobs on rows that the sample tables don't have, with results written out by hand. All rows are made up."""

from datetime import datetime

import pytest
from catalink.plans import catalog, feed, movements
from catalink.sources.tables import CODE_MAP, FEED_SIGHTINGS, MOVEMENTS


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_snapshot_leaves_out_pairs_that_first_move_after_the_last_month(spark):
    moved = [dict(movement_id=i, source="d", source_code=code, ts=at, quantity=q, loaded_at=at) for i, code, at, q in [
        (1, "a", datetime(2024, 11, 5), 4), (2, "a", datetime(2025, 3, 1), 9), (3, "b", datetime(2025, 3, 1), 7)]]
    mapped = [dict(source="d", source_code=c, master_code=m, score=1.0, status="matched", changed_at=datetime(2023, 1, 1)) for c, m in [("a", "A"), ("b", "B")]]
    got = movements.monthly_snapshot(table(spark, MOVEMENTS, moved), table(spark, CODE_MAP, mapped))
    assert sorted((r.master_code, r.month, r.stock) for r in got.collect()) == [("A", 202411, 4), ("A", 202412, 4)]


def test_store_activity_names_the_stores_smallest_dealer(spark, tmp_path):
    seen = [dict(period=p, audittype=2, storecode="s", dlrcode=d, itemcode="i") for p, d in [(202301, "9"), (202302, "1")]]
    table(spark, FEED_SIGHTINGS, seen).write.parquet(f"{tmp_path}/feed_sightings.parquet")
    got = feed.store_period_activity(spark, str(tmp_path)).collect()
    assert sorted((r.period, r.dlrcode) for r in got) == [(202301, "1"), (202302, "1")]


def test_changed_rows_are_noticed_after_writing(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x"), ("2", None)], "code string, name string")
    catalog.require_same_rows(a, a)
    for other in ([("1", "x"), ("2", None), ("2", None)], [("1", "x"), ("1", "x"), ("2", "")]):
        with pytest.raises(ValueError):
            catalog.require_same_rows(a, spark.createDataFrame(other, a.schema))

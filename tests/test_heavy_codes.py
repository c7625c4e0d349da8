"""Heavy codes: none of those above the share is cut off. The movements are made up for the test."""

from catalink.plans.movements import heavy_codes


def test_all_codes_above_the_share(spark):
    rows = [(i, "d", f"c{i % 30}") for i in range(900)] + [(900 + i, "d", f"rare{i}") for i in range(60)] + [(960, "d", None)] * 3 + [(0, "d", "c0")] * 50
    table = spark.createDataFrame(rows, "movement_id long, source string, source_code string")
    assert {(r.code, r.est_count) for r in heavy_codes(table).collect()} == {(f"C{i}", 30) for i in range(30)}
    few = heavy_codes(table.where("movement_id >= 900")).collect()
    assert len(few) == 60 and len(heavy_codes(table.where("movement_id >= 900"), 0.5).collect()) == 20
    assert heavy_codes(table.limit(0)).count() == 0

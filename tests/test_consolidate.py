"""Merged master rows by hand. The products are made up for the test."""

from catalink.plans.consolidate import consolidate
from catalink.sources.tables import CODE_MAP, MASTER_COLUMNS


def test_redundant_rows_merge_into_complete_ones(spark, tmp_path):
    rows = [
        {"itemcode": "1", "itemdesc": "LEMON SODA FRESH BOTTLE", "pack_size": "500ML", "company": None, "brand": " ", "colour": None},
        {"itemcode": "2", "itemdesc": "lemon soda, fresh bottle", "pack_size": " 500ml", "company": "ACME", "brand": "SODA", "colour": ""},
        {"itemcode": "3", "itemdesc": "LEMON SODA FRESH BOTTLE", "pack_size": "1 LTR", "company": "", "brand": " X ", "colour": None},
        {"itemcode": "4", "itemdesc": None, "pack_size": None}, {"itemcode": "5", "itemdesc": "", "pack_size": None},
        {"itemcode": "6", "itemdesc": "LEMON SODA FRESH BOTTLE", "pack_size": "500ML", "company": "OTHER", "brand": "Z", "colour": "RED"},
    ]
    master = spark.createDataFrame([{**dict.fromkeys(MASTER_COLUMNS), **r} for r in rows], ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    codes = [("d", str(i), m, None, "matched", None) for i, m in enumerate(["1", "2", "2", None, "unknown", "6"])]
    table = str(tmp_path / "catalog")
    out = consolidate(spark, master, spark.createDataFrame([*codes, codes[1]], CODE_MAP), table)
    found = {r.itemcode: r for r in spark.read.parquet(f"{out}/records").collect()}
    assert {i: r.merged_codes for i, r in found.items()} == {"1": ["1", "2"], "3": ["3"], "4": ["4"], "5": ["5"], "6": ["6"]}
    assert (found["1"].company, found["1"].brand, found["1"].pack_size, found["1"].colour) == ("ACME", "SODA", "500ML", None)
    assert (found["3"].company, found["3"].brand, found["5"].itemdesc) == ("", " X ", "")
    assert [tuple(r) for r in spark.read.parquet(f"{out}/retired").collect()] == [("2", "1")]
    moved = sorted((r.source_code, str(r.master_code)) for r in spark.read.parquet(f"{out}/mapping").collect())
    assert moved == [("0", "1"), ("1", "1"), ("1", "1"), ("2", "1"), ("3", "None"), ("4", "unknown"), ("5", "6")]
    assert consolidate(spark, master, spark.createDataFrame(codes, CODE_MAP), table).endswith("v=00000002")

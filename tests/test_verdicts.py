"""Verdicts change the stored mapping once and leave its history in place."""

from datetime import datetime

from catalink.plans import verdicts
from catalink.session import run_dir
from catalink.sources.tables import CODE_MAP, REVIEWED_PAIRS


def test_verdicts_confirm_correct_and_withdraw(spark):
    old, new = datetime(2024, 1, 1), datetime(2024, 2, 1)
    # Codes and reviewers made up for the test.
    code_map = spark.createDataFrame([
        ("d", "keep", "1", 0.9, "matched", new), ("d", "fix", "1", 0.9, "matched", new),
        ("d", "wrong", "1", 0.9, "matched", new), ("d", "two", "1", 0.7, "review", new)], CODE_MAP)
    judged = [("keep", "2", "different"), ("fix", "2", "same"), ("wrong", "1", "different"),
              ("two", "1", "same"), ("two", "2", "same"), ("unmapped", "3", "same")]
    reviewed = spark.createDataFrame([("d", c, i, v, "r", old) for c, i, v in judged], REVIEWED_PAIRS)
    out = run_dir(spark, "test_verdicts")
    code_map.write.parquet(f"{out}/history")
    got = verdicts.apply_verdicts(spark, f"{out}/history", reviewed, f"{out}/first").collect()
    assert sorted((r.source_code, r.master_code, r.status, r.changed) for r in got) == [
        ("fix", "2", "matched", True), ("keep", "1", "matched", False), ("two", None, "review", True),
        ("unmapped", "3", "matched", True), ("wrong", None, "review", True)]
    assert spark.read.parquet(f"{out}/history").count() == 8
    again = verdicts.apply_verdicts(spark, f"{out}/history", reviewed, f"{out}/second").collect()
    assert not any(r.changed for r in again)
    assert {r.source_code: (r.master_code, r.status) for r in again} == {r.source_code: (r.master_code, r.status) for r in got}
    assert spark.read.parquet(f"{out}/history").count() == 8

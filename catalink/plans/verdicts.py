"""Human verdicts brought back into the stored mapping from dealer codes to master codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .mapping import CODE_KEY, CURRENT_MAP_CTE, current_mapping
from .reconcile import _TRUTH_CTE, truth_pairs


def decide(code_map: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The decision per dealer code once verdicts are applied, and whether it ``changed``.

    One product judged 'same' is the match; several, or a current match judged
    'different', send the code to review. ``changed_at`` is later than both the
    current decision and the verdict, so a stored change is the newest decision.
    """
    verdicts = truth_pairs(reviewed).withColumn("_same", F.col("verdict") == "same")
    judged = verdicts.where("_same").groupBy(*CODE_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min("itemcode").alias("_only"))
    rejected = verdicts.where("NOT _same").select(*CODE_KEY, F.col("itemcode").alias("master_code"), F.lit(True).alias("_rejected"))
    times = reviewed.groupBy(*CODE_KEY).agg(F.max("reviewed_at").alias("_reviewed_at"))
    current = current_mapping(code_map).select(
        *CODE_KEY, "master_code", F.col("status").alias("_status"), F.col("changed_at").alias("_changed_at"))
    both = current.join(rejected, [*CODE_KEY, "master_code"], "left").withColumnRenamed("master_code", "_master") \
        .join(judged, CODE_KEY, "full").join(times, CODE_KEY, "left")
    undecided = (F.col("_n") > 1) | (F.col("_n").isNull() & F.col("_rejected"))
    decided = both.select(
        *CODE_KEY,
        F.when(F.col("_n") == 1, F.col("_only")).when(undecided, None).otherwise(F.col("_master")).alias("master_code"),
        F.when(F.col("_n") == 1, "matched").when(undecided, "review").otherwise(F.col("_status")).alias("status"),
        F.greatest("_reviewed_at", F.col("_changed_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("changed_at"),
        "_status", "_master")
    changed = ~(F.col("status").eqNullSafe(F.col("_status")) & F.col("master_code").eqNullSafe(F.col("_master")))
    return decided.select(*CODE_KEY, "master_code", "status", changed.alias("changed"), "changed_at")


def apply_verdicts(spark: SparkSession, history: str, reviewed: DataFrame, out: str) -> DataFrame:
    """Append the decisions that verdicts change to the mapping history stored at ``history``.

    Earlier rows stay as they are. All decisions are written to ``out`` first
    and returned from there, so the appended rows cannot alter them.
    """
    code_map = spark.read.parquet(history)
    decide(code_map, reviewed).write.mode("errorifexists").parquet(out)
    decisions = spark.read.parquet(out)
    changes = decisions.where("changed")
    if not changes.isEmpty():
        changes.select(*CODE_KEY, "master_code", F.lit(None).cast("double").alias("score"), "status", "changed_at") \
            .select(*code_map.columns).write.mode("append").parquet(history)
    return decisions


def apply_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mapping with reviewers' verdicts applied, one row per dealer code."""
    out = run_dir(spark, "apply_review_verdicts")
    read_table(spark, data_dir, "code_map").write.parquet(f"{out}/code_map")
    decisions = apply_verdicts(spark, f"{out}/code_map", read_table(spark, data_dir, "reviewed_pairs"), f"{out}/decisions")
    return decisions.select(*CODE_KEY, "master_code", "status", "changed")


APPLY_REVIEW_VERDICTS_SQL = "WITH " + CURRENT_MAP_CTE + "," + _TRUTH_CTE + """,
same AS (SELECT source, source_code, count(*) AS n, min(itemcode) AS sole FROM tr WHERE verdict = 'same' GROUP BY 1, 2),
j AS (
  SELECT source, source_code, m.status AS old_status, m.master_code AS old_master, s.n, s.sole,
         EXISTS (SELECT 1 FROM tr t WHERE t.source = m.source AND t.source_code = m.source_code
                 AND t.itemcode = m.master_code AND t.verdict = 'different') AS rejected
  FROM current_map m FULL JOIN same s USING (source, source_code)
),
d AS (
  SELECT *, CASE WHEN n = 1 THEN sole WHEN n > 1 OR rejected THEN NULL ELSE old_master END AS master_code,
         CASE WHEN n = 1 THEN 'matched' WHEN n > 1 OR rejected THEN 'review' ELSE old_status END AS status
  FROM j
)
SELECT source, source_code, master_code, status,
       status IS DISTINCT FROM old_status OR master_code IS DISTINCT FROM old_master AS changed
FROM d
"""

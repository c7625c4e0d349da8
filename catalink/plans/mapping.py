"""Dealer codes and their mapping to master codes: current decisions, history, coverage, review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import latest_rows
from ..operators.neighbours import with_neighbour
from ..sources.tables import read_table

CODE_KEY = ["source", "source_code"]


def current_mapping(code_map: DataFrame) -> DataFrame:
    """The current decision per dealer code; differing rows tied on the newest time are 'conflict'."""
    cur = latest_rows(code_map, CODE_KEY, "changed_at", ["master_code", "score", "status"])
    conflict = F.col("n_latest") > 1
    return cur.select(
        *CODE_KEY,
        F.when(conflict, F.lit(None).cast("string")).otherwise(F.col("master_code")).alias("master_code"),
        F.when(conflict, F.lit(None).cast("double")).otherwise(F.col("score")).alias("score"),
        F.when(conflict, F.lit("conflict")).otherwise(F.col("status")).alias("status"),
        "changed_at",
    )


def current_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mapping history reduced to the current decision per dealer code."""
    return current_mapping(read_table(spark, data_dir, "code_map"))


CURRENT_MAP_CTE = """
cm_d AS (SELECT DISTINCT * FROM code_map),
cm_top AS (
  SELECT d.* FROM cm_d d
  JOIN (SELECT source, source_code, max(changed_at) AS m FROM cm_d GROUP BY 1, 2) t
    ON t.source = d.source AND t.source_code = d.source_code AND t.m = d.changed_at
),
current_map AS (
  SELECT source, source_code,
         CASE WHEN count(*) > 1 THEN NULL ELSE min(master_code) END AS master_code,
         CASE WHEN count(*) > 1 THEN NULL ELSE min(score) END AS score,
         CASE WHEN count(*) > 1 THEN 'conflict' ELSE min(status) END AS status,
         max(changed_at) AS changed_at
  FROM cm_top GROUP BY source, source_code
)"""

CURRENT_CODE_MAP_SQL = f"WITH {CURRENT_MAP_CTE} SELECT * FROM current_map"


def current_listings(party: DataFrame) -> DataFrame:
    """The latest listing per dealer code (ties: smallest description, null last) and its listing count."""
    rows = party.dropDuplicates()
    pick = F.min(F.struct(
        (-F.unix_micros(F.col("listed_at"))).alias("t"),
        F.col("itemdesc").isNull().alias("n"),
        F.col("itemdesc").alias("itemdesc"), F.col("company").alias("company"),
        F.col("brand").alias("brand"), F.col("packsize").alias("packsize"),
        F.col("listed_at").alias("listed_at"),
    ))
    agg = rows.groupBy(*CODE_KEY).agg(pick.alias("_p"), F.count(F.lit(1)).alias("n_listings"))
    return agg.select(*CODE_KEY, "_p.itemdesc", "_p.company", "_p.brand", "_p.packsize", "_p.listed_at",
                      "n_listings")


def current_party_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current listing of each dealer code."""
    return current_listings(read_table(spark, data_dir, "party_items"))


CURRENT_LISTING_CTE = """
pl_d AS (SELECT DISTINCT * FROM party_items),
pl_r AS (
  SELECT *, row_number() OVER (PARTITION BY source, source_code
                               ORDER BY listed_at DESC, itemdesc ASC NULLS LAST, company ASC NULLS FIRST,
                                        brand ASC NULLS FIRST, packsize ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY source, source_code) AS n_listings
  FROM pl_d
),
current_listing AS (
  SELECT source, source_code, itemdesc, company, brand, packsize, listed_at, n_listings FROM pl_r WHERE rn = 1
)"""

CURRENT_PARTY_CATALOG_SQL = f"WITH {CURRENT_LISTING_CTE} SELECT * FROM current_listing"


def mapping_history(code_map: DataFrame) -> DataFrame:
    """Validity intervals per dealer code, one per distinct change time."""
    rows = code_map.dropDuplicates()
    versions = rows.groupBy(*CODE_KEY, "changed_at").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("master_code", "status")).alias("_v"))
    # The next change time per code, ordered within time buckets so a code
    # with a very long history is not sorted in one task.
    linked = with_neighbour(versions, CODE_KEY, "changed_at", [], "next", "_next_")
    conflict = F.col("_n") > 1
    return linked.select(
        *CODE_KEY,
        F.col("changed_at").alias("valid_from"),
        F.col("_next_changed_at").alias("valid_to"),
        F.when(conflict, F.lit(None).cast("string")).otherwise(F.col("_v.master_code")).alias("master_code"),
        F.when(conflict, F.lit("conflict")).otherwise(F.col("_v.status")).alias("status"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def code_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping history as validity intervals per dealer code."""
    return mapping_history(read_table(spark, data_dir, "code_map"))


CODE_MAP_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM code_map),
v AS (
  SELECT source, source_code, changed_at, count(*) AS n, min(master_code) AS master_code, min(status) AS status
  FROM d GROUP BY 1, 2, 3
)
SELECT source, source_code, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY source, source_code ORDER BY changed_at) AS valid_to,
       CASE WHEN n > 1 THEN NULL ELSE master_code END AS master_code,
       CASE WHEN n > 1 THEN 'conflict' ELSE status END AS status,
       lead(changed_at) OVER (PARTITION BY source, source_code ORDER BY changed_at) IS NULL AS is_current
FROM v
"""


def dealer_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer, how many listed codes are matched, under review, new, conflicting or unmapped."""
    codes = read_table(spark, data_dir, "party_items").select(*CODE_KEY).distinct()
    cur = current_mapping(read_table(spark, data_dir, "code_map")).select(*CODE_KEY, "status")
    j = codes.join(cur, CODE_KEY, "left")

    def n(status):
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")

    agg = j.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_codes"), n("matched").alias("matched"), n("review").alias("review"),
        n("new").alias("new"), n("conflict").alias("conflict"),
        F.sum(F.when(F.col("status").isNull(), 1).otherwise(0)).cast("bigint").alias("unmapped"),
    )
    return agg.withColumn("share_matched", F.col("matched") / F.col("n_codes"))


DEALER_MAPPING_COVERAGE_SQL = f"""
WITH {CURRENT_MAP_CTE},
codes AS (SELECT DISTINCT source, source_code FROM party_items)
SELECT c.source, count(*) AS n_codes,
       count(*) FILTER (WHERE m.status = 'matched') AS matched,
       count(*) FILTER (WHERE m.status = 'review') AS review,
       count(*) FILTER (WHERE m.status = 'new') AS new,
       count(*) FILTER (WHERE m.status = 'conflict') AS conflict,
       count(*) FILTER (WHERE m.status IS NULL) AS unmapped,
       (count(*) FILTER (WHERE m.status = 'matched')) / count(*) AS share_matched
FROM codes c LEFT JOIN current_map m ON m.source = c.source AND m.source_code = c.source_code
GROUP BY c.source
"""


def sample_codes(current: DataFrame, fraction: float = 0.05) -> DataFrame:
    """A repeatable sample: a code is in it when crc32(source|code) mod 10000 < fraction * 10000."""
    h = F.crc32(F.concat_ws("|", F.col("source"), F.col("source_code"))) % 10000
    return current.where(h < F.lit(fraction * 10000)).select(*CODE_KEY, "status", "master_code", "score")


def sample_review_pairs(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """A repeatable stratified sample of dealer codes for manual audit of their mapping."""
    return sample_codes(current_mapping(read_table(spark, data_dir, "code_map")), fraction)


def reviewer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs judged both same and different, with counts, the latest verdict and the reviewers."""
    rows = read_table(spark, data_dir, "reviewed_pairs").dropDuplicates()
    key = ["source", "source_code", "itemcode"]
    latest = F.max(F.struct(F.col("reviewed_at"), (F.col("verdict") == "different").alias("d"),
                            F.col("verdict").alias("v")))
    agg = rows.groupBy(*key).agg(
        F.sum(F.when(F.col("verdict") == "same", 1).otherwise(0)).cast("bigint").alias("n_same"),
        F.sum(F.when(F.col("verdict") == "different", 1).otherwise(0)).cast("bigint").alias("n_different"),
        latest.alias("_l"),
        F.array_sort(F.collect_set("reviewer")).alias("reviewers"),
    )
    return agg.where((F.col("n_same") > 0) & (F.col("n_different") > 0)).select(
        *key, "n_same", "n_different", F.col("_l.v").alias("latest_verdict"), "reviewers")


REVIEWER_DISAGREEMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviewed_pairs),
r AS (SELECT *, row_number() OVER (PARTITION BY source, source_code, itemcode
                                   ORDER BY reviewed_at DESC, (verdict = 'different') DESC) AS rn FROM d)
SELECT source, source_code, itemcode,
       count(*) FILTER (WHERE verdict = 'same') AS n_same,
       count(*) FILTER (WHERE verdict = 'different') AS n_different,
       max(CASE WHEN rn = 1 THEN verdict END) AS latest_verdict,
       list_sort(list(DISTINCT reviewer) FILTER (WHERE reviewer IS NOT NULL)) AS reviewers
FROM r GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE verdict = 'same') > 0 AND count(*) FILTER (WHERE verdict = 'different') > 0
"""


def party_description_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer codes whose description changed from one listing time to the next."""
    rows = read_table(spark, data_dir, "party_items").dropDuplicates()
    per_time = rows.groupBy(*CODE_KEY, "listed_at").agg(
        F.min(F.struct(F.col("itemdesc").isNull().alias("n"), F.col("itemdesc").alias("d"))).alias("_d"))
    # Each listing time meets the one before it; ordering happens within time
    # buckets, so a code listed very many times is spread over tasks.
    per_time = per_time.select(*CODE_KEY, "listed_at", F.col("_d.d").alias("new_desc"))
    seq = with_neighbour(per_time, CODE_KEY, "listed_at", ["new_desc"], "prev", "_prev_").select(
        *CODE_KEY, "listed_at", "new_desc", F.col("_prev_new_desc").alias("old_desc"),
        F.col("_prev_listed_at").alias("_prev"))
    return seq.where(F.col("_prev").isNotNull() & ~F.col("old_desc").eqNullSafe(F.col("new_desc"))).select(
        *CODE_KEY, F.col("listed_at").alias("changed_at"), "old_desc", "new_desc")


PARTY_DESCRIPTION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM party_items),
t AS (
  SELECT source, source_code, listed_at,
         min(itemdesc) AS descr
  FROM d GROUP BY 1, 2, 3
),
s AS (
  SELECT *, lag(descr) OVER w AS old_desc, lag(listed_at) OVER w AS prev
  FROM t WINDOW w AS (PARTITION BY source, source_code ORDER BY listed_at)
)
SELECT source, source_code, listed_at AS changed_at, old_desc, descr AS new_desc
FROM s WHERE prev IS NOT NULL AND old_desc IS DISTINCT FROM descr
"""

"""Redundant master rows merged into one complete row each, with every reference moved to the code that stays.

Two rows are one product if their descriptions are nearly the same and pack
size, flavour and colour agree. Rows of one such set of attributes are compared
with each other only, and equal texts are linked without scoring them in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoder import normalize_text, with_sparse_vector
from ..functions.text import blank
from ..operators.components import connected_components
from ..operators.knn import similar_pairs, spread
from ..session import run_dir
from ..sources.tables import MASTER_COLUMNS, read_table
from ..sources.vector_store import next_version, version_path
from .catalog import NEAR_DUPLICATE_MASTER_SQL

SAME_COLUMNS = ["pack_size", "flavour", "colour"]


def product_groups(master: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(itemcode, survivor)``: the smallest code among the rows that stand for the same product."""
    same = F.to_json(F.array(*[F.upper(F.trim(F.coalesce(c, F.lit("")))) for c in SAME_COLUMNS]))
    rows = master.select(F.col("itemcode").alias("iid"), same.alias("grp"), normalize_text(F.col("itemdesc")).alias("text")).where("text <> ''")
    firsts = rows.groupBy("grp", "text").agg(F.min("iid").alias("iid"))
    equal = rows.join(firsts.withColumnRenamed("iid", "src"), ["grp", "text"]).where("iid <> src").select("src", F.col("iid").alias("dst"))
    pairs = similar_pairs(with_sparse_vector(spread(firsts), "text").drop("text"), threshold)
    links = equal.unionByName(pairs.select(F.col("qid").alias("src"), F.col("iid").alias("dst")))
    found = connected_components(master.select(F.col("itemcode").alias("node")), links)
    return found.select(F.col("node").alias("itemcode"), F.col("component").alias("survivor"))


def complete_rows(master: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group with ``merged_codes``: each column takes its first value, in code order, that is not blank.

    A row that is alone in its group stays exactly as it is.
    """
    others = [c for c in MASTER_COLUMNS if c != "itemcode"]
    filled = lambda c: F.min(F.when(~blank(F.col(c)), F.struct("itemcode", c)))[c]
    chosen = [F.when(F.count("*") == 1, F.min(c)).otherwise(filled(c)).alias(c) for c in others]
    merged = master.join(groups, "itemcode").groupBy("survivor").agg(*chosen, F.sort_array(F.collect_list("itemcode")).alias("merged_codes"))
    return merged.select(F.col("survivor").alias("itemcode"), *others, "merged_codes")


def move_references(code_map: DataFrame, retired: DataFrame) -> DataFrame:
    """``code_map`` with retired master codes replaced by the code that stays; rows without a master code skip the join."""
    moved = code_map.where("master_code IS NOT NULL").join(retired.withColumnRenamed("itemcode", "master_code"), "master_code", "left")
    moved = moved.withColumn("master_code", F.coalesce("survivor", "master_code")).select(*code_map.columns)
    return moved.unionByName(code_map.where("master_code IS NULL"))


def consolidate(spark: SparkSession, master: DataFrame, code_map: DataFrame, table: str) -> str:
    """Write the consolidated master to ``table`` as a new version and return its folder.

    The folder holds ``retired`` (retired codes with the one that stays),
    ``mapping`` (the mapping with codes that stay) and, written last,
    ``records``, whose success marker completes the version.
    """
    out = version_path(table, next_version(spark, table))
    groups = product_groups(master)
    groups.write.parquet(f"{out}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{out}/groups")
    retired = groups.where("itemcode <> survivor")
    retired.write.parquet(f"{out}/retired")
    move_references(code_map, retired).write.parquet(f"{out}/mapping")
    complete_rows(master, groups).write.parquet(f"{out}/records")
    return out


def consolidate_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master without redundant rows; the stored mapping follows it in the same version."""
    out = consolidate(spark, read_table(spark, data_dir, "master_items"), read_table(spark, data_dir, "code_map"), f"{run_dir(spark, 'consolidate_master')}/catalog")
    return spark.read.parquet(f"{out}/records")


def _consolidate_sql() -> str:
    agree = " AND ".join(f"upper(trim(coalesce(x.{c}, ''))) = upper(trim(coalesce(y.{c}, '')))" for c in SAME_COLUMNS)
    columns = ", ".join(f"CASE WHEN count(*) = 1 THEN min({c}) ELSE arg_min({c}, itemcode) FILTER (WHERE trim({c}) <> '') END AS {c}" for c in MASTER_COLUMNS[1:])
    return f"""
WITH RECURSIVE links AS (
  SELECT code_a AS a, code_b AS b FROM ({NEAR_DUPLICATE_MASTER_SQL}) p
  JOIN master_items x ON x.itemcode = p.code_a JOIN master_items y ON y.itemcode = p.code_b WHERE {agree}),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(a, b) AS (SELECT itemcode, itemcode FROM master_items UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
groups AS (SELECT a AS itemcode, min(b) AS survivor FROM reach GROUP BY a)
SELECT survivor AS itemcode, {columns}, list(itemcode ORDER BY itemcode) AS merged_codes
FROM master_items JOIN groups USING (itemcode) GROUP BY survivor
"""


CONSOLIDATE_MASTER_SQL = _consolidate_sql()

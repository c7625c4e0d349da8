"""Manufacturer names of the audit feed in the master's terms, so that merged products don't split a company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoder import with_sparse_vector
from ..functions.oracle_sql import cosine_ctes, trigram_ctes
from ..functions.text import blank, strip_company
from ..operators.knn import SCALE, nearest, rank_key, spread
from ..sources.tables import read_table
from .feed import _COMPANY0, _COMPANY_SQL


def company_names(feed: DataFrame, master: DataFrame, accept: float = 0.85) -> DataFrame:
    """``(name, spellings, n_items, company, score)`` for every cleaned manufacturer name of ``feed``.

    ``company`` is the most similar company of ``master``, cleaned alike, if it
    reaches ``accept``. Equal names are compared once, however often they occur.
    """
    seen = feed.where(~blank(F.col("manufacture"))).select(
        strip_company(F.col("manufacture")).alias("name"), "manufacture", F.trim("itemcode").alias("item")).where("name <> ''")
    # Distinct pairs first: a name on a large share of all sightings is combined before the shuffle.
    items = seen.select("name", "item").distinct().groupBy("name").agg(F.count("item").alias("n_items"))
    names = seen.select("name", "manufacture").distinct().groupBy("name").agg(F.sort_array(F.collect_list("manufacture")).alias("spellings")).join(items, "name")
    known = master.where(~blank(F.col("company")) & (F.upper(F.trim("company")) != "NA")).select(strip_company(F.col("company")).alias("iid")).where(
        "iid <> ''").distinct()
    encoded = lambda df, c: with_sparse_vector(spread(df.withColumn("_text", F.col(c))), "_text").drop("_text")
    best = nearest(encoded(names.select(F.col("name").alias("qid")), "qid"), encoded(known, "iid"), 1)
    found = best.select(F.col("qid").alias("name"), F.when(rank_key(F.col("score")) >= round(accept * SCALE), F.col("iid")).alias("company"), "score")
    return names.join(found, "name", "left").select("name", "spellings", "n_items", "company", "score")


def match_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manufacturer name of the audit feed with the master company that it stands for."""
    return company_names(read_table(spark, data_dir, "feed_sightings"), read_table(spark, data_dir, "master_items"))


MATCH_MANUFACTURERS_SQL = f"""
WITH seen AS (
  SELECT {_COMPANY_SQL} AS name, manufacture, trim(itemcode) AS item FROM (SELECT *, {_COMPANY0} AS c0 FROM feed_sightings) WHERE trim(manufacture) <> ''),
names AS (SELECT name, list(DISTINCT manufacture ORDER BY manufacture) AS spellings, count(DISTINCT item) AS n_items FROM seen WHERE name <> '' GROUP BY name),
known AS (SELECT DISTINCT {_COMPANY_SQL} AS name FROM (SELECT {_COMPANY0} AS c0 FROM (
  SELECT company AS manufacture FROM master_items WHERE trim(company) <> '' AND upper(trim(company)) <> 'NA'))),
candidates AS (SELECT name FROM known WHERE name <> ''),
""" + trigram_ctes("q", "names", "name", "name") + "," + trigram_ctes("i", "candidates", "name", "name") + "," + cosine_ctes("scores", "q", "i") + """,
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY qid ORDER BY floor(score * 1000000.0 + 0.5) DESC, iid) = 1)
SELECT n.name, spellings, n_items, CASE WHEN floor(score * 1000000.0 + 0.5) >= 850000 THEN iid END AS company, score
FROM names n LEFT JOIN best ON qid = n.name
"""

"""New-items audit feed: ingest, conform to master terms, collapse to items, audit reports.

The feed has one row per (period, store, item) sighting. Exact repeated rows
count once wherever a job counts sightings; per-item aggregates are written so
that Spark combines them map-side, which keeps a store or item that holds a
large share of the feed from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank, clean_text, first_size, last_size, strip_company
from ..session import run_dir
from ..sources.tables import read_table

FEED_COLUMNS = [
    "period", "audittype", "storecode", "dlrcode", "itemcode", "category", "manufacture", "brand",
    "itemdesc", "mrp", "packsize", "packtype", "comments", "image",
]


def _valid_period(p):
    return p.isNotNull() & (p >= 190001) & (p <= 209912) & ((p % 100) >= 1) & ((p % 100) <= 12)


def feed_problems(feed: DataFrame) -> F.Column:
    """The first reason a sighting is invalid, or null for a valid one."""
    return (
        F.when(blank(F.col("itemcode")), "blank_itemcode")
        .when(blank(F.col("storecode")), "blank_storecode")
        .when(blank(F.col("dlrcode")), "blank_dlrcode")
        .when(~_valid_period(F.col("period")), "bad_period")
        .when(F.col("mrp") < 0, "negative_mrp")
    )


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid sightings, every invalid sighting with its reason)."""
    tagged = feed.withColumn("_reason", feed_problems(feed))
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates()
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine


def ingest(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean feed and its quarantine under ``out_dir``; return the clean table."""
    clean, quarantine = split_feed(feed)
    clean.write.parquet(f"{out_dir}/feed")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    return feed.sparkSession.read.parquet(f"{out_dir}/feed")


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit feed without exact repeats and invalid sightings, written as a table."""
    return ingest(read_table(spark, data_dir, "feed_sightings"), run_dir(spark, "ingest_feed"))


INGEST_FEED_SQL = """
SELECT DISTINCT * FROM feed_sightings
WHERE itemcode IS NOT NULL AND trim(itemcode) <> '' AND storecode IS NOT NULL AND trim(storecode) <> ''
  AND dlrcode IS NOT NULL AND trim(dlrcode) <> '' AND period BETWEEN 190001 AND 209912
  AND period % 100 BETWEEN 1 AND 12 AND (mrp IS NULL OR mrp >= 0)
"""


def conform(feed: DataFrame) -> DataFrame:
    """Sightings in master terms: cleaned text, company without legal suffix, parsed sizes."""
    rows = feed.dropDuplicates()
    size, unit = first_size(clean_text(F.col("packsize")))
    dsize, dunit = last_size(clean_text(F.col("itemdesc")))
    out = rows.select(
        "period",
        clean_text(F.col("storecode")).alias("storecode"),
        clean_text(F.col("itemcode")).alias("itemcode"),
        clean_text(F.col("category")).alias("category"),
        strip_company(F.col("manufacture")).alias("company"),
        clean_text(F.col("brand")).alias("brand"),
        clean_text(F.col("itemdesc")).alias("itemdesc"),
        "mrp",
        clean_text(F.col("packtype")).alias("packtype"),
        size.alias("size_ml_g"),
        unit.alias("unit"),
        dsize.alias("desc_size"),
        dunit.alias("_desc_unit"),
        clean_text(F.col("packsize")).alias("_packsize"),
    )
    conflict = (
        F.col("size_ml_g").isNotNull() & F.col("desc_size").isNotNull()
        & ((F.col("size_ml_g") != F.col("desc_size")) | (F.col("unit") != F.col("_desc_unit")))
    )
    return out.withColumn("size_conflict", F.coalesce(conflict, F.lit(False)))


CONFORM_COLUMNS = [
    "period", "storecode", "itemcode", "category", "company", "brand", "itemdesc", "mrp", "packtype",
    "size_ml_g", "unit", "desc_size", "size_conflict",
]


def conform_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed sightings cleaned into master terms, with a flag where sizes disagree."""
    return conform(read_table(spark, data_dir, "feed_sightings")).select(*CONFORM_COLUMNS)


# Reference SQL pieces for the size parser and company clean-up.
_CLEAN = "upper(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"
_SIZE_RE = r"(\d+(?:\.\d+)?)\s*(ML|LTR|KG|L|G)\b"


def _sql_size(text: str) -> tuple[str, str]:
    num = f"TRY_CAST(regexp_extract({text}, '{_SIZE_RE}', 1) AS DOUBLE)"
    u = f"regexp_extract({text}, '{_SIZE_RE}', 2)"
    size = (f"CASE WHEN regexp_extract({text}, '{_SIZE_RE}', 1) = '' THEN NULL "
            f"WHEN {u} IN ('LTR', 'L', 'KG') THEN {num} * 1000 ELSE {num} END")
    unit = (f"CASE WHEN regexp_extract({text}, '{_SIZE_RE}', 1) = '' THEN NULL "
            f"WHEN {u} IN ('ML', 'LTR', 'L') THEN 'ML' ELSE 'G' END")
    return size, unit


_PS = _CLEAN.format(c="packsize")
_DS_LAST = f"coalesce(regexp_extract_all({_CLEAN.format(c='itemdesc')}, '{_SIZE_RE}', 0)[-1], '')"
_SIZE_SQL, _UNIT_SQL = _sql_size(f"coalesce({_PS}, '')")
_DSIZE_SQL, _DUNIT_SQL = _sql_size(_DS_LAST)
_COMPANY0 = f"trim(regexp_replace({_CLEAN.format(c='manufacture')}, '(^|\\s)INTL$', ''))"
_COMPANY_SQL = (
    "CASE " + " ".join(
        f"WHEN regexp_matches(c0, '(^|\\s){s.replace('.', chr(92) + '.')}$') "
        f"THEN trim(regexp_replace(c0, '(^|\\s){s.replace('.', chr(92) + '.')}$', '')) "
        for s in ["PVT LTD", "PVT. LTD.", "PRIVATE LIMITED", "LTD", "INDUSTRIES", "UDYOG"]
    ) + "ELSE c0 END"
)

CONFORMED_SQL = f"""
conformed AS (
  SELECT period, {_CLEAN.format(c='storecode')} AS storecode, {_CLEAN.format(c='itemcode')} AS itemcode,
         {_CLEAN.format(c='category')} AS category, {_COMPANY_SQL} AS company,
         {_CLEAN.format(c='brand')} AS brand, {_CLEAN.format(c='itemdesc')} AS itemdesc, mrp,
         {_CLEAN.format(c='packtype')} AS packtype, {_PS} AS packsize_clean,
         {_SIZE_SQL} AS size_ml_g, {_UNIT_SQL} AS unit, {_DSIZE_SQL} AS desc_size, {_DUNIT_SQL} AS desc_unit
  FROM (SELECT *, {_COMPANY0} AS c0 FROM (SELECT DISTINCT * FROM feed_sightings) d) x
)"""

CONFORM_FEED_SQL = f"""
WITH {CONFORMED_SQL}
SELECT period, storecode, itemcode, category, company, brand, itemdesc, mrp, packtype, size_ml_g, unit,
       desc_size,
       coalesce(size_ml_g IS NOT NULL AND desc_size IS NOT NULL
                AND (size_ml_g <> desc_size OR unit <> desc_unit), FALSE) AS size_conflict
FROM conformed
"""


def size_conflict_report(feed: DataFrame) -> DataFrame:
    c = conform(feed)
    bad = c.where(F.col("size_ml_g").isNull() | F.col("size_conflict"))
    return bad.select(
        "itemcode", F.col("_packsize").alias("packsize"), "itemdesc", "size_ml_g", "desc_size",
        F.when(F.col("size_ml_g").isNull(), "no_size").otherwise("conflict").alias("problem"),
    ).dropDuplicates(["itemcode", "packsize", "itemdesc"])


def size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items whose pack size disagrees with the description's size, or holds no size."""
    return size_conflict_report(read_table(spark, data_dir, "feed_sightings"))


SIZE_CONFLICTS_SQL = f"""
WITH {CONFORMED_SQL}
SELECT DISTINCT itemcode, packsize_clean AS packsize, itemdesc, size_ml_g, desc_size,
       CASE WHEN size_ml_g IS NULL THEN 'no_size' ELSE 'conflict' END AS problem
FROM conformed
WHERE size_ml_g IS NULL OR (desc_size IS NOT NULL AND (size_ml_g <> desc_size OR unit <> desc_unit))
"""


def deletion_flag(mrp: F.Column, comments: F.Column) -> F.Column:
    return F.coalesce(mrp == 0, F.lit(False)) | F.coalesce(F.upper(comments).contains("DELETE"), F.lit(False))


def collapse(feed: DataFrame) -> DataFrame:
    """One row per trimmed item code: stores, sightings, price range, periods, latest text, deletion flag."""
    rows = feed.dropDuplicates().withColumn("_code", F.trim(F.col("itemcode")))
    latest = F.min(F.struct(
        (-F.col("period")).alias("p"), F.col("storecode").alias("s"), F.col("itemdesc").alias("itemdesc"),
        F.col("brand").alias("brand"), F.col("manufacture").alias("manufacture"), F.col("packsize").alias("packsize"),
    ))
    agg = rows.groupBy("_code").agg(
        F.count_distinct("storecode").alias("n_stores"),
        F.count(F.lit(1)).alias("n_sightings"),
        F.min("mrp").alias("min_mrp"),
        F.max("mrp").alias("max_mrp"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        latest.alias("_latest"),
        F.max(deletion_flag(F.col("mrp"), F.col("comments"))).alias("to_delete"),
    )
    return agg.select(
        F.col("_code").alias("itemcode"), "n_stores", "n_sightings", "min_mrp", "max_mrp", "first_period",
        "last_period", "_latest.itemdesc", "_latest.brand", "_latest.manufacture", "_latest.packsize", "to_delete",
    )


def collapse_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed sightings reduced to one row per provisional item code."""
    return collapse(read_table(spark, data_dir, "feed_sightings"))


COLLAPSE_SIGHTINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_sightings),
r AS (
  SELECT trim(itemcode) AS code, *,
         row_number() OVER (PARTITION BY trim(itemcode)
                            ORDER BY period DESC, storecode NULLS FIRST, itemdesc NULLS FIRST, brand NULLS FIRST,
                                     manufacture NULLS FIRST, packsize NULLS FIRST) AS rn
  FROM d
)
SELECT code AS itemcode, count(DISTINCT storecode) AS n_stores, count(*) AS n_sightings,
       min(mrp) AS min_mrp, max(mrp) AS max_mrp, min(period) AS first_period, max(period) AS last_period,
       max(CASE WHEN rn = 1 THEN itemdesc END) AS itemdesc, max(CASE WHEN rn = 1 THEN brand END) AS brand,
       max(CASE WHEN rn = 1 THEN manufacture END) AS manufacture,
       max(CASE WHEN rn = 1 THEN packsize END) AS packsize,
       bool_or(coalesce(mrp = 0, FALSE) OR coalesce(contains(upper(comments), 'DELETE'), FALSE)) AS to_delete
FROM r GROUP BY code
"""


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items sold at two or more prices, with the range and the store at the top price."""
    feed = read_table(spark, data_dir, "feed_sightings").where(F.col("mrp").isNotNull())
    by_price = feed.groupBy(F.trim(F.col("itemcode")).alias("itemcode"), "mrp").agg(
        F.min("storecode").alias("store"))
    agg = by_price.groupBy("itemcode").agg(
        F.min("mrp").alias("min_mrp"),
        F.max("mrp").alias("max_mrp"),
        F.count(F.lit(1)).alias("n_prices"),
        F.max(F.struct("mrp", "store")).alias("_top"),
    )
    return agg.where(F.col("n_prices") >= 2).select(
        "itemcode", "min_mrp", "max_mrp", "n_prices", F.col("_top.store").alias("store_at_max"))


PRICE_SPREAD_SQL = """
WITH p AS (SELECT trim(itemcode) AS itemcode, mrp, min(storecode) AS store
           FROM feed_sightings WHERE mrp IS NOT NULL GROUP BY 1, 2)
SELECT itemcode, min(mrp) AS min_mrp, max(mrp) AS max_mrp, count(*) AS n_prices, arg_max(store, mrp) AS store_at_max
FROM p GROUP BY itemcode HAVING count(*) >= 2
"""


def deletion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items with a zero-price sighting that carries a deletion remark."""
    feed = read_table(spark, data_dir, "feed_sightings")
    flagged = feed.where((F.col("mrp") == 0) & F.upper(F.col("comments")).contains("DELETE")).dropDuplicates()
    return flagged.groupBy(F.trim(F.col("itemcode")).alias("itemcode")).agg(
        F.count(F.lit(1)).alias("n_flagged"), F.max("period").alias("last_period"))


DELETION_CANDIDATES_SQL = """
SELECT trim(itemcode) AS itemcode, count(*) AS n_flagged, max(period) AS last_period
FROM (SELECT DISTINCT * FROM feed_sightings WHERE mrp = 0 AND contains(upper(comments), 'DELETE')) f
GROUP BY 1
"""


def new_items_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional items counted in the period and category where each was first seen."""
    feed = read_table(spark, data_dir, "feed_sightings").withColumn("_code", F.trim(F.col("itemcode")))
    first = feed.groupBy("_code").agg(F.min(F.struct("period", "storecode", "category")).alias("_f")).select(
        "_code", F.col("_f.period").alias("period"), F.col("_f.category").alias("category"))
    stores = feed.select("_code", "period", "storecode")
    joined = first.join(stores, ["_code", "period"])
    return joined.groupBy("period", "category").agg(
        F.count_distinct("_code").alias("n_items"), F.count_distinct("storecode").alias("n_stores"))


NEW_ITEMS_BY_PERIOD_SQL = """
WITH f AS (
  SELECT trim(itemcode) AS code, period, category,
         row_number() OVER (PARTITION BY trim(itemcode) ORDER BY period, storecode NULLS FIRST,
                            category NULLS FIRST) AS rn
  FROM feed_sightings
), first AS (SELECT code, period, category FROM f WHERE rn = 1)
SELECT x.period, x.category, count(DISTINCT x.code) AS n_items, count(DISTINCT s.storecode) AS n_stores
FROM first x JOIN feed_sightings s ON trim(s.itemcode) = x.code AND s.period = x.period
GROUP BY x.period, x.category
"""


def _month_index(p: F.Column) -> F.Column:
    return (F.floor(p / 100) * 12 + p % 100).cast("int")


def late_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items seen again in later periods than their first, and by how many months."""
    feed = read_table(spark, data_dir, "feed_sightings")
    agg = feed.groupBy(F.trim(F.col("itemcode")).alias("itemcode")).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count_distinct("period").alias("n_periods"))
    return agg.where(F.col("last_period") > F.col("first_period")).select(
        "itemcode", "first_period", "last_period",
        (_month_index(F.col("last_period")) - _month_index(F.col("first_period"))).alias("months_late"),
        "n_periods")


LATE_SIGHTINGS_SQL = """
SELECT trim(itemcode) AS itemcode, min(period) AS first_period, max(period) AS last_period,
       CAST((max(period) // 100 * 12 + max(period) % 100) - (min(period) // 100 * 12 + min(period) % 100) AS INTEGER)
         AS months_late,
       count(DISTINCT period) AS n_periods
FROM feed_sightings GROUP BY 1 HAVING max(period) > min(period)
"""


def store_period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and distinct items per store and period."""
    feed = read_table(spark, data_dir, "feed_sightings").dropDuplicates()
    dealers = feed.groupBy("storecode").agg(F.min("dlrcode").alias("dlrcode"))
    activity = feed.groupBy("storecode", "period").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.count_distinct(F.trim(F.col("itemcode"))).alias("n_items"),
    )
    return activity.join(dealers, "storecode").select("storecode", "period", "dlrcode", "n_sightings", "n_items")


STORE_PERIOD_ACTIVITY_SQL = """
SELECT storecode, period, min(min(dlrcode)) OVER (PARTITION BY storecode) AS dlrcode, count(*) AS n_sightings, count(DISTINCT trim(itemcode)) AS n_items
FROM (SELECT DISTINCT * FROM feed_sightings) d GROUP BY storecode, period
"""


def brand_company_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands that the feed attributes to more than one manufacturer."""
    feed = read_table(spark, data_dir, "feed_sightings")
    pairs = feed.select(clean_text(F.col("brand")).alias("brand"),
                        strip_company(F.col("manufacture")).alias("company"))
    pairs = pairs.where(~blank(F.col("brand")) & ~blank(F.col("company"))).distinct()
    agg = pairs.groupBy("brand").agg(F.count(F.lit(1)).alias("n_companies"),
                                     F.array_sort(F.collect_list("company")).alias("companies"))
    return agg.where(F.col("n_companies") >= 2)


BRAND_COMPANY_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {_CLEAN.format(c='brand')} AS brand, {_COMPANY_SQL} AS company
  FROM (SELECT *, {_COMPANY0} AS c0 FROM feed_sightings) x
)
SELECT brand, count(*) AS n_companies, list_sort(list(company)) AS companies
FROM p WHERE brand IS NOT NULL AND brand <> '' AND company IS NOT NULL AND company <> ''
GROUP BY brand HAVING count(*) >= 2
"""


def dealer_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores seen with two or more dealers; empty when every store has one dealer."""
    feed = read_table(spark, data_dir, "feed_sightings")
    pairs = feed.select(F.trim(F.col("storecode")).alias("storecode"), F.trim(F.col("dlrcode")).alias("d")).distinct()
    agg = pairs.groupBy("storecode").agg(F.count(F.lit(1)).alias("n_dealers"),
                                         F.array_sort(F.collect_list("d")).alias("dealers"))
    return agg.where(F.col("n_dealers") >= 2)


DEALER_STORE_CHECK_SQL = """
SELECT storecode, count(*) AS n_dealers, list_sort(list(d)) AS dealers
FROM (SELECT DISTINCT trim(storecode) AS storecode, trim(dlrcode) AS d FROM feed_sightings) p
GROUP BY storecode HAVING count(*) >= 2
"""


def approx_items_per_store(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items per store from mergeable HyperLogLog++ sketches."""
    feed = read_table(spark, data_dir, "feed_sightings")
    return feed.groupBy("storecode").agg(
        F.approx_count_distinct(F.trim(F.col("itemcode")), rsd).cast("bigint").alias("approx_items"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of sighted prices per category."""
    feed = read_table(spark, data_dir, "feed_sightings").dropDuplicates().where(F.col("mrp").isNotNull())
    q = feed.groupBy(F.trim(F.col("category")).alias("category")).agg(
        F.percentile_approx("mrp", [0.5, 0.9], accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    return q.select("category", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"), "n")

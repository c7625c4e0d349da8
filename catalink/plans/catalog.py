"""Master catalog jobs: load and validate, write CSV, fill, cut, compose texts, embed, inspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encoder import with_dense_vector
from ..functions.text import blank, full_text
from ..operators.knn import spread
from ..session import run_dir
from ..sources.catalog import load_master, read_catalog, validate_master, write_catalog
from ..sources.tables import MASTER_COLUMNS, OPTIONAL_MASTER_COLUMNS, read_table, table_path

RECORD_COLUMNS = ["itemcode", "itemdesc", "category", "company", "brand"]


def load_master_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated master catalog: rows with an item code, written as a table; others quarantined."""
    master = load_master(spark, table_path(data_dir, "master_items"))
    valid, quarantine = validate_master(master)
    out = run_dir(spark, "load_master_catalog")
    valid.write.parquet(f"{out}/catalog")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/catalog")


LOAD_MASTER_CATALOG_SQL = """
SELECT * FROM master_items WHERE itemcode IS NOT NULL AND trim(itemcode) <> ''
"""


def write_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master as a headed UTF-8 CSV folder and return it read back as strings.

    Raises ``ValueError`` if a row that is read back differs from what was written.
    """
    master = read_table(spark, data_dir, "master_items")
    path = f"{run_dir(spark, 'write_catalog_csv')}/catalog_csv"
    write_catalog(master, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in master.columns])
    back = read_catalog(spark, path, schema=schema)
    require_same_rows(master, back)
    return back


def require_same_rows(written: DataFrame, back: DataFrame) -> None:
    """Raise unless both tables hold the same rows, each as often."""
    cols = written.columns
    sides = written.select(*[F.col(c).cast("string") for c in cols], F.lit(1).alias("_side")).unionByName(
        back.select(*cols, F.lit(-1).alias("_side")))
    differing = sides.groupBy(*cols).agg(F.sum("_side").alias("_side")).where(F.col("_side") != 0).limit(3).collect()
    if differing:
        raise ValueError(f"rows changed on their way through the file: {differing}")


WRITE_CATALOG_CSV_SQL = "SELECT * FROM master_items"


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master column as a string with nulls replaced by ''."""
    return fill_empty(read_table(spark, data_dir, "master_items"))


def fill_empty(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Cast the listed columns (all by default) to string and replace nulls with ''."""
    cols = df.columns if cols is None else cols
    return df.select(*[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in cols else F.col(c) for c in df.columns
    ])


FILL_MISSING_SQL = "SELECT " + ", ".join(f"coalesce({c}, '') AS {c}" for c in MASTER_COLUMNS) + " FROM master_items"


def drop_tail_rows(df: DataFrame, n: int, order_by: str = "itemcode") -> DataFrame:
    """Every row except the ``n`` greatest values of ``order_by``.

    The tail is found with a top-``n`` sort, which keeps at most ``n`` rows per
    partition, and removed with an anti-join; no single-partition window is needed.
    """
    if n < 0:
        raise ValueError("n must be at least 0")
    if n == 0:
        return df
    tail = df.select(order_by).orderBy(F.col(order_by).desc()).limit(n)
    return df.join(tail, order_by, "left_anti")


def drop_tail(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The master without its last ``n`` rows in item-code order."""
    master = read_table(spark, data_dir, "master_items").select(*RECORD_COLUMNS)
    return drop_tail_rows(master, n)


DROP_TAIL_SQL = """
SELECT itemcode, itemdesc, category, company, brand FROM master_items
WHERE itemcode NOT IN (SELECT itemcode FROM master_items ORDER BY itemcode DESC LIMIT 100)
"""

DEFAULT_DROP = OPTIONAL_MASTER_COLUMNS + ["image"]


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop listed columns, ignoring names that are absent."""
    return df.drop(*[c for c in cols if c in df.columns])


def drop_optional_columns(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The master without its optional columns."""
    return drop_columns(read_table(spark, data_dir, "master_items"), DEFAULT_DROP if cols is None else cols)


DROP_OPTIONAL_COLUMNS_SQL = "SELECT itemcode, itemdesc, category, company, brand FROM master_items"


def compose_texts(df: DataFrame) -> DataFrame:
    """``text_desc`` (description) and ``text_full`` (description, code, category, company, brand)."""
    return df.select(
        "itemcode",
        F.coalesce(F.col("itemdesc"), F.lit("")).alias("text_desc"),
        full_text(df).alias("text_full"),
    )


def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two texts embedded for each master product."""
    return compose_texts(read_table(spark, data_dir, "master_items"))


COMPOSE_TEXT_SQL = """
SELECT itemcode, coalesce(itemdesc, '') AS text_desc,
       coalesce(itemdesc, '') || ' ' || coalesce(itemcode, '') || ' ' || coalesce(category, '') || ' '
       || coalesce(company, '') || ' ' || coalesce(brand, '') AS text_full
FROM master_items
"""


def vector_records(df: DataFrame, namespace: str = "desc") -> DataFrame:
    """Stored-vector records without vectors: ``namespace``, ``id`` and the row as ``metadata``."""
    valid = df.where(~blank(F.col("itemcode")))
    meta = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in RECORD_COLUMNS])
    return valid.select(
        F.lit(namespace).alias("namespace"),
        F.concat(F.lit(namespace + "_"), F.col("itemcode")).alias("id"),
        meta.alias("metadata"),
    )


def to_vector_records(spark: SparkSession, data_dir: str, namespace: str = "desc") -> DataFrame:
    """Master rows as stored-vector records under ``namespace``."""
    return vector_records(read_table(spark, data_dir, "master_items"), namespace)


TO_VECTOR_RECORDS_SQL = """
SELECT 'desc' AS namespace, 'desc_' || itemcode AS id,
       struct_pack(itemcode := coalesce(itemcode, ''), itemdesc := coalesce(itemdesc, ''),
                   category := coalesce(category, ''), company := coalesce(company, ''),
                   brand := coalesce(brand, '')) AS metadata
FROM master_items WHERE itemcode IS NOT NULL AND trim(itemcode) <> ''
"""


def embed_master(master: DataFrame) -> DataFrame:
    """``(itemcode, embedding, norm)``: the dense trigram count vector of each description."""
    return with_dense_vector(spread(master.select("itemcode", "itemdesc")), "itemdesc").select(
        "itemcode", "embedding", "norm")


def embed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master description embedded with the offline trigram encoder."""
    return embed_master(read_table(spark, data_dir, "master_items"))


def text_quality(master: DataFrame) -> DataFrame:
    d = F.col("itemdesc")
    flags = master.select(
        "itemcode",
        blank(d).alias("missing"),
        F.coalesce((d != F.trim(d)) | d.contains("  "), F.lit(False)).alias("padded"),
        F.coalesce(d.rlike("[^\\x00-\\x7F]"), F.lit(False)).alias("non_ascii"),
        F.coalesce(d.contains('"') | d.contains("\\"), F.lit(False)).alias("stray"),
        (blank(F.col("company")) | (F.upper(F.trim(F.col("company"))) == "NA")).alias("company_na"),
    )
    return flags.where(F.col("missing") | F.col("padded") | F.col("non_ascii") | F.col("stray") | F.col("company_na"))


def master_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows whose description cannot be embedded or matched reliably, with the reasons."""
    return text_quality(read_table(spark, data_dir, "master_items"))


MASTER_TEXT_QUALITY_SQL = r"""
WITH f AS (
  SELECT itemcode,
         itemdesc IS NULL OR trim(itemdesc) = '' AS missing,
         coalesce(itemdesc <> trim(itemdesc) OR contains(itemdesc, '  '), FALSE) AS padded,
         coalesce(regexp_matches(itemdesc, '[^\x00-\x7F]'), FALSE) AS non_ascii,
         coalesce(contains(itemdesc, '"') OR contains(itemdesc, '\'), FALSE) AS stray,
         company IS NULL OR trim(company) = '' OR upper(trim(company)) = 'NA' AS company_na
  FROM master_items
)
SELECT * FROM f WHERE missing OR padded OR non_ascii OR stray OR company_na
"""


def launch_dates(master: DataFrame) -> DataFrame:
    s = F.trim(F.col("launchdate"))
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date"))
    dmy = F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(s, F.lit("dd/MM/yyyy")).cast("date"))
    return master.select(
        "itemcode",
        F.coalesce(iso, dmy).alias("launch_date"),
        F.when(iso.isNotNull(), "iso").when(dmy.isNotNull(), "dmy").alias("fmt"),
    )


def parse_launch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master launch dates in either written format, read into dates; unreadable ones null."""
    return launch_dates(read_table(spark, data_dir, "master_items"))


PARSE_LAUNCH_DATES_SQL = r"""
WITH p AS (
  SELECT itemcode,
         CASE WHEN regexp_full_match(trim(launchdate), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(trim(launchdate), '%Y-%m-%d')::DATE END AS iso,
         CASE WHEN regexp_full_match(trim(launchdate), '\d{2}/\d{2}/\d{4}')
              THEN try_strptime(trim(launchdate), '%d/%m/%Y')::DATE END AS dmy
  FROM master_items
)
SELECT itemcode, coalesce(iso, dmy) AS launch_date,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN dmy IS NOT NULL THEN 'dmy' END AS fmt
FROM p
"""


def rollup_counts(master: DataFrame) -> DataFrame:
    g = master.rollup("category", "company", "brand").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("brand").alias("n_brands"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return g.select(level.alias("level"), "category", "company", "brand", "n_items", "n_brands")


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master product counts by category > company > brand with subtotals and a grand total."""
    return rollup_counts(read_table(spark, data_dir, "master_items"))


CATALOG_ROLLUP_SQL = """
SELECT CAST(3 - (grouping(category) + grouping(company) + grouping(brand)) AS INTEGER) AS level,
       category, company, brand, count(*) AS n_items, count(DISTINCT brand) AS n_brands
FROM master_items GROUP BY ROLLUP (category, company, brand)
"""


def near_duplicates(master: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Pairs of master codes (``code_a < code_b``) whose descriptions score at least ``threshold``."""
    from ..functions.encoder import with_sparse_vector
    from ..operators.knn import similar_pairs

    # The pack size travels in the id, behind a character that sorts before all others, so that pairs need no join to learn it.
    end = "\0"
    named = F.concat_ws(end, "itemcode", F.upper(F.trim(F.col("pack_size"))))
    texts = spread(master.where("itemcode IS NOT NULL").select(named.alias("iid"), F.lit(0).alias("grp"), "itemdesc"))
    pairs = similar_pairs(with_sparse_vector(texts, "itemdesc").drop("itemdesc"), threshold)
    code = lambda name: F.substring_index(name, end, 1)
    size = lambda name: F.when(F.contains(F.col(name), F.lit(end)), F.substring_index(name, end, -1))
    return pairs.select(code("qid").alias("code_a"), code("iid").alias("code_b"), "score",
                        F.coalesce(size("qid") == size("iid"), F.lit(False)).alias("same_size")).where("code_a < code_b")


def near_duplicate_master(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Pairs of master products whose descriptions are nearly identical."""
    return near_duplicates(read_table(spark, data_dir, "master_items"), threshold)


def _near_duplicate_sql() -> str:
    from ..functions.oracle_sql import cosine_ctes, trigram_ctes

    return ("WITH " + trigram_ctes("a", "master_items", "itemcode", "itemdesc") + ","
            + cosine_ctes("scores", "a", "a") + """
SELECT s.qid AS code_a, s.iid AS code_b, s.score,
       coalesce(upper(trim(x.pack_size)) = upper(trim(y.pack_size)), FALSE) AS same_size
FROM scores s JOIN a_norms na ON na.id = s.qid JOIN a_norms nb ON nb.id = s.iid
JOIN master_items x ON x.itemcode = s.qid JOIN master_items y ON y.itemcode = s.iid
WHERE s.qid < s.iid AND s.score >= 0.95 AND na.norm > 0 AND nb.norm > 0
""")


NEAR_DUPLICATE_MASTER_SQL = _near_duplicate_sql()

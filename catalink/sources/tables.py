"""Named tables of a catalog data folder, read with explicit schemas.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reading with a declared schema keeps types stable when files are written by
other tools, and lets a job check its required columns from the footer before
it scans any rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()

MASTER_COLUMNS = [
    "itemcode", "itemdesc", "category", "company", "brand", "catcode", "packaging", "flavour",
    "colour", "quantity", "uomdesc", "pack_size", "launchdate", "audittype",
]
REQUIRED_MASTER_COLUMNS = ["itemcode", "itemdesc", "category", "company", "brand"]
OPTIONAL_MASTER_COLUMNS = [c for c in MASTER_COLUMNS if c not in REQUIRED_MASTER_COLUMNS]

MASTER_ITEMS = T.StructType([T.StructField(c, S) for c in MASTER_COLUMNS])

FEED_SIGHTINGS = T.StructType([
    T.StructField("period", T.IntegerType()),
    T.StructField("audittype", T.IntegerType()),
    T.StructField("storecode", S),
    T.StructField("dlrcode", S),
    T.StructField("itemcode", S),
    T.StructField("category", S),
    T.StructField("manufacture", S),
    T.StructField("brand", S),
    T.StructField("itemdesc", S),
    T.StructField("mrp", T.DecimalType(12, 2)),
    T.StructField("packsize", S),
    T.StructField("packtype", S),
    T.StructField("comments", S),
    T.StructField("image", S),
])

PARTY_ITEMS = T.StructType([
    T.StructField("source", S),
    T.StructField("source_code", S),
    T.StructField("itemdesc", S),
    T.StructField("company", S),
    T.StructField("brand", S),
    T.StructField("packsize", S),
    T.StructField("listed_at", TS),
])

CODE_MAP = T.StructType([
    T.StructField("source", S),
    T.StructField("source_code", S),
    T.StructField("master_code", S),
    T.StructField("score", T.DoubleType()),
    T.StructField("status", S),
    T.StructField("changed_at", TS),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("source", S),
    T.StructField("source_code", S),
    T.StructField("quantity", T.LongType()),
    T.StructField("ordered_at", TS),
])

MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("source", S),
    T.StructField("source_code", S),
    T.StructField("ts", TS),
    T.StructField("quantity", T.LongType()),
    T.StructField("loaded_at", TS),
])

VECTOR_METADATA = T.StructType([
    T.StructField("itemcode", S),
    T.StructField("itemdesc", S),
    T.StructField("category", S),
    T.StructField("company", S),
    T.StructField("brand", S),
    T.StructField("score", T.DoubleType()),
])

VECTOR_UPDATES = T.StructType([
    T.StructField("namespace", S),
    T.StructField("id", S),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("metadata", VECTOR_METADATA),
    T.StructField("seq", T.LongType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("text", S),
    T.StructField("namespace", S),
    T.StructField("asked_at", TS),
])

REVIEWED_PAIRS = T.StructType([
    T.StructField("source", S),
    T.StructField("source_code", S),
    T.StructField("itemcode", S),
    T.StructField("verdict", S),
    T.StructField("reviewer", S),
    T.StructField("reviewed_at", TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "master_items": MASTER_ITEMS,
    "feed_sightings": FEED_SIGHTINGS,
    "party_items": PARTY_ITEMS,
    "code_map": CODE_MAP,
    "order_lines": ORDER_LINES,
    "movements": MOVEMENTS,
    "vector_updates": VECTOR_UPDATES,
    "search_requests": SEARCH_REQUESTS,
    "reviewed_pairs": REVIEWED_PAIRS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the Parquet footer; no rows are read."""
    return spark.read.parquet(path).schema.fieldNames()


def require_columns(spark: SparkSession, path: str, required: list[str]) -> None:
    present = set(stored_columns(spark, path))
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)

"""Master catalog files: headed CSV in and out, and the validated catalog table.

CSV options are explicit on both sides. Quotes are escaped by doubling them,
so a field that ends in a backslash survives; the writer keeps leading and
trailing spaces; an empty string is written as ``""`` and a null as nothing,
so the two stay distinguishable when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import blank
from .csv_ranges import read_records
from .tables import MASTER_ITEMS, REQUIRED_MASTER_COLUMNS, require_columns

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
}
# The writer spells an empty string as a quoted empty field and a null as an
# unquoted empty one. Spark's reader nulls every value equal to nullValue, so a
# quoted empty field is read as a control-character marker and mapped back to ''.
WRITE_EMPTY = '""'
READ_EMPTY = "\u0001"

# Characters that Windows-1252 places in 0x80-0x9F, where ISO-8859-1 has
# control codes, in byte order; "?" marks the five unassigned bytes.
CP1252_HIGH = "€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ"
LATIN1_HIGH = "".join(chr(c) for c in range(0x80, 0xA0))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


def read_catalog(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 encoding: str = "UTF-8", in_ranges: bool = False) -> DataFrame:
    """Read a headed catalog CSV with a declared schema (all strings by default).

    ``in_ranges`` lets many tasks share a large file, also if quoted fields
    hold line breaks; it reads the file twice, and line order is not kept.

    ``encoding="windows-1252"`` reads the bytes as ISO-8859-1 and maps the
    0x80-0x9F range to the Windows-1252 characters, since Spark's reader does
    not accept that charset by name.
    """
    if schema is None:
        header = spark.read.options(**CSV_OPTIONS, emptyValue=READ_EMPTY).csv(path).schema.fieldNames()
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    cp1252 = encoding.lower().replace("_", "-") in ("windows-1252", "cp1252")
    opts = dict(CSV_OPTIONS, emptyValue=READ_EMPTY, encoding="ISO-8859-1" if cp1252 else encoding)
    if in_ranges:
        parse = {k: opts[k] for k in ("quote", "escape", "nullValue", "emptyValue", "multiLine")}
        records = read_records(spark, path, opts["encoding"])
        df = records.select(F.from_csv("record", _ddl(schema), parse).alias("r")).select("r.*")
    else:
        df = spark.read.options(**opts).schema(schema).csv(path)
    df = df.select(*[
        F.when(F.col(f.name) == READ_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])
    if cp1252:
        pairs = [(a, b) for a, b in zip(LATIN1_HIGH, CP1252_HIGH) if b != "?"]
        src = "".join(a for a, _ in pairs)
        dst = "".join(b for _, b in pairs)
        df = df.select(*[
            F.translate(F.col(f.name), src, dst).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ])
    return df


def write_catalog(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write a headed CSV folder without a row index, keeping padding, quotes and backslashes."""
    (df.write.mode("errorifexists")
       .options(**CSV_OPTIONS)
       .option("emptyValue", WRITE_EMPTY)
       .option("encoding", encoding)
       .option("quoteAll", "false")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def validate_master(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split master rows into (valid, quarantined): a valid row carries a non-blank item code."""
    bad = blank(F.col("itemcode"))
    quarantine = df.where(bad).withColumn(
        "reason", F.when(F.col("itemcode").isNull(), "missing_itemcode").otherwise("blank_itemcode"))
    return df.where(~bad), quarantine


def load_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a master Parquet table after checking its required columns in the footer."""
    require_columns(spark, path, REQUIRED_MASTER_COLUMNS)
    present = spark.read.parquet(path).schema.fieldNames()
    fields = [f for f in MASTER_ITEMS.fields if f.name in present]
    extra = [c for c in present if c not in {f.name for f in fields}]
    df = spark.read.schema(T.StructType(fields)).parquet(path) if not extra else spark.read.parquet(path)
    return df

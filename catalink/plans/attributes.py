"""Attributes of dealers' products in the master's own terms, read from their descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text, first_size, key_text, last_size
from ..operators.phrases import longest_phrases
from ..sources.tables import read_table
from .feed import _DS_LAST, _PS, _sql_size
from .mapping import CODE_KEY

PHRASE_COLUMNS = ["flavour", "colour", "packaging"]


def describe_listings(party: DataFrame, master: DataFrame) -> DataFrame:
    """Flavour, colour, packaging and pack size of each dealer code's current listing.

    The first three are the longest value of that master column whose words
    stand in the description. The size is the first one in the pack-size column,
    else the last one in the description.
    """
    newest = F.min(F.struct(-F.unix_micros("listed_at"), F.col("itemdesc").isNull(), "itemdesc", F.col("packsize").isNull(), "packsize"))
    listings = party.groupBy(*CODE_KEY).agg(newest.alias("_p")).select(*CODE_KEY, "_p.itemdesc", "_p.packsize")
    values = master.select(F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), key_text(F.col(c)).alias("phrase")) for c in PHRASE_COLUMNS])).alias("v"))
    found = longest_phrases(key_text(F.col("itemdesc")), values.select("v.*"), PHRASE_COLUMNS)
    size, unit = first_size(clean_text(F.col("packsize")))
    other_size, other_unit = last_size(clean_text(F.col("itemdesc")))
    return listings.select(*CODE_KEY, *found, F.coalesce(size, other_size).alias("size_ml_g"), F.coalesce(unit, other_unit).alias("unit"))


def describe_party_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of every dealer code, for complete master rows of new products."""
    return describe_listings(read_table(spark, data_dir, "party_items"), read_table(spark, data_dir, "master_items"))


def _describe_sql() -> str:
    key = "trim(regexp_replace(upper({}), '[^A-Z0-9]+', ' ', 'g'))"
    (size, unit), (other_size, other_unit) = _sql_size(f"coalesce({_PS}, '')"), _sql_size(_DS_LAST)
    values = " UNION ".join(f"SELECT '{c}' AS kind, {key.format(c)} AS v FROM master_items" for c in PHRASE_COLUMNS)
    best = ", ".join(f"arg_min(v, struct_pack(n := -length(v), v := v)) FILTER (WHERE kind = '{c}') AS {c}" for c in PHRASE_COLUMNS)
    return f"""
WITH listing AS (
  SELECT *, {key.format('itemdesc')} AS words FROM party_items
  QUALIFY row_number() OVER (PARTITION BY source, source_code ORDER BY listed_at DESC, itemdesc NULLS LAST, packsize NULLS LAST) = 1),
texts AS (SELECT DISTINCT words FROM listing),
found AS (SELECT words, {best} FROM texts JOIN ({values}) v ON v.v <> '' AND contains(' ' || words || ' ', ' ' || v.v || ' ') GROUP BY words)
SELECT source, source_code, {', '.join(PHRASE_COLUMNS)},
       coalesce({size}, {other_size}) AS size_ml_g, coalesce({unit}, {other_unit}) AS unit
FROM listing LEFT JOIN found USING (words)
"""


DESCRIBE_PARTY_ITEMS_SQL = _describe_sql()

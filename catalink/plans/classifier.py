"""Learned matching: is a dealer code and a master code the same product?

Features come only from the two products' own columns: description cosine
under the trigram encoder, word overlap, agreement of parsed pack sizes (from
the size columns and from the descriptions), brand agreement and whether the
master's flavour appears in the dealer's text. A gradient-boosted tree model
from Spark MLlib is trained on the reviewed pairs outside the held-out fifth
(chosen by crc32 of the pair) and scores every pair.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank, clean_text, first_size, key_text, last_size
from ..session import stored
from ..sources.tables import read_table
from .mapping import current_listings
from .reconcile import pair_scores, truth_pairs

PAIR = ["source", "source_code", "itemcode"]

FEATURES = [
    "cosine", "word_jaccard", "words_shared", "size_known", "size_equal", "desc_size_equal", "brand_equal",
    "brand_in_text", "flavour_known", "flavour_in_text", "len_ratio",
]


def _agree(a_size, a_unit, b_size, b_unit):
    known = a_size.isNotNull() & b_size.isNotNull()
    return known.cast("double"), F.when(known, ((a_size == b_size) & (a_unit == b_unit)).cast("double")) \
        .otherwise(F.lit(0.5))


def pair_features(pairs: DataFrame, party: DataFrame, master: DataFrame) -> DataFrame:
    """``pairs`` (source, source_code, itemcode, ...) with the feature columns added."""
    scored = pair_scores(pairs.select(*PAIR).distinct(), party, master).withColumnRenamed("score", "_cos")
    listing = current_listings(party).select("source", "source_code", F.col("itemdesc").alias("p_desc"),
                                             F.col("packsize").alias("p_size"), F.col("brand").alias("p_brand"))
    m = master.select("itemcode", F.col("itemdesc").alias("m_desc"), F.col("pack_size").alias("m_size"),
                      F.col("brand").alias("m_brand"), F.col("flavour").alias("m_flavour"))
    j = scored.join(listing, ["source", "source_code"], "left").join(m, "itemcode", "left")
    pw = F.array_distinct(F.split(key_text(F.coalesce(F.col("p_desc"), F.lit(""))), " "))
    mw = F.array_distinct(F.split(key_text(F.coalesce(F.col("m_desc"), F.lit(""))), " "))
    inter = F.size(F.array_intersect(pw, mw)).cast("double")
    union = F.size(F.array_union(pw, mw)).cast("double")
    ps, pu = first_size(F.col("p_size"))
    ms, mu = first_size(F.col("m_size"))
    ds, du = last_size(F.col("p_desc"))
    known, equal = _agree(ps, pu, ms, mu)
    _, desc_equal = _agree(ds, du, ms, mu)
    p_text = clean_text(F.coalesce(F.col("p_desc"), F.lit("")))
    flav = clean_text(F.col("m_flavour"))
    p_len = F.length(F.coalesce(F.col("p_desc"), F.lit("")))
    m_len = F.length(F.coalesce(F.col("m_desc"), F.lit("")))
    feats = j.select(
        *PAIR,
        F.coalesce(F.col("_cos"), F.lit(0.0)).alias("cosine"),
        F.when(union > 0, inter / union).otherwise(0.0).alias("word_jaccard"),
        inter.alias("words_shared"),
        known.alias("size_known"), equal.alias("size_equal"), desc_equal.alias("desc_size_equal"),
        F.coalesce((key_text(F.col("p_brand")) == key_text(F.col("m_brand"))).cast("double"), F.lit(0.5))
        .alias("brand_equal"),
        F.coalesce(p_text.contains(clean_text(F.col("m_brand"))).cast("double"), F.lit(0.5)).alias("brand_in_text"),
        (~blank(F.col("m_flavour"))).cast("double").alias("flavour_known"),
        F.when(~blank(F.col("m_flavour")), p_text.contains(flav).cast("double")).otherwise(F.lit(0.5))
        .alias("flavour_in_text"),
        F.when(F.greatest(p_len, m_len) > 0, F.least(p_len, m_len) / F.greatest(p_len, m_len)).otherwise(0.0)
        .alias("len_ratio"),
    )
    return pairs.join(feats, PAIR, "left")


def held_out(c_source: F.Column, c_code: F.Column, c_item: F.Column) -> F.Column:
    """True for the fifth of pairs kept out of training: crc32 of the concatenated key is 0 mod 5."""
    return (F.crc32(F.concat(c_source, c_code, c_item)) % 5) == 0


def learn_matches(reviewed: DataFrame, party: DataFrame, master: DataFrame, seed: int = 11) -> DataFrame:
    labels = truth_pairs(reviewed).select(*PAIR, (F.col("verdict") == "same").cast("int").alias("label"))
    # Written once: training runs hundreds of jobs, and each would carry the joins and all their partitions.
    data = stored(pair_features(labels, party, master).withColumn(
        "held_out", held_out(F.col("source"), F.col("source_code"), F.col("itemcode"))), "pair_features")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, seed=seed,
                          stepSize=0.1)
    fitted = Pipeline(stages=[assembler, model]).fit(data.where(~F.col("held_out")))
    scored = fitted.transform(data)
    return scored.select(*PAIR, "label", vector_to_array("probability")[1].alias("p_same"), "held_out")


def learn_match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A same-product classifier trained on reviewed pairs; every reviewed pair scored."""
    return learn_matches(read_table(spark, data_dir, "reviewed_pairs"), read_table(spark, data_dir, "party_items"),
                         read_table(spark, data_dir, "master_items"))

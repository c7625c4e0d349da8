"""Line dedup: lines that many documents share stay in one document only.

Boilerplate such as navigation bars and notices repeats across a corpus. Each
line becomes two 64-bit hashes with its document and position. The hashes are
range-partitioned together with a band of document ids, so that even a line
found in every document spreads over many partitions, and sorted by document
(newest first) and position. One ordered pass marks a line's first occurrence
in each document; grouped sums of the marks, combined before the shuffle, give
the number of documents and the newest one for every line. What returns to the
documents is a bitmap with one bit for each line, never text.

Everything is DataFrame functions, without Python on the executors.

Defined cases: a null or empty text is one empty line; rows with a null id
keep all their lines and count for no other row; exactly repeated rows count
as one document; extra columns are carried through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import BLANKS, ascii_lower, table

#: Document ids are banded by dropping this many low bits: at most 4,096 documents of a line share a band.
BAND_BITS = 12


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """(h1, h2, band, doc_id, pos) for every line of at least ``min_chars`` characters, in scan order."""
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    trimmed = lines.select("doc_id", "pos", F.btrim("line", F.lit(BLANKS)).alias("line")).where(F.length("line") >= min_chars)
    keyed = trimmed.select("doc_id", "pos", ascii_lower(F.col("line")).alias("key"))
    hashed = keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                          F.shiftright("doc_id", BAND_BITS).alias("band"), "doc_id", "pos")
    return hashed.repartitionByRange("h1", "h2", "band").sortWithinPartitions("h1", "h2", "band", F.desc("doc_id"), "pos")


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, dropped array<bigint>, n_dropped) for every document that loses lines.

    Line ``i`` goes when bit ``i % 64`` of ``dropped[i div 64]`` is set; words
    after the last set bit are left out.
    """
    ordered = line_hashes(docs, min_chars)
    scan = Window.partitionBy("h1", "h2", "band").orderBy(F.desc("doc_id"), "pos")
    before = F.lag("doc_id").over(scan)
    marked = ordered.withColumn("is_first", (before.isNull() | (before != F.col("doc_id"))).cast("long"))
    shared = marked.groupBy("h1", "h2").agg(
        F.sum("is_first").alias("n_docs"), F.max("doc_id").alias("newest")).where(F.col("n_docs") >= min_docs)
    dropped = ordered.join(shared, ["h1", "h2"]).where(F.col("doc_id") != F.col("newest"))
    words = dropped.groupBy("doc_id", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    sparse = words.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("marks"))
    # Fill the gaps between the words that have bits, so that a line finds its word by position.
    gaps = F.zip_with("marks", F.expr("concat(array(-1), slice(marks.word, 1, size(marks) - 1))"), lambda mark, last: F.concat(
        F.array_repeat(F.lit(0).cast("long"), mark["word"] - last - 1), F.array(mark["bits"])))
    return sparse.select("doc_id", F.flatten(gaps).alias("dropped"), F.aggregate(
        "marks", F.lit(0).cast("long"), lambda n, mark: n + F.bit_count(mark["bits"])).alias("n_dropped"))


def _with_kept_text(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``docs`` with the struct column ``_found``: kept_text and n_dropped."""
    bitmaps = dropped_line_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"), F.col("n_dropped").alias("_n"))
    joined = docs.join(bitmaps, docs["doc_id"] == bitmaps["_id"], "left")
    kept = F.filter(_lines(docs["text"]), lambda line, i: F.coalesce(
        F.getbit(F.get("_dropped", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0)
    text = F.when(F.col("_n") > 0, F.array_join(kept, "\n")).otherwise(F.coalesce(docs["text"], F.lit("")))
    return joined.select(*[docs[c] for c in docs.columns], F.struct(
        text.alias("kept_text"), F.coalesce("_n", F.lit(0)).cast("long").alias("n_dropped")).alias("_found"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share, but for the one with the largest id.

    Lines are compared without surrounding white space and with A-Z in lower
    case. ``n_chars``, where present, follows the new text.
    """
    found = _with_kept_text(docs, min_chars, min_docs)
    new = {"text": F.col("_found.kept_text"), "n_chars": F.length("_found.kept_text").cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its lines, how many of them go as shared ones, and the digest of the text that stays."""
    found = _with_kept_text(table(spark, data_dir, "documents").select("doc_id", "text"), 20, 3)
    return found.select("doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), "_found.n_dropped",
                        F.sha2(F.col("_found.kept_text").cast("binary"), 256).alias("kept_sha256"))

"""Stored vector tables: versioned Parquet folders partitioned by namespace.

Layout of a table folder::

    <table>/_meta/                 one row: width, metric, encoder
    <table>/v=00000001/records/namespace=desc/part-*.parquet
    <table>/v=00000001/_quarantine/ rejected updates with a reason
    <table>/v=00000001/_staged/    the updates as given, only while the version is written
    <table>/v=00000001/_whole      present if readers need no older version

An upsert writes only the ids it was given, as a new version, so its cost
follows the batch and not the table. Readers merge the versions since the last
whole one; after ``MAX_CHANGES`` versions an upsert writes the whole table once,
which bounds what a reader has to merge. Versions are never rewritten or
removed, so a failed write leaves the table as it was; a version counts once its
records carry a ``_SUCCESS`` marker, and filters on ``namespace`` prune
partitions. One writer per table is assumed; removing old versions is left to
the table's owner.

A stored row with ``conflict`` set has no vector: it marks an id left out
because differing rows tie on its newest ``seq``. A row with neither vector nor
``conflict`` marks a deleted id; it takes part in every merge, so an older
record can't bring the id back.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["namespace", "id", "embedding", "metadata", "seq"]
#: Versions that hold changes only before an upsert writes the whole table again.
MAX_CHANGES = 20
#: Rows of one part of a merge, and the most parts: up to so many, Spark writes rows straight to their parts and sorts none before.
PART_ROWS, MOST_PARTS = 5_000, 200
#: Each file tells which ids it can't hold, by a Bloom filter as large as its ids need.
ID_FILTERS = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


class TableMismatch(ValueError):
    """A vector table was opened with a width, metric or encoder other than its own."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, table: str) -> tuple[list[int], list[int]]:
    """(every version folder, the versions whose record write finished)."""
    jvm, p, fs = _fs(spark, table)
    if not fs.exists(p):
        return [], []
    every, done = [], []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v="):
            every.append(int(name[2:]))
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "records/_SUCCESS")
            if fs.exists(marker):
                done.append(int(name[2:]))
    return sorted(every), sorted(done)


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` whose write finished."""
    return _versions(spark, table)[1]


def next_version(spark: SparkSession, table: str) -> int:
    """The number a new version of ``table`` takes: one above every folder, finished or not."""
    every, _ = _versions(spark, table)
    return (every[-1] + 1) if every else 1


def version_path(table: str, version: int) -> str:
    return f"{table}/v={version:08d}"


def check_meta(spark: SparkSession, table: str, width: int, metric: str, encoder: str) -> bool:
    """Whether ``table`` exists; it is an error if it holds another width, metric or encoder."""
    meta_path = f"{table}/_meta"
    jvm, p, fs = _fs(spark, meta_path)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(meta_path, "_SUCCESS")):
        return False
    row = spark.read.parquet(meta_path).first()
    found = (row["width"], row["metric"], row["encoder"])
    if found != (width, metric, encoder):
        raise TableMismatch(f"{table} holds width={found[0]} metric={found[1]} encoder={found[2]}, "
                            f"not width={width} metric={metric} encoder={encoder}")
    return True


def ensure_meta(spark: SparkSession, table: str, width: int, metric: str, encoder: str) -> None:
    """Record the table's width, metric and encoder, or check them if already recorded."""
    meta_path = f"{table}/_meta"
    if check_meta(spark, table, width, metric, encoder):
        return
    spark.createDataFrame([(width, metric, encoder)], "width int, metric string, encoder string") \
        .coalesce(1).write.mode("errorifexists").parquet(meta_path)


def table_meta(spark: SparkSession, table: str):
    return spark.read.parquet(f"{table}/_meta").first()


def vector_problem(embedding: F.Column, width: int) -> F.Column:
    """Why a vector is rejected ('null', 'width', 'nan'), or null when it is valid."""
    # NaN sorts above every number, so the largest element shows NaN or +inf
    # and the smallest shows -inf, without a per-element lambda.
    top, bottom = F.array_max(embedding), F.array_min(embedding)
    bad_value = F.isnan(top) | (top == F.lit(float("inf"))) | (bottom == F.lit(float("-inf")))
    return (F.when(embedding.isNull(), "null")
            .when(F.size(embedding) != width, "width")
            .when(bad_value, "nan"))


def newest_records(rows: DataFrame) -> DataFrame:
    """Per (namespace, id) the record of the highest seq, or a conflict marker.

    Identical rows count once. If differing rows tie on the highest seq the id
    is kept as a row with ``conflict`` set, so a later lower seq can never bring
    it back, and merging batch by batch gives the same table as merging
    everything at once.
    """
    # Ids meet in small parts before anything is merged. Merging where the rows are read would sort whole
    # files of vectors there, which fill far more memory than disk.
    parts = min(MOST_PARTS, -(-rows.count() // PART_ROWS))
    rows = rows.repartition(*([parts] if parts > 1 else []), "namespace", "id")
    # One aggregation per id, exact and without hashing vectors: ``hi`` is the greatest
    # (seq, conflict, record) and ``lo`` the smallest record among rows of the highest seq.
    # The rows at the highest seq are all one record exactly when the two records agree,
    # and a conflict marker there sorts above any record, so it is seen in ``hi``.
    per_id = rows.groupBy("namespace", "id").agg(
        F.max(F.struct("seq", "conflict", "embedding", "metadata")).alias("_hi"),
        F.min(F.struct((-F.col("seq")).alias("_neg"), "embedding", "metadata")).alias("_lo"))
    agree = (~F.col("_hi.conflict") & F.col("_hi.embedding").eqNullSafe(F.col("_lo.embedding"))
             & F.col("_hi.metadata").eqNullSafe(F.col("_lo.metadata")))
    return per_id.select("namespace", "id", F.when(agree, F.col("_hi.embedding")).alias("embedding"),
                         F.when(agree, F.col("_hi.metadata")).alias("metadata"), F.col("_hi.seq").alias("seq"),
                         (~agree).alias("conflict"))


def split_updates(updates: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """(valid updates, quarantined updates with ``reason``)."""
    tagged = updates.withColumn("_reason", vector_problem(F.col("embedding"), width))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def _is_whole(spark: SparkSession, table: str, version: int) -> bool:
    _, p, fs = _fs(spark, f"{version_path(table, version)}/_whole")
    return fs.exists(p)


def _to_merge(spark: SparkSession, table: str, upto: int | None = None) -> list[int]:
    """The finished versions that make up the table: the last whole one and the changes since."""
    found: list[int] = []
    for version in reversed(complete_versions(spark, table)):
        if upto is None or version <= upto:
            found.append(version)
            if _is_whole(spark, table, version):
                break
    return found[::-1]


def _stored_rows(spark: SparkSession, table: str, versions: list[int]) -> DataFrame:
    """The rows of ``versions``, records and conflict markers, one per id."""
    # A version may hold no row at all, and then no file that would tell its columns.
    shape = read_quarantine(spark, table, versions[-1]).select(*RECORD_COLUMNS, F.lit(False).alias("conflict")).schema
    parts = [spark.read.schema(shape).parquet(f"{version_path(table, v)}/records").select(*shape.names) for v in versions]
    return parts[0] if len(parts) == 1 else newest_records(reduce(DataFrame.unionByName, parts))


def upsert(spark: SparkSession, table: str, updates: DataFrame, *, width: int, metric: str, encoder: str,
           deletes: DataFrame | None = None) -> int:
    """Apply ``updates`` to ``table`` as a new version and return its number.

    ``deletes`` has (namespace, id, seq) of records to remove, unless they have
    a higher ``seq`` by then. The version holds the newest valid row of every id in ``updates``. A failed
    or replayed write leaves an incomplete folder behind and the next write takes
    the next number, which is safe because applying the same updates again
    changes nothing.
    """
    ensure_meta(spark, table, width, metric, encoder)
    older = _to_merge(spark, table)
    version = next_version(spark, table)
    out = version_path(table, version)
    # The updates are often an embedding job; staging them once keeps the quarantine write
    # and the merge from running it twice, and cuts the lineage there.
    staged_path = f"{out}/_staged"
    updates.select(*RECORD_COLUMNS).write.mode("errorifexists").parquet(staged_path)
    valid, bad = split_updates(spark.read.parquet(staged_path), width)
    bad.write.mode("errorifexists").parquet(f"{out}/_quarantine")
    rows = valid.withColumn("conflict", F.lit(False))
    if deletes is not None:
        rows = rows.unionByName(deletes.select("namespace", "id", "seq", F.lit(False).alias("conflict")), allowMissingColumns=True)
    if not older or len(older) >= MAX_CHANGES:
        rows = rows.unionByName(_stored_rows(spark, table, older)) if older else rows
        _, marker, fs = _fs(spark, f"{out}/_whole")
        fs.create(marker).close()
    # Written last: the records' _SUCCESS marker is what completes the version.
    newest_records(rows).write.mode("errorifexists").options(**ID_FILTERS).partitionBy("namespace").parquet(f"{out}/records")
    _remove(spark, staged_path)
    return version


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this module wrote in the same call."""
    jvm, p, fs = _fs(spark, path)
    fs.delete(p, True)


def _current_rows(spark: SparkSession, table: str, version: int | None) -> DataFrame:
    versions = _to_merge(spark, table, version)
    if not versions:
        raise FileNotFoundError(f"{table} has no complete version")
    return _stored_rows(spark, table, versions)


def read_records(spark: SparkSession, table: str, namespace: str | None = None,
                 version: int | None = None) -> DataFrame:
    """The current records of ``table`` (one namespace, or all), pruned by the namespace partition."""
    records = _current_rows(spark, table, version).where(~F.col("conflict") & F.col("embedding").isNotNull()).select(*RECORD_COLUMNS)
    return records if namespace is None else records.where(F.col("namespace") == namespace)


def fetch_records(spark: SparkSession, table: str, namespace: str, ids: Iterable[str]) -> DataFrame:
    """The current records of a short list of ids.

    The ids are tested in the scan of every version, before versions merge.
    A record's file follows from its id's hash, so most files can't hold any of
    them, and their rows are skipped by the files' Bloom filters. For ids in a
    table, join it with ``read_records`` instead.
    """
    return read_records(spark, table, namespace).where(F.col("id").isin(list(ids)))


def read_places(spark: SparkSession, table: str, namespace: str) -> DataFrame:
    """(id, seq, metadata) of every id ever written in ``namespace``; without metadata where it has no current record."""
    rows = _current_rows(spark, table, None).where(F.col("namespace") == namespace)
    return rows.select("id", "seq", F.when(~F.col("conflict"), F.col("metadata")).alias("metadata"))


def read_conflicts(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """Ids that ``table`` leaves out because differing rows tie on their newest ``seq``."""
    return _current_rows(spark, table, version).where("conflict").select("namespace", "id", "seq")


def read_quarantine(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The updates that the upsert of ``version`` rejected, with a reason."""
    return spark.read.parquet(f"{version_path(table, version)}/_quarantine")

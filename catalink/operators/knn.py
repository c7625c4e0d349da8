"""Nearest neighbours by cosine: exact search, threshold pairs, and bounded tiles for cells.

Exact search and threshold pairs compare packed blocks (:mod:`.blocks`). For
approximate search, which has many small groups, both sides are cut into
``item tiles`` and ``query blocks`` within a group (a cell), and a cogroup on
``(group, tile, block)`` hands one bounded tile pair to an Arrow function. It
scores them with one matrix product and returns only the best ``k`` items per
query. No pair is ever emitted as a row.

Ranking is by the score rounded half up to six decimals (``floor(score * 1e6
+ 0.5)``), descending, then item id ascending; the same integer key is used
inside the tiles and in the final window, so the local and global orders agree
exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_parallelism
from .blocks import ITEM_ROWS, best_matches, pairs_above

SCALE = 1_000_000.0

CANDIDATE_SCHEMA = "qid string, iid string, score double"


def rank_key(score):
    """Score rounded half up to six decimals, as an integer."""
    return F.floor(score * F.lit(SCALE) + F.lit(0.5))


def _dense(table: pa.Table, kind: str, width: int) -> np.ndarray:
    n = table.num_rows
    if kind == "dense":
        col = table.column("vec").combine_chunks()
        flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        return flat.reshape(n, width) if n else np.zeros((0, width))
    idx = table.column("idx").combine_chunks()
    val = table.column("val").combine_chunks()
    offsets = idx.offsets.to_numpy()
    rows = np.repeat(np.arange(n), np.diff(offsets))
    m = np.zeros((n, width), dtype=np.float64)
    if len(rows):
        m[rows, idx.flatten().to_numpy()] = val.flatten().to_numpy(zero_copy_only=False)
    return m


def _tile_scorer(k: int, kind: str, width: int, exclude_self: bool):
    empty = pa.table({"qid": pa.array([], pa.string()), "iid": pa.array([], pa.string()),
                      "score": pa.array([], pa.float64())})

    def score(items: pa.Table, queries: pa.Table) -> pa.Table:
        if items.num_rows == 0 or queries.num_rows == 0:
            return empty
        iid = np.asarray(items.column("iid").to_pylist(), dtype=object)
        order = np.argsort(iid, kind="stable")
        iid = iid[order]
        xi = _dense(items, kind, width)[order]
        ni = items.column("norm").to_numpy()[order]
        qid = np.asarray(queries.column("qid").to_pylist(), dtype=object)
        xq = _dense(queries, kind, width)
        nq = queries.column("norm").to_numpy()
        dot = xq @ xi.T
        denom = nq[:, None] * ni[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            s = np.where(denom > 0, dot / np.where(denom > 0, denom, 1.0), 0.0)
        n_items = len(iid)
        # Cosines lie in [-1, 1]; the offset keeps every real key above the -1 sentinel.
        rounded = np.floor(s * SCALE + 0.5).astype(np.int64) + int(SCALE) + 1
        key = rounded * n_items + (n_items - 1 - np.arange(n_items))[None, :]
        if exclude_self:
            pos = {v: j for j, v in enumerate(iid)}
            for r, q in enumerate(qid):
                j = pos.get(q)
                if j is not None:
                    key[r, j] = -1
        kk = min(k, n_items)
        top = np.argpartition(-key, kk - 1, axis=1)[:, :kk]
        keep = np.take_along_axis(key, top, axis=1) >= 0
        r_idx = np.repeat(np.arange(len(qid)), kk)[keep.ravel()]
        c_idx = top.ravel()[keep.ravel()]
        return pa.table({
            "qid": pa.array(qid[r_idx].tolist(), pa.string()),
            "iid": pa.array(iid[c_idx].tolist(), pa.string()),
            "score": pa.array(s[r_idx, c_idx], pa.float64()),
        })

    return score


def _vector_cols(kind: str) -> list[str]:
    return ["vec"] if kind == "dense" else ["idx", "val"]


def tile_candidates(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    kind: str = "sparse",
    width: int = 768,
    exclude_self: bool = False,
    item_tile_rows: int = 4096,
    query_block_rows: int = 1024,
    min_tile_rows: int = 256,
) -> DataFrame:
    """Best ``k`` items per (query, tile) as ``(qid, iid, score)``.

    ``queries`` has ``qid, grp, norm`` and the vector columns; ``items`` has
    ``iid, grp, norm`` and the vector columns (``idx, val`` for sparse,
    ``vec`` for dense). A query is scored against the items of its own group.
    """
    spark = items.sparkSession
    cols = _vector_cols(kind)
    # Fresh column identities, so both sides may come from the same table (a self-join).
    items = items.select(*[F.col(c).alias(c) for c in ["iid", "grp", "norm", *cols]])
    queries = queries.select(*[F.col(c).alias(c) for c in ["qid", "grp", "norm", *cols]])
    gi = items.groupBy("grp").agg(F.count(F.lit(1)).alias("ni"))
    gq = queries.groupBy("grp").agg(F.count(F.lit(1)).alias("nq"))
    groups = gi.join(gq, "grp")
    n_groups_hint = default_parallelism(spark)
    sizes = groups.select(
        "grp",
        F.greatest(
            F.ceil(F.col("ni") / F.lit(item_tile_rows)),
            F.least(F.lit(n_groups_hint), F.ceil(F.col("ni") / F.lit(min_tile_rows))),
            F.lit(1),
        ).cast("int").alias("n_tiles"),
        F.greatest(F.ceil(F.col("nq") / F.lit(query_block_rows)), F.lit(1)).cast("int").alias("n_blocks"),
    )
    # One row of counts per group. Left to itself, the planner may take the vectors for the smaller side, since they
    # fill little space in files but much in memory, and broadcast those.
    sizes = F.broadcast(sizes)
    it = (
        items.join(sizes, "grp")
        .withColumn("tile", F.pmod(F.xxhash64("iid"), F.col("n_tiles")).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("grp", "tile", "block", "iid", "norm", *cols)
    )
    qt = (
        queries.join(sizes, "grp")
        .withColumn("block", F.pmod(F.xxhash64("qid"), F.col("n_blocks")).cast("int"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .select("grp", "tile", "block", "qid", "norm", *cols)
    )
    scorer = _tile_scorer(k, kind, width, exclude_self)
    n = tile_partitions(spark)
    it, qt = it.repartition(n, "grp", "tile", "block"), qt.repartition(n, "grp", "tile", "block")
    return (
        it.groupBy("grp", "tile", "block")
        .cogroup(qt.groupBy("grp", "tile", "block"))
        .applyInArrow(lambda left, right: scorer(left, right), CANDIDATE_SCHEMA)
    )


def tile_partitions(spark) -> int:
    """Partitions for the tile shuffle, fixed so adaptive execution does not merge tiles into one task.

    Tile rows are few bytes but much compute, so size-based coalescing would
    serialise the matrix products.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 2 * default_parallelism(spark))


def scan_candidates(items: DataFrame, queries: pa.Table, k: int, width: int = 768, rows_at_once: int = 2048) -> DataFrame:
    """Best ``k`` items per query and slice of the scan, as ``(qid, iid, score)``, for a bounded table of queries.

    The queries (``qid, grp, norm, vec``) travel to the items (``iid, grp,
    vec``), which stay where they are read: only the candidates are shuffled.
    """
    scorer = _tile_scorer(k, "dense", width, False)
    groups = {g: queries.filter(pc.equal(queries["grp"], g)) for g in queries["grp"].unique().to_pylist() if g is not None}

    def score(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = pa.Table.from_batches([batch.slice(start, rows_at_once)])
                part = part.append_column("norm", pa.array(np.sqrt((_dense(part, "dense", width) ** 2).sum(axis=1))))
                for group in set(part["grp"].to_pylist()) & set(groups):
                    yield from scorer(part.filter(pc.equal(part["grp"], group)), groups[group]).to_batches()

    return items.select("iid", "grp", "vec").mapInArrow(score, CANDIDATE_SCHEMA)


def top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Final ``(qid, rank, iid, score)``: best ``k`` per query over all tiles."""
    w = Window.partitionBy("qid").orderBy(rank_key(F.col("score")).desc(), F.col("iid").asc())
    # An item lives in one tile per query block, so candidates never repeat.
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    *,
    kind: str = "sparse",
    width: int = 768,
    exclude_self: bool = False,
) -> DataFrame:
    """Exact top-``k`` items per query by cosine: ``(qid, rank, iid, score)``.

    Every query gets ``min(k, items)`` rows (fewer only when the query is one
    of the items and is excluded), zero scores included. Where both sides have
    a group ``grp``, a query meets only the items of its own.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    grouped = "grp" in queries.columns and "grp" in items.columns
    sides = [side.select(name, F.col("grp") if grouped else F.lit("").alias("grp"), "norm", *_vector_cols(kind))
             for side, name in ((queries, "qid"), (items, "iid"))]
    return top_k(best_matches(*sides, k, width, exclude_self), k)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame that has fewer partitions than the cluster has cores."""
    target = min_partitions or default_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def tiles_for(n_rows: int, tile_rows: int) -> int:
    return max(1, math.ceil(n_rows / tile_rows))


def similar_pairs(
    vectors: DataFrame,
    min_score: float,
    *,
    kind: str = "sparse",
    width: int = 768,
    tile_rows: int = ITEM_ROWS,
) -> DataFrame:
    """Every pair ``(qid < iid)`` within a group whose cosine is at least ``min_score``.

    ``vectors`` has ``iid, grp, norm`` and the vector columns. Only qualifying
    pairs leave a task; zero vectors never qualify.
    """
    # Groups lie together, so that their blocks are full; a large one spans several partitions.
    placed = vectors.select("iid", "grp", "norm", *_vector_cols(kind)).repartitionByRange(default_parallelism(vectors.sparkSession), "grp", "iid")
    return pairs_above(placed, min_score, width, tile_rows)

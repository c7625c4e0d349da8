"""Every query against every item by cosine, in packed blocks that are never shuffled.

Both sides are written once as blocks of a few thousand vectors, one block to a
row, and a cartesian product hands each pair of blocks to an Arrow function. The
blocks are read again for each partner, so that disk space follows the rows of
both sides and not their product; only the best items of each query, or the
pairs above a threshold, leave a task. A task takes its queries past a large
share of the items, however many there are, so that a query's best items leave
a few tasks and not one for each part of the items.

Vectors that count features are searched in groups of neighbours (:mod:`.groups`).
For others, most pairs are ruled out by a bound. Vectors are turned so that a few directions
hold most of their length: the part of a cosine in those directions, plus the
product of the lengths left over, is never less than the cosine. Pairs that
could still count are scored in full, so results are exact whatever the directions.

Where the items fill many groups of blocks, most of them hold nothing like a given query, and
would have to be scored for lack of a good match to compare with. So each query first meets an even
sample of the items. Its k-th best score there is a bound that its best items of all must reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import default_parallelism, stored
from .groups import Counts, Groups

#: Vectors of a block of queries and of one of items, and queries scored at once.
QUERY_ROWS, ITEM_ROWS, ROWS_AT_ONCE = 16_384, 8_192, 1_024
#: Items, and their values, from which groups are made at once: the more there are, the more alike are those of a group.
GROUPED_ROWS, GROUPED_VALUES = 131_072, 8_000_000
#: Directions of the bound; vectors less than twice as wide are used as they are.
DIRECTIONS = 96
#: More than the rounding errors of a bound, and of a score rounded to six decimals.
SLACK = 1e-5
#: Queries with more than this share of a block's items in question are scored against all of it.
WIDE_SHARE = 1 / 16
#: Tasks of a search for each core, and blocks of queries whose best items a task holds at once.
TASKS_PER_CORE, HELD_BLOCKS = 3, 64

SCALE = 1_000_000.0
MATCH_SCHEMA = pa.schema([("qid", pa.string()), ("iid", pa.string()), ("score", pa.float64())])


def as_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def packed(rows: DataFrame, most: int, name: str) -> DataFrame:
    """``rows`` (``grp``, an id, ``norm`` and the vector) as stored blocks ``(grp, block, n, data)`` of at most ``most`` rows of a group."""
    def pack(batches):
        held: dict = {}
        part, n = TaskContext.get().partitionId(), 0

        def block(group):
            nonlocal n
            n += 1
            table = pa.Table.from_batches(held.pop(group))
            return pa.RecordBatch.from_pydict({"grp": pa.array([group], pa.string()), "block": pa.array([(part << 32) + n], pa.int64()),
                                               "n": pa.array([table.num_rows], pa.int64()),
                                               "data": pa.array([as_bytes(table)], pa.binary())})

        for batch in batches:
            for group in batch["grp"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["grp"], group)).drop_columns(["grp"])
                while own.num_rows:
                    room = most - sum(b.num_rows for b in held.get(group, []))
                    held.setdefault(group, []).append(own.slice(0, room))
                    own = own.slice(room)
                    if sum(b.num_rows for b in held[group]) == most:
                        yield block(group)
        for group in list(held):
            yield block(group)

    named = rows.withColumn("grp", F.col("grp").cast("string")).where("grp IS NOT NULL")
    return stored(named.mapInArrow(pack, "grp string, block long, n long, data binary"), name)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table as a matrix, in single precision where that loses nothing."""
    n = table.num_rows
    column = table.column("vec" if "vec" in table.column_names else "val").combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    single = values.astype(np.float32)
    values = single if np.array_equal(single, values) else values.astype(np.float64)
    if "vec" in table.column_names:
        return values.reshape(n, width)
    matrix = np.zeros((n, width), dtype=values.dtype)
    rows = np.repeat(np.arange(n), np.diff(column.offsets.to_numpy()))
    matrix[rows, table.column("idx").combine_chunks().flatten().to_numpy()] = values
    return matrix


@dataclass
class Block:
    """Vectors with what bounds their cosines: ``bound`` of one block times that of another is never less than the cosine."""

    ids: pa.Array
    norm: np.ndarray
    matrix: np.ndarray
    bound: np.ndarray
    counts: bool

    @classmethod
    def read(cls, data: bytes, id_column: str, width: int, directions: np.ndarray | None) -> Block:
        table = pa.ipc.open_stream(data).read_all()
        table = table.take(pc.sort_indices(table[id_column]))
        matrix, norm = _matrix(table, width), table["norm"].to_numpy()
        unit = np.divide(matrix, np.where(norm > 0, norm, 1.0).astype(matrix.dtype)[:, None]).astype(np.float32, copy=False)
        if directions is not None:
            head = unit @ directions
            left = np.sqrt(np.maximum(np.einsum("ij,ij->i", unit, unit) - np.einsum("ij,ij->i", head, head), 0) + 1e-6)
            unit = np.column_stack([head, left]).astype(np.float32)
        # Sums of products of whole numbers are exact in single precision up to 2 ** 24.
        counts = matrix.dtype == np.float32 and norm.max(initial=0) < 4096 and np.array_equal(matrix, np.floor(matrix))
        return cls(table[id_column].combine_chunks(), norm, matrix, unit, counts)

    def __len__(self) -> int:
        return len(self.norm)


def main_directions(blocks: DataFrame, id_column: str, width: int) -> np.ndarray | None:
    """The directions that hold most of the vectors of one block; null for narrow vectors."""
    if width < 2 * DIRECTIONS:
        return None
    unit = Block.read(bytes(blocks.first()["data"]), id_column, width, None).bound.astype(np.float64)
    return np.linalg.eigh(unit.T @ unit)[1][:, -DIRECTIONS:].astype(np.float32)


def cosines(queries: Block, items: Block, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Exact cosines of the pairs ``(rows[i], columns[i])``, 0 for vectors without a direction."""
    dot = np.empty(len(rows))
    for at in range(0, len(rows), 4096):
        r, c = rows[at:at + 4096], columns[at:at + 4096]
        dot[at:at + 4096] = np.einsum("ij,ij->i", queries.matrix[r], items.matrix[c], dtype=np.float64)
    return _cosine(dot, queries.norm[rows] * items.norm[columns])


def _cosine(dot: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.divide(dot, lengths, out=np.zeros(dot.shape), where=lengths > 0)


class BestMatches:
    """The best ``k`` items so far for each query of a block, by rounded score and then by id."""

    def __init__(self, data: bytes, k: int, exclude_self: bool, width: int, directions: np.ndarray | None):
        self.k, self.exclude_self, self.width, self.directions = k, exclude_self, width, directions
        self.open(data)
        self.ids = (self.queries if self.counts is None else self.counts).ids
        self.floor = first_bounds(data)
        self.best = pa.table({"row": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "iid": pa.array([], pa.string()), "score": pa.array([], pa.float64())})

    def open(self, data: bytes) -> None:
        """Read the queries, which are dropped while others have their turn."""
        # Both ways of reading them keep the order of their ids.
        self.counts, self.data, self._queries = Counts.read(data, "qid"), data, None

    def close(self) -> None:
        self.counts = self.data = self._queries = None

    @property
    def queries(self) -> Block:
        if self._queries is None:
            self._queries = Block.read(self.data, "qid", self.width, self.directions)
        return self._queries

    def add_groups(self, items: Groups) -> None:
        self._merge(items.ids, *items.best(self.counts, self.floor, self.k, self.exclude_self, SLACK, SCALE))

    def add(self, items: Block) -> None:
        found = [self._candidates(items, at) for at in range(0, len(self.queries), ROWS_AT_ONCE)]
        self._merge(items.ids, *(np.concatenate(parts) for parts in zip(*found)))

    def _merge(self, ids: pa.Array, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        if not len(rows):
            return
        new = pa.table({"row": rows, "key": np.floor(scores * SCALE + 0.5).astype(np.int64), "iid": ids.take(pa.array(columns)), "score": scores})
        touched = np.zeros(len(self.ids), dtype=bool)
        touched[rows] = True
        old = touched[self.best["row"].to_numpy()]
        ranked = pa.concat_tables([self.best.filter(pa.array(old)), new]).sort_by([("row", "ascending"), ("key", "descending"), ("iid", "ascending")])
        row = ranked["row"].to_numpy()
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = row[rank == self.k - 1]
        self.floor[last] = np.maximum(self.floor[last], ranked["score"].to_numpy()[rank == self.k - 1])
        self.best = pa.concat_tables([self.best.filter(pa.array(~old)), ranked.filter(pa.array(rank < self.k))]).combine_chunks()

    def _candidates(self, items: Block, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs ``(row, column, score)`` of some queries that may be among their best."""
        q, k = self.queries, min(self.k, len(items))
        upper = q.bound[at:at + ROWS_AT_ONCE] @ items.bound.T
        if self.exclude_self:
            own = pc.index_in(q.ids[at:at + ROWS_AT_ONCE], items.ids).to_numpy(zero_copy_only=False)
            same = np.flatnonzero(~np.isnan(own.astype(np.float64)))
            upper[same, own[same].astype(np.int64)] = -np.inf
        floor = self.floor[at:at + ROWS_AT_ONCE].copy()
        fresh = np.flatnonzero(np.isinf(floor))
        if len(fresh) and k == self.k:  # the scores of any k items bound the k-th best from below
            some = np.argpartition(upper[fresh], len(items) - k, axis=1)[:, len(items) - k:]
            scores = cosines(q, items, np.repeat(fresh + at, k), some.ravel()).reshape(-1, k)
            floor[fresh] = np.where(np.isinf(np.take_along_axis(upper[fresh], some, axis=1)), -np.inf, scores).min(axis=1)
        open_ = upper >= (floor - SLACK).astype(np.float32)[:, None]
        if np.isinf(floor).any():
            open_ &= upper > -np.inf
        rows, columns = np.divmod(np.flatnonzero(open_), len(items))
        in_question = np.bincount(rows, minlength=len(upper)) > max(k, WIDE_SHARE * len(items))
        wide = np.flatnonzero(in_question)
        barred = np.isinf(upper[wide])
        rows, columns = rows[~in_question[rows]], columns[~in_question[rows]]
        scores = cosines(q, items, rows + at, columns)
        if not len(wide):
            return rows + at, columns, scores
        exact = np.float32 if q.counts and items.counts else np.float64
        full = _cosine((q.matrix[wide + at].astype(exact, copy=False) @ items.matrix.T.astype(exact, copy=False)).astype(np.float64), q.norm[wide + at][:, None] * items.norm[None, :])
        # Items are in the order of their ids, so that one number ranks by rounded score and then by id.
        key = (np.floor(full * SCALE + 0.5).astype(np.int64) + int(SCALE) + 1) * len(items) - np.arange(len(items))
        key[barred] = -1
        top = np.argpartition(key, len(items) - k, axis=1)[:, len(items) - k:]
        keep = (np.take_along_axis(key, top, axis=1) >= 0) & (np.take_along_axis(full, top, axis=1) >= floor[wide][:, None] - SLACK)
        return (np.concatenate([rows + at, np.repeat(wide + at, k)[keep.ravel()]]), np.concatenate([columns, top[keep]]),
                np.concatenate([scores, np.take_along_axis(full, top, axis=1)[keep]]))

    def table(self) -> pa.Table:
        return pa.table([self.ids.take(self.best["row"]), self.best["iid"], self.best["score"]], schema=MATCH_SCHEMA)


def first_bounds(data: bytes) -> np.ndarray:
    """What the best items of each query of a block have to reach, in the order of the queries' ids."""
    table = pa.ipc.open_stream(data).read_all()
    if "floor" not in table.column_names:
        return np.full(table.num_rows, -np.inf)
    return table["floor"].take(pc.sort_indices(table["qid"])).to_numpy().copy()


def with_first_bounds(asked: DataFrame, tiles: DataFrame, n_items: int, k: int, width: int, exclude_self: bool) -> DataFrame:
    """Blocks of queries with a ``floor`` for each query: its ``k``-th best score among a sample of the items.

    The sample only rules out items that can't be among the best; the search
    itself meets every item. Vectors that are no counts stay as they are.
    """
    step = -(-n_items // GROUPED_ROWS)

    def thin(batches):
        for batch in batches:
            for group, tile, data in zip(batch["grp"].to_pylist(), batch["tile"].to_pylist(), batch["data"]):
                table = pa.ipc.open_stream(data.as_buffer()).read_all()
                some = table.take(pa.array(np.arange(0, table.num_rows, step)))
                yield pa.RecordBatch.from_pylist([{"grp": group, "tile": tile, "some": as_bytes(some)}])

    def bound(batches):
        current, waiting, names, groups = None, [], None, None

        def bounded():
            nonlocal names, groups
            group, block, n, data = current
            best = BestMatches(data, k, exclude_self, width, None)
            if best.counts is not None:
                if names != [name for name, _ in waiting]:
                    names, groups = [name for name, _ in waiting], None  # the former ones make room first
                    groups = in_groups([some for _, some in waiting], width)
                for part in groups[0] if groups else []:
                    best.add_groups(part)
                table = pa.ipc.open_stream(data).read_all()
                floor = np.empty(len(best.floor))
                floor[pc.sort_indices(table["qid"]).to_numpy()] = best.floor
                data = as_bytes(table.append_column("floor", pa.array(floor)))
            waiting.clear()
            return pa.RecordBatch.from_pydict({"grp": [group], "block": [block], "n": [n], "data": pa.array([data], pa.binary())})

        for batch in batches:
            for group, block, n, data, tile, some in zip(*(batch[name] for name in ("grp", "block", "n", "data", "tile", "some"))):
                if current is None or block.as_py() != current[1]:
                    if current is not None:
                        yield bounded()
                    current = (group.as_py(), block.as_py(), n.as_py(), data.as_py())
                waiting.append((tile.as_py(), some.as_py()))
        if current is not None:
            yield bounded()

    # Every group of items has rows in the sample, so no query that has items is lost. All of the sample lies in one partition.
    sample = stored(tiles.select("grp", F.col("block").alias("tile"), "data").mapInArrow(thin, "grp string, tile long, some binary"), "item_sample")
    met = asked.coalesce(2 * default_parallelism(asked.sparkSession)).join(sample.coalesce(1).hint("shuffle_replicate_nl"), "grp")
    return stored(met.select("grp", "block", "n", "data", "tile", "some").mapInArrow(bound, "grp string, block long, n long, data binary"), "bounded_blocks")


def best_matches(queries: DataFrame, items: DataFrame, k: int, width: int, exclude_self: bool = False) -> DataFrame:
    """``(qid, iid, score)``: at least the best ``k`` items of each query among those of its group.

    ``queries`` has ``qid, grp, norm`` and ``items`` has ``iid, grp, norm``,
    with the vector as ``vec``, or sparse as ``idx`` and ``val``.
    """
    share = 2 if "vec" in items.columns else 1  # dense vectors fill more memory while they are read
    asked, tiles = packed(queries, QUERY_ROWS // share, "query_blocks"), packed(items, ITEM_ROWS // share, "item_blocks")
    schema = "qid string, iid string, score double"
    n_items = tiles.agg(F.sum("n")).first()[0]
    if not n_items:
        return items.sparkSession.createDataFrame([], schema)
    directions = main_directions(tiles, "iid", width)
    if n_items > 2 * GROUPED_ROWS:
        asked = with_first_bounds(asked, tiles, n_items, k, width, exclude_self)

    def match(batches):
        current, held, waiting = None, {}, []
        grouped: tuple = (None, None)

        def meet():
            """Search the items that wait for the current queries."""
            nonlocal grouped
            best, names = held[current], [name for name, _ in waiting]
            if best.counts is not None and grouped[0] != names:
                grouped = (names, None)  # the former ones make room first
                grouped = (names, in_groups([data for _, data in waiting], width))
            if best.counts is not None and grouped[1] is not None:
                groups, others = grouped[1]
                for some in groups:
                    best.add_groups(some)
            else:
                others = [data for _, data in waiting]
            for data in others:
                best.add(Block.read(data, "iid", width, directions))
            waiting.clear()

        rows = 0
        for batch in batches:
            for block, asked_data, tile, n, data in zip(batch["block"].to_pylist(), batch["asked"], batch["tile"].to_pylist(), batch["n"].to_pylist(), batch["data"]):
                if waiting and (block != current or rows + n > GROUPED_ROWS):
                    meet()
                    rows = 0
                if block != current:
                    if current is not None:
                        held[current].close()  # read again when its next items come
                    if block in held:
                        held[block].open(asked_data.as_py())
                    else:
                        if len(held) == HELD_BLOCKS:
                            yield from held.pop(next(iter(held))).table().to_batches()
                        held[block] = BestMatches(asked_data.as_py(), k, exclude_self, width, directions)
                    current = block
                waiting.append((tile, data.as_py()))
                rows += n
        if waiting:
            meet()
        for best in held.values():
            yield from best.table().to_batches()

    # Items that are searched together lie in one partition; files are read again for each partition of queries.
    tile_parts, cores = -(-n_items // GROUPED_ROWS), default_parallelism(items.sparkSession)
    tiles = tiles.select("grp", F.col("block").alias("tile"), "n", "data").coalesce(tile_parts)
    # Each partition of queries makes the groups again, so there are no more than fill the cores or their blocks.
    n_asked = asked.agg(F.sum("n")).first()[0] or 0
    asked = asked.coalesce(max(1, -(-n_asked // QUERY_ROWS), -(-cores // tile_parts)))
    pairs = asked.select("grp", "block", F.col("data").alias("asked")).join(tiles.hint("shuffle_replicate_nl"), "grp")
    # The product has a partition for each pair of partitions; those of the same queries lie together.
    parts = max(1, asked.rdd.getNumPartitions())
    shares = -(-TASKS_PER_CORE * cores // parts)
    return pairs.select("block", "asked", "tile", "n", "data").coalesce(parts * shares).mapInArrow(match, schema)


def in_groups(blocks: list[bytes], width: int) -> tuple[list[Groups], list[bytes]] | None:
    """Packed items in groups, of a bounded number of values at a time, and blocks of those whose counts are too large for it.

    Null if some are no counts.
    """
    parts, others = [], []
    for data in blocks:
        part = Counts.read(data, "iid")
        if part is None:
            return None
        fits = part.of_bytes()
        if fits is not None:  # one long text must not keep its whole block out of the groups
            table = pa.ipc.open_stream(data).read_all()
            others.append(as_bytes(table.take(pc.sort_indices(table["iid"])).filter(pa.array(~fits))))
            part = part.where(fits)
        parts.append(part)
    made, some = [], []
    for part in parts:
        if some and sum(len(p.idx) for p in some) + len(part.idx) > GROUPED_VALUES:
            made.append(Groups(Counts.joined(some), width))
            some = []
        some.append(part)
    made.append(Groups(Counts.joined(some), width))
    return [groups for groups in made if groups.n], others


def pairs_above(vectors: DataFrame, min_score: float, width: int, most: int = ITEM_ROWS) -> DataFrame:
    """Every pair ``(qid < iid, score)`` of ``vectors`` (``iid, grp, norm`` and the vector) of a group with a cosine of at least ``min_score``."""
    tiles = packed(vectors, most, "pair_blocks")
    schema = "qid string, iid string, score double"
    if tiles.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    directions = main_directions(tiles, "iid", width)

    def match(batches):
        current, left = None, None
        for batch in batches:
            for first, second, one, other in zip(batch["first"].to_pylist(), batch["block"].to_pylist(), batch["one"], batch["data"]):
                if first != current:
                    current, left = first, Block.read(one.as_buffer(), "iid", width, directions)
                right = left if first == second else Block.read(other.as_buffer(), "iid", width, directions)
                for at in range(0, len(left), ROWS_AT_ONCE):
                    rows, columns = np.nonzero(left.bound[at:at + ROWS_AT_ONCE] @ right.bound.T >= min_score - SLACK)
                    rows += at
                    if first == second:
                        rows, columns = rows[rows < columns], columns[rows < columns]
                    scores = cosines(left, right, rows, columns)
                    keep = (scores >= min_score) & (left.norm[rows] > 0) & (right.norm[columns] > 0)
                    a, b = left.ids.take(pa.array(rows[keep])), right.ids.take(pa.array(columns[keep]))
                    found = pa.table([pc.min_element_wise(a, b), pc.max_element_wise(a, b), pa.array(scores[keep])], schema=MATCH_SCHEMA)
                    yield from found.filter(pc.not_equal(found["qid"], found["iid"])).to_batches()

    firsts = tiles.select("grp", F.col("block").alias("first"), F.col("data").alias("one"))
    both = firsts.join(tiles.hint("shuffle_replicate_nl"), "grp").where("first <= block")
    return both.select("first", "one", "block", "data").mapInArrow(match, schema)

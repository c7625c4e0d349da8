"""Counted vectors in groups of neighbours, most of which a search can pass over.

Vectors that count features, such as the trigrams of a text, are put in the order
of their rarest features, so that vectors of similar texts lie side by side. A
group of sixteen has the greatest share that each feature has in one of its
vectors. No cosine of a query with the group's vectors exceeds the one of the
query with these shares, and groups that can't reach a query's best items so far
are not scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Vectors of a group; their counts of one feature fill 16 bytes, which are read as one number.
GROUP = 16
#: The rarest features that order the vectors, and the groups that are scored first where more than a few are in question.
ORDER_BY, SEEDS, FEW = 6, 16, 64
#: A share of 1 as a whole number, and the most features of a query for which sums of shares fit 16 bits.
SHARE, MOST_FEATURES = 1_024, 63
#: Groups scored at once.
GROUPS_AT_ONCE = 1_024


@dataclass
class Counts:
    """Sparse vectors whose values are whole numbers; those of row ``i`` lie between its offset and the next."""

    ids: pa.Array
    norm: np.ndarray
    offsets: np.ndarray
    idx: np.ndarray
    val: np.ndarray

    @classmethod
    def read(cls, data: bytes, id_column: str) -> Counts | None:
        """The vectors of a packed block, dense or sparse, in the order of their ids; null if any has other values."""
        table = pa.ipc.open_stream(data).read_all()
        table = table.take(pc.sort_indices(table[id_column]))
        column = table.column("vec" if "vec" in table.column_names else "val").combine_chunks()
        val = column.flatten().to_numpy(zero_copy_only=False)
        if len(val) and not (val.min() >= 0 and val.max() < 2 ** 31 and np.array_equal(val, np.floor(val))):
            return None
        if "vec" in table.column_names:
            rows, idx = np.nonzero(val.reshape(table.num_rows, -1))
            offsets, val = np.searchsorted(rows, np.arange(table.num_rows + 1)), val[val != 0]
        else:
            idx, offsets = table.column("idx").combine_chunks().flatten().to_numpy(), column.offsets.to_numpy()
            offsets = offsets - offsets[0]
        return cls(table[id_column].combine_chunks(), table["norm"].to_numpy(), offsets.astype(np.int64), idx.astype(np.int32),
                   val.astype(np.uint8 if val.max(initial=0) < 256 else np.int32))

    @classmethod
    def joined(cls, parts: list[Counts]) -> Counts:
        sizes = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(pa.concat_arrays([part.ids for part in parts]), *(np.concatenate(arrays) for arrays in (
            [part.norm for part in parts], [[0], np.cumsum(sizes)], [part.idx for part in parts], [part.val for part in parts])))

    def of_bytes(self) -> np.ndarray | None:
        """Which vectors have no value above one byte; null if that holds for all."""
        if self.val.dtype == np.uint8:
            return None
        fits = np.ones(len(self), dtype=bool)
        fits[np.repeat(np.arange(len(self)), np.diff(self.offsets))[self.val > 255]] = False
        return fits

    def where(self, rows: np.ndarray) -> Counts:
        sizes = np.diff(self.offsets)
        values = np.repeat(rows, sizes)
        return Counts(self.ids.filter(pa.array(rows)), self.norm[rows], np.concatenate([[0], np.cumsum(sizes[rows])]), self.idx[values], self.val[values])

    def in_order(self, width: int) -> np.ndarray:
        """The rows in the order of their rarest features, so that those of similar texts follow each other."""
        n, sizes = len(self), np.diff(self.offsets)
        rarity = np.argsort(np.argsort(np.bincount(self.idx, minlength=width), kind="stable"))
        ranked = np.sort(np.repeat(np.arange(n), sizes) * width + rarity[self.idx])
        rarest = np.full((ORDER_BY, n), width)
        for j in range(ORDER_BY):
            has = np.flatnonzero(sizes > j)
            rarest[j, has] = ranked[self.offsets[has] + j] % width
        return np.lexsort(rarest[::-1])

    def __len__(self) -> int:
        return len(self.norm)


class Groups:
    """Items in groups, whose values fit one byte, with their counts by group and feature and the greatest shares of each group."""

    def __init__(self, items: Counts, width: int):
        n, self.width = len(items), width
        sizes = np.diff(items.offsets)
        rows = np.repeat(np.arange(n), sizes)
        order = items.in_order(width)
        place = np.empty(n, dtype=np.int64)
        place[order] = np.arange(n)
        self.n, self.count = n, -(-n // GROUP)
        group, lane = np.divmod(place[rows], GROUP)
        counts = np.zeros((self.count * width, GROUP), dtype=np.uint8)
        cell = items.idx.astype(np.int64) * self.count + group  # neighbouring groups lie together
        counts[cell, lane] = items.val
        self.counts = counts.view(np.complex128).ravel()  # sixteen bytes a number, only ever copied
        shares = np.zeros(width * self.count, dtype=np.uint16)
        np.maximum.at(shares, cell, np.ceil(items.val / items.norm[rows] * SHARE).astype(np.uint16))
        self.shares = list(shares.reshape(width, self.count))
        self.ids, self.norm = items.ids.take(pa.array(order)), items.norm[order]
        self.lengths = np.zeros((self.count, GROUP), dtype=np.float32)
        self.lengths.ravel()[:n] = self.norm
        by_id = pc.sort_indices(self.ids).to_numpy()
        self.id_rank = np.empty(n, dtype=np.int64)
        self.id_rank[by_id] = np.arange(n)
        self.by_id = by_id.astype(np.int64)
        self.longest = float(self.norm.max(initial=0))

    def _bounds(self, idx: np.ndarray, val: np.ndarray) -> np.ndarray:
        """For each group, at least ``SHARE`` times the greatest product of the query with a vector of length 1."""
        if val.sum() > MOST_FEATURES:
            total = np.zeros(self.count)
            for feature, count in zip(idx.tolist(), val.tolist()):
                total += self.shares[feature] * np.float64(count)
            return total
        features = np.repeat(idx, val).tolist()
        total = self.shares[features[0]].copy()
        for feature in features[1:]:
            np.add(total, self.shares[feature], total)
        return total

    def _open(self, bounds: np.ndarray, least: float, norm: float) -> np.ndarray:
        """The groups that may hold an item of at least this cosine."""
        reach = least * SHARE * norm
        return np.flatnonzero(bounds >= int(reach)) if reach > 0 else np.arange(self.count)

    def _scores(self, groups: np.ndarray, idx: np.ndarray, val: np.ndarray, norm: float, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact cosines of the items of some groups that score at least ``least``."""
        short = norm * self.longest < 256  # no product is longer than both vectors, so that sums stay within their bytes
        exact = np.float32 if norm * self.longest < 2 ** 24 else np.float64
        idx = np.repeat(idx, val) if short else idx
        # Single precision is off by far less than the slack that ``least`` has.
        needed = np.float32(max(least, 0.0) * norm)
        found = []
        for at in range(0, len(groups), GROUPS_AT_ONCE):
            some = groups[at:at + GROUPS_AT_ONCE]
            counts = self.counts.take(idx[:, None] * self.count + some[None, :])
            if short:
                dot = np.add.reduce(counts.view(np.uint64), axis=0).view(np.uint8)
            else:
                dot = val.astype(exact) @ counts.view(np.uint8).astype(exact)
            near = np.flatnonzero(dot >= (self.lengths[some] * needed).ravel())
            found.append((some[near // GROUP] * GROUP + near % GROUP, dot[near].astype(np.float64)))
        places, dot = (np.concatenate(parts) for parts in zip(*found))
        if len(places) and places.max() >= self.n:  # the last group may not be full
            places, dot = places[places < self.n], dot[places < self.n]
        lengths = norm * self.norm[places]
        return places, np.divide(dot, lengths, out=np.zeros(len(dot)), where=lengths > 0)

    def best(self, queries: Counts, floor: np.ndarray, k: int, exclude_self: bool, slack: float, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, place, score)`` of at most ``k`` items a query, without those that its ``floor`` rules out."""
        own = pc.fill_null(pc.index_in(queries.ids, self.ids), -1).to_numpy() if exclude_self else np.full(len(queries), -1)
        spare = k + int(exclude_self)
        found = []
        for row in queries.in_order(self.width).tolist():  # similar queries need the same parts of the tables
            norm, least = queries.norm[row], floor[row]
            part = slice(queries.offsets[row], queries.offsets[row + 1])
            idx, val = queries.idx[part].astype(np.int64), queries.val[part].astype(np.int64)
            if norm == 0 or not len(idx):
                if least > slack:
                    continue
                places = self.by_id[:spare]
                scores = np.zeros(len(places))
            else:
                bounds = self._bounds(idx, val)
                groups = self._open(bounds, least - slack, norm)
                if len(groups) > FEW:  # the groups that promise most raise the bar for the others
                    seeds = groups[np.argpartition(bounds[groups], len(groups) - SEEDS)[len(groups) - SEEDS:]]
                    scores = self._scores(seeds, idx, val, norm, least - slack)[1]
                    if len(scores) >= spare:
                        least = max(least, np.partition(scores, len(scores) - spare)[len(scores) - spare])
                        groups = self._open(bounds, least - slack, norm)
                if not len(groups):
                    continue
                places, scores = self._scores(groups, idx, val, norm, least - slack)
            if exclude_self and own[row] >= 0:
                other = places != own[row]
                places, scores = places[other], scores[other]
            if len(places) > k:
                key = np.floor(scores * scale + 0.5).astype(np.int64) * self.n - self.id_rank[places]
                top = np.argpartition(key, len(key) - k)[len(key) - k:]
                places, scores = places[top], scores[top]
            if len(places):
                found.append((np.full(len(places), row), places, scores))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(parts) for parts in zip(*found))

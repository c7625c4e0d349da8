"""Benchmark decontamination: find passages of documents that repeat a benchmark item.

For every item, documents are compared in windows as long as the item. Each
window has a 64-bit SimHash of its words, and a multi-index over blocks of the
items' fingerprints finds every item of that length within ``RADIUS`` bits:
with one block more than the radius, two such fingerprints agree on a block.
Candidates are verified exactly by the similarity of their five-word shingles,
weighted by how often each occurs (the sum of the lesser counts over the sum of
the greater ones), which must reach 0.8.

A window of that similarity shares at least 0.8 of its shingles with the item,
so only windows with so many shingles of any items are fingerprinted. Words are compared without case
and ASCII punctuation.

The index of the items is sent to every task. Its size is bounded: a larger
benchmark is searched in several parts.

Defined cases: null and empty texts match nothing; neither do items of fewer
than five words; repeated items each report their own matches, also those with
a null id; of several windows for one item the most similar counts, then the
first. Extra columns are carried through.
"""

from __future__ import annotations

import string
from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import table

SHINGLE = 5
SIMILARITY = 0.8
#: Bits by which a window may differ from its item; an edit that leaves 0.8 of the shingles changes few of the words.
RADIUS = 15
BLOCKS = RADIUS + 1
SEEN = 1 << 22
#: Items in one index; more of them are searched in several parts.
MAX_INDEXED_ITEMS = 20_000
PUNCTUATION = string.punctuation.encode()
MIX = np.uint64(0x9E3779B97F4A7C15)
MATCHES = "array<struct<item:int,start:int,words:int,similarity:double>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(None, PUNCTUATION).split()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from small whole numbers."""
    x = (x.astype(np.uint64) + np.uint64(1)) * MIX
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _shingles(ids: np.ndarray) -> np.ndarray:
    """A value for each run of SHINGLE word numbers."""
    n = len(ids) - SHINGLE + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        out = _mixed(out ^ ids[k:k + n].astype(np.uint64))
    return out


def _votes(ids: np.ndarray) -> np.ndarray:
    """For each bit, how many of the words before a place set it."""
    bits = np.unpackbits(_mixed(ids).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])


def _fingerprints(votes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each window of ``size`` words that begins at one of ``starts``."""
    return np.packbits(2 * (votes[starts + size] - votes[starts]) > size, axis=1, bitorder="little").view("<u8").ravel()


def similarity(a: Counter, b: Counter) -> float:
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


class ItemIndex:
    """The fingerprints of benchmark items, by length and block."""

    def __init__(self, texts: list[str | None]):
        found = [words_of(t) for t in texts]
        self.numbers: dict[bytes, int] = {}
        for words in found:
            for w in words:
                self.numbers.setdefault(w, len(self.numbers))
        self.items = [np.array([self.numbers[w] for w in words], np.int64) for words in found]
        self.counts = [Counter(_shingles(ids).tolist()) for ids in self.items]
        self.shingles = np.unique(np.concatenate([np.empty(0, np.uint64), *map(_shingles, self.items)]))
        self.seen = np.zeros(SEEN, bool)  # by the low bits of a shingle: most other shingles are ruled out here
        self.seen[self.shingles & np.uint64(SEEN - 1)] = True
        self.sizes = sorted({len(ids) for ids in self.items if len(ids) >= SHINGLE})
        self.indexed = np.array([k for k, ids in enumerate(self.items) if len(ids) >= SHINGLE], np.int64)
        lengths = np.array([len(self.items[k]) for k in self.indexed], np.int64)
        self.prints = np.array([_fingerprints(_votes(self.items[k]), np.zeros(1, int), len(self.items[k]))[0] for k in self.indexed], np.uint64)
        self.blocks = []
        for keys in self._keys(lengths, self.prints):
            order = np.argsort(keys, kind="stable")
            self.blocks.append((keys[order], order))

    @staticmethod
    def _keys(sizes: np.ndarray, prints: np.ndarray):
        """For each block of the fingerprints: the length and the block's bits as one number."""
        cuts = [64 * b // BLOCKS for b in range(BLOCKS + 1)]
        for low, high in zip(cuts, cuts[1:]):
            bits = prints >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)
            yield sizes.astype(np.uint64) << np.uint64(high - low) | bits

    def within_radius(self, sizes: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, indexed item) of one length whose fingerprints differ in at most RADIUS bits."""
        pairs = []
        for keys, (known, order) in zip(self._keys(sizes, prints), self.blocks):
            left, right = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            n = right - left
            window = np.repeat(np.arange(len(keys)), n)
            place = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + np.repeat(left, n)
            pairs.append(window * len(self.indexed) + order[place])
        found = np.unique(np.concatenate(pairs))
        window, item = found // len(self.indexed), found % len(self.indexed)
        near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[near], item[near]

    def matches(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item that the text repeats."""
        words = words_of(text)
        if len(words) < SHINGLE or not len(self.indexed):
            return []
        ids = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        upto = np.concatenate(([0], (ids >= 0).cumsum()))
        known = np.flatnonzero(upto[SHINGLE:] - upto[:-SHINGLE] == SHINGLE)  # runs of words that items have
        codes = _shingles(ids)[known]
        likely = self.seen[codes & np.uint64(SEEN - 1)]
        hits = known[likely][np.isin(codes[likely], self.shingles)] if likely.any() else known[:0]
        if not len(hits):
            return []
        # Words that no item has get numbers of their own, above those of the items.
        others: dict[bytes, int] = {}
        for i in np.flatnonzero(ids < 0).tolist():
            ids[i] = len(self.numbers) + others.setdefault(words[i], len(others))
        best: dict[int, tuple[float, int]] = {}
        for some in np.split(hits, np.flatnonzero(np.diff(hits) > self.sizes[-1]) + 1):
            first = max(0, int(some[0]) - self.sizes[-1])
            self._search(ids[first:int(some[-1]) + SHINGLE + self.sizes[-1]], some - first, first, best)
        return [(k, start, len(self.items[k]), s) for k, (s, start) in sorted(best.items())]

    def _search(self, ids: np.ndarray, hits: np.ndarray, first: int, best: dict[int, tuple[float, int]]) -> None:
        """Compare the windows of one stretch of words; ``hits`` are its places that begin a shingle of an item."""
        shared, codes, votes = np.zeros(len(ids) + 1, np.int64), _shingles(ids), _votes(ids)
        shared[hits + 1] = 1
        shared = shared.cumsum()
        found = []
        for size in self.sizes:
            n = size - SHINGLE + 1
            starts = np.arange(max(0, len(ids) - size + 1))
            # A similarity of 0.8 needs that share of the window's shingles in some item.
            starts = starts[shared[starts + n] - shared[starts] >= SIMILARITY * n - 1e-9]
            if len(starts):
                found.append((np.full(len(starts), size), starts, _fingerprints(votes, starts, size)))
        if not found:
            return
        sizes, starts, prints = map(np.concatenate, zip(*found))
        for window, item in zip(*self.within_radius(sizes, prints)):
            k, start, n = int(self.indexed[item]), int(starts[window]), int(sizes[window]) - SHINGLE + 1
            s = similarity(Counter(codes[start:start + n].tolist()), self.counts[k])
            if s >= SIMILARITY and (-s, first + start) < (-best.get(k, (0.0, 0))[0], best.get(k, (0.0, 0))[1]):
                best[k] = s, first + start


def item_matches(text: Column, items: list[str | None]) -> Column:
    """The matches of a text column with the listed item texts; ``item`` is the place in the list."""
    index = ItemIndex(items)

    @F.pandas_udf(MATCHES)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("item", "start", "words", "similarity"), m)) for m in index.matches(t)])

    return found(text)


def item_parts(benchmark: DataFrame, max_items: int = MAX_INDEXED_ITEMS) -> list[list[tuple]]:
    """The benchmark's (item_id, text) rows in lists of bounded size, one read at a time."""
    parts = max(1, -(-benchmark.count() // max_items) * 2) if benchmark.count() > max_items else 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [sorted(map(tuple, benchmark.where(part == k).select("item_id", "text").collect()), key=repr) for k in range(parts)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_items: int = MAX_INDEXED_ITEMS) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for every document and item that it repeats."""
    out = None
    for part in item_parts(benchmark, max_items):
        ids = F.array(*[F.lit(i).cast("long") for i, _ in part]) if part else F.array().cast("array<bigint>")
        found = docs.select("doc_id", F.explode(item_matches(F.col("text"), [t for _, t in part])).alias("m")).select(
            "doc_id", F.get(ids, F.col("m.item")).alias("item_id"), F.col("m.start").alias("first_word"),
            F.col("m.words").alias("n_words"), "m.similarity")
        out = found if out is None else out.unionByName(found)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_items: int = MAX_INDEXED_ITEMS) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    for part in item_parts(benchmark, max_items):
        docs = docs.where(F.size(item_matches(F.col("text"), [t for _, t in part])) == 0)
    return docs


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats, with the place and similarity of the best window."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

"""Repeated passages: remove every byte that a string of 200 bytes covers which also starts elsewhere.

The strings that begin at neighbouring places mostly share their least 32-byte
gram, the anchor. Places with one anchor form a run, about one for every 85
bytes, and equal strings always lie in runs of equal anchors. Runs whose anchor
occurs only once are dropped at the start. An index has one entry for every
other distinct run, with how often the run occurs and one place of it. Runs are
grouped by fingerprint; no suffixes are put in order.

Indexes form a logarithmic family. A new batch gets an index of its own, and
indexes of equal size merge, so an entry is rewritten only when its index has
doubled. A scan of the runs against the family finds runs that occur twice,
whose strings all repeat. Where runs share only their anchor, as at the edges
of copied passages, the passage around one place of each run is sent to its
anchor, and the strings in those passages are compared there. An anchor with
very many different passages is not held in one task: its strings are counted
one by one.

Comparisons use 64-bit fingerprints of the bytes. Texts are shuffled
compressed, once to read the passages and once to be cut.

Defined cases: a null or empty text has no bytes and no match; a text in
repeated rows counts as repeated, so all its rows are cut; ids must otherwise
be unique; rows with a null id stay whole and match nothing. Cut texts that are
no longer valid UTF-8 are kept as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .text import stored, table

SPAN, GRAM = 200, 32
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2^64
WORD = (1 << 64) - 1
PLACE = np.uint64((1 << 31) - 1)  # a Spark string has fewer bytes
RUNS = "anchor long, digest long, doc_id long, first int, last int"
#: Different passages of one anchor that one task compares in memory, about 270 bytes each.
HELD = 10_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i for i up to ``size``."""
    up = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
    down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)])
    return up, down


class Prints:
    """Fingerprints of any stretch of one text, from running sums."""

    def __init__(self, data: bytes):
        self.n = len(data)
        up, self.down = _powers(1 << max(16, self.n.bit_length()))
        self.sums = np.r_[np.uint64(0), np.cumsum(_letters()[np.frombuffer(data, np.uint8)] * up[:self.n])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def runs_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, digest, first, last) of each run of places where a string of SPAN bytes begins."""
    places = len(data) - SPAN + 1
    if places < 1:
        return (np.empty(0, np.int64),) * 4
    prints, width = Prints(data), SPAN - GRAM + 1
    at = np.arange(len(data) - GRAM + 1)
    grams = prints.of(at, at + GRAM)
    keys = (grams & ~PLACE) | at.astype(np.uint64)  # of equal grams the first one is the least
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    rows[:len(keys)] = keys
    rows = rows.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(right[:places], left[width - 1:width - 1 + places]) & PLACE).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.r_[0, cuts], np.r_[cuts - 1, places - 1]
    offset = (anchor[first] - first).astype(np.uint64)
    digest = _mix(prints.of(first, last + SPAN) ^ (offset << np.uint64(32) | (last - first).astype(np.uint64)) * np.uint64(BASE))
    return grams[anchor[first]].view(np.int64), digest.view(np.int64), first, last


def document_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs_of(text.encode("utf-8", "replace")) for text in batch["text"]]
            if found:
                anchor, digest, first, last = map(np.concatenate, zip(*found))
                doc_id = np.repeat(batch["doc_id"].to_numpy(), [len(x[0]) for x in found])
                yield pd.DataFrame({"anchor": anchor, "digest": digest, "doc_id": doc_id, "first": first, "last": last})

    return docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= SPAN)).select("doc_id", "text").mapInPandas(cut, RUNS)


class SuffixIndex:
    """A family of sparse suffix arrays whose sizes, in batches, are different powers of two."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def _merged(*arrays: DataFrame) -> DataFrame:
        every = arrays[0]
        for other in arrays[1:]:
            every = every.unionByName(other)
        return every.groupBy("anchor", "digest").agg(F.sum("n").alias("n"), F.min("place").alias("place"))

    def add(self, runs: DataFrame) -> None:
        """Index one batch of runs, then merge arrays of equal size."""
        size, new = 1, runs.select("anchor", "digest", F.lit(1).cast("long").alias("n"), F.struct("doc_id", "first", "last").alias("place"))
        parts = [new]
        while self.levels and self.levels[-1][0] == size:
            parts.append(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, stored(self._merged(*parts).sortWithinPartitions("anchor", "digest"), "suffix_array")))

    def scan(self) -> DataFrame:
        """Every distinct run over all levels."""
        arrays = [array for _, array in self.levels]
        return arrays[0] if len(arrays) == 1 else self._merged(*arrays)


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts as compressed UTF-8, which halves what a shuffle writes."""
    press = zstandard.ZstdCompressor()
    return texts.map(lambda t: press.compress((t or "").encode("utf-8", "replace")))


def _passages(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """The bytes of each run, read at one place of it; rows repeat where a document does."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = [(r["anchor"], r["digest"], r["n"], r["kinds"], data[r["first"]:r["last"] + SPAN])
                    for data, runs in zip(map(press.decompress, batch["text"]), batch["runs"]) for r in runs]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "n", "kinds", "passage"])

    wanted = edges.groupBy(F.col("place.doc_id").alias("_id")).agg(
        F.collect_list(F.struct("anchor", "digest", "n", "kinds", "place.first", "place.last")).alias("runs"))
    texts = docs.where(F.octet_length("text") >= SPAN).select("doc_id", packed("text").alias("text"))
    return texts.join(wanted, texts["doc_id"] == wanted["_id"]).select("text", "runs").mapInPandas(
        read, "anchor long, digest long, n long, kinds long, passage binary")


def strings_of(passages: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in its passage, fingerprint) of every string of SPAN bytes."""
    size = passages.map(len).to_numpy(np.int64)
    n = size - SPAN + 1
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
    start = np.repeat(size.cumsum() - size, n) + place
    return row, place, Prints(b"".join(passages)).of(start, start + SPAN).view(np.int64)


def _shared_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """(anchor, digest, low, high): places within single runs whose strings other runs hold too, for all runs of some anchors."""
    rows = rows.drop_duplicates(["anchor", "digest"])
    row, place, string = strings_of(rows["passage"])
    _, which, count = np.unique(string, return_inverse=True, return_counts=True)
    hit = np.flatnonzero((count[which] > 1) & (rows["n"].to_numpy() == 1)[row])
    new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(row[hit], prepend=-1) != 0))
    ends = np.r_[new[1:], len(hit)][:len(new)] - 1
    run = row[hit[new]]
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[run], "digest": rows["digest"].to_numpy()[run],
                         "low": place[hit[new]], "high": place[hit[ends]]})


def _compare_held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages come in order of their anchor; each anchor is compared once all of its passages are there."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        if len(rows):
            still_open = rows["anchor"] == rows["anchor"].iloc[-1]
            if not still_open.all():
                yield _shared_strings(rows[~still_open])
            held = rows[still_open]
    if held is not None:
        yield _shared_strings(held)


def _single_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch[at:at + 1000]
            row, place, string = strings_of(part["passage"])
            yield part[["anchor", "digest", "n"]].iloc[row].assign(low=place, string=string)


def _edge_places(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(anchor, digest, low, high): places within runs that occur once whose strings lie in another run of the same anchor."""
    several = known.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    passages = stored(_passages(docs, known.join(several, "anchor")), "edge_passages")
    few = passages.where(F.col("kinds") <= HELD).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _compare_held, "anchor long, digest long, low int, high int")
    strings = passages.where(F.col("kinds") > HELD).select("anchor", "digest", "n", "passage").mapInPandas(
        _single_strings, "anchor long, digest long, n long, low int, string long")
    # A run has a string only once, so a string repeats if two different runs hold it.
    shared = strings.groupBy("anchor", "string").agg(F.min("digest").alias("_a"), F.max("digest").alias("_b")).where("_a < _b").select("anchor", "string")
    many = strings.where("n = 1").join(shared, ["anchor", "string"]).select("anchor", "digest", "low", F.col("low").alias("high"))
    return few.unionByName(many)


def repeated_places(docs: DataFrame, batches: int = 2) -> DataFrame:
    """(doc_id, places): stretches (from, to) of places where a repeated string begins, for documents that have any."""
    every = document_runs(docs)
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("anchor")
    runs = stored(every.join(shared, "anchor"), "text_runs")
    index = SuffixIndex()
    for k in range(batches):
        index.add(runs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
    known = index.scan()
    whole = known.where("n > 1").select("anchor", "digest", F.lit(0).alias("low"), (F.col("place.last") - F.col("place.first")).alias("high"))
    found = whole.unionByName(_edge_places(docs, known))
    hits = runs.join(found, ["anchor", "digest"]).select("doc_id", F.struct(
        (F.col("first") + F.col("low")).alias("from"), (F.col("first") + F.col("high")).alias("to")).alias("place"))
    return hits.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def cut_text(data: bytes, places: list | None) -> tuple[bytes, int, int]:
    """(bytes that stay, bytes removed, stretches removed)."""
    if places is None or not len(places):
        return data, 0, 0
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, [p["from"] for p in places], 1)
    np.add.at(edge, [p["to"] + SPAN for p in places], -1)
    gone = edge.cumsum()[:-1] > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(np.diff(np.r_[0, gone]).clip(0).sum())


def cut_repeats(docs: DataFrame, batches: int = 2) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row, where ``kept`` is the bytes that stay."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        press = zstandard.ZstdDecompressor()
        data = [press.decompress(t) for t in texts]
        parts = [cut_text(d, p) for d, p in zip(data, places)]
        return pd.DataFrame({"n_bytes": [len(d) for d in data], "n_removed": [p[1] for p in parts],
                             "n_spans": [p[2] for p in parts], "kept": [p[0] for p in parts]})

    found = repeated_places(docs, batches).withColumnRenamed("doc_id", "_id")
    joined = docs.select("doc_id", packed("text").alias("text")).join(found, F.col("doc_id") == F.col("_id"), "left")
    return joined.select("doc_id", cut("text", "places").alias("c")).select("doc_id", "c.*")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its bytes, how many of them repeated passages cover, and the digest of the rest."""
    return cut_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

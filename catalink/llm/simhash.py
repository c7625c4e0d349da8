"""SimHash near-dedup: documents whose fingerprints differ in few bits form a group.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles. Pairs within a distance ``radius`` are found by the
generalised pigeonhole principle: the bits are cut into parts with thresholds
t1, t2, ... where the sum of all (t + 1) is ``radius + 1``; two fingerprints
within the radius are then within the threshold of at least one part. Bits
that vary together share a part, and the thresholds, which may differ, are
allocated by dynamic programming on the candidates that each part is expected
to give. Any allocation finds every pair; it decides only the cost.

Copies collapse into one fingerprint before any probing. Within a bucket of
fingerprints that agree on a part, a spanning forest of the links leaves the
task, not the pairs.

Defined cases: a null text, or one without words, has fingerprint zero and
links like any other; a text of fewer words than a shingle is one shingle;
repeated rows share a group; rows with a null id get a fingerprint and the
group of the smallest id that reaches it (null if there is none).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .text import stored, table

BITS = 64
#: Shingles whose bits are counted at a time, which bounds the memory of very long texts.
SLICE = 65_536
#: How many comparisons inside a bucket cost as much as one shuffled row.
COMPARISONS_PER_ROW = 200
MAX_PARTS = 8


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit fingerprint of one text, over shingles of ``words`` words with A-Z in lower case."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(found) - words + 1)
    tails = ends[min(words, len(found)) - 1:][:n] - 1
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, SLICE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
            starts[at:at + SLICE].tolist(), tails[at:at + SLICE].tolist())], np.uint64)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 4) -> Column:
    """The fingerprint of a text column as a long (the same 64 bits, signed)."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often bits i and j are both set, over all fingerprints; the diagonal counts single bits."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for b in batches:
            bits = _bits(b["fp"].to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    sums = prints.select("fp").mapInPandas(together, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for cell, n in sums.collect():  # always 4,096 rows
        out[cell] = n
    return out.reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: float, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated bits together."""
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs((both / n - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(related[np.ix_(group, left)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """The cheapest thresholds with a sum of (t + 1) of ``units``; ``costs[i][u]`` is part i's cost at t = u - 1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for u in range(min(units - used, len(cost) - 1) + 1):
                if used + u not in step or total + cost[u] < step[used + u][0]:
                    step[used + u] = total + cost[u], [*chosen, u - 1]
        best = step
    return best.get(units, (float("inf"), []))


def plan_parts(both: np.ndarray, n: float, radius: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part that is probed, at the least expected cost for ``n`` fingerprints."""
    p = np.diag(both) / max(n, 1)
    plans = []
    for parts in range(1, min(MAX_PARTS, radius + 1) + 1):
        groups, costs = group_bits(both, max(n, 1), parts), []
        for group in groups:
            distance = np.ones(1)  # chance that two fingerprints differ in 0, 1, 2, ... bits of the group
            for b in group:
                distance = np.convolve(distance, [p[b] ** 2 + (1 - p[b]) ** 2, 2 * p[b] * (1 - p[b])])
            cost = [0.0]
            for t in range(min(radius, 2) + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                cost.append(n * probes + n * n / 2 * distance[:t + 1].sum() / COMPARISONS_PER_ROW)
            costs.append(cost)
        total, thresholds = allocate(costs, radius + 1)
        plans.append((total, parts, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda x: x[:2])[2]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def forest(values: np.ndarray, own: np.ndarray, ids: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that join the same fingerprints of one bucket as all its pairs within the radius would.

    A pair counts if at least one side lies in the bucket by its own bits.
    """
    left, right, waiting = [], [], np.arange(len(values))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            x = reached.pop()
            near = np.bitwise_count(values[waiting] ^ values[x]) <= radius
            if not own[x]:
                near &= own[waiting]
            if near.any():
                hit = waiting[near]
                left.append(np.full(len(hit), ids[x]))
                right.append(ids[hit])
                reached.extend(hit.tolist())
                waiting = waiting[~near]
    return left, right


def _links(radius: int, small: int = 16):
    """A function over rows sorted by bucket that yields the links within each bucket."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy(np.int64).view(np.uint64)  # numpy counts the bits of a signed number's magnitude
        own, ids = rows["own"].to_numpy(bool), rows["rep"].to_numpy(np.int64)
        new = np.r_[True, (rows["part"].to_numpy()[1:] != rows["part"].to_numpy()[:-1]) | (
            rows["sig"].to_numpy()[1:] != rows["sig"].to_numpy()[:-1])]
        bucket = np.cumsum(new)
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(rows)])
        left, right = [], []
        of_small = np.repeat(sizes <= small, sizes)
        for k in range(1, small):  # rows k apart, in all small buckets at once
            near = (bucket[k:] == bucket[:-k]) & of_small[k:]
            if not near.any():
                break
            near &= (np.bitwise_count(fp[k:] ^ fp[:-k]) <= radius) & (own[k:] | own[:-k])
            left.append(ids[:-k][near])
            right.append(ids[k:][near])
        for at, size in zip(starts[sizes > small], sizes[sizes > small]):
            a, b = forest(fp[at:at + size], own[at:at + size], ids[at:at + size], radius)
            left += a
            right += b
        found = pd.DataFrame({"src": np.concatenate([*left, np.empty(0, np.int64)]).astype(np.int64),
                              "dst": np.concatenate([*right, np.empty(0, np.int64)]).astype(np.int64)})
        return found[found["src"] != found["dst"]].drop_duplicates()

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []  # rows of a bucket that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = batch.iloc[-1]
            open_from = int(np.argmax(((batch["part"] == last["part"]) & (batch["sig"] == last["sig"])).to_numpy()))
            same = kept and kept[0]["part"].iloc[0] == last["part"] and kept[0]["sig"].iloc[0] == last["sig"]
            if same and open_from == 0:
                kept.append(batch)
                continue
            yield run(pd.concat([*kept, batch.iloc[:open_from]])) if kept or open_from else run(batch.iloc[:0])
            kept = [batch.iloc[open_from:]]
        if kept:
            yield run(pd.concat(kept))

    return links


def near_groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fp, component_id) for every distinct fingerprint of ``prints`` (doc_id, fp).

    ``component_id`` is the smallest doc_id that links of at most ``radius``
    differing bits reach.
    """
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "fingerprints")
    nodes = distinct.where(F.col("rep").isNotNull())
    both = bit_counts(nodes)
    parts = plan_parts(both, float(nodes.count()), radius)
    probes = F.array(*[
        F.struct(F.lit(i).alias("part"), F.lit(_signed(bits)).alias("mask"), F.array(*[
            F.lit(_signed(flips)) for k in range(t + 1) for flips in combinations(bits, k)]).alias("flips"))
        for i, (bits, t) in enumerate(parts)])
    keyed = nodes.select("fp", "rep", F.explode(probes).alias("p")).select(
        "fp", "rep", "p.part", F.col("fp").bitwiseAND(F.col("p.mask")).alias("value"), F.explode("p.flips").alias("flip"))
    signed = keyed.select("part", F.col("value").bitwiseXOR(F.col("flip")).alias("sig"), "fp", "rep", (F.col("flip") == 0).alias("own"))
    edges = signed.repartition("part", "sig").sortWithinPartitions("part", "sig").mapInPandas(
        _links(radius), "src long, dst long")
    components = connected_components(nodes.select(F.col("rep").alias("node")), edges)
    return distinct.join(components, distinct["rep"] == components["node"], "left").select("fp", F.col("component").alias("component_id"))


def fingerprint_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``."""
    prints = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fp")), "simhash")
    return prints.join(near_groups(prints, radius), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. Rows with a null id stay."""
    copies = fingerprint_groups(docs, words, radius).where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that near copies link it to."""
    found = fingerprint_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

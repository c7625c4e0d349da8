"""Fingerprints and groups against a brute-force version."""

import os
import random
import re

import numpy as np
import xxhash

from catalink.llm import simhash
from pyspark.sql import functions as F

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """{id: smallest id reachable} by comparing all pairs."""
    ids, values = [i for i, _ in prints], np.array([v for _, v in prints], np.uint64)
    label = {i: i for i in ids}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for k in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[k]) <= radius):
            a, b = find(ids[k]), find(ids[j])
            label[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_report_matches_all_pairs(spark, root):
    folder = os.path.join(root, "sf0.01")
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    groups = plain_groups(prints, 4)
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_copy_report(spark, folder).collect()}
    assert got == {(i, f"{v:016x}", groups[i]) for i, v in prints}
    assert len(set(groups.values())) < len(groups)


def test_groups_of_dense_and_random_fingerprints(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(300):  # a large family of near copies, and chains that drift away from a start
        v = centre
        for _ in range(rng.randrange(7)):
            v ^= 1 << rng.randrange(64)
        values.append(v)
    for start in values[:10]:
        for _ in range(12):
            for bit in rng.sample(range(64), rng.choice([3, 4, 5])):
                start ^= 1 << bit
            values.append(start)
    prints = list(enumerate(values))
    rng.shuffle(prints)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints]
    table = spark.createDataFrame(signed, "doc_id long, fp long")
    for radius in (1, 4):
        got = table.join(simhash.near_groups(table, radius), "fp")
        assert {r.doc_id: r.component_id for r in got.collect()} == plain_groups(prints, radius)


def test_thresholds_keep_every_pair_at_any_size():
    both = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for n in (10.0, 1e5, 1e7, 1e9, 1e11):
        parts = simhash.plan_parts(both * n, n, 4)
        assert sum(t + 1 for _, t in parts) == 5
        assert len({b for bits, _ in parts for b in bits}) == sum(len(bits) for bits, _ in parts)
    assert max(t for _, t in simhash.plan_parts(both * 1e10, 1e10, 4)) > 0


def test_odd_rows(spark):
    rows = [(4, None), (2, ""), (3, " \t "), (7, "One two three"), (8, "one TWO  three"), (7, "One two three"), (None, "one two three"),
            (None, "ü" * 3), (9, "word " * 100_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fp int")
    got = simhash.fingerprint_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} >= {(4, 2), (2, 2), (3, 2), (7, 7), (8, 7), (None, 7), (None, None), (9, 9)}
    kept = simhash.drop_near_copies(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "7", "9", "None", "None"] and kept.columns == docs.columns
    assert simhash.fingerprint_groups(docs.where(F.lit(False))).count() == 0

"""Removed bytes against a count of every 200-byte string."""

import hashlib
import os
import random
from collections import Counter

from catalink.llm import suffix_dedup as sd


def plain(rows):
    """One (doc_id, bytes, removed, spans, digest) per row."""
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i:i + 200] for (k, _), d in zip(rows, data) if k is not None for i in range(len(d) - 199))
    out = Counter()
    for (k, _), d in zip(rows, data):
        gone = bytearray(len(d))
        for i in range(len(d) - 199) if k is not None else ():
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out[k, len(d), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(d, gone) if not g)).hexdigest()] += 1
    return out


def test_report_matches_all_strings(spark, root):
    folder = os.path.join(root, "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = plain(rows)
    assert Counter(map(tuple, sd.repeat_report(spark, folder).collect())) == want
    assert sum(removed for _, _, removed, _, _ in want) > 0


def test_edges_periods_and_odd_rows(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefghijklmnop é", k=n))
    passage = text(700)
    rows = [(i, text(rng.randrange(150)) + passage[rng.randrange(300):300 + rng.randrange(400)] + text(rng.randrange(150))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * 150), (103, "x" * 230), (104, "ab" * 400), (105, text(90) + "ba" * 101 + text(20)), (None, passage),
             (106, text(500)), (107, passage[:250] + "é" + passage[:250]), (108, text(300))]
    rows += [rows[-1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, digest int")
    for batches, held in ((1, sd.HELD), (3, 5)):  # with 5, most anchors have their strings counted one by one
        monkeypatch.setattr(sd, "HELD", held)
        got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in sd.cut_repeats(docs, batches).collect())
        assert got == plain(rows)
    assert sd.cut_repeats(docs.limit(0)).count() == 0

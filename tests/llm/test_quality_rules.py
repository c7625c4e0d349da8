"""Counts against a plain version, and the learnt rules on held-out labels."""

import os
import re
import zlib
from collections import Counter

from catalink.llm import quality_rules as qr


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_and_held_out_verdicts(spark, root):
    folder = os.path.join(root, "sf0.1")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = qr.rule_report(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: plain(t) for i, t in texts.items()}
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept)
    tested = [(r.kept, labels[r.doc_id]) for r in rows if not r.base_failed and r.doc_id in labels and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    good, bad = [k for k, y in tested if y == 1], [k for k, y in tested if y == 0]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.2


def test_odd_rows(spark):
    cycle = "one two three four five six seven eight nine " * 3
    rows = [(1, None), (2, ""), (3, " \n\t\n"), (4, cycle), (5, "same " * 50_000), (None, "a b"), (6, "x\n\nx\ny x\nx"), (6, "x\n\nx\ny x\nx")]
    docs = spark.createDataFrame([(i, t, "e") for i, t in rows], "doc_id long, text string, n_words string")
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in qr.text_statistics(docs).collect())
    assert got == Counter((i, *plain(t)) for i, t in rows)
    labels = spark.createDataFrame([(1, None), (4, 1), (None, 0)], "doc_id long, quality int")
    counts = qr.stored_statistics(docs)
    assert qr.learn(counts, labels) == [] and qr.learn(counts.limit(0), labels.limit(0)) == []
    assert qr.drop_rejected(docs, []).columns == docs.columns and qr.drop_rejected(docs, []).count() == 0

"""Shared lines against a plain statement of the rule."""

import hashlib
import os
from collections import defaultdict

from catalink.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows, min_chars=20, min_docs=3):
    """{doc_id: (lines, dropped, kept text)} for unique ids."""
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_report_matches_plain_rule(spark, root):
    folder = os.path.join(root, "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.shared_line_report(spark, folder).collect()}
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(rows).items()}
    assert got == want
    assert sum(d for _, d, _ in want.values()) > 0


def test_odd_rows(spark):
    shared, capital = "A line that many documents share", "Écran partagé par plusieurs documents"
    many = "\n".join(f"own line number {i}" for i in range(70)) + f"\n{shared}\n" + "\n" * 80 + f"{shared}"
    rows = [(1, f"{shared}\nfirst"), (2, f"  {shared.upper()}\t\nsecond\n"), (3, many), (9, f"{shared}\n{shared}"), (4, None), (5, ""),
            (6, capital), (7, capital.lower()), (8, capital), (1 << 40, "short\nshort"), (-5, f"x\n{shared}")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_dropped string")
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    want = expected(rows)
    assert {i: r.text for i, r in got.items()} == {i: t for i, (_, _, t) in want.items()}
    assert got[3].text.count("\n") == many.count("\n") - 2 and got[9].text == f"{shared}\n{shared}"
    assert {r.n_dropped for r in got.values()} == {"kept"}


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "this very line stands in all rows"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (None, line)], "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.drop_shared_lines(docs).collect()) == [line] * 5  # two documents only
    more = docs.unionByName(spark.createDataFrame([(3, line)], docs.schema))
    kept = sorted((str(r.doc_id), r.text) for r in line_dedup.drop_shared_lines(more).collect())
    assert kept == [("1", ""), ("1", ""), ("2", ""), ("3", line), ("None", line), ("None", line)]
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0

"""Findings against the plain patterns, and what the ledger spares. All credentials here are made up."""

import hashlib
import os
import random
import re
import time

from catalink.llm import secret_scan as ss

PLAIN = {
    "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def plain(text):
    long_enough = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if long_enough[k](m)]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_findings_match_plain_patterns():
    rng = random.Random(4)
    pieces = ["password", "PassWd", "api_key", "APIKEY", "toKen", "to\u212aen", "\u017fecret", "secret", "=", ":", " ", '"', "'", "AKIA", "AKIAABCDEFGHIJ23", "é", "\n",
              "0123456789abcdef", "deadbeef", "hunter2hunter", "x.y", "Z9", "-"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert ss.find_secrets(text, ss.RULES[:3]) == plain(text)


def test_added_forms():
    text = f"ghp_{'g1' * 18} then https://joe:hunter22@example.com and -----BEGIN RSA PRIVATE KEY-----"
    assert [k for k, _, _ in ss.find_secrets(text)] == ["bearer", "login", "private"]


def test_long_texts_take_seconds():
    start = time.time()
    for piece in ("token ", "a", "0", " ", "AKIA", "://", "://a:b", "eyJ", "-----BEGIN ", "xox", "secret="):
        ss.find_secrets(piece * (1_000_000 // len(piece)))
    assert time.time() - start < 30


def test_ledger_scans_new_pairs_only(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    ss.start_ledger(spark, ledger)
    files = lambda rows: spark.createDataFrame(rows, "path string, seen int, text string, findings string")
    first = [("a", 1, "token=abcdefgh1", "x"), ("a", 1, "token=abcdefgh1", "x"), ("b", 1, "token=abcdefgh1", "x"), (None, None, "nothing", "x"), ("c", 1, None, "x"), ("d", 1, "", "x")]
    got = ss.scan_history(files(first), ["path", "seen"], ledger)
    assert got.columns == ["path", "seen", "blob", "findings"]
    assert sorted((str(r.path), len(r.findings)) for r in got.collect()) == [("None", 0), ("a", 1), ("a", 1), ("b", 1), ("c", 0), ("d", 0)]
    assert ss.read_ledger(spark, ledger).count() == 3
    written = lambda: {f for f in os.listdir(ledger) if f.endswith(".parquet")}
    before = written()
    more = first + [("a", 2, "password: 'hunter2hunter'", "x"), ("e", 2, "nothing", "x")]
    got = {(r.path, r.seen): r for r in ss.scan_history(files(more), ["path", "seen"], ledger).collect()}
    assert len(got[("a", 2)].findings) == 1 and got[("e", 2)].findings == []
    new = spark.read.parquet(*[os.path.join(ledger, f) for f in written() - before])
    assert [r.blob for r in new.collect()] == [hashlib.sha256(b"password: 'hunter2hunter'").hexdigest()]
    ss.scan_history(files(more), ["path", "seen"], ledger, ss.RULES[:2])
    assert ss.read_ledger(spark, ledger).groupBy("rules").count().count() == 2
    assert ss.scan_history(files(more).limit(0), ["path", "seen"], ledger).count() == 0


def test_report(spark, root):
    folder = os.path.join(root, "odd")
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    rows = sorted(ss.secret_report(spark, folder).collect(), key=lambda r: (r.doc_id, r.base_sha256))
    expected = [(i, ",".join(f"{k}:{a}:{b}" for k, a, b in plain(t))) for i, t in texts]
    assert sorted((r.doc_id, r.base_sha256) for r in rows) == sorted((i, hashlib.sha256(x.encode()).hexdigest()) for i, x in expected)
    assert sum(r.n_assign + r.n_access + r.n_hex for r in rows) == sum(x.count(":") // 2 for _, x in expected) > 0

"""Patterns by hand, decoding against all label paths, and held-out accuracy. All personal data here is made up."""

import hashlib
import os
import random
import re
import time
from itertools import product

import numpy as np

from catalink.llm import personal_data as pd_


def test_patterns_and_checks():
    text = "é a.b@c.example.org, 1.2.3.256 10.0.0.1 4111 1111 1111 1111 4111-1111-1111-1112 +1 (555) 010-0000 +12 34"
    got = [(text[b:e], k) for b, e, k in pd_.pattern_spans(text)]
    assert got == [("a.b@c.example.org", "email"), ("10.0.0.1", "ip"), ("+1 (555) 010-0000", "phone")]
    assert pd_.pattern_spans("x 4111 1111 1111 1111 y") == [(2, 21, "card")]


def test_addresses_match_plain_patterns():
    """The plain patterns begin anew at every character, which takes very long on long runs but says the same."""
    plain = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b-", ".", "@", "1", "23", " ", "é", "a@b.c", "1.2.3", "_", "..", ".c"], k=rng.randrange(14)))
        for kind, pattern in plain.items():
            assert list(pd_._matches(kind, text)) == [m.span() for m in pattern.finditer(text)], text


def test_very_long_runs_take_seconds():
    start, chain = time.time(), pd_.train()
    for text in ("7" * 1_000_000, "x" * 1_000_000 + " a@b", "x@" * 500_000, "1." * 500_000, "+1" + " " * 1_000_000, "é" * 1_000_000, "a.b" * 300_000 + "@"):
        pd_.pattern_spans(text)
        pd_.added_spans([text], chain)
    assert time.time() - start < 60


def test_word_scores_are_those_of_their_features():
    chain = pd_.train()
    words = [w for t, _ in pd_.training_rows(300, seed=6) for w in pd_.WORD.findall(t)] + ["Hello,", "x.", "A1-b2", "über", "ÜBER.", "x²", "Aé9", "a_b", "٣٤", "k=v", "at", "AT.", "dot"]
    for word in words * 2:
        plain = [sum((chain.emit[chain.known[f]] for f in part if f in chain.known), np.zeros(len(pd_.LABELS))) for part in pd_.parts(word)]
        assert np.allclose(chain.scored[chain.place(word)], plain)


def test_decoding_finds_the_best_of_all_paths():
    rng, chain = np.random.default_rng(0), pd_.Chain({})
    chain.step = rng.normal(size=chain.step.shape)
    rows = [rng.normal(size=(n, len(pd_.LABELS))) * 2 for n in (1, 3, 2, 4, 1)]
    moves = chain.step + chain.barred
    for e, got in zip(rows, chain.decode(rows)):
        worth = lambda y: sum(e[t, k] for t, k in enumerate(y)) + sum(moves[a, b] for a, b in zip((0, *y), (*y, 0)))
        assert np.isclose(worth(tuple(got)), max(map(worth, product(range(len(pd_.LABELS)), repeat=len(e)))))


def test_held_out_spans():
    chain = pd_.train()
    rows = pd_.training_rows(400, seed=99)
    right = sum(found == spans for found, (_, spans) in zip(pd_.added_spans([t for t, _ in rows], chain), rows))
    assert right / len(rows) > 0.9


def test_values_of_letters_only():
    text = "please use password=correcthorse or write to maria at hostname dot com before noon, we meet at the station"
    found = [(text[b:e], kind) for b, e, kind in pd_.added_spans([text], pd_.train())[0]]
    assert found == [("password=correcthorse", "secret"), ("maria at hostname dot com", "email")]


def test_skipped_words_are_outside_on_the_best_path():
    chain = pd_.train()
    texts = [t for t, _ in pd_.training_rows(300, seed=5)]
    texts += [" ".join(texts[i:i + 20]) for i in range(0, 300, 20)] + ["", " "]
    words = [pd_.WORD.findall(t) for t in texts]
    whole = chain.decode([np.array([chain.emit[[chain.known[f] for f in pd_.features(w, i) if f in chain.known]].sum(axis=0) for i in range(len(w))]) for w in words if w])
    spans = pd_.added_spans(texts, chain)
    for text, labels, found in zip([t for t, w in zip(texts, words) if w], whole, [s for s, w in zip(spans, words) if w]):
        assert [pd_.LABELS[x] for x in labels] == pd_.labelled(text, found)[1]


def test_report_and_odd_rows(spark, root):
    folder = os.path.join(root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = pd_.span_report(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = ",".join(f"{k}:{b}:{e}" for b, e, k in pd_.pattern_spans(texts[r.doc_id] or ""))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and set(base.split(",")) - {""} <= set(r.spans.split(","))
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "call (555) 010-0000"), (3, "9" * 100_000)], "doc_id long, s string")
    got = odd.select("doc_id", pd_.find_spans(odd["s"], pd_.train([])).alias("x")).collect()
    assert [len(r.x) for r in got] == [0, 0, 0, 0]
    assert odd.limit(0).select(pd_.find_spans(odd["s"], pd_.train())).count() == 0

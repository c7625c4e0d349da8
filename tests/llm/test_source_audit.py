"""The audit against plain counts, and the transducer against the sorted list."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalink.llm import source_audit as sa

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def plain(docs, min_docs=10):
    held, count = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(SMALL))
        held[lang or ""].update(set(terms))
        count[lang or "", source or ""].update(terms)
    rows = []
    for lang in held:
        kept = sorted((t for t, n in held[lang].items() if n >= min_docs), key=str.encode)
        groups = {s: c for (x, s), c in count.items() if x == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in share.items():
            pairs = [(sum(differ(p[t], q[t]) for t in kept), o) for o, q in share.items() if o != s]
            terms = [(differ(p[t], whole[t]), t) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, v, k + 1) for k, (v, item) in enumerate(found) if part == "pair" or k < 10]
    return sorted(rows)


def test_transducer_numbers_the_sorted_list():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choices("abé漢", k=rng.randrange(1, 7))).encode() for _ in range(700)})
    machine = sa.Transducer.build(iter(terms))
    others = [t + b"a" for t in terms] + [t[:-1] for t in terms]
    text = b" ".join([*terms, *others, b""])
    data = np.frombuffer(text, np.uint8)
    starts = np.array([m.start() for m in sa.LETTERS.finditer(text)])
    words, ordinals = machine.ordinals(data, starts)
    place = {t: i for i, t in enumerate(terms)}
    found = sa.LETTERS.findall(text)
    assert {w: o for w, o in zip(words.tolist(), ordinals.tolist())} == {i: place[w] for i, w in enumerate(found) if w in place}
    # Minimal: no two states accept the same endings.
    def endings(state):
        leaving = [(int(a) % 256, int(t)) for a, t in zip(machine.arcs, machine.targets) if a // 256 == state]
        return bool(machine.final[state]), tuple((b, endings(t)) for b, t in leaving)
    small = sa.Transducer.build([b"tap", b"taps", b"top", b"tops"])
    machine = small
    assert len({endings(s) for s in range(len(small.final))}) == len(small.final) == 5


@pytest.mark.parametrize("most_terms, stretch, tile", [(1_000_000, 1024, 256), (40, 7, 3)])
def test_audit_matches_plain_counts(spark, monkeypatch, most_terms, stretch, tile):
    monkeypatch.setattr(sa, "MOST_TERMS", most_terms)
    monkeypatch.setattr(sa, "TERMS_AT_ONCE", stretch)
    monkeypatch.setattr(sa, "SOURCES_AT_ONCE", tile)
    rng = random.Random(most_terms)
    words = ["the", "The", "Über", "über", "漢字", "don't", "x1y", *("".join(rng.choices("abcdeé", k=3)) for _ in range(60))]
    docs = [(rng.choice([" ", "\n", "-"]).join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "en", "de", None]), f"s{rng.randrange(8)}") for _ in range(300)]
    docs += [(None, "en", "s1"), ("", "fr", "s1"), ("the", "fr", None), ("the " * 20_000, "en", "s2"), *docs[:5]]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int")
    got = sa.audit_sources(table)
    assert sorted(map(tuple, got.collect())) == plain(docs)
    if stretch > 1000:
        assert sa.audit_sources(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report(spark, root, folder):
    path = os.path.join(root, folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, sa.divergence_report(spark, path).collect())) == plain(docs)

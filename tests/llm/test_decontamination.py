"""Benchmark leaks against a brute-force search of all windows."""

import random
from collections import Counter

from catalink.llm import decontamination as dc


def plain_matches(text, items):
    """Every item whose best window of its own length reaches the similarity."""
    out = {}
    words = dc.words_of(text)
    cut = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    for k, item in enumerate(map(dc.words_of, items)):
        n = len(item)
        if n >= 5:
            best = max((dc.similarity(cut(words[s:s + n]), cut(item)) for s in range(len(words) - n + 1)), default=0)
            if best >= 0.8:
                out[k] = round(best, 9)
    return out


def test_matches_equal_all_windows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randrange(5, 57))) for _ in range(60)]
    items += [items[0], None, "", "one two three", "again again again again again again again"]
    index = dc.ItemIndex(items)
    leaks = 0
    for _ in range(200):
        words = rng.choices(vocabulary, k=rng.randrange(40))
        for _ in range(rng.randrange(2, 5)):
            passage = (rng.choice(items) or "").split()
            for _ in range(rng.randrange(4)):  # a few edits: replaced, dropped and added words
                if passage:
                    at = rng.randrange(len(passage))
                    passage[at:at + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(2))
            words += passage + rng.choices(vocabulary, k=rng.randrange(5))
        text = " ".join(w.upper() + "," if rng.random() < 0.1 else w for w in words)
        got = {k: round(s, 9) for k, _, _, s in index.matches(text)}
        want = plain_matches(text, items)
        assert got == want
        leaks += len(want)
    assert leaks > 200


def test_leaks_and_odd_rows(spark):
    passage = "Which of these rivers flows through the old town before it meets the sea"
    items = [(1, passage), (1, passage), (None, passage.upper()), (2, None), (3, "too short"), (4, "")]
    rows = [(10, f"An introduction. {passage}! And more."), (11, None), (12, ""), (13, "nothing of the kind " * 20_000), (None, passage), (10, passage)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = dc.find_leaks(docs, benchmark).collect()
    assert Counter((r.doc_id, r.item_id) for r in got) == {(10, 1): 4, (10, None): 2, (None, 1): 2, (None, None): 1}
    assert {(r.first_word, r.n_words) for r in got} == {(2, 14), (0, 14)}
    kept = dc.drop_leaks(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [11, 12, 13] and kept.columns == docs.columns
    assert sorted(map(tuple, dc.find_leaks(docs, benchmark, max_items=1).collect()), key=repr) == sorted(map(tuple, got), key=repr)
    for empty in (dc.find_leaks(docs, benchmark.limit(0)), dc.find_leaks(docs.limit(0), benchmark)):
        assert empty.count() == 0
    assert dc.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)

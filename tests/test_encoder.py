"""The trigram encoder against a plain-Python statement of the same rule."""

import hashlib
import re

import numpy as np

from catalink.functions.encoder import WIDTH, with_dense_vector, with_sparse_vector


def reference_vector(text):
    t = re.sub("[^A-Z0-9]+", " ", (text or "").upper()).strip()
    words = t.split(" ")
    if len(words) > 512:
        t = " ".join(words[:512])
    t = " " + t + " "
    v = np.zeros(WIDTH)
    for i in range(len(t) - 2):
        v[int(hashlib.md5(t[i:i + 3].encode()).hexdigest()[:8], 16) % WIDTH] += 1
    return v


# Invented descriptions with the awkward cases: empty, null, one letter,
# accents, currency signs, quotes, backslashes and a text of 600 words.
TEXTS = [
    "", None, "a", "  MOYA  water\\ 500ML ", "Café € 'crème' — ÉCLAIR", 'quote "inside"', "ab ab",
    " ".join(f"w{i}" for i in range(600)), "1000 ML / 1 LTR", "??",
]


def test_dense_matches_reference(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, t string")
    rows = {r.id: r for r in with_dense_vector(df, "t").collect()}
    for i, t in enumerate(TEXTS):
        v = reference_vector(t)
        assert np.array_equal(np.array(rows[i].embedding), v), t
        assert abs(rows[i].norm - float(np.sqrt((v * v).sum()))) < 1e-12


def test_sparse_is_sorted_and_exact(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, t string")
    for r in with_sparse_vector(df, "t").collect():
        v = reference_vector(TEXTS[r.id])
        assert list(r.idx) == sorted(r.idx)
        assert list(r.idx) == [int(b) for b in np.nonzero(v)[0]]
        assert list(r.val) == [float(x) for x in v[np.nonzero(v)[0]]]


def test_reordering_words_changes_only_boundary_trigrams(spark):
    df = spark.createDataFrame([(0, "MOYA WATER MANGO"), (1, "MANGO WATER MOYA")], "id int, t string")
    a, b = [np.array(r.embedding) for r in sorted(with_dense_vector(df, "t").collect(), key=lambda r: r.id)]
    # Each text has the same inner trigrams; only the ones spanning a space differ.
    assert np.abs(a - b).sum() <= 2 * 2 * 2

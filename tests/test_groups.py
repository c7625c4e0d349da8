"""Search in groups of neighbours against brute force. The texts are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest

from catalink.functions.encoder import WIDTH, count_trigrams
from catalink.operators.groups import GROUP, Counts, Groups


def encoded(texts, name):
    v = count_trigrams(pa.array(texts))
    idx = v.field("idx")
    return Counts(pa.array([f"{name}{j:05d}" for j in range(len(texts))]), v.field("norm").to_numpy(), idx.offsets.to_numpy().astype(np.int64),
                  idx.flatten().to_numpy(), v.field("val").flatten().to_numpy().astype(np.uint8))


def products(n, seed):
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("ABCDEFGHIKLMNOPRSTUVZ"), 6)) for _ in range(20)]
    return [" ".join([rng.choice(words[:14]), rng.choice(words[14:18]), rng.choice(words[18:]), f"{rng.integers(1, 40) * 25}ML"]) for _ in range(n)]


def dense(counts):
    x = np.zeros((len(counts), WIDTH))
    x[np.repeat(np.arange(len(counts)), np.diff(counts.offsets)), counts.idx] = counts.val
    return x


@pytest.mark.parametrize("exclude_self", [False, True])
def test_best_items_are_found_and_few_groups_scored(monkeypatch, exclude_self):
    texts = products(6_001, 1)
    items = encoded(texts, "i")
    asked = items if exclude_self else encoded([*(t[:-1] for t in texts[:200]), "", "7", " ".join(texts[:40])], "q")
    groups, scored = Groups(items, WIDTH), []
    scores = Groups._scores
    monkeypatch.setattr(Groups, "_scores", lambda self, some, *query: scored.append(len(some)) or scores(self, some, *query))
    rows, places, _ = groups.best(asked, np.full(len(asked), -np.inf), 5, exclude_self, 1e-5, 1e6)
    lengths = asked.norm[:, None] * items.norm[None, :]
    key = np.floor(np.divide(dense(asked) @ dense(items).T, lengths, out=np.zeros(lengths.shape), where=lengths > 0) * 1e6 + 0.5)
    if exclude_self:
        np.fill_diagonal(key, -1)
    best = np.argsort(-key, axis=1, kind="stable")[:, :5]
    names = np.array(groups.ids.to_pylist())[places]
    for row in range(len(asked)):
        assert sorted(names[rows == row]) == sorted(f"i{j:05d}" for j in best[row])
    assert sum(scored) < 0.5 * len(asked) * len(items) / GROUP

"""Quality classifier: a generalised additive model with pairwise interactions.

A text becomes a dozen statistics, each cut into bins. The model is one lookup
table per statistic plus a few tables for pairs of them, and a score is the
logistic of the sum of the bins' entries, so every part of a verdict can be
read off. Training boosts the tables in turn: each step fits a shallow tree
over the bins of one table to what the others leave unexplained, at a small
rate, and pairs are chosen by how much a split on both explains afterwards.

The model is fitted on a bounded sample of labelled documents; scoring reads
every text in full.

Defined cases: a null text counts as empty, and empty texts are scored like
any other; labels that are null or neither 0 nor 1, or have no document, are
left out; of several labels for a document the greatest counts; without any
usable label every score is 0.5. Extra columns are carried through.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import table

#: Labelled documents that the model is fitted on at most.
MAX_TRAINING_ROWS = 20_000
FEATURES = ["log_words", "word_length", "symbols", "digits", "capitals", "exclamations", "bars", "other_signs", "non_ascii",
            "line_length", "distinct_words", "adjacent_repeats", "distinct_triples", "distinct_lines", "plain_words"]
SYMBOLS, SIGNS = [ord(c) for c in "#*$%&<>="], [ord(c) for c in "\"'()+-/:;?@[]^_`{}~\\"]


def text_statistics(text: str | None) -> list[float]:
    """The values of FEATURES for one text, from counts of its bytes, words and lines."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, lines = len(words), data.split(b"\n")
    if not n:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = max(1, len(data) - int(counts[9:14].sum()) - int(counts[32]))
    triples = max(1, n - 2)
    return [float(x) for x in (
        np.log1p(n), chars / n, counts[SYMBOLS].sum() / n, counts[48:58].sum() / chars, counts[65:91].sum() / chars, counts[33] / n,
        counts[124] / n, counts[SIGNS].sum() / n, counts[128:].sum() / chars, n / len(lines), len(set(words)) / n ** 0.9,
        sum(map(bytes.__eq__, words, words[1:])) / n, len(set(zip(words, words[1:], words[2:]))) / triples, len(set(lines)) / len(lines),
        sum(map(bytes.isalpha, words)) / n)]


@dataclass
class AdditiveModel:
    """Bin edges per statistic, a table per statistic and a table per chosen pair."""

    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1: additions of table entries for a whole batch at once."""
        z = np.full(len(x), self.base)
        if self.edges:
            b = self.bins(x)
            for j, t in enumerate(self.single):
                z += t[b[:, j]]
            for (i, j), t in self.pairs.items():
                z += t[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-z))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values over ordered bins with sums of gradients ``g`` and weights ``h``: at most 2^depth steps."""
    if len(g) > 1 and depth:
        gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = gl ** 2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1)
        at = int(np.argmax(gain)) + 1
        if gain[at - 1] > g.sum() ** 2 / (h.sum() + 1) + 1e-9:
            return np.concatenate([_shallow_tree(g[:at], h[:at], depth - 1), _shallow_tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut on each axis of a pair's bins: its gain and its values."""
    gc, hc = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    total = []
    for c in (gc, hc):
        a = c[:-1, :-1]
        top, left = c[:-1, -1:] - a, c[-1:, :-1] - a
        total.append((a, top, left, c[-1, -1] - a - top - left))
    gain = sum(x ** 2 / (w + 1) for x, w in zip(*total))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [_leaf(x[i, j], w[i, j]) for x, w in zip(*total)]
    out = np.empty(g.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boost one table after another, first for single statistics, then for the pairs that explain most of the rest."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if not len(y):
        return model
    model.edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    b = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.single = [np.zeros(s) for s in sizes]
    z = np.full(len(y), model.base)
    score = lambda: 1 / (1 + np.exp(-z))
    for _ in range(rounds):
        for j, s in enumerate(sizes):
            p = score()
            step = rate * _shallow_tree(np.bincount(b[:, j], y - p, s), np.bincount(b[:, j], p * (1 - p), s))
            model.single[j] += step
            z += step[b[:, j]]

    def joint(i: int, j: int) -> tuple[float, np.ndarray]:
        p, cell, shape = score(), b[:, i] * sizes[j] + b[:, j], (sizes[i], sizes[j])
        return _quadrants(np.bincount(cell, y - p, shape[0] * shape[1]).reshape(shape),
                          np.bincount(cell, p * (1 - p), shape[0] * shape[1]).reshape(shape))

    usable = [(i, j) for i, j in combinations(range(len(sizes)), 2) if sizes[i] > 1 and sizes[j] > 1]
    chosen = sorted(usable, key=lambda ij: (-joint(*ij)[0], ij))[:pairs]
    model.pairs = {ij: np.zeros((sizes[ij[0]], sizes[ij[1]])) for ij in chosen}
    for _ in range(rounds // 3):
        for i, j in chosen:
            step = rate * joint(i, j)[1]
            model.pairs[i, j] += step
            z += step[b[:, i], b[:, j]]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, picked by a hash of their id."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # The sample's size is bounded by max_rows, so it can go to every executor.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    rows = known.select("doc_id", "label", statistics("text").alias("x")).dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy(float))


def quality(text: Column, model: AdditiveModel) -> Column:
    """The model's score of a text column, between 0 and 1; higher means better text."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([text_statistics(t) for t in texts], float).reshape(-1, len(FEATURES))))

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id; their labels never train a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    return docs.where(quality(F.col("text"), train(docs, labels)) >= threshold)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and verdict, from labels of the other four fifths."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

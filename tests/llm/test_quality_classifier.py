"""Held-out accuracy of the additive model, and its defined cases."""

import os

import numpy as np

from catalink.llm import quality_classifier as qc


def test_held_out_accuracy(spark, root):
    folder = os.path.join(root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = qc.quality_report(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) in (0, 1)]
    bad = [p for p, y in tested if y == 0]
    good = [p for p, y in tested if y == 1]
    assert np.mean(good) > 0.98 and 1 - np.mean(bad) > 0.9


def test_interaction_is_learnt():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither column tells anything alone
    model = qc.fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert np.mean((model.predict(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "", 2), (None, "a b", 3), (3, "x" * 1_000_000, 4), (4, "word " * 200_000, 5)],
                                 "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1, None), (2, 0, 1), (2, 1, 1), (2, None, 1), (None, 1, 1), (99, 0, 0), (3, 7, 0)],
                                   "doc_id long, quality int, text int")
    assert qc.keep_good(docs, labels).columns == docs.columns
    assert qc.keep_good(docs, labels).count() == 6  # all usable labels are good ones
    assert qc.keep_good(docs, labels.limit(0)).count() == 6 and qc.keep_good(docs.limit(0), labels).count() == 0

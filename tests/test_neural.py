"""Masked mean pooling: a text's vector does not depend on its batch or on padding."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalink.functions.neural import HashedTokenModel, embed_column, masked_mean


class Factory:
    def __call__(self):
        return HashedTokenModel(width=32, buckets=512)


def test_masked_mean_ignores_padding():
    model = HashedTokenModel(width=16, buckets=64)
    texts = ["short", "a much longer text with many words in it"]
    ids, mask = model.tokenize(texts, 512)
    together = masked_mean(model.forward(ids, mask), mask)
    alone = np.vstack([masked_mean(model.forward(*model.tokenize([t], 512)), model.tokenize([t], 512)[1])
                       for t in texts])
    assert np.allclose(together, alone, atol=1e-5)


def test_truncation_keeps_at_most_512_tokens():
    model = HashedTokenModel(width=8, buckets=64)
    ids, mask = model.tokenize([" ".join(["w"] * 2000)], 512)
    assert ids.shape[1] == 512 and mask.sum() == 512


def test_batch_size_does_not_change_vectors(spark):
    texts = [("a", "MOYA WATER 500ML"), ("b", ""), ("c", None), ("d", " ".join(["TEA"] * 700))]
    df = spark.createDataFrame(texts, "k string, t string").repartition(2)
    one = {r.k: np.array(r.v) for r in df.select("k", embed_column(F.col("t"), Factory(), 1).alias("v")).collect()}
    many = {r.k: np.array(r.v) for r in df.select("k", embed_column(F.col("t"), Factory(), 64).alias("v")).collect()}
    for k in one:
        assert one[k].shape == (32,)
        assert np.allclose(one[k], many[k], atol=1e-5)

"""Neural text encoders run in Arrow batches on executors, with masked mean pooling.

A model is anything with ``tokenize(texts, max_tokens) -> (ids, mask)`` and
``forward(ids, mask) -> hidden`` where ``hidden`` is ``[batch, tokens, width]``.
The sentence vector is the mean of the hidden states over real tokens only
(padding is masked), after cutting each text to ``max_tokens`` tokens, so a
text gets the same vector whatever batch it lands in.

``OnnxModel`` runs a user-supplied transformer exported to ONNX with its
``tokenizer.json``; ``HashedTokenModel`` is a small deterministic stand-in
with the same interface, for running the pipeline where no weights exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TOKENS = 512


class HashedTokenModel:
    """Stand-in encoder: hashed word-piece ids, a seeded embedding table, position terms and a mixing step.

    It has no learned weights and is meant for exercising batching, padding
    and pooling at scale, not for match quality.
    """

    def __init__(self, width: int = 768, buckets: int = 1 << 14, seed: int = 5):
        self.width, self.buckets = width, buckets
        rng = np.random.default_rng(seed)
        self.table = rng.standard_normal((buckets + 2, width)).astype(np.float32) / np.sqrt(width)
        self.mix = rng.standard_normal((width, width)).astype(np.float32) / np.sqrt(width)
        self.cls, self.sep = buckets, buckets + 1

    def tokenize(self, texts: list[str], max_tokens: int) -> tuple[np.ndarray, np.ndarray]:
        import re

        import xxhash

        rows = []
        for t in texts:
            words = re.findall(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]", t or "")
            ids = [xxhash.xxh32_intdigest(w.lower()) % self.buckets for w in words][: max_tokens - 2]
            rows.append([self.cls, *ids, self.sep])
        width = max(len(r) for r in rows) if rows else 2
        ids = np.full((len(rows), width), self.sep, dtype=np.int64)
        mask = np.zeros((len(rows), width), dtype=np.int64)
        for i, r in enumerate(rows):
            ids[i, : len(r)] = r
            mask[i, : len(r)] = 1
        return ids, mask

    def forward(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        pos = np.arange(ids.shape[1], dtype=np.float32)[None, :, None]
        freq = np.exp(-np.arange(self.width, dtype=np.float32) / self.width * 4.0)[None, None, :]
        h = self.table[ids] + 0.1 * np.sin(pos * freq)
        return np.tanh(h @ self.mix)


class OnnxModel:
    """A transformer exported to ONNX plus its ``tokenizer.json``, run with onnxruntime on CPU."""

    def __init__(self, model_path: str, tokenizer_path: str, output: str = "last_hidden_state"):
        import onnxruntime
        from tokenizers import Tokenizer

        self.session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.output = output
        self.inputs = {i.name for i in self.session.get_inputs()}

    def tokenize(self, texts: list[str], max_tokens: int) -> tuple[np.ndarray, np.ndarray]:
        self.tokenizer.enable_truncation(max_length=max_tokens)
        self.tokenizer.enable_padding()
        enc = self.tokenizer.encode_batch([t or "" for t in texts])
        return (np.array([e.ids for e in enc], dtype=np.int64),
                np.array([e.attention_mask for e in enc], dtype=np.int64))

    def forward(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        feed = {"input_ids": ids, "attention_mask": mask}
        if "token_type_ids" in self.inputs:
            feed["token_type_ids"] = np.zeros_like(ids)
        return self.session.run([self.output], {k: v for k, v in feed.items() if k in self.inputs})[0]


def masked_mean(hidden: np.ndarray, mask: np.ndarray) -> np.ndarray:
    m = mask[..., None].astype(np.float64)
    return ((hidden.astype(np.float64) * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1.0)).astype(np.float32)


def embed_column(text: Column, model_factory: Callable[[], object], batch_size: int = 64,
                 max_tokens: int = MAX_TOKENS) -> Column:
    """A column of sentence vectors from ``text``; the model is built once per task."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts in batches:
            out: list[np.ndarray] = []
            values = texts.where(texts.notna(), "").tolist()
            for start in range(0, len(values), batch_size):
                ids, mask = model.tokenize(values[start:start + batch_size], max_tokens)
                out.extend(masked_mean(model.forward(ids, mask), mask))
            yield pd.Series(out)

    return embed(text)

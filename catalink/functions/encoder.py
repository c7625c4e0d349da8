"""The offline trigram encoder: texts are normalised by Spark expressions and counted in Arrow batches.

A text is upper-cased, every run of characters outside ``A-Z0-9`` becomes one
space, the result is trimmed and cut to its first 512 space-separated words,
and one space is added at each end. Every window of three consecutive
characters adds 1 to bucket ``int(md5(trigram)[:8], 16) mod 768``. The vector
is the 768 counts; integer counts make dot products exact in double precision.

This is a lexical stand-in for a neural encoder: it tolerates typos and
reordered words but knows no synonyms. Vectors are carried sparse (sorted
bucket ids and their counts), which is a small fraction of the dense width,
and are made dense only where a table stores them.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDTH = 768
MAX_WORDS = 512
ENCODER_ID = "trigram-md5-768"
METRIC = "cosine"
#: The characters of a normalised text, and texts counted at once.
ALPHABET, TEXTS_AT_ONCE = " 0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1_024
VECTOR = pa.struct([("idx", pa.list_(pa.int32())), ("val", pa.list_(pa.float64())), ("norm", pa.float64())])


def normalize_text(text: Column) -> Column:
    """Upper-case, collapse non-alphanumeric runs to one space, trim, keep 512 words."""
    t = F.trim(F.regexp_replace(F.upper(F.coalesce(text, F.lit(""))), "[^A-Z0-9]+", " "))
    words = F.split(t, " ")
    return F.when(F.size(words) > MAX_WORDS, F.array_join(F.slice(words, 1, MAX_WORDS), " ")).otherwise(t)


@cache
def _bucket_table() -> tuple[np.ndarray, np.ndarray]:
    """(place of each byte in the alphabet, bucket of each trigram by the places of its characters)."""
    places = np.zeros(256, dtype=np.int64)
    places[list(ALPHABET.encode())] = np.arange(len(ALPHABET))
    grams = ((a + b + c).encode() for a in ALPHABET for b in ALPHABET for c in ALPHABET)
    return places, np.array([int(hashlib.md5(gram).hexdigest()[:8], 16) % WIDTH for gram in grams])


def count_trigrams(texts: pa.Array) -> pa.Array:
    """The sparse vector and norm of each normalised text."""
    places, buckets = _bucket_table()
    n, size = len(texts), len(ALPHABET)
    padded = pc.binary_join_element_wise("", texts, "", " ").cast(pa.large_binary())
    offsets = np.frombuffer(padded.buffers()[1], dtype=np.int64)[padded.offset:padded.offset + n + 1]
    chars = places[np.frombuffer(padded.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]]
    rows = np.repeat(np.arange(n), np.diff(offsets))
    inside = rows[:-2] == rows[2:]
    grams = ((chars[:-2] * size + chars[1:-1]) * size + chars[2:])[inside]
    found, counts = np.unique(rows[:-2][inside] * WIDTH + buckets[grams], return_counts=True)
    rows, counts = found // WIDTH, counts.astype(np.float64)
    ends = pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32())
    norm = np.sqrt(np.bincount(rows, counts * counts, minlength=n))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(found % WIDTH, pa.int32())),
                                       pa.ListArray.from_arrays(ends, pa.array(counts)), pa.array(norm)], fields=list(VECTOR))


@F.arrow_udf(T.StructType().add("idx", T.ArrayType(T.IntegerType())).add("val", T.ArrayType(T.DoubleType())).add("norm", T.DoubleType()))
def _vector(texts: pa.Array) -> pa.Array:
    parts = [count_trigrams(texts.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(texts), TEXTS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], VECTOR)


def with_sparse_vector(df: DataFrame, text_col: str, prefix: str = "") -> DataFrame:
    """Add ``<prefix>idx`` (sorted bucket ids), ``<prefix>val`` (counts) and ``<prefix>norm``."""
    vector = f"{prefix}_vector"
    out = df.withColumn(vector, _vector(normalize_text(F.col(text_col))))
    return out.withColumns({f"{prefix}{part}": F.col(f"{vector}.{part}") for part in ("idx", "val", "norm")}).drop(vector)


def dense_from_sparse(idx: Column, val: Column, width: int = WIDTH) -> Column:
    """A dense ``array<float>`` of ``width`` from sorted ids and values."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda b: F.coalesce(F.get(val, F.array_position(idx, b).cast("int") - 1), F.lit(0.0)).cast("float"),
    )


def with_dense_vector(df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
    """Add the dense 768-wide count vector ``out_col`` and its Euclidean ``norm``."""
    enc = with_sparse_vector(df, text_col, prefix="_e")
    return densify(enc, "_eidx", "_eval", out_col).withColumnRenamed("_enorm", "norm").drop("_eidx", "_eval")


def densify(df: DataFrame, idx_col: str, val_col: str, out_col: str, width: int = WIDTH) -> DataFrame:
    """Add a dense ``array<float>`` column built from sparse ids and values.

    The scatter runs on Arrow batches with numpy, which is far cheaper than a
    768-step lambda per row.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def scatter(batches):
        for b in batches:
            n = b.num_rows
            idx = b.column(idx_col)
            val = b.column(val_col)
            offsets = idx.offsets.to_numpy()
            rows = np.repeat(np.arange(n), np.diff(offsets))
            m = np.zeros((n, width), dtype=np.float32)
            if len(rows):
                m[rows, idx.flatten().to_numpy()] = val.flatten().to_numpy(zero_copy_only=False)
            dense = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32)), pa.array(m.ravel())
            )
            yield pa.RecordBatch.from_arrays(list(b.columns) + [dense], names=list(b.schema.names) + [out_col])

    return df.mapInArrow(scatter, schema)

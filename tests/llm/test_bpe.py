"""Token ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalink.llm import bpe


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_texts_encode_as_the_library_does(library):
    codec, rng = bpe.codec(bpe.read_spec()), random.Random(5)
    pieces = ["the", " of", "Ünder", "n't", "'s", " 42", "\n\n", "  ", "\t", " ", " ", "\x1c", "\x85", "漢字", "🙂", "é", "<|endoftext|>",
              "...", "=="," ​", "ǅ", "½", "a" * 50, "<|end", "'S", "\r\n", "ab" * 400, "٣", "́"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(600)]
    texts += ["", " ", "x", "".join(rng.choices("abcdefgh ", k=3000)), "".join(rng.choices("etaoinsr", k=20_000))]
    texts += ["x" * n + "é" * (n % 3) for n in range(50, 70)]  # on both sides of the length from which words are merged alone
    for text, ids, want in zip(texts, codec.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text
        assert codec.decode(ids) == library.decode(want.ids, skip_special_tokens=False) == text


def test_forgotten_words_are_merged_again(library, monkeypatch):
    monkeypatch.setattr(bpe, "STRETCH", 40)
    monkeypatch.setattr(bpe, "CACHED_WORDS", 10)
    monkeypatch.setattr(bpe, "MERGED_WORDS", 3)
    texts = [None, "", *(f"the word number {i} and the next one <|endoftext|> again" for i in range(50)), None]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in bpe.Codec(bpe.read_spec()).encode(texts)]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_report_matches_the_library(spark, root, library):
    folder = os.path.join(root, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = {r.doc_id: r for r in bpe.token_report(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert got[r.doc_id].n_tokens == len(ids)
        assert got[r.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 6), (2, "a b", 7), (2, "a b", 7)], "doc_id long, text string, n_tokens int")
    got = sorted((str(r.doc_id), r.n_tokens, r.text) for r in bpe.tokenize(docs, bpe.read_spec()).collect())
    assert got == [("1", 0, ""), ("2", 2, "a b"), ("2", 2, "a b"), ("None", 0, "")]
    assert bpe.tokenize(docs.limit(0), bpe.read_spec()).count() == 0


def test_invalid_bytes_decode_with_replacement():
    codec = bpe.codec(bpe.read_spec())
    half = np.array([codec.first[0xC3]], "<u4").tobytes()
    assert codec.decode(half) == "�"


def test_plain_texts_have_the_same_words():
    codec, rng = bpe.codec(bpe.read_spec()), random.Random(3)
    signs = [" ", " ", "\n", "\t", "\x1b", "\x1c", "\x85", "'s", "'ll", "'", "é", "ß", "×", "ʯ", "a", "Bc", "12", "²", "½", "_", "-", "\x7f", "…", "漢", "\xa0"]
    plain = 0
    for _ in range(30_000):
        text = "".join(rng.choices(signs[:8] + signs[8:] if rng.random() < 0.4 else [s for s in signs if bpe.PLAIN_TEXT.fullmatch(s)], k=rng.randrange(12)))
        plain += bpe.PLAIN_TEXT.fullmatch(text) is not None
        assert codec.find_words(text) == codec.words.findall(text), text
    assert plain > 10_000

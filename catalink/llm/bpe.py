"""Byte-level BPE: texts to token ids and back, from a tokenizer's own JSON file.

A text is cut into words by the file's pattern, and each word starts as single
bytes. A segment tree over the ranks of neighbouring pairs has the leftmost
pair of the lowest rank at its root; merging it changes at most three leaves,
each updated in logarithmic time, until no pair can be merged. The trees of many
words are rows of one array and take their steps together. Words repeat, so each
Python worker keeps the ids of those it has seen, up to a fixed number.

Ids travel as one binary value of little-endian unsigned 32-bit integers, the
layout that training jobs read from disk.

Defined cases: a null text is encoded like an empty one, as no ids, and
decodes to an empty text; a special token's string inside a text becomes that
token; ids that don't form valid UTF-8 decode with replacement characters.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import table

#: Contractions, then letters, digits and other signs with the blank before them, then white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same words in texts of plain letters and signs only, for the faster standard module.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ʯ"
PLAIN_TEXT = re.compile(rf"[\x00-\x1b -@\[-`{{-~{PLAIN_LETTERS}]*+")
PLAIN_WORDS = re.compile(rf" [{PLAIN_LETTERS}]++|[{PLAIN_LETTERS}]++|'(?:[stmd]|re|ve|ll)| ?[0-9]++| ?[^\s{PLAIN_LETTERS}0-9]++|\s+(?!\S)|\s+")
#: Words whose ids a worker keeps.
CACHED_WORDS = 400_000
#: Letters of text whose new words are merged together.
STRETCH = 2_000_000
#: Bytes of a word that is merged alone, as it takes many steps; shorter ones are merged side by side, so many at a time.
LONG_WORD, MERGED_WORDS = 62, 20_000
NO_PAIR = 1 << 62
NO_ID = (1 << 31) - 1
END = object()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with one vocabulary; ``ids`` maps words seen to their packed ids."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        letters, vocab = byte_letters(), file["model"]["vocab"]
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in file.get("added_tokens", [])}
        self.ids = dict(self.special)
        bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        bytes_of |= {t["id"]: t["content"].encode() for t in file.get("added_tokens", [])}
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]  # one after another, with their sizes and ends
        self.token_bytes, self.sizes = np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.ends = self.sizes.cumsum()
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank << 32 for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]  # by rank
        # The same three tables as arrays. The last pair is none that occurs, so that every search ends at a place.
        self.first_ids, self.merged_ids = np.array(self.first), np.array(self.merged, np.int64)
        self.pairs = np.array(sorted(self.ranks) + [np.iinfo(np.int64).max])
        self.pair_ranks = np.array([self.ranks[p] for p in self.pairs[:-1].tolist()] + [NO_PAIR])
        self.words = regex.compile(WORDS)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def find_words(self, text: str) -> list[str]:
        return PLAIN_WORDS.findall(text) if PLAIN_TEXT.fullmatch(text) else self.words.findall(text)

    def split(self, text: str | None) -> list[str]:
        """The words and special tokens of a text. No word contains a special token's string."""
        if not text:
            return []
        if not any(s in text for s in self.special):
            return self.find_words(text)
        return [w for piece in self.cut.split(text) for w in ([piece] if piece in self.special else self.find_words(piece))]

    def learn(self, words: Iterable[str]) -> None:
        """Put the ids of new words into ``ids``."""
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "replace")
            if len(data) > LONG_WORD:
                self.ids[word] = np.array(self.merge(data), "<u4").tobytes()
            else:
                by_size.setdefault((len(data) + 1).bit_length(), []).append((word, data))
        for bits, some in by_size.items():
            for k in range(0, len(some), MERGED_WORDS):
                names, data = zip(*some[k:k + MERGED_WORDS])
                self.ids.update(zip(names, self.merge_short(data, 1 << bits)))

    def ranks_of(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The leaf of each pair: its rank and, to break ties to the left, its place."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at] | place, NO_PAIR)

    def merge_short(self, words: Sequence[bytes], size: int) -> list[bytes]:
        """The packed ids of many words of at most ``size - 2`` bytes, each with a segment tree in one row of an array.

        Every step takes the root of each tree that still has a pair, so its cost is shared by all words.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        row, place = np.repeat(np.arange(len(words)), lengths), np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths) + 1
        ids = np.full((len(words), size), NO_ID)  # with a place that holds no id on either side of the word
        ids[row, place] = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((len(words), 2 * size), NO_PAIR)
        tree[:, size:-1] = self.ranks_of(ids[:, :-1], ids[:, 1:], np.arange(size - 1))
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after, before = (np.tile(np.arange(size) + step, (len(words), 1)) for step in (1, -1))
        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            root = tree[rows, 1]
            at, new = root & 0xFFFFFFFF, self.merged_ids[root >> 32]
            gone, prior = after[rows, at], before[rows, at]
            follow = after[rows, gone]
            ids[rows, at], ids[rows, gone] = new, NO_ID
            after[rows, at], before[rows, follow] = follow, at
            node = np.stack([gone, at, prior]) + size
            tree[rows, node] = np.stack([np.full(len(rows), NO_PAIR), self.ranks_of(new, ids[rows, follow], at),
                                         self.ranks_of(ids[rows, prior], new, prior)])
            while node[0, 0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < NO_PAIR]
        kept = ids != NO_ID
        packed, ends = ids[kept].astype("<u4").tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one long word."""
        ids, rank_of, merged = [self.first[b] for b in word], self.ranks.get, self.merged
        n = len(ids)
        if n < 2:
            return ids
        # Leaf i has the rank of the pair that begins at i, and i itself, which breaks ties to the left.
        leaves = [rank_of(a << 32 | b, NO_PAIR) | i for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        size = 1 << (n - 1).bit_length()
        level = leaves + [NO_PAIR] * (size - n + 1)
        levels = [level]
        while len(level) > 1:
            level = list(map(min, level[::2], level[1::2]))
            levels.append(level)
        tree = [0, *chain.from_iterable(reversed(levels))]
        after, before = list(range(1, n + 1)), list(range(-1, n))
        ids.append(-1)  # what follows the last one: no pair has it
        while (root := tree[1]) < NO_PAIR:
            at = root & 0xFFFFFFFF
            gone = after[at]
            ids[at] = new = merged[root >> 32]
            ids[gone] = -1
            after[at] = follow = after[gone]
            before[follow] = at
            prior = before[at]
            changed = [(gone, NO_PAIR), (at, rank_of(new << 32 | ids[follow], NO_PAIR) | at if follow < n else NO_PAIR)]
            if prior >= 0:
                changed.append((prior, rank_of(ids[prior] << 32 | new, NO_PAIR) | prior))
            for i, value in changed:
                i += size
                if tree[i] == value:
                    continue
                tree[i] = value
                while i > 1:
                    other = tree[i ^ 1]
                    i >>= 1
                    if other < value:
                        value = other
                    if tree[i] == value:
                        break
                    tree[i] = value
        return [i for i in ids if i >= 0]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each text, worked out for a stretch of texts at a time."""
        waiting, letters = [], 0
        for text in chain(texts, [END]):
            if text is END or letters > STRETCH:
                if len(self.ids) > CACHED_WORDS:
                    self.ids = dict(self.special)
                self.learn(set().union(*waiting).difference(self.ids))
                for words in waiting:
                    yield b"".join(map(self.ids.__getitem__, words))
                waiting, letters = [], 0
            if text is not END:
                waiting.append(self.split(text))
                letters += len(text or "")

    def decode(self, ids: bytes | None) -> str:
        tokens = np.frombuffer(ids or b"", "<u4")
        sizes = self.sizes[tokens]
        done = sizes.cumsum()  # bytes of the text up to each token's end
        places = np.arange(sizes.sum()) + np.repeat(self.ends[tokens] - done, sizes)
        return self.token_bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    return Codec(spec)


def read_spec(path: str | None = None) -> str:
    """A tokenizer's JSON file; by default the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, spec: str) -> Column:
    """Packed token ids of a text column. The driver reads ``spec``; executors need no file."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(list(codec(spec).encode(texts)), dtype=object)

    return ids(text)


def decode(ids: Column, spec: str) -> Column:
    """The text of a column of packed token ids."""

    @F.pandas_udf("string")
    def texts(packed: pd.Series) -> pd.Series:
        return packed.map(codec(spec).decode)

    return texts(ids)


def tokenize(docs: DataFrame, spec: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens, text) for every row, where ``text`` is what the ids decode to."""
    ids = docs.select("doc_id", encode(F.col("text"), spec).alias("token_ids"))
    return ids.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                      decode(F.col("token_ids"), spec).alias("text"))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of tokens and the digests of its ids and of the decoded text."""
    tokens = tokenize(table(spark, data_dir, "documents"), read_spec())
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))

"""Personal data: fixed patterns, and a linear-chain conditional random field for what they miss.

Patterns find mail addresses, IP addresses, payment card numbers and phone
numbers. The random field labels words by their shape and by the words beside
them, and adds spans of the same kinds in other forms, and credentials. It is
trained here from a small labelled table and scores every word, also those of
letters only, such as a password or "name at host dot com".

Where "outside" wins whatever the words beside it are, a word is outside of any
span; the chain falls apart at those words, and only the stretches between them
are decoded by Viterbi, all stretches of many texts at once. That is exact.

Defined cases: null and empty texts have no spans; added spans that touch a
pattern's span are dropped; without training rows only the patterns count.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import table

KINDS = ["email", "ip", "card", "phone", "secret"]
#: A mail address is found from its "@", so this pattern holds what follows; runs of digits without
#: the other three parts match too, so that none of them is read again, and are left out.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]+)?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
CANDIDATE = re.compile(r"[0-9@]")
#: Outside, then the first and the following words of each kind.
LABELS = ["O", *(f"{p}-{k}" for k in KINDS for p in "BI")]
#: Words whose scores are kept, and words scored at once.
MOST_WORDS, AT_ONCE = 200_000, 200_000


class Forms(dict):
    """Stands letters and digits for their kind as ``shape`` sees them, and leaves other signs as they are."""

    def __missing__(self, code: int) -> str:
        sign = chr(code)
        self[code] = "A" if "A" <= sign <= "Z" else "9" if "0" <= sign <= "9" else "a" if sign.isalpha() else sign
        return self[code]


FORMS = Forms()
SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses from left to right: a name before an "@", then a host with a dot.

    The name is looked for backwards, no further than the last match or "@", so
    a long run of letters is read once and not once from each of its letters.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(NAME))
        host = PATTERNS["email"].match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    return _addresses(text) if kind == "email" else (m.span() for m in PATTERNS[kind].finditer(text) if kind != "ip" or m[1])


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every pattern match that passes its check, by start and kind."""
    needs = {"email": "@" in text, "phone": "+" in text}
    digits = CANDIDATE.search(text) is not None
    return sorted(((a, b, kind) for kind in PATTERNS if needs.get(kind, digits)
                   for a, b in _matches(kind, text) if _valid(kind, text[a:b])), key=lambda s: (s[0], KINDS.index(s[2])))


def shape(word: str) -> str:
    """Runs of capitals, small letters and digits as A, a and 9; other signs as they are."""
    return re.sub(r"9+", "9", re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_A-Z]+", "a", re.sub(r"[A-Z]+", "A", word))))[:12]


def parts(word: str) -> tuple[list[str], list[str], list[str], list[str]]:
    """What a word tells the model about itself, the next word, the one after that, and the word before."""
    form, plain = shape(word), word.lower().strip(":=,.")[:12]
    digits = sum(c.isdigit() for c in word)
    own = [f"s:{form}", f"n:{min(len(word), 40) // 4}", f"d:{min(digits, 12)}", f"m:{any(c.isalpha() for c in word)}:{digits > 3}", f"w:{plain}",
           f"k:{re.split('[=:]', word.lower())[0][:12] if re.search('[=:].', word) else ''}", "1"]
    return own, [f"p:{plain}", f"ps:{form}"], [f"q:{plain}"], [f"ns:{form}", f"nw:{plain}"]


def features(words: list[str], i: int) -> list[str]:
    """What the model sees of a word: its shape, length, digits and letters, and the words beside it."""
    at = lambda k: words[k] if 0 <= k < len(words) else ""
    return [f for k in range(4) for f in parts(at(i + (0, -1, -2, 1)[k]))[k]]


class Chain:
    """A linear-chain conditional random field over the features of words."""

    def __init__(self, known: dict[str, int]):
        self.known = known
        self.plain = {f.split(":", 1)[1] for f in known if f.split(":", 1)[0] in ("w", "p", "q", "nw")}  # words known as such
        self.forms: dict[tuple, int] = {}  # and by the forms of words
        self.scored: list[np.ndarray] = []  # scores by what the model knows of a word, which many words share
        self.sums: dict[tuple, int] = {}  # their places by what is known
        self.rows: dict[str, int] = {}  # and by the words met so far
        self.emit = np.zeros((len(known), len(LABELS)))
        self.step = np.zeros((len(LABELS), len(LABELS)))
        self.barred = np.zeros_like(self.step)  # a word inside a span follows one of the same kind
        for j, label in enumerate(LABELS):
            if label[0] == "I":
                self.barred[[i for i, x in enumerate(LABELS) if x[1:] != label[1:]], j] = -1e9

    def scores(self, texts: list[list[str]]) -> np.ndarray:
        """The score of every label for every word; two rows of padding stand before each text and after the last."""
        words = [w for text in texts for w in ("", "", *text)] + ["", ""]
        if len(self.rows) > MOST_WORDS:
            self.rows = {}
        self.rows.update((w, self.place(w)) for w in set(words) - self.rows.keys())
        places = np.fromiter(map(self.rows.__getitem__, words), int, len(words))
        own, before, second, after = np.stack(self.scored, axis=1)
        out = own[places]
        out[1:] += before[places[:-1]]
        out[2:] += second[places[:-2]]
        out[:-1] += after[places[1:]]
        return out

    def place(self, word: str) -> int:
        """Where ``scored`` holds what a word adds to its own scores and to those of its neighbours.

        That depends on the signs of the word by kind, and on its letters only
        if the model knows them.
        """
        lower = word.lower()
        plain = lower.strip(":=,.")[:12]
        form = (word.translate(FORMS), plain if plain in self.plain else None, lower if "=" in word or ":" in word else None)
        if form not in self.forms or len(word) > 40:
            seen = tuple(tuple(self.known[f] for f in part if f in self.known) for part in parts(word))
            if seen not in self.sums:
                self.sums[seen] = len(self.scored)
                self.scored.append(np.stack([self.emit[list(part)].sum(axis=0) if part else np.zeros(len(LABELS)) for part in seen]))
            if len(word) > 40:
                return self.sums[seen]
            if len(self.forms) > MOST_WORDS:
                self.forms = {}
            self.forms[form] = self.sums[seen]
        return self.forms[form]

    def open_words(self, scores: np.ndarray, padding: np.ndarray) -> np.ndarray:
        """Whether a word can be inside a span: only if some span over it can score as much as the same words outside."""
        begin, go_on = np.arange(1, len(LABELS), 2), np.arange(2, len(LABELS), 2)
        ends = [0, *begin]
        enter = (self.step[:, begin] - self.step[:, :1]).max(axis=0)
        stay = np.maximum(self.step[begin, go_on], self.step[go_on, go_on]) - self.step[0, 0]
        leave = np.maximum((self.step[begin] - self.step[0])[:, ends].max(axis=1), (self.step[go_on] - self.step[0])[:, ends].max(axis=1))
        more = scores[:, go_on] - scores[:, :1] + stay
        more[padding] = -1e5  # no span reaches from one text into the next
        total = more.cumsum(axis=0)
        left = np.maximum.accumulate(scores[:, begin] - scores[:, :1] + enter - total, axis=0)
        right = np.maximum.accumulate(total[::-1], axis=0)[::-1]
        found = (left + right + leave >= -1e-4).any(axis=1)
        found[padding] = False
        return found

    def decode(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each sequence; the sequences advance together, longest first. All lie between words outside."""
        order = sorted(range(len(emissions)), key=lambda k: -len(emissions[k]))
        moves, out = self.step + self.barred, [np.empty(0, int)] * len(emissions)
        if not order:
            return out
        best, back = (emissions_at(emissions, order, 0) + moves[0]), []
        ends = {}
        for t in range(1, len(emissions[order[0]]) + 1):
            alive = sum(len(emissions[k]) > t for k in order)
            for row in range(alive, len(best)):
                ends[order[row]] = int(np.argmax(best[row] + moves[:, 0]))
            if not alive:
                break
            paths = best[:alive, :, None] + moves
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + emissions_at(emissions, order[:alive], t)
        for row, k in enumerate(order):
            labels = [ends[k]]
            for t in range(len(emissions[k]) - 2, -1, -1):
                labels.append(int(back[t][row, labels[-1]]))
            out[k] = np.array(labels[::-1])
        return out


def emissions_at(emissions: list[np.ndarray], order: list[int], t: int) -> np.ndarray:
    return np.stack([emissions[k][t] for k in order])


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit(examples: list[tuple[list[str], list[str]]], rounds: int = 60, rate: float = 0.3, decay: float = 0.01) -> Chain:
    """Maximum-likelihood weights for (words, labels) rows, by gradient ascent with forward and backward sums."""
    rows = [[features(words, i) for i in range(len(words))] for words, _ in examples]
    seen = Counter(f for row in rows for fs in row for f in fs)  # what is seen once tells a word, not its kind
    chain = Chain({f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n > 1 or len(rows) < 20))})
    rare = len(chain.known)  # a last row of weights that stay zero
    chain.emit = np.zeros((rare + 1, len(LABELS)))
    at = [np.array([[chain.known.get(f, rare) for f in fs] for fs in row]) for row in rows]
    gold = [np.array([LABELS.index(x) for x in labels]) for _, labels in examples]
    squares = [np.full_like(chain.emit, 1e-6), np.full_like(chain.step, 1e-6)]
    for _ in range(rounds):
        emit, step = -decay * chain.emit, -decay * chain.step
        for idx, y in zip(at, gold):
            e, moves, n = chain.emit[idx].sum(axis=1), chain.step + chain.barred, len(y)
            a, b = np.empty_like(e), np.zeros_like(e)
            a[0] = e[0] + moves[0]
            for t in range(1, n):
                a[t] = e[t] + _sum_exp(a[t - 1][:, None] + moves, 0)
            for t in range(n - 2, -1, -1):
                b[t] = _sum_exp(moves + e[t + 1] + b[t + 1], 1)
            total = _sum_exp(a[-1], 0)
            p = -np.exp(a + b - total)
            p[np.arange(n), y] += 1
            np.add.at(emit, idx, p[:, None, :])
            emit[rare] = 0
            for t in range(1, n):
                step -= np.exp(a[t - 1][:, None] + moves + e[t] + b[t] - total)
                step[y[t - 1], y[t]] += 1
        for weights, gradient, square in ((chain.emit, emit, squares[0]), (chain.step, step, squares[1])):
            square += gradient ** 2
            weights += rate * gradient / np.sqrt(square)
    return chain


def training_rows(n: int = 240, seed: int = 3) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Made-up labelled texts: (text, [(start, end, kind)]). All names, numbers and credentials are random."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    name = lambda k=6: "".join(rng.choices("abcdefghiklmnoprstu", k=k))
    code = lambda k: "".join(rng.choices("0123456789abcdef", k=k - 1)) + rng.choice("0123456789")
    secret = lambda: rng.choice([f'"{code(rng.randrange(20, 41))}"', f"password={code(rng.randrange(8, 17))}",
                                 "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=14)) + digits(2),
                                 f"{rng.choice(['password', 'passwd', 'secret', 'token'])}={name(rng.randrange(6, 17))}"])
    spoken = lambda: f"{name()} at {name()} dot {rng.choice(['com', 'org', 'net', name(2)])}"
    make = {
        "email": lambda: rng.choice([f"{name()}.{digits(2)}@{name()}.example.com", spoken()]), "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": lambda: " ".join(digits(4) for _ in range(4)), "phone": lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", "secret": secret,
    }
    lead = {"email": ["mail", "write to"], "ip": ["host", "from"], "card": ["card", "paid with"], "phone": ["call", "phone"], "secret": ["token =", "key:", "use"]}
    rows = []
    for i in range(n):
        text, spans = " ".join(name(rng.randrange(2, 9)) for _ in range(rng.randrange(4))), []
        if i % 3:
            kind = KINDS[i % len(KINDS)]
            text = f"{text} {rng.choice([*lead[kind], name()])} ".lstrip()
            value = make[kind]()
            spans = [(len(text), len(text) + len(value), kind)]
            text += value
        elif i % 2:  # words and settings that tell nothing about a person
            text += " " + rng.choice([f"{name()} at {name()}", f"a dot {name()}", f"the password {name()}", f"{name()}={name()}", f"{name()}: {name()}", f"at {name()} {name()}",
                                      " ".join(name(rng.randrange(1, 12)) + rng.choice(["", "", "", ",", "."]) for _ in range(20)).capitalize()])
        else:  # numbers that don't either
            text += " " + rng.choice([f"in {rng.randrange(1900, 2030)}", f"{digits(2)} pieces", f"version {rng.randrange(9)}.{digits(1)}", f"page {digits(3)}", f"{digits(1)}.{digits(2)} %"])
        rows.append((f"{text} {name()} {name(3)}", spans))
    return rows


def labelled(text: str, spans: list[tuple[int, int, str]]) -> tuple[list[str], list[str]]:
    """The words of a text with their labels."""
    words, labels = [], []
    for m in WORD.finditer(text):
        inside = next(((s, k) for s, e, k in spans if m.start() < e and m.end() > s), None)
        words.append(m.group())
        labels.append("O" if inside is None else f"{'B' if m.start() <= inside[0] else 'I'}-{inside[1]}")
    return words, labels


def added_spans(texts: list[str], chain: Chain) -> list[list[tuple[int, int, str]]]:
    """The model's spans of each text."""
    out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    group, size = [], 0
    for k, text in enumerate(texts):
        group.append((k, WORD.findall(text)))
        size += len(group[-1][1])
        if size > AT_ONCE or k == len(texts) - 1:
            _add_spans(texts, group, chain, out)
            group, size = [], 0
    return out


def _add_spans(texts: list[str], group: list[tuple[int, list[str]]], chain: Chain, out: list[list[tuple[int, int, str]]]) -> None:
    """Adds the spans of a group of (number, words) of texts; all its stretches of open words are decoded together."""
    scores = chain.scores([words for _, words in group])
    starts = np.cumsum([2, *(len(words) + 2 for _, words in group)])
    is_open = chain.open_words(scores, np.concatenate([starts - 2, starts - 1]))
    edges = np.flatnonzero(np.diff(is_open.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    labels = chain.decode([scores[a:b] for a, b in edges])
    places, last = [], -1
    for (a, _), found in zip(edges, labels):
        if not found.any():
            continue
        text = int(np.searchsorted(starts, a, side="right")) - 1
        k = group[text][0]
        if text != last:
            places, last = [m.span() for m in WORD.finditer(texts[k])], text
        for i, label in enumerate(found, a - starts[text]):
            start, end = places[i]
            if LABELS[label][0] == "B":
                out[k].append((start, end, LABELS[label][2:]))
            elif LABELS[label][0] == "I":
                out[k][-1] = (out[k][-1][0], end, out[k][-1][2])


def find_spans(text: Column, chain: Chain | None) -> Column:
    """All spans of a text column, in code points; ``added`` marks those that only the model found."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        texts = [t or "" for t in texts]
        more = added_spans(texts, chain) if chain else [[]] * len(texts)
        out = []
        for t, extra in zip(texts, more):
            base = pattern_spans(t)
            free = [s for s in extra if not any(s[0] < e and s[1] > b for b, e, _ in base)] if extra else []
            found = [(*s, False) for s in base] + [(*s, True) for s in free]
            out.append([{"kind": k, "start": b, "end": e, "added": a} for b, e, k, a in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))])
        return pd.Series(out)

    return spans(text)


def train(rows: list[tuple[str, list[tuple[int, int, str]]]] | None = None) -> Chain | None:
    rows = training_rows() if rows is None else rows
    examples = [x for x in (labelled(t, s) for t, s in rows) if x[0]]
    return fit(examples) if examples else None


def span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: pattern matches by kind with a digest of their places, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", find_spans(F.col("text"), train()).alias("s"))
    base = F.filter("s", lambda x: ~x["added"])
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    of = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [of(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("s")).alias("spans"))

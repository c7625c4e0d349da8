"""The longest known phrase in each text, found in one pass over its words.

All phrases form one automaton over words: a trie, with a link from each state
to the longest other phrase beginning that its words end with. Each state knows
the best phrase that ends there, so a text is read once however many phrases
there are, and no phrase is tried on its own. Phrases match whole words only.

The automaton travels to the texts and has a bounded size; a larger dictionary
is cut into several, and each text keeps the best of what they find.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases of one automaton.
MOST_PHRASES = 200_000


def _better(a: str | None, b: str | None) -> str | None:
    """The longer of two phrases, or the smaller of equally long ones."""
    return min((p for p in (a, b) if p is not None), key=lambda p: (-len(p), p), default=None)


class PhraseAutomaton:
    """Finds, for each kind of phrase, the longest one in a text; words are parted by single blanks."""

    def __init__(self, phrases: Iterable[tuple[int, str]], kinds: int):
        self.kinds = kinds
        self.steps: list[dict[str, int]] = [{}]
        self.best: list[list[str | None]] = [[None] * kinds]
        self.fallback = [0]
        for kind, phrase in phrases:
            state = 0
            for word in phrase.split(" "):
                if word not in self.steps[state]:
                    self.steps[state][word] = len(self.steps)
                    self.steps.append({})
                    self.best.append([None] * kinds)
                    self.fallback.append(0)
                state = self.steps[state][word]
            self.best[state][kind] = phrase
        waiting = deque(self.steps[0].values())
        while waiting:
            state = waiting.popleft()
            self.best[state] = [_better(a, b) for a, b in zip(self.best[state], self.best[self.fallback[state]])]
            for word, target in self.steps[state].items():
                self.fallback[target] = self.step(self.fallback[state], word)
                waiting.append(target)

    def step(self, state: int, word: str) -> int:
        while state and word not in self.steps[state]:
            state = self.fallback[state]
        return self.steps[state].get(word, 0)

    def longest(self, text: str) -> list[str | None]:
        state, found = 0, [None] * self.kinds
        for word in text.split(" "):
            state = self.step(state, word)
            if state:
                found = [_better(a, b) for a, b in zip(found, self.best[state])]
        return found


def longest_phrases(text: Column, phrases: DataFrame, kinds: list[str]) -> list[Column]:
    """For each of ``kinds``, the longest of its ``phrases`` (kind, phrase) in ``text``; null where none occurs.

    Texts and phrases hold words parted by single blanks. Equally long phrases
    go to the smallest; null texts hold none.
    """
    known = phrases.where(F.col("kind").isin(kinds) & (F.col("phrase") != "")).distinct()
    parts = max(1, -(-known.count() // MOST_PHRASES))
    found = []
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("kind", "phrase"), F.lit(parts)) == part).collect()
        automaton = PhraseAutomaton(((kinds.index(r.kind), r.phrase) for r in rows), len(kinds))
        found.append(_finder(automaton)(text))
    size = lambda phrase: F.when(phrase.isNotNull(), F.struct(-F.length(phrase), phrase.alias("phrase")))
    return [F.array_min(F.array_compact(F.array(*[size(f[i]) for f in found])))["phrase"].alias(kind) for i, kind in enumerate(kinds)]


def _finder(automaton: PhraseAutomaton):
    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([automaton.longest(t or "") for t in texts], dtype=object)

    return find

"""Source divergence audit: how far the sources of a language differ in their words, and in which.

A term is a run of letters, with A-Z in lower case. Each language keeps the
terms that occur in at least ``min_docs`` of its documents. Every source gives
each of them a smoothed share in parts of a thousand million,
p = 1 + floor(10^9 (n + 2) / (N + 2V)), from its n occurrences there, its N
occurrences of all V kept terms. Two shares differ by floor((p - q)^2 / (p + q)).
All of this is whole-number arithmetic, so results don't depend on any order.

The kept terms of a language, sorted, become a minimal acyclic transducer: terms
share their beginnings and their endings, and the weights along a term's path
add up to its place in the sorted list, its ordinal. Texts then stream through
it a second time: all words of a batch take their steps together, and those
that reach a final state are counted by source and ordinal. From there on the
ordinals stand for the terms, also where equal values are put in order.

A transducer has a bounded size. A language with more kept terms gets several,
each for a stretch of its list, and its texts pass once for every one of them.

Defined cases: null texts, languages and sources are empty strings; repeated
rows count each time; a language without kept terms has pairs of value 0 and no
term rows; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .text import stored, table

#: Terms of one transducer, and of all transducers that one pass over the texts uses.
MOST_TERMS = 500_000
#: Terms and sources whose shares are compared in one task.
TERMS_AT_ONCE, SOURCES_AT_ONCE = 1024, 256
#: Bytes and documents of text that stream together, and distinct terms that are counted together.
BYTES_AT_ONCE, DOCS_AT_ONCE, COUNTED_AT_ONCE = 1 << 22, 2_000, 300_000
LETTERS = re.compile(rb"[A-Za-z\x80-\xff]+")
SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_LETTER = np.array([bool(LETTERS.match(bytes([b]))) for b in range(256)])
MACHINE = "lang string, offset long, size long, arcs binary, targets binary, weights binary, final binary"


class Transducer:
    """Maps each of a sorted list of terms (UTF-8 bytes) to its place in the list."""

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, weights: np.ndarray, final: np.ndarray):
        self.arcs, self.targets, self.weights, self.final = arcs, targets, weights, final
        self.column = np.zeros(256, np.int64)  # bytes that lead nowhere share column 0
        used = np.unique(arcs % 256)
        self.column[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        self.table = np.full(len(final) * self.width, -1, np.int32)
        self.table[arcs // 256 * self.width + self.column[arcs % 256]] = np.arange(len(arcs))

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """Terms must ascend. States that accept the same endings are one state, found as soon as no later term can change them."""
        states: dict[tuple, int] = {}
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]  # the states along the last term
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth:
                (final,), arcs = path.pop()
                state = states.setdefault((final, tuple(arcs)), len(states))
                if path:
                    path[-1][1].append((last[len(path) - 1], state))

        for term in terms:
            same = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(same + 1)
            path += [([False], []) for _ in term[same:]]
            path[-1][0][0] = True
            last = term
        close(0)
        below, arcs, targets, weights = [], [], [], []
        for state, (final, leaving) in enumerate(states):  # targets come before the states that lead to them
            before = int(final)
            for byte, target in leaving:
                arcs.append(state * 256 + byte)
                targets.append(target)
                weights.append(before)
                before += below[target]
            below.append(before)
        return cls(np.array(arcs, np.int64), np.array(targets, np.int32), np.array(weights, np.int32), np.array([f for f, _ in states], bool))

    def ordinals(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``starts``, ordinals) of the words of ``text`` that are terms; a byte that is no letter follows every word."""
        word, at = np.arange(len(starts)), starts
        state, total = np.full(len(starts), len(self.final) - 1), np.zeros(len(starts), np.int64)
        found, places = [], []
        while len(word):
            byte = text[at]
            done = ~IS_LETTER[byte] & self.final[state]
            found.append(word[done])
            places.append(total[done])
            arc = self.table[state * self.width + self.column[byte]]
            on = np.flatnonzero(arc >= 0)
            arc = arc[on]
            word, at, state, total = word[on], at[on] + 1, self.targets[arc], total[on] + self.weights[arc]
        return (np.concatenate(found), np.concatenate(places)) if found else (word, total)


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[list[tuple]]:
    """A few rows at a time: the named columns, then the text as bytes with A-Z in lower case."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(start, DOCS_AT_ONCE)
            texts = (t.translate(SMALL) for t in part.column("text").cast(pa.large_binary()).to_pylist())
            yield list(zip(*(part.column(name).to_pylist() for name in names), texts))


def _record(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term) for the terms that at least ``min_docs`` documents of a language hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, terms in seen.items():
                yield _record(lang=[lang] * len(terms), term=pa.array(terms, pa.binary()).cast(pa.string()), n=pa.array(terms.values(), pa.int64()))
            seen.clear()

        for rows in _rows(batches, "lang"):
            for lang, text in rows:
                seen[lang].update(set(LETTERS.findall(text)))
            if sum(map(len, seen.values())) > COUNTED_AT_ONCE:
                yield from counted()
        yield from counted()

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def number_terms(terms: DataFrame) -> DataFrame:
    """(lang, term, ordinal): the place of each term in its language's sorted list, from 0, without one task for the list."""
    ordered = terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    rows = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered_terms")
    part = F.shiftright("row", 33).alias("part")  # row numbers begin anew in each partition, above its number
    runs = rows.groupBy("lang", part).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("lang", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.withColumn("part", part).join(starts, ["lang", "part"]).select("lang", "term", (F.col("row") + F.col("shift")).alias("ordinal"))


def build_transducers(terms: DataFrame) -> DataFrame:
    """One row for each stretch of at most ``MOST_TERMS`` numbered terms of a language; ``offset`` is its first ordinal."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = Transducer.build(term.encode() for term in rows.sort_values("ordinal")["term"])
        return pd.DataFrame([{"lang": key[0], "offset": rows["ordinal"].min(), "size": len(rows), "arcs": made.arcs.tobytes(),
                              "targets": made.targets.tobytes(), "weights": made.weights.tobytes(), "final": made.final.tobytes()}])

    stretch = F.expr(f"ordinal div {MOST_TERMS}").alias("stretch")
    return stored(terms.groupBy("lang", stretch).applyInPandas(build, MACHINE), "term_transducers")


def _passes(machines: DataFrame) -> list[list[tuple[str, int]]]:
    """The transducers (language, offset) of each pass over the texts: one for a language, together of bounded size."""
    found, sizes = [], []
    for row in machines.select("lang", "offset", "size").orderBy("offset", "lang").collect():
        fits = lambda i: sizes[i] + row["size"] <= MOST_TERMS and row.lang not in dict(found[i])
        at = next(filter(fits, range(len(found))), len(found))
        if at == len(found):
            found.append([])
            sizes.append(0)
        found[at].append((row.lang, row.offset))
        sizes[at] += row["size"]
    return found


def _recount(docs: DataFrame, machines: dict[str, tuple[int, Transducer]]) -> DataFrame:
    """(lang, source, ordinal, n) from texts that stream through the transducer of their language."""

    def chunks(rows: list[tuple]) -> Iterator[tuple[str, list[int], list[bytes]]]:
        """Languages with bounded runs of their texts, each with the number of its source."""
        rows.sort(key=lambda r: r[0])
        for lang, group in groupby(rows, lambda r: r[0]):
            sources, texts, size = [], [], 0
            for _, source, text in group:
                sources.append(source)
                texts.append(text)
                size += len(text)
                if size > BYTES_AT_ONCE:
                    yield lang, sources, texts
                    sources, texts, size = [], [], 0
            if texts:
                yield lang, sources, texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}
        seen, size = [], 0  # (language and source, place in the transducer) as one number, with counts

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in seen]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in seen])).astype(np.int64)

        def counted() -> Iterator[pa.RecordBatch]:
            groups = list(numbers)
            keys, n = merged()
            bounds = np.searchsorted(keys, np.arange(len(groups) + 1) * MOST_TERMS)
            for (lang, source), a, b in zip(groups, bounds, bounds[1:]):
                yield _record(lang=pa.array([lang] * (b - a), pa.string()), source=pa.array([source] * (b - a), pa.string()),
                              ordinal=keys[a:b] % MOST_TERMS + machines[lang][0], n=n[a:b])

        for rows in _rows(batches, "lang", "source"):
            for lang, sources, texts in chunks(rows):
                text = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
                letters = IS_LETTER[text]
                starts = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]]))
                words, ordinals = machines[lang][1].ordinals(text, starts)
                bounds = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
                source = np.array([numbers.setdefault((lang, s), len(numbers)) for s in sources])[np.searchsorted(bounds, starts[words], side="right") - 1]
                seen.append(np.unique(source * np.int64(MOST_TERMS) + ordinals, return_counts=True))
                size += len(seen[-1][0])
            if size > 4 * COUNTED_AT_ONCE:
                seen = [merged()]
                size = len(seen[0][0])
                if size > 2 * COUNTED_AT_ONCE:
                    yield from counted()
                    seen, size = [], 0
        if seen:
            yield from counted()

    counted = docs.where(F.col("lang").isin(list(machines))).select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, ordinal long, n long")
    return counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def count_terms(docs: DataFrame, machines: DataFrame) -> DataFrame:
    """(lang, source, ordinal, n): how often each source holds each kept term."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "source_terms")
    schema = "lang string, source string, ordinal long, n long"
    spark.createDataFrame([], schema).write.parquet(path)
    for chosen in _passes(machines):
        wanted = machines.join(spark.createDataFrame(chosen, "lang string, offset long"), ["lang", "offset"]).collect()
        made = {r.lang: (r.offset, Transducer(np.frombuffer(r.arcs, np.int64), np.frombuffer(r.targets, np.int32), np.frombuffer(r.weights, np.int32),
                                              np.frombuffer(r.final, bool))) for r in wanted}
        _recount(docs, made).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _share(n: Column) -> Column:
    """The smoothed share of ``n`` occurrences; decimals, since n times 10^9 can pass the range of a long."""
    return F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"), F.nullif(F.col("total") + 2 * F.col("v"), F.lit(0)).cast("decimal(20,0)")) + 1


def _pair_values(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of every two sources of a language.

    Terms are cut into stretches and sources into tiles, so that a task
    compares a bounded table of shares; most languages have a single tile.
    """
    numbered = groups.withColumn("i", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    tiles = numbered.groupBy("lang").agg(F.floor(F.max("i") / SOURCES_AT_ONCE).alias("last"))
    numbered = numbered.join(tiles, "lang")
    # The share of an absent term stands for every source in every stretch; terms that occur follow with their own.
    stretch = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.expr(f"(v - 1) div {TERMS_AT_ONCE}"), F.lit(0)))).alias("stretch")
    absent = numbered.select("lang", "i", "last", "v", stretch, F.lit(-1).cast("long").alias("term"), F.coalesce(_share(F.lit(0)), F.lit(1)).alias("p"))
    present = shares.join(numbered.select("lang", "source", "i", "last"), ["lang", "source"]).select(
        "lang", "i", "last", "v", F.expr(f"ordinal div {TERMS_AT_ONCE}").alias("stretch"), (F.col("ordinal") % TERMS_AT_ONCE).alias("term"), "p")
    tile = F.floor(F.col("i") / SOURCES_AT_ONCE)
    sided = absent.unionByName(present).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    keyed = sided.select("lang", "stretch", F.least(tile, "other").alias("a"), F.greatest(tile, "other").alias("b"), "i", "v", "term", "p")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, stretch, a, b = key
        base = rows[rows["term"] < 0].sort_values("i")
        sources, width = base["i"].to_numpy(), int(min(TERMS_AT_ONCE, base["v"].iloc[0] - stretch * TERMS_AT_ONCE))
        share = np.repeat(base["p"].to_numpy(np.int64)[:, None], width, axis=1)
        own = rows[rows["term"] >= 0]
        share[np.searchsorted(sources, own["i"]), own["term"]] = own["p"]
        out = []
        for k, i in enumerate(sources):  # sources of one tile meet in that tile's own task only
            far = np.flatnonzero((sources != i) & ((sources // SOURCES_AT_ONCE != i // SOURCES_AT_ONCE) | (a == b)))
            out.append(pd.DataFrame({"lang": lang, "i": i, "j": sources[far], "value": ((share[far] - share[k]) ** 2 // (share[far] + share[k])).sum(axis=1)}))
        return pd.concat(out)

    values = keyed.groupBy("lang", "stretch", "a", "b").applyInPandas(compare, "lang string, i long, j long, value long")
    summed = values.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    names = numbered.select("lang", "source", "i")
    return summed.join(names, ["lang", "i"]).join(names.select("lang", F.col("source").alias("item"), F.col("i").alias("j")), ["lang", "j"]).select(
        "lang", "source", "item", "value")


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by their difference
    over all kept terms. Part ``term`` gives the ``top`` terms that the source
    uses more than its language does, by their difference.
    """
    docs = docs.select(_text("lang"), _text("source"), _text("text"))
    terms = number_terms(kept_terms(docs, min_docs))
    machines = build_transducers(terms)
    counts = count_terms(docs, machines)
    sizes = machines.groupBy("lang").agg(F.sum("size").alias("v"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = {"v": 0, "total": 0}
    groups = docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(zero)
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "ordinal", "v", _share(F.col("n")).alias("p"))
    pairs = _pair_values(groups, shares).withColumn("tie", F.col("item"))

    common = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("v").alias("v")), "lang").select("lang", "ordinal", _share(F.col("n")).alias("q"))
    more = shares.join(common, ["lang", "ordinal"]).where("p > q").select("lang", "source", "ordinal", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    by = lambda tie: Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    best = more.withColumn("rank", F.row_number().over(by("ordinal"))).where(F.col("rank") <= top)
    named = best.join(terms, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by("tie")).alias("rank"))
    return ranked.unionByName(named)


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(table(spark, data_dir, "documents"))

"""Quality rules: an ordered list of threshold rules learnt from labelled documents.

Texts become counts and shares (symbols, repeated lines and words, capitals,
...). Sequential covering learns one rule after another: a rule grows by the
condition that best separates rejected from accepted documents among those no
earlier rule covers, and is then pruned on documents it wasn't grown on. The
result reads as "reject if symbols per word >= 0.8 and ..." and is applied as
one conditional expression.

Statistics, learning sums and verdicts are DataFrame functions; the driver sees
only sums by statistic and bin, whose number is fixed.

Defined cases: a null or empty text has no words and fails the base rule;
labels that are null or neither 0 nor 1 are left out, as are rows with a null
id while learning; without labels the list is empty and keeps everything that
passes the base rule. Extra columns are carried through by ``drop_rejected``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import BLANKS, stored, table

BLANK, WINDOW, BINS = r"[\x20\x09-\x0D]+", 8, 16
MAX_RULES, MAX_CONDITIONS = 10, 3
#: Share of rejected documents that a rule must have among those it covers, on documents it wasn't grown on.
MIN_PRECISION = 0.9


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every text that the rules read."""
    text = F.coalesce("text", F.lit(""))
    # Each step names arrays that the next one reads several times, so they are computed once.
    trimmed = F.btrim(text, F.lit(BLANKS))
    cut = docs.select("doc_id", text.alias("text"), F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK)).alias("w"),
                      F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"))
    counted = cut.select(
        "doc_id", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"), _count(F.col("text"), "[A-Z]+").alias("n_capitals"),
        (F.length("text") - F.length(F.replace("text", F.lit("!")))).cast("long").alias("n_exclamations"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("w", lambda w: F.xxhash64(w)).alias("h"))
    hashed = counted.select(
        *[c for c in counted.columns if c != "h"], F.size(F.array_distinct("h")).cast("long").alias("n_distinct_words"),
        F.when(F.size("h") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("h") - (WINDOW - 1)), lambda i: F.xxhash64(
            F.slice("h", i, WINDOW)))).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    counts = [c for c in hashed.columns if c != "windows"]
    # Only texts with a repeated window are sorted: by hash, then by place.
    ranked = hashed.select(*counts, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))).alias("s"))
    beside = ranked.select(*counts, F.expr("""
        zip_with(zip_with(s, concat(array(cast(null AS bigint)), slice(s.h, 1, size(s) - 1)), (x, y) -> struct(x.h, x.at, y AS last)),
                 slice(s.h, 2, size(s)), (x, y) -> struct(x.h, x.at, x.last, y AS next))""").alias("s"))
    places = beside.select(*counts, F.array_sort(F.transform(F.filter(
        "s", lambda x: F.coalesce(x["h"] == x["last"], F.lit(False)) | F.coalesce(x["h"] == x["next"], F.lit(False))), lambda x: x["at"])).alias("at"))
    covered = F.aggregate("at", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")), lambda done, at: F.struct(
        at.alias("last"), (done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n")), lambda done: done["n"])
    return places.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def stored_statistics(docs: DataFrame) -> DataFrame:
    """``text_statistics``, computed once: a filter on the counts would otherwise be pushed below the steps that compute them."""
    return stored(text_statistics(docs), "text_statistics")


def shares() -> dict[str, Column]:
    """The values that conditions compare, from the counts."""
    per = lambda a, b: F.coalesce(F.col(a) / F.greatest(F.col(b), F.lit(1)), F.lit(0.0)).cast("double")
    return {
        "symbols per word": per("n_symbols", "n_words"), "exclamations per word": per("n_exclamations", "n_words"),
        "capitals per character": per("n_capitals", "word_chars"), "repeated lines": per("n_dup_lines", "n_lines"),
        "repeated words": per("n_repeat_words", "n_words"), "distinct words": per("n_distinct_words", "n_words"),
        "characters per word": per("word_chars", "n_words"),
    }


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    share: str
    at_least: bool
    threshold: float
    bin: int

    def __str__(self) -> str:
        return f"{self.share} {'>=' if self.at_least else '<'} {self.threshold:.4g}"

    def holds(self) -> Column:
        value = shares()[self.share]
        return value >= self.threshold if self.at_least else value < self.threshold

    def holds_binned(self) -> Column:
        value = F.col(f"`{self.share}`")
        return value >= self.bin if self.at_least else value < self.bin


def rejected(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered conditional expression over the counts."""
    out = None
    for rule in rules:
        when = (out.when if out is not None else F.when)
        out = when(reduce(Column.__and__, [c.holds() for c in rule]), F.lit(True))
    return F.lit(False) if out is None else out.otherwise(F.lit(False))


def _best_condition(rows: list, cuts: dict[str, list[float]], least: float) -> Condition | None:
    """The condition of the greatest information gain, from sums of both labels by share and bin."""
    bad, good = (sum(r[c] for r in rows if r["share"] == rows[0]["share"]) for c in ("bad", "good"))
    best, gain = None, 1e-6
    for share, edges in cuts.items():
        own = [r for r in rows if r["share"] == share]
        for k, threshold in enumerate(edges, 1):
            for at_least in (True, False):
                inside = [r for r in own if (r["bin"] >= k) == at_least]
                p, n = sum(r["bad"] for r in inside), sum(r["good"] for r in inside)
                if p >= least and (g := p * (log2(p / (p + n)) - log2(bad / (bad + good)))) > gain:
                    best, gain = Condition(share, at_least, threshold, k), g
    return best


def learn(counts: DataFrame, labels: DataFrame, label: str = "quality") -> list[list[Condition]]:
    """Rules that reject documents as ``label`` 0 does, the most telling first.

    ``counts`` is what ``stored_statistics`` returns: labels meet counts, so no text is shuffled.
    """
    usable = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("_label"))
    stats = stored(counts.where(~base_failed()).join(usable, "doc_id").select(
        *[v.alias(k) for k, v in shares().items()], "_label", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow")), "rule_shares")
    names = list(shares())
    quantiles = stats.select(*[F.percentile_approx(f"`{c}`", [k / BINS for k in range(1, BINS)] + [0.97, 0.99], 10_000).alias(c)
                               for c in names]).first()
    cuts = {c: sorted(set(quantiles[c] or [])) for c in names}
    binned = [reduce(Column.__add__, [(F.col(f"`{c}`") >= t).cast("int") for t in cuts[c]], F.lit(0)).alias(c) for c in names]
    cells = stored(stats.select(*binned, "grow", "_label").groupBy(*[f"`{c}`" for c in names], "grow").agg(
        F.sum((F.col("_label") == 0).cast("long")).alias("bad"), F.sum((F.col("_label") == 1).cast("long")).alias("good")), "rule_cells")
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left, rule = cells, []
        for done in rules:
            left = left.where(~reduce(Column.__and__, [c.holds_binned() for c in done]))
        inside = left
        while len(rule) < MAX_CONDITIONS:
            rows = inside.where("grow").select("bad", "good", F.explode(F.array(*[
                F.struct(F.lit(c).alias("share"), F.col(f"`{c}`").alias("bin")) for c in names])).alias("x")).groupBy(
                "x.share", "x.bin").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()
            if not rows or not sum(r["bad"] for r in rows) or not sum(r["good"] for r in rows):
                break
            if (found := _best_condition(rows, cuts, 5)) is None:
                break
            rule.append(found)
            inside = inside.where(found.holds_binned())
        if not rule:
            break
        # Prune: of the rule's beginnings, the one that is worth most on the other documents.
        tests = [reduce(Column.__and__, [c.holds_binned() for c in rule[:k + 1]]) for k in range(len(rule))]
        sums = left.where("NOT grow").agg(*[F.coalesce(F.sum(F.when(t, F.col(c))), F.lit(0)).alias(f"{c}{k}")
                                            for k, t in enumerate(tests) for c in ("bad", "good")]).first()
        worth = [(sums[f"bad{k}"] + 1) / (sums[f"bad{k}"] + sums[f"good{k}"] + 2) for k in range(len(rule))]
        keep = max(range(len(rule)), key=lambda k: (round(worth[k], 2), sums[f"bad{k}"]))
        if sums[f"bad{keep}"] < MIN_PRECISION * (sums[f"bad{keep}"] + sums[f"good{keep}"]) or not sums[f"bad{keep}"]:
            break
        rules.append(rule[:keep + 1])
    return rules


def drop_rejected(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``docs`` without the documents that fail the base rule or meet one of ``rules``. Rows with a null id go."""
    kept = stored_statistics(docs).where(~base_failed() & ~rejected(rules)).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"] == kept["_kept"], "left_semi")


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the base rule and the learnt rules keep it."""
    counts = stored_statistics(table(spark, data_dir, "documents"))
    trained = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0  # the rest measures the rules
    rules = learn(counts, table(spark, data_dir, "labels").where(trained))
    return counts.withColumn("base_failed", base_failed()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected(rules)).alias("kept"))

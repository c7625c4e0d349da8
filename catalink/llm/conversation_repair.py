"""Conversation structure repair: the cheapest edits that make chats alternate, with an audit of every edit.

A training chat is an optional system turn, then user and assistant turns in
pairs, none of them blank, repeated or cut off. ``repair`` finds for each
conversation the cheapest edits that get there: Keep a turn (0), Rerole it to
user or assistant (1), Delete it (2; blank and repeated turns must go) or
Insert an empty one (5); a turn that ends without ``. ! ?`` costs 5 more unless
it is deleted. The audit is the edits' initials in order; of equally cheap
audits the least in ASCII order counts.

Costs come from a backward pass over (turn, last role) nodes. The edits on
cheapest ways are then ranked by their audits of 1, 2, 4, ... letters: each
doubling ranks an edit by its own rank and that of the edit so many letters
on, whose pointer doubles with it. The least rank starts the audit, and the
doubled pointers read it out. All conversations of a batch advance together.

A conversation is held in segments of at most ``SPAN`` turn numbers, so that one
with very many turns spreads over many tasks. Only its small summaries meet:
the costs of crossing each segment, then the role each one ends on.

Defined cases: turns are ordered by turn number (null first), then role and
text; null roles and texts are empty; turns of a null conversation id are one
conversation; extra columns are ignored; an empty table gives empty results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from .text import BLANKS, stored

SPAN = 1024
LETTERS = np.array(["D", "I", "K", "R"])
DELETE, INSERT, KEEP, REROLE = range(4)
#: What was kept last: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow: the only role that continues each of them.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
ROLES = np.array([None, "system", "user", "assistant"], dtype=object)
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
NEVER = 1 << 40
INSERT_COST = 5
#: Costs of ending a conversation after each kind of turn, empty turns inserted where a pair is incomplete.
ENDING = [0, 2 * INSERT_COST, INSERT_COST, 0]
PATHS = (StructType().add("audit", StringType()).add("cost", LongType()).add("last", IntegerType())
         .add("places", ArrayType(IntegerType())).add("roles", ArrayType(StringType())))


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next node of every edit, by (role * 4 + fault of the turn, what was kept last, letter)."""
    cost, then = np.full((16, 4, 4), NEVER), np.zeros((16, 4, 4), int)
    for role in range(4):  # 0 stands for any other role here
        for fault in range(4):
            for last in range(4):
                at = (role * 4 + fault, last)
                cost[at][DELETE], then[at][DELETE] = 2, last
                if fault in (BLANK, DUPLICATE):
                    continue
                extra = 5 * (fault == TRUNCATED)
                cost[at][REROLE], then[at][REROLE] = 1 + extra, FOLLOWS[last]
                if role == FOLLOWS[last] or (role == SYSTEM and last == NOTHING):
                    cost[at][KEEP], then[at][KEEP] = extra, role
    return cost, then


EDIT_COST, EDIT_THEN = _edit_tables()


class Batch:
    """The edit graphs of many segments, solved together. ``ends`` holds the costs of going on after each segment."""

    def __init__(self, kinds: list[np.ndarray], ends: np.ndarray, closed: np.ndarray):
        sizes = np.array([len(k) for k in kinds])
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])  # one layer of nodes before each turn and one after the last
        self.final = self.first + sizes
        self.kind = np.zeros(int((sizes + 1).sum()), int)
        inner = np.ones(len(self.kind), bool)
        inner[self.final] = False
        self.kind[inner] = np.concatenate(kinds) if len(kinds) else []
        self.place = np.arange(len(self.kind)) - np.repeat(self.first, sizes + 1)
        self.cost = np.full((len(self.kind), 4), NEVER)
        self.cost[self.final] = ends
        self.inner, self.closed = inner, closed
        order = np.argsort(-sizes, kind="stable")
        for back in range(1, int(sizes.max(initial=0)) + 1):
            at = self.final[order[: int((sizes >= back).sum())]] - back
            best = self._options(at).min(axis=2)
            for _ in range(2):  # at most two inserts follow each other
                best = np.minimum(best, INSERT_COST + best[:, FOLLOWS])
            self.cost[at] = best

    def _options(self, at: np.ndarray) -> np.ndarray:
        """Costs by edit of the turn at each layer, over the costs of the layer after it."""
        kind = self.kind[at]
        return EDIT_COST[kind] + self.cost[at + 1][np.arange(len(at))[:, None, None], EDIT_THEN[kind]]

    def rank_edits(self) -> None:
        """Rank every edit on a cheapest way by its audit, in letters of doubling number."""
        layers = np.flatnonzero(self.inner)
        cheapest = np.zeros((len(self.kind), 4, 4), bool)
        cheapest[layers] = self._options(layers) == self.cost[layers][:, :, None]
        inserts = self.inner.copy()
        inserts[self.final[self.closed]] = True  # what follows an open segment is inserted there
        cheapest[:, :, INSERT] = inserts[:, None] & (self.cost == INSERT_COST + self.cost[:, FOLLOWS])
        cheapest &= (self.cost < NEVER)[:, :, None]
        layer, last, letter = np.nonzero(cheapest)
        then = np.where(letter == INSERT, FOLLOWS[last], EDIT_THEN[self.kind[layer], last, letter])
        target = (layer + (letter != INSERT)) * 4 + then
        end = len(layer)  # a last edit that stands for the end of every audit
        self.layer, self.letter, self.then = layer, letter, then
        self.node = layer * 4 + last
        self.rank = np.append(letter + 1, 0)
        jump = np.append(self.least(target), end)
        self.length = np.append(np.ones(end, int), 0)
        self.jumps = []
        while True:
            self.jumps.append(jump)
            if (jump == end).all():
                return
            pair = self.rank * (self.rank.max() + 1) + self.rank[jump]
            self.rank = np.unique(pair, return_inverse=True)[1]
            self.length = self.length + self.length[jump]
            jump = jump[jump]

    def least(self, nodes: np.ndarray) -> np.ndarray:
        """The edit of least rank that leaves each node; edits of one node differ in their letter, so it is the only one."""
        best = np.full(len(self.kind) * 4, len(self.node))
        order = np.argsort(-self.rank[:-1], kind="stable")
        best[self.node[order]] = order  # the least rank is written last
        return best[nodes]

    def paths(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(edits one after another, where each segment's begin, what was kept last) from the given starts."""
        begin = self.least(self.first * 4 + starts)
        sizes = self.length[begin]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        step = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
        edits = np.repeat(begin, sizes)
        for k, jump in enumerate(self.jumps):
            edits = np.where(step >> k & 1, jump[edits], edits)
        last = starts.copy()
        last[sizes > 0] = self.then[edits[bounds[1:][sizes > 0] - 1]]
        return edits, bounds, last


def _batch(kinds: pd.Series, ends: pd.Series | None = None, closed: pd.Series | None = None) -> Batch:
    n = len(kinds)
    return Batch([np.asarray(k, int) for k in kinds], np.stack([np.asarray(e, int) for e in ends]) if ends is not None and n else np.zeros((n, 4), int),
                 closed.to_numpy(bool) if closed is not None else np.zeros(n, bool))


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def crossing_costs(kinds: pd.Series) -> pd.Series:
    """For each segment, the least costs from every node before it (outer) to every node after it (inner)."""
    open_end, out = pd.Series([False] * len(kinds)), []
    for last in range(4):
        ends = [[0 if k == last else NEVER for k in range(4)]] * len(kinds)
        batch = _batch(kinds, pd.Series(ends), open_end)
        out.append(np.minimum(batch.cost[batch.first], NEVER))
    return pd.Series(list(np.stack(out, axis=2).tolist())) if len(kinds) else pd.Series([], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def costs_after(crossings: pd.Series) -> pd.Series:
    """For each conversation, the least costs of all that follows each of its segments."""
    out = []
    for conversation in crossings:
        after = [np.array(ENDING)]
        for crossing in conversation[:0:-1]:
            after.append((np.stack(crossing) + after[-1]).min(axis=1))
        out.append([a.tolist() for a in reversed(after)])
    return pd.Series(out)


@F.pandas_udf(ArrayType(IntegerType()))
def last_kept(kinds: pd.Series, ends: pd.Series, closed: pd.Series) -> pd.Series:
    """What each segment's best edits keep last, by what was kept before it."""
    batch = _batch(kinds, ends, closed)
    batch.rank_edits()
    return pd.Series(np.stack([batch.paths(np.full(len(kinds), start))[2] for start in range(4)], axis=1).tolist())


@F.pandas_udf(PATHS)
def best_edits(kinds: pd.Series, ends: pd.Series, closed: pd.Series, starts: pd.Series) -> pd.DataFrame:
    """The audit of each segment, its cost with all that follows, and the turns it leaves: their places (-1: inserted) and new roles."""
    batch = _batch(kinds, ends, closed)
    batch.rank_edits()
    starts = starts.to_numpy(int)
    edits, bounds, last = batch.paths(starts)
    letter = batch.letter[edits]
    text = "".join(LETTERS[letter].tolist())
    left = letter != DELETE
    kept = np.concatenate([[0], np.cumsum(left)])[bounds]
    places = np.where(letter == INSERT, -1, batch.place[batch.layer[edits]])[left]
    roles = np.where(letter == KEEP, None, ROLES[batch.then[edits]])[left]
    return pd.DataFrame({
        "audit": [text[a:b] for a, b in zip(bounds, bounds[1:])], "cost": batch.cost[batch.first, starts], "last": last,
        "places": [places[a:b] for a, b in zip(kept, kept[1:])], "roles": [roles[a:b] for a, b in zip(kept, kept[1:])]})


def segments(turns: DataFrame) -> DataFrame:
    """(conv_id, part, turns) with the turns of up to ``SPAN`` turn numbers in order; each has a digest of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    body = F.rtrim(text, F.lit(BLANKS))
    initial = F.left(role, F.lit(1))
    number = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(body == "", BLANK).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    row = F.struct("turn", role.alias("role"), text.alias("text"), (number * 4 + fault).alias("kind"), F.md5(F.concat_ws("\0", role, text)).alias("digest"))
    part = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))).alias("part")
    return turns.select("conv_id", part, row.alias("row")).groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("row")).alias("turns"))


def _with_kinds(parts: DataFrame, earlier: Column) -> DataFrame:
    """Adds ``kinds``: role and first fault of each turn; turns whose digest stands before them or in ``earlier`` are repeats."""
    digests = parts["turns"]["digest"]
    repeated = lambda row, i: (F.array_position(digests, row["digest"]) <= i) | F.array_contains(earlier, row["digest"])
    return parts.withColumn("kinds", F.transform("turns", lambda row, i: F.when(
        (row["kind"] % 4 != BLANK) & repeated(row, i), row["kind"] - row["kind"] % 4 + DUPLICATE).otherwise(row["kind"])))


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """A join in which null keys are equal."""
    named = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(named, on, how).drop(*[f"_{k}" for k in keys])


def _link_segments(parts: DataFrame) -> DataFrame:
    """Kinds, costs after and role before each segment of conversations that have several."""
    keys, by_part = ["conv_id", "part"], lambda *cols: F.sort_array(F.collect_list(F.struct("part", *cols)))
    seen = parts.select(*keys, F.explode(F.array_distinct("turns.digest")).alias("digest"))
    first = seen.groupBy("conv_id", "digest").agg(F.min("part").alias("first"))
    repeats = _join(seen, first, ["conv_id", "digest"], "inner").where("part > first").groupBy(*keys).agg(F.collect_list("digest").alias("earlier"))
    judged = _with_kinds(_join(parts, repeats, keys), F.coalesce("earlier", F.array().cast("array<string>"))).drop("earlier")

    crossed = judged.select(*keys, crossing_costs("kinds").alias("crossing")).groupBy("conv_id").agg(by_part("crossing").alias("all"))
    after = crossed.select("conv_id", "all", costs_after("all.crossing").alias("costs")).select("conv_id", F.posexplode(
        F.arrays_zip(F.col("all.part").alias("part"), "costs")).alias("i", "x"), F.size("all").alias("n")).select(
        "conv_id", "x.part", F.col("x.costs").alias("ends"), (F.col("i") == F.col("n") - 1).alias("closed"))
    priced = _join(judged, after, keys)

    ended = priced.select(*keys, last_kept("kinds", "ends", "closed").alias("last")).groupBy("conv_id").agg(by_part("last").alias("all"))
    walk = F.aggregate("all", F.array(F.lit(NOTHING)), lambda done, x: F.concat(done, F.array(F.get(x["last"], F.element_at(done, -1)))))
    starts = ended.select("conv_id", F.explode(F.arrays_zip(F.col("all.part").alias("part"), F.slice(walk, 1, F.size("all")).alias("start"))).alias("x"))
    return _join(priced, starts.select("conv_id", "x.*"), keys)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired) for ``turns`` of (conv_id, turn, role, text).

    ``report`` has a row for each conversation: missing turn numbers (gaps),
    blank, duplicate and truncated turns, neighbours whose roles don't follow
    each other (illegal), and the cost and audit of its cheapest repair.
    ``repaired`` has a row (conv_id, part, turns) for each segment, with the
    repaired turns' roles and texts in order.
    """
    parts = stored(segments(turns), "conversation_segments")
    several = parts.groupBy("conv_id").count().where("count > 1").select("conv_id")
    whole = _with_kinds(_join(parts, several, ["conv_id"], "left_anti"), F.array().cast("array<string>"))
    whole = whole.withColumns({"ends": F.array(*map(F.lit, ENDING)).cast("array<long>"), "closed": F.lit(True), "start": F.lit(NOTHING)})
    linked = _link_segments(_join(parts, several, ["conv_id"], "left_semi"))
    solved = whole.unionByName(linked).withColumn("best", best_edits("kinds", "ends", "closed", "start"))

    edited = F.transform(F.arrays_zip("best.places", "best.roles"), lambda e: F.struct(
        F.coalesce(e["roles"], F.get(F.col("turns.role"), e["places"])).alias("role"),
        F.coalesce(F.get(F.col("turns.text"), e["places"]), F.lit("")).alias("text")))
    count = lambda fault: F.size(F.filter("kinds", lambda k: k % 4 == fault)).cast("long")
    number = lambda kind: F.floor(kind / 4).cast("int")
    follows = lambda a, b: F.element_at(F.array(*map(F.lit, [0, USER, ASSISTANT, USER])), a + 1) == b
    legal = lambda a, b: (a > 0) & (b > 0) & follows(a, b)
    pairs = F.zip_with(F.slice("kinds", 1, F.size("kinds") - 1), F.slice("kinds", 2, F.size("kinds")), lambda a, b: legal(number(a), number(b)))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    rows = stored(solved.select(
        "conv_id", "part", edited.alias("turns"), F.col("best.audit").alias("audit"), F.col("best.cost").alias("cost"), F.array_min(numbers).alias("low"),
        F.array_max(numbers).alias("high"), F.size(numbers).alias("numbers"), count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"), F.size(F.filter(pairs, lambda ok: ~ok)).cast("long").alias("illegal"),
        number(F.element_at("kinds", 1)).alias("head"), number(F.element_at("kinds", -1)).alias("tail")), "repaired_conversations")

    ordered = F.sort_array(F.collect_list(F.struct("part", "audit", "head", "tail", "cost")))
    sums = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")], ordered.alias("p"))
    joints = F.zip_with(F.slice("p", 1, F.size("p") - 1), F.slice("p", 2, F.size("p")), lambda a, b: legal(a["tail"], b["head"]))
    report = sums.select("conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.size(F.filter(joints, lambda ok: ~ok))).alias("illegal"),
                         F.col("p")[0]["cost"].alias("cost"), F.array_join("p.audit", "").alias("audit"))
    return report, rows.select("conv_id", "part", "turns")

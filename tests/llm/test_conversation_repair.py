"""Repairs against a plain search over all edits. All chat turns here are made up for the test."""

import random

import pytest

from catalink.llm import conversation_repair as cr

BLANKS = " \t\n\x0b\x0c\r"


def plain(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns) of one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(BLANKS)
        faults.append("b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    never, follow = (1000, "", ()), {"": "u", "s": "u", "u": "a", "a": "u"}
    after = {}
    for i in range(len(rows), -1, -1):
        now = {}
        for last, needed in follow.items():
            found = [(0, "", ()) if i == len(rows) and last in ("", "a") else never]
            add = lambda cost, letter, turn, rest: found.append((cost + rest[0], letter + rest[1], (*turn, *rest[2])))
            if i < len(rows):
                role, text = rows[i][1:]
                add(2, "D", (), after[last])
                if faults[i] not in ("b", "d"):
                    add(1 + 5 * (faults[i] == "t"), "R", ((needed, text),), after[needed])
                    if role[:1] == needed or (role[:1] == "s" and last == ""):
                        add(5 * (faults[i] == "t"), "K", ((role, text),), after[role[:1]])
            now[last] = min(found)
        for _ in range(2):  # inserts never follow each other more often
            now = {k: min(now[k], (5 + now[f][0], "I" + now[f][1], ((f, ""), *now[f][2]))) for k, f in follow.items()}
        after = now
    cost, audit, turns = after[""]
    name = {"u": "user", "a": "assistant"}
    numbers = {t for t, _, _ in rows if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            [(name.get(r, r), x) for r, x in turns])


def conversation(rng, n, spread=1):
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \t", "Fine. \n", None, "é.", *(f"Answer {k}." for k in range(n))]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    rows = []
    for i in range(n):
        role = ("user", "assistant")[i % 2] if rng.random() < 0.6 else rng.choice(roles)
        rows.append((None if rng.random() < 0.05 else i * spread + rng.randrange(2), role, rng.choice(texts)))
    return rows


@pytest.mark.parametrize("span", [1024, 3])
def test_repairs_match_plain_search(spark, monkeypatch, span):
    monkeypatch.setattr(cr, "SPAN", span)
    rng = random.Random(span)
    chats = {i: conversation(rng, rng.randrange(1, 12), rng.choice([1, 1, 2])) for i in range(250)} | {None: conversation(rng, 5)}
    rows = [(i, *row, "x") for i, chat in chats.items() for row in chat]
    report, repaired = cr.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string"))
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: r.part):
        turns.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, turns[r.conv_id]) for r in report.collect()}
    assert got == {i: plain(chat) for i, chat in chats.items()}


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2] if i % 97 else "tool", f"Turn {i}.") for i in range(5000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = cr.repair(table)
    r = report.collect()[0]
    assert (r.gaps, r.cost, r.audit) == (0, 52, "".join("K" if i % 97 else "R" for i in range(5000)))
    assert repaired.selectExpr("sum(size(turns))", "count(*)").first()[:] == (5000, 5)
    assert cr.repair(table.limit(0))[0].count() == 0

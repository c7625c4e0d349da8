"""Receipts against a plain queue of open lines. All orders and movements here are made up for the test."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import pytest

from catalink.plans.receipts import order_receipts

START = datetime(2024, 1, 1)


def plain(orders, movements):
    clean = lambda code: (code or "").strip(" ").upper() or None
    lines, out = sorted(set(orders), key=str), []
    events = defaultdict(list)
    for order_id, line_no, source, code, quantity, at in lines:
        row = [order_id, line_no, source, clean(code), quantity, at, 0, None]
        out.append(row)
        if row[3] and quantity and quantity > 0:
            events[source, row[3]].append((at, 1, order_id, line_no, quantity, row))
    for _, source, code, ts, quantity in {m[0]: m for m in movements}.values():
        if quantity > 0 and clean(code):
            events[source, clean(code)].append((ts, 0, "", 0, quantity, None))
    for found in events.values():
        waiting = deque()
        for at, kind, _, _, left, row in sorted(found, key=lambda e: e[:5]):
            if kind:
                waiting.append(row)
                continue
            while left and waiting:
                took = min(left, waiting[0][4] - waiting[0][6])
                waiting[0][6] += took
                left -= took
                if waiting[0][6] == waiting[0][4]:
                    waiting.popleft()[7] = at
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("seed, days, lot", [(1, 1, 100_000), (2, 1, 7), (3, 400, 50)])
def test_receipts_match_a_queue(spark, seed, days, lot):
    rng = random.Random(seed)
    code = lambda: "hot" if rng.random() < 0.35 else rng.choice(["a", " A", "b", "c", "d ", None, " "])
    when = lambda: START + timedelta(hours=rng.randrange(0, 24 * 60, 6))
    orders = [(f"o{rng.randrange(300)}", rng.randrange(3), rng.choice("xy"), code(), rng.choice([None, 0, -1, *range(1, 20)]), when()) for _ in range(700)]
    orders += orders[:40]
    moves = [(i, rng.choice("xy"), code(), when(), rng.choice([-5, *range(1, 30)])) for i in range(500)]
    moves += moves[:40]
    got = order_receipts(
        spark.createDataFrame(orders, "order_id string, line_no int, source string, source_code string, quantity long, ordered_at timestamp"),
        spark.createDataFrame(moves, "movement_id long, source string, source_code string, ts timestamp, quantity long"), days * 86_400_000_000, lot)
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == plain(orders, moves)
    assert {r[6] == r[4] for r in rows if r[6]} == {True, False} or seed != 1

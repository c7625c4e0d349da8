"""Stock lots against a plain queue of receipts. The movements are made up for the test."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import pytest

from catalink.plans.lots import stock_lots


def plain(movements):
    stock, rows = defaultdict(deque), []
    unique = {m[0]: m for m in movements if (m[2] or "").strip(" ")}.values()
    for i, source, code, ts, quantity in sorted(unique, key=lambda m: (m[3], m[4] < 0, m[0])):
        key = source, code.strip(" ").upper()
        if quantity > 0:
            stock[key].append([i, ts, quantity])
            continue
        left = -quantity
        while left and stock[key]:
            lot = stock[key][0]
            took = min(left, lot[2])
            rows.append((*key, lot[0], i, lot[1], ts, took))
            left, lot[2] = left - took, lot[2] - took
            if not lot[2]:
                stock[key].popleft()
    return sorted(rows + [(*key, i, None, ts, None, q) for key, lots in stock.items() for i, ts, q in lots], key=str)


@pytest.mark.parametrize("days, lot", [(1, 100_000), (1, 5), (90, 60)])
def test_lots_match_a_queue(spark, days, lot):
    rng = random.Random(lot)
    code = lambda: "hot" if rng.random() < 0.35 else rng.choice(["a", " A", "b", "c", None, " "])
    when = lambda: datetime(2024, 1, 1) + timedelta(hours=rng.randrange(0, 24 * 60, 6))
    moves = [(i, rng.choice("xy"), code(), when(), rng.choice([-1, 1]) * rng.randrange(1, 25)) for i in range(1200)]
    table = spark.createDataFrame(moves + moves[:60], "movement_id long, source string, source_code string, ts timestamp, quantity long")
    assert sorted(map(tuple, stock_lots(table, days * 86_400_000_000, lot).collect()), key=str) == plain(moves)
    assert stock_lots(table.limit(0)).count() == 0

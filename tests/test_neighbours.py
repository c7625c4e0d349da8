"""Bucketed neighbours equal a plain per-key window over every row."""

from datetime import datetime, timedelta

import pytest

from catalink.operators.neighbours import with_neighbour


def brute(rows, direction):
    by_key = {}
    for key, ts, value in rows:
        by_key.setdefault(key, []).append((ts, value))
    out = []
    for key, events in by_key.items():
        events.sort()
        for i, (ts, value) in enumerate(events):
            j = i - 1 if direction == "prev" else i + 1
            adj = events[j] if 0 <= j < len(events) else (None, None)
            out.append((key, ts, value, adj[0], adj[1]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("direction", ["prev", "next"])
def test_neighbours_match_window(spark, direction):
    t0 = datetime(2024, 3, 1, 0, 0)
    # Invented histories: a busy key over many hours with empty hours between,
    # rows on both sides of an hour boundary, null values, a null key and
    # keys with a single row.
    offsets = [0, 1, 59, 60, 61, 119, 120, 600, 601, 3000, 3001, 3002]
    rows = [("busy", t0 + timedelta(minutes=m), None if m % 7 == 0 else f"v{m}") for m in offsets]
    rows += [("edge", t0 + timedelta(hours=1) - timedelta(microseconds=1), "before"),
             ("edge", t0 + timedelta(hours=1), "after"),
             ("alone", t0, "only"), (None, t0, "n1"), (None, t0 + timedelta(days=3), "n2"),
             ("late", t0 + timedelta(days=400), None)]
    df = spark.createDataFrame(rows, "code string, at timestamp, value string")
    got = with_neighbour(df, ["code"], "at", ["value"], direction, "adj_", bucket_seconds=3600)
    assert got.columns == ["code", "at", "value", "adj_at", "adj_value"]
    got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert got_rows == brute(rows, direction)


def test_rejects_unknown_direction(spark):
    df = spark.createDataFrame([("a", datetime(2024, 1, 1))], "code string, at timestamp")
    with pytest.raises(ValueError):
        with_neighbour(df, ["code"], "at", [], "sideways", "x_")


def test_neighbours_with_two_key_columns(spark):
    t0 = datetime(2024, 6, 1, 12, 0)
    # Invented listings: the same code under two dealers, and a null dealer
    # that must stay apart from the others.
    rows = [("d1", "x", t0, "a"), ("d1", "x", t0 + timedelta(hours=30), "b"), ("d2", "x", t0, "c"),
            ("d2", "x", t0 + timedelta(minutes=1), "d"), (None, "x", t0 + timedelta(hours=1), "e")]
    df = spark.createDataFrame(rows, "source string, code string, at timestamp, value string")
    linked = with_neighbour(df, ["source", "code"], "at", ["value"], "next", "n_").select("value", "n_value")
    got = sorted((tuple(r) for r in linked.collect()), key=repr)
    assert got == sorted([("a", "b"), ("b", None), ("c", "d"), ("d", None), ("e", None)], key=repr)

"""Sessions cut on daily summaries equal sessions cut on every movement."""

from datetime import datetime, timedelta, timezone

import pytest

from catalink.plans.movements import sessions


def brute(rows, gap):
    out = []
    by_key = {}
    for key, ts, q in sorted(rows):
        by_key.setdefault(key, []).append((ts, q))
    for key, events in by_key.items():
        cur = [events[0]]
        for e in events[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((key, cur[0][0], cur[-1][0], len(cur), sum(x[1] for x in cur)))
                cur = [e]
            else:
                cur.append(e)
        out.append((key, cur[0][0], cur[-1][0], len(cur), sum(x[1] for x in cur)))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    t0 = datetime(2024, 1, 1, 23, 30, tzinfo=timezone.utc)
    gap = timedelta(days=7)
    # Invented movements: same-day pairs, a gap of exactly seven days (same session),
    # seven days and a microsecond (new session) and a key with one movement.
    times = {
        "a": [t0, t0 + timedelta(minutes=20), t0 + timedelta(minutes=20) + gap,
              t0 + timedelta(minutes=20) + 2 * gap + timedelta(microseconds=1)],
        "b": [t0 + timedelta(hours=1), t0 + timedelta(hours=1, seconds=1)],
        "c": [t0],
    }
    rows = [(k, ts, i + 1) for k, ts_list in times.items() for i, ts in enumerate(ts_list)]
    df = spark.createDataFrame(rows, "code string, ts timestamp, quantity long")
    got = sorted((r.code, r.session_start, r.session_end, r.n, r.net)
                 for r in sessions(df, ["code"]).collect())
    want = brute(rows, gap)
    norm = [(k, a.replace(tzinfo=None), b.replace(tzinfo=None), n, q) for k, a, b, n, q in want]
    got = [(k, a.replace(tzinfo=None) if a.tzinfo else a, b.replace(tzinfo=None) if b.tzinfo else b, n, q)
           for k, a, b, n, q in got]
    assert got == norm


def test_sessions_reject_gaps_under_a_day(spark):
    df = spark.createDataFrame([("a", datetime(2024, 1, 1), 1)], "code string, ts timestamp, quantity long")
    with pytest.raises(ValueError):
        sessions(df, ["code"], gap_days=0)

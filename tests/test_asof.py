"""The bucketed as-of join equals a scan of every earlier right row."""

from datetime import datetime, timedelta

import pytest

from catalink.operators.asof import as_of_join


def brute(lefts, rights):
    out = []
    for key, at, tag in lefts:
        best = None
        if key is not None and at is not None:
            for rkey, rat, value in rights:
                if rkey == key and rat is not None and rat <= at and (best is None or rat > best[0]):
                    best = (rat, value)
        out.append((key, at, tag, best[1] if best else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bucket_seconds", [3600, 86_400])
def test_as_of_matches_scan(spark, bucket_seconds):
    t0 = datetime(2024, 1, 1, 0, 0)
    # Invented versions and lookups: a version at exactly a lookup's time,
    # lookups before any version, versions many empty buckets back, a null
    # value, a null key and a null time on both sides.
    rights = [("a", t0, "v1"), ("a", t0 + timedelta(hours=5), None), ("a", t0 + timedelta(days=3), "v3"),
              ("b", t0 + timedelta(minutes=30), "w1"), (None, t0, "nk"), ("c", None, "nt")]
    lefts = [("a", t0 - timedelta(seconds=1), 1), ("a", t0, 2), ("a", t0 + timedelta(hours=4, minutes=59), 3),
             ("a", t0 + timedelta(hours=5), 4), ("a", t0 + timedelta(days=2), 5), ("a", t0 + timedelta(days=90), 6),
             ("a", t0 + timedelta(days=90), 6), ("b", t0 + timedelta(minutes=29), 7),
             ("b", t0 + timedelta(days=9), 8), ("c", t0, 9), (None, t0, 10), ("a", None, 11), ("z", t0, 12)]
    left = spark.createDataFrame(lefts, "code string, at timestamp, tag int")
    right = spark.createDataFrame(rights, "code string, since timestamp, value string")
    got = as_of_join(left, right, ["code"], "at", "since", ["value"], bucket_seconds=bucket_seconds)
    assert got.columns == ["code", "at", "tag", "value"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute(lefts, rights)


def test_as_of_accepts_microseconds(spark):
    left = spark.createDataFrame([("a", 5_000_000), ("a", 1)], "code string, at long")
    right = spark.createDataFrame([("a", 2, "x"), ("a", 4_999_999, "y")], "code string, since long, value string")
    got = sorted(tuple(r) for r in as_of_join(left, right, ["code"], "at", "since", ["value"], 1).collect())
    assert got == [("a", 1, None), ("a", 5_000_000, "y")]

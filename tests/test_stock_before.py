"""Stock before each order line equals a brute-force scan of every earlier movement."""

from datetime import datetime, timedelta

import pytest

from catalink.plans.movements import stock_before


def brute(orders, movements):
    seen = {}
    for m in movements:
        seen.setdefault(m[0], m)
    unique = list(seen.values())
    out = []
    for order_id, line_no, source, code, at in orders:
        key = code.strip().upper() if code and code.strip() else None
        if key is None:
            out.append((order_id, line_no, source, code, at, None, None))
            continue
        hits = [(ts, q) for _, s, c, ts, q in unique
                if s == source and c and c.strip().upper() == key and ts < at]
        out.append((order_id, line_no, source, code, at, sum(q for _, q in hits),
                    max((ts for ts, _ in hits), default=None)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bucket_seconds", [1, 3600, 86_400])
def test_stock_before_matches_brute_force(spark, bucket_seconds):
    t0 = datetime(2024, 5, 1, 10, 0)
    # Invented movements: a redelivered copy, one at the same instant as an
    # order, several in the order's hour, earlier hours and days, another
    # dealer, a lower-case code with spaces and a blank code.
    movements = [
        ("m1", "d1", "A1", t0 - timedelta(days=2), 10),
        ("m1", "d1", "A1", t0 - timedelta(days=2), 10),
        ("m2", "d1", "a1 ", t0 - timedelta(hours=3), -4),
        ("m3", "d1", "A1", t0 + timedelta(minutes=5), 7),
        ("m4", "d1", "A1", t0 + timedelta(minutes=20), -2),
        ("m5", "d1", "A1", t0 + timedelta(minutes=50), 3),
        ("m6", "d2", "A1", t0 - timedelta(days=1), 100),
        ("m7", "d1", "B2", t0 + timedelta(hours=5), 1),
        ("m8", "d1", "  ", t0 - timedelta(days=1), 9),
    ]
    orders = [
        ("o1", 1, "d1", "A1", t0 + timedelta(minutes=20)),
        ("o1", 1, "d1", "A1", t0 + timedelta(minutes=20)),
        ("o1", 2, "d1", " a1", t0 + timedelta(minutes=30)),
        ("o2", 1, "d1", "A1", t0 - timedelta(days=5)),
        ("o3", 1, "d2", "A1", t0),
        ("o4", 1, "d1", "B2", t0 + timedelta(hours=5)),
        ("o5", 1, "d1", "", t0),
        ("o6", 1, "d1", None, t0),
        ("o7", 1, "d1", "ZZ", t0),
        ("o8", 1, "d1", "A1", t0 + timedelta(days=30)),
    ]
    mdf = spark.createDataFrame(movements, "movement_id string, source string, source_code string, ts timestamp, "
                                           "quantity long")
    odf = spark.createDataFrame(orders, "order_id string, line_no int, source string, source_code string, "
                                        "ordered_at timestamp")
    got = sorted((tuple(r) for r in stock_before(odf, mdf, bucket_seconds).collect()), key=repr)
    assert got == brute(orders, movements)

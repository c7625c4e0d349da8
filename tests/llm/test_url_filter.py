"""Captures against a plain replay of the list. Hosts and entries are made up for the test."""

import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from catalink.llm import url_filter


def plain(url, at, entries):
    """The shortest covering entry whose latest change up to ``at`` adds it."""
    if not url or at is None or "//" not in url:
        return None
    parts = urlsplit(url)
    host, found = parts.hostname, []
    for entry in {e for e, _, _ in entries if e}:
        name, _, path = entry.partition("/")
        below = host == entry or host.endswith("." + entry) if not path else host == name and (parts.path.rstrip("/") + "/").startswith(f"/{path}/")
        past = [(t, c == "add") for e, c, t in entries if e == entry and t and t <= at]
        if below and past and max(past)[1]:
            found.append(entry)
    return min(found, key=lambda e: (len(e), e), default=None)


def test_captures_match_replay(spark):
    rng, start = random.Random(2), datetime(2024, 1, 1)
    hosts = ["a.example.com", "b.a.example.com", "shop.example.org", "example.org", "hot.example.net"]
    day = lambda: start + timedelta(hours=rng.randrange(2000))
    entries = [(rng.choice([*hosts, "example.com", "example.org/x", "hot.example.net/x/y"]), rng.choice(["add", "remove"]), day()) for _ in range(60)]
    entries += [(None, "add", start), ("example.org", "add", None), ("", "add", start)]
    captures = [(i, f"http://{'hot.example.net' if i % 3 else rng.choice(hosts)}/{rng.choice(['', 'x', 'x/y/z?q=1', 'xy'])}", day()) for i in range(900)]
    captures += [(900, None, start), (901, "http://example.org/", None), (902, "not an address", start), (903, "", start), captures[0], captures[0]]
    table = spark.createDataFrame([(*c, 1) for c in captures], "page_id long, url string, fetched_at timestamp, entry int")
    dated = spark.createDataFrame(entries, "entry string, change string, dated timestamp")
    got = url_filter.judge_captures(table, dated).collect()
    assert sorted((r.page_id, str(r.blocked_by)) for r in got) == sorted((i, str(plain(u, t, entries))) for i, u, t in captures)
    assert sum(r.blocked_by is not None for r in got) > 100
    assert url_filter.judge_captures(table.limit(0), dated).count() == 0
    assert url_filter.judge_captures(table, dated.limit(0)).where("blocked_by IS NULL").count() == len(captures)

"""Phrases against trying every value on every text, and sizes by hand. The products are made up for the test."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from catalink.operators import phrases
from catalink.plans.attributes import describe_listings
from catalink.sources.tables import MASTER_COLUMNS


def plain(text, values):
    return min((v for v in values if v and f" {v} " in f" {text} "), key=lambda v: (-len(v), v), default=None)


@pytest.mark.parametrize("most", [200_000, 30])
def test_longest_phrase_of_each_kind(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "MOST_PHRASES", most)
    rng = random.Random(most)
    some = lambda n: " ".join(rng.choices(["A", "B", "AB", "BA", "RED", "C1"], k=n))
    known = {kind: {some(rng.randrange(1, 5)) for _ in range(60)} | {""} for kind in ("x", "y")}
    texts = [some(rng.randrange(0, 12)) for _ in range(500)] + [None, "", "A" * 5000, "A " * 50_000 + "RED"]
    table = spark.createDataFrame([(k, v) for k, vs in known.items() for v in vs], "kind string, phrase string")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select("text", *phrases.longest_phrases(F.col("text"), table, ["x", "y"])).collect()
    assert [(r.x, r.y) for r in got] == [(plain(r.text or "", known["x"]), plain(r.text or "", known["y"])) for r in got]
    assert docs.select(*phrases.longest_phrases(F.col("text"), table.limit(0), ["x"])).where("x IS NULL").count() == len(texts)


def test_described_listings(spark):
    day = lambda n: datetime(2024, 1, n)
    master = spark.createDataFrame([{**dict.fromkeys(MASTER_COLUMNS), "itemcode": str(i), "flavour": f, "colour": c, "packaging": p} for i, (f, c, p) in enumerate([
        ("Lemon", "Red", "BOTTLE"), ("Lemon-Mint", "dark red", None), ("MINT", " ", "PET  bottle")])], ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    party = [("d", "1", "old lemon", None, None, None, day(1)), ("d", "1", "Soda lemon/mint 250 ml (dark RED) pet-bottle 1.5 Ltr", None, None, "box", day(2)),
             ("d", "2", "reddish lemonade", None, None, "500ML + 25ML FREE", day(1)), ("d", "3", None, None, None, None, day(1)),
             ("d", "4", "mint", None, None, None, day(1)), ("d", "4", "mint", None, None, "2 KG", day(1)), ("d", "4", "mint", None, None, "3 KG", day(1))]
    table = spark.createDataFrame(party, "source string, source_code string, itemdesc string, company string, brand string, packsize string, listed_at timestamp")
    assert {r.source_code: tuple(r)[2:] for r in describe_listings(table, master).collect()} == {
        "1": ("LEMON MINT", "DARK RED", "PET BOTTLE", 1500.0, "ML"), "2": (None, None, None, 500.0, "ML"), "3": (None, None, None, None, None),
        "4": ("MINT", None, None, 2000.0, "G")}

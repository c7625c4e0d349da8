"""Catalog CSV files: exact round trip of awkward values, Windows-1252 input."""

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.sources.catalog import read_catalog, write_catalog

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["itemcode", "itemdesc", "company"]])

# Invented rows: doubled quotes, a trailing backslash, padding, non-ASCII,
# a literal NA, an empty string and a null, a comma and a line break.
ROWS = [
    ("001", 'BOX "BIG" 5KG', "NA"),
    ("002", "TEA \\", ""),
    ("003", "  PADDED  ", None),
    ("004", "CAFÉ €5, ’SPECIAL’", "X, Y"),
    ("005", "TWO\nLINES", "Z"),
]


def test_round_trip_is_exact(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_catalog(spark.createDataFrame(ROWS, SCHEMA), path)
    back = sorted(tuple(r) for r in read_catalog(spark, path, schema=SCHEMA).collect())
    assert back == sorted(ROWS)


def test_header_read_without_schema(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_catalog(spark.createDataFrame(ROWS, SCHEMA), path)
    assert read_catalog(spark, path).columns == ["itemcode", "itemdesc", "company"]


def test_windows_1252_bytes(spark):
    folder = tempfile.mkdtemp(prefix="cp-")
    with open(os.path.join(folder, "m.csv"), "wb") as f:
        f.write("itemcode,itemdesc,company\r\n1,CAFÉ € ’X’,A\r\n".encode("cp1252"))
    rows = read_catalog(spark, folder, schema=SCHEMA, encoding="windows-1252").collect()
    assert tuple(rows[0]) == ("1", "CAFÉ € ’X’", "A")


@pytest.fixture
def short_ranges(spark):
    """Files are read in ranges of 97 bytes, so that quoted fields and whole records cross their edges."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "97")
    yield
    spark.conf.set(name, before)


def test_many_tasks_share_a_file_with_line_breaks_in_quotes(spark, short_ranges):
    rng = random.Random(8)
    folder = tempfile.mkdtemp(prefix="ranges-")
    rows = []
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(["itemcode", "item\ndesc", "company"])
            for i in range(60):
                field = "x" + "".join(rng.choices(['"', ",", "\n", "é", "word", '"\n"', "\n,\n"], k=rng.choice([0, 1, 4, 60]))) + "x"
                rows.append((f"{name}{i}", field, rng.choice(["A", "B\nC"])))
                out.writerow(rows[-1])
    got = read_catalog(spark, folder, schema=SCHEMA, in_ranges=True)
    assert sorted(map(tuple, got.collect())) == sorted(rows)
    assert got.select(F.spark_partition_id()).distinct().count() > 20


def test_ranges_keep_stray_quotes_padding_and_blanks(spark, short_ranges):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_catalog(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), path)
    assert sorted(map(tuple, read_catalog(spark, path, schema=SCHEMA, in_ranges=True).collect())) == sorted(ROWS)
    folder = tempfile.mkdtemp(prefix="stray-")
    with open(os.path.join(folder, "m.csv"), "wb") as f:
        f.write("itemcode,itemdesc,company\r\n1,PIPE 12\" € LONG,A\r\n\r\n".encode("cp1252") + b"2,PLAIN,B\r\n" * 30)
    got = read_catalog(spark, folder, schema=SCHEMA, encoding="windows-1252", in_ranges=True).collect()
    assert sorted(map(tuple, got)) == [("1", 'PIPE 12" € LONG', "A")] + [("2", "PLAIN", "B")] * 30


def test_an_empty_file_has_no_records(spark):
    folder = tempfile.mkdtemp(prefix="none-")
    open(os.path.join(folder, "m.csv"), "w").close()
    assert read_catalog(spark, folder, schema=SCHEMA, in_ranges=True).count() == 0

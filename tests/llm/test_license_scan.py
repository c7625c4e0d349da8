"""License texts in other typings, and near misses. The license headers here are made up for the test."""

import re
import textwrap
import time

from catalink.llm import license_scan as ls


def test_typings_and_odd_rows(spark):
    isc = ls.KNOWN["ISC"]
    rows = [(1, "Copyright (c) 2020 Someone\nAll rights reserved.\n\n" + isc.upper()), (2, isc.replace(", ", " ,\n\t")), (3, isc + " Really."),
            (4, isc[:-40]), (5, None), (6, ""), (7, "Copyright 1999 Nobody"), (8, "mit LICENCE\n" + ls.PERMISSION.replace("sublicense", "sub-license")),
            (9, ls.PERMISSION), (9, ls.PERMISSION), (None, "licensed under the apache licence version 2.0"), (10, "word " * 200_000)]
    texts = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, license string")
    known = ls.known_licenses(spark)
    got = sorted(((r.doc_id or 0), r.license_match.license) for r in ls.find_licenses(texts, known).collect())
    assert got == [(0, "Apache-2.0 notice"), (1, "ISC"), (2, "ISC"), (8, "MIT"), (9, "MIT (no title)"), (9, "MIT (no title)")]
    blank = spark.createDataFrame([("nothing", ""), ("no text", None), ("b", "Same Text"), ("a", "same text!")], "license string, text string")
    same = spark.createDataFrame([(1, "SAME TEXT"), (2, ""), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license_match.license) for r in ls.find_licenses(same, blank).collect()] == [(1, "a")]
    assert ls.find_licenses(texts.limit(0), known).count() == 0 == ls.find_licenses(texts, known.limit(0)).count()


def test_whole_licenses_however_wrapped(spark):
    texts = [(name, text) for name, text in ls.license_texts() if not name.endswith("notice")]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {name for name, _ in texts}
    wrap = lambda text, width: "\n\n".join(
        textwrap.fill(" ".join(p.split()), width, break_on_hyphens=False, break_long_words=False) for p in re.split(r"\n\s*\n", text))
    rows = [(name, how, typed) for name, text in texts for how, typed in [
        ("as it is", text), ("capitals", text.upper()), ("under a holder", f"Copyright (c) 2020 Someone\n\n{text}"), *((str(w), wrap(text, w)) for w in (45, 60, 72, 79, 100, 10**6))]]
    found = ls.find_licenses(spark.createDataFrame(rows, "name string, how string, text string"), ls.known_licenses(spark))
    got = {(r.name, r.how) for r in found.collect() if r.license_match.license == r.name}
    assert {(name, how) for name, how, _ in rows} - got == set()


def test_list_items_are_no_copyright_lines_and_versions_no_list_numbers(spark):
    known = spark.createDataFrame([("a", "You must:\n(c) keep all notices, and\n(d) say so."), ("b", "Under version 2. No more.")], "license string, text string")
    texts = [(1, "You must: (c) keep all notices, and (d) say so."), (2, "You must:\n(c) drop all notices, and\n(d) say so."), (3, "Under version 3. No more."),
             (4, "(c) Some One\nUnder version\n2. No more.")]
    found = ls.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), known)
    assert sorted((r.doc_id, r.license_match.license) for r in found.collect()) == [(1, "a"), (4, "b")]


def test_very_long_runs_take_seconds(spark):
    start = time.time()
    texts = [piece * (300_000 // len(piece)) for piece in ("\n", " ", " \n", "* ", "/", "(c) ", "1. ", "copyright ", "\n\n(c)", "all rights ", "<", "neither the name of ")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert ls.find_licenses(table, ls.known_licenses(spark)).count() == 0
    assert time.time() - start < 60

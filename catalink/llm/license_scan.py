"""License scan: recognise texts that are a known license, however they are typed.

A text and the known licenses take one canonical form: lower case, without
copyright lines and list numbers, punctuation as blanks, equivalent spellings
replaced. It does not depend on where lines break. Its SHA-256 digest is looked
up by a hash join, so a match is the whole text or nothing, and any number of
known licenses costs the same.

The common licenses come with the library, one file each in ``licenses``.

Everything is DataFrame functions, without Python on the executors.

Defined cases: null, empty and blank texts, and texts of nothing but copyright
lines, match nothing, also where a known license is such a text; licenses of
one canonical text are reported under the smallest name; repeated rows each
report their match. Extra columns are carried through.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings and the ones that replace them, from the matching guidelines of public license lists.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "acknowledgement": "acknowledgment",
    "organisation": "organization", "favour": "favor", "fulfilment": "fulfillment", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "non commercial": "noncommercial", "per cent": "percent", "whilst": "while",
    "https": "http", "regents and contributors": "copyright holders and contributors", "regents or contributors": "copyright holder or contributors",
    "copyright holders or contributors": "copyright holder or contributors",
}
#: Copyright statements that end before their line does: templates to fill in, and those of the licenses' own publisher with its address.
STATEMENT = (r"copyright\s*(\(c\)|©)?\s*(19yy\s*)?([<\[{][^<>\[\]{}]{1,60}[>\]}][\s,]*){1,3}|copyright\s*\(c\)\s*(_[\s_.]*|year\s+your\s+name\.?)"
             r"|copyright\s*(\(c\)|©)\s*[0-9][0-9,\s-]{3,60}free\s+software\s+foundation,?\s+inc\.?,?(\s*<https?://fsf\.org/>)?"
             r"|all\s+rights\s+reserved\.?|(51\s+franklin|59\s+temple|675\s+mass)\b[^<>]{10,80}?\b[0-9]{5}(-[0-9]{4})?,?(\s+usa\b)?")
#: Words after "copyright" where a sentence of a license goes on, and no holder is named.
SENTENCE = ("(notices?|holders?|owners?|ownership|laws?|licen[sc]es?|interests?|statements?|permission|treaty|doctrines|resulting|and|or|of|on|in|if|are"
            r"|the\s+(software|library|program|work))\b")
#: "(c)" alone names a holder only at the top of a text; further down it is a list item.
COPYRIGHT_LINE = (r"(?m)^[-\s/*#;.&&[^\n]]*+(copyright:?[^\S\n]++(?=\S)(?!" + SENTENCE + r")|\(c\)\s*(copyright|[0-9]{4})|©|(?<=\A[^:;,]{0,120})\(c\)).*$")
#: Numbers of list items, wherever a line breaks; "version 2." and the like are no such numbers.
LIST_NUMBER = r"\([a-z0-9]\)|[0-9](?<![a-z0-9.].)[0-9]?[.)](?=\s)(?<!\b(version|section|sections|license|gpl|v)\s[0-9]{1,2}[.)])"
#: The party in whose name nobody may advertise.
PARTY = r"(?<= neither the (name|names) of ).{1,100}?(?= nor the names of )"

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated \
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, \
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software \
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF \
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE \
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION \
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED \
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL \
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER \
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Short license texts and notices by SPDX name; the longer ones are files. Pass a table of your own for more.
KNOWN = {
    "MIT": f"MIT License\n\n{PERMISSION}",
    "MIT (no title)": PERMISSION,
    "ISC": f"{USE}{NOTICE}.\n\n{AS_IS}",
    "0BSD": f"{USE}.\n\n{AS_IS}",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
}
#: Titles under which the short licenses are found.
TITLES = {
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT"], "ISC": ["ISC License", "The ISC License"], "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "The BSD License"], "Zlib": ["zlib License", "The zlib License"],
}
#: What follows is advice on using the license, and often left out.
END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """The form in which two typings of one license are equal."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), STATEMENT, " "), COPYRIGHT_LINE, " ")
    words = F.regexp_replace(F.regexp_replace(plain, r"\s+", " "), LIST_NUMBER, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for old, new in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.btrim(F.regexp_replace(words, PARTY, "its holder"))


def license_texts() -> list[tuple[str, str]]:
    """(license, text) of the licenses that come with the library, with each title and with and without the advice at the end."""
    files = {p.stem: p.read_text(encoding="utf-8") for p in Path(__file__).with_name("licenses").glob("*.txt")}
    texts = sorted((KNOWN | files).items())
    bare = dict(texts) | {"MIT": PERMISSION}
    titled = [(name, f"{title}\n\n{bare[name]}") for name, titles in TITLES.items() for title in titles]
    terms = [(name, text[:text.index(END)] + end) for name, text in texts if END in text for end in ("", END)]
    return texts + titled + terms


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licenses that come with the library."""
    return spark.createDataFrame(license_texts(), "license string, text string")


def digests(licenses: DataFrame) -> DataFrame:
    """(digest, license) for every distinct canonical text of ``licenses``."""
    return licenses.select(canonical(F.col("text")).alias("_c"), "license").where(F.col("_c") != "").groupBy(
        F.sha2("_c", 256).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(texts: DataFrame, licenses: DataFrame) -> DataFrame:
    """The rows of ``texts`` that are a known license, with the struct column ``license_match`` (license, digest)."""
    known = digests(licenses).select(F.col("digest").alias("_digest"), F.struct("license", "digest").alias("license_match"))
    # a column that is never null, so that the canonical form is made once, before the join
    typed = texts.withColumn("_typed", F.coalesce(F.sha2(canonical(texts["text"]), 256), F.lit("")))
    return typed.join(known, typed["_typed"] == known["_digest"]).drop("_digest", "_typed")

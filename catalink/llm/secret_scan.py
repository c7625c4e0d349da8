"""Secret scans over every historical version of files, each distinct content scanned once for each version of the rules.

Every version's text is known by the SHA-256 of its bytes, its blob. The ledger,
a Parquet table, records what was found for each pair of blob and rule version.
A scan looks only at pairs that the ledger lacks, appends them, and then joins
the findings back to all versions that hold the blob. A second scan of the same
history reads no text for rules; new rules have a new version and scan anew.

A scan that is stopped leaves either all or some of its pairs in the ledger,
each complete in itself; the next scan does the rest.

Defined cases: a null text is empty; repeated rows each get the findings; rows
with null keys are scanned like any other; extra columns are carried through;
an empty history gives no rows. Every other column is carried as it is; the
added ones, ``blob`` and ``findings``, replace columns of those names.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ..session import run_dir
from .text import stored, table

FINDINGS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has at least ``least`` characters.

    Texts without any of ``hints`` (in small letters) hold no match and are passed over.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()
    any_case: bool = False


#: Settings, access keys and long hexadecimal values; then forms that providers give their tokens, and private keys.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
         ("password", "passwd", "secret", "token", "apikey", "api_key"), True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, ("akia",)),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),  # shorter runs would be dropped, so they need not match
    Rule("private", r"-----BEGIN (?:[A-Z]{1,20} ){0,3}PRIVATE KEY-----", 0, 1, ("-----begin ",)),
    Rule("bearer", r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+)", 0, 1,
         ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xox", "eyj")),
    Rule("login", r"://[^\s:/@]{1,100}:([^\s:/@]{3,100})@", 1, 3, ("://",)),
)


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes with any part of any rule."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings in code points, by start and then in the order of the rules."""
    small, found = text.lower(), []
    for place, rule in enumerate(rules):
        if rule.hints and not any(h in small for h in rule.hints):
            continue
        pattern = re.compile(rule.pattern, re.ASCII | re.IGNORECASE if rule.any_case else re.ASCII)
        found += [(m.start(), place, m.end()) for m in pattern.finditer(text) if len(m.group(rule.group)) >= rule.least]
    return [(rules[place].kind, start, end) for start, place, end in sorted(found)]


def _findings(text: Column, rules: tuple[Rule, ...]) -> Column:
    @F.pandas_udf(FINDINGS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", rules)] for t in texts], dtype=object)

    return scan(text)


def _blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """(blob, rules, findings) of every pair scanned so far."""
    return spark.read.schema(StructType().add("blob", StringType()).add("rules", StringType()).add("findings", FINDINGS)).parquet(path)


def start_ledger(spark: SparkSession, path: str) -> None:
    """An empty ledger at ``path``; one that exists stays as it is."""
    empty = spark.createDataFrame([], StructType().add("blob", StringType()).add("rules", StringType()).add("findings", FINDINGS))
    empty.write.mode("ignore").parquet(path)


def scan_history(history: DataFrame, keys: list[str], ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``history`` with ``blob`` and ``findings`` in place of ``text``; new blobs are scanned and added to the ledger first.

    ``keys`` name a version, such as its path and date. They only pick which
    version's text is read for a blob, so they need not be unique.
    """
    spark, version = history.sparkSession, rule_version(rules)
    others = [c for c in history.columns if c not in ("text", "blob", "findings")]
    versions = stored(history.select(*others, _blob(F.col("text")).alias("blob")), "blob_versions")
    known = read_ledger(spark, ledger).where(F.col("rules") == version).select("blob")
    # One version stands for each unseen blob, so only its text travels to the scan.
    unseen = versions.groupBy("blob").agg(F.min(F.struct(*keys)).alias("key")).join(known, "blob", "left_anti")
    texts = history.select(F.struct(*keys).alias("_key"), F.col("text").alias("_text"), _blob(F.col("text")).alias("_blob"))
    chosen = texts.join(unseen.hint("shuffle_hash"), F.col("_key").eqNullSafe(F.col("key")) & (F.col("_blob") == F.col("blob")), "left_semi")
    scanned = chosen.select(F.col("_blob").alias("blob"), F.lit(version).alias("rules"), _findings(F.col("_text"), rules).alias("findings"))
    scanned.groupBy("blob", "rules").agg(F.first("findings").alias("findings")).write.mode("append").parquet(ledger)
    found = read_ledger(spark, ledger).where(F.col("rules") == version).select("blob", "findings")
    return versions.join(found, "blob").select(*others, "blob", "findings")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: findings of the first three rules by kind with a digest of their places, and all findings."""
    ledger = run_dir(spark, "secret_ledger")
    start_ledger(spark, ledger)
    found = scan_history(table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"], ledger)
    base_kinds = [rule.kind for rule in RULES[:3]]
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    counts = [F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds]
    base = F.filter("findings", lambda x: x["kind"].isin(base_kinds))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("findings")).alias("spans"))

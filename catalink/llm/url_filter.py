"""URL filters: judge every capture by the list entries in force when it was fetched.

Block lists change. Each dated change of an entry opens an interval that lasts
until the entry's next change, and an as-of join finds, for a capture and each
of the entries that could cover its address, the interval of its fetch time.
An entry is a host, which also covers the hosts below it, or a host and path,
which covers the addresses below it at a slash.

Captures are reduced to distinct addresses and times before the join, and the
join works in time buckets, so one host with much of the crawl spreads out.

Defined cases: a capture without a usable address or fetch time is not
blocked; entries that are null or undated are left out; of several changes of
an entry at one time, "add" wins; repeated captures each keep their row.
Extra columns are carried through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.asof import as_of_join

ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(/[^?#]*)?"


def covering_entries(url: Column) -> Column:
    """Every host and path that would cover an address: its host, the domains above it and the folders of its path."""
    host = F.lower(F.regexp_replace(F.regexp_extract(url, ADDRESS, 1), r"\.+$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, ADDRESS, 2), "/"), lambda s: s != "")
    folders = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, folders)))


def entry_changes(entries: DataFrame) -> DataFrame:
    """(entry, since, listed): from ``since`` to the entry's next row it is listed, or isn't."""
    name = F.btrim("entry", F.lit(" /"))
    clean = F.regexp_extract(name, "^[^/]*", 0)
    clean = F.concat(F.lower(clean), F.regexp_replace(name, "^[^/]*", ""))
    return entries.where(F.col("dated").isNotNull() & (name != "")).groupBy(clean.alias("entry"), F.col("dated").alias("since")).agg(
        F.max((F.col("change") == "add").cast("int")).alias("listed"))


def blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(url, fetched_at, blocked_by): the covering entry in force, the shortest if there are several."""
    distinct = captures.where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).select("url", "fetched_at").distinct()
    candidates = distinct.select("url", "fetched_at", F.explode(covering_entries(F.col("url"))).alias("entry"))
    changes = entry_changes(entries)
    listed = candidates.join(changes.select("entry").distinct(), "entry", "left_semi")
    state = as_of_join(listed, changes, ["entry"], "fetched_at", "since", ["listed"])
    return state.where(F.col("listed") == 1).groupBy("url", "fetched_at").agg(
        F.min_by("entry", F.struct(F.length("entry"), F.col("entry"))).alias("blocked_by"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with the column ``blocked_by``: the entry that blocks a capture, or null."""
    found = blocked_captures(captures, entries).select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), F.col("blocked_by").alias("_by"))
    joined = captures.join(found, (captures["url"] == found["_url"]) & (captures["fetched_at"] == found["_at"]), "left")
    return joined.select(*[captures[c] for c in captures.columns if c != "blocked_by"], F.col("_by").alias("blocked_by"))

"""Records of headed CSV files, read by many tasks for each file.

Spark's own reader takes a CSV file as one range when quoted fields may hold
line breaks. Here the lines are read in ranges. A first pass finds, for each
range, where it would end if it began outside or inside a quoted field. Joined
in file order, these answers tell how each range really begins, so a second
pass can put its lines together to records. A record that crosses the edges of
ranges is put together from the pieces that the first pass kept.

A quote opens a field only at the field's beginning, and a doubled quote stands
for one. Lines end in a line feed, with or without a carriage return before it;
blank records are dropped. Both passes must see the same ranges. Spark sets
them by the cores it has, so if executors came or went in between, the read
stops with an error and can be started again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTED_END = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
MORE_FIELDS = rf'(?:,(?:"{QUOTED_END}|(?!")[^,]*+))*+\Z'
#: Lines after which no quoted field is open, if none was open before them, or if one was.
CLOSED_AFTER = {False: re.compile(rf'(?:"{QUOTED_END}|(?!")[^,]*+){MORE_FIELDS}'), True: re.compile(QUOTED_END + MORE_FIELDS)}


class RangeReader:
    """Puts the lines of one range together to records.

    ``head`` is what belongs to a record of an earlier range, ``open_lines``
    the beginning of a record that the range does not finish.
    """

    def __init__(self, inside: bool):
        self.inside, self.in_head = inside, inside
        self.head: list[str] = []
        self.open_lines: list[str] = []

    def read(self, lines: Iterable[str]) -> Iterator[str]:
        for line in lines:
            if self.inside or '"' in line:
                self.inside = '"' not in line or CLOSED_AFTER[self.inside].match(line) is None
            if self.in_head:
                self.head.append(line)
                self.in_head = self.inside
            elif self.inside:
                self.open_lines.append(line)
            elif self.open_lines:
                yield "\n".join([*self.open_lines, line])
                self.open_lines = []
            else:
                yield line


def _by_range(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    for batch in batches:
        yield from batch.groupby(["file", "start"], sort=False)


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each range and each way it may begin: how it ends, and its pieces of records that other ranges share."""

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(*key, began, r.inside, "\n".join(r.head) if r.head else None,
                              "\n".join(r.open_lines) if r.open_lines else None, whole[began]) for began, r in readers.items()],
                            columns=["file", "start", "began", "ended", "head", "tail", "whole"])

    key, readers, whole = None, {}, {}
    for found, part in _by_range(batches):
        if found != key:
            if readers:
                yield rows()
            key, readers, whole = found, {b: RangeReader(b) for b in (False, True)}, {False: 0, True: 0}
        for began, reader in readers.items():
            whole[began] += sum(1 for _ in reader.read(part["line"]))
    if readers:
        yield rows()


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, reader, first = None, None, False
    for found, part in _by_range(batches):
        if found != key:
            key, reader, first = found, RangeReader(bool(part["began"].iloc[0])), found[1] == 0
        records = list(reader.read(part["line"]))
        if records and first:
            records, first = records[1:], False  # the header
        yield pd.DataFrame({"record": records}, dtype=object)


def read_records(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """(record): the text of every record but each file's header, line breaks included."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.decode(F.col("value").cast("binary"), charset).alias("line"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    outlines = lines.mapInPandas(_outlines, "file string, start long, began boolean, ended boolean, head string, tail string, whole long")
    ranges = outlines.groupBy("file", "start").agg(
        *[F.max(F.when(F.col("began") == b, F.struct("ended", "head", "tail", "whole"))).alias(n) for b, n in ((False, "out"), (True, "in"))])
    # A range either ends the same way however it began, keeps the state, or turns it round.
    in_order = Window.partitionBy("file").orderBy("start")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.col("out.ended") & ~F.col("in.ended")
    ranges = (ranges.withColumn("turned", F.sum(turns.cast("int")).over(in_order))
              .withColumn("known", F.last(F.when(F.col("out.ended") == F.col("in.ended"), F.struct("out.ended", "turned")), True).over(before))
              .withColumn("since", F.coalesce(F.lag("turned").over(in_order), F.lit(0)) - F.coalesce("known.turned", F.lit(0)))
              .withColumn("began", F.coalesce("known.ended", F.lit(False)) != (F.col("since") % 2 == 1))
              .select("file", "start", "began", F.when(F.col("began"), F.col("in")).otherwise(F.col("out")).alias("r")))
    # One row for each range, of which Spark's planner itself keeps a list; a broadcast leaves the lines in order.
    begins = ranges.select("file", "start", "began")
    same = F.when(F.col("began").isNull(), F.raise_error(F.lit("the ranges of the CSV files changed during the read")).cast("boolean"))
    whole = lines.join(F.broadcast(begins), ["file", "start"], "left").withColumn("began", F.coalesce(same, "began")).mapInPandas(
        _whole_records, "record string")
    pieces = ranges.select("file", "start", F.explode(F.array(
        F.struct(F.lit(0).alias("part"), F.col("r.head").alias("text"), F.lit(False).alias("header")),
        F.struct(F.lit(1).alias("part"), F.col("r.tail").alias("text"), ((F.col("start") == 0) & (F.col("r.whole") == 0)).alias("header")),
    )).alias("p")).select("file", "start", "p.*").where("text is not null")
    crossing = pieces.withColumn("record", F.sum("part").over(Window.partitionBy("file").orderBy("start", "part"))).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("start", "part", "text"))).alias("pieces"), F.max("header").alias("header"))
    crossed = crossing.where("not header").select(F.array_join("pieces.text", "\n").alias("record"))
    return whole.unionByName(crossed).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")

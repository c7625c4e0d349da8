"""Stock lots: which outbound movements used up each received quantity, and what is still in stock.

Goods leave in the order in which they came. On an axis of received quantity
each receipt is a stretch, and so is what each outbound movement took, because
movements use the axis up from its start. Every end of a stretch is a cut, and
between two neighbouring cuts all goods came with one receipt and left with one
movement. As-of joins along the axis find both, in buckets of quantity, so that
a busy code is spread and no receipt is paired with movements it has no part in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY
from ..operators.asof import MICROS_PER_SECOND, as_of_join
from ..operators.neighbours import with_neighbour
from ..session import stored
from ..sources.tables import read_table
from .movements import unique_movements
from .receipts import KEY, with_taken_quantity


def stock_lots(movements: DataFrame, bucket_micros: int = MICROS_PER_DAY, bucket_quantity: int = 100_000) -> DataFrame:
    """``(source, code, in_id, out_id, in_ts, out_ts, quantity)``: the parts of every receipt by where they went.

    ``out_id`` is null for what is still in stock. What a movement takes out
    beyond the stock of its time is dropped. Movements without a code are left out.
    """
    moves = unique_movements(movements.select("movement_id", "source", "source_code", "ts", "quantity")).where("code IS NOT NULL AND quantity <> 0")
    zero, size = F.lit(0).cast("long"), F.abs("quantity")
    events = moves.select(*KEY, "movement_id", "ts", F.unix_micros("ts").alias("t"), (F.col("quantity") < 0).alias("is_out"),
                          F.when(F.col("quantity") > 0, size).otherwise(zero).alias("ordered"), F.when(F.col("quantity") < 0, size).otherwise(zero).alias("received"))
    # The operators read their inputs more than once, so each step is stored: otherwise all steps before it would run again.
    placed = with_taken_quantity(stored(events, "lot_events"), ["t", "is_out", "movement_id"], bucket_micros)
    placed = stored(placed.select(*KEY, "movement_id", "ts", "t", "is_out", "demand", "taken"), "lot_quantities")
    lots = placed.where("NOT is_out").select(*KEY, (-F.col("demand")).alias("end"), F.col("movement_id").alias("in_id"), F.col("ts").alias("in_ts"))
    # A movement that found no stock ends where an earlier one does, which is the one that counts.
    taken = placed.where("is_out AND taken > 0").groupBy(*KEY, (-F.col("taken")).alias("end")).agg(F.min(F.struct("t", "movement_id", "ts")).alias("m"))
    outs = stored(taken.select(*KEY, "end", F.col("m.movement_id").alias("out_id"), F.col("m.ts").alias("out_ts")), "lot_exits")

    cuts = stored(lots.select(*KEY, "end").unionByName(outs.select(*KEY, "end")).distinct(), "lot_cuts")
    bucket = bucket_quantity / MICROS_PER_SECOND  # the operators below take times, so a unit of quantity stands for a microsecond
    parts = with_neighbour(cuts.withColumn("at", F.timestamp_micros("end")), KEY, "at", ["end"], "next", "from_", bucket)
    parts = stored(parts.select(*KEY, "end", (F.coalesce("from_end", zero) - F.col("end")).alias("quantity")), "lot_parts")
    came = stored(as_of_join(parts, lots, KEY, "end", "end", ["in_id", "in_ts"], bucket), "lot_origins")
    return as_of_join(came, outs, KEY, "end", "end", ["out_id", "out_ts"], bucket).select(*KEY, "in_id", "out_id", "in_ts", "out_ts", "quantity")


def trace_stock_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received quantity traced to the movements that used it up, to find old or recalled goods."""
    return stock_lots(read_table(spark, data_dir, "movements"))


TRACE_STOCK_LOTS_SQL = """
WITH moves AS (
  SELECT movement_id AS id, source, upper(trim(source_code)) AS code, ts, quantity AS q FROM (SELECT DISTINCT * FROM movements)
  WHERE trim(source_code) <> ''),
sums AS (
  SELECT *, sum(greatest(q, 0)) OVER w AS came, sum(greatest(-q, 0)) OVER w AS asked FROM moves
  WINDOW w AS (PARTITION BY source, code ORDER BY ts, q < 0, id ROWS UNBOUNDED PRECEDING)),
taken AS (
  SELECT *, asked + least(0, min(came - asked) OVER (PARTITION BY source, code ORDER BY ts, q < 0, id ROWS UNBOUNDED PRECEDING)) AS upto FROM sums),
spans AS (SELECT *, coalesce(lag(upto) OVER (PARTITION BY source, code ORDER BY ts, q < 0, id), 0) AS since, max(upto) OVER (PARTITION BY source, code) AS total FROM taken)
SELECT i.source, i.code, i.id AS in_id, o.id AS out_id, i.ts AS in_ts, o.ts AS out_ts,
       CAST(least(i.came, o.upto) - greatest(i.came - i.q, o.since) AS BIGINT) AS quantity
FROM spans i JOIN spans o ON o.source = i.source AND o.code = i.code AND i.q > 0 AND o.q < 0 AND o.upto > i.came - i.q AND o.since < i.came AND o.upto > o.since
UNION ALL
SELECT source, code, id, NULL, ts, NULL, CAST(came - greatest(came - q, total) AS BIGINT) FROM spans WHERE q > 0 AND came > total
"""

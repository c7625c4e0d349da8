"""Order receipts: how much of each purchase-order line has reached the dealer's stock, and when it was complete.

A receipt fills the open lines of its code, oldest first, and what no line
needs is lost. So the open quantity of a code is a running sum of orders minus
receipts that starts anew at zero whenever it would fall below. With S the plain
running sum, the quantity that lines have taken up to a moment is the sum of
all receipts plus the least of zero and every S so far. Both parts combine over
stretches of time: each day of a code is summed up in its own partition, and
only one row for each day meets across the code, so a code that holds a large
share of all rows spreads over its days.

Taken quantity only grows, and so does the running sum of ordered quantity. A
line is complete at the first receipt whose taken quantity reaches the line's
running sum, which an as-of join finds with quantity in the place of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY
from ..operators.asof import MICROS_PER_SECOND, as_of_join
from ..sources.tables import read_table
from .orders import ORDER_COLUMNS, code_key

KEY = ["source", "code"]


def with_taken_quantity(events: DataFrame, order: list[str], bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``events`` of (source, code, t, ordered, received, ...) with running quantities per code.

    Adds ``demand`` (ordered so far), ``taken`` (received so far and needed by a
    line) and ``taken_in_all`` (the last ``taken`` of the code). ``order`` ranks
    the events of a code; it must begin with ``t``, in microseconds.
    """
    rows = events.withColumn("_b", F.floor(F.col("t") / F.lit(bucket_micros)))
    upto = Window.partitionBy(*KEY, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumns({"_d": F.sum("ordered").over(upto), "_r": F.sum("received").over(upto)})
    inside = inside.withColumn("_low", F.min(F.col("_d") - F.col("_r")).over(upto))

    days = inside.groupBy(*KEY, "_b").agg(F.sum("ordered").alias("d"), F.sum("received").alias("r"), F.min("_low").alias("low"))
    across = Window.partitionBy(*KEY).orderBy("_b")
    before, whole = across.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*KEY)
    start = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    days = days.withColumns({"_d0": start("d"), "_r0": start("r")})
    days = days.withColumn("low", F.least(F.lit(0), F.col("low") + F.col("_d0") - F.col("_r0")))
    days = days.withColumns({"_low0": F.coalesce(F.min("low").over(before), F.lit(0)),
                             "taken_in_all": F.sum("r").over(whole) + F.min("low").over(whole)})
    joined = inside.join(days.select(*KEY, "_b", "_d0", "_r0", "_low0", "taken_in_all"), [*KEY, "_b"])
    low = F.least("_low0", F.col("_low") + F.col("_d0") - F.col("_r0"))
    return joined.select(*events.columns, (F.col("_d0") + F.col("_d")).alias("demand"),
                         (F.col("_r0") + F.col("_r") + low).alias("taken"), "taken_in_all")


def order_receipts(orders: DataFrame, movements: DataFrame, bucket_micros: int = MICROS_PER_DAY,
                   bucket_quantity: int = 100_000) -> DataFrame:
    """Every distinct order line with the quantity ``received`` for it and ``filled_at``, when it was complete.

    Lines without a code or without a positive quantity receive nothing.
    """
    lines = orders.select(*ORDER_COLUMNS).distinct().withColumn("code", code_key(F.col("source_code")))
    wanted = F.coalesce(F.col("code").isNotNull() & (F.col("quantity") > 0), F.lit(False))
    arrived = movements.where("quantity > 0").select("movement_id", "source", "source_code", "ts", "quantity").dropDuplicates(["movement_id"])
    receipts = arrived.select("source", code_key(F.col("source_code")).alias("code"), F.unix_micros(F.col("ts")).alias("t"), "quantity").where(
        "code IS NOT NULL").groupBy(*KEY, "t").agg(F.sum("quantity").alias("received")).withColumn("ordered", F.lit(0).cast("long"))
    demand = lines.where(wanted).withColumns({"t": F.unix_micros(F.col("ordered_at")), "ordered": F.col("quantity"), "received": F.lit(0).cast("long")})
    # At equal times receipts come first: a line can only be filled by later ones.
    order = ["t", F.col("order_id").isNotNull(), "order_id", "line_no", "quantity", "source_code"]
    events = with_taken_quantity(demand.unionByName(receipts, allowMissingColumns=True), order, bucket_micros)

    reached = events.where("order_id IS NULL AND received > 0").groupBy(*KEY, (-F.col("taken")).alias("mark")).agg(
        F.min("t").alias("filled"))  # a receipt that no line needed repeats the mark of an earlier one
    open_lines = events.where("order_id IS NOT NULL").withColumn("sum", -F.col("demand"))
    filled = as_of_join(open_lines, reached, KEY, "sum", "mark", ["filled"], bucket_quantity / MICROS_PER_SECOND)
    before = F.col("demand") - F.col("quantity")
    columns = ["order_id", "line_no", "source", "code", "quantity", "ordered_at"]
    got = F.greatest(F.lit(0), F.least("quantity", F.col("taken_in_all") - before)).cast("long").alias("received")
    none = lines.where(~wanted).select(*columns, F.lit(0).cast("long").alias("received"), F.lit(None).cast("timestamp").alias("filled_at"))
    return filled.select(*columns, got, F.timestamp_micros(F.col("filled")).alias("filled_at")).unionByName(none)


def track_order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every purchase-order line has arrived at the dealer, and when it was complete."""
    return order_receipts(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "movements"))


TRACK_ORDER_RECEIPTS_SQL = """
WITH lines AS (
  SELECT *, CASE WHEN trim(source_code) <> '' THEN upper(trim(source_code)) END AS code, row_number() OVER () AS line
  FROM (SELECT DISTINCT order_id, line_no, source, source_code, quantity, ordered_at FROM order_lines)),
moves AS (
  SELECT source, upper(trim(source_code)) AS code, ts, sum(quantity) AS quantity
  FROM (SELECT DISTINCT * FROM movements) WHERE quantity > 0 AND trim(source_code) <> '' GROUP BY ALL),
events AS (
  SELECT source, code, ordered_at AS t, 1 AS kind, order_id, line_no, quantity, line, quantity AS ordered, 0 AS received
  FROM lines WHERE code IS NOT NULL AND quantity > 0
  UNION ALL
  SELECT source, code, ts, 0, NULL, NULL, NULL, NULL, 0, quantity FROM moves),
sums AS (
  SELECT *, sum(ordered) OVER w AS demand, sum(received) OVER w AS arrived FROM events
  WINDOW w AS (PARTITION BY source, code ORDER BY t, kind, order_id, line_no, quantity, line ROWS UNBOUNDED PRECEDING)),
used AS (
  SELECT *, arrived + least(0, min(demand - arrived) OVER (
    PARTITION BY source, code ORDER BY t, kind, order_id, line_no, quantity, line ROWS UNBOUNDED PRECEDING)) AS taken FROM sums),
filled AS (
  SELECT u.line, any_value(u.demand - u.quantity) AS before, max(r.taken) AS taken, min(r.t) FILTER (WHERE r.taken >= u.demand) AS filled_at
  FROM used u LEFT JOIN used r ON r.source = u.source AND r.code = u.code AND r.kind = 0
  WHERE u.kind = 1 GROUP BY u.line)
SELECT order_id, line_no, source, code, quantity, ordered_at,
       CAST(greatest(0, least(quantity, coalesce(taken, 0) - before)) AS BIGINT) AS received, filled_at
FROM lines JOIN filled USING (line)
UNION ALL
SELECT order_id, line_no, source, code, quantity, ordered_at, 0, NULL FROM lines
WHERE code IS NULL OR quantity IS NULL OR quantity <= 0
"""

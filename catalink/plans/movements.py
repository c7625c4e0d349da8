"""Stock movements of dealer codes: traces, snapshots, sessions, lateness and skew reports.

Movements carry a ``movement_id``; redelivered copies are identical, so one
row per id is kept. Running stock is always computed on daily (or monthly,
or hourly) sums, so a window partition holds at most one row per day or hour
of a code, never the code's raw movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, month_from_index, month_index, utc_day, utc_month
from ..operators.asof import as_of_join
from ..session import dealt
from ..sources.tables import read_table
from .mapping import CURRENT_MAP_CTE
from .orders import code_key, keyed_versions, resolvable_mapping, resolve_codes

LAST_MONTH = 202412


def unique_movements(movements: DataFrame) -> DataFrame:
    """One row per movement id, with ``code`` (trimmed, upper-cased, null when blank)."""
    return movements.dropDuplicates(["movement_id"]).withColumn("code", code_key(F.col("source_code")))


def _in(q: F.Column) -> F.Column:
    return F.when(q > 0, q).otherwise(F.lit(0))


def _out(q: F.Column) -> F.Column:
    return F.when(q < 0, -q).otherwise(F.lit(0))


def dealer_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dealer's share of all movements and of all outbound quantity."""
    mov = unique_movements(read_table(spark, data_dir, "movements"))
    per = mov.groupBy("source").agg(F.count(F.lit(1)).alias("n"),
                                    F.sum(_out(F.col("quantity"))).cast("bigint").alias("out_qty"))
    # One row per dealer: the totals window spans a table as small as the dealer list.
    everyone = Window.partitionBy()
    total_out = F.sum("out_qty").over(everyone)
    return per.select(
        "source", "n", (F.col("n") / F.sum("n").over(everyone)).alias("share_n"), "out_qty",
        F.when(total_out > 0, F.col("out_qty") / total_out).otherwise(F.lit(0.0)).alias("share_out"),
    )


_MOV_SQL = """
mv AS (
  SELECT DISTINCT movement_id, source, source_code, ts, quantity, loaded_at,
         CASE WHEN source_code IS NULL OR trim(source_code) = '' THEN NULL ELSE upper(trim(source_code)) END AS code,
         CAST(timezone('UTC', ts) AS DATE) AS day
  FROM movements
)"""

DEALER_VOLUME_SHARE_SQL = f"""
WITH {_MOV_SQL},
per AS (SELECT source, count(*) AS n, CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS out_qty
        FROM mv GROUP BY source)
SELECT source, n, n / sum(n) OVER () AS share_n, out_qty,
       CASE WHEN sum(out_qty) OVER () > 0 THEN out_qty / sum(out_qty) OVER () ELSE 0.0 END AS share_out
FROM per
"""


def late_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late movements arrive per dealer and month of their event time."""
    mov = unique_movements(read_table(spark, data_dir, "movements"))
    delay = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("ts"))
    return mov.groupBy("source", utc_month(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(delay > 86_400_000_000, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


LATE_MOVEMENTS_SQL = f"""
WITH {_MOV_SQL}
SELECT source, CAST(year(day) * 100 + month(day) AS INTEGER) AS month, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ts) > 86400000000) AS n_late,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM mv GROUP BY 1, 2
"""


def top_outbound_codes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` dealer codes with the largest outbound quantity per dealer."""
    mov = unique_movements(read_table(spark, data_dir, "movements")).where(F.col("code").isNotNull())
    per = mov.groupBy("source", "code").agg(F.sum(_out(F.col("quantity"))).cast("bigint").alias("out_qty"))
    w = Window.partitionBy("source").orderBy(F.col("out_qty").desc(), F.col("code").asc())
    return per.where(F.col("out_qty") > 0).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= n).select("source", "rank", "code", "out_qty")


TOP_OUTBOUND_CODES_SQL = f"""
WITH {_MOV_SQL},
per AS (SELECT source, code, CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS out_qty
        FROM mv WHERE code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY out_qty DESC, code) AS rank FROM per WHERE out_qty > 0)
SELECT source, CAST(rank AS INTEGER) AS rank, code, out_qty FROM r WHERE rank <= 10
"""


def heavy_codes(movements: DataFrame, share: float = 0.01, at_least: int = 20) -> DataFrame:
    """Every dealer code with ``share`` or more of all movements, and the next ones up to ``at_least`` rows.

    Counts come from one scan with map-side partial counts per code, so the
    shuffle carries one row per code and task; they are exact, which is within
    any error a frequency sketch would be allowed. At most ``1 / share`` codes
    can reach the share, so the result is small however many there are.
    """
    counts = unique_movements(movements.select("movement_id", "source", "source_code")).groupBy("source", "code").agg(F.count(F.lit(1)).alias("est_count"))
    everything = counts.agg(F.sum("est_count")).scalar()
    most = counts.where(F.col("code").isNotNull()).orderBy(F.desc("est_count"), "source", "code").limit(max(at_least, int(1 / share) + 1))
    place = F.row_number().over(Window.orderBy(F.desc("est_count"), "source", "code"))  # over at most 1 / share rows
    heavy = (F.col("_place") <= at_least) | (F.col("est_count") / everything >= share)
    return most.withColumn("_place", place).where(heavy).select("source", "code", "est_count")


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dealer codes with the most movements across all dealers."""
    return heavy_codes(read_table(spark, data_dir, "movements"))


def sessions(mov: DataFrame, keys: list[str], gap_days: int = 7) -> DataFrame:
    """Activity sessions per key: a gap of more than ``gap_days`` between movements starts a new one.

    Two movements of one UTC day are less than a day apart, so they always
    share a session; sessions are therefore cut on per-day summaries (first
    and last time, count, net quantity), which keeps each key's window to one
    row per day however many movements the key has.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1, so that one day's movements share a session")
    gap = gap_days * MICROS_PER_DAY
    daily = mov.groupBy(*keys, utc_day(F.col("ts")).alias("day")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_net"))
    w = Window.partitionBy(*keys).orderBy("day")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull() | ((F.unix_micros(F.col("_first")) - F.unix_micros(prev_last)) > gap), 1) \
        .otherwise(0)
    marked = daily.withColumn("_start", starts)
    numbered = marked.withColumn(
        "_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").cast("bigint").alias("n"), F.sum("_net").cast("bigint").alias("net")).drop("_sid")


def movement_sessions(spark: SparkSession, data_dir: str, gap_days: int = 7) -> DataFrame:
    """Activity sessions per dealer code, split where two movements are more than ``gap_days`` apart."""
    mov = unique_movements(read_table(spark, data_dir, "movements")).where(F.col("code").isNotNull())
    return sessions(mov, ["source", "code"], gap_days).select(
        "source", "code", "session_start", "session_end", "n", "net")


MOVEMENT_SESSIONS_SQL = f"""
WITH {_MOV_SQL},
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 7 * 86400000000
                 THEN 1 ELSE 0 END AS brk
  FROM mv WHERE code IS NOT NULL WINDOW w AS (PARTITION BY source, code ORDER BY ts)
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY source, code ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT source, code, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS net
FROM s GROUP BY source, code, sid
"""


def daily_running_stock(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``stock``, the running sum of ``delta`` per key up to and including each day."""
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("stock", F.sum("delta").over(w).cast("bigint"))


def negative_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a dealer code's running stock ends below zero."""
    mov = unique_movements(read_table(spark, data_dir, "movements")).where(F.col("code").isNotNull())
    daily = mov.groupBy("source", "code", utc_day(F.col("ts")).alias("day")).agg(
        F.sum("quantity").alias("delta"))
    return daily_running_stock(daily, ["source", "code"]).where(F.col("stock") < 0).select(
        "source", "code", "day", "stock")


NEGATIVE_STOCK_DAYS_SQL = f"""
WITH {_MOV_SQL},
d AS (SELECT source, code, day, sum(quantity) AS delta FROM mv WHERE code IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(sum(delta) OVER (PARTITION BY source, code ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stock
      FROM d)
SELECT source, code, day, stock FROM r WHERE stock < 0
"""


def resolved_daily(movements: DataFrame, code_map: DataFrame) -> DataFrame:
    """Daily ``qty_in`` and ``qty_out`` per (source, master_code) through the current mapping.

    ``master_code`` is null for movements that don't resolve. Movements are
    summed per code and day before they meet the mapping, so a busy code
    brings one row a day to the join, not all its movements.
    """
    q = F.col("quantity")
    summed = unique_movements(movements).groupBy("source", "code", utc_day(F.col("ts")).alias("day")).agg(
        F.sum(_in(q)).alias("qty_in"), F.sum(_out(q)).alias("qty_out"))
    return resolve_codes(summed, resolvable_mapping(code_map), "code").groupBy("source", "master_code", "day").agg(
        F.sum("qty_in").cast("bigint").alias("qty_in"), F.sum("qty_out").cast("bigint").alias("qty_out"))


def trace(movements: DataFrame, code_map: DataFrame) -> DataFrame:
    daily = resolved_daily(movements, code_map).withColumn("delta", F.col("qty_in") - F.col("qty_out"))
    return daily_running_stock(daily, ["source", "master_code"]).select(
        "source", "master_code", "day", "qty_in", "qty_out", "stock")


def trace_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity in and out and running stock per master product and dealer."""
    return trace(read_table(spark, data_dir, "movements"), read_table(spark, data_dir, "code_map"))


_RESOLVED_MOV_SQL = CURRENT_MAP_CTE + "," + _MOV_SQL + """,
mkey AS (
  SELECT source, upper(source_code) AS k,
         CASE WHEN count(DISTINCT (status, master_code)) > 1 THEN 'conflict' ELSE min(status) END AS status,
         CASE WHEN count(DISTINCT (status, master_code)) > 1 THEN NULL ELSE min(master_code) END AS master_code
  FROM current_map GROUP BY 1, 2
),
rm AS (
  SELECT mv.*, CASE WHEN m.status = 'matched' THEN m.master_code END AS master_code
  FROM mv LEFT JOIN mkey m ON m.source = mv.source AND m.k = mv.code
)"""

TRACE_MOVEMENTS_SQL = f"""
WITH {_RESOLVED_MOV_SQL},
d AS (
  SELECT source, master_code, day,
         CAST(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS qty_in,
         CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS qty_out
  FROM rm GROUP BY 1, 2, 3
)
SELECT source, master_code, day, qty_in, qty_out,
       CAST(sum(qty_in - qty_out) OVER (PARTITION BY source, master_code ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS stock
FROM d
"""


def key_versions(code_map: DataFrame) -> DataFrame:
    """Mapping versions per (source, comparable code): ``_key``, ``_from``, ``_to`` (microseconds), ``_master``.

    Codes are compared trimmed and upper-cased, as on movements and orders;
    ``_master`` is set only for a version whose decision is ``matched``.
    """
    return keyed_versions(code_map).select(
        "source", "_key", F.unix_micros("valid_from").alias("_from"), F.unix_micros("valid_to").alias("_to"),
        F.when(F.col("_status") == "matched", F.col("_master")).alias("_master"),
    )


def resolve_as_of_daily(movements: DataFrame, code_map: DataFrame) -> DataFrame:
    """Daily ``qty_in`` and ``qty_out`` per (source, master_code), each movement resolved by the version valid at its time.

    Raw movements are shuffled once, by (source, code, day), so a hot code is
    spread over its days. A day on which none of the code's versions starts is
    covered by one version, the one valid at the day's start, so its movements
    are summed into one row before they meet the versions; only movements of
    days holding a version start are resolved at their own time. Rows meet
    versions through an as-of join over day buckets, never through a range
    join that would pair every day of a code with every version of it.
    """
    versions = key_versions(code_map)
    q = F.col("quantity")
    mov = movements.select(
        "movement_id", "source", code_key(F.col("source_code")).alias("_key"), "ts", "quantity",
        utc_day(F.col("ts")).alias("day"))
    # Copies of a movement are equal rows, so they share source, code and day.
    n_rows = movements.count()
    unique = dealt(mov.repartition("source", "_key", "day"), n_rows, ["source", "_key", "day"]).dropDuplicates(["source", "_key", "day", "movement_id"])
    starts = versions.select("source", "_key", utc_day(F.timestamp_micros("_from")).alias("day"),
                             F.lit(True).alias("_edge")).dropDuplicates(["source", "_key", "day"])
    marked = unique.join(starts, ["source", "_key", "day"], "left")
    at = F.when(F.col("_edge"), F.unix_micros("ts")).otherwise(
        F.unix_date("day").cast("bigint") * F.lit(MICROS_PER_DAY))
    summed = marked.groupBy("source", "_key", "day", at.alias("_at")).agg(
        F.sum(_in(q)).alias("qty_in"), F.sum(_out(q)).alias("qty_out"))
    resolved = as_of_join(summed, versions, ["source", "_key"], "_at", "_from", ["_master"], n_rows=n_rows)
    return dealt(resolved, n_rows, ["source", "_master", "day"]).groupBy("source", F.col("_master").alias("master_code"), "day").agg(
        F.sum("qty_in").cast("bigint").alias("qty_in"), F.sum("qty_out").cast("bigint").alias("qty_out"))


def trace_as_of(movements: DataFrame, code_map: DataFrame) -> DataFrame:
    daily = resolve_as_of_daily(movements, code_map).withColumn("delta", F.col("qty_in") - F.col("qty_out"))
    return daily_running_stock(dealt(daily, movements.count(), ["source", "master_code"]), ["source", "master_code"]).select(
        "source", "master_code", "day", "qty_in", "qty_out", "stock")


def movement_trace_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity in and out and running stock per master product and dealer, each movement
    resolved through the mapping version valid at its event time rather than the current one."""
    return trace_as_of(read_table(spark, data_dir, "movements"), read_table(spark, data_dir, "code_map"))


MOVEMENT_TRACE_AS_OF_SQL = f"""
WITH {_MOV_SQL},
cm AS (SELECT DISTINCT source, upper(trim(source_code)) AS k, master_code, score, status, changed_at
       FROM code_map WHERE source_code IS NOT NULL AND trim(source_code) <> ''),
v0 AS (SELECT source, k, changed_at, count(*) AS n, min(master_code) AS master_code, min(status) AS status
       FROM cm GROUP BY 1, 2, 3),
v AS (SELECT source, k, changed_at AS vf, lead(changed_at) OVER (PARTITION BY source, k ORDER BY changed_at) AS vt,
             CASE WHEN n = 1 AND status = 'matched' THEN master_code END AS m
      FROM v0),
rm AS (SELECT mv.*, v.m AS master_code
       FROM mv LEFT JOIN v ON v.source = mv.source AND v.k = mv.code AND v.vf <= mv.ts AND (v.vt IS NULL OR mv.ts < v.vt)),
d AS (
  SELECT source, master_code, day,
         CAST(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS qty_in,
         CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS qty_out
  FROM rm GROUP BY 1, 2, 3
)
SELECT source, master_code, day, qty_in, qty_out,
       CAST(sum(qty_in - qty_out) OVER (PARTITION BY source, master_code ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS stock
FROM d
"""


def monthly_snapshot(movements: DataFrame, code_map: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    month = (F.year("day") * 100 + F.month("day")).cast("int")
    monthly = resolved_daily(movements, code_map).groupBy("source", "master_code", month.alias("month")).agg(
        F.sum(F.col("qty_in") - F.col("qty_out")).alias("delta"))
    keys = ["source", "master_code"]
    first = monthly.groupBy(*keys).agg(F.min("month").alias("_first")).where(F.col("_first") <= last_month)
    months = first.select(*keys, F.explode(F.sequence(month_index(F.col("_first")),
                                                      month_index(F.lit(last_month)))).alias("_m")).select(
        *keys, month_from_index(F.col("_m")).alias("month"))
    sums = monthly.select(F.col("source").alias("_s"), F.col("master_code").alias("_mc"),
                          F.col("month").alias("_mo"), "delta")
    cond = [F.col("source").eqNullSafe(F.col("_s")), F.col("master_code").eqNullSafe(F.col("_mc")),
            F.col("month") == F.col("_mo")]
    grid = months.join(sums, cond, "left").select(*keys, "month", F.coalesce(F.col("delta"), F.lit(0)).alias("delta"))
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(*keys, "month", F.sum("delta").over(w).cast("bigint").alias("stock"))


def monthly_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end stock per dealer and master product, for every month since the pair's first movement."""
    return monthly_snapshot(read_table(spark, data_dir, "movements"), read_table(spark, data_dir, "code_map"))


MONTHLY_STOCK_SNAPSHOT_SQL = f"""
WITH {_RESOLVED_MOV_SQL},
m AS (SELECT source, master_code, CAST(year(day) * 100 + month(day) AS INTEGER) AS month, sum(quantity) AS delta
      FROM rm GROUP BY 1, 2, 3),
f AS (SELECT source, master_code, min(month) AS first FROM m GROUP BY 1, 2),
grid AS (
  SELECT f.source, f.master_code,
         CAST((i // 12) * 100 + i % 12 + 1 AS INTEGER) AS month
  FROM f, range((f.first // 100) * 12 + f.first % 100 - 1, 2024 * 12 + 12) t(i)
)
SELECT g.source, g.master_code, g.month,
       CAST(sum(coalesce(m.delta, 0)) OVER (PARTITION BY g.source, g.master_code ORDER BY g.month
                                            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stock
FROM grid g LEFT JOIN m ON m.source = g.source AND m.master_code IS NOT DISTINCT FROM g.master_code
                         AND m.month = g.month
"""


def stock_before(orders: DataFrame, movements: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """As-of join: each order line with the stock of its code from movements strictly before it.

    Orders and movements of a code meet in time buckets (an hour by default)
    instead of being paired. Movements are summed per (code, bucket) with a
    map-side partial aggregate, and a running sum over a code's non-empty
    buckets gives the stock before each bucket. Inside a bucket, one ordered
    pass over its movements and order lines adds the earlier movements of the
    same bucket; at equal times order lines sort first, so only movements
    strictly before an order count. The work is linear in the rows, and a code
    with very many movements is spread over its buckets.
    """
    keys = ["source", "code"]
    line_cols = ["order_id", "line_no", "source_code", "ordered_at"]
    width = F.lit(bucket_seconds * 1_000_000)
    mov = unique_movements(movements).where(F.col("code").isNotNull()).select(
        *keys, F.col("ts").alias("_t"), F.col("quantity").cast("bigint").alias("_q"),
        F.floor(F.unix_micros("ts") / width).alias("_bucket"))
    lines = orders.select(*line_cols, "source").withColumn("code", code_key(F.col("source_code")))
    coded = lines.where(F.col("code").isNotNull()).withColumn(
        "_bucket", F.floor(F.unix_micros("ordered_at") / width))

    # Stock and last movement time before each bucket that holds an order.
    sums = mov.groupBy(*keys, "_bucket").agg(F.sum("_q").alias("_q"), F.max("_t").alias("_t"))
    order_buckets = coded.select(*keys, "_bucket").distinct().select(
        *keys, "_bucket", F.lit(None).cast("bigint").alias("_q"), F.lit(None).cast("timestamp").alias("_t"))
    buckets = sums.unionByName(order_buckets).groupBy(*keys, "_bucket").agg(
        F.sum("_q").alias("_q"), F.max("_t").alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select(
        *[F.col(k).alias(f"_p{k}") for k in keys], F.col("_bucket").alias("_pbucket"),
        F.sum("_q").over(earlier).alias("_before_q"), F.max("_t").over(earlier).alias("_before_t"))

    # One pass per (code, bucket): movements and order lines in time order.
    events = mov.select(*keys, "_bucket", "_t", F.lit(1).alias("_kind"), "_q",
                        *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in line_cols]).unionByName(
        coded.select(*keys, "_bucket", F.col("ordered_at").alias("_t"), F.lit(0).alias("_kind"),
                     F.lit(None).cast("bigint").alias("_q"), *line_cols))
    upto = Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    moved = F.when(F.col("_kind") == 1, F.col("_t"))
    passed = events.select(
        *keys, "_bucket", "_kind", *line_cols,
        F.sum("_q").over(upto).alias("_same_q"), F.max(moved).over(upto).alias("_same_t")).where(
        F.col("_kind") == 0)
    cond = [F.col(k) == F.col(f"_p{k}") for k in keys] + [F.col("_bucket") == F.col("_pbucket")]
    at = passed.join(prefix, cond, "left").select(
        *line_cols, "source",
        (F.coalesce(F.col("_before_q"), F.lit(0)) + F.coalesce(F.col("_same_q"), F.lit(0))).cast("bigint")
        .alias("stock_before"),
        F.greatest(F.col("_before_t"), F.col("_same_t")).alias("last_move_ts"))
    blank_lines = lines.where(F.col("code").isNull()).select(
        *line_cols, "source", F.lit(None).cast("bigint").alias("stock_before"),
        F.lit(None).cast("timestamp").alias("last_move_ts"))
    return at.unionByName(blank_lines).select(
        "order_id", "line_no", "source", "source_code", "ordered_at", "stock_before", "last_move_ts")


def stock_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order line, the dealer's stock of that code just before the order was placed."""
    return stock_before(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "movements"))


STOCK_BEFORE_ORDER_SQL = f"""
WITH {_MOV_SQL},
o AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN source_code IS NULL OR trim(source_code) = '' THEN NULL ELSE upper(trim(source_code)) END AS code
  FROM order_lines
),
agg AS (
  SELECT o.rid, sum(m.quantity) AS q, max(m.ts) AS t
  FROM o JOIN mv m ON m.source = o.source AND m.code = o.code AND m.ts < o.ordered_at GROUP BY o.rid
)
SELECT o.order_id, o.line_no, o.source, o.source_code, o.ordered_at,
       CASE WHEN o.code IS NULL THEN NULL ELSE CAST(coalesce(agg.q, 0) AS BIGINT) END AS stock_before,
       agg.t AS last_move_ts
FROM o LEFT JOIN agg ON agg.rid = o.rid
"""

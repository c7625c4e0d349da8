"""Purchase orders: translate dealer codes to master codes, report demand and unresolved codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank
from ..functions.time import utc_month
from ..operators.asof import as_of_join
from ..sources.tables import read_table
from .mapping import CURRENT_MAP_CTE, current_mapping, mapping_history

ORDER_COLUMNS = ["order_id", "line_no", "source", "source_code", "quantity", "ordered_at"]


def code_key(c: F.Column) -> F.Column:
    """A dealer code as compared across tables: trimmed and upper-cased, null when blank."""
    return F.when(~blank(c), F.upper(F.trim(c)))


def resolvable_mapping(code_map: DataFrame) -> DataFrame:
    """Current mapping keyed by (source, upper-cased code): ``_key``, ``_master``, ``_status``.

    Codes that differ only in case collapse to one key; if their decisions
    differ the key is a conflict, so an order line never matches twice.
    """
    cur = current_mapping(code_map).withColumn("_key", F.upper(F.col("source_code")))
    agg = cur.groupBy("source", "_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("status", "master_code")).alias("_v"),
        F.max(F.struct("status", "master_code")).alias("_w"))
    same = (F.col("_n") == 1) | (F.col("_v") == F.col("_w"))
    return agg.select(
        "source", "_key",
        F.when(same, F.col("_v.status")).otherwise(F.lit("conflict")).alias("_status"),
        F.when(same, F.col("_v.master_code")).alias("_master"),
    )


def resolve_codes(lines: DataFrame, mapping: DataFrame, code_col: str = "source_code") -> DataFrame:
    """Add ``master_code`` and ``reason`` to every line; the row count never changes.

    Lines without a code skip the join, so a mass of null codes cannot pile
    into one join partition.
    """
    keyed = lines.withColumn("_key", code_key(F.col(code_col)))
    no_code = keyed.where(F.col("_key").isNull()).withColumn("_status", F.lit(None).cast("string")) \
        .withColumn("_master", F.lit(None).cast("string")).withColumn("reason", F.lit("no_code"))
    coded = keyed.where(F.col("_key").isNotNull()).join(mapping, ["source", "_key"], "left").withColumn(
        "reason",
        F.when(F.col("_status").isNull(), "unknown").when(F.col("_status") == "matched", "resolved")
        .otherwise(F.col("_status")))
    both = coded.unionByName(no_code)
    return both.withColumn(
        "master_code", F.when(F.col("reason") == "resolved", F.col("_master"))).drop("_status", "_master")


def resolve_order_lines(orders: DataFrame, code_map: DataFrame) -> DataFrame:
    return resolve_codes(orders, resolvable_mapping(code_map))


def resolve_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its master code, or the reason it does not resolve."""
    lines = resolve_order_lines(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "code_map"))
    return lines.select("order_id", "line_no", "source", "source_code", "quantity", "master_code", "reason")


RESOLVED_LINES_CTE = CURRENT_MAP_CTE + """,
mkey AS (
  SELECT source, upper(source_code) AS k,
         CASE WHEN count(DISTINCT (status, master_code)) > 1 THEN 'conflict' ELSE min(status) END AS status,
         CASE WHEN count(DISTINCT (status, master_code)) > 1 THEN NULL ELSE min(master_code) END AS master_code
  FROM current_map GROUP BY 1, 2
),
lines AS (
  SELECT o.*,
         CASE WHEN o.source_code IS NULL OR trim(o.source_code) = '' THEN 'no_code'
              WHEN m.status IS NULL THEN 'unknown'
              WHEN m.status = 'matched' THEN 'resolved' ELSE m.status END AS reason,
         CASE WHEN m.status = 'matched' AND NOT (o.source_code IS NULL OR trim(o.source_code) = '')
              THEN m.master_code END AS master_code
  FROM {orders} o LEFT JOIN mkey m
    ON m.source = o.source AND m.k = upper(trim(o.source_code)) AND trim(o.source_code) <> ''
)"""

RESOLVE_ORDERS_SQL = "WITH " + RESOLVED_LINES_CTE.format(orders="order_lines") + """
SELECT order_id, line_no, source, source_code, quantity, master_code, reason FROM lines
"""


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase-order lines with the number of copies each arrived in."""
    lines = read_table(spark, data_dir, "order_lines")
    return lines.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


DEDUPE_ORDER_LINES_SQL = """
SELECT order_id, line_no, source, source_code, quantity, ordered_at, count(*) AS n_copies
FROM order_lines GROUP BY ALL
"""


def orders_by_master_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered quantity per master product and month, in the manufacturer's own codes."""
    lines = read_table(spark, data_dir, "order_lines").dropDuplicates()
    res = resolve_order_lines(lines, read_table(spark, data_dir, "code_map")).where(F.col("reason") == "resolved")
    return res.groupBy("master_code", utc_month(F.col("ordered_at")).alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("qty"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("source").alias("n_dealers"),
    )


ORDERS_BY_MASTER_MONTH_SQL = "WITH " + RESOLVED_LINES_CTE.format(
    orders="(SELECT DISTINCT * FROM order_lines)") + """
SELECT master_code, CAST(year(timezone('UTC', ordered_at)) * 100 + month(timezone('UTC', ordered_at)) AS INTEGER) AS month,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty, count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT source) AS n_dealers
FROM lines WHERE reason = 'resolved' GROUP BY 1, 2
"""


def unresolved_order_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer codes on orders that do not resolve, with the reason and the quantity ordered."""
    lines = resolve_order_lines(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "code_map"))
    bad = lines.where(F.col("reason") != "resolved")
    return bad.groupBy("source", code_key(F.col("source_code")).alias("code"), "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("qty"))


UNRESOLVED_ORDER_CODES_SQL = "WITH " + RESOLVED_LINES_CTE.format(orders="order_lines") + """
SELECT source, CASE WHEN source_code IS NULL OR trim(source_code) = '' THEN NULL ELSE upper(trim(source_code)) END
         AS code, reason, count(*) AS n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty
FROM lines WHERE reason <> 'resolved' GROUP BY 1, 2, 3
"""


def keyed_versions(code_map: DataFrame) -> DataFrame:
    """Mapping versions per (source, comparable code): ``_key``, ``valid_from``, ``valid_to``, ``_status``, ``_master``.

    Codes are trimmed and upper-cased before the history is built, as they
    are on orders and movements, so codes differing only in case form one
    history; a change time holding differing decisions is a 'conflict'.
    """
    keyed = code_map.withColumn("source_code", code_key(F.col("source_code"))).where(
        F.col("source_code").isNotNull())
    return mapping_history(keyed).select(
        "source", F.col("source_code").alias("_key"), "valid_from", "valid_to",
        F.col("status").alias("_status"), F.col("master_code").alias("_master"))


def resolve_order_lines_as_of(orders: DataFrame, code_map: DataFrame) -> DataFrame:
    """Add ``master_code``, ``reason`` and ``mapped_at`` from the mapping version in force at ``ordered_at``.

    The version in force is the latest one that started at or before the
    order; it comes from an as-of join over day buckets, so a code with a long
    history or very many orders is spread over tasks. Lines without a code
    skip the join.
    """
    versions = keyed_versions(code_map).select("source", "_key", "valid_from", "_status", "_master")
    keyed = orders.withColumn("_key", code_key(F.col("source_code")))
    no_code = keyed.where(F.col("_key").isNull()).select(
        *orders.columns, F.lit(None).cast("string").alias("master_code"), F.lit("no_code").alias("reason"),
        F.lit(None).cast("timestamp").alias("mapped_at"))
    found = as_of_join(keyed.where(F.col("_key").isNotNull()), versions, ["source", "_key"], "ordered_at",
                       "valid_from", ["valid_from", "_status", "_master"])
    coded = found.select(
        *orders.columns,
        F.when(F.col("_status") == "matched", F.col("_master")).alias("master_code"),
        F.when(F.col("_status").isNull(), "unknown").when(F.col("_status") == "matched", "resolved")
        .otherwise(F.col("_status")).alias("reason"),
        F.col("valid_from").alias("mapped_at"))
    return coded.unionByName(no_code)


def resolve_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line resolved through the mapping decision that was in force when it was ordered.

    Unlike the current-mapping resolution, a line ordered before a code was
    remapped keeps the master code it had then, which is what demand history
    and dealer settlements for past periods need. ``reason`` is 'resolved',
    'no_code', 'unknown' (no decision yet at that time) or the status then in
    force; ``mapped_at`` is when that decision was made.
    """
    lines = resolve_order_lines_as_of(read_table(spark, data_dir, "order_lines"),
                                      read_table(spark, data_dir, "code_map"))
    return lines.select("order_id", "line_no", "source", "source_code", "ordered_at", "quantity", "master_code",
                        "reason", "mapped_at")


RESOLVE_ORDERS_AS_OF_SQL = """
WITH cm AS (
  SELECT DISTINCT source, upper(trim(source_code)) AS k, master_code, score, status, changed_at
  FROM code_map WHERE source_code IS NOT NULL AND trim(source_code) <> ''
),
v0 AS (SELECT source, k, changed_at, count(*) AS n, min(master_code) AS master_code, min(status) AS status
       FROM cm GROUP BY 1, 2, 3),
v AS (
  SELECT source, k, changed_at AS vf, lead(changed_at) OVER (PARTITION BY source, k ORDER BY changed_at) AS vt,
         CASE WHEN n > 1 THEN 'conflict' ELSE status END AS status,
         CASE WHEN n > 1 THEN NULL ELSE master_code END AS master_code
  FROM v0
),
o AS (
  SELECT *, CASE WHEN source_code IS NULL OR trim(source_code) = '' THEN NULL ELSE upper(trim(source_code)) END AS k
  FROM order_lines
)
SELECT o.order_id, o.line_no, o.source, o.source_code, o.ordered_at, o.quantity,
       CASE WHEN v.status = 'matched' THEN v.master_code END AS master_code,
       CASE WHEN o.k IS NULL THEN 'no_code' WHEN v.status IS NULL THEN 'unknown'
            WHEN v.status = 'matched' THEN 'resolved' ELSE v.status END AS reason,
       v.vf AS mapped_at
FROM o LEFT JOIN v ON v.source = o.source AND v.k = o.k AND v.vf <= o.ordered_at
                  AND (v.vt IS NULL OR o.ordered_at < v.vt)
"""


def demand_as_of(orders: DataFrame, code_map: DataFrame) -> DataFrame:
    """Ordered quantity, lines, orders and dealers per master product and UTC month.

    Each distinct line counts under the master code its dealer code had when
    it was ordered; lines that didn't resolve then are left out.
    """
    lines = resolve_order_lines_as_of(orders.select(*ORDER_COLUMNS).dropDuplicates(), code_map)
    return lines.where(F.col("master_code").isNotNull()).groupBy(
        "master_code", utc_month(F.col("ordered_at")).alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("qty"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("source").alias("n_dealers"),
    )


def demand_by_master_month_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past demand in master codes: later corrections of the mapping leave earlier months as they were."""
    return demand_as_of(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "code_map"))


DEMAND_BY_MASTER_MONTH_AS_OF_SQL = f"""
WITH resolved AS ({RESOLVE_ORDERS_AS_OF_SQL.replace("FROM order_lines", "FROM (SELECT DISTINCT * FROM order_lines)")})
SELECT master_code, CAST(year(timezone('UTC', ordered_at)) * 100 + month(timezone('UTC', ordered_at)) AS INTEGER) AS month,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS qty, count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT source) AS n_dealers
FROM resolved WHERE master_code IS NOT NULL GROUP BY 1, 2
"""

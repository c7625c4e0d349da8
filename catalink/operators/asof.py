"""As-of join: each row takes the values of the latest matching row at or before its time.

A join on the key with a time-range condition compares every left row of a
key with every right row of it, which is quadratic for a busy key and puts
the whole key in one task. Here both sides are merged into one time-ordered
stream per (key, time bucket), so each left row picks up the latest right
row of its own bucket in a single pass. Left rows with no right row earlier
in their bucket take the last right row of an earlier bucket, found by a
running pick over one edge row per non-empty bucket. The work is linear in
the rows, and a busy key spreads over its buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType, TimestampType

from ..session import dealt

MICROS_PER_SECOND = 1_000_000


def _micros(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(kind, LongType):
        return F.col(name)
    raise TypeError(f"{name} must be a timestamp or microseconds as a long, not {kind.simpleString()}")


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
               value_cols: list[str], bucket_seconds: int = 86_400, n_rows: int = 0) -> DataFrame:
    """Every row of ``left`` plus ``value_cols`` of the latest ``right`` row of its key at or before its time.

    Times are timestamps or microseconds as longs. Right rows must be unique
    per (keys, right time). Values are null where no such row exists; rows
    with a null key or time match nothing. ``n_rows`` is about how many rows
    both sides have, if known, so that many are dealt out to more tasks.
    """
    width = F.lit(bucket_seconds * MICROS_PER_SECOND)
    lt, rt = _micros(left, left_time), _micros(right, right_time)
    lefts = left.select("*", lt.alias("_t"), F.floor(lt / width).alias("_b"), F.lit(1).alias("_kind"))
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, right_time]])
    rights = right.where(usable).select(
        *keys, rt.alias("_t"), F.floor(rt / width).alias("_b"), F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in value_cols]).alias("_v"))

    # Within a bucket: at equal times the right row sorts first, so it counts.
    upto = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = dealt(lefts.unionByName(rights, allowMissingColumns=True), n_rows, [*keys, "_b"])
    inside = merged.withColumn("_in", F.last("_v", ignorenulls=True).over(upto)).where(F.col("_kind") == 1)

    # Across buckets: the last right row of each bucket, carried forward over
    # the key's buckets (those with left rows included, so each finds its own).
    last_of = rights.groupBy(*keys, "_b").agg(F.max(F.struct("_t", "_v")).alias("_e"))
    marks = lefts.where(F.col("_b").isNotNull()).select(*keys, "_b").distinct().select(
        *keys, "_b", F.lit(None).cast(last_of.schema["_e"].dataType).alias("_e"))
    edges = last_of.unionByName(marks).groupBy(*keys, "_b").agg(F.max("_e").alias("_e"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_kb"),
                           F.last("_e", ignorenulls=True).over(earlier).alias("_prev"))

    cond = [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)] + [F.col("_b") == F.col("_kb")]
    joined = inside.join(carried, cond, "left")
    pick = F.coalesce(F.col("_in"), F.col("_prev._v"))
    return joined.select(*left.columns, *[pick.getField(c).alias(c) for c in value_cols])

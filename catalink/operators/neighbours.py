"""The previous or next row in time per key, without ordering a whole key in one task.

A window partitioned by key sorts every row of a key in one task, so a key
holding a large share of a table stalls its stage however many executors
there are. Here rows are ordered within (key, time bucket) instead, which
spreads a busy key over its buckets. Only one edge row per non-empty bucket
is ordered across the whole key; it links the first (or last) row of each
bucket to the neighbouring bucket. That edge table grows with the time span a
key covers, not with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def with_neighbour(df: DataFrame, keys: list[str], time_col: str, value_cols: list[str], direction: str,
                   prefix: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``prefix + time_col`` and ``prefix + c`` for each value column: the adjacent row of the same key.

    ``direction`` is ``"prev"`` (the row with the greatest earlier time) or
    ``"next"`` (the smallest later time); the added columns are null where no
    such row exists. Rows must be unique per (keys, time_col) and times must
    be set. Keys are compared null-safe, as a window would group them.
    """
    if direction not in ("prev", "next"):
        raise ValueError(f"direction must be 'prev' or 'next', not {direction!r}")
    step = F.lag if direction == "prev" else F.lead
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * MICROS_PER_SECOND)).alias("_bucket")
    rows = df.select("*", bucket)

    inner = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    cols = [time_col, *value_cols]
    local = rows.select("*", *[step(c).over(inner).alias(f"_in_{c}") for c in cols])

    # The edge of a bucket that its neighbour needs: its first row when
    # looking back from the next bucket's last row, else its last row.
    edge = F.min if direction == "next" else F.max
    edges = rows.groupBy(*keys, "_bucket").agg(edge(F.struct(*[F.col(c) for c in cols])).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    linked = edges.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                          F.col("_bucket").alias("_kb"), step("_edge").over(across).alias("_adj"))

    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("_bucket") == F.col("_kb")]
    joined = local.join(linked, cond, "left")
    at_edge = F.col(f"_in_{time_col}").isNull()
    added = [F.when(at_edge, F.col(f"_adj.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}") for c in cols]
    return joined.select(*df.columns, *added)

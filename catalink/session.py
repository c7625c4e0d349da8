"""Session-level helpers: where jobs may write their tables and checkpoints."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, cut lineage or keep streaming checkpoints put them
    under this folder, because on a cluster every executor must reach it. A
    local session without the setting gets a fresh temporary folder; a cluster
    session without it is an error, since a machine-local folder would not be
    shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="catalink-"))
        base = spark.sparkContext.getCheckpointDir()
    return str(base).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/catalink/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files instead of computing the rows again, also
    after an executor is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, n_rows: int, keys: list[str], part_rows: int = 250_000) -> DataFrame:
    """``df``, of about ``n_rows`` rows, dealt out by ``keys`` where the session's shuffle partitions would hold more than ``part_rows`` each.

    What a task sorts or groups then stays as small for a large table as for a small one.
    """
    parts = -(-n_rows // part_rows)
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def default_parallelism(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return 8

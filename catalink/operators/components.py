"""Connected components of an edge list by alternating star contractions.

Each round points every node's larger neighbours at the smallest node it
knows (large star), then every node's smaller neighbours at the smallest of
them (small star). Paths collapse into stars around a component's smallest
node in about log2 of the component's size rounds. The smallest neighbour is
a grouped minimum, combined before the shuffle, and it is joined back on a key
that is unique on one side, so adaptive skew handling can split a giant
component's hub. Each round's edges are checkpointed to the session's shared
folder: lineage stays short and a lost executor costs only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


class NotConverged(RuntimeError):
    """The edges did not settle into stars within the allowed number of rounds."""


def _downhill(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The distinct edges as (hi, lo), without loops and null ends."""
    return edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = pairs.join(smallest, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every larger end has one edge and is no edge's smaller end."""
    ends = pairs.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        pairs.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    bad = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough). Nodes without edges are their own component.
    """
    shared_dir(nodes.sparkSession)
    pairs = _downhill(edges, "src", "dst").checkpoint()
    for _ in range(max_rounds):
        if _are_stars(pairs):
            found = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            return nodes.select("node").distinct().join(found, "node", "left").select(
                "node", F.coalesce("component", "node").alias("component"))
        pairs = _small_star(_large_star(pairs)).checkpoint()
    raise NotConverged(f"components did not settle in {max_rounds} rounds")

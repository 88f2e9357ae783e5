"""Connected components of a graph given as edges, without any node's neighbours in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.frames import staged


_EDGES_PER_TASK = 250_000


def _stars(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Point neighbours at the smallest node next to each node; only the larger ones, or only the smaller ones and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).coalesce(tasks)
    joined = around.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of the edges ``(a, b)``.

    Alternates two steps that move edges to smaller nodes until every
    component is a star around its smallest node.  Both are aggregates and
    joins, so a node with very many neighbours is split like any skewed key.
    Loops and repeated edges are allowed; a node with loops only is missing.
    The number of tasks follows the number of edges, so that a small graph does
    not pay for the many partitions of the data around it.
    """
    current = staged(edges.where("a <> b").select("a", "b").distinct())
    tasks = 1 + current.count() // _EDGES_PER_TASK
    current, state = current.coalesce(tasks), None
    while True:
        current = staged(_stars(_stars(current, True, tasks), False, tasks))
        now = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsheet.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node that has an edge to another node.

    ``edges`` has two id columns; direction, repeated edges and loops don't
    matter, and an edge with a null end is no edge. ``component`` is the
    smallest id reachable from the node.

    Every round links all neighbours of a node to the smallest of them, first
    the larger neighbours and then the smaller ones. Distances shrink by a
    constant factor each round, and the edges end as one star per component,
    its smallest node in the centre. Rounds are cut with reliable checkpoints.
    """
    a, b = edges.columns
    now = cut_lineage(edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
                      .where("lo < hi").distinct())
    seen = _digest(now)
    while True:
        now = cut_lineage(_link_smaller(_link_larger(now)))
        digest = _digest(now)
        if digest == seen:
            break
        seen = digest
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("lo"), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")).unionByName(
        edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")))
    least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (ends.where("other > node").join(least, "node")
            .select(F.col("least").alias("lo"), F.col("other").alias("hi")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo > least").select(F.col("least").alias("lo"), F.col("lo").alias("hi"))
    return moved.unionByName(least.select(F.col("least").alias("lo"), "hi")).distinct()

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.session import cut_lineage


def _star(edges: DataFrame, towards_all: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node around it: the larger neighbours, or else the smaller ones and the node."""
    near = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if towards_all else edges
    least = near.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    joined = near.join(least, F.col("high") == F.col("node"))
    if towards_all:
        moved = joined.where(F.col("low") > F.col("node")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where(F.col("high") != F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) that is not the smallest of its component.

    ``component`` is the smallest node that can be reached.  The number of rounds grows with the
    logarithm of the longest chain; each round is written out, so that lost executors don't repeat
    earlier ones.
    """
    edges = cut_lineage(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        edges = cut_lineage(_star(_star(edges, True), False))
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = new

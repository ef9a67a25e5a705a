"""Resolve replacement chains to their last member.

Given successor edges (each node has at most one successor after choosing), the
walk from every node to the end of its chain is found by pointer jumping: each
round every unfinished node jumps to its pointer's pointer, doubling the walked
distance, so a chain of length L finishes in about log2(L) rounds of one
distributed join each.  A node still unfinished after the walk is longer than
the number of nodes lies on or leads into a cycle and gets NULL.

Each round's state is written to the shared checkpoint folder, which keeps the
plan short and makes the loop survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.session import cut_lineage


def resolve_chains(nodes: DataFrame, edges: DataFrame, node: str = "node", src: str = "src", dst: str = "dst") -> DataFrame:
    """Final node and hop count of every node's chain.

    ``nodes`` has one column ``node`` (distinct or not); ``edges`` has ``src`` and
    ``dst`` with at most one row per ``src``.  Output: ``node``, ``final`` (the last
    node reached), ``hops`` (moves made, int); both NULL for nodes on or into a cycle.
    """
    succ = edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).where(
        F.col("node").isNotNull() & F.col("next").isNotNull()
    )
    every = (
        nodes.select(F.col(node).alias("node"))
        .unionByName(succ.select("node"))
        .unionByName(succ.select(F.col("next").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    state = every.join(succ, "node", "left").select(
        "node",
        F.coalesce("next", "node").alias("ptr"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("hops"),
        F.col("next").isNull().alias("done"),
    )
    state = cut_lineage(state)
    n_nodes = state.count()
    reach = 1
    while reach < n_nodes:
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        target = state.select(
            F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"), F.col("hops").alias("t_hops"), F.col("done").alias("t_done")
        )
        active = state.where(~F.col("done")).join(target, F.col("ptr") == F.col("t_node"))
        moved = active.select(
            "node", F.col("t_ptr").alias("ptr"), (F.col("hops") + F.col("t_hops")).alias("hops"), F.col("t_done").alias("done")
        )
        state = cut_lineage(state.where("done").unionByName(moved))
        reach *= 2
    result = state.select(
        "node",
        F.when(F.col("done"), F.col("ptr")).alias("final"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )
    wanted = nodes.select(F.col(node).alias("node")).distinct()
    return wanted.join(result, "node", "left").withColumnRenamed("node", node)

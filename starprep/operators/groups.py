"""Connected groups of a graph given as links.

Every node points to a node of its group with a smaller or equal name.  Each round, a link
offers the pointer behind one end to the other end and to what that end points to, and every
node then points to what its pointer points to.  Paths halve from round to round, so chains
of any length need only a few rounds, each a handful of distributed joins.  Each round's
state is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.session import cut_lineage


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, group`` for every node of ``links``; ``group`` is the smallest node that links lead to.

    Links count in both directions.  Repeated links, links of a node to itself and links with a NULL
    end do no harm; a node that only such links name forms no group.
    """
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x != y").distinct()
    both = cut_lineage(ends.unionByName(ends.select(F.col("y").alias("x"), F.col("x").alias("y"))))
    state = cut_lineage(both.groupBy("x").agg(F.least("x", F.min("y")).alias("group")).select(F.col("x").alias("node"), "group"))
    while True:
        pointer = lambda node, out: state.select(F.col("node").alias(node), F.col("group").alias(out))
        offered = both.join(pointer("y", "offer"), "y").groupBy("x").agg(F.min("offer").alias("offer"))
        to_pointer = offered.join(pointer("x", "target"), "x").select(F.col("target").alias("x"), "offer")
        least = offered.unionByName(to_pointer).groupBy("x").agg(F.min("offer").alias("offer")).withColumnRenamed("x", "node")
        hooked = cut_lineage(state.join(least, "node", "left").select("node", F.col("group").alias("old"), F.least("group", "offer").alias("group")))
        jumped = hooked.select(F.col("node").alias("group"), F.col("group").alias("next"))
        moved = cut_lineage(hooked.join(jumped, "group").select("node", "old", F.col("next").alias("group")))
        state = moved.select("node", "group")
        if moved.where("old != group").isEmpty():
            return state
